"""Texts, keys and scores at the edges of what the tables usually hold."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from scorewatch.config import MonitorConfig
from scorewatch.functions import scores as S
from scorewatch.functions.display import number_text
from scorewatch.functions.time import parse_time
from scorewatch.operators.metrics import Roles, evaluate
from scorewatch.plans.base import with_scores

VALID = ('{"m": {"score": 0.5}}', ' {"m": {"score": 0.5}}\n')
# Made up for the test: texts that begin with a valid object but aren't one as a whole.
BROKEN = (
    '{"m": {"score": 0.5}} garbage', '{"m": {"score": 0.5}}}', '{"m": {"score": 0.5}}{"b": 1}',
    '{"m": {"score": 0.5}},"x":1', '{"m": {"score": 0.5}}],[1', '{"m": {"score": 0.5', "",
)


def test_only_whole_json_objects_give_scores(spark):
    rows = spark.createDataFrame([(t,) for t in VALID + BROKEN], "text string")
    found = rows.select(S.key_score(S.parse_scores(F.col("text")), "m"), S.is_json_object(F.col("text"))).collect()
    assert [tuple(r) for r in found] == [(0.5, True)] * len(VALID) + [(None, False)] * len(BROKEN)


@pytest.mark.parametrize("keys, expected", [(("c",), 0.3), (("a", "b", "c"), 0.3), (("b", "c", "d"), 0.3), (("a",), None)])
def test_any_number_of_score_keys(spark, keys, expected):
    rows = spark.createDataFrame([('{"c": {"score": 0.3}, "d": {"score": 0.4}}',)], "model_scores string")
    assert with_scores(rows, MonitorConfig(score_keys=keys)).first().score == expected


def mean_score(spark, rows, weight=None):
    df = spark.createDataFrame(rows, "y int, p int, s double, w long")
    roles = Roles(label="y", prediction="p", score="s", amount=None, weight=weight)
    return evaluate(df, [], ["avg_score"], roles).first().avg_score


def test_mean_keeps_large_scores_and_all_decimals(spark):
    assert mean_score(spark, [(1, 1, 1e21, 1), (0, 0, 0.5, 1)]) == pytest.approx(5e20)
    assert mean_score(spark, [(1, 1, 0.12345678, 2), (0, 0, 0.00000001, 1)], "w") == pytest.approx(0.24691357 / 3, abs=1e-15)


def test_large_numbers_are_shown(spark):
    shown = spark.range(1).select(number_text(F.lit(1e30)), number_text(F.lit(0.0)), number_text(F.lit(2.5))).first()
    assert float(shown[0]) == 1e30 and tuple(shown)[1:] == ("", "2.5")


def test_text_times_keep_microseconds_and_ignore_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        rows = spark.createDataFrame([("2020-03-08 02:30:00.123456",), ("2020-03-08",), ("soon",)], "t string")
        found = [r[0] for r in rows.select(parse_time(F.col("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == [dt.datetime(2020, 3, 8, 2, 30, 0, 123456), dt.datetime(2020, 3, 8), None]
