"""Metrics on a 14-row table whose expected values are exact fractions."""

import datetime as dt
from decimal import Decimal
from fractions import Fraction as Fr

import pytest

from scorewatch.config import MonitorConfig
from scorewatch.operators.metrics import COUNT_METRICS, Roles, evaluate
from scorewatch.plans import reports
from scorewatch.plans.base import score_loans

NAN = float("nan")
ROWS = [
    (1, dt.datetime(2024, 1, 1, 0, 0, 0), 1, 0.90, Decimal("1000")),
    (2, dt.datetime(2024, 1, 2, 9, 0, 0), 0, 0.40, Decimal("2000")),
    (3, dt.datetime(2024, 1, 3, 9, 0, 0), 1, 0.40, Decimal("3000")),
    (4, dt.datetime(2024, 1, 4, 9, 0, 0), 1, 0.05, Decimal("4000")),
    (5, dt.datetime(2024, 1, 5, 9, 0, 0), 0, 0.02, Decimal("5000")),
    (6, dt.datetime(2024, 1, 7, 23, 59, 59), 0, 0.01, Decimal("6000")),
    (7, dt.datetime(2024, 1, 8, 0, 0, 0), 0, 0.30, Decimal("1000")),
    (8, dt.datetime(2024, 1, 9, 9, 0, 0), 0, 0.01, Decimal("2000")),
    (9, dt.datetime(2024, 1, 15, 9, 0, 0), 1, 0.70, Decimal("1500")),
    (10, dt.datetime(2024, 1, 16, 9, 0, 0), 1, 0.03, None),
    (11, dt.datetime(2024, 1, 22, 9, 0, 0), 1, 0.01, Decimal("500")),
    (12, dt.datetime(2024, 1, 23, 9, 0, 0), 0, 0.04, Decimal("700")),
    (13, dt.datetime(2024, 1, 24, 9, 0, 0), 1, None, Decimal("900")),
    (14, dt.datetime(2024, 1, 25, 9, 0, 0), 1, NAN, Decimal("900")),
]
CONFIG = MonitorConfig(
    model_start=dt.date(2023, 12, 31),
    as_of=dt.date(2024, 2, 7),
    event_time="t",
    bucket="week",
    label="label",
    score="score",
    amount="amount",
)
METRICS = (
    "tp", "fp", "fn", "tn", "precision", "recall", "f1score", "false_positive_rate", "auc_pr",
    "auc_roc", "fraud_rate", "avg_score", "fraudmissed_dollar", "fraudmissed_dollar_rate",
    "fraudrate_dollar", "fraudmissed_rate",
)
# Expected values per range of row ids (the first four are the four weeks).
EXPECTED = {
    (1, 6): [2, 1, 1, 2, Fr(2, 3), Fr(2, 3), Fr(2, 3), Fr(1, 3), Fr(29, 36), Fr(5, 6), Fr(1, 2), Fr(89, 300), 4000, 50, Fr(8, 21), Fr(1, 6)],
    (7, 8): [0, 1, 0, 1, 0, 0, 0, Fr(1, 2), None, None, 0, Fr(31, 200), 0, None, 0, 0],
    (9, 10): [1, 0, 1, 0, 1, Fr(1, 2), Fr(2, 3), None, 1, None, 1, Fr(73, 200), 0, 0, 1, Fr(1, 2)],
    (11, 14): [0, 0, 1, 1, 0, 0, 0, 0, Fr(1, 2), 0, Fr(1, 2), Fr(1, 40), 500, 100, Fr(5, 12), Fr(1, 2)],
    (7, 14): [1, 1, 2, 2, Fr(1, 2), Fr(1, 3), Fr(2, 5), Fr(1, 3), Fr(2, 3), Fr(1, 2), Fr(1, 2), Fr(109, 600), 500, 25, Fr(20, 57), Fr(1, 3)],
    (8, 14): [1, 0, 2, 2, 1, Fr(1, 3), Fr(1, 2), 0, Fr(34, 45), Fr(7, 12), Fr(3, 5), Fr(79, 500), 500, 25, Fr(20, 47), Fr(2, 5)],
    (1, 14): [3, 2, 3, 4, Fr(3, 5), Fr(1, 2), Fr(6, 11), Fr(1, 3), Fr(109, 144), Fr(17, 24), Fr(1, 2), Fr(287, 1200), 4500, 45, Fr(100, 267), Fr(1, 4)],
}


def close(actual, expected):
    if expected is None:
        return actual is None
    return actual is not None and abs(float(actual) - float(expected)) < 1e-12


@pytest.fixture(scope="module")
def scored(spark):
    df = spark.createDataFrame(
        ROWS, "id BIGINT, t TIMESTAMP_NTZ, label INT, score DOUBLE, amount DECIMAL(18,2)"
    )
    return score_loans(df.withColumn("week", reports.bucket_of(df.t, "week")), CONFIG)


@pytest.mark.parametrize("lo,hi", list(EXPECTED))
def test_metrics_over_row_ranges(spark, scored, lo, hi):
    rows = scored.where((scored.id >= lo) & (scored.id <= hi))
    got = evaluate(rows, [], METRICS, Roles.of(CONFIG)).collect()[0]
    for name, want in zip(METRICS, EXPECTED[(lo, hi)]):
        assert close(got[name], want), (name, got[name], want)


def test_threshold_is_strict_and_unscored_rows_drop(scored):
    by_id = {r.id: r.prediction for r in scored.collect()}
    assert 13 not in by_id and 14 not in by_id
    assert by_id[4] == 0 and by_id[1] == 1


def test_weekly_series(scored):
    weekly = reports.metrics_over_time(scored, CONFIG, metrics=METRICS).collect()
    assert [r.week for r in weekly] == [dt.date(2024, 1, d) for d in (1, 8, 15, 22)]
    for row, key in zip(weekly, [(1, 6), (7, 8), (9, 10), (11, 14)]):
        for name, want in zip(METRICS, EXPECTED[key]):
            assert close(row[name], want), (key, name)


def test_period_comparison_default_and_exclusive(scored):
    table = {r.metric: r for r in reports.compare_periods(scored, CONFIG, metrics=METRICS).collect()}
    for name, want_prev, want_last in zip(METRICS, EXPECTED[(1, 6)], EXPECTED[(7, 14)]):
        assert close(table[name].prev30_values, want_prev), name
        assert close(table[name].last30_values, want_last), name
        assert table[name].overall_values is None
    from scorewatch.config import EXCLUSIVE_PERIODS

    excl = {r.metric: r for r in reports.compare_periods(scored, CONFIG, EXCLUSIVE_PERIODS, METRICS).collect()}
    for name, want in zip(METRICS, EXPECTED[(8, 14)]):
        assert close(excl[name].last30_values, want), name


def test_comparison_rows_follow_metric_order(scored):
    order = [r.metric for r in reports.compare_periods(scored, CONFIG, metrics=METRICS).collect()]
    assert order == list(METRICS)


def test_baseline_series_repeats_launch_values(scored):
    rows = reports.baseline_series(scored, CONFIG, metrics=METRICS).collect()
    assert [r.week for r in rows] == [dt.date(2024, 1, d) for d in (1, 8, 15, 22)]
    for r in rows:
        for name, want in zip(METRICS, EXPECTED[(1, 14)]):
            assert close(r[f"{name}_baseline"], want), name


def test_single_class_weeks(scored):
    rows = reports.single_class_buckets(scored, CONFIG).collect()
    assert [(r.week, r.only_label, r.rows) for r in rows] == [
        (dt.date(2024, 1, 8), 0, 2),
        (dt.date(2024, 1, 15), 1, 2),
    ]


def test_display_blanks_nulls_and_zeros(scored):
    weekly = reports.metrics_over_time(scored, CONFIG)
    shown = {r.week: r for r in reports.for_display(weekly, "week").collect()}
    w2 = shown["2024-01-08"]
    assert w2.precision == "" and w2.auc_roc == "" and w2.false_positive_rate == "0.5"
    w1 = shown["2024-01-01"]
    assert w1.fraudmissed_dollar_rate == "50" and w1.precision == "0.6666666667"


def test_empty_period_gives_nulls(spark, scored):
    empty = scored.where("false")
    row = evaluate(empty, [], METRICS, Roles.of(CONFIG)).collect()[0]
    counts = {m for m in METRICS if m in COUNT_METRICS}
    assert all(row[m] == 0 for m in counts)
    assert all(row[m] is None for m in METRICS if m not in counts)
