"""Reading model scores from decision JSON; the texts are made up for the test."""

import math

from pyspark.sql import functions as F

from scorewatch.functions import scores as S

KEY = "risk/en-US/2.0.0"
CASES = [
    ('{"risk/en-US/2.0.0": {"score": 0.0431, "latency_ms": 87}, "engine_version": "7.1.4"}', 0.0431),
    ('{"risk/en-US/2.0.0": {"score": " 0.05 "}}', 0.05),
    ('{"risk/en-US/2.0.0": {"score": "NaN"}}', "nan"),
    ('{"risk/en-US/2.0.0": {"score": ""}}', None),
    ('{"risk/en-US/2.0.0": {"score": "n/a"}}', None),
    ('{"risk/en-US/2.0.0": {"score": null}}', None),
    ('{"Risk/en-US/2.0.0": {"score": 0.3}}', None),
    ('{"risk/en-US/2.0.0": "0.3"}', None),
    ('{"risk/en-US/1.0.0": {"score": 0.1}, "risk/en-US/2.0.0": {"score": 0.3}', None),
    ('{"risk/en-US/2.0.0": {"score": 1e-3}}', 0.001),
    (None, None),
]


def test_key_score(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "t string")
    got = [r.s for r in df.select(S.key_score(S.parse_scores(F.col("t")), KEY).alias("s")).collect()]
    for (text, want), value in zip(CASES, got):
        if want == "nan":
            assert value is not None and math.isnan(value), text
        else:
            assert value == want, text


def test_json_object_validity(spark):
    texts = ['{"a": 1}', ' {"a": 1}', "[1, 2]", '{"a": 1', '{"a": NaN}', None, "text"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(S.is_json_object(F.col("t")).alias("v")).collect()]
    assert got == [True, True, False, False, False, None, False]


def test_nan_from_preferred_key_wins(spark):
    df = spark.createDataFrame(
        [('{"risk/en-US/2.0.0": {"score": "NaN"}, "risk/en-US/2.0.0/alt": {"score": 0.2}}',)], "t string"
    )
    v = S.parse_scores(F.col("t"))
    s = S.first_score([S.key_score(v, KEY), S.key_score(v, KEY + "/alt")])
    assert math.isnan(df.select(s.alias("s")).first().s)


def test_key_with_null_value_is_still_a_key(spark):
    # Made-up decision texts for the test.
    texts = ['{"risk/en-US/2.0.0": null}', '{"risk/en-US/2.0.0": {}}', '{"other": 1}']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.h for r in df.select(S.has_key(S.parse_scores(F.col("t")), KEY).alias("h")).collect()]
    assert got == [True, True, False]
