"""Ranking metrics where all scores bunch in one narrow band."""

import random

from pyspark.sql import functions as F

from scorewatch.operators.metrics import Roles, evaluate, score_cells, with_ranges

ROLES = Roles(label="y", prediction="p", score="s", amount=None)


def test_a_narrow_band_is_spread_over_all_ranges(spark):
    df = spark.range(1_000_000).select(
        (F.lit(0.999) + F.col("id") * 1e-9).alias("s"), (F.col("id") % 97 == 0).cast("int").alias("y"), F.lit(1).alias("p")
    )
    sizes = [r["count"] for r in with_ranges(score_cells(df, [], ROLES), "range").groupBy("range").count().collect()]
    assert len(sizes) == 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert max(sizes) < 2 * 1_000_000 / len(sizes)


def test_auc_in_a_narrow_band_equals_pair_counting(spark):
    draw = random.Random(8)
    rows = [(g, 0.999 + draw.randint(0, 300) * 1e-12, int(draw.random() < 0.3), 1) for g in "ab" for _ in range(400)]
    rows += [("a", float("inf"), 1, 1), ("a", float("-inf"), 0, 1), ("a", -0.0, 1, 1), ("a", 0.0, 0, 1)]
    df = spark.createDataFrame(rows, "g string, s double, y int, p int")
    for r in evaluate(df, ["g"], ["auc_roc", "auc_pr"], ROLES).collect():
        pos = [s for g, s, y, _ in rows if g == r.g and y]
        neg = [s for g, s, y, _ in rows if g == r.g and not y]
        wins = sum((p > n) + (p == n) / 2 for p in pos for n in neg)
        assert abs(r.auc_roc - wins / len(pos) / len(neg)) < 1e-12
        precision = [sum(q >= p for q in pos) / (sum(q >= p for q in pos) + sum(n >= p for n in neg)) for p in pos]
        assert abs(r.auc_pr - sum(precision) / len(pos)) < 1e-12
