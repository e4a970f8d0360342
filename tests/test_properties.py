"""Properties of the exact ranking metrics against brute-force pair counting."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scorewatch.operators.metrics import Roles, evaluate

ROLES = Roles(label="y", prediction="p", score="s", amount=None)


def brute_force(rows):
    pos = [s for _, y, s in rows if y == 1]
    neg = [s for _, y, s in rows if y == 0]
    roc = None
    if pos and neg:
        wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
        roc = wins / (len(pos) * len(neg))
    ap = None
    if pos:
        ap, prev_recall = 0.0, 0.0
        for v in sorted({s for _, _, s in rows}, reverse=True):
            tp = sum(1 for a in pos if a >= v)
            fp = sum(1 for b in neg if b >= v)
            recall = tp / len(pos)
            ap += (recall - prev_recall) * tp / (tp + fp)
            prev_recall = recall
    return roc, ap


def frame(spark, rows, partitions=3):
    df = spark.createDataFrame(rows, "g INT, y INT, s DOUBLE").withColumn("p", F.lit(0))
    return df.repartition(partitions)


def approx(a, b):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) < 1e-12)


rows_strategy = st.lists(
    st.tuples(
        st.integers(0, 2),
        st.integers(0, 1),
        st.one_of(st.sampled_from([0.0, 0.25, 0.5, 1.0, -0.5]), st.floats(-1e6, 1e6, allow_nan=False)),
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=25, deadline=None)
@given(rows_strategy)
def test_grouped_auc_equals_pair_counting(spark, rows):
    got = {r.g: (r.auc_roc, r.auc_pr) for r in evaluate(frame(spark, rows), ["g"], ["auc_roc", "auc_pr"], ROLES).collect()}
    for g in {r[0] for r in rows}:
        want = brute_force([r for r in rows if r[0] == g])
        assert approx(got[g][0], want[0]) and approx(got[g][1], want[1]), (g, got[g], want)


def test_partitioning_and_transforms(spark):
    rnd = random.Random(7)
    rows = [(0, int(rnd.random() < 0.3), round(rnd.random(), 3)) for _ in range(400)]
    base = evaluate(frame(spark, rows, 1), [], ["auc_roc", "auc_pr"], ROLES).first()
    spread = evaluate(frame(spark, rows, 7), [], ["auc_roc", "auc_pr"], ROLES).first()
    assert approx(base.auc_roc, spread.auc_roc) and approx(base.auc_pr, spread.auc_pr)
    monotone = frame(spark, rows).withColumn("s", F.exp(F.col("s") * 3) + 5)
    m = evaluate(monotone, [], ["auc_roc", "auc_pr"], ROLES).first()
    assert abs(m.auc_roc - base.auc_roc) < 1e-12 and abs(m.auc_pr - base.auc_pr) < 1e-12
    negated = frame(spark, rows).withColumn("s", -F.col("s"))
    n = evaluate(negated, [], ["auc_roc"], ROLES).first()
    assert abs(n.auc_roc - (1 - base.auc_roc)) < 1e-12


def test_weights_equal_repeated_rows(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 1), rnd.randint(0, 1), round(rnd.random(), 2), rnd.randint(1, 4)) for _ in range(200)]
    weighted = spark.createDataFrame(rows, "g INT, y INT, s DOUBLE, w BIGINT").withColumn("p", (F.col("s") > 0.5).cast("int"))
    copies = weighted.withColumn("_c", F.explode(F.sequence(F.lit(1).cast("long"), F.col("w"))))
    metrics = ["tp", "fp", "fn", "tn", "auc_roc", "auc_pr", "precision", "avg_score"]
    a = sorted(evaluate(weighted, ["g"], metrics, Roles("y", "p", "s", None, "w")).collect())
    b = sorted(evaluate(copies, ["g"], metrics, ROLES).collect())
    for x, y in zip(a, b):
        for m in metrics:
            assert approx(float(x[m]), float(y[m])), m


def test_bucket_order_never_contradicts_score_order(spark):
    from scorewatch.operators.metrics import score_bucket

    values = sorted({0.0, 1e-300, 1e-9, 0.0001, 0.0002, 0.5, 0.50001, 1.0, 2.0, 1e300, -1e-9, -0.5, -2.0,
                     float("inf"), float("-inf")})
    df = spark.createDataFrame([(v,) for v in values], "s DOUBLE")
    buckets = [r.b for r in df.select(score_bucket(F.col("s")).alias("b")).orderBy("s").collect()]
    assert buckets == sorted(buckets)


@settings(max_examples=10, deadline=None)
@given(rows_strategy)
def test_confusion_counts_sum_to_rows(spark, rows):
    df = frame(spark, rows).withColumn("p", (F.col("s") > 0.25).cast("int"))
    got = {r.g: r for r in evaluate(df, ["g"], ["tp", "fp", "fn", "tn", "n", "positives"], ROLES).collect()}
    for g in {r[0] for r in rows}:
        r = got[g]
        assert r.tp + r.fp + r.fn + r.tn == r.n == sum(1 for x in rows if x[0] == g)
        assert r.positives == sum(1 for x in rows if x[0] == g and x[1] == 1)
