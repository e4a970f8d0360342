"""Analyses of the scored table beyond the three published reports: segments, threshold
sweeps, score curves, score quantiles and a fast approximate AUC."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import REPORT_METRICS, MonitorConfig
from ..operators.metrics import Roles, curve_points, evaluate, score_bucket

SEGMENT_DIMENSIONS = ("product_type", "state", "payment_method", "status", "issued")

# Resolution of the approximate-AUC histogram: buckets per power of two of the score, so the
# relative width of a bucket is about 0.004%.
HISTOGRAM_PER_OCTAVE = 1 << 14

# Thresholds of the sweep: 0.01, 0.02, ..., 0.20.
SWEEP_THRESHOLDS = tuple(k / 100 for k in range(1, 21))


def segment_entries(dimensions: Sequence[str]) -> Column:
    """An array with the row's (dimension, segment) entry for each dimension."""
    return F.array(
        *[
            F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("segment"))
            for d in dimensions
        ]
    )


def segment_metrics(
    scored: DataFrame,
    config: MonitorConfig,
    dimensions: Sequence[str] = SEGMENT_DIMENSIONS,
    metrics: Sequence[str] = REPORT_METRICS,
) -> DataFrame:
    """Metrics per (dimension, segment value) for several dimensions in one grouped pass.

    Each row is expanded to one entry per dimension, so every dimension's segments partition
    the whole table; a NULL value forms its own segment.
    """
    keep = [config.label, config.prediction, config.score, config.amount]
    expanded = scored.select(*keep, F.inline(segment_entries(dimensions)))
    return evaluate(expanded, ["dimension", "segment"], ["rows", *metrics], Roles.of(config))


def threshold_sweep(
    scored: DataFrame, config: MonitorConfig, thresholds: Sequence[float] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Confusion counts, precision, recall and F1 at each threshold (flag when score > t),
    from a single aggregate over the scored rows."""
    s = F.col(config.score)
    pos = F.col(config.label) == 1
    sums = []
    for i, t in enumerate(thresholds):
        flagged = s > F.lit(t)
        sums += [
            F.count_if(pos & flagged).alias(f"tp{i}"),
            F.count_if(~pos & flagged).alias(f"fp{i}"),
            F.count_if(pos & ~flagged).alias(f"fn{i}"),
            F.count_if(~pos & ~flagged).alias(f"tn{i}"),
        ]
    wide = scored.agg(*sums)
    rows = F.array(
        *[
            F.struct(
                F.lit(t).alias("threshold"),
                F.col(f"tp{i}").alias("tp"),
                F.col(f"fp{i}").alias("fp"),
                F.col(f"fn{i}").alias("fn"),
                F.col(f"tn{i}").alias("tn"),
            )
            for i, t in enumerate(thresholds)
        ]
    )

    def ratio(num, den):
        return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))

    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return wide.select(F.inline(rows)).select(
        "threshold", "tp", "fp", "fn", "tn",
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"),
        ratio(2 * tp, 2 * tp + fp + fn).alias("f1score"),
    )


def roc_points(scored: DataFrame, config: MonitorConfig) -> DataFrame:
    """One ROC point per distinct score; no rows unless both classes are present."""
    pts = curve_points(scored, Roles.of(config))
    return pts.where((F.col("positives") > 0) & (F.col("negatives") > 0)).select(
        "threshold",
        (F.col("fp") / F.col("negatives")).alias("fpr"),
        (F.col("tp") / F.col("positives")).alias("tpr"),
    )


def pr_points(scored: DataFrame, config: MonitorConfig) -> DataFrame:
    """One precision-recall point per distinct score; no rows without positives."""
    pts = curve_points(scored, Roles.of(config))
    return pts.where(F.col("positives") > 0).select(
        "threshold",
        "tp",
        "fp",
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        (F.col("tp") / F.col("positives")).alias("recall"),
    )


def score_quantiles(
    scored: DataFrame, config: MonitorConfig, probabilities=(0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate score quantiles per bucket (rank error at most n / accuracy)."""
    q = F.percentile_approx(F.col(config.score), list(probabilities), accuracy)
    names = [f"p{round(p * 100):d}" for p in probabilities]
    return (
        scored.groupBy(config.bucket)
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(config.bucket, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
        .orderBy(config.bucket)
    )


def approximate_auc(scored: DataFrame, config: MonitorConfig) -> DataFrame:
    """ROC AUC and average precision from a bounded histogram of scores.

    Scores are reduced to the monotone buckets of the exact algorithm; pairs inside one bucket
    count as ties.  The histogram has at most a few thousand rows per power of two of the score
    range whatever the data size, so the running sums run on a small table.  Positives and
    negatives are exact.  The error is bounded by the share of positive-negative pairs that
    share a bucket (relative score differences below about 0.004%).
    """
    y = F.col(config.label) == 1
    hist = scored.groupBy(score_bucket(F.col(config.score), HISTOGRAM_PER_OCTAVE).alias("_s")).agg(
        F.count_if(y).alias("_pos"), F.count_if(~y).alias("_neg")
    )
    w = Window.orderBy(F.col("_s").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.withColumn("_tp", F.sum("_pos").over(w)).withColumn("_fp", F.sum("_neg").over(w))
    agg = cum.agg(
        F.sum("_pos").alias("positives"),
        F.sum("_neg").alias("negatives"),
        F.sum(F.col("_neg").cast("decimal(38,0)") * (2 * F.col("_tp") - F.col("_pos"))).alias("_roc"),
        F.sum(F.when(F.col("_pos") > 0, F.col("_pos").cast("double") * F.col("_tp") / (F.col("_tp") + F.col("_fp")))).alias("_pr"),
    )
    p, n = F.col("positives"), F.col("negatives")
    return agg.select(
        F.when((p > 0) & (n > 0), F.col("_roc").cast("double") / (2.0 * p.cast("double") * n.cast("double"))).alias("auc_roc"),
        F.when(p > 0, F.col("_pr") / p.cast("double")).alias("auc_pr"),
        F.coalesce(p, F.lit(0)).cast("long").alias("positives"),
        F.coalesce(n, F.lit(0)).cast("long").alias("negatives"),
    )
