"""The score cut: what risk a score stands for, and whether choosing the cut anew each month would pay."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import MonitorConfig
from ..functions.time import bucket_of
from ..session import materialize
from ..sources.tables import Sources
from .base import scored_loans
from .history import per_snapshot, scored_spans

# The cuts to choose from, in hundredths.
STEPS = range(1, 100)
# How old a loan must be before its label says much.
LABEL_AGE = 60
# Scores beyond this are fitted as one, because the fit takes differences of scores.
LARGEST = 1e300


def score_calibration(scored: DataFrame, config: MonitorConfig) -> DataFrame:
    """Per distinct score: the fraud probability that the loans show, never falling as scores rise.

    This is the isotonic least-squares fit.  It reads one row per distinct score.  Spark pools them
    on the executors; the driver gets only the steps of the fitted curve, whose fraud shares all
    differ.  As the loans of all steps add up to N, there can't be more than about N ** (2/3) steps.
    """
    counts = scored.groupBy(F.col(config.score).alias("score")).agg(
        F.count(F.lit(1)).alias("loans"), F.count_if(F.col(config.label) == 1).alias("positives")
    )
    counts = materialize(counts)
    if counts.isEmpty():
        return counts.withColumn("fraud_probability", F.lit(None).cast("double"))
    points = counts.withColumns(
        {
            "_score": F.greatest(F.least("score", F.lit(LARGEST)), F.lit(-LARGEST)),
            "_share": F.col("positives") / F.col("loans"),
            "_weight": F.col("loans").cast("double"),
        }
    )
    curve = IsotonicRegression(
        featuresCol="_score", labelCol="_share", weightCol="_weight", predictionCol="fraud_probability"
    )
    fitted = curve.fit(points).transform(points)
    return fitted.select("score", "loans", "positives", "fraud_probability")


def steps_below(score: Column) -> Column:
    """How many of the cuts lie strictly below ``score``; it is flagged by these and no others."""
    return F.size(F.filter(F.array(*[F.lit(k / 100) for k in STEPS]), lambda cut: cut < score))


def counts_by_step(scored: DataFrame, config: MonitorConfig, *by: str) -> DataFrame:
    """Loans with and without fraud per group and number of cuts below their score."""
    fraud = F.col(config.label) == 1
    return scored.groupBy(*by, steps_below(F.col(config.score)).alias("step")).agg(
        F.count_if(fraud).alias("fraud"), F.count_if(~fraud).alias("clean")
    )


def best_steps(counts: DataFrame, by: str, fixed: int) -> DataFrame:
    """Per group of ``by`` the cut with the best F1 (ties: the lowest); ``fixed`` without fraud."""
    flagged = counts.withColumn("cut", F.explode(F.sequence(F.lit(0), F.col("step"))))
    sums = flagged.groupBy(by, "cut").agg(F.sum("fraud").alias("tp"), F.sum("clean").alias("fp"))
    # Cut 0 stands for all loans.
    everything = sums.where("cut = 0").select(by, F.col("tp").alias("frauds"))
    f1 = F.col("tp") * 2 / (F.col("tp") + F.col("fp") + F.col("frauds"))
    tried = sums.join(everything, by).where("frauds > 0").withColumn("f1", F.when(F.col("cut") > 0, f1))
    best = F.max(F.when(F.col("cut") > 0, F.struct("f1", (-F.col("cut")).alias("lowest"))))
    chosen = tried.groupBy(by).agg(best.alias("best")).select(by, F.coalesce(-F.col("best.lowest"), F.lit(1)).alias("cut"))
    return everything.select(by).join(chosen, by, "left").fillna(fixed, ["cut"])


def threshold_backtest(sources: Sources, config: MonitorConfig, months: Sequence[dt.date]) -> DataFrame:
    """Per month: the cut that was best on what was known when it began, and how it then did against
    the configured one.

    A month's past are the loans at least ``LABEL_AGE`` days old, with the scores and labels that they
    had at its first midnight.  All pasts are counted in one pass, and after the first counts there
    are at most 100 rows per month.
    """
    fixed = round(config.threshold * 100)
    if fixed / 100 != config.threshold:
        raise ValueError("the configured threshold must be in whole hundredths")
    past = counts_by_step(scored_spans(sources, config, months, LABEL_AGE), config, "from", "to")
    chosen = best_steps(per_snapshot(past, months).withColumnRenamed("as_of", "month"), "month", fixed)
    month = bucket_of(F.col(config.event_time), "month")
    scored = scored_loans(sources, config).withColumn("month", month).where(F.col("month").isin(list(months)))
    judged = counts_by_step(scored, config, "month").join(chosen, "month", "left").fillna(fixed, ["cut"])

    def flagged(kind: str, cut: Column) -> Column:
        return F.sum(F.when(F.col("step") >= cut, F.col(kind)).otherwise(0))

    def ratio(part: Column, whole: Column) -> Column:
        return F.coalesce(F.try_divide(part.cast("double"), whole.cast("double")), F.lit(0.0))

    sums = judged.groupBy("month", "cut").agg(
        F.sum("fraud").alias("frauds"), F.sum(F.col("fraud") + F.col("clean")).alias("loans"),
        flagged("fraud", F.col("cut")).alias("tp"), flagged("clean", F.col("cut")).alias("fp"),
        flagged("fraud", F.lit(fixed)).alias("tp_fixed"), flagged("clean", F.lit(fixed)).alias("fp_fixed"),
    )
    tp, fp, frauds = F.col("tp"), F.col("fp"), F.col("frauds")
    return sums.select(
        "month", (F.col("cut") / 100).alias("threshold"), "loans",
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, frauds).alias("recall"),
        ratio(2 * tp, tp + fp + frauds).alias("f1score"),
        ratio(2 * F.col("tp_fixed"), F.col("tp_fixed") + F.col("fp_fixed") + frauds).alias("f1score_fixed"),
    ).orderBy("month")
