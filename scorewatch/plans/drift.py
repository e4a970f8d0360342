"""Drift of the score distribution, which shows before any label is known, and of the metrics."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import REPORT_METRICS, MonitorConfig
from ..operators.metrics import cumulative_cells
from ..session import materialize

BINS = 10
# Stands for an empty bin's share, whose logarithm would be infinite.
EMPTY_SHARE = 0.0001

# A series without a shift stays below this cumulative-sum statistic in about 95% of cases.
SHIFT_LIMIT = 1.358
# Statistics this close count as equal.
SAME_STATISTIC = 1e-9


def score_psi(scored: DataFrame, config: MonitorConfig, baseline_days: int = 60) -> DataFrame:
    """Population stability index of each bucket's scores against the days after launch.

    The bins are the exact tenths of the baseline scores.  Scores are first reduced to counts per
    distinct score, whose running sum is spread over score ranges like that of the AUCs.
    """
    end = dt.datetime.combine(config.model_start, dt.time()) + dt.timedelta(days=baseline_days)
    early = (F.col(config.event_time) < F.lit(end).cast("timestamp_ntz")).alias("_early")
    cells = materialize(
        scored.groupBy(config.bucket, early, F.col(config.score).alias("_s")).agg(F.count(F.lit(1)).alias("_pos"))
    )
    baseline = cells.where("_early").groupBy("_s").agg(F.sum("_pos").alias("_pos"), F.lit(0).cast("long").alias("_neg"))
    size = baseline.agg(F.sum("_pos")).scalar()
    ranked = cumulative_cells(baseline, []).select("_s", (F.col("_pos") - F.col("_tp_cum")).alias("_up_to"))
    # Rows with at most this score: all rows less those above it.
    ranked = ranked.withColumn("_up_to", F.col("_up_to") + size).withColumn("_size", size)
    cuts = ranked.agg(
        F.array(*[F.min(F.when(BINS * F.col("_up_to") >= k * F.col("_size"), F.col("_s"))) for k in range(1, BINS)])
    ).scalar()
    place = F.size(F.filter("_cuts", lambda cut: F.col("_s") > cut))
    counts = [F.sum(F.when(F.col("_bin") == i, F.col("_pos")).otherwise(0)) for i in range(BINS)]
    binned = materialize(
        cells.withColumn("_cuts", cuts)
        .withColumn("_bin", place)
        .groupBy(config.bucket, "_early", "_bin")
        .agg(F.sum("_pos").alias("_pos"))
    )

    def shares(column: str):
        n = reduce(add, (F.col(column)[i] for i in range(BINS)))
        return [F.when(F.col(column)[i] == 0, EMPTY_SHARE).otherwise(F.col(column)[i] / n) for i in range(BINS)]

    launch = binned.where("_early").agg(F.array(*counts)).scalar()
    weeks = binned.groupBy(config.bucket).agg(F.array(*counts).alias("_w"), F.sum("_pos").alias("rows"))
    terms = [(w - b) * F.ln(w / b) for w, b in zip(shares("_w"), shares("_b"))]
    return weeks.withColumn("_b", launch).select(config.bucket, "rows", reduce(add, terms).alias("psi")).orderBy(config.bucket)


def drift_onset(series: DataFrame, bucket: str, metrics: Sequence[str] = REPORT_METRICS) -> DataFrame:
    """Per metric: whether its series shifted lastingly, and when.

    The deviations from the mean are added up in time order.  Without a shift their sum stays near
    zero; after a shift it turns back where the new level began.  ``series`` has one row per bucket.
    """
    long = series.select(bucket, *[F.col(m).cast("double").alias(m) for m in metrics])
    long = long.unpivot([bucket], list(metrics), "metric", "x").where("x IS NOT NULL")
    whole, ordered = Window.partitionBy("metric"), Window.partitionBy("metric").orderBy(bucket)
    stats = long.withColumns(
        {
            "away": F.col("x") - F.avg("x").over(whole),
            "spread": F.stddev_pop("x").over(whole) * F.sqrt(F.count("x").over(whole)),
            "varies": F.min("x").over(whole) < F.max("x").over(whole),
            "next": F.lead(bucket).over(ordered),
        }
    )
    summed = F.abs(F.sum("away").over(ordered)) / F.col("spread")
    # The sum over all values says nothing, so the last one gives no statistic.
    tested = stats.withColumn("c", F.when(F.col("varies") & F.col("next").isNotNull(), summed))
    tested = tested.withColumn("top", F.coalesce(F.max("c").over(whole), F.lit(0.0)))
    first = F.min(F.when((F.col("c") >= F.col("top") - SAME_STATISTIC) & (F.col("top") > SHIFT_LIMIT), F.col("next")))
    found = tested.withColumn("start_week", first.over(whole)).groupBy("metric").agg(
        F.max("top").alias("statistic"),
        F.max("start_week").alias("start_week"),
        F.avg(F.when(F.col(bucket) < F.col("start_week"), F.col("x"))).alias("mean_before"),
        F.avg(F.when(F.col(bucket) >= F.col("start_week"), F.col("x"))).alias("mean_after"),
    )
    names = series.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, metrics))).alias("metric"))
    statistic = F.coalesce("statistic", F.lit(0.0))
    return names.join(found, "metric", "left").select(
        "metric", statistic.alias("statistic"), (statistic > SHIFT_LIMIT).alias("drifted"),
        "start_week", "mean_before", "mean_after",
    )
