"""Why a metric changed between two periods: other loans, or other behaviour of the same kind of loans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import MonitorConfig, Period
from ..operators.metrics import Roles, evaluate
from .analysis import SEGMENT_DIMENSIONS, segment_entries
from .reports import dated, rows_of_periods, tag_periods

# Means over loans, so that a period's value is the mean of its segments' values by size.
MEAN_METRICS = ("fraud_rate", "avg_score", "fraudmissed_rate")


def change_drivers(
    scored: DataFrame, config: MonitorConfig, later: Period, earlier: Period,
    dimensions: Sequence[str] = SEGMENT_DIMENSIONS, metrics: Sequence[str] = MEAN_METRICS,
) -> DataFrame:
    """Each segment's part in the change of each metric from ``earlier`` to ``later``.

    ``within_change`` comes from another value within the segment, ``mix_change`` from the segment's
    other share of the loans.  Together, the parts of a dimension's segments are the whole change.  A
    segment that is missing in one period has no change within.  If a period holds no loan at all,
    both are NULL.
    """
    recent = rows_of_periods(scored, config, [later, earlier])
    tagged = tag_periods(dated(recent, config), config, [later, earlier])
    keep = [config.label, config.prediction, config.score, config.amount, "period"]
    spread = tagged.select(*keep, F.inline(segment_entries(dimensions)))
    found = evaluate(spread, ["dimension", "segment", "period"], ["rows", *metrics], Roles.of(config))

    def of(period: Period, value: str):
        return F.max(F.when(F.col("period") == period.name, F.col(value)))

    values = [
        F.struct(F.lit(m).alias("metric"), of(earlier, m).alias("_v0"), of(later, m).alias("_v1")) for m in metrics
    ]
    # From here on there is one row per segment and metric.
    segments = found.groupBy("dimension", "segment").agg(
        F.coalesce(of(earlier, "rows"), F.lit(0)).alias("_n0"), F.coalesce(of(later, "rows"), F.lit(0)).alias("_n1"),
        F.array(*values).alias("_values"),
    )
    known = segments.select("dimension", "segment", "_n0", "_n1", F.inline("_values")).withColumns(
        {"_v0": F.coalesce("_v0", "_v1"), "_v1": F.coalesce("_v1", "_v0")}
    )
    whole = Window.partitionBy("dimension", "metric")
    share = lambda n: F.try_divide(F.col(n), F.sum(n).over(whole))
    shares = known.withColumns({"_w0": share("_n0"), "_w1": share("_n1")})
    total = F.sum(F.col("_w0") * F.col("_v0")).over(whole) + F.sum(F.col("_w1") * F.col("_v1")).over(whole)
    w0, w1, v0, v1 = (F.col(c) for c in ("_w0", "_w1", "_v0", "_v1"))
    return shares.select(
        "metric", "dimension", "segment",
        ((w0 + w1) / 2 * (v1 - v0)).alias("within_change"),
        ((w1 - w0) * ((v0 + v1) / 2 - total / 2)).alias("mix_change"),
    )
