"""The weekly report as it stood on earlier days.

Labels and decisions keep arriving long after a loan was made, so a report computed today says
something else about an old week than the report of that time did.  All earlier reports are computed
in one pass.  A decision counts in the snapshots from its own time until the next decision that
replaces it, and a fraud label from its first reason on.  So each loan gives a few rows, each with
the range of snapshots that it holds for.  These are first added up per week and score, and only the
sums are repeated for every snapshot in their range.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import REPORT_METRICS, MonitorConfig
from ..functions.time import after_launch, bucket_of, midnight
from ..operators.latest import latest_per_key
from ..operators.metrics import Roles, evaluate_cells, rollup_cells, score_cells
from ..operators.skew import hot_keys, salted_join
from ..sources.tables import Sources
from . import base as B


def month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    """The first day of each month from ``first`` to ``last``."""
    months = range(first.year * 12 + first.month - 1, last.year * 12 + last.month)
    return [d for m in months if first <= (d := dt.date(m // 12, m % 12 + 1, 1)) <= last]


def first_snapshot(time: Column, days: Sequence[dt.date]) -> Column:
    """The position of the first day that starts after ``time``; their number if none does."""
    return F.size(F.filter(F.array(*map(F.lit, days)), lambda d: midnight(d) <= time))


def decisions_by_snapshot(decisions: DataFrame, config: MonitorConfig, days: Sequence[dt.date]) -> DataFrame:
    """Per application the decisions that were its latest in some snapshot, with their scores and
    the first and last snapshot (``shown``, ``until``)."""
    timed = B.decision_times(
        B.decisions_since_launch(decisions, config).withColumn("shown", first_snapshot(F.col("created_at"), days)),
        config, "shown",
    )
    latest = latest_per_key(
        timed.where(F.col("shown") < len(days)), ["customer_application_id", "shown"],
        ["decision_time", "decision_id"], ["model_scores"],
    )
    following = F.lead("shown").over(Window.partitionBy("customer_application_id").orderBy("shown"))
    return B.with_scores(latest.withColumn("until", F.coalesce(following, F.lit(len(days))) - 1), config)


def first_reasons(customers: DataFrame, reasons: DataFrame) -> DataFrame:
    """Every customer with the time of the first fraud reason, if there is one."""
    first = reasons.groupBy("customer_id").agg(F.min("created_at").alias("fraud_since"))
    return customers.select(F.col("id").alias("customer_id")).join(first, "customer_id", "left")


def scored_spans(sources: Sources, config: MonitorConfig, days: Sequence[dt.date], age: int = 0) -> DataFrame:
    """The scored loans with the range of snapshots, ``from`` to ``to``, in which they had this score
    and label.

    ``days`` ascend.  A loan is left out of snapshots in which it isn't older than ``age`` days.
    """
    event = F.col(config.event_time)
    loans = B.loans_since_launch(sources["loans"], config).withColumnRenamed("id", "loan_id")
    applications = sources["customer_applications"].select(F.col("id").alias("customer_application_id"))
    decided = loans.join(applications, "customer_application_id").join(
        decisions_by_snapshot(sources["fraud_decisions"], config, days), "customer_application_id"
    )
    since = after_launch(event, config.model_start)
    counts = B.with_event_time(sources["loans"], config).where(since).groupBy("customer_id").count()
    rows = salted_join(
        decided.where(F.col("decision_time") >= event),
        first_reasons(sources["customers"], sources["customer_fraud_reasons"]),
        "customer_id", hot_keys(counts, "customer_id"), row_id="loan_id",
    )
    start = F.greatest("shown", first_snapshot(event + F.make_dt_interval(F.lit(age)), days))
    fraud = F.when(F.col("fraud_since").isNull(), len(days)).otherwise(first_snapshot(F.col("fraud_since"), days))
    spans = F.array(
        F.struct(start.alias("from"), F.least(F.col("until"), fraud - 1).alias("to"), F.lit(0).alias(config.label)),
        F.struct(F.greatest(start, fraud).alias("from"), F.col("until").alias("to"), F.lit(1).alias(config.label)),
    )
    spread = rows.select(
        bucket_of(event, config.grain).alias(config.bucket), F.col("score").alias(config.score), config.amount,
        F.inline(spans),
    )
    return B.score_loans(spread.where(F.col("from") <= F.col("to")), config)


def per_snapshot(sums: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """``sums`` once for every snapshot in their range, with its day as ``as_of``."""
    shown = F.slice(F.array(*map(F.lit, days)), F.col("from") + 1, F.col("to") - F.col("from") + 1)
    return sums.withColumn("as_of", F.explode(shown)).drop("from", "to")


def report_history(sources: Sources, config: MonitorConfig, days: Sequence[dt.date]) -> DataFrame:
    """The ten metrics per day of ``days`` (ascending) and bucket, from what was recorded before
    that day."""
    cells = score_cells(scored_spans(sources, config, days), [config.bucket, "from", "to"], Roles.of(config))
    by = ["as_of", config.bucket]
    return evaluate_cells(rollup_cells(per_snapshot(cells, days), by), by, REPORT_METRICS).orderBy(*by)
