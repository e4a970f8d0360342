"""Existence flags of customers.

A customer is suspected fraud when any fraud reason is recorded against them, at any time, and
high-confidence fraud when their indicator is true or an analyst confirmed fraud.  Both tests
are counts per customer, aggregated before the join so that a customer with many reasons or
logs never multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_per(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("customer_id")).agg(
        F.count(F.lit(1)).alias(name)
    )


def customer_flags(customers: DataFrame, reasons: DataFrame, logs: DataFrame) -> DataFrame:
    """One row per customer: suspected and high-confidence flags with their evidence counts.

    Columns: customer_id, suspected_fraud, high_confidence_fraud_indicator, reason_count,
    confirmed_logs.  Reasons and logs of unknown customers are ignored.
    """
    reason_counts = count_per(reasons, "customer_id", "reason_count")
    log_counts = count_per(logs, "customer_id", "confirmed_logs")
    base = customers.select(
        F.col("id").alias("customer_id"),
        F.col("high_confidence_fraud_indicator").alias("_indicator"),
    )
    joined = base.join(reason_counts, "customer_id", "left").join(log_counts, "customer_id", "left")
    reason_count = F.coalesce(F.col("reason_count"), F.lit(0).cast("long"))
    confirmed = F.coalesce(F.col("confirmed_logs"), F.lit(0).cast("long"))
    high = F.coalesce(F.col("_indicator"), F.lit(False)) | (confirmed > 0)
    return joined.select(
        "customer_id",
        (reason_count > 0).cast("int").alias("suspected_fraud"),
        high.cast("int").alias("high_confidence_fraud_indicator"),
        reason_count.alias("reason_count"),
        confirmed.alias("confirmed_logs"),
    )
