"""The loan-level monitoring table and the scored table.

The base table has one row per loan created after launch: its issued flag, the customer's
fraud labels and the model scores of the application's latest fraud decision made at or after
the loan.  The scored table keeps the loans with a usable score and thresholds it.

The latest qualifying decision is found without a loan-by-decision join: a decision made at
or after the loan that is the latest of them is the latest decision of the whole application,
provided that one is not older than the loan.  So decisions are reduced to one row per
application with a grouped maximum (partially aggregated before the shuffle, which also
absorbs an application that is re-scored constantly), only those winners have their JSON
parsed, and the result joins the loans one-to-one on the application id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..config import MonitorConfig
from ..functions import scores as S
from ..functions.time import after_launch, bucket_of, parse_time, shift_zone
from ..operators.flags import customer_flags
from ..operators.latest import chosen_if, latest_per_key
from ..operators.skew import hot_keys, salted_join
from ..sources.tables import Sources

BASE_COLUMNS = (
    "loan_id",
    "created_date",
    "created_week",
    "status",
    "issued",
    "high_confidence_fraud_indicator",
    "suspected_fraud",
    "score_5_old",
    "score_5_new",
    "score_5",
    "state",
    "payment_method",
    "loan_amount",
    "product_type",
)


def base_columns(config: MonitorConfig) -> list[str]:
    """The published columns under the names that ``config`` gives to its column roles."""
    renamed = {
        "created_date": config.event_time, "created_week": config.bucket, "score_5": config.score,
    }
    return [renamed.get(c, c) for c in BASE_COLUMNS]


LOAN_COLUMNS = (
    "id",
    "customer_application_id",
    "customer_id",
    "created_date",
    "loan_processing_start_time",
    "status",
    "state",
    "payment_method",
    "loan_amount",
    "amount_cents",
)


def distinct_loans(loans: DataFrame) -> DataFrame:
    """Loans with repeated load rows removed (copies of a loan are identical rows)."""
    return loans.select(*LOAN_COLUMNS).distinct()


def with_event_time(loans: DataFrame, config: MonitorConfig) -> DataFrame:
    """``loans`` with the configured event time as a timestamp, if it arrives as text."""
    if isinstance(loans.schema[config.event_time].dataType, StringType):
        return loans.withColumn(config.event_time, parse_time(F.col(config.event_time)))
    return loans


def loans_since_launch(loans: DataFrame, config: MonitorConfig) -> DataFrame:
    """Distinct loans whose event time is strictly after launch; NULL times are left out.

    Copies are removed with a partial aggregate before the shuffle, so even a loan delivered
    millions of times costs one row per task.  (Hashing on the application id first would save
    the later shuffle for the application joins, but would send every copy of a loan to one
    task.)
    """
    kept = [c for c in loans.columns if c in (*LOAN_COLUMNS, config.event_time)]
    since = after_launch(F.col(config.event_time), config.model_start)
    return with_event_time(loans, config).where(since).select(*kept).distinct()


def decisions_since_launch(decisions: DataFrame, config: MonitorConfig) -> DataFrame:
    """Decisions that can belong to a loan created after launch: older ones precede every loan.

    The test reads the stored time, so that it reaches the scan; a day is allowed for shifted zones.
    """
    margin = dt.timedelta(days=1 if config.decision_tz else 0)
    return decisions.where(after_launch(F.col("created_at"), config.model_start - margin))


def decision_times(decisions: DataFrame, config: MonitorConfig, *carry: str) -> DataFrame:
    """Decisions with the time they are ranked and matched on, optionally zone-shifted, and the
    columns ``carry``."""
    t = F.col("created_at")
    if config.decision_tz is not None:
        t = shift_zone(t, *config.decision_tz)
    return decisions.select(
        F.col("id").alias("decision_id"),
        "customer_application_id",
        t.alias("decision_time"),
        "model_scores",
        *carry,
    )


def with_scores(df: DataFrame, config: MonitorConfig, text: str = "model_scores") -> DataFrame:
    """Add scores from the JSON in ``text``: score_retired, score_old (preferred key), score_new
    (first score of the other keys) and score (the first of all keys)."""
    parsed = S.parse_scores(F.col(text))
    preferred, *others = config.score_keys
    out = df.withColumn("_scores_v", parsed)
    v = F.col("_scores_v")
    out = out.withColumns(
        {
            "score_retired": S.key_score(v, config.retired_key),
            "score_old": S.key_score(v, preferred),
            "score_new": S.first_score([S.key_score(v, key) for key in others]),
        }
    )
    return out.withColumn("score", S.first_score([F.col("score_old"), F.col("score_new")])).drop(
        "_scores_v"
    )


def latest_decisions(decisions: DataFrame, config: MonitorConfig) -> DataFrame:
    """One row per application: its latest decision (ties to the highest id) and scores."""
    latest = latest_per_key(
        decision_times(decisions, config),
        "customer_application_id",
        ["decision_time", "decision_id"],
        ["model_scores"],
    )
    return with_scores(latest, config).drop("model_scores")


def attach_latest_decision(loans: DataFrame, latest: DataFrame, event_time: str) -> DataFrame:
    """Join each loan to its application's latest decision if that is at or after the loan.

    Adds decision_id, decision_time, score_old, score_new, score (NULL without a qualifying
    decision) and has_decisions (whether the application has any decision at all).
    """
    joined = loans.join(latest, "customer_application_id", "left")
    ok = F.col("decision_time") >= F.col(event_time)
    cols = {
        c: chosen_if(ok, F.col(c))
        for c in ("decision_id", "decision_time", "score_retired", "score_old", "score_new", "score")
    }
    cols["has_decisions"] = F.col("decision_id").isNotNull()
    return joined.withColumns(cols)


def latest_decision_per_loan(sources: Sources, config: MonitorConfig) -> DataFrame:
    """For each loan since launch: the chosen decision and its scores."""
    loans = loans_since_launch(sources["loans"], config).select(
        F.col("id").alias("loan_id"), "customer_application_id", config.event_time
    )
    latest = latest_decisions(decisions_since_launch(sources["fraud_decisions"], config), config)
    return attach_latest_decision(loans, latest, config.event_time).select(
        "loan_id", "decision_id", "decision_time", "score_old", "score_new", "score"
    )


def monitored_loans(sources: Sources, config: MonitorConfig, all_decisions: bool = True) -> DataFrame:
    """The base table with its working columns.

    Without ``all_decisions`` those made before launch are not read; ``has_decisions`` then leaves
    them out.

    One row per loan since launch whose application and customer exist.  Besides the
    published columns it keeps customer_application_id, customer_id, amount_cents,
    confirmed_logs, score_retired, decision_id, decision_time and has_decisions for audits and
    variants.
    """
    loans = loans_since_launch(sources["loans"], config).withColumnRenamed("id", "loan_id")
    apps = sources["customer_applications"].select(
        F.col("id").alias("customer_application_id"), "product_type"
    )
    decisions = sources["fraud_decisions"]
    latest = latest_decisions(decisions if all_decisions else decisions_since_launch(decisions, config), config)
    flags = customer_flags(
        sources["customers"], sources["customer_fraud_reasons"], sources["confirmed_fraud_logs"]
    )
    # One customer may hold a large share of all loans: the flag join spreads such customers
    # over salted partitions (see operators.skew).
    loan_counts = (
        with_event_time(sources["loans"], config)
        .where(after_launch(F.col(config.event_time), config.model_start))
        .groupBy("customer_id")
        .count()
    )
    rows = salted_join(
        attach_latest_decision(
            loans.join(apps, "customer_application_id", "inner"), latest, config.event_time
        ),
        flags,
        "customer_id",
        hot_keys(loan_counts, "customer_id"),
        row_id="loan_id",
    )
    event = F.col(config.event_time)
    issued = F.when(F.col("status").isin(*config.issued_statuses), 1).otherwise(0)
    out = rows.select(
        "loan_id",
        "customer_application_id",
        "customer_id",
        event.alias(config.event_time),
        bucket_of(event, config.grain).alias(config.bucket),
        "status",
        issued.alias("issued"),
        "high_confidence_fraud_indicator",
        "suspected_fraud",
        "confirmed_logs",
        "score_retired",
        F.col("score_old").alias("score_5_old"),
        F.col("score_new").alias("score_5_new"),
        F.col("score").alias(config.score),
        "state",
        "payment_method",
        "loan_amount",
        "amount_cents",
        "product_type",
        "decision_id",
        "decision_time",
        "has_decisions",
    )
    return log_copies(out) if config.keep_log_duplicates else out


def base_table(sources: Sources, config: MonitorConfig) -> DataFrame:
    """The published base table: one row per monitored loan."""
    return monitored_loans(sources, config, all_decisions=False).select(*base_columns(config))


def score_loans(df: DataFrame, config: MonitorConfig) -> DataFrame:
    """Keep rows with a usable score (not NULL, not NaN) and add the 0/1 prediction.

    The NaN test must come first: NaN sorts above every number in Spark, so it would pass a
    threshold.
    """
    s = F.col(config.score)
    return df.where(S.is_usable(s)).withColumn(
        config.prediction, (s > F.lit(config.threshold)).cast("int")
    )


def scored_loans(sources: Sources, config: MonitorConfig) -> DataFrame:
    """Scored table with working columns (see :func:`monitored_loans`)."""
    return score_loans(monitored_loans(sources, config, all_decisions=False), config)


def scored_table(sources: Sources, config: MonitorConfig) -> DataFrame:
    return scored_loans(sources, config).select(*base_columns(config), config.prediction)


def log_copies(df: DataFrame) -> DataFrame:
    """Repeat each loan once per confirmed fraud log of its customer (at least once).

    This is what a plain join to the confirmed-log table does; metrics should prefer the
    ``confirmed_logs`` count as a row weight instead of materialising the copies.
    """
    copies = F.greatest(F.col("confirmed_logs"), F.lit(1))
    return df.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), copies))).drop("_copy")


def log_weight(df: DataFrame, name: str = "log_weight") -> DataFrame:
    return df.withColumn(name, F.greatest(F.col("confirmed_logs"), F.lit(1).cast("long")))
