"""What fraud labels tell about single loans: the frauds that were missed, and how late labels come."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import MonitorConfig
from ..functions import scores as S
from ..functions.time import midnight
from ..operators.skew import hot_keys, salted_join
from ..session import materialize
from ..sources.tables import Sources
from .base import with_scores

# Letters with their combining marks, and decimal digits, of any script.
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def with_first_reason(loans: DataFrame, sources: Sources, how: str = "inner") -> DataFrame:
    """``loans`` with ``_reason``: the customer's earliest fraud reason (ties to the lowest id).

    Loans without a reason stay only if ``how`` is ``left``."""
    first = sources["customer_fraud_reasons"].groupBy("customer_id").agg(
        F.min(F.struct("created_at", "id", "customer_fraud_reason_type_id")).alias("_reason")
    )
    hot = hot_keys(sources["loans"].groupBy("customer_id").count(), "customer_id")
    return salted_join(loans, first, "customer_id", hot, row_id="loan_id", how=how)


def days_until(late: str) -> Column:
    """The days, rounded up, of the interval in column ``late``; 0 if it is negative."""
    whole = F.extract(F.lit("DAY"), F.col(late))
    days = whole + (F.col(late) > F.make_dt_interval(whole)).cast("int")
    return F.when(F.col(late).isNotNull(), F.greatest(days, F.lit(0)))


def missed_fraud_cases(scored: DataFrame, sources: Sources, config: MonitorConfig) -> DataFrame:
    """Fraud loans that the model let through, each with its customer's first fraud reason and the
    highest score that any decision gave to its application."""
    missed = materialize(scored.where((F.col(config.label) == 1) & (F.col(config.prediction) == 0)))
    score = F.col("score")
    # Few loans are missed, so only their applications' decisions are parsed.
    decisions = sources["fraud_decisions"].select("customer_application_id", "model_scores")
    highest = (
        with_scores(decisions.join(missed, "customer_application_id", "left_semi"), config)
        .where(S.is_usable(score))
        .groupBy("customer_application_id")
        .agg(F.max(score).alias("highest_score"))
    )
    types = sources["fraud_reason_types"].select(F.col("id").alias("_type"), F.col("name").alias("first_reason"))
    cases = with_first_reason(missed, sources).withColumn("_type", F.col("_reason.customer_fraud_reason_type_id"))
    return cases.join(highest, "customer_application_id", "left").join(types, "_type", "left").select(
        "loan_id",
        config.event_time,
        "loan_amount",
        config.score,
        "first_reason",
        F.col("_reason.created_at").alias("first_reason_time"),
        "highest_score",
    )


def label_maturity_curve(scored: DataFrame, sources: Sources, config: MonitorConfig) -> DataFrame:
    """Per number of days after loan creation: the fraud loans whose label was recorded by then.

    Loans are counted by the day their label came, so the running sum reads one row per day.
    """
    labelled = with_first_reason(scored.where(F.col(config.label) == 1), sources)
    late = F.col("_reason.created_at") - F.col(config.event_time)
    counts = (
        labelled.select(late.alias("_late"))
        .groupBy(days_until("_late").alias("_day"))
        .agg(F.count(F.lit(1)).alias("_new"))
    )
    by_day = Window.orderBy("_day")
    so_far = F.sum("_new").over(by_day)
    total = F.sum("_new").over(Window.partitionBy())
    # Each row also stands for the days without new labels since the row before it.
    after = F.coalesce(F.lag("_day").over(by_day) + 1, F.lit(0))
    filled = counts.select("_day", "_new", so_far.alias("_sum"), total.alias("_all"), after.alias("_from")).select(
        "*", F.explode(F.sequence("_from", "_day")).alias("days")
    )
    recorded = F.when(F.col("days") == F.col("_day"), F.col("_sum")).otherwise(F.col("_sum") - F.col("_new"))
    return filled.select(
        "days", recorded.alias("recorded_loans"), (recorded / F.col("_all")).alias("share")
    ).orderBy("days")


def label_delay(scored: DataFrame, sources: Sources, config: MonitorConfig) -> DataFrame:
    """The share of loans labelled as fraud within N days, estimated for all loans.

    Young loans haven't been watched long enough to show late labels.  So each counts only for the
    days it has been watched (the Kaplan-Meier estimate): per day, ``labelled`` of the ``at_risk``
    loans get their label, and the shares that stay without one are multiplied.  ``completeness``
    compares the share with that of the last day.
    """
    end, event = midnight(config.as_of), F.col(config.event_time)
    loans = with_first_reason(scored.where(event < end), sources, "left")
    watched = F.extract(F.lit("DAY"), F.col("_age"))
    timed = loans.select((end - event).alias("_age"), (F.col("_reason.created_at") - event).alias("_late"))
    last = timed.select(watched.alias("_watched"), days_until("_late").alias("_label"))
    known = F.coalesce(F.col("_label") <= F.col("_watched"), F.lit(False))
    leaving = last.groupBy(F.when(known, F.col("_label")).otherwise(F.col("_watched")).alias("days")).agg(
        F.count(F.lit(1)).alias("_gone"), F.count_if(known).alias("labelled")
    )
    counts = materialize(leaving)  # one row per day, as are all that follow
    days = counts.agg(F.max("days").alias("_last")).where("_last IS NOT NULL")
    every = days.select(F.explode(F.sequence(F.lit(0), F.col("_last").cast("int"))).alias("days")).join(counts, "days", "left")
    every = every.fillna(0, ["_gone", "labelled"])
    onward = Window.orderBy("days").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    risk = every.withColumn("at_risk", F.sum("_gone").over(onward))
    stay = F.product(1 - F.col("labelled") / F.col("at_risk")).over(Window.orderBy("days"))
    shares = risk.withColumn("share", 1 - stay)
    final = F.last("share").over(onward)
    return shares.select(
        "days", "at_risk", "labelled", "share", F.when(final > 0, F.col("share") / final).alias("completeness")
    ).orderBy("days")


def noted_words(sources: Sources) -> DataFrame:
    """Every analyst's note on a customer as ``note_id``, ``customer_id`` and its distinct ``words``."""
    reasons = sources["customer_fraud_reasons"].select("id", "customer_id", F.col("detail").alias("_text"))
    logs = sources["confirmed_fraud_logs"].select("id", "customer_id", F.col("note").alias("_text"))
    notes = reasons.unionByName(logs).where(F.col("_text").isNotNull())
    words = F.array_distinct(F.regexp_extract_all(F.lower("_text"), F.lit(WORD), F.lit(0)))
    return notes.select(F.col("id").alias("note_id"), "customer_id", words.alias("words"))


def missed_fraud_words(scored: DataFrame, sources: Sources, config: MonitorConfig) -> DataFrame:
    """Per word of the analysts' notes: fraudulent customers with it whom the model missed at least
    once, those whom it always caught, and the log odds ratio between the two.

    Above 0 the word is more typical of missed fraud.  Half a customer is added to every count, so
    rare words have finite odds.
    """
    missed = F.max(F.col(config.prediction) == 0)
    # One row per fraudulent customer.
    customers = materialize(
        scored.where(F.col(config.label) == 1).groupBy("customer_id").agg(missed.alias("missed"))
    )
    notes = noted_words(sources)
    hot = hot_keys(notes.groupBy("customer_id").count(), "customer_id")
    known = salted_join(notes, customers, "customer_id", hot, row_id="note_id")
    once = known.select("customer_id", "missed", F.explode("words").alias("word")).distinct()
    counts = once.groupBy("word").agg(
        F.count_if("missed").alias("missed_customers"), F.count_if(~F.col("missed")).alias("caught_customers")
    )
    totals = customers.agg(F.struct(F.count_if("missed").alias("m"), F.count_if(~F.col("missed")).alias("c"))).scalar()
    log_odds = lambda with_it, all_: F.ln((F.col(with_it) + 0.5) / (all_ - F.col(with_it) + 0.5))
    odds = log_odds("missed_customers", totals["m"]) - log_odds("caught_customers", totals["c"])
    return counts.withColumn("log_odds", odds)
