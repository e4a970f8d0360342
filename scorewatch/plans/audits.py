"""Data-quality audits and lookups around the monitoring table.

These explain what the metrics do not show: loans that never reach the base table, loans
without a usable score, decisions whose JSON is unusable, and the state of the raw sources.
Every audit is a grouped count or an anti/semi join; nothing is collected.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import MonitorConfig
from ..functions import scores as S
from ..functions.time import midnight, week_start
from ..operators.flags import customer_flags
from ..operators.latest import latest_per_key
from ..operators.skew import hot_keys, salted_join
from ..sources.tables import SCHEMAS, Sources
from .base import distinct_loans, with_scores

DECISION_COLUMNS = ("id", "customer_application_id", "created_at", "decision", "model_scores")


def distinct_decisions(decisions: DataFrame) -> DataFrame:
    """Decisions with repeated deliveries removed (copies of a decision are identical rows)."""
    return decisions.select(*DECISION_COLUMNS).distinct()


def json_scores(decisions: DataFrame, config: MonitorConfig) -> DataFrame:
    """Per distinct decision: the retired, preferred, fallback and chosen model scores."""
    # Copies are removed after parsing: scores are shuffled, not JSON text.
    return with_scores(decisions, config).select(
        F.col("id").alias("decision_id"),
        "customer_application_id",
        F.col("created_at").alias("decision_time"),
        "score_retired",
        "score_old",
        "score_new",
        "score",
    ).distinct()


def decisions_with_validity(decisions: DataFrame) -> DataFrame:
    """Distinct decisions plus ``valid_json``: whether model_scores is a valid JSON object."""
    return distinct_decisions(decisions).withColumn(
        "valid_json", S.is_json_object(F.col("model_scores"))
    )


def decision_quality(decisions: DataFrame, config: MonitorConfig) -> DataFrame:
    """Per distinct decision: its week and one quality class of its current-model score."""
    text = F.col("model_scores")
    v = F.col("_v")
    score = S.first_score([S.key_score(v, key) for key in config.score_keys])
    has_current_key = reduce(Column.__or__, (S.has_key(v, key) for key in config.score_keys))
    quality = (
        F.when(text.isNull(), "null_text")
        .when(~S.is_json_object(text, v), "invalid_json")
        .when(~has_current_key, "no_current_key")
        .when(F.isnan(score), "nan")
        .when(S.is_finite(score), "usable")
        .otherwise("not_numeric")
    )
    return decisions.withColumn("_v", S.parse_scores(text)).select(
        "id", week_start(F.col("created_at")).alias("decision_week"), quality.alias("quality")
    ).distinct()


def decision_score_quality(decisions: DataFrame, config: MonitorConfig) -> DataFrame:
    return (
        decision_quality(decisions, config)
        .groupBy("decision_week", "quality")
        .agg(F.count(F.lit(1)).alias("decisions"))
    )


def score_key_usage(decisions: DataFrame) -> DataFrame:
    """Per (decision week, model key): decisions carrying the key with a score field, and how
    many of those scores are finite numbers."""
    values = F.try_variant_get(S.parse_scores(F.col("model_scores")), "$", "map<string,variant>")
    entries = F.transform(
        F.map_entries(values),
        lambda e: F.struct(
            e.key.alias("model_key"),
            F.try_variant_get(e.value, "$.score", "variant").isNotNull().alias("has_score"),
            S.is_finite(S.text_to_score(F.try_variant_get(e.value, "$.score", "string"))).alias("numeric"),
        ),
    )
    # Text that isn't a JSON object has no entries, so it drops out here.  Copies of a decision are
    # removed after parsing: keys are shuffled, not JSON text.
    d = decisions.select(
        "id", week_start(F.col("created_at")).alias("decision_week"), F.explode(entries).alias("e")
    )
    return (
        d.select("id", "decision_week", "e.*").where("has_score").distinct()
        .groupBy("decision_week", "model_key")
        .agg(F.count(F.lit(1)).alias("decisions"), F.count_if("numeric").alias("numeric_scores"))
    )


def dropped_loans(sources: Sources, config: MonitorConfig) -> DataFrame:
    """Loans that never reach the base table, with the first structural reason."""
    loans = distinct_loans(sources["loans"]).select(
        F.col("id").alias("loan_id"), "customer_application_id", "customer_id", config.event_time
    )
    apps = sources["customer_applications"].select(
        F.col("id").alias("customer_application_id"), F.lit(True).alias("_has_app")
    )
    customers = sources["customers"].select(
        F.col("id").alias("customer_id"), F.lit(True).alias("_has_customer")
    )
    loan_counts = sources["loans"].groupBy("customer_id").count()
    joined = salted_join(
        loans.join(apps, "customer_application_id", "left"),
        customers,
        "customer_id",
        hot_keys(loan_counts, "customer_id"),
        row_id="loan_id",
        how="left",
    )
    launch = midnight(config.model_start)
    reason = (
        F.when(~F.coalesce(F.col(config.event_time) > launch, F.lit(False)), "before_launch")
        .when(F.col("_has_app").isNull(), "missing_application")
        .when(F.col("_has_customer").isNull(), "missing_customer")
    )
    return joined.select("loan_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def unscored_loan_reasons(monitored: DataFrame, config: MonitorConfig) -> DataFrame:
    """Why each monitored loan without a usable score drops out of the metrics."""
    reason = (
        F.when(~F.col("has_decisions"), "no_decisions")
        .when(F.col("decision_id").isNull(), "only_earlier_decisions")
        .otherwise("latest_decision_unscored")
    )
    return monitored.where(~S.is_usable(F.col(config.score))).select("loan_id", reason.alias("reason"))


def score_coverage(monitored: DataFrame, config: MonitorConfig) -> DataFrame:
    """Per bucket: loans, scored loans, loans without a qualifying decision, and loans whose
    chosen decision has no usable score."""
    usable = S.is_usable(F.col(config.score))
    chosen = F.col("decision_id").isNotNull()
    return (
        monitored.groupBy(config.bucket)
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.count_if(usable).alias("scored"),
            F.count_if(~chosen).alias("no_decision"),
            F.count_if(chosen & ~usable).alias("unusable_score"),
        )
        .withColumn("coverage", F.try_divide(F.col("scored").cast("double"), F.col("loans").cast("double")))
        .orderBy(config.bucket)
    )


def score_fallback_usage(scored: DataFrame, config: MonitorConfig) -> DataFrame:
    """Per bucket: scored loans whose score came from the preferred or the fallback key."""
    old, new = F.col("score_5_old"), F.col("score_5_new")
    return (
        scored.groupBy(config.bucket)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(old.isNotNull()).alias("from_old"),
            F.count_if(old.isNull()).alias("from_new"),
            F.count_if(old.isNotNull() & new.isNotNull()).alias("both_present"),
        )
        .orderBy(config.bucket)
    )


def time_range(scored: DataFrame, config: MonitorConfig) -> DataFrame:
    t = F.col(config.event_time)
    return scored.agg(
        F.min(t).alias("first_created"),
        F.max(t).alias("last_created"),
        F.to_date(F.min(t)).alias("first_seen"),
        F.count_distinct(F.col(config.bucket)).alias("weeks"),
    )


def existence_flags(sources: Sources) -> DataFrame:
    return customer_flags(
        sources["customers"], sources["customer_fraud_reasons"], sources["confirmed_fraud_logs"]
    )


TIER_COLUMNS = ("risk_summary_identity_high", "risk_summary_identity_medium", "risk_summary_identity_low")


def risk_tiers(sources: Sources) -> DataFrame:
    """Per application: the tier flags of its most recent verification decision marked
    ``row_num_recent = 1`` (latest time, then highest id); NULL when it has none."""
    marked = sources["verification_decisions"].where(F.col("row_num_recent") == 1)
    latest = latest_per_key(marked, "customer_application_id", ["created_at", "id"], TIER_COLUMNS)
    apps = sources["customer_applications"].select(F.col("id").alias("customer_application_id"))
    return apps.join(latest, "customer_application_id", "left").select(
        "customer_application_id", F.col("id").alias("verification_id"), *TIER_COLUMNS
    )


def tier_name() -> Column:
    """The identity-risk tier of a row: high, medium or low by the first set flag, else unknown."""
    return (
        F.when(F.col("risk_summary_identity_high") == 1, "high")
        .when(F.col("risk_summary_identity_medium") == 1, "medium")
        .when(F.col("risk_summary_identity_low") == 1, "low")
        .otherwise("unknown")
    )


def cents_to_dollars(loans: DataFrame) -> DataFrame:
    """Per distinct loan: cents truncated to whole dollars, exact dollars, and whether the
    exact value equals the stored dollar amount."""
    cents = F.col("amount_cents")
    exact = (cents.cast("decimal(20,0)") / F.lit(100)).try_cast("decimal(18,2)")
    return (
        loans.select("id", "amount_cents", "loan_amount")
        .distinct()
        .select(
            F.col("id").alias("loan_id"),
            cents,
            F.expr("amount_cents div 100").cast("long").alias("dollars_truncated"),
            exact.alias("dollars_exact"),
            (exact == F.col("loan_amount")).alias("matches_loan_amount"),
        )
    )


def reason_lookup(reasons: DataFrame, types: DataFrame) -> DataFrame:
    """Every recorded fraud reason with the name of its reason type."""
    t = types.select(
        F.col("id").alias("customer_fraud_reason_type_id"),
        F.col("name").alias("reason_name"),
        "is_third_party",
    )
    return reasons.select(
        F.col("id").alias("reason_id"), "customer_id", "customer_fraud_reason_type_id"
    ).join(t, "customer_fraud_reason_type_id", "left").select(
        "reason_id", "customer_id", "customer_fraud_reason_type_id", "reason_name", "is_third_party"
    )


def mature_loans(loans: DataFrame, installments: DataFrame, as_of: dt.date, min_age_days: int = 64) -> DataFrame:
    """Loans whose first installment fell due at least ``min_age_days`` before ``as_of``."""
    first = (
        installments.where(F.col("installment_number") == 1)
        .groupBy("loan_id")
        .agg(F.min("installment_date").alias("first_installment_date"))
        .where(F.col("first_installment_date") <= F.date_sub(F.lit(as_of), min_age_days))
    )
    return (
        loans.select(F.col("id").alias("loan_id"), "created_date")
        .distinct()
        .join(first, "loan_id", "inner")
    )


def fraud_reason_type_counts(sources: Sources, monitored: DataFrame, config: MonitorConfig) -> DataFrame:
    """Per reason type: customers carrying it and their monitored, scored and flagged loans."""
    pairs = (
        reason_lookup(sources["customer_fraud_reasons"], sources["fraud_reason_types"])
        .join(sources["customers"].select(F.col("id").alias("customer_id")), "customer_id", "left_semi")
        .select("reason_name", "customer_id")
        .distinct()
    )
    usable = S.is_usable(F.col(config.score))
    per_customer = monitored.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_loans"),
        F.count_if(usable).alias("_scored"),
        F.count_if(usable & (F.col(config.score) > F.lit(config.threshold))).alias("_flagged"),
    )
    zero = F.lit(0).cast("long")
    return (
        pairs.join(per_customer, "customer_id", "left")
        .groupBy("reason_name")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.coalesce(F.sum("_loans"), zero).alias("loans"),
            F.coalesce(F.sum("_scored"), zero).alias("scored_loans"),
            F.coalesce(F.sum("_flagged"), zero).alias("flagged_loans"),
        )
    )


# Row keys of each source table, and the references checked between tables as
# (referring table, referring column, target table, target column).
TABLE_KEYS = {
    "customers": ("id",),
    "customer_applications": ("id",),
    "loans": ("id",),
    "fraud_decisions": ("id",),
    "customer_fraud_reasons": ("id",),
    "confirmed_fraud_logs": ("id",),
    "verification_decisions": ("id",),
    "installments": ("loan_id", "installment_number"),
    "fraud_reason_types": ("id",),
}
REFERENCES = (
    ("loans", "customer_application_id", "customer_applications", "id"),
    ("loans", "customer_id", "customers", "id"),
    ("customer_applications", "customer_id", "customers", "id"),
    ("fraud_decisions", "customer_application_id", "customer_applications", "id"),
    ("verification_decisions", "customer_application_id", "customer_applications", "id"),
    ("customer_fraud_reasons", "customer_id", "customers", "id"),
    ("customer_fraud_reasons", "customer_fraud_reason_type_id", "fraud_reason_types", "id"),
    ("confirmed_fraud_logs", "customer_id", "customers", "id"),
    ("installments", "loan_id", "loans", "id"),
)


def row_digest(df: DataFrame, columns: list[str]) -> Column:
    """SHA-256 of the given columns, each as text with its length before it; NULL differs from ''."""
    parts = []
    for c in columns:
        # Adding zero turns a negative zero into zero, which equals it.
        value = F.col(c) + 0.0 if df.schema[c].dataType.typeName() in ("double", "float") else F.col(c)
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(F.lit(""), *parts), 256).alias("_digest")


def _table_checks(df: DataFrame, name: str, key: tuple[str, ...]) -> DataFrame:
    """Rows, repeated rows and conflicting keys of one table in a single chain of aggregates:
    distinct rows with their copy counts, then per key the number of distinct rows.

    Rows are told apart by their key and a digest of the rest, so no long text is shuffled."""
    variants = df.groupBy(*key, row_digest(df, [c for c in df.columns if c not in key])).agg(
        F.count(F.lit(1)).alias("_copies")
    )
    per_key = variants.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_variants"), F.sum("_copies").alias("_rows")
    )
    totals = per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum("_variants"), F.lit(0)).cast("long").alias("_distinct"),
        F.count_if(F.col("_variants") >= 2).alias("conflicting_keys"),
    )
    return totals.select(
        F.lit(name).alias("table_name"),
        F.inline(
            F.array(
                F.struct(F.lit("rows").alias("check_name"), F.col("rows").alias("failures")),
                F.struct(
                    F.lit("repeated_rows").alias("check_name"),
                    (F.col("rows") - F.col("_distinct")).alias("failures"),
                ),
                F.struct(
                    F.lit("conflicting_keys").alias("check_name"),
                    F.col("conflicting_keys").alias("failures"),
                ),
            )
        ),
    )


def _reference_check(sources: Sources, table: str, column: str, target: str, target_col: str) -> DataFrame:
    """Rows of ``table`` whose non-NULL ``column`` matches no ``target`` row.

    References are counted per distinct value first (a partial aggregate), so a value that
    fills a third of the table is one row when it meets the anti join.
    """
    refs = (
        sources[table]
        .select(F.col(column).alias("_ref"))
        .where(F.col("_ref").isNotNull())
        .groupBy("_ref")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    keys = sources[target].select(F.col(target_col).alias("_ref"))
    return refs.join(keys, "_ref", "left_anti").agg(
        F.lit(table).alias("table_name"),
        F.lit(f"{table}.{column}").alias("check_name"),
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("failures"),
    )


def source_quality_report(sources: Sources) -> DataFrame:
    """Counts of repeated rows, conflicting keys and dangling references per source table."""
    parts = [_table_checks(sources[t], t, TABLE_KEYS[t]) for t in SCHEMAS]
    parts += [_reference_check(sources, *ref) for ref in REFERENCES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "check_name", F.col("failures").cast("long"))
