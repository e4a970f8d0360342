"""Ready-to-run monitoring jobs over a warehouse root.

Each function takes a SparkSession and the root folder holding the source tables
(``{root}/{table}.parquet``) and returns a DataFrame.  Jobs that rank scores or write tables start
work when called, the others are lazy.  They use the fraud model's configuration: launch
2018-09-15, threshold 0.05, the current model's preferred and fallback score keys, and a report
date pinned by ``as_of`` (pass ``None`` for today).
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .config import (
    DEFAULT_BASELINE,
    EXCLUSIVE_PERIODS,
    MODULE_BASELINE,
    MODULE_PERIODS,
    REPORT_METRICS,
    REPORT_METRICS_WITH_DOLLAR_RATE,
    TRIAL_BASELINE,
    TRIAL_PERIODS,
    MonitorConfig,
)
from .functions.time import midnight
from .operators.metrics import Roles, evaluate
from .plans import analysis, audits, challenger, changes, cuts, drift, history, intervals, labels, outcomes, reports, segments, versions
from .plans import base as B
from .sources.sinks import materialize, output_root, replace_tables, write_csv
from .sources.tables import Sources, read_sources
from .streaming import decisions, upkeep

# Report date of reproducible runs; the live job passes today.
PINNED_AS_OF = dt.date(2020, 7, 1)
# How far back the lagged comparison moves the report date, so labels can mature.
LABEL_LAG_DAYS = 60
# Age of the first installment after which a loan's label counts as mature.
MATURITY_DAYS = 64
# The challenger learns from loans made before the first day, with labels recorded before the second,
# and is compared on loans made from then on.
CHALLENGER_LOANS_BEFORE = dt.date(2019, 11, 1)
CHALLENGER_TEST_FROM = dt.date(2020, 1, 1)
# First month with loans old enough to choose a score cut from.
BACKTEST_START = dt.date(2018, 12, 1)
# Raised when a job's stored tables or stream state change, so that it never resumes from old ones.
OUTPUT_VERSION = 3

PERIOD_COLUMNS = ("last30", "overall", "prev30")
WEEKLY_RATE_METRICS = (
    "tp", "fp", "fn", "tn", "n", "precision", "recall", "f1score", "false_positive_rate",
    "fraud_rate", "avg_score", "fraudmissed_rate",
)
OVERALL_METRICS = (
    "tp", "fp", "fn", "tn", "precision", "recall", "f1score", "false_positive_rate", "fraud_rate",
    "avg_score", "fraudmissed_rate", "fraudmissed_dollar", "fraudmissed_dollar_rate",
    "fraudrate_dollar", "auc_pr", "auc_roc",
)


def fraud_config(as_of: dt.date | None = PINNED_AS_OF, **changes) -> MonitorConfig:
    """The fraud model's configuration with the given report date and changes."""
    return MonitorConfig(as_of=as_of).with_(**changes)


def _scored(spark: SparkSession, root: str, config: MonitorConfig) -> DataFrame:
    return B.scored_loans(read_sources(spark, root), config)


# ---- base and scored tables --------------------------------------------------------------


def base_table(spark: SparkSession, root: str) -> DataFrame:
    """Loan-level monitoring table since launch."""
    return B.base_table(read_sources(spark, root), fraud_config())


def base_table_log_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The base table with each loan repeated once per confirmed fraud log of its customer."""
    return B.base_table(read_sources(spark, root), fraud_config().with_(keep_log_duplicates=True))


def scored_table(spark: SparkSession, root: str) -> DataFrame:
    """Loans with a usable score and the thresholded prediction."""
    return B.scored_table(read_sources(spark, root), fraud_config())


def json_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct decision: the retired model's score and the current model's preferred, fallback
    and chosen scores read from the decision JSON."""
    return audits.json_scores(read_sources(spark, root)["fraud_decisions"], fraud_config())


def latest_decision(spark: SparkSession, root: str) -> DataFrame:
    """For each loan since launch: the application's latest decision made at or after the loan
    (ties to the highest id) and its scores."""
    return B.latest_decision_per_loan(read_sources(spark, root), fraud_config())


def latest_decision_tz(spark: SparkSession, root: str) -> DataFrame:
    """As latest_decision, with decision times read as UTC and shifted to Chicago wall-clock time
    before matching and ranking."""
    config = fraud_config(decision_tz=("UTC", "America/Chicago"))
    return B.latest_decision_per_loan(read_sources(spark, root), config)


def existence_flags(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: suspected fraud when any fraud reason exists, high-confidence fraud when the
    indicator is set or a confirmed log exists, with both counts."""
    return audits.existence_flags(read_sources(spark, root))


def risk_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Per application: the identity-risk tier flags of its most recent verification decision, NULL
    when it has none."""
    return audits.risk_tiers(read_sources(spark, root))


def cents_to_dollars(spark: SparkSession, root: str) -> DataFrame:
    """Per loan: the cents amount as whole dollars (remainder dropped) and exactly, and whether it
    matches the stored dollar amount."""
    return audits.cents_to_dollars(read_sources(spark, root)["loans"])


def reason_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every recorded fraud reason with the name and third-party flag of its reason type."""
    src = read_sources(spark, root)
    return audits.reason_lookup(src["customer_fraud_reasons"], src["fraud_reason_types"])


def mature_loans(spark: SparkSession, root: str) -> DataFrame:
    """Loans whose first installment fell due at least 64 days before the report date, so their
    fraud label has had time to mature."""
    src = read_sources(spark, root)
    return audits.mature_loans(src["loans"], src["installments"], PINNED_AS_OF, MATURITY_DAYS)


def dropped_loans(spark: SparkSession, root: str) -> DataFrame:
    """Loans that never reach the base table, with the first structural reason: before launch,
    missing application or missing customer."""
    return audits.dropped_loans(read_sources(spark, root), fraud_config())


# ---- metrics -------------------------------------------------------------------------------


def confusion_counts(spark: SparkSession, root: str) -> DataFrame:
    """True and false positives and negatives of the thresholded score over all scored loans."""
    config = fraud_config()
    return evaluate(_scored(spark, root, config), [], ["tp", "fp", "fn", "tn", "n"], Roles.of(config))


def weekly_precision_recall(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall of the thresholded score for each week of loan creation."""
    config = fraud_config()
    return reports.metrics_over_time(_scored(spark, root, config), config, metrics=("precision", "recall"))


def weekly_rates(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts and the count-based rates (precision, recall, F1, false-positive, fraud and
    missed-fraud rates, mean score) per week."""
    config = fraud_config()
    return reports.metrics_over_time(_scored(spark, root, config), config, metrics=WEEKLY_RATE_METRICS)


def weekly_dollar_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Missed fraud dollars, their share of fraud dollars, and the fraud share of all dollars, per
    week."""
    config = fraud_config()
    metrics = ("fraudmissed_dollar", "fraudmissed_dollar_rate", "fraudrate_dollar")
    return reports.metrics_over_time(_scored(spark, root, config), config, metrics=metrics)


def weekly_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC and average precision of the score per week, with the class counts."""
    config = fraud_config()
    metrics = ("auc_roc", "auc_pr", "positives", "negatives")
    return reports.metrics_over_time(_scored(spark, root, config), config, metrics=metrics)


def overall_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC and average precision over all scored loans as one group."""
    config = fraud_config()
    metrics = ("auc_roc", "auc_pr", "positives", "negatives")
    return evaluate(_scored(spark, root, config), [], metrics, Roles.of(config))


def overall_auc_approx(spark: SparkSession, root: str) -> DataFrame:
    """ROC AUC and average precision from a bounded score histogram, for quick checks on very large
    tables."""
    config = fraud_config()
    return analysis.approximate_auc(_scored(spark, root, config), config)


def overall_metrics(spark: SparkSession, root: str) -> DataFrame:
    """All sixteen metrics over the whole scored table in one row."""
    config = fraud_config()
    return evaluate(_scored(spark, root, config), [], OVERALL_METRICS, Roles.of(config))


def weekly_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The weekly report: ten metrics per week of loan creation."""
    config = fraud_config()
    return reports.metrics_over_time(_scored(spark, root, config), config)


def monthly_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The ten report metrics per calendar month of loan creation."""
    config = fraud_config()
    return reports.metrics_over_time(_scored(spark, root, config), config, "month", "created_month")


def daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The ten report metrics per calendar day of loan creation."""
    config = fraud_config()
    return reports.metrics_over_time(_scored(spark, root, config), config, "day", "created_day")


def high_confidence_label_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The weekly report with the high-confidence fraud flag as the label."""
    config = fraud_config()
    roles = Roles.of(config, label="high_confidence_fraud_indicator")
    return reports.metrics_over_time(_scored(spark, root, config), config, roles=roles)


def weekly_metrics_log_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Weekly report where each loan counts once per confirmed log of its customer; the
    copies are a row weight, never materialised."""
    config = fraud_config()
    scored = B.log_weight(_scored(spark, root, config))
    roles = Roles.of(config, weight="log_weight")
    return reports.metrics_over_time(scored, config, roles=roles)


def weekly_metrics_cents_amount(spark: SparkSession, root: str) -> DataFrame:
    """The weekly report with money taken from the cents amount by integer division."""
    config = fraud_config()
    scored = _scored(spark, root, config).withColumn(
        "_dollars_truncated", F.expr("amount_cents div 100").cast("long")
    )
    roles = Roles.of(config, amount="_dollars_truncated")
    return reports.metrics_over_time(scored, config, roles=roles)


def weekly_metrics_tz(spark: SparkSession, root: str) -> DataFrame:
    """The weekly report built from decisions matched on Chicago wall-clock time."""
    config = fraud_config(decision_tz=("UTC", "America/Chicago"))
    return reports.metrics_over_time(_scored(spark, root, config), config)


def processing_time_weekly_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The weekly report with the loan's processing start time as event time throughout."""
    config = fraud_config(event_time="loan_processing_start_time", bucket="processing_week")
    return reports.metrics_over_time(_scored(spark, root, config), config)


def mature_weekly_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The weekly report over loans whose labels have matured (first installment at least 64 days
    old)."""
    config = fraud_config()
    src = read_sources(spark, root)
    mature = audits.mature_loans(src["loans"], src["installments"], PINNED_AS_OF, MATURITY_DAYS)
    scored = B.scored_loans(src, config).join(mature.select("loan_id"), "loan_id", "left_semi")
    return reports.metrics_over_time(scored, config)


def segment_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The ten metrics for every value of product, state, payment method, status and issued flag,
    one grouped pass."""
    config = fraud_config()
    return analysis.segment_metrics(_scored(spark, root, config), config)


def weekly_segment_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The weekly report split by product type."""
    config = fraud_config()
    return evaluate(
        _scored(spark, root, config), [config.bucket, "product_type"], ["rows", *REPORT_METRICS],
        Roles.of(config),
    )


def risk_tier_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The ten metrics per identity-risk tier of the loan's application."""
    config = fraud_config()
    src = read_sources(spark, root)
    tiers = audits.risk_tiers(src).select("customer_application_id", audits.tier_name().alias("_tier"))
    scored = B.scored_loans(src, config).join(tiers, "customer_application_id", "left").withColumn(
        "tier", F.coalesce(F.col("_tier"), F.lit("unknown"))
    )
    return evaluate(scored, ["tier"], ["rows", *REPORT_METRICS], Roles.of(config))


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts, precision, recall and F1 at thresholds 0.01 to 0.20, to show the effect of
    moving the cut."""
    config = fraud_config()
    return analysis.threshold_sweep(_scored(spark, root, config), config)


def roc_points(spark: SparkSession, root: str) -> DataFrame:
    """The ROC curve: one point per distinct score."""
    config = fraud_config()
    return analysis.roc_points(_scored(spark, root, config), config)


def pr_points(spark: SparkSession, root: str) -> DataFrame:
    """The precision-recall curve: one point per distinct score."""
    config = fraud_config()
    return analysis.pr_points(_scored(spark, root, config), config)


def weekly_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the score per week, to watch the score
    distribution."""
    config = fraud_config()
    return analysis.score_quantiles(_scored(spark, root, config), config)


# ---- periods and baselines ------------------------------------------------------------------


def _comparison(spark, root, periods, metrics=REPORT_METRICS, config=None) -> DataFrame:
    config = config or fraud_config()
    return reports.compare_periods(
        _scored(spark, root, config), config, periods, metrics, column_order=PERIOD_COLUMNS
    )


def period_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Ten metrics over the last 30 days, the previous 30 and everything after the first month."""
    return _comparison(spark, root, None)


def period_comparison_exclusive(spark: SparkSession, root: str) -> DataFrame:
    """The period comparison with every period open at its start instant."""
    return _comparison(spark, root, EXCLUSIVE_PERIODS)


def period_comparison_module(spark: SparkSession, root: str) -> DataFrame:
    """The period comparison with a first-30-days period open at both ends and the dollar fraud
    rate."""
    return _comparison(spark, root, MODULE_PERIODS, REPORT_METRICS_WITH_DOLLAR_RATE)


def period_comparison_trial(spark: SparkSession, root: str) -> DataFrame:
    """The period comparison with the second month after first scoring and the dollar fraud rate."""
    return _comparison(spark, root, TRIAL_PERIODS, REPORT_METRICS_WITH_DOLLAR_RATE)


def lagged_comparison(spark: SparkSession, root: str) -> DataFrame:
    """The last 30 days against the 30 before, with the report date moved back 60 days so labels
    can mature."""
    config = fraud_config(as_of=PINNED_AS_OF - dt.timedelta(days=LABEL_LAG_DAYS))
    periods = [p for p in config.periods if p.name in ("last30", "prev30")]
    scored = _scored(spark, root, config)
    return reports.compare_periods(scored, config, periods, column_order=("last30", "prev30"))


def _baseline(spark, root, period, metrics=REPORT_METRICS) -> DataFrame:
    config = fraud_config()
    return reports.baseline_series(_scored(spark, root, config), config, period, metrics)


def baseline_series(spark: SparkSession, root: str) -> DataFrame:
    """Launch-period metrics repeated on every observed week."""
    return _baseline(spark, root, DEFAULT_BASELINE)


def baseline_series_module(spark: SparkSession, root: str) -> DataFrame:
    """The launch baseline over the 30 days after launch, open bounds, with the dollar fraud rate."""
    return _baseline(spark, root, MODULE_BASELINE, REPORT_METRICS_WITH_DOLLAR_RATE)


def baseline_series_trial(spark: SparkSession, root: str) -> DataFrame:
    """The launch baseline from launch to 60 days after the first scored day, with the dollar fraud
    rate."""
    return _baseline(spark, root, TRIAL_BASELINE, REPORT_METRICS_WITH_DOLLAR_RATE)


def metric_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per metric: the launch baseline value, the last-30-days value and their absolute difference."""
    config = fraud_config()
    last30 = [p for p in config.periods if p.name == "last30"]
    scored = reports.rows_of_periods(_scored(spark, root, config), config, [config.baseline, *last30])
    cells = reports.day_cells(scored, config)
    base = reports.baseline_values(scored, config, cells=cells)
    return reports.metric_drift(base, reports.compare_periods(scored, config, last30, cells=cells))


def weekly_vs_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Each week's metric values beside the launch baseline, with the difference, in long form for
    alerting."""
    config = fraud_config()
    scored = _scored(spark, root, config)
    cells = reports.day_cells(scored, config)
    weekly = reports.series_from_cells(cells, config)
    base = reports.baseline_values(scored, config, cells=cells)
    return reports.week_vs_baseline(weekly, base, config.bucket)


def period_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bounds, scored rows and positives of each comparison period and of the baseline period."""
    config = fraud_config()
    periods = [*config.periods, config.baseline]
    return reports.period_sizes(_scored(spark, root, config), config, periods)


def time_range(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest scored loan times and the number of observed weeks: the anchor and
    freshness check of the report."""
    config = fraud_config()
    return audits.time_range(_scored(spark, root, config), config)


# ---- audits ----------------------------------------------------------------------------------


def single_class_weeks(spark: SparkSession, root: str) -> DataFrame:
    """Weeks whose scored loans all carry one label, where ROC AUC is undefined."""
    config = fraud_config()
    return reports.single_class_buckets(_scored(spark, root, config), config)


def weekly_display_text(spark: SparkSession, root: str) -> DataFrame:
    """The weekly report as spreadsheet text: week as yyyy-MM-dd, NULL and zero metrics blank."""
    config = fraud_config()
    return reports.for_display(reports.metrics_over_time(_scored(spark, root, config), config), config.bucket)


def weekly_display(spark: SparkSession, root: str) -> DataFrame:
    """The weekly report as spreadsheet text, also written as a CSV file set with a header under
    the warehouse location (replacing the previous one)."""
    shown = materialize(weekly_display_text(spark, root))
    write_csv(shown, _run_folder(spark, "weekly_display", root))
    return shown


def score_fallback_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per week: scored loans whose score came from the preferred key or fell back to the
    alternative key."""
    config = fraud_config()
    return audits.score_fallback_usage(_scored(spark, root, config), config)


def weekly_score_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per week: monitored loans, scored loans, loans without a qualifying decision and loans whose
    chosen decision has no usable score."""
    config = fraud_config()
    return audits.score_coverage(B.monitored_loans(read_sources(spark, root), config), config)


def unscored_loan_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Why each monitored loan without a usable score drops out of the metrics."""
    config = fraud_config()
    return audits.unscored_loan_reasons(B.monitored_loans(read_sources(spark, root), config), config)


def fraud_reason_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per fraud reason type: customers carrying it and how many of their monitored loans were
    scored and flagged."""
    config = fraud_config()
    src = read_sources(spark, root)
    return audits.fraud_reason_type_counts(src, B.monitored_loans(src, config), config)


def source_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per source table: rows, repeated rows, conflicting keys and dangling references, as counts."""
    return audits.source_quality_report(read_sources(spark, root))


def score_key_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per week of decisions and model key: decisions carrying the key with a score, and how many
    scores are finite numbers."""
    return audits.score_key_usage(read_sources(spark, root)["fraud_decisions"])


def decision_score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per week: decisions classed by whether their JSON yields a usable current-model score."""
    return audits.decision_score_quality(read_sources(spark, root)["fraud_decisions"], fraud_config())


def missed_fraud_cases(spark: SparkSession, root: str) -> DataFrame:
    """Fraud loans that the model let through, with the first fraud reason and the best score."""
    config = fraud_config()
    return labels.missed_fraud_cases(_scored(spark, root, config), read_sources(spark, root), config)


def label_maturity_curve(spark: SparkSession, root: str) -> DataFrame:
    """Per number of days after loan creation: the share of fraud labels recorded by then."""
    config = fraud_config()
    return labels.label_maturity_curve(_scored(spark, root, config), read_sources(spark, root), config)


def weekly_score_psi(spark: SparkSession, root: str) -> DataFrame:
    """Per week: how far the scores have moved from those of the 60 days after launch."""
    config = fraud_config()
    return drift.score_psi(_scored(spark, root, config), config)


def fraud_label_delay(spark: SparkSession, root: str) -> DataFrame:
    """Per number of days after loan creation: the estimated share of loans labelled as fraud by
    then, with young loans counted only for the days they have been watched."""
    config = fraud_config()
    return labels.label_delay(_scored(spark, root, config), read_sources(spark, root), config)


def drift_onset(spark: SparkSession, root: str) -> DataFrame:
    """Per metric of the weekly report over mature labels: whether and when it shifted lastingly."""
    return drift.drift_onset(mature_weekly_metrics(spark, root), fraud_config().bucket)


def weakest_segments(spark: SparkSession, root: str) -> DataFrame:
    """Combinations of product, channel, state and payment method where the model ranks fraud worse
    than in every wider segment."""
    config = fraud_config()
    applications = read_sources(spark, root)["customer_applications"]
    channels = applications.select(F.col("id").alias("customer_application_id"), "channel")
    return segments.weakest_segments(_scored(spark, root, config).join(channels, "customer_application_id"), config)


def missed_fraud_words(spark: SparkSession, root: str) -> DataFrame:
    """Words in analysts' notes that set frauds the model missed apart from those it caught."""
    config = fraud_config()
    return labels.missed_fraud_words(_scored(spark, root, config), read_sources(spark, root), config)


def decision_outcome_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per month: the decisions taken on applications, with or without a loan, against fraud found
    later."""
    return outcomes.decision_outcomes(read_sources(spark, root), fraud_config())


def model_version_comparison(spark: SparkSession, root: str) -> DataFrame:
    """The model versions in pairs, each on the loans that both of them scored."""
    config = fraud_config()
    return versions.compare_versions(B.monitored_loans(read_sources(spark, root), config, all_decisions=False), config)


def change_drivers(spark: SparkSession, root: str) -> DataFrame:
    """What each segment adds to the change of fraud rate, mean score and missed-fraud rate between
    the last two 30-day periods."""
    config = fraud_config()
    periods = {p.name: p for p in config.periods}
    return changes.change_drivers(_scored(spark, root, config), config, periods["last30"], periods["prev30"])


def score_calibration(spark: SparkSession, root: str) -> DataFrame:
    """The fraud probability that each score stands for, from loans with mature labels."""
    config, src = fraud_config(), read_sources(spark, root)
    mature = audits.mature_loans(src["loans"], src["installments"], PINNED_AS_OF, MATURITY_DAYS)
    scored = B.scored_loans(src, config).join(mature.select("loan_id"), "loan_id", "left_semi")
    return cuts.score_calibration(scored, config)


def threshold_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Per month: a score cut chosen from what was known by then, against the fixed one."""
    months = history.month_starts(BACKTEST_START, PINNED_AS_OF - dt.timedelta(days=1))
    return cuts.threshold_backtest(read_sources(spark, root), fraud_config(), months)


# ---- publishing, merges and streams ------------------------------------------------------------


def _run_folder(spark: SparkSession, job: str, root: str) -> str:
    """Output folder of a job for one source root, under the warehouse location."""
    tag = hashlib.sha256(root.encode()).hexdigest()[:32]
    return output_root(spark, f"scorewatch/{job}/v{OUTPUT_VERSION}/{tag}")


def _report_tables(scored: DataFrame, config: MonitorConfig) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The series, period comparison and baseline of a run, from shared day cells."""
    cells = reports.day_cells(scored, config)
    return (
        reports.series_from_cells(cells, config),
        reports.compare_periods(scored, config, column_order=PERIOD_COLUMNS, cells=cells),
        reports.baseline_series(scored, config, cells=cells),
    )


def report_run_to(spark: SparkSession, root: str, target: str, as_of: dt.date | None = PINNED_AS_OF) -> DataFrame:
    """The weekly monitoring run: publish the weekly, periods and baseline tables under
    ``target`` and return the rows written per table.

    The scored rows are reduced once to checkpointed day cells, from which all three reports
    are computed; all three are checkpointed before any published table is replaced.
    """
    config = fraud_config(as_of=as_of)
    tables = dict(zip(("weekly", "periods", "baseline"), _report_tables(_scored(spark, root, config), config)))
    counts = replace_tables(tables, target)
    return spark.createDataFrame(list(counts.items()), "table_name STRING, rows BIGINT")


def report_run(spark: SparkSession, root: str) -> DataFrame:
    """The monitoring run for a table folder, published under the warehouse location."""
    return report_run_to(spark, root, _run_folder(spark, "report", root))


def monthly_report_of(sources: Sources, event_time: str, target: str) -> DataFrame:
    """The monthly run over loans whose event time has another name and may be text.

    Replaces the tables monthly, periods and baseline under ``target``, and returns their values in
    long form: ``report``, ``slot`` (a month or a period), ``metric`` and ``value``.
    """
    config = fraud_config(event_time=event_time, bucket="month", grain="month")
    monthly, periods, baseline = _report_tables(B.scored_loans(sources, config), config)
    spark = sources.spark
    replace_tables({"monthly": monthly, "periods": periods, "baseline": baseline}, target)
    read = lambda name: spark.read.parquet(f"{target}/{name}").withColumn("report", F.lit(name))
    month = F.date_format("month", "yyyy-MM-dd").alias("slot")
    base = read("baseline").select("report", month, *[F.col(f"{m}_baseline").alias(m) for m in REPORT_METRICS])
    series = read("monthly").select("report", month, *REPORT_METRICS).unionByName(base)
    long = series.unpivot(["report", "slot"], list(REPORT_METRICS), "metric", "value")
    slots = [f"{p}_values" for p in PERIOD_COLUMNS]
    compared = read("periods").unpivot(["report", "metric"], slots, "slot", "value")
    return long.unionByName(compared)


def report_backfill_into(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Write the weekly report as it stood at the start of each month since launch to ``path``,
    replacing it."""
    days = history.month_starts(MonitorConfig().model_start, PINNED_AS_OF)
    rows = materialize(history.report_history(read_sources(spark, root), fraud_config(), days))
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).orderBy("as_of", "created_week")


def report_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The history of the weekly report, stored under the warehouse location."""
    return report_backfill_into(spark, root, _run_folder(spark, "report_backfill", root))


def challenger_model_into(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Learn a new score from past loans and apply it to later ones.

    Replaces the learned ``model``, the ``scores`` of the later loans, which are returned, and the
    ``comparison`` of both scores' AUCs under ``path``.
    """
    config, src = fraud_config(), read_sources(spark, root)
    event = F.col(config.event_time)
    features = materialize(challenger.loan_features(_scored(spark, root, config), src, config))
    later = features.where(event >= midnight(CHALLENGER_TEST_FROM))
    past = features.where(event < midnight(CHALLENGER_LOANS_BEFORE))
    if past.isEmpty():
        raise ValueError(f"no scored loans before {CHALLENGER_LOANS_BEFORE} to learn from")
    model = challenger.fit_challenger(past, CHALLENGER_TEST_FROM)
    model.write().overwrite().save(f"{path}/model")
    scores = challenger.challenger_scores(model, later, config)
    scores.write.mode("overwrite").parquet(f"{path}/scores")
    written = spark.read.schema(scores.schema).parquet(f"{path}/scores")
    challenger.compare_scores(written, config).write.mode("overwrite").parquet(f"{path}/comparison")
    return written


def challenger_model(spark: SparkSession, root: str) -> DataFrame:
    """A newly learned fraud score beside the present one, kept under the warehouse location."""
    return challenger_model_into(spark, root, _run_folder(spark, "challenger_model", root))


def period_change_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Per metric: its change from the previous 30 days to the last 30, and between which bounds
    chance alone would leave it in 95 of 100 cases."""
    config = fraud_config()
    periods = {p.name: p for p in config.periods}
    return intervals.change_intervals(_scored(spark, root, config), config, periods["last30"], periods["prev30"])


def weekly_display_to_csv(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Write the weekly report as spreadsheet text to a CSV file set, replacing it."""
    shown = materialize(weekly_display_text(spark, root))
    write_csv(shown, path)
    return spark.read.option("header", True).schema(shown.schema).csv(path)


def decision_cleanup_to(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Write one row per decision id with ``valid_json`` to ``{target}/clean`` and the rows
    whose score text is not valid JSON to ``{target}/quarantine``; return the clean table."""
    decided = audits.decisions_with_validity(read_sources(spark, root)["fraud_decisions"])
    decided.write.mode("overwrite").parquet(f"{target}/clean")
    clean = spark.read.schema(decided.schema).parquet(f"{target}/clean")
    clean.where(~F.col("valid_json")).write.mode("overwrite").parquet(f"{target}/quarantine")
    return clean


def decision_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """Clean decision table and invalid-JSON quarantine for a table folder, under the warehouse
    location."""
    return decision_cleanup_to(spark, root, _run_folder(spark, "decision_cleanup", root))


def weekly_metrics_merge_into(spark: SparkSession, root: str, path: str, files_per_batch=None) -> DataFrame:
    """The weekly report kept under ``path``, after newly arrived source files have been applied.
    Only weeks with a changed loan are computed and replaced."""
    config = fraud_config()
    current = upkeep.keep_current(spark, root, path, config, files_per_batch)
    report = spark.read.parquet(f"{current}/report")
    return report.select(config.bucket, *REPORT_METRICS).orderBy(config.bucket)


def weekly_metrics_merge(spark: SparkSession, root: str) -> DataFrame:
    """The weekly report merged into its stored table under the warehouse location."""
    return weekly_metrics_merge_into(spark, root, _run_folder(spark, "weekly_metrics_merge", root))


def base_table_upsert_into(spark: SparkSession, root: str, path: str, files_per_batch=None) -> DataFrame:
    """The base table kept under ``path``, after newly arrived source files have been applied.
    Only the loans that the new rows touch are computed again."""
    config = fraud_config()
    current = upkeep.keep_current(spark, root, path, config, files_per_batch)
    return spark.read.parquet(f"{current}/base").select(*B.base_columns(config))


def base_table_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The base table merged into its stored table under the warehouse location."""
    return base_table_upsert_into(spark, root, _run_folder(spark, "base_table_upsert", root))


def latest_score_stream_into(spark: SparkSession, source: str, folder: str, files_per_batch=None) -> DataFrame:
    """Stream the decision files under ``source`` into a per-application latest-score table
    kept in ``folder`` (with its checkpoint), then read the table."""
    state = decisions.state_folder(spark, source, folder)
    decisions.run_latest_scores(spark, source, state, files_per_batch)
    return decisions.read_latest_scores(spark, state, fraud_config())


def latest_score_stream(spark: SparkSession, root: str) -> DataFrame:
    """The latest-decision stream over a folder's decision table, kept under the warehouse
    location."""
    source = f"{root.rstrip('/')}/fraud_decisions.parquet"
    return latest_score_stream_into(spark, source, _run_folder(spark, "latest_score_stream", root))


def weekly_score_stream_into(spark: SparkSession, source: str, folder: str, files_per_batch=None) -> DataFrame:
    """Stream the decision files under ``source`` into per-week counts kept in ``folder``, then
    read the table."""
    state = decisions.state_folder(spark, source, folder)
    decisions.run_weekly_scores(spark, source, state, fraud_config(), files_per_batch)
    return decisions.read_weekly_scores(spark, state)


def weekly_score_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per decision week: distinct decisions, finite current-model scores and their mean,
    maintained as a stream."""
    source = f"{root.rstrip('/')}/fraud_decisions.parquet"
    return weekly_score_stream_into(spark, source, _run_folder(spark, "weekly_score_stream", root))
