"""Plan checks: filters reach the scan, no Python in the hot path, no full-group windows."""

from compare import data_dir
from scorewatch import jobs
from scorewatch.plans import base, reports
from scorewatch.sources.tables import read_sources


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_launch_filter_is_pushed_into_the_loan_scan(spark):
    text = plan_text(jobs.base_table(spark, data_dir("odd")))
    assert "PushedFilters: [IsNotNull(created_date), GreaterThan(created_date," in text


def test_only_loans_of_the_compared_periods_are_read(spark):
    config = jobs.fraud_config()
    scored = base.scored_loans(read_sources(spark, data_dir("odd")), config)
    recent = [p for p in config.periods if p.name != "overall"]
    text = plan_text(reports.rows_of_periods(scored, config, recent))
    assert "GreaterThan(created_date,2018-09-15T00:00), Or(And(GreaterThanOrEqual(c" in text
    assert reports.rows_of_periods(scored, config, config.periods) is scored


def test_old_decisions_are_not_read(spark):
    for job in (jobs.base_table, jobs.scored_table, jobs.latest_decision):
        text = plan_text(job(spark, data_dir("odd")))
        assert "PushedFilters: [IsNotNull(created_at), GreaterThan(created_at," in text


def test_quality_report_shuffles_no_json(spark):
    text = plan_text(jobs.source_quality_report(spark, data_dir("odd")))
    keys = [line for line in text.splitlines() if "hashpartitioning" in line]
    assert keys and not any("model_scores" in line for line in keys)


def test_no_python_evaluation_in_reports(spark):
    for job in (jobs.weekly_metrics, jobs.period_comparison, jobs.baseline_series, jobs.base_table):
        text = plan_text(job(spark, data_dir("odd")))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_latest_decision_needs_no_window(spark):
    text = plan_text(jobs.latest_decision(spark, data_dir("odd")))
    assert "Window" not in text


def test_overall_auc_windows_are_partitioned(spark):
    text = plan_text(jobs.overall_auc(spark, data_dir("odd")))
    # Running counts inside a score bucket are partitioned by the bucket, never by nothing.
    assert "_b#" in text and "Window [" in text


def test_customer_join_is_salted_with_a_bounded_broadcast(spark):
    text = plan_text(jobs.base_table(spark, data_dir("odd")))
    assert "_salt" in text
    # The salted keys come from a top-k, so the broadcast side is bounded by construction.
    assert "TakeOrderedAndProject(limit=1000" in text or "limit=1000" in text


def test_reference_checks_aggregate_before_the_anti_join(spark):
    text = plan_text(jobs.source_quality_report(spark, data_dir("odd")))
    assert "LeftAnti" in text and "partial_count" in text
