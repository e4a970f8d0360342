"""Every job against its reference SQL, on the small table set with nulls and repeated rows."""

import pytest

from compare import data_dir, diff_rows, duckdb_rows
from scorewatch import jobs
from scorewatch.plans.reference_sql import EXPECTED_SQL


@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_job_matches_reference_sql(spark, name):
    root = data_dir("odd")
    expected = duckdb_rows(root, EXPECTED_SQL[name])
    actual = [tuple(r) for r in getattr(jobs, name)(spark, root).collect()]
    problem = diff_rows(actual, expected)
    assert problem is None, problem


@pytest.mark.parametrize("name", ["base_table", "weekly_metrics", "period_comparison", "baseline_series"])
def test_headline_jobs_on_scaled_tables(spark, name):
    root = data_dir("sf0.001")
    expected = duckdb_rows(root, EXPECTED_SQL[name])
    actual = [tuple(r) for r in getattr(jobs, name)(spark, root).collect()]
    assert diff_rows(actual, expected) is None


def test_weekly_report_rows_ascend(spark):
    weeks = [r.created_week for r in jobs.weekly_metrics(spark, data_dir("odd")).collect()]
    assert weeks == sorted(weeks)
