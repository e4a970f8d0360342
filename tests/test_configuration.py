"""A run whose event time has another name, arrives as text and is grouped by month."""

from pyspark.sql import functions as F

from compare import data_dir, diff_rows
from scorewatch import jobs
from scorewatch.config import REPORT_METRICS
from scorewatch.plans import base, reports
from scorewatch.sources.tables import BASE_TABLES, Sources, read_sources


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_text_times_give_the_same_monthly_reports(spark, workdir):
    tables = read_sources(spark, data_dir("odd"))
    frames = {name: tables[name] for name in BASE_TABLES}
    loans = frames["loans"].withColumnRenamed("loan_processing_start_time", "funded_at").drop("created_date")
    text = loans.withColumn("funded_at", F.date_format("funded_at", "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    found = [
        rows(jobs.monthly_report_of(Sources.of(spark, **(frames | {"loans": t})), "funded_at", f"{workdir}/{i}"))
        for i, t in enumerate((loans, text))
    ]
    assert found[0] and diff_rows(*found) is None

    config = jobs.fraud_config(event_time="funded_at", bucket="month", grain="month")
    sources = Sources.of(spark, **(frames | {"loans": text}))
    assert base.base_table(sources, config).schema["funded_at"].dataType.simpleString() == "timestamp_ntz"
    scored = base.scored_loans(sources, config)
    monthly = [r for r in found[1] if r[0] == "monthly"]
    direct = reports.metrics_over_time(scored, config)
    long = [("monthly", str(r.month), m, r[m]) for r in direct.collect() for m in REPORT_METRICS]
    assert diff_rows(monthly, long) is None
    slots = {r[1] for r in monthly}
    assert all(s.endswith("-01") for s in slots)
    assert {r[1] for r in found[1] if r[0] == "baseline"} == slots
    assert {r[1] for r in found[1] if r[0] == "periods"} == {"last30_values", "overall_values", "prev30_values"}
