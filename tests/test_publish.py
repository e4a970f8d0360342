"""Publishing and merging: reruns converge, nothing of an earlier run survives."""

import os

from pyspark.sql import functions as F

from compare import data_dir, diff_rows
from scorewatch import jobs
from scorewatch.sources.sinks import merge_by_key


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_report_run_replaces_all_three_tables(spark, workdir):
    root = data_dir("odd")
    target = os.path.join(workdir, "report")
    first = {r.table_name: r.rows for r in jobs.report_run_to(spark, root, target).collect()}
    second = {r.table_name: r.rows for r in jobs.report_run_to(spark, root, target).collect()}
    assert first == second and set(first) == {"weekly", "periods", "baseline"}
    weekly = spark.read.parquet(os.path.join(target, "weekly"))
    assert weekly.count() == first["weekly"]
    assert diff_rows(rows(weekly), rows(jobs.weekly_metrics(spark, root))) is None
    periods = spark.read.parquet(os.path.join(target, "periods"))
    assert diff_rows(rows(periods), rows(jobs.period_comparison(spark, root))) is None


def test_merge_by_key_converges_to_fresh_table(spark, workdir):
    root = data_dir("odd")
    fresh = jobs.weekly_metrics(spark, root)
    path = os.path.join(workdir, "weekly")
    # A stale stored table: one week missing, one week changed, one week that no longer exists.
    stale = fresh.where(F.col("created_week") != F.lit("2019-01-07").cast("date")).withColumn(
        "precision", F.when(F.col("created_week") == F.lit("2019-02-04").cast("date"), F.lit(-1.0)).otherwise(F.col("precision"))
    ).unionByName(fresh.limit(1).withColumn("created_week", F.lit("2030-01-07").cast("date")))
    stale.write.parquet(path)
    counts = merge_by_key(spark, fresh, path, ["created_week"])
    assert counts["inserted"] == 1 and counts["updated"] == 1 and counts["deleted"] == 1
    assert diff_rows(rows(spark.read.parquet(path)), rows(fresh)) is None
    again = merge_by_key(spark, fresh, path, ["created_week"])
    assert again["inserted"] == again["updated"] == again["deleted"] == 0


def test_display_csv_round_trip(spark, workdir):
    root = data_dir("odd")
    path = os.path.join(workdir, "weekly_csv")
    jobs.weekly_display_to_csv(spark, root, path)
    back = jobs.weekly_display_to_csv(spark, root, path)
    expected = jobs.weekly_display_text(spark, root)
    got = [tuple("" if v is None else v for v in r) for r in back.collect()]
    assert diff_rows(got, rows(expected)) is None


def test_decision_cleanup_quarantines_invalid_json(spark, workdir):
    target = os.path.join(workdir, "cleanup")
    clean = jobs.decision_cleanup_to(spark, data_dir("odd"), target)
    quarantine = spark.read.parquet(os.path.join(target, "quarantine"))
    assert quarantine.count() == clean.where(~F.col("valid_json")).count() > 0
    assert clean.count() == clean.select("id").distinct().count()


def test_base_table_merge_relabels_loans_when_late_rows_arrive(spark, workdir):
    from scorewatch.config import MonitorConfig
    from scorewatch.plans import base as B
    from scorewatch.sources.tables import read_sources, Sources

    full = read_sources(spark, data_dir("odd"))
    names = ("customer_applications", "loans", "customers", "customer_fraud_reasons",
             "fraud_decisions", "confirmed_fraud_logs")
    early = Sources.of(spark, **{n: full[n] for n in names})
    # The first run sees only the reasons and decisions recorded before 2019.
    early._frames["customer_fraud_reasons"] = full["customer_fraud_reasons"].where("created_at < '2019-01-01'")
    early._frames["fraud_decisions"] = full["fraud_decisions"].where("created_at < '2019-01-01'")
    config = MonitorConfig()
    path = os.path.join(workdir, "base")
    merge_by_key(spark, B.base_table(early, config), path, ["loan_id"], partition_by="created_week")
    fresh = B.base_table(full, config)
    counts = merge_by_key(spark, fresh, path, ["loan_id"], partition_by="created_week")
    assert counts["updated"] > 0
    stored = spark.read.schema(fresh.schema).parquet(path).select(*fresh.columns)
    assert stored.count() == stored.select("loan_id").distinct().count()
    assert diff_rows(rows(stored), rows(B.base_table(full, config))) is None


def test_partitioned_merge_rewrites_only_touched_weeks_and_drops_emptied_ones(spark, workdir):
    root = data_dir("odd")
    fresh = jobs.base_table(spark, root)
    path = os.path.join(workdir, "base")
    week_a, week_b = [r.created_week for r in fresh.select("created_week").distinct().orderBy("created_week").take(2)]
    # Stored: week_a with one loan relabelled, plus a made-up week that no longer has loans.
    stale = fresh.withColumn(
        "suspected_fraud",
        F.when(F.col("created_week") == F.lit(week_a), 1 - F.col("suspected_fraud")).otherwise(F.col("suspected_fraud")),
    ).unionByName(fresh.where(F.col("created_week") == F.lit(week_b)).withColumn("loan_id", -F.col("loan_id"))
                  .withColumn("created_week", F.lit("2031-01-06").cast("date")))
    merge_by_key(spark, stale, path, ["loan_id"], partition_by="created_week")
    counts = merge_by_key(spark, fresh, path, ["loan_id"], partition_by="created_week")
    assert counts["updated"] > 0 and counts["deleted"] > 0
    stored = spark.read.schema(fresh.schema).parquet(path).select(*fresh.columns)
    assert diff_rows(rows(stored), rows(fresh)) is None
    # Relabelling only: the partitions are replaced in place.
    relabel = fresh.withColumn("issued", F.when(F.col("created_week") == F.lit(week_b), 1 - F.col("issued")).otherwise(F.col("issued")))
    counts = merge_by_key(spark, relabel, path, ["loan_id"], partition_by="created_week")
    assert counts["updated"] > 0 and counts["deleted"] == 0
    stored = spark.read.schema(fresh.schema).parquet(path).select(*fresh.columns)
    assert diff_rows(rows(stored), rows(relabel)) is None
