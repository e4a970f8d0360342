"""Streaming decision views: any batch split and restarts give the whole-table result."""

import os

import pyarrow.parquet as pq

from compare import data_dir, diff_rows, duckdb_rows
from scorewatch import jobs
from scorewatch.plans.reference_sql import LATEST_SCORE_STREAM_SQL, WEEKLY_SCORE_STREAM_SQL


def split_decisions(folder: str, parts: int, only=None) -> list[str]:
    """Write the decision table as ``parts`` files in file order (late rows stay last);
    ``only`` limits which of the parts are written now."""
    table = pq.read_table(os.path.join(data_dir("odd"), "fraud_decisions.parquet"))
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        if only is not None and i not in only:
            continue
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        paths.append(path)
        pq.write_table(table.slice(i * size, size), path)
    return paths


def expected(sql):
    return duckdb_rows(data_dir("odd"), sql)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_latest_scores_over_batches_and_restart(spark, workdir):
    source = os.path.join(workdir, "decisions")
    os.makedirs(source)
    split_decisions(source, 4, only={0, 1})
    out = os.path.join(workdir, "latest")
    jobs.latest_score_stream_into(spark, source, out, files_per_batch=1)
    # More files land after the first run; the restarted query picks up only those.
    split_decisions(source, 4, only={2, 3})
    first = rows(jobs.latest_score_stream_into(spark, source, out, files_per_batch=1))
    assert diff_rows(first, expected(LATEST_SCORE_STREAM_SQL)) is None
    again = rows(jobs.latest_score_stream_into(spark, source, out, files_per_batch=1))
    assert diff_rows(again, first) is None


def test_weekly_scores_count_repeated_ids_once(spark, workdir):
    source = os.path.join(workdir, "decisions")
    os.makedirs(source)
    split_decisions(source, 3)
    out = os.path.join(workdir, "weekly")
    got = rows(jobs.weekly_score_stream_into(spark, source, out, files_per_batch=1))
    assert diff_rows(got, expected(WEEKLY_SCORE_STREAM_SQL)) is None
    # A restart with nothing new leaves the table as it was.
    assert diff_rows(rows(jobs.weekly_score_stream_into(spark, source, out)), got) is None


def test_a_rewritten_file_is_read_again_and_keys_stay_single(spark, workdir):
    source, out = os.path.join(workdir, "decisions"), os.path.join(workdir, "rewritten")
    os.makedirs(source)
    table = pq.read_table(os.path.join(data_dir("odd"), "fraud_decisions.parquet"))
    pq.write_table(table.slice(0, 200), os.path.join(source, "part.parquet"))
    for job, sql in (
        (jobs.latest_score_stream_into, LATEST_SCORE_STREAM_SQL),
        (jobs.weekly_score_stream_into, WEEKLY_SCORE_STREAM_SQL),
    ):
        pq.write_table(table.slice(0, 200), os.path.join(source, "part.parquet"))
        folder = os.path.join(out, job.__name__)
        few = job(spark, source, folder).count()
        pq.write_table(table, os.path.join(source, "part.parquet"))
        got = rows(job(spark, source, folder))
        assert len(got) > few
        assert diff_rows(got, expected(sql)) is None
        stored = spark.read.parquet(f"{folder}/stream-1/table")
        assert stored.count() == stored.select(stored.columns[0]).distinct().count() == len(got)


def test_changes_are_merged_into_one_row_per_key(spark, workdir):
    source, out = os.path.join(workdir, "decisions"), os.path.join(workdir, "merged")
    os.makedirs(source)
    for part in range(3):
        split_decisions(source, 3, only={part})
        got = rows(jobs.latest_score_stream_into(spark, source, out))
        assert spark.read.parquet(f"{out}/stream-0/table").count() == len(got)
    assert diff_rows(got, expected(LATEST_SCORE_STREAM_SQL)) is None
