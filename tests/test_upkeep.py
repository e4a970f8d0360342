"""Tables kept current from arriving files equal a full rebuild, and touch only what changed."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from compare import data_dir, diff_rows
from scorewatch import jobs
from scorewatch.sources.tables import BASE_TABLES
from scorewatch.streaming.upkeep import Upkeep


def rows(df):
    return [tuple(r) for r in df.collect()]


def land(root, parts, only):
    """Writes some of the ``parts`` that each source table is split into, in file order."""
    for table in BASE_TABLES:
        whole = pq.read_table(os.path.join(data_dir("odd"), f"{table}.parquet"))
        os.makedirs(f"{root}/{table}.parquet", exist_ok=True)
        size = -(-whole.num_rows // parts)
        for i in only:
            pq.write_table(whole.slice(i * size, size), f"{root}/{table}.parquet/part-{i}.parquet")


def partition_times(folder):
    return {
        week: max(os.stat(os.path.join(folder, week, f)).st_mtime_ns for f in os.listdir(os.path.join(folder, week)))
        for week in os.listdir(folder)
        if week.startswith("created_week=")
    }


def test_batches_and_restarts_equal_a_rebuild(spark, workdir, monkeypatch):
    root, out = f"{workdir}/source", f"{workdir}/out"
    land(root, 3, [0])
    jobs.weekly_metrics_merge_into(spark, root, out)
    land(root, 3, [1])
    # The run stops after it has written part of the tables.
    update = Upkeep.update_report
    monkeypatch.setattr(Upkeep, "update_report", lambda *args: 1 / 0)
    with pytest.raises(Exception):
        jobs.weekly_metrics_merge_into(spark, root, out)
    monkeypatch.setattr(Upkeep, "update_report", update)
    land(root, 3, [2])
    weekly = rows(jobs.weekly_metrics_merge_into(spark, root, out))
    assert diff_rows(weekly, rows(jobs.weekly_metrics(spark, data_dir("odd")))) is None
    base = jobs.base_table_upsert_into(spark, root, out)
    assert diff_rows(rows(base), rows(jobs.base_table(spark, data_dir("odd")))) is None


def test_only_later_batches_look_for_the_rows_of_touched_loans(spark, workdir, monkeypatch):
    root, out, plans = f"{workdir}/source", f"{workdir}/out", []
    compute = Upkeep.changed_rows

    def noted(self, batch):
        rows = compute(self, batch)
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return rows

    monkeypatch.setattr(Upkeep, "changed_rows", noted)
    for part in range(2):
        land(root, 2, [part])
        base = jobs.base_table_upsert_into(spark, root, out)
        assert diff_rows(rows(base), rows(jobs.base_table(spark, root))) is None
    assert ["LeftSemi" in plan for plan in plans] == [False, True]


def test_one_reason_changes_only_its_customers_weeks(spark, workdir):
    root, out = f"{workdir}/source", f"{workdir}/out"
    land(root, 1, [0])
    before = {r.loan_id: r for r in jobs.base_table_upsert_into(spark, root, out).collect()}
    loans = pq.read_table(f"{root}/loans.parquet/part-0.parquet").to_pylist()
    owner = {r["id"]: r["customer_id"] for r in loans}
    customer = next(owner[i] for i, r in sorted(before.items()) if not r.suspected_fraud and r.score_5 is not None)
    mine = {i for i in before if owner[i] == customer}
    weeks = {f"created_week={before[i].created_week}" for i in mine}
    tables = f"{out}/stream-0/base", f"{out}/stream-0/report"
    times = [partition_times(t) for t in tables]
    schema = pq.read_schema(f"{root}/customer_fraud_reasons.parquet/part-0.parquet")
    reason = {"id": 10**9, "customer_id": customer, "source": "made up for the test", "created_at": dt.datetime(2020, 6, 30)}
    reasons = pa.Table.from_pylist([{name: reason.get(name) for name in schema.names}], schema)
    pq.write_table(reasons, f"{root}/customer_fraud_reasons.parquet/late.parquet")
    after = {r.loan_id: r for r in jobs.base_table_upsert_into(spark, root, out).collect()}
    assert {i for i in after if str(after[i]) != str(before[i])} == mine  # as text, since NaN differs from itself
    assert spark.read.parquet(f"{out}/stream-0/changes/batch=1").count() == 2 * len(mine)
    for table, old in zip(tables, times):
        assert {w for w, t in partition_times(table).items() if t != old.get(w)} <= weeks
    weekly = rows(jobs.weekly_metrics_merge_into(spark, root, out))
    assert diff_rows(weekly, rows(jobs.weekly_metrics(spark, root))) is None


def test_weeks_without_scores_leave_the_report(spark, workdir):
    root, out = f"{workdir}/source", f"{workdir}/out"
    land(root, 1, [0])
    first = rows(jobs.weekly_metrics_merge_into(spark, root, out))
    week = first[0][0]
    loans = [r for r in jobs.base_table_upsert_into(spark, root, out).collect() if r.created_week == week]
    source = pq.read_table(f"{root}/loans.parquet/part-0.parquet").to_pylist()
    applications = {r["customer_application_id"] for r in source if r["id"] in {x.loan_id for x in loans}}
    # Made-up later decisions without a score replace the scored ones.
    schema = pq.read_schema(f"{root}/fraud_decisions.parquet/part-0.parquet")
    late = [
        {"id": 10**9 + i, "customer_application_id": a, "created_at": dt.datetime(2021, 1, 1), "decision": "review", "model_scores": "{}"}
        for i, a in enumerate(sorted(applications))
    ]
    pq.write_table(pa.Table.from_pylist(late, schema), f"{root}/fraud_decisions.parquet/late.parquet")
    second = rows(jobs.weekly_metrics_merge_into(spark, root, out))
    assert week not in {r[0] for r in second}
    assert diff_rows(second, rows(jobs.weekly_metrics(spark, root))) is None
