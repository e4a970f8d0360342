"""Keeps the base table and the weekly report current without rebuilding them.

All six source tables are read as one file stream, so each run sees only what has arrived since the
last one.  A batch can change loans created long ago: a fraud reason relabels every loan of its
customer, a later decision replaces a loan's score.  So each batch goes through four steps, each
stored under the batch's number:

1. ``arrived``: what the base table can need of the new rows, reduced as far as possible.  Of
   decisions that is the latest per application, of fraud reasons and logs one row per customer.
2. ``changes``: the loans that the new rows touch are computed anew, from the arrived rows of their
   applications and customers alone.  Old rows count -1 and new ones +1, so what stays as it was
   cancels out.
3. ``base``: the base table, partitioned by week.  Only weeks with a change are replaced.
4. ``cells`` and ``report``: the same signed rows, added up per week and score.  Weekly metrics are
   computed from these sums, again for changed weeks only.

The stream repeats an unfinished batch with the same files after a stop.  Finished changes aren't
computed again, because the base table may already hold some of them; all other steps give the same
result however often they run.  When a source file was rewritten or removed, everything starts anew
in the next folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import REPORT_METRICS, MonitorConfig
from ..functions.time import shift_zone
from ..operators.latest import latest_per_key
from ..operators.metrics import Roles, evaluate_cells, rollup_cells, score_cells
from ..plans import base as B
from ..session import materialize
from ..sources.sinks import folder_exists, replace_partitions
from ..sources.tables import BASE_TABLES, Sources, table_path
from .decisions import file_stream, state_folder

# The column by which each table belongs to an application or a customer.
APPLICATION_KEYS = {"customer_applications": "id", "fraud_decisions": "customer_application_id"}
CUSTOMER_KEYS = {"customers": "id", "customer_fraud_reasons": "customer_id", "confirmed_fraud_logs": "customer_id"}
# Of these only the first row per customer changes anything.
EXISTENCE_TABLES = ("customer_fraud_reasons", "confirmed_fraud_logs")


def arrivals(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """New rows of all source tables as one stream, with one struct column per table."""
    tables = [
        file_stream(spark, table_path(root, name), name, files_per_batch).select(F.struct("*").alias(name))
        for name in BASE_TABLES
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def needed_rows(rows: DataFrame, table: str, config: MonitorConfig) -> DataFrame:
    """The part of a source table that decides its share of the base table.

    The parts of several batches together decide the same as all their rows do.
    """
    if table == "loans":
        return B.loans_since_launch(rows, config)
    if table == "fraud_decisions":
        time = F.col("created_at")
        ranked = B.decisions_since_launch(rows, config).withColumn(
            "_time", shift_zone(time, *config.decision_tz) if config.decision_tz else time
        )
        return latest_per_key(ranked, "customer_application_id", ["_time", "id"], ["created_at", "model_scores"]).drop("_time")
    if table in EXISTENCE_TABLES:
        return rows.select("customer_id").distinct()
    kept = {"customers": "high_confidence_fraud_indicator", "customer_applications": "product_type"}
    return rows.select("id", kept[table]).distinct()


class Upkeep:
    """The stored tables of one configuration under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, config: MonitorConfig):
        if config.keep_log_duplicates:
            raise ValueError("a table keyed by loan can't repeat loans")
        self.spark, self.folder, self.config = spark, folder, config

    def arrived(self, table: str) -> DataFrame:
        """All needed rows of a source table so far, with the number of their ``batch``."""
        return self.spark.read.parquet(f"{self.folder}/arrived/{table}")

    def apply(self, rows: DataFrame, batch: int) -> None:
        """Brings all tables up to date with one batch of the stream."""
        for table in BASE_TABLES:
            new = rows.where(F.col(table).isNotNull()).select(f"{table}.*")
            needed_rows(new, table, self.config).write.mode("overwrite").parquet(f"{self.folder}/arrived/{table}/batch={batch}")
        path = f"{self.folder}/changes/batch={batch}"
        if not folder_exists(self.spark, f"{path}/_SUCCESS"):
            self.changed_rows(batch).write.mode("overwrite").parquet(path)
        changes = self.spark.read.parquet(path)
        weeks = [r[0] for r in changes.select(self.config.bucket).distinct().collect()]  # at most all weeks
        if weeks:
            self.update_base(changes, weeks)
            self.update_report(changes, weeks, batch)

    def first_loans(self, batch: int) -> bool:
        """Whether no loan arrived before the batch, so that all loans are touched."""
        return self.arrived("loans").where(F.col("batch") < batch).isEmpty()

    def touched_loans(self, batch: int) -> DataFrame:
        """The loans whose row can differ because of the batch."""
        loans = self.arrived("loans").where(F.col("batch") <= batch)
        found = loans.where(F.col("batch") == batch)
        if self.first_loans(batch):
            return found.drop("batch").distinct()
        for key, tables in (("customer_application_id", APPLICATION_KEYS), ("customer_id", CUSTOMER_KEYS)):
            changed = []
            for table, column in tables.items():
                rows = self.arrived(table).select("batch", F.col(column).alias(key))
                new = rows.where(F.col("batch") == batch).select(key)
                if table in EXISTENCE_TABLES:
                    new = new.join(rows.where(F.col("batch") < batch), key, "left_anti")
                changed.append(new)
            found = found.unionByName(loans.join(reduce(DataFrame.union, changed), key, "left_semi").select(found.columns))
        return found.drop("batch").distinct()

    def changed_rows(self, batch: int) -> DataFrame:
        """Rows that leave the base table (``change`` -1) and rows that enter it (+1).

        Where all loans are touched, the other tables are taken whole: to look for the rows of touched
        loans would only add joins, whose sorts all take memory in the same tasks.
        """
        loans, everything = materialize(self.touched_loans(batch)), self.first_loans(batch)
        tables = {"loans": loans}
        for key, owners in (("customer_application_id", APPLICATION_KEYS), ("customer_id", CUSTOMER_KEYS)):
            wanted = loans.select(F.col(key).alias("_wanted")).distinct()
            for table, column in owners.items():
                rows = self.arrived(table).where(F.col("batch") <= batch).drop("batch")
                if not everything:
                    rows = rows.join(wanted, rows[column] == wanted["_wanted"], "left_semi")
                tables[table] = rows.distinct()
        columns = B.base_columns(self.config)
        rows = B.base_table(Sources.of(self.spark, **tables), self.config).withColumn("change", F.lit(1))
        if folder_exists(self.spark, f"{self.folder}/base"):
            ids = loans.select(F.col("id").alias("loan_id"))
            old = self.spark.read.parquet(f"{self.folder}/base").join(ids, "loan_id", "left_semi")
            rows = rows.unionByName(old.select(*columns, F.lit(-1).alias("change")))
        return rows.groupBy(*columns).agg(F.sum("change").alias("change")).where("change != 0")

    def update_base(self, changes: DataFrame, weeks: list) -> None:
        path, bucket = f"{self.folder}/base", self.config.bucket
        rows = changes.where("change > 0").drop("change", "batch")
        if folder_exists(self.spark, path):
            stored = self.spark.read.schema(rows.schema).parquet(path).where(F.col(bucket).isin(weeks))
            rows = rows.unionByName(stored.join(changes.select("loan_id"), "loan_id", "left_anti"))
        replace_partitions(rows, path, bucket, weeks)

    def update_report(self, changes: DataFrame, weeks: list, batch: int) -> None:
        """Adds the signed rows to the score cells and computes the changed weeks from these."""
        config, by = self.config, [self.config.bucket]
        path = f"{self.folder}/cells"
        signed = score_cells(B.score_loans(changes, config), by, Roles.of(config, weight="change"))
        signed.write.mode("overwrite").parquet(f"{path}/batch={batch}")
        cells = self.spark.read.parquet(path).where((F.col("batch") <= batch) & F.col(config.bucket).isin(weeks))
        left = rollup_cells(cells, by).where("_pos + _neg > 0")
        replace_partitions(evaluate_cells(left, by, REPORT_METRICS), f"{self.folder}/report", config.bucket, weeks)


def keep_current(
    spark: SparkSession, root: str, folder: str, config: MonitorConfig, files_per_batch: int | None = None
) -> str:
    """Applies everything that has arrived under ``root`` since the last run.

    Returns the folder that holds the tables ``base`` and ``report``.
    """
    current = state_folder(spark, [table_path(root, name) for name in BASE_TABLES], folder)
    query = (
        arrivals(spark, root, files_per_batch)
        .writeStream.foreachBatch(Upkeep(spark, current, config).apply)
        .option("checkpointLocation", f"{current}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current
