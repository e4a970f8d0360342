"""Near-real-time views of the decision feed with Structured Streaming.

Two stateful streaming aggregations over the fraud decisions as they land:

* :func:`run_latest_scores` keeps, per application, the latest decision (ties to the highest
  id) and its score.  The state holds one candidate per application; a late row older than the
  held decision loses the maximum and changes nothing, a repeated row neither.
* :func:`run_weekly_scores` keeps per decision week the number of distinct decisions, the
  number with a finite current-model score and their exact sum.  Repeated decision ids are
  dropped by streaming deduplication, however far apart their copies arrive; late rows update
  their own week.

Both run in update mode with ``foreachBatch``: each micro-batch's changed rows are written to
the partition ``batch_id=N`` of a change log with dynamic partition overwrite, so a batch
replayed after a restart rewrites its own partition and never duplicates rows.  Readers
(:func:`read_latest_scores`, :func:`read_weekly_scores`) first upsert the changes they have not
seen into the maintained table, which holds one row per key.  Progress and state live beside
it, so a restarted query loses and repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import MonitorConfig
from ..functions import scores as S
from ..functions.time import week_start
from ..operators.latest import latest_per_key
from ..plans.base import with_scores
from ..session import materialize
from ..sources.sinks import table_exists
from ..sources.tables import SCHEMAS


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def file_stream(spark: SparkSession, path: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """The files of a source table at ``path`` as a stream, in file order.

    ``path`` is a folder of Parquet files; a single Parquet file is streamed from its folder
    with a file-name filter.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not _is_directory(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder or "/")
    return reader.parquet(path)


def state_folder(spark: SparkSession, source: str | list[str], folder: str) -> str:
    """The folder under ``folder`` for the stream's progress and tables.

    A file stream reads every file name once, and the rows of a file cannot be taken out of its
    state again.  So when a file that was read has since been rewritten or removed, the stream
    starts anew in the next folder.  Only names, times and sizes of the files are compared.
    """
    marks = ["path", "modificationTime", "length"]
    files = spark.read.format("binaryFile").load(source).select(*marks)
    log, attempt = f"{folder}/source_files", 0
    if table_exists(spark, log):
        logged = spark.read.parquet(log)
        attempt = logged.agg(F.max("attempt")).first()[0] or 0
        known = logged.where(F.col("attempt") == attempt).select(*marks)
        if known.join(files, marks, "left_anti").isEmpty():
            files = files.join(known, marks, "left_anti")
        else:
            attempt += 1
    files.withColumn("attempt", F.lit(attempt)).write.mode("append").parquet(log)
    return f"{folder}/stream-{attempt}"


def _upserted(spark: SparkSession, folder: str, key: str, columns: list[str]) -> DataFrame:
    """The table under ``folder`` with one row per ``key``, brought up to date from the change log.

    Only changes newer than the table are read.  A table lost while being replaced is built again
    from the whole log.
    """
    table, changes = f"{folder}/table", spark.read.parquet(f"{folder}/changes")
    if table_exists(spark, table):
        stored = spark.read.parquet(table)
        newest = stored.agg(F.max("batch_id")).first()[0]
        if newest is not None:
            changes = changes.where(F.col("batch_id") > newest)
            if changes.isEmpty():
                return stored
            changes = changes.unionByName(stored)
    materialize(latest_per_key(changes, key, ["batch_id"], columns)).write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)


def _batch_writer(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(table)
        )

    return write


def _run(updates: DataFrame, folder: str, name: str, every: str | None = None):
    """Start the query.  ``every=None`` processes what is available and stops (a scheduled
    job); an interval such as ``"1 minute"`` keeps it running and returns the live query."""
    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(_batch_writer(f"{folder}/changes"))
        .option("checkpointLocation", f"{folder}/checkpoint")
        .queryName(name)
    )
    if every is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    else:
        query = writer.trigger(processingTime=every).start()
    return query


def latest_decision_updates(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: the latest decision per application so far."""
    best = F.max(F.struct("created_at", "id", "model_scores")).alias("_best")
    return stream.groupBy("customer_application_id").agg(best).select(
        "customer_application_id",
        F.col("_best.id").alias("decision_id"),
        F.col("_best.created_at").alias("decision_time"),
        F.col("_best.model_scores").alias("model_scores"),
    )


def run_latest_scores(spark: SparkSession, source: str, folder: str, files_per_batch=None, every=None):
    """Log the latest decision per application from the decision files under ``source``, with all
    state in ``folder``."""
    updates = latest_decision_updates(file_stream(spark, source, "fraud_decisions", files_per_batch))
    return _run(updates, folder, "latest_scores", every)


def read_latest_scores(spark: SparkSession, folder: str, config: MonitorConfig) -> DataFrame:
    """The maintained table: one row per application with its latest decision and score."""
    latest = _upserted(
        spark, folder, "customer_application_id", ["decision_id", "decision_time", "model_scores"]
    )
    return with_scores(latest, config).select(
        "customer_application_id", "decision_id", "decision_time", "score"
    )


def weekly_score_updates(stream: DataFrame, config: MonitorConfig) -> DataFrame:
    """Streaming aggregate: per decision week, distinct decisions and finite scores so far."""
    v = S.parse_scores(F.col("model_scores"))
    score = S.first_score([S.key_score(v, k) for k in config.score_keys])
    finite = S.is_finite(F.col("_score"))
    return (
        stream.select("id", "created_at", "model_scores")
        .dropDuplicates(["id"])
        .select(week_start(F.col("created_at")).alias("decision_week"), score.alias("_score"))
        .groupBy("decision_week")
        .agg(
            F.count(F.lit(1)).alias("decisions"),
            F.count_if(finite).alias("scored"),
            F.sum(F.when(finite, F.col("_score"))).alias("score_sum"),
        )
    )


def run_weekly_scores(
    spark: SparkSession, source: str, folder: str, config: MonitorConfig, files_per_batch=None, every=None
):
    """Log per-week decision and score counts from the decision files under ``source``, with all
    state in ``folder``."""
    updates = weekly_score_updates(file_stream(spark, source, "fraud_decisions", files_per_batch), config)
    return _run(updates, folder, "weekly_scores", every)


def read_weekly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The maintained table: one row per decision week."""
    latest = _upserted(spark, folder, "decision_week", ["decisions", "scored", "score_sum"])
    return latest.select(
        "decision_week",
        "decisions",
        "scored",
        F.try_divide(F.col("score_sum").cast("double"), F.col("scored").cast("double")).alias("avg_score"),
    ).orderBy("decision_week")
