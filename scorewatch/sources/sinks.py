"""Writers of published tables.

Report tables are small (one row per week or per metric), but they are replaced together:
every table of a run is computed and checkpointed before the first one is overwritten, so a
failure while computing leaves the previous report intact and a rerun always produces the
same tables.  Checkpoints go to the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never to a machine-local folder.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir, materialize

__all__ = [
    "ensure_checkpoint_dir", "materialize", "output_root", "replace_tables", "write_csv",
    "table_exists", "folder_exists", "merge_by_key", "replace_partitions",
]


def output_root(spark: SparkSession, name: str) -> str:
    """Default location of a published table set: under the warehouse folder."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/" + name


def replace_tables(
    tables: Mapping[str, DataFrame], root: str, fmt: str = "parquet"
) -> dict[str, int]:
    """Replace ``{root}/{name}`` with each table, after all of them have been computed.

    Returns the number of rows written per table.
    """
    ready = {name: materialize(df) for name, df in tables.items()}
    for name, df in ready.items():
        df.write.mode("overwrite").format(fmt).save(f"{root.rstrip('/')}/{name}")
    sizes = [df.select(F.lit(name).alias("table_name")) for name, df in ready.items()]
    combined = sizes[0]
    for part in sizes[1:]:
        combined = combined.unionByName(part)
    return {r.table_name: r["count"] for r in combined.groupBy("table_name").count().collect()}


def write_csv(df: DataFrame, path: str) -> None:
    """Replace the CSV file set at ``path`` with ``df``, with a header row.

    Meant for small report tables: the rows go to a single part file so a spreadsheet can
    load them as they are.
    """
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return False
        raise


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on any file system that Spark can read."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def replace_partitions(rows: DataFrame, path: str, partition_by: str, values: Sequence) -> None:
    """Make ``rows`` the whole content of the partitions ``values`` of the table at ``path``.

    Other partitions aren't touched.  A partition without rows is replaced by an empty file, since
    an overwrite by partition leaves alone what it has no rows for.
    """
    ready = materialize(rows)
    ready.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_by).parquet(path)
    filled = {r[0] for r in ready.select(partition_by).distinct().collect()}
    for value in sorted(set(values) - filled):
        ready.drop(partition_by).limit(0).write.mode("overwrite").parquet(f"{path}/{partition_by}={value}")


def merge_by_key(
    spark: SparkSession,
    fresh: DataFrame,
    path: str,
    keys: Sequence[str],
    partition_by: str | None = None,
) -> dict[str, int]:
    """Make the table stored at ``path`` equal ``fresh``, keyed by ``keys``.

    Rows are classified against the stored table (inserted, updated, deleted, unchanged) and
    the table is rewritten only where something changed.  With ``partition_by`` the table is
    stored partitioned by that column and only the partitions holding a changed row are
    replaced (dynamic partition overwrite); if a touched partition would be left empty the whole
    table is rewritten, since an overwrite cannot drop a partition.  ``fresh`` is checkpointed
    first, so a rewrite never reads the files it replaces, and a rerun after a stop converges to
    the same table without duplicate keys.
    """
    ready = materialize(fresh)
    counts = {"inserted": 0, "updated": 0, "deleted": 0, "unchanged": 0}

    def write_all() -> None:
        writer = ready.write.mode("overwrite")
        (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)

    if not table_exists(spark, path):
        write_all()
        counts["inserted"] = ready.count()
        return counts
    stored = spark.read.schema(fresh.schema).parquet(path).select(*fresh.columns)
    cols = [c for c in fresh.columns if c not in keys]
    part = F.col(partition_by) if partition_by else F.lit(None)
    new = ready.select(
        *keys, F.struct(*cols).alias("_new"), F.lit(True).alias("_in_new"), part.alias("_pn")
    )
    old = stored.select(
        *keys, F.struct(*cols).alias("_old"), F.lit(True).alias("_in_old"), part.alias("_po")
    )
    cond = [new[k].eqNullSafe(old[k]) for k in keys]
    state = (
        F.when(F.col("_in_old").isNull(), "inserted")
        .when(F.col("_in_new").isNull(), "deleted")
        .when(~F.col("_new").eqNullSafe(F.col("_old")), "updated")
        .otherwise("unchanged")
    )
    # At most four states times the pairs of partition values: a small summary.
    summary = new.join(old, cond, "full_outer").groupBy(state.alias("s"), "_pn", "_po").count().collect()
    fresh_parts, touched = set(), set()
    for row in summary:
        counts[row.s] += row["count"]
        if row._pn is not None:
            fresh_parts.add(row._pn)
        if row.s != "unchanged":
            touched.update([row._pn, row._po])
    if not (counts["inserted"] or counts["updated"] or counts["deleted"]):
        return counts
    if partition_by is None or None in touched or not touched <= fresh_parts:
        write_all()
        return counts
    (
        ready.where(F.col(partition_by).isin(sorted(touched)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .parquet(path)
    )
    return counts
