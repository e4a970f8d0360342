"""Reading the source tables from a relational database over JDBC.

Some deployments keep the lending tables in a database instead of a lake.  This reader returns
the same :class:`Sources` mapping as the Parquet reader, so every job runs unchanged.  Large
tables are read in parallel slices of a numeric column; the bounds only split the reads and
never filter rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from .tables import BASE_TABLES, SCHEMAS, Sources


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    split: tuple[str, int, int, int] | None = None,
) -> DataFrame:
    """One table over JDBC; ``split`` is ``(column, lower, upper, partitions)``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    name = table.split(".")[-1]
    if name in SCHEMAS:
        reader = reader.option("customSchema", SCHEMAS[name])
    for key, value in properties.items():
        reader = reader.option(key, value)
    if split is not None:
        column, lower, upper, partitions = split
        reader = (
            reader.option("partitionColumn", column)
            .option("lowerBound", lower)
            .option("upperBound", upper)
            .option("numPartitions", partitions)
        )
    return reader.load()


def read_sources_jdbc(
    spark: SparkSession,
    url: str,
    properties: Mapping[str, str],
    tables=BASE_TABLES,
    splits: Mapping[str, tuple[str, int, int, int]] | None = None,
    schema_prefix: str = "",
) -> Sources:
    """The source tables from a database, as a :class:`Sources` mapping."""
    splits = splits or {}
    frames = {
        name: read_jdbc_table(spark, url, f"{schema_prefix}{name}", properties, splits.get(name))
        for name in tables
    }
    return Sources.of(spark, **frames)
