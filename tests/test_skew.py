"""Salted many-to-one join: same rows as the plain join, hot keys spread over partitions."""

from pyspark.sql import functions as F

from compare import diff_rows
from scorewatch.operators.skew import hot_keys, salted_join


def test_hot_key_is_spread_and_result_is_unchanged(spark):
    # Key 7 holds a third of the facts; keys 0..99 hold the rest; key 500 has no dimension row.
    facts = spark.range(0, 30000).select(
        F.col("id").alias("fact_id"),
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 100).alias("k"),
    ).unionByName(spark.createDataFrame([(99999, 500)], "fact_id BIGINT, k BIGINT"))
    dims = spark.range(0, 100).select(F.col("id").alias("k"), (F.col("id") * 10).alias("v"))
    counts = facts.groupBy("k").count()
    hot = hot_keys(counts, "k", top=1)
    assert [r.k for r in hot.collect()] == [7]
    joined = salted_join(facts, dims, "k", hot, row_id="fact_id", salts=16)
    plain = facts.join(dims, "k", "inner")
    assert diff_rows([tuple(r) for r in joined.select("k", "fact_id", "v").collect()],
                     [tuple(r) for r in plain.select("k", "fact_id", "v").collect()]) is None
    spread = joined.where("k = 7").select(F.spark_partition_id().alias("p")).distinct().count()
    assert spread > 1
    left = salted_join(facts, dims, "k", hot, row_id="fact_id", how="left")
    assert left.count() == facts.count()


def test_dimension_is_never_copied_to_every_task(spark):
    facts = spark.range(1000).select(F.col("id").alias("fact_id"), (F.col("id") % 10).alias("k"))
    dims = spark.range(10).select(F.col("id").alias("k"), (F.col("id") * 10).alias("v"))
    joined = salted_join(facts, dims, "k", hot_keys(facts.groupBy("k").count(), "k", top=1), row_id="fact_id")
    assert "SortMergeJoin [k" in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == 1000
