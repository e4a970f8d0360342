"""Many-to-one joins that stay balanced when one key holds a large share of the rows.

Joining loans to one row of customer flags sends every loan of a customer to one task.  When a
single customer (an internal test account, a platform partner) holds a large share of all
loans, that task holds that share of the data.  Adaptive execution only splits joins whose
inputs are plain shuffles, which an aggregated dimension is not, so the split is made here:

1. the ``top`` keys with the most fact rows are *hot* (any key holding more than ``1 / top``
   of the rows is among them), which bounds what is broadcast;
2. each fact row of a hot key gets a salt from a hash of its own id, spreading the key over
   ``salts`` partitions; other rows get salt 0;
3. the dimension row of each hot key is repeated once per salt, other rows once;
4. the join runs on ``(key, salt)``.

The dimension may be as large as the facts, so it is always shuffled, never broadcast: every task
would hold all of it.  The number of partitions is given, or adaptive execution could merge those of
a hot key again.  The result is the plain join's result; only the partitioning differs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How many of the heaviest keys are salted; this bounds what is broadcast.
DEFAULT_HOT_KEYS = 1000
DEFAULT_SALTS = 64


def hot_keys(counts: DataFrame, key: str, top: int = DEFAULT_HOT_KEYS) -> DataFrame:
    """The ``top`` keys with the most rows; ``counts`` has ``key, count``.

    Any key holding more than ``1 / top`` of all rows is among them, and the list never has
    more than ``top`` rows, whatever the data size.  Only the choice of salted keys is bounded:
    every other key still joins, through the ordinary shuffle.
    """
    return counts.orderBy(F.col("count").desc(), F.col(key)).limit(top).select(key)


def salted_join(
    facts: DataFrame,
    dims: DataFrame,
    key: str,
    hot: DataFrame,
    row_id: str,
    how: str = "inner",
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Join ``facts`` to ``dims`` (at most one row per key) with hot keys spread over salts.

    ``hot`` lists the hot keys (bounded by construction, see :func:`hot_keys`) and ``row_id``
    is a column identifying a fact row, hashed to pick its salt deterministically so a retried
    task places every row as before.
    """
    marks = F.broadcast(hot.select(key).distinct().withColumn("_hot", F.lit(True)))
    salted_facts = (
        facts.join(marks, key, "left")
        .withColumn(
            "_salt",
            F.when(F.col("_hot"), F.pmod(F.xxhash64(F.col(row_id)), F.lit(salts))).otherwise(F.lit(0)),
        )
        .drop("_hot")
    )
    spread_dims = (
        dims.join(marks, key, "left")
        .withColumn(
            "_salt",
            F.explode(
                F.when(F.col("_hot"), F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long")))
                .otherwise(F.array(F.lit(0).cast("long")))
            ),
        )
        .drop("_hot")
    )
    partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_facts = salted_facts.repartition(partitions, key, "_salt")
    return salted_facts.join(spread_dims.hint("merge"), [key, "_salt"], how).drop("_salt")
