"""What several text operators share: white space, word splitting, scratch tables."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import pyarrow as pa

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

# Unicode's White_Space characters, as a regular expression class without its brackets.
WHITE_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"

# White space with what follows it, up to the next white space.  No token of a tokenizer that drops
# white space or keeps it before words crosses the start of such a chunk, so that each distinct
# chunk has to be encoded only once.
CHUNKS = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")

# Signs that always begin a new token after a letter or digit.  Characters of special tokens and
# the apostrophe of ``'s`` are not among them.
PUNCTUATION = ".,;:!?*$%&#)]}\""

# The six ASCII white space characters, which separate words and are stripped from lines.
# ``bytes.split()`` and ``bytes.strip()`` without arguments use exactly these.
ASCII_SPACE = "[\\x20\\x09-\\x0D]"


def split_punctuation(chunk: str) -> tuple[str, str]:
    """A chunk as a word and the signs after it; no signs where the two might share a token."""
    word = chunk.rstrip(PUNCTUATION)
    if word and word != chunk and word[-1].isalnum() and word[-1] < "\u0100":
        return word, chunk[len(word) :]
    return chunk, ""


def squeeze_space(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), ASCII_SPACE + "+", " ")


def annotate(
    docs: DataFrame,
    text_col: str,
    carry: Sequence[str],
    added: str,
    compute: Callable[[], Callable[[list[str]], list[pa.Array]]],
) -> DataFrame:
    """The ``carry`` columns of every document with columns computed from its whole text.

    ``added`` is the schema of the new columns.  ``compute`` is called once a task and returns the
    function that gives their values for a list of texts; NULL texts arrive as empty ones.
    """
    columns = [*carry] if text_col in carry else [*carry, text_col]
    at = columns.index(text_col)
    names = [*carry, *(c.split()[0] for c in added.split(", "))]
    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in carry), added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        answer = compute()
        for batch in batches:
            found = answer([t.as_py() or "" for t in batch.column(at)])
            yield pa.record_batch([*batch.columns[: len(carry)], *found], names)

    return docs.select(*columns).mapInArrow(run, schema)


def stored(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """``df``, written once as compressed Parquet in the shared checkpoint folder and read back.

    Like a reliable checkpoint it cuts the lineage and survives lost executors, but it is
    columnar, so readers load only the columns they use.  The folder is deleted when the
    session's JVM ends.
    """
    spark = df.sparkSession
    path = new_folder(spark)
    writer = df.write.option("compression", "zstd")
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def new_folder(spark: SparkSession) -> str:
    """The path of a new folder for intermediate data, deleted when the session's JVM ends."""
    return f"{_session_folder(ensure_checkpoint_dir(spark), spark.sparkContext.applicationId)}/{uuid.uuid4().hex}"


@lru_cache
def _session_folder(checkpoints: str, application: str) -> str:
    """A folder of this process's own, made on the first call."""
    path = f"{checkpoints.rstrip('/')}/corpus-{uuid.uuid4().hex}"
    context = SparkContext._active_spark_context
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(context._jsc.hadoopConfiguration())
    files.mkdirs(folder)
    files.deleteOnExit(folder)
    return path
