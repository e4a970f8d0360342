"""Exact deduplication as a stateful stream over text digests.

The stream's state lives on disk (RocksDB) and never expires: per digest it holds how often the
text has been seen, the smallest document id and the file that document lies in.  A digest seen
more than once is a hit, and hits count only after their full texts have been compared.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import folder_exists
from .text import new_folder, squeeze_space, stored

# State on disk.  A store is closed once its task has committed, so that executors don't keep the
# files of all stores (4 MB each at least) after the stream has ended.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}

# Up to so many repeated digests (some 40 bytes each) are sent to all executors to pick the texts
# that have to be compared.  With more of them every text takes part in the comparison.
BROADCAST_DIGESTS = 500_000

# The document with the smallest id; NULL ids come last.
SMALLEST_ID = "min(struct(id IS NULL AS no_id, id, file)) AS first"


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def with_digests(docs: DataFrame, id_col: str, text_col: str, digest: Callable[[Column], Column]) -> DataFrame:
    """``id``, normalised ``text``, ``file`` and ``digest`` of every document."""
    text = squeeze_space(F.col(text_col).cast("string"))
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.input_file_name().alias("file"))
    return texts.withColumn("digest", digest(F.col("text")))


def first_seen(arrivals: DataFrame, folder: str, state_dir: str) -> DataFrame:
    """Per digest: ``seen``, ``keep_id`` and ``keep_file``, from the state of a stream.

    ``arrivals`` is the table stored in ``folder``, and ``state_dir`` belongs to this table alone.  A
    further run reads only files that are new in the folder, and goes on where a stopped one was.
    """
    spark = arrivals.sparkSession
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        stream = spark.readStream.schema(arrivals.schema).parquet(folder)
        state = stream.groupBy("digest").agg(F.count("*").alias("seen"), F.expr(SMALLEST_ID))
        query = (
            state.writeStream.format("noop").outputMode("update")
            .option("checkpointLocation", state_dir).trigger(availableNow=True).start()
        )
        query.awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    kept = spark.read.format("statestore").load(state_dir)
    count, first = (F.col("value").getField(name) for name in kept.schema["value"].dataType.names)
    return kept.select(
        F.col("key.digest").alias("digest"), count.alias("seen"),
        first.getField("id").alias("keep_id"), first.getField("file").alias("keep_file"),
    )


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: Callable[[Column], Column] = sha256,
    state_dir: str | None = None,
) -> DataFrame:
    """For every document: ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``keep_file``.

    Texts are equal if they are identical once each run of ASCII white space is one space; NULL
    counts as empty.  Of equal texts the row with the smallest id is kept; rows that repeat that id
    are kept with it.  NULL ids are only kept where a text has no other id.  An empty table gives
    no rows.
    """
    texts = with_digests(docs, id_col, text_col, digest)
    arrivals = stored(texts.drop("text"))
    folder = arrivals.inputFiles()[0].rpartition("/")[0]
    groups = stored(first_seen(arrivals, folder, state_dir or new_folder(docs.sparkSession)))
    rows = arrivals.drop("file").join(groups, "digest")
    clashes = stored(unequal_texts(texts, groups))
    if clashes.take(1):  # there, the texts themselves tell the groups apart
        same = texts.join(clashes, "digest", "left_semi")
        apart = same.groupBy("digest", "text").agg(F.count("*").alias("seen"), F.expr(SMALLEST_ID))
        apart = apart.select("digest", "text", "seen", F.col("first.id").alias("keep_id"), F.col("first.file").alias("keep_file"))
        told = same.drop("file").join(apart, ["digest", "text"]).drop("text")
        rows = rows.join(clashes, "digest", "left_anti").unionByName(told)
    return rows.select(
        F.col("id").alias(id_col), "keep_id", F.col("seen").alias("group_size"),
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest", "keep_file",
    )


def unequal_texts(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """The digests that stand for more than one text: full texts are compared on every hit.

    All texts of a digest are equal exactly if the smallest equals the largest, which needs no
    pairs and combines before the shuffle, however many copies a text has.
    """
    repeated = groups.where("seen > 1").select("digest")
    if repeated.count() <= BROADCAST_DIGESTS:
        texts = texts.join(F.broadcast(repeated), "digest", "left_semi")
    extremes = texts.groupBy("digest").agg(F.min("text").alias("low"), F.max("text").alias("high"))
    return extremes.where("low != high").select("digest")


def add_batch(
    docs: DataFrame,
    batch: str,
    state_dir: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Add a batch of documents to those of earlier calls, and decide about all of them.

    Returns ``batch``, the id, ``keep_id``, ``group_size``, ``kept`` and ``keep_file`` of every document
    so far, by the rules of :func:`exact_duplicates`.  An earlier document is no longer kept when a copy
    with a smaller id arrives.

    Only the new texts are read, and those earlier ones whose digest comes up again.  So the documents
    must lie in Parquet files that stay where they are, with the same column names in every batch, and
    ids must not repeat between different texts.  Digests must all have the same length.  Repeating a
    call that was stopped finishes it; a batch that is already there is not added again.
    """
    spark, folder, stream = docs.sparkSession, f"{state_dir}/arrivals", f"{state_dir}/stream"
    id_type = docs.schema[id_col].dataType.simpleString()
    arrivals = lambda: spark.read.schema(f"digest binary, id {id_type}, file string, batch string").parquet(folder)
    if not folder_exists(spark, f"{folder}/batch={batch}/_SUCCESS"):
        texts = with_digests(docs, id_col, text_col, digest)
        known = texts.select("digest", "text").limit(0)
        if folder_exists(spark, folder):
            groups = first_seen(arrivals(), folder, stream)
            hits = stored(groups.join(texts.select("digest"), "digest", "left_semi"))
            files = [unquote(r.keep_file) for r in hits.select("keep_file").distinct().collect()]  # one row a file
            if files:
                earlier = with_digests(spark.read.parquet(*files), id_col, text_col, digest)
                same = (earlier["digest"] == hits["digest"]) & earlier["id"].eqNullSafe(hits["keep_id"])
                known = earlier.join(hits, same, "left_semi").select("digest", "text")
        keyed = with_exact_keys(texts, known)
        keyed.select("digest", "id", "file").write.mode("overwrite").parquet(f"{folder}/batch={batch}")
    groups = stored(first_seen(arrivals(), folder, stream))
    return arrivals().drop("file").join(groups, "digest").select(
        "batch", F.col("id").alias(id_col), "keep_id", F.col("seen").alias("group_size"),
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "keep_file",
    )


def with_exact_keys(texts: DataFrame, known: DataFrame) -> DataFrame:
    """``texts`` with a ``digest`` that no two different texts share, ``known`` ones included.

    A digest stays with the text that had it first.  Any other text gets its own bytes added.
    """
    each = known.withColumn("new", F.lit(0)).unionByName(texts.select("digest", "text", F.lit(1).alias("new")))
    seen = stored(each.groupBy("digest").agg(F.count("*").alias("seen")))
    clashes = stored(unequal_texts(each, seen))
    if not clashes.take(1):
        return texts
    owners = each.join(clashes, "digest", "left_semi").groupBy("digest").agg(F.min(F.struct("new", "text")).alias("owner"))
    own = F.col("owner").isNull() | (F.col("owner.text") == F.col("text"))
    longer = F.concat("digest", F.lit(bytearray(1)), F.col("text").cast("binary"))
    return texts.join(owners, "digest", "left").withColumn("digest", F.when(own, F.col("digest")).otherwise(longer))
