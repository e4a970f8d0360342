"""Turns a table of raw documents into packed training sequences.

Quality rules, language identification, exact and near-duplicate removal, packing: each stage works
on everything that the one before it kept.  ``run`` stores every stage's result in the shared
checkpoint folder, so a lost executor never repeats more than one stage.

Documents need the columns ``doc_id``, ``text`` and ``lang``; any others are carried along, whatever
they are called.  NULL, empty and letterless texts are dropped by the first two stages.  Ids may be
missing or repeated: rows count one by one, and of copies the one with the smallest id stays.  An
empty table gives no sequences.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewatch.llm.exact_dedup import exact_duplicates
from scorewatch.llm.language import UNDETERMINED, identify_languages, train
from scorewatch.llm.packing import pack_documents
from scorewatch.llm.quality import judge_quality
from scorewatch.llm.queries import TRAINING_DOCUMENTS
from scorewatch.llm.simhash import near_duplicates
from scorewatch.llm.text import stored

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def judged(docs: DataFrame, judge: Callable[[DataFrame, list[str]], DataFrame]) -> DataFrame:
    """``docs`` with the columns that ``judge`` adds, whatever the columns of ``docs`` are called.

    ``judge`` gets the table with ``in_`` before each name, so that none can clash with its own.
    """
    named = docs.toDF(*(f"in_{c}" for c in docs.columns))
    return judge(named, named.columns)


def restored(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` in ``found``, under their names."""
    return found.select(*(F.col(f"in_{c}").alias(c) for c in docs.columns))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without too much repetition or too many symbols."""
    found = judged(docs, lambda named, carry: judge_quality(named, "in_text", carry))
    return restored(found.where("kept"), docs)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text has a letter, which is all that telling its language takes.

    Those without a language get the predicted one.  Without any labelled document there is nothing
    to learn from, and the same texts stay.
    """
    machines = train(docs.where(TRAINING_DOCUMENTS))
    if not machines.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = judged(docs, lambda named, carry: identify_languages(named, machines, "in_text", carry))
    known = found.where(found.lang_pred != UNDETERMINED)
    return restored(known.withColumn("in_lang", F.coalesce("in_lang", "lang_pred")), docs)


def without(docs: DataFrame, copies: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` without the rows that ``copies`` names by their ``rank``.

    It gets the ``text`` of every row and a unique ``rank``: by id and then row, rows without an id
    last.  Rows are told apart by a stored number under a name that ``docs`` doesn't use.
    """
    row = "row"
    while row in map(str.lower, docs.columns):
        row += "_"
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()))
    rank = F.struct(F.isnull("doc_id").alias("no_id"), F.col("doc_id").alias("id"), F.col(row).alias("row"))
    found = copies(numbered.select(rank.alias("rank"), "text")).select(F.col("rank.row").alias(row))
    return numbered.join(stored(found), row, "left_anti").select(docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each set of equal texts."""
    return without(docs, lambda rows: exact_duplicates(rows, "rank").where("NOT kept"))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group whose SimHashes are linked."""
    return without(docs, lambda rows: near_duplicates(rows, shingle=3, distance=2, id_col="rank").where("rank != component_id"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The kept documents as pieces of 2048-token sequences, with their token ids."""
    return pack_documents(docs, TOKENIZER, end_id=1)


STAGES = [
    ("quality rules", good_quality),
    ("language ID", known_language),
    ("exact dedup", without_copies),
    ("SimHash near-dedup", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
