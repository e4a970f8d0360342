"""The corpus operators applied to a folder of tables, with production parameters.

Each function takes a session and the folder that holds ``documents.parquet`` and its companions,
and returns one row per document, piece or conversation.  Texts and token lists are reduced to
digests, so that two runs can be compared without moving the corpus.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .bpe import encode_and_decode
from .exact_dedup import exact_duplicates
from .language import identify_languages, train
from .line_dedup import apply_bitmaps, keep_bitmaps
from .overlap_join import similar_documents
from .packing import pack_documents
from .quality import judge_quality
from .simhash import near_duplicates
from .whitening import fixed_point, whiten

# Tokenizer files are found in this folder unless a caller names another.
TOKENIZER_DIR = os.environ.get("TOKENIZER_DIR", "")

# A quarter of all documents never takes part in training, so that accuracy can be measured.
HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 4 = 2"
TRAINING_DOCUMENTS = f"NOT ({HELD_OUT})"


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def packed_sequences(
    spark: SparkSession, root: str, tokenizer_dir: str = TOKENIZER_DIR
) -> DataFrame:
    """All documents as pieces of 2048-token training sequences, with a checksum per piece."""
    return pack_digests(pack_documents(read(spark, root, "documents"), f"{tokenizer_dir}/byte_bpe_50k.json", end_id=1))


def pack_digests(pieces: DataFrame) -> DataFrame:
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def coded_texts(spark: SparkSession, root: str, tokenizer_dir: str = TOKENIZER_DIR) -> DataFrame:
    """Every document encoded and decoded again, as the number of tokens and two digests."""
    coded = encode_and_decode(read(spark, root, "documents"), f"{tokenizer_dir}/word_bpe_49k.json")
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read(spark, root, "documents")
    found = identify_languages(docs, train(docs.where(TRAINING_DOCUMENTS)))
    return found.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "lang_pred", "score")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether it is kept."""
    return judge_quality(read(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped by SimHashes of three-word shingles that differ in at most two bits."""
    found = near_duplicates(read(spark, root, "documents"), shingle=3, distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays of its equals, and how many equals there are."""
    found = exact_duplicates(read(spark, root, "documents"))
    return found.select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"), "keep_file"
    )


def line_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that five or more documents share, as a digest."""
    docs = read(spark, root, "documents")
    cut = apply_bitmaps(docs, keep_bitmaps(docs))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped by three-word shingles of which nine tenths are the same."""
    return similar_documents(read(spark, root, "documents"), shingle=3, percent=90)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings on their 16 strongest components, in steps of 1/64 of a unit."""
    vectors = read(spark, root, "embeddings").select(
        "vec_id", fixed_point(F.col("embedding"), scale=64, shift=1_000_000).alias("vector")
    )
    return whiten(vectors, components=16)
