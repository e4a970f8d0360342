"""Similarity join of documents by the Jaccard overlap of their word n-grams.

Two sets that are similar enough share at least T shingles.  A task finds such pairs with inverted
lists, the documents of each shingle.  For one document it merges its short lists with a heap and
counts in how many of them another document turns up.  The long lists aren't merged: the few
documents that already turned up often enough are looked up in them by binary search.

Which documents a task has to hold together follows from the shingles that similar sets may differ
in.  Shingles are dealt into more parts than that by their hashes, so similar sets agree on at least
one whole part, which other sets hardly ever do.  Most documents share no part and are done.  What
common parts connect is a family, and each family is searched by one task.  Families that are too
large for that are searched part by part, as far as they aren't linked yet.

Sets are compared by 64-bit hashes of their shingles.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from hashlib import blake2b
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .text import stored

SEED = 42
# Steps of the greatest size ratio that one band of sizes covers.
BAND_STEPS = 3
# Parts on which similar sets agree at least, besides one.  That many may be empty.
SPARE_PARTS = 2
# Odd numbers that mix the sum of a part's hashes with its place.
MIX, PLACE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
# Documents that meet at one part are divided into parts with about so many shingles in all.
PART_SHINGLES = 2_000_000
# Weight of merging against binary search when lists are divided into short and long ones.
MERGE_WEIGHT = 0.001


def shingle_hashes(text: str, shingle: int) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles; of the whole text if it has fewer words."""
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split()
    if not words:
        return np.array([], np.int64)
    joined, n = b" ".join(words), min(shingle, len(words))
    ends = (np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1).tolist()
    starts = [0, *(e + 1 for e in ends[: len(words) - n])]
    found = {joined[a:b] for a, b in zip(starts, ends[n - 1 :])}
    return np.sort(np.fromiter((xxh64_intdigest(s, SEED) for s in found), np.uint64, len(found)).view(np.int64))


def set_digest(hashes: np.ndarray) -> bytes | None:
    """Tells sets apart; None for an empty one, which equals nothing."""
    return blake2b(hashes.tobytes(), digest_size=16).digest() if len(hashes) else None


def least_overlap(size: int, percent: int) -> int:
    """How many shingles any similar set has in common with one of this size, at least."""
    return -(-percent * size // 100)


@lru_cache(100_000)
def bands(size: int, percent: int) -> list[tuple[int, int]]:
    """The bands in which a set of this size can meet similar ones, with their numbers of parts.

    Two sets meet in the band of the smaller one, whose parts are enough for the largest pair.
    """
    out, start, band = [], 1, 0
    while start <= size:
        end = start
        for _ in range(BAND_STEPS):
            end = 100 * end // percent + 1
        if least_overlap(size, percent) < end:
            both = end - 1 + 100 * (end - 1) // percent
            out.append((band, (100 - percent) * both // (100 + percent) + 1 + SPARE_PARTS))
        start, band = end, band + 1
    return out


def part_keys(hashes: np.ndarray, percent: int) -> np.ndarray:
    """One key per part of a set.  Any similar, but different set has at least one of them, too.

    Empty parts say nothing about a set.  They are left out as long as similar sets must agree on
    some other part.
    """
    size = len(hashes)
    if 100 * size < percent * (size + 1):
        return hashes[:0]
    keys, hashes = [], hashes.view(np.uint64)
    for band, parts in bands(size, percent):
        part = (hashes % np.uint64(parts)).astype(np.int64)
        sums, used = np.zeros(parts, np.uint64), np.bincount(part, minlength=parts) > 0
        np.add.at(sums, part, hashes)
        place = np.arange(parts, dtype=np.uint64) + np.uint64(band << 40)
        found = (sums * MIX) ^ (place * PLACE)
        keys.append(found[used] if parts - used.sum() <= SPARE_PARTS else found)
    return np.concatenate(keys).view(np.int64)


def describe(docs: DataFrame, shingle: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """The ``id``, ``size`` and digest (``node``) of every document's set, and in further rows the
    ``key`` of each of its parts.  ``head``, the start of the digest, is in both."""
    id_type = docs.schema[id_col].dataType
    names = ["id", "size", "node", "key", "head"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sets = [shingle_hashes(t.as_py() or "", shingle) for t in batch.column(1)]
            ids, nodes, keys = batch.column(0), [set_digest(s) for s in sets], [part_keys(s, percent) for s in sets]
            heads = np.array([int.from_bytes((n or b"")[:8], "little", signed=True) for n in nodes], np.int64)
            columns = [pa.array(map(len, sets), pa.int64()), pa.array(nodes, pa.binary()), pa.nulls(len(sets), pa.int64())]
            yield pa.record_batch([ids, *columns, pa.array(heads)], names)
            heads = np.repeat(heads, [len(k) for k in keys])
            none = [pa.nulls(len(heads), t) for t in (ids.type, pa.int64(), pa.binary())]
            yield pa.record_batch([*none, pa.array(np.concatenate(keys)), pa.array(heads)], names)

    schema = f"id {id_type.simpleString()}, size long, node binary, key long, head long"
    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(run, schema)


def shared_parts(described: DataFrame, classes: DataFrame) -> DataFrame:
    """``key``, ``node`` and ``size`` wherever different sets have a part in common."""
    parts = described.where("key IS NOT NULL").select("key", "head")
    extremes = parts.groupBy("key").agg(F.min("head").alias("low"), F.max("head").alias("high"))
    shared = parts.join(extremes.where("low != high").select("key"), "key").distinct()
    return shared.join(classes.select("node", "size", "head"), "head").select("key", "node", "size")


def full_sets(docs: DataFrame, shingle: int, text_col: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_hashes(t.as_py() or "", shingle) for t in batch.column(0)]
            columns = [pa.array(map(set_digest, sets), pa.binary()), pa.array((s.tobytes() for s in sets), pa.binary())]
            yield pa.record_batch(columns, ["node", "hashes"])

    return docs.select(F.col(text_col).cast("string")).mapInArrow(run, "node binary, hashes binary")


class InvertedLists:
    """The inverted lists of some sets, which are ordered by size."""

    def __init__(self, sets: list[np.ndarray], groups: list, percent: int):
        self.percent, self.sizes = percent, np.array([len(s) for s in sets])
        self.ends = np.cumsum(self.sizes)
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        shingles, self.list_of = np.unique(np.concatenate(sets), return_inverse=True)
        order = np.argsort(self.list_of, kind="stable")
        self.members = owner[order]
        self.starts = np.searchsorted(self.list_of[order], np.arange(len(shingles) + 1))
        self.entries = self.list_of[order] * len(sets) + self.members  # rising, for binary search
        self.group = np.unique(np.array(groups, object), return_inverse=True)[1]

    def similar(self, r: int) -> list[int]:
        """The sets before ``r``, in other groups, that are similar to it."""
        lists = self.list_of[self.ends[r] - self.sizes[r] : self.ends[r]]
        length = self.starts[lists + 1] - self.starts[lists]
        order = np.argsort(length, kind="stable")
        lists, length = lists[order], length[order]
        least = least_overlap(int(self.sizes[r]), self.percent)
        long = min(least - 1, int(least / (MERGE_WEIGHT * np.log2(length[-1] + 1) + 1)))
        short, length = lists[: len(lists) - long], length[: len(lists) - long]
        before = np.cumsum(length) - length
        held = self.members[np.arange(length.sum()) + np.repeat(self.starts[short] - before, length)]
        wanted = (held < r) & (self.sizes[held] >= least) & (self.group[held] != self.group[r])
        if wanted.sum() < least - long:
            return []
        cuts = np.cumsum(np.add.reduceat(wanted, before))[:-1]
        merged = heapq.merge(*(part.tolist() for part in np.split(held[wanted], cuts) if len(part)))
        counted = [(s, n) for s, again in groupby(merged) if (n := sum(1 for _ in again)) >= least - long]
        if not counted:
            return []
        found, overlap = np.array(counted).T
        probes = lists[len(lists) - long :, None] * len(self.sizes) + found
        at = np.minimum(np.searchsorted(self.entries, probes), len(self.entries) - 1)
        overlap = overlap + (self.entries[at] == probes).sum(axis=0)
        union = self.sizes[r] + self.sizes[found] - overlap
        return found[100 * overlap >= self.percent * union].tolist()

    def links(self) -> Iterator[tuple[int, int]]:
        """Links that join the same sets as all similar pairs do, together with the groups."""
        left = len(np.unique(self.group))
        for r in range(len(self.sizes) - 1, 0, -1):
            if left == 1:
                return
            for s in self.similar(r):
                if self.group[s] != self.group[r]:
                    self.group[self.group == self.group[s]] = self.group[r]
                    left -= 1
                    yield r, s


def search(meetings: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` between the nodes that meet.

    ``meetings`` has ``key``, ``part``, ``node`` and ``root``; nodes with the same root are linked
    already.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def solve() -> pa.RecordBatch:
            lists = InvertedLists([np.frombuffer(h, np.int64) for h in hashes], roots, percent)
            pairs = [(nodes[a], nodes[b]) for a, b in lists.links()]
            return pa.record_batch([pa.array([p[i] for p in pairs], pa.binary()) for i in (0, 1)], ["a", "b"])

        place, nodes, roots, hashes = None, [], [], []
        for batch in batches:
            for key, part, node, root, packed in zip(*(c.to_pylist() for c in batch.columns)):
                if (key, part) != place:
                    if len(nodes) > 1:
                        yield solve()
                    place, nodes, roots, hashes = (key, part), [], [], []
                nodes.append(node)
                roots.append(root)
                hashes.append(packed)
        if len(nodes) > 1:
            yield solve()

    rows = meetings.join(sets, "node").select("key", "part", "node", "root", "hashes").repartition("key", "part")
    return rows.sortWithinPartitions("key", "part", F.octet_length("hashes")).mapInArrow(run, "a binary, b binary")


def in_parts(lists: DataFrame) -> DataFrame:
    """``lists`` with the number of ``parts`` that each key's documents are divided into, and the
    ``part`` of each."""
    sizes = lists.groupBy("key").agg(F.ceil(F.sum("size") / PART_SHINGLES).alias("parts"))
    return lists.join(sizes, "key").withColumn("part", F.pmod(F.xxhash64("node"), "parts"))


def unresolved(lists: DataFrame, links: DataFrame) -> DataFrame:
    """The lists whose documents aren't all linked, with the ``root`` of each document.

    Of lists with the same documents only one is left.
    """
    roots = stored(connected_components(links)).withColumnRenamed("root", "linked")
    rooted = lists.join(roots, "node", "left").select("key", "node", "size", F.coalesce("linked", "node").alias("root"))
    rooted = stored(rooted)
    members = F.struct(F.bit_xor(F.xxhash64("node")).alias("mixed"), F.count("*").alias("n")).alias("members")
    described = rooted.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), members)
    open_keys = described.where("low != high").groupBy("members").agg(F.min("key").alias("key"))
    return stored(rooted.join(open_keys.select("key"), "key"))


def families(lists: DataFrame) -> DataFrame:
    """``lists`` with the ``family`` of each document: all that common parts connect, and ``total``,
    the shingles in it.  Similar documents are always of one family."""
    first = lists.groupBy("key").agg(F.min("node").alias("a"))
    links = stored(lists.join(first, "key").select("a", F.col("node").alias("b")).distinct())
    found = lists.join(stored(connected_components(links)), "node", "left")
    found = stored(found.select("key", "node", "size", F.coalesce("root", "node").alias("family")))
    sizes = found.select("family", "node", "size").distinct().groupBy("family").agg(F.sum("size").alias("total"))
    return found.join(sizes, "family")


def all_links(lists: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect the same nodes as all similar pairs."""
    lists = stored(families(lists))
    small = lists.where(F.col("total") <= PART_SHINGLES).select(F.col("family").alias("key"), "node").distinct()
    links = search(small.withColumns({"part": F.lit(0), "root": F.col("node")}), sets, percent)
    large = lists.where(F.col("total") > PART_SHINGLES).select("key", "node", "size")
    return links.union(links_in_large(stored(large), sets, percent)) if large.take(1) else links


def links_in_large(lists: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The same for families that are too large for one task.

    First each node goes to one of its keys only, and near copies mostly choose the same one.  Then
    one node of each linked group goes to the keys with too many documents for one part.  What is
    still open is searched completely: every two parts of a key meet in one task.
    """
    one = lists.groupBy("node", "size").agg(F.min("key").alias("key")).withColumn("root", F.col("node"))
    links = stored(search(in_parts(one), sets, percent))
    rest = unresolved(lists, links)
    large = in_parts(rest).where("parts > 1").groupBy("key", "root").agg(F.min(F.struct("node", "size")).alias("one"))
    if large.take(1):
        links = stored(links.union(search(in_parts(large.select("key", "root", "one.*")), sets, percent)))
        rest = unresolved(lists, links)
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other")
    meetings = in_parts(rest).select("*", other)
    both = F.struct(F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    return links.union(search(meetings.withColumn("part", F.xxhash64(both)), sets, percent))


def similar_documents(
    docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The id column, ``n_shingles`` and ``component_id`` of every document.

    A document's set holds its distinct ``shingle``-word shingles, A-Z in lower case, or its whole
    text if it has fewer words.  Documents are linked if their sets have ``percent`` or more
    hundredths of their union in common; ``component_id`` is the smallest id that links reach, a
    document's own id included.  Equal sets are searched once.  NULL texts and texts without words
    have no shingle and no link.  Rows with a NULL id are linked like others, but give no
    ``component_id``.  An empty table gives no rows.
    """
    described = stored(describe(docs, shingle, percent, id_col, text_col))
    known = described.where("key IS NULL").select("id", "size", "node", "head")
    classes = stored(known.where("node IS NOT NULL").groupBy("node", "size", "head").agg(F.min("id").alias("first_id")))
    lists = stored(shared_parts(described, classes))
    wanted = stored(classes.join(lists.select("node").distinct(), "node").select("first_id"))
    chosen = docs.join(wanted, docs[id_col].eqNullSafe(wanted["first_id"]), "left_semi")
    sets = stored(full_sets(chosen, shingle, text_col).dropDuplicates(["node"]))
    roots = stored(connected_components(stored(all_links(lists, sets, percent))))
    rooted = classes.join(roots, "node", "left").select("node", "first_id", F.coalesce("root", "node").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = stored(rooted.join(lowest, "root").select("node", "component_id"))
    return known.join(found, "node", "left").select(
        F.col("id").alias(id_col),
        F.col("size").alias("n_shingles"),
        F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
    )

