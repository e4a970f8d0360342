"""Near-duplicates by SimHash, found with a generalised pigeonhole search.

Two fingerprints that differ in at most ``d`` bits must, for any split of the bits into parts with
thresholds ``t``, differ in at most ``t`` bits on some part if the ``t + 1`` add up to ``d + 1``.
Parts of correlated bits tell fingerprints apart less well than others, so thresholds are not
equal: they are chosen to give the fewest candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .text import stored

SEED = 42
BITS = 64
# Cost of one probe (a row that is shuffled) in compared pairs, to weigh one against the other.
PROBE_COST = 500
# Buckets above this size are divided by more bits before their members are compared.
BUCKET = 2000


def fingerprint(text: str, shingle: int) -> int:
    """The signed 64-bit SimHash of a text's word shingles; 0 without words."""
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    n = min(shingle, len(words))
    starts = np.concatenate(([0], ends[: len(words) - n] + 1))
    hashes = [xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends[n - 1 :].tolist())]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and ``fingerprint`` (signed) of every document; NULL texts count as empty."""
    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, fingerprint long"

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py() or "", shingle) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.int64())], [id_col, "fingerprint"])

    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(compute, schema)


def bit_counts(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints and, for each pair of bits, how often both are set."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, together = 0, np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(values, axis=1, bitorder="little").astype(np.float32)
            total += len(bits)
            together += bits.T @ bits
        cells = [*together.astype(np.int64).ravel(), total]
        yield pa.record_batch([pa.array(range(len(cells)), pa.int32()), pa.array(cells, pa.int64())], ["cell", "n"])

    found = prints.select("fingerprint").mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    cells = np.zeros(BITS * BITS + 1)
    for row in found.collect():  # one row per pair of bits
        cells[row.cell] = row.n
    return int(cells[-1]), cells[:-1].reshape(BITS, BITS)


def agreement(n: int, together: np.ndarray) -> np.ndarray:
    """The chance that two fingerprints agree on both of two bits; on one, in the diagonal."""
    one = together / max(n, 1)
    p = np.diag(one)
    neither, first, second = 1 - p[:, None] - p + one, p[:, None] - one, p - one
    both = one**2 + neither**2 + first**2 + second**2
    np.fill_diagonal(both, p**2 + (1 - p) ** 2)
    return both


def group_bits(agree: np.ndarray, parts: int) -> list[list[int]]:
    """Bits in parts of nearly equal size, each chained from a bit to the most correlated free one."""
    single = np.diag(agree)
    tie = np.abs(agree - np.outer(single, single))
    free, out = set(range(BITS)), []
    for part in range(parts):
        chain = [min(free)]
        free.discard(chain[0])
        while len(chain) < (BITS + part) // parts:
            chain.append(max(free, key=lambda b: (tie[chain[-1], b], -b)))
            free.discard(chain[-1])
        out.append(chain)
    return out


def meeting(chain: list[int], agree: np.ndarray) -> float:
    """The estimated chance that two fingerprints agree on a whole chain of bits."""
    chance = agree[chain[0], chain[0]] if chain else 1.0
    for a, b in zip(chain, chain[1:]):
        chance *= agree[a, b] / agree[a, a]
    return float(chance)


def choose_thresholds(parts: list[list[int]], n: int, agree: np.ndarray, distance: int) -> tuple[float, list[int]]:
    """The cheapest thresholds (-1: not searched, 0 or 1) whose ``t + 1`` add up to ``distance + 1``."""
    pairs = n * (n - 1) / 2
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in parts:
        without = [[b for b in part if b != gone] for gone in part]
        costs = {
            -1: 0.0,
            0: PROBE_COST * n + pairs * meeting(part, agree),
            1: PROBE_COST * n * len(part) + pairs * sum(meeting(w, agree) for w in without),
        }
        step: dict[int, tuple[float, list[int]]] = {}
        for done, (cost, chosen) in best.items():
            for t, more in costs.items():
                if done + t + 1 <= distance + 1:
                    offer = (cost + more, [*chosen, t])
                    step[done + t + 1] = min(offer, step.get(done + t + 1, offer))
        best = step
    return best.get(distance + 1, (float("inf"), []))


def mask(bits: list[int]) -> int:
    """The bits as a signed 64-bit integer."""
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def choose_masks(n: int, together: np.ndarray, distance: int) -> list[int]:
    """Bit masks such that fingerprints within ``distance`` agree under at least one of them."""
    agree = agreement(n, together)
    choices = []
    for count in range((distance + 2) // 2, distance + 3):
        parts = group_bits(agree, count)
        cost, thresholds = choose_thresholds(parts, n, agree, distance)
        choices.append((cost, [(p, t) for p, t in zip(parts, thresholds) if t >= 0]))
    chosen = min(choices, key=lambda c: c[0])[1]
    return [mask([b for b in part if b != gone]) for part, t in chosen for gone in (part if t else [-1])]


def probes(prints: DataFrame, masks: list[int]) -> DataFrame:
    """Each fingerprint once per mask, with the bits it has under that mask."""
    value = F.col("fingerprint")
    keys = F.array(*(F.struct(F.lit(m).cast("long").alias("mask"), value.bitwiseAND(F.lit(m).cast("long")).alias("key")) for m in masks))
    return prints.select("fingerprint", F.explode(keys).alias("k")).select("k.mask", "k.key", "fingerprint")


def divide_large(found: DataFrame, distance: int) -> DataFrame:
    """``found`` with every bucket above ``BUCKET`` fingerprints divided by further bits.

    Its members agree on the mask, so the pigeonhole rule holds again on the other bits: each
    member goes to ``distance + 1`` smaller buckets, and no linked pair is lost.  The fingerprints
    are distinct, so at the latest a bucket with few open bits is small.
    """
    done = []
    while True:
        sizes = found.groupBy("mask", "key").count().where(F.col("count") > BUCKET)
        large = stored(sizes.select("mask", "key", F.lit(True).alias("large")))
        masks = [r.mask for r in large.select("mask").distinct().collect()]  # at most one per probe
        if not masks:
            return _union([*done, found])
        marked = stored(found.join(large, ["mask", "key"], "left"))
        done.append(marked.where("large is null").select("mask", "key", "fingerprint"))
        finer = []
        for m in masks:
            open_bits = [b for b in range(BITS) if not m >> b & 1]
            parts = [open_bits[i :: distance + 1] for i in range(distance + 1)]
            members = marked.where(F.col("large") & (F.col("mask") == m))
            finer.append(probes(members, [mask([b for b in range(BITS) if m >> b & 1] + p) for p in parts]))
        found = stored(_union(finer).distinct())


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def star_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links with the same connected components as ``a - b``: each node to its smallest one."""
    nodes, at = np.unique(np.concatenate((a, b)), return_inverse=True)
    i, j = at[: len(a)], at[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, root[i], low)
        np.minimum.at(new, root[j], low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    linked = root != np.arange(len(nodes))
    return nodes[linked], nodes[root[linked]]


def compare_buckets(found: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` that connect the same fingerprints as all pairs within ``distance``."""

    def links(masks: np.ndarray, keys: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = np.flatnonzero(np.r_[True, (masks[1:] != masks[:-1]) | (keys[1:] != keys[:-1])])
        after = np.repeat(np.append(starts[1:], len(keys)), np.diff(np.append(starts, len(keys))))
        at, step = np.arange(len(keys)), 1
        a, b = np.array([], np.int64), np.array([], np.int64)
        while len(at := at[at + step < after[at]]):
            near = at[np.bitwise_count((prints[at] ^ prints[at + step]).view(np.uint64)) <= distance]
            a, b = np.append(a, prints[near]), np.append(b, prints[near + step])
            if len(a) > 1_000_000:
                a, b = star_links(a, b)
            step += 1
        return star_links(a, b)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((3, 0), np.int64)  # the last bucket, which may go on in the next batch
        for batch in batches:
            rows = np.hstack((held, [c.to_numpy() for c in batch.columns]))
            last = np.flatnonzero((rows[:2] != rows[:2, -1:]).any(axis=0))
            cut = last[-1] + 1 if len(last) else 0
            held = rows[:, cut:]
            if cut:
                yield pa.record_batch([pa.array(x) for x in links(*rows[:, :cut])], ["a", "b"])
        if held.size:
            yield pa.record_batch([pa.array(x) for x in links(*held)], ["a", "b"])

    ordered = found.repartition("mask", "key").sortWithinPartitions("mask", "key", "fingerprint")
    return ordered.mapInArrow(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle: int, distance: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The id column, ``fingerprint`` and ``component_id`` of every document.

    Documents are linked if the SimHashes of their ``shingle``-word shingles differ in at most
    ``distance`` bits; ``component_id`` is the smallest id that links reach, a document's own id
    included.  Texts without words share fingerprint zero, which is linked like any other.  Equal
    fingerprints are searched once, however many documents share them.  Of a group whose ids are
    all NULL, ``component_id`` is NULL.  An empty table gives no rows.
    """
    prints = stored(fingerprints(docs, shingle, id_col, text_col))
    groups = stored(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")))
    n, together = bit_counts(groups)
    if n > 1:
        found = stored(probes(groups, choose_masks(n, together, distance)))
        links = compare_buckets(divide_large(found, distance), distance)
        roots = stored(connected_components(links))
        linked = groups.join(roots, F.col("fingerprint") == F.col("node"), "left")
        rooted = linked.select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
        lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
        groups = stored(rooted.join(lowest, "root").select("fingerprint", "component_id"))
    else:
        groups = groups.withColumnRenamed("first_id", "component_id")
    return prints.join(groups, "fingerprint").select(id_col, "fingerprint", "component_id")
