"""Removal of lines that many documents share, by sorting line hashes instead of texts.

Lines are sorted by hash, document and position over range partitions.  Each task streams through
its range and marks every occurrence after the first document's.  A hash with very many lines
spans several ranges; each range then reports its share of that hash, and the shares are added up.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import stored


def line_key(line: bytes) -> bytes:
    """What is compared of a line: no ASCII white space at its ends, A-Z in lower case."""
    return line.strip().lower()


def line_hashes(docs: DataFrame, min_chars: int, id_col: str, text_col: str) -> DataFrame:
    """One row per line whose key has at least ``min_chars`` characters: 128-bit hash, document,
    line number.  Documents without an id are left out."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lines, digests = [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for n, line in enumerate((text.as_py() or "").encode().split(b"\n")):
                    key = line_key(line)
                    if len(key) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars):
                        ids.append(doc)
                        lines.append(n)
                        digests.append(blake2b(key, digest_size=16).digest())
            halves = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
            columns = [pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(ids, pa.int64()), pa.array(lines, pa.int64())]
            yield pa.record_batch(columns, ["high", "low", "doc", "line"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string")).where("doc IS NOT NULL")
    return rows.mapInArrow(hashes, "high long, low long, doc long, line long")


class RepeatedLines:
    """Streams through one sorted range.  Rows are ``(high, low, doc, line)`` with falling ids.

    Gives three kinds of rows: lines to drop; lines of a hash that may go on in a neighbouring
    range, still undecided; and for the first and last hash of the range how many documents it has
    here and which is the first.
    """

    def __init__(self, min_docs: int):
        self.min_docs = min_docs
        self.held = np.empty((4, 0), np.int64)  # of the present hash, while few documents have it
        self.key, self.docs, self.first, self.last_doc = None, 0, None, None
        self.border = True  # the present hash is the first of the range
        self.out: list[tuple] = []

    def add(self, rows: np.ndarray) -> None:
        starts = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(axis=0)) + 1
        bounds = [0, *starts.tolist(), rows.shape[1]]
        # Hashes of one line that lie wholly inside the batch can't be repeated; skip them fast.
        sizes = np.diff(bounds)
        runs = np.flatnonzero(sizes >= self.min_docs).tolist()
        for run in sorted({0, len(sizes) - 1, *runs}):
            self._run(rows[:, bounds[run] : bounds[run + 1]])

    def _run(self, rows: np.ndarray) -> None:
        key = (int(rows[0, 0]), int(rows[1, 0]))
        if key != self.key:
            if self.key is not None:
                if self.border:
                    self._report()
                self.border = False
            self.key, self.docs, self.first, self.last_doc = key, 0, int(rows[2, 0]), None
            self.held = rows[:, :0]
        docs = rows[2]
        self.docs += int((docs[1:] != docs[:-1]).sum()) + (int(docs[0]) != self.last_doc)
        self.last_doc = int(docs[-1])
        if self.border:
            self._emit(rows, undecided=True)
            return
        self.held = np.hstack((self.held, rows))
        if self.docs >= self.min_docs:
            self._emit(self.held[:, self.held[2] != self.first])
            self.held = rows[:, :0]

    def _emit(self, rows: np.ndarray, undecided: bool = False) -> None:
        key = rows[:2] if undecided else [[None] * rows.shape[1]] * 2
        self.out += zip(*(np.asarray(k).tolist() for k in key), rows[2].tolist(), rows[3].tolist(), [None] * rows.shape[1])

    def _report(self) -> None:
        self.out.append((*self.key, self.first, None, self.docs))

    def finish(self) -> None:
        if self.key is not None:
            self._report()
            self._emit(self.held, undecided=True)


def repeated_lines(hashes: DataFrame, min_docs: int) -> DataFrame:
    """``doc`` and ``line`` of every line to drop."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = RepeatedLines(min_docs)

        def flush() -> pa.RecordBatch:
            columns = [pa.array(c, pa.int64()) for c in zip(*lines.out)]
            lines.out = []
            return pa.record_batch(columns, ["high", "low", "doc", "line", "docs"])

        for batch in batches:
            if batch.num_rows:
                lines.add(np.vstack([c.to_numpy() for c in batch.columns]))
            if lines.out:
                yield flush()
        lines.finish()
        if lines.out:
            yield flush()

    order = ["high", "low", F.desc("doc")]
    ranges = hashes.repartitionByRange(*order).sortWithinPartitions(*order, "line")
    found = stored(ranges.mapInArrow(scan, "high long, low long, doc long, line long, docs long"))
    # At most two reports a range, so they are broadcast, and a line in very many documents stays
    # spread over tasks.
    reports = found.where("docs IS NOT NULL").groupBy("high", "low").agg(F.sum("docs").alias("n"), F.max("doc").alias("first"))
    undecided = found.where("docs IS NULL AND high IS NOT NULL").select("high", "low", "doc", "line")
    more = undecided.join(F.broadcast(reports.where(F.col("n") >= min_docs)), ["high", "low"]).where("doc != first")
    return found.where("high IS NULL").select("doc", "line").union(more.select("doc", "line"))


def pack_bits(lines: list[int]) -> bytes:
    """A compressed bitmap: 1 keeps a line, 0 drops it.  Lines after its end are kept."""
    keep = np.ones(max(lines) // 8 * 8 + 8, bool)
    keep[lines] = False
    return zlib.compress(np.packbits(keep).tobytes(), 1)


def keep_bitmaps(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc`` and ``keep``, a compressed bitmap of its lines, for documents that lose any.

    A line is dropped if its key has at least ``min_chars`` characters and occurs in at least
    ``min_docs`` documents, of which this one hasn't the largest id.  That document keeps all of
    its copies.  Ids are integers and identify texts.
    """
    hashes = stored(line_hashes(docs, min_chars, id_col, text_col))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [pack_bits(lines) for lines in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(keep, pa.binary())], ["doc", "keep"])

    dropped = repeated_lines(hashes, min_docs).groupBy("doc").agg(F.collect_list("line").alias("lines"))
    return stored(dropped.mapInArrow(pack, "doc long, keep binary"))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column, ``text`` without the dropped lines, ``n_lines`` (before) and ``n_dropped``.

    A document without a bitmap keeps all lines.  A NULL or empty text is one empty line.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, dropped = [], [], []
            for text, packed in zip(batch.column(1), batch.column(2)):
                text, packed = text.as_py() or "", packed.as_py()
                n = text.count("\n") + 1
                gone = 0
                if packed:
                    keep = np.ones(n, bool)
                    bits = np.unpackbits(np.frombuffer(zlib.decompress(packed), np.uint8))[:n]
                    keep[: len(bits)] = bits
                    text = "\n".join(line for line, stays in zip(text.split("\n"), keep.tolist()) if stays)
                    gone = n - int(keep.sum())
                texts.append(text)
                counts.append(n)
                dropped.append(gone)
            yield pa.record_batch(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64())],
                [id_col, "text", "n_lines", "n_dropped"],
            )

    rows = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    joined = rows.join(bitmaps, rows[id_col] == bitmaps["doc"], "left").select(id_col, "_text", "keep")
    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, text string, n_lines long, n_dropped long"
    return joined.mapInArrow(cut, schema)
