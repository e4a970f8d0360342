"""Harmonic packing of tokenised documents into fixed-length training sequences.

A piece of ``n`` tokens belongs to class ``k = capacity // n``: exactly ``k`` such pieces share a
sequence, whatever their exact lengths.  Filling a class therefore needs no search and no
knowledge of other tasks, so packing is a single pass over the documents without any shuffle.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .text import CHUNKS, split_punctuation

# Distinct chunks remembered per Python worker, about 200 bytes each.
REMEMBERED_CHUNKS = 700_000
# Longer chunks, such as whole passages in scripts without spaces, seldom come back.
LONGEST_REMEMBERED = 64


class ChunkIds(dict):
    """Token ids by chunk, as little-endian unsigned 32-bit integers; encodes what is missing."""

    def __init__(self, tokenizer_path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self._encode = Tokenizer.from_file(tokenizer_path).encode

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= REMEMBERED_CHUNKS:
            self.clear()
        word, signs = split_punctuation(chunk)
        if signs:
            ids = self[word] + self[signs]
        else:
            ids = array("I", self._encode(chunk, add_special_tokens=False).ids).tobytes()
        if len(chunk) <= LONGEST_REMEMBERED:
            self[chunk] = ids
        return ids

    def of(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, CHUNKS.findall(text)))


@lru_cache(maxsize=2)
def chunk_ids(tokenizer_path: str) -> ChunkIds:
    return ChunkIds(tokenizer_path)


@lru_cache(maxsize=4)
def cut_lengths(capacity: int, cut_cost: int) -> list[int]:
    """For each remaining length up to ``capacity``, how many tokens to cut off next.

    The whole length means no further cut.  Cutting at an exact slot size (``capacity // k``)
    leaves almost no padding there; a cut is made only if it saves more than ``cut_cost`` tokens
    of padding.  Solved from short to long lengths.
    """
    k = np.arange(1, capacity + 1)
    slots = np.unique(capacity // k)
    padding = capacity / (capacity // k) - k  # of a piece of length k in its class
    best, cut = np.zeros(capacity + 1), [0] * (capacity + 1)
    for n in range(1, capacity + 1):
        first = slots[slots < n]
        costs = cut_cost + padding[first - 1] + best[n - first]
        at = int(np.argmin(costs)) if len(first) else -1
        if at >= 0 and costs[at] < padding[n - 1]:
            best[n], cut[n] = costs[at], int(first[at])
        else:
            best[n], cut[n] = padding[n - 1], n
    return cut


class Packer:
    """Fills the sequences of one task.  Holds at most one open sequence per class."""

    def __init__(self, capacity: int, cut_cost: int, first_sequence: int):
        self.capacity, self.cuts = capacity, cut_lengths(capacity, cut_cost)
        self.open: dict[int, list[tuple]] = {}
        self.next, self.rows = first_sequence, []

    def add(self, doc, ids: bytes) -> None:
        total, start = len(ids) // 4, 0
        while start < total:
            n = self.cuts[min(total - start, self.capacity)]
            piece = (doc, start, n, ids[4 * start : 4 * (start + n)], total)
            size = self.capacity // n
            pieces = self.open.setdefault(size, [])
            pieces.append(piece)
            if len(pieces) == size:
                self.close(self.open.pop(size))
            start += n

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for piece in pieces:
            self.rows.append((*piece, self.next, offset))
            offset += piece[2]
        self.next += 1

    def finish(self) -> None:
        """Pack what is left of all classes end to end, cutting where a sequence is full.  The
        last tokens go to sequences whose lengths are powers of two, which need no padding."""
        rest = [p for size in sorted(self.open) for p in self.open[size]]
        left, sequence, room = sum(p[2] for p in rest), [], 0
        self.open = {}
        for doc, start, n, ids, total in rest:
            at = 0
            while at < n:
                if not room:
                    room = min(self.capacity, 1 << (left.bit_length() - 1)) if left < self.capacity else self.capacity
                    left -= room
                take = min(room, n - at)
                sequence.append((doc, start + at, take, ids[4 * at : 4 * (at + take)], total))
                at, room = at + take, room - take
                if not room:
                    self.close(sequence)
                    sequence = []


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    cut_cost: int = 16,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise every document, end it with ``end_id`` and pack all tokens into sequences.

    One row per piece: the document's id, ``start`` (its tokens before this piece), ``length``,
    ``ids`` (little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and
    ``offset`` (the piece's place there).  Every token is in exactly one piece and the pieces of a
    sequence leave no gap.  A NULL or empty text is its end id alone.  Repeated rows are packed as
    often as they occur, a NULL id is kept, and an empty table gives no rows.

    A document is cut only at ``capacity`` and where a cut saves more than ``cut_cost`` tokens of
    padding.  A task that is run again numbers its sequences as before, and no two tasks share a
    number.
    """
    id_type = docs.schema[id_col].dataType
    schema = T.StructType(
        [T.StructField(id_col, id_type)]
        + [T.StructField(c, T.LongType()) for c in ("start", "length")]
        + [T.StructField("ids", T.BinaryType())]
        + [T.StructField(c, T.LongType()) for c in ("doc_tokens", "sequence_id", "offset")]
    )
    end = array("I", [end_id]).tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, arrow_schema = chunk_ids(tokenizer_path).of, None
        packer = Packer(capacity, cut_cost, TaskContext.get().partitionId() << 33)
        for batch in batches:
            arrow_schema = pa.schema(
                [(id_col, batch.schema.types[0])]
                + [(f.name, pa.binary() if f.name == "ids" else pa.int64()) for f in schema.fields[1:]]
            )
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                packer.add(doc, ids_of(text.as_py() or "") + end)
                if len(packer.rows) >= 5000:
                    yield to_batch(packer, arrow_schema)
        packer.finish()
        if packer.rows:
            yield to_batch(packer, arrow_schema)

    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(pack, schema)


def to_batch(packer: Packer, schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*packer.rows)
    packer.rows = []
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
