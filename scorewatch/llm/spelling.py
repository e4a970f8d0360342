"""Groups spelling variants: words one letter apart, the rare one taken for a form of the common one.

Words are arranged in a trie by how often they hold each letter: the first level splits them by the
count of the first letter, the next level by that of the second, and so on.  A word that differs
from another one by one letter has at most one letter more of one kind (the surplus) and one less of
another (the deficit).  So a depth-first search that may spend one of each reaches every near word,
and only the words in the leaves it reaches are compared letter by letter.

The top of the trie is small and known to every task.  It tells which subtree holds a word, and
which subtrees a word has to be looked for in.  Each subtree is then searched by one task.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import stored

# Letters of the Latin-1 alphabet.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
# The levels of the trie: letters from frequent to rare ones, since those split words best.  All
# other letters share the last level.
LEVELS = "etaonirshdlucmfywgpbvkxqjz"
LEVEL_OF = np.full(256, len(LEVELS))
LEVEL_OF[np.frombuffer(LEVELS.encode("latin-1"), np.uint8)] = np.arange(len(LEVELS))

# Words that a task counts before it hands them on.
COUNTED_WORDS = 500_000
# A subtree is split if it has more words than this, and more than one in SUBTREES of all.  The
# second limit bounds the top of the trie, which every task gets.
SUBTREE_WORDS = 10_000
SUBTREES = 5_000
# Below so many words a branch of the trie is a leaf.
LEAF = 12
# Letters that are compared at once.
BLOCK = 20_000_000


def lower_case(word: str) -> str:
    """``word`` with A-Z in lower case."""
    return word.lower() if word.isascii() else word.translate(LOWER)


def count_words(docs: DataFrame, min_length: int, min_count: int, text_col: str = "text") -> DataFrame:
    """``word`` and ``n`` for all words of at least ``min_length`` letters found often enough."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            words: Counter[str] = Counter()
            for word, n in found.items():
                if len(word) >= min_length:
                    words[lower_case(word)] += n
            found.clear()
            return pa.record_batch([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                found.update(WORD.findall(text.as_py() or ""))
                if len(found) > COUNTED_WORDS:
                    yield flush()
        yield flush()

    parts = docs.select(F.col(text_col).cast("string")).mapInArrow(count, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def letter_counts(words: list[bytes]) -> np.ndarray:
    """How many letters of each level every word has."""
    levels, width = LEVEL_OF[np.frombuffer(b"".join(words), np.uint8)], len(LEVELS) + 1
    owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
    return np.bincount(owner * width + levels, minlength=len(words) * width).reshape(-1, width)


def one_letter_apart(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """For pairs of words, whether exactly one inserted, deleted or replaced letter parts them.

    It does if they aren't equal and all other letters lie in the common start and the common end.
    """
    lengths = np.array([[len(x) for x in a], [len(y) for y in b]])
    width, shared = int(lengths.max()), 0
    for step in (1, -1):
        x, y = (np.array([w[::step] for w in side], f"S{width}").view(np.uint8).reshape(-1, width) for side in (a, b))
        differ = np.pad(x != y, ((0, 0), (0, 1)), constant_values=True)
        shared = shared + differ.argmax(axis=1)
    close = (np.abs(lengths[0] - lengths[1]) <= 1) & (shared >= lengths.max(axis=0) - 1)
    return close & (shared < 2 * width)


class Top:
    """The top of the trie: which branches are split further, and into how many parts a full path
    is cut if too many words (all of them anagrams) share it."""

    def __init__(self):
        self.split: set[tuple] = set()
        self.parts: dict[tuple, int] = {}

    def home(self, counts: tuple) -> tuple:
        """The path of the subtree that a word with these letter counts lies in."""
        depth = 0
        while counts[:depth] in self.split:
            depth += 1
        return counts[:depth]

    def search(self, counts: tuple) -> list[tuple]:
        """The paths of all subtrees within one surplus and one deficit."""
        found, stack = [], [((), 1, 1)]
        while stack:
            path, surplus, deficit = stack.pop()
            if path not in self.split:
                found.append(path)
                continue
            n = counts[len(path)]
            stack.append(((*path, n), surplus, deficit))
            if surplus:
                stack.append(((*path, n + 1), 0, deficit))
            if deficit and n:
                stack.append(((*path, n - 1), surplus, 0))
        return found


def grow_top(words: DataFrame) -> Top:
    """Splits branches, level by level, until no subtree is too large."""
    top, limit = Top(), max(SUBTREE_WORDS, words.count() // SUBTREES)
    while True:

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sizes: Counter[tuple] = Counter()
            for batch in batches:
                if batch.num_rows:
                    rows = letter_counts([w.encode("latin-1") for w in batch.column(0).to_pylist()])
                    sizes.update(top.home(tuple(r)) for r in rows.tolist())
            yield pa.record_batch([pa.array(map(list, sizes), pa.list_(pa.int32())), pa.array(sizes.values(), pa.int64())], ["path", "n"])

        sizes = words.select("word").mapInArrow(count, "path array<int>, n long").groupBy("path").agg(F.sum("n").alias("n"))
        large = [(tuple(r.path), r.n) for r in sizes.where(F.col("n") > limit).collect()]  # at most SUBTREES
        top.parts = {path: -(-n // limit) for path, n in large if len(path) > len(LEVELS)}
        if len(large) == len(top.parts):
            return top
        top.split |= {path for path, _ in large if len(path) <= len(LEVELS)}


def deal(words: DataFrame, top: Top) -> DataFrame:
    """Each word once in the subtree that holds it, and once as a query in every one to search."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = lambda path, part: bytes(str((path, part)), "ascii")
        reach: dict[tuple, list[tuple]] = {}
        depth = max(map(len, top.split), default=-1) + 1
        for batch in batches:
            if not batch.num_rows:
                continue
            words = batch.column(0).to_pylist()
            nodes, queries, at = [], [], []
            for i, row in enumerate(letter_counts([w.encode("latin-1") for w in words]).tolist()):
                head = tuple(row[:depth])
                home = top.home(head)
                nodes.append(name(home, zlib.crc32(words[i].encode()) % top.parts.get(home, 1)))
                if head not in reach:
                    found = top.search(head)
                    reach[head] = [name(path, part) for path in found for part in range(top.parts.get(path, 1))]
                nodes += reach[head]
                queries += [False, *[True] * len(reach[head])]
                at += [i] * (1 + len(reach[head]))
            if len(reach) > 100_000:
                reach.clear()
            rows = batch.take(pa.array(at))
            yield pa.record_batch([pa.array(nodes, pa.binary()), pa.array(queries), *rows.columns], ["node", "query", "word", "n"])

    return words.select("word", "n").mapInArrow(place, "node binary, query boolean, word string, n long")


class Subtree:
    """The words of one subtree, sorted by letter counts: each branch is a range of rows."""

    def __init__(self, words: list[bytes], n: np.ndarray):
        counts = letter_counts(words)
        order = np.lexsort(counts.T[::-1])
        self.counts, self.n = counts[order].astype(np.int32), n[order]
        self.words = [words[i] for i in order.tolist()]
        self.rank = np.empty(len(words), np.int64)  # in code-point order
        self.rank[sorted(range(len(words)), key=self.words.__getitem__)] = np.arange(len(words))

    def leaves(self, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of queries and words whose letters differ by at most one surplus and one deficit.

        All queries go down the trie together; each branch takes those that can still afford it.
        """
        everyone = np.arange(len(counts))
        stack = [(0, len(self.words), 0, everyone, np.ones(len(counts), bool), np.ones(len(counts), bool))]
        while stack:
            low, high, level, queries, surplus, deficit = stack.pop()
            if high - low <= LEAF or level == len(LEVELS) + 1:
                for first in range(low, high, LEAF):
                    held = np.arange(first, min(first + LEAF, high))
                    more = self.counts[held, level:] - counts[queries, None, level:]
                    fits = (np.maximum(more, 0).sum(axis=2) <= surplus[:, None]) & (np.maximum(-more, 0).sum(axis=2) <= deficit[:, None])
                    q, w = np.nonzero(fits)
                    yield queries[q], held[w]
                continue
            column = self.counts[low:high, level]
            starts = np.flatnonzero(np.r_[True, column[1:] != column[:-1]])
            wanted = counts[queries, level]
            for start, end in zip(starts.tolist(), [*starts[1:].tolist(), high - low]):
                more = column[start] - wanted
                fits = (more == 0) | ((more == 1) & surplus) | ((more == -1) & deficit)
                if fits.any():
                    more = more[fits]
                    stack.append((low + start, low + end, level + 1, queries[fits], surplus[fits] & (more != 1), deficit[fits] & (more != -1)))

    def near(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a query and a word of this subtree that are one letter apart."""
        pairs, held, size = [], [], 0
        longest = max(map(len, words)) + 1

        def verify() -> None:
            q, w = (np.concatenate(side) for side in zip(*held))
            held.clear()
            ok = one_letter_apart([words[i] for i in q.tolist()], [self.words[i] for i in w.tolist()])
            pairs.append((q[ok], w[ok]))

        for q, w in self.leaves(letter_counts(words)):
            if len(q):
                held.append((q, w))
                size += len(q) * longest
                if size > BLOCK:
                    verify()
                    size = 0
        if held:
            verify()
        if not pairs:
            return np.array([], np.int64), np.array([], np.int64)
        q, w = (np.concatenate(side) for side in zip(*pairs))
        return q, w

    def answer(self, words: list[str]) -> pa.RecordBatch:
        """Per query with near words here: how many, and the most frequent one of them."""
        q, w = self.near([x.encode("latin-1") for x in words])
        order = np.lexsort((self.rank[w], -self.n[w], q))
        q, w = q[order], w[order]
        first = np.flatnonzero(np.r_[True, q[1:] != q[:-1]][: len(q)])
        best = w[first]
        columns = [
            pa.array([words[i] for i in q[first].tolist()], pa.string()),
            pa.array(np.diff(np.append(first, len(q)))),
            pa.array(self.n[best]),
            pa.array([self.words[i].decode("latin-1") for i in best.tolist()], pa.string()),
        ]
        return pa.record_batch(columns, ["word", "n_near", "near_n", "near"])


def search_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answers the queries of each subtree, whose own words come first."""
    node, words, counts, tree = None, [], [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        nodes, queries = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_numpy(zero_copy_only=False)
        edges = np.flatnonzero((nodes[1:] != nodes[:-1]) | (queries[1:] != queries[:-1])) + 1
        for start, end in zip([0, *edges.tolist()], [*edges.tolist(), len(nodes)]):
            if nodes[start] != node:
                node, words, counts, tree = nodes[start], [], [], None
            here = batch.column(2).slice(start, end - start).to_pylist()
            if not queries[start]:
                words += [w.encode("latin-1") for w in here]
                counts.append(batch.column(3).slice(start, end - start).to_numpy())
            elif words:
                tree = tree or Subtree(words, np.concatenate(counts))
                yield tree.answer(here)


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain of forms that starts at the word.

    Each round doubles the steps that are taken at once.  Chains are short, since every form is
    several times as frequent as the one before.
    """
    links = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(links.join(onward, "root", "left"))
        if not joined.where("next IS NOT NULL").take(1):
            return links
        links = stored(joined.select("word", F.coalesce("next", "root").alias("root")))


def spelling_variants(
    docs: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5, text_col: str = "text"
) -> DataFrame:
    """Every word with the more frequent word that it is a variant of.

    Words are runs of Latin-1 letters with A-Z in lower case; those with at least ``min_length``
    letters that occur ``min_count`` times or more take part.  ``n_near`` counts the words that are
    one inserted, deleted or replaced letter away.  The most frequent of them (of equally frequent
    ones the first in code-point order) is the word's ``form`` if it occurs at least ``ratio`` times
    as often; ``form_n`` is how often.  ``root`` is the end of the chain of forms, or the word
    itself.  NULL and empty texts have no words; an empty table gives no rows.
    """
    words = stored(count_words(docs, min_length, min_count, text_col))
    rows = deal(words, grow_top(words)).repartition("node").sortWithinPartitions("node", "query")
    near = rows.mapInArrow(search_subtrees, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    found = words.join(near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best), "word", "left")
    common = -F.col("best.less") >= F.lit(ratio) * F.col("n")
    found = stored(
        found.select(
            "word", F.when(common, F.col("best.near")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(common, -F.col("best.less")).alias("form_n"),
        )
    )
    roots = last_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
