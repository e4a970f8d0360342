"""Byte-pair encoding by speculation: propose tokens greedily, verify every adjacent pair, merge
exactly only where a pair fails.

A sequence of tokens is the encoding of a word exactly when each token encodes itself and no two
neighbours would have been merged across their boundary on the way.  The second condition depends
on the two tokens alone, so it is tested for all pairs of a batch at once in numpy.
"""

from __future__ import annotations

import heapq
import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .text import CHUNKS, split_punctuation

# Distinct chunks of text, and distinct words, remembered per Python worker: about 200 bytes each.
REMEMBERED_CHUNKS = 600_000

# Stands for the vocabulary's end-of-word suffix inside this module; no byte is written this way.
WORD_END = "\0"

NEVER = np.iinfo(np.int64).max

# Characters from which on a word is merged with a queue.
LONG_WORD = 60


class BytePairCoder:
    """Encodes and decodes with the vocabulary of a ``tokenizers`` JSON file.

    The file's own normaliser and pre-tokenizer split text into words; the merging is done here.
    Special tokens written out in a text become their ids, as that library does by default.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        self.normalizer, self.pre_tokenizer = library.normalizer, library.pre_tokenizer
        self.decoder = library.decoder
        model = config["model"]
        if model["type"] != "BPE" or model.get("ignore_merges") or model.get("continuing_subword_prefix"):
            raise ValueError(f"{path} is not a plain byte-pair vocabulary")
        self.suffix = model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in config["added_tokens"]}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_pattern = re.compile("|".join(map(re.escape, longest_first)) or r"(?!)")
        self.tokens = np.full(max([*model["vocab"].values(), *self.special.values()]) + 1, "", object)
        for token, i in [*model["vocab"].items(), *self.special.items()]:
            self.tokens[i] = token
        self._read_merges(model["vocab"], model["merges"])
        self.known: dict[str, bytes] = {}
        self.known_words: dict[str, bytes] = {}

    def _read_merges(self, vocab: dict[str, int], merges: list) -> None:
        """Tables by token id: when a token is made, and from which two."""
        size = len(self.tokens)
        self.made = np.full(size, -1, np.int64)  # the merge's place in the list; -1: never merged
        self.left, self.right = np.full(size, -1, np.int64), np.full(size, -1, np.int64)
        self.ids: dict[str, int] = {}
        for token, i in vocab.items():
            if len(token) == 1:
                self.ids[token] = i
            elif self.suffix and token == token[0] + self.suffix:
                self.ids[token[0] + WORD_END] = i
        text = {i: s for s, i in self.ids.items()}
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(merges):
            a, b = (vocab[x] for x in (pair.split(" ") if isinstance(pair, str) else pair))
            new = vocab[self.tokens[a] + self.tokens[b]]
            self.merges[a, b] = rank, new
            if self.made[new] < 0 and a in text and b in text:
                self.made[new], self.left[new], self.right[new] = rank, a, b
                text[new] = text[a] + text[b]
        codes = np.array([a * size + b for a, b in self.merges], np.int64)
        order = np.argsort(codes)
        self.pair_codes = np.append(codes[order], NEVER)
        ranks, results = np.array([*self.merges.values()], np.int64).reshape(-1, 2)[order].T
        self.pair_ranks, self.pair_results = np.append(ranks, NEVER), np.append(results, -1)
        # Only tokens that encode themselves are proposed.
        built = np.flatnonzero(self.made >= 0)
        sound = self.made < 0
        sound[built] = self.compatible(self.left[built], self.right[built], self.made[built])
        for i in built[np.argsort(self.made[built])]:
            sound[i] &= sound[self.left[i]] and sound[self.right[i]]
            if sound[i]:
                self.ids[text[i]] = int(i)
        self.longest = max(map(len, self.ids))

    def look_up(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place in the list and the result of each pair's merge; NEVER if there is none."""
        codes = a * len(self.tokens) + b
        found = np.searchsorted(self.pair_codes, codes)
        return np.where(self.pair_codes[found] == codes, self.pair_ranks[found], NEVER), self.pair_results[found]

    def compatible(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether each pair of neighbouring tokens stays apart, up to merge ``until``.

        Walks back in time: of the two tokens at the boundary the one made later is taken apart,
        which gives the pair that met there before.  A pair would have merged if its own merge
        comes before the merge that ended the meeting; among equal merges the leftmost is first.
        """
        good = np.ones(len(a), bool)
        # Merges strictly before ``end_a`` and up to ``end_b`` happen while the present pair meets.
        end_a = np.full(len(a), NEVER) if until is None else until.copy()
        end_b = end_a - 1
        at = np.arange(len(a))
        while len(at):
            rank, _ = self.look_up(a, b)
            merged = (rank < end_a) & (rank <= end_b)
            good[at[merged]] = False
            made_a, made_b = self.made[a], self.made[b]
            go_on = ~merged & ((made_a >= 0) | (made_b >= 0))
            # Of two copies of one merge the left is made first, so the right is undone first.
            undo_a = made_a > made_b
            end_a, end_b = np.where(undo_a, made_a, end_a), np.where(undo_a, end_b, made_b)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
            at, a, b, end_a, end_b = (x[go_on] for x in (at, a, b, end_a, end_b))
        return good

    def propose(self, word: str) -> list[int] | None:
        """The longest known token at each place; None if a character is unknown."""
        at, out, ids, longest = 0, [], self.ids, self.longest
        while at < len(word):
            for end in range(min(len(word), at + longest), at, -1):
                token = ids.get(word[at:end])
                if token is not None:
                    out.append(token)
                    at = end
                    break
            else:
                return None
        return out

    def characters(self, word: str) -> list[int]:
        """The token of each character, without unknown ones."""
        last = len(word) - 2 if word.endswith(WORD_END) else len(word)
        parts = [*word[:last], word[last:]] if last < len(word) else word
        return [self.ids[c] for c in parts if c in self.ids]

    def merge(self, words: list[str]) -> list[list[int]]:
        """Exact merging: the earliest merge in the list first, from left to right.

        Every step makes one merge in each word that still has one, all words at once.
        """
        out = [self.characters(w) for w in words]
        short = [i for i, parts in enumerate(out) if 1 < len(parts) <= LONG_WORD]
        for i, parts in enumerate(out):
            if len(parts) > LONG_WORD:
                out[i] = self._merge_long(parts)
        lengths = np.array([len(out[i]) for i in short], np.int64)
        ids = np.fromiter((p for i in short for p in out[i]), np.int64, lengths.sum())
        owner = np.repeat(np.array(short, np.int64), lengths)
        while len(ids):
            rank, result = self.look_up(ids, np.append(ids[1:], 0))
            rank[np.append(owner[1:] != owner[:-1], True)] = NEVER
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lengths = np.diff(np.append(starts, len(ids)))
            first = np.minimum.reduceat(rank, starts)
            done = first == NEVER
            for start, length in zip(starts[done].tolist(), lengths[done].tolist()):
                out[owner[start]] = ids[start : start + length].tolist()
            at = np.flatnonzero((rank == np.repeat(first, lengths)) & (rank != NEVER))
            at = at[np.append(True, owner[at[1:]] != owner[at[:-1]])] if len(at) else at
            ids[at] = result[at]
            keep = np.repeat(~done, lengths)
            keep[at + 1] = False
            ids, owner = ids[keep], owner[keep]
        return out

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same for a very long word, in time that grows little faster than its length."""
        after, before = [*range(1, len(parts)), -1], [*range(-1, len(parts) - 1)]
        queue: list[tuple[int, int, int, int]] = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] >= 0:
                pair = parts[at], parts[after[at]]
                if pair in self.merges:
                    heapq.heappush(queue, (self.merges[pair][0], at, *pair))

        for at in range(len(parts)):
            offer(at)
        while queue:
            _, at, a, b = heapq.heappop(queue)
            gone = after[at]
            if parts[at] != a or gone < 0 or parts[gone] != b:
                continue  # one of the two has been merged since
            parts[at], parts[gone], after[at] = self.merges[a, b][1], -1, after[gone]
            if after[at] >= 0:
                before[after[at]] = at
            offer(before[at])
            offer(at)
        return [p for p in parts if p >= 0]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Token ids of each word: proposals where every pair holds, exact merging elsewhere."""
        proposals = [self.propose(w) for w in words]
        lengths = np.array([len(p) if p else 0 for p in proposals], np.int64)
        flat = np.fromiter((i for p in proposals if p for i in p), np.int64, lengths.sum())
        owner = np.repeat(np.arange(len(words)), lengths)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        fails = owner[inside[~self.compatible(flat[inside], flat[inside + 1])]]
        failed = np.union1d(fails, np.flatnonzero(lengths == 0)).tolist()
        for i, ids in zip(failed, self.merge([words[i] for i in failed])):
            proposals[i] = ids
        return proposals

    def words(self, chunk: str) -> list[str | int]:
        """The words of a chunk of text in this vocabulary's alphabet; special tokens as ids."""
        out: list[str | int] = []
        at = 0
        for found in self.special_pattern.finditer(chunk):
            out += self._plain_words(chunk[at : found.start()])
            out.append(self.special[found[0]])
            at = found.end()
        return out + self._plain_words(chunk[at:])

    def _plain_words(self, text: str) -> list[str]:
        if self.normalizer is not None:
            text = self.normalizer.normalize_str(text)
        end = WORD_END if self.suffix else ""
        return [w + end for w, _ in self.pre_tokenizer.pre_tokenize_str(text)] if text else []

    def learn(self, chunks: set[str]) -> None:
        """Encode the chunks that are not remembered yet, all their words together."""
        if len(self.known) + len(chunks) > REMEMBERED_CHUNKS:
            self.known.clear()
        split = {c: split_punctuation(c) for c in chunks if c not in self.known}
        new = [c for c in {p for pair in split.values() for p in pair} if c not in self.known]
        parts = [self.words(c) for c in new]
        ids = self.known_words
        if len(ids) > REMEMBERED_CHUNKS:
            ids.clear()
        distinct = list({w for p in parts for w in p if isinstance(w, str) and w not in ids})
        ids.update(zip(distinct, (array("I", i).tobytes() for i in self.encode_words(distinct))))
        for chunk, words in zip(new, parts):
            self.known[chunk] = b"".join(
                ids[w] if isinstance(w, str) else array("I", [w]).tobytes() for w in words
            )
        for chunk, (word, signs) in split.items():
            self.known[chunk] = self.known[word] + self.known[signs]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        split = [CHUNKS.findall(t) for t in texts]
        self.learn({c for chunks in split for c in chunks})
        return [b"".join(map(self.known.__getitem__, chunks)) for chunks in split]

    def decode(self, ids: bytes) -> str:
        """The text of token ids, special tokens included."""
        tokens = self.tokens[np.frombuffer(ids, "<u4")].tolist()
        return " ".join(tokens) if self.decoder is None else self.decoder.decode(tokens)


# Texts encoded together, in characters: bounds what a task holds besides the batch it reads.
TOGETHER = 8_000_000


@lru_cache(maxsize=2)
def coder(path: str) -> BytePairCoder:
    return BytePairCoder(path)


def groups(texts: Iterator[str], most: int = TOGETHER) -> Iterator[list[str]]:
    """``texts`` in lists of about ``most`` characters."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= most:
            yield group
            group, size = [], 0
    if group:
        yield group


def encode_and_decode(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every text and decode its ids again: the id column, ``ids``, ``decoded``.

    ``ids`` are little-endian unsigned 32-bit integers.  ``decoded`` is the text as the vocabulary
    can express it.  A NULL text counts as empty: no ids and an empty decoded text.  Repeated rows
    and NULL ids stay as they are, and an empty table gives no rows.
    """
    id_type = docs.schema[id_col].dataType
    schema = T.StructType(
        [T.StructField(id_col, id_type), T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.StringType())]
    )

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = coder(tokenizer_path)
        for batch in batches:
            at = 0
            for texts in groups(t.as_py() or "" for t in batch.column(1)):
                ids = bpe.encode(texts)
                yield pa.record_batch(
                    [
                        batch.column(0).slice(at, len(texts)),
                        pa.array(ids, pa.binary()),
                        pa.array(map(bpe.decode, ids), pa.string()),
                    ],
                    [id_col, "ids", "decoded"],
                )
                at += len(texts)

    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(code, schema)
