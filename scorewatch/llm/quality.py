"""Quality rules from repetition: how much of a text lies inside repeated n-grams and lines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .text import annotate

# Largest share of a text's word characters that repeated n-grams may cover, by n-gram length.
# These and the next two limits are the published ones of the MassiveText web filter.
COVERED_BY_NGRAMS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
REPEATED_LINE_CHARS = 0.20
SYMBOLS_PER_WORD = 0.10

# The base rules, which hold whatever the limits above say.
LEAST_WORDS = 20
BASE_NGRAM = 8
BASE_REPEATED_PERCENT = 30

SYMBOLS = b"#*$%&|<>"
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)  # odd, so that no hash loses bits


def code_points(data: bytes) -> int:
    return len(data) if data.isascii() else len(data.decode())


def repeats(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a value occurs more than once, and where it occurred before."""
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    again, twice = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    again[order[1:]] = same
    twice[order[:-1]] = same
    return again | twice, again


def covered(starts: np.ndarray, n: int, words: int) -> np.ndarray:
    """The words inside the n-grams that start where ``starts`` is true."""
    edges = np.zeros(words + 1, np.int32)
    edges[: len(starts)] += starts
    edges[n : n + len(starts)] -= starts
    return np.cumsum(edges[:-1]) > 0


def measure(text: str) -> dict:
    """Counts of one text, its coverage by repeated n-grams and lines, and the verdict."""
    data = text.encode()
    words = data.split()
    n_words = len(words)
    lengths = np.fromiter(map(code_points, words), np.int64, n_words)
    word_chars = int(lengths.sum())
    seen, n_dup_lines, dup_line_chars = set(), 0, 0
    for line in data.split(b"\n"):
        if bare := line.strip():
            if line in seen:
                n_dup_lines += 1
                dup_line_chars += code_points(bare)
            seen.add(line)
    out = {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": len(data) - len(data.translate(None, SYMBOLS)),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": 0,
    }
    good = (
        dup_line_chars <= REPEATED_LINE_CHARS * word_chars
        and out["n_symbols"] <= SYMBOLS_PER_WORD * n_words
    )
    hashes = np.fromiter(map(hash, words), np.int64, n_words).view(np.uint64)
    rolling, most = hashes, 0.0
    for n in range(2, min(max(COVERED_BY_NGRAMS), n_words) + 1):
        rolling = rolling[:-1] * MULTIPLIER + hashes[n - 1 :]
        if n in COVERED_BY_NGRAMS:
            twice, again = repeats(rolling)
            if n == BASE_NGRAM:
                out["n_repeat_words"] = int(covered(twice, n, n_words).sum())
            share = int(lengths[covered(again, n, n_words)].sum()) / word_chars
            most = max(most, share)
            good &= share <= COVERED_BY_NGRAMS[n]
    out["repeated_share"] = most
    out["base_failed"] = n_words < LEAST_WORDS or 100 * out["n_repeat_words"] > BASE_REPEATED_PERCENT * n_words
    out["kept"] = bool(good) and not out["base_failed"]
    return out


COLUMNS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, repeated_share double"
)
TYPES = {"base_failed": pa.bool_(), "kept": pa.bool_(), "repeated_share": pa.float64()}


def judge_quality(docs: DataFrame, text_col: str = "text", carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``carry`` columns of every document with its counts and whether it is ``kept``.

    Words are runs of anything but ASCII white space.  ``n_repeat_words`` counts words in 8-word
    windows that occur twice or more; ``repeated_share`` is the largest share of word characters
    inside n-grams (5 to 10 words) that occurred before in the text.  A NULL or empty text has no
    words and is not kept.  Equal rows get equal answers, and an empty table gives no rows.
    """
    names = [c.split()[0] for c in COLUMNS.split(", ")]

    def judge(texts: list[str]) -> list[pa.Array]:
        found = [measure(t) for t in texts]
        return [pa.array([x[c] for x in found], TYPES.get(c, pa.int64())) for c in names]

    return annotate(docs, text_col, carry, COLUMNS, lambda: judge)
