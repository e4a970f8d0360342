"""Tokenising, coding and packing against the tokenizers library."""

import os
import random
import zlib
from array import array

import pytest
from tokenizers import Tokenizer

from scorewatch.llm.bpe import BytePairCoder, encode_and_decode
from scorewatch.llm.packing import ChunkIds, cut_lengths, pack_documents

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

# Made up for the test: random mixes of letters, signs, white space and special tokens.
RANDOM = random.Random(1)
PARTS = [*"abehinost THÉé½²١漢ǅΣς.,;:!?*'  \n\t_-\x85\xa0\x1ć", "'s", "</w>", "<|endoftext|>", "😀"]
TEXTS = ["".join(RANDOM.choices(PARTS, k=RANDOM.randint(0, 30))) for _ in range(5000)]
TEXTS += ["".join(RANDOM.choices("abhino", k=n)) for n in (59, 60, 61, 64, 3000)] + ["a" * 3001, "ab" * 900]
ROWS = [(i, t) for i, t in enumerate(TEXTS[:300])] + [(300, None), (301, ""), (None, "a"), (302, "word " * 20000), (0, TEXTS[0])]


def expected(path, texts):
    found = Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [array("I", e.ids).tobytes() for e in found]


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_coder_equals_the_library(path):
    coder, library = BytePairCoder(path), Tokenizer.from_file(path)
    ids = coder.encode(TEXTS)
    assert ids == expected(path, TEXTS)
    for found in ids[:2000]:
        assert coder.decode(found) == library.decode(array("I", found).tolist(), skip_special_tokens=False)


def test_remembered_chunks_equal_the_library():
    assert list(map(ChunkIds(BYTES).of, TEXTS)) == expected(BYTES, TEXTS)


def test_coding_a_table(spark):
    df = spark.createDataFrame([(*r, 1) for r in ROWS], "doc_id long, text string, ids int")
    found = sorted(((r.doc_id is None, r.doc_id, bytes(r.ids)) for r in encode_and_decode(df, WORDS).collect()), key=str)
    wanted = zip(ROWS, expected(WORDS, [t for _, t in ROWS]))
    assert found == sorted(((i is None, i, ids) for (i, _), ids in wanted), key=str)
    assert encode_and_decode(df.limit(0), WORDS).count() == 0


def test_every_token_is_packed_once(spark):
    df = spark.createDataFrame([(*r, 1) for r in ROWS], "doc_id long, text string, start int").repartition(3)
    pieces = [r.asDict() for r in pack_documents(df, BYTES, end_id=1, capacity=256).collect()]
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p["doc_id"], []).append(p)
        by_sequence.setdefault(p["sequence_id"], []).append(p)
    for (doc, _), ids in zip(ROWS[1:-1], expected(BYTES, [t for _, t in ROWS[1:-1]])):
        parts = sorted(by_doc[doc], key=lambda p: p["start"])
        assert b"".join(p["ids"] for p in parts) == ids + array("I", [1]).tobytes()
        assert {p["doc_tokens"] for p in parts} == {len(ids) // 4 + 1}
    assert sum(p["length"] for p in by_doc[0]) == 2 * by_doc[0][0]["doc_tokens"]  # the repeated row
    padding = 0
    for parts in by_sequence.values():
        end = 0
        for p in sorted(parts, key=lambda p: p["offset"]):
            assert p["offset"] == end
            end += p["length"]
        assert end <= 256
        padding += 0 if end & (end - 1) == 0 else 256 - end
    assert padding < 0.05 * sum(p["length"] for p in pieces)
    assert pack_documents(df.limit(0), BYTES, end_id=1).count() == 0


def test_cuts_are_made_only_where_they_pay():
    assert all(0 < cut_lengths(2048, 16)[n] <= n for n in range(1, 2049))
    assert cut_lengths(2048, 16)[1024] == 1024 and cut_lengths(2048, 16)[1025] < 1025
    assert cut_lengths(2048, 10**6) == list(range(2049))
