"""The columns of the ready-made corpus queries, against plain Python over the same documents."""

import os
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from compare import data_dir
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from scorewatch.llm import queries

SPACE = re.compile(r"[\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def texts(spark, root):
    rows = queries.read(spark, root, "documents").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in rows}


def words(text):
    return [w for w in SPACE.split(text) if w]


def hexdigest(text):
    return sha256(text.encode()).hexdigest()


def ids_of(tokenizer, text):
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer.encode(text, add_special_tokens=False).ids


def test_packed_pieces_hold_every_token_once(spark, root, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in queries.packed_sequences(spark, root).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == texts.keys()
    for doc, text in texts.items():
        ids, at = np.array([*ids_of(tokenizer, text), 1], "<u4"), 0
        for r in sorted(pieces[doc], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048


def test_coded_texts_equal_the_library(spark, root, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = {r.doc_id: tuple(r)[1:] for r in queries.coded_texts(spark, root).collect()}
    for doc, text in texts.items():
        ids = ids_of(tokenizer, text)
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert found.pop(doc) == (len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hexdigest(decoded))
    assert not found


def test_exact_groups(spark, root, texts):
    groups = defaultdict(list)
    for doc, text in texts.items():
        groups[SPACE.sub(" ", text)].append(doc)
    wanted = {(d, min(g), len(g), d == min(g), hexdigest(t)) for t, g in groups.items() for d in g}
    assert {tuple(r)[:5] for r in queries.exact_duplicate_groups(spark, root).collect()} == wanted


def test_lines_of_many_documents_stay_once(spark, root, texts):
    key = lambda line: line.strip(" \t\n\r\x0b\x0c").translate(LOWER)
    holders = defaultdict(set)
    for doc, text in texts.items():
        for line in text.split("\n"):
            holders[key(line)].add(doc)
    last = {k: max(d) for k, d in holders.items() if len(k) >= 40 and len(d) >= 5}
    wanted = set()
    for doc, text in texts.items():
        lines = text.split("\n")
        kept = [line for line in lines if last.get(key(line), doc) == doc]
        wanted.add((doc, len(lines), len(lines) - len(kept), hexdigest("\n".join(kept))))
    assert {tuple(r) for r in queries.line_deduplicated(spark, root).collect()} == wanted


def test_quality_counts(spark, root, texts):
    for r in queries.quality_verdicts(spark, root).collect():
        text, found = texts[r.doc_id], words(texts[r.doc_id])
        windows = [tuple(found[i : i + 8]) for i in range(len(found) - 7)]
        counts = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if words(line)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(found), sum(map(len, found)), len(repeated))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert r.base_failed == (len(found) < 20 or 100 * len(repeated) > 30 * len(found))
        assert not (r.base_failed and r.kept)


def test_fingerprints_and_their_groups(spark, root, texts):
    prints = {}
    for doc, text in texts.items():
        found = words(text.translate(LOWER))
        shingles = [" ".join(found[i : i + 3]) for i in range(max(len(found) - 2, 1))] if found else []
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[doc] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {doc: doc for doc in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            least = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
            changed |= least < group[a]
            group[a] = min(group[a], least)
    wanted = {(doc, f"{p:016x}", group[doc]) for doc, p in prints.items()}
    assert {tuple(r) for r in queries.near_duplicate_groups(spark, root).collect()} == wanted


def test_held_out_documents_get_a_learned_language(spark, root, texts):
    found = queries.predicted_languages(spark, root).collect()
    assert {r.doc_id for r in found} == texts.keys()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in found)
    assert all((r.lang_pred == "und") == (not any(map(str.isalpha, texts[r.doc_id]))) for r in found)
