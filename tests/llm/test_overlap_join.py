"""The similarity join against a brute-force version."""

import random
import re

import numpy as np

from scorewatch.llm import overlap_join
from scorewatch.llm.overlap_join import InvertedLists, similar_documents

SCHEMA = "doc_id long, text string, node int, size int, key string, id int"
EXTRA = (1, 2, "x", 3)  # columns whose names the operator uses itself


def brute(rows, shingle, percent):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(shingle, len(words))
        sets[i] = {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if words else set()
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    return {i: (len(s), root[i]) for i, s in sets.items()}


def made_up_documents():
    """Chains of near copies, copies in other case and spacing, and a passage that many share."""
    draw = random.Random(2)
    words = lambda n: [f"w{draw.randint(0, 3000)}" for _ in range(n)]
    passage, texts = words(60), []
    for _ in range(25):
        text = words(draw.choice([1, 2, 8, 15, 60, 150]))
        for _ in range(draw.randint(1, 9)):
            texts.append(" ".join(text))
            if draw.random() < 0.3:
                texts.append("\n".join(text).upper())
            at = draw.randrange(len(text))
            text = text[:at] + words(draw.randint(0, 2)) + text[at + 1 :] or words(1)
    texts += [" ".join([*words(draw.randint(2, 9)), *passage]) for _ in range(40)]
    texts += [None, "", " \n", "one", "ONE", "one two", "long " * 30_000]
    draw.shuffle(texts)
    return list(enumerate(texts))


def found(df, **options):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(df, **options).collect()}


def test_components_match_brute_force(spark):
    rows = made_up_documents()
    df = spark.createDataFrame([(*r, *EXTRA) for r in rows], SCHEMA)
    assert found(df, shingle=3, percent=90) == brute(rows, 3, 90)
    assert similar_documents(df.limit(0)).count() == 0


def test_large_lists_are_searched_in_parts(spark, monkeypatch):
    monkeypatch.setattr(overlap_join, "PART_SHINGLES", 300)
    rows = made_up_documents()
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(df, shingle=2, percent=70) == brute(rows, 2, 70)


def test_repeated_and_missing_ids(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(None, text), (None, text + " x"), (5, text), (5, "other"), (5, text), (9, text + " y"), (3, "other")]
    result = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), shingle=3, percent=90).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in result) == sorted(
        [(0, 38, 5), (0, 39, 5), (5, 38, 5), (5, 1, 3), (5, 38, 5), (9, 39, 5), (3, 1, 3)]
    )


def test_every_similar_pair_is_found():
    draw = np.random.default_rng(4)
    sets = []
    for _ in range(30):
        base = draw.integers(0, 400, 80)
        sets += [np.unique(np.r_[base[draw.integers(0, 8) :], draw.integers(0, 400, 5)]) for _ in range(4)]
    sets.sort(key=len)
    lists = InvertedLists(sets, list(range(len(sets))), 80)
    for r, mine in enumerate(sets):
        near = [s for s in range(r) if 100 * len(np.intersect1d(mine, sets[s])) >= 80 * len(np.union1d(mine, sets[s]))]
        assert lists.similar(r) == near
