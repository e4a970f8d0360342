"""Spelling variants against a brute-force version."""

import random
import re
from collections import Counter

from scorewatch.llm import spelling
from scorewatch.llm.spelling import spelling_variants

SCHEMA = "doc_id long, text string, word string, n int, form string"
EXTRA = ("x", 1, "y")  # columns whose names the operator uses itself


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute(texts, min_length=6, min_count=5, ratio=5):
    fold = lambda w: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w)
    n = Counter(fold(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in n.items() if len(w) >= min_length and k >= min_count}
    near = {w: [v for v in n if one_apart(v, w)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v and n[v] >= ratio * n[w] else None for w, v in best.items()}
    out = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, n[w], len(near[w]), n.get(form[w]))
    return out


def made_up_texts():
    """Words over few letters, so that many are near each other, in very uneven numbers."""
    draw = random.Random(11)
    words = ["".join(draw.choice("abcÀé") for _ in range(draw.randint(5, 8))) for _ in range(400)]
    words += ["z" * 3000, "z" * 3001, "Separate", "seperate", "separrate", "eparate"]
    texts = [" ".join(w.upper() if draw.random() < 0.1 and w.isascii() else w for w in draw.choices(words, [1 / (i + 1) for i in range(len(words))], k=60)) for _ in range(500)]
    return [*texts, *["separate " * 600, "seperate," * 100, "separrate;" * 20, "sepperate " * 20, "z" * 3000 + " " + "z" * 3001] * 6, None, "", " \n"]


def test_variants_match_brute_force(spark):
    texts = made_up_texts()
    df = spark.createDataFrame([(i, t, *EXTRA) for i, t in enumerate(texts)], SCHEMA)
    wanted = brute(texts)
    assert any(v[0] and v[1] != v[0] for v in wanted.values())
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(df).collect()}
    assert found == wanted
    assert spelling_variants(df.limit(0)).count() == 0


def test_large_subtrees_are_split(spark, monkeypatch):
    texts = made_up_texts()
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    monkeypatch.setattr(spelling, "SUBTREE_WORDS", 2)
    monkeypatch.setattr(spelling, "SUBTREES", 1000)
    top = spelling.grow_top(spelling.count_words(df, 6, 5))
    assert top.split and top.parts  # some words are anagrams of each other
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(df).collect()}
    assert found == brute(texts)
