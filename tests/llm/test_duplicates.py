"""Exact, near and line duplicates against brute-force versions."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from scorewatch.llm import exact_dedup, simhash
from scorewatch.llm.components import connected_components
from scorewatch.llm.exact_dedup import add_batch, exact_duplicates
from scorewatch.llm.line_dedup import apply_bitmaps, keep_bitmaps

SCHEMA = "doc_id long, text string, seen int, line int, fingerprint int"
EXTRA = (1, 2, 3)  # columns whose names the operators use themselves


def test_exact_duplicates_even_if_digests_clash(spark):
    texts = ["a b", "a \n b", "a  b", "b a", "", None, " ", "ab", "é", "a" * 100_000]
    rows = [(i, t, *EXTRA) for i, t in enumerate(texts)]
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    wanted = {i: (min(g), len(g), i == min(g)) for g in groups.values() for i in g}
    df = spark.createDataFrame(rows, SCHEMA)
    weak = lambda text: F.length(text).cast("string").cast("binary")
    for found in (exact_duplicates(df), exact_duplicates(df, digest=weak)):
        assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found.collect()} == wanted
    assert exact_duplicates(df.limit(0)).count() == 0


def test_batches_on_one_state_equal_one_run(spark, workdir, monkeypatch):
    batches = {
        "monday": [(5, "a b"), (6, "c d"), (7, None), (8, "a  b")],
        "tuesday": [(3, "a b"), (9, "x y"), (10, "c d"), (11, "x y"), (12, "long text"), (13, "long text")],
        "friday": [(1, "x\ty"), (14, ""), (None, "c d"), (15, "z z"), (2, "z z")],
    }
    # All texts of one length share this digest, in one batch and across batches.
    weak = lambda text: F.lpad(F.length(text).cast("string"), 8, "0").cast("binary")
    for name, rows in batches.items():
        spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{workdir}/new files/{name}")
    tables = {name: spark.read.parquet(f"{workdir}/new files/{name}") for name in batches}
    columns = ("doc_id", "keep_id", "group_size", "kept")
    for kind, digest in (("weak", weak), ("strong", exact_dedup.sha256)):
        state = f"{workdir}/{kind}"
        add_batch(tables["monday"], "monday", state, digest=digest)
        with monkeypatch.context() as patch:  # stops once the new digests are written
            unequal = exact_dedup.with_exact_keys
            def then_stop(*tables):
                patch.setattr(exact_dedup, "first_seen", None)
                return unequal(*tables)
            patch.setattr(exact_dedup, "with_exact_keys", then_stop)
            with pytest.raises(TypeError):
                add_batch(tables["tuesday"], "tuesday", state, digest=digest)
        for name in ("friday", "tuesday", "friday"):
            found = add_batch(tables[name], name, state, digest=digest)
        wanted = exact_duplicates(spark.read.parquet(*(f"{workdir}/new files/{name}" for name in batches)))
        assert sorted(map(str, found.select(*columns).collect())) == sorted(map(str, wanted.select(*columns).collect()))
        assert {r.batch: r["count"] for r in found.groupBy("batch").count().collect()} == {n: len(r) for n, r in batches.items()}


def brute_lines(rows, min_chars, min_docs):
    key = lambda line: line.strip(" \t\n\r\x0b\x0c").translate({c: c + 32 for c in range(65, 91)})
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars:
                holders[key(line)].add(doc)
    shared = {k: max(v) for k, v in holders.items() if len(v) >= min_docs}
    out = {}
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if shared.get(key(line), doc) == doc]
        out[doc] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def test_lines_with_a_hot_line_over_many_ranges(spark):
    draw = random.Random(3)
    lines = lambda: draw.choice(["HOT line", "hot LINE  ", f"ÉÉ {draw.randint(0, 60)}", "x", "", f"cold {draw.randint(0, 900)}"])
    rows = [(i, "\n".join(lines() for _ in range(draw.randint(0, 8)))) for i in range(1500)] + [(2000, None), (2001, "HOT line")]
    df = spark.createDataFrame([(*r, *EXTRA) for r in rows], SCHEMA)
    settings = {"spark.sql.shuffle.partitions": "30", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = apply_bitmaps(df, keep_bitmaps(df, min_chars=4)).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in found} == brute_lines(rows, 4, 5)
    assert apply_bitmaps(df.limit(0), keep_bitmaps(df.limit(0))).count() == 0


def roots_of(nodes, links):
    root = {n: n for n in nodes}
    while True:
        before = dict(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            return root


def test_components_of_paths_and_hubs(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 150)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    wanted = roots_of({n for link in links for n in link}, links)
    assert found == {n: r for n, r in wanted.items() if n != r}


def test_fingerprint_counts_bits_of_shingles():
    text = "The cat  sat\non the mat the CAT sat"
    words = text.lower().split()
    hashes = [xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text, 3) % 2**64 == bits
    assert simhash.fingerprint("One two", 3) % 2**64 == xxh64_intdigest("one two", 42)
    assert simhash.fingerprint(" \n", 3) == 0


def test_search_finds_every_link_in_crowded_buckets(spark, monkeypatch):
    draw = random.Random(4)
    centres = [draw.getrandbits(64) for _ in range(5)]
    flip = lambda x: x ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64))
    prints = list({flip(draw.choice(centres)) for _ in range(400)} | {*centres, 0, 3})
    signed = np.array(prints, np.uint64).view(np.int64)
    links = [(a, b) for i, a in enumerate(signed.tolist()) for b in signed[i + 1 :].tolist() if ((a ^ b) % 2**64).bit_count() <= 2]
    monkeypatch.setattr(simhash, "BUCKET", 20)
    df = spark.createDataFrame([(x,) for x in signed.tolist()], "fingerprint long")
    n, together = simhash.bit_counts(df)
    found = simhash.compare_buckets(simhash.divide_large(simhash.probes(df, simhash.choose_masks(n, together, 2)), 2), 2)
    assert n == len(prints)
    assert roots_of(signed.tolist(), [tuple(r) for r in found.collect()]) == roots_of(signed.tolist(), links)


def test_masks_cover_all_pairs_whatever_the_size():
    together = np.full((64, 64), 0.25)
    np.fill_diagonal(together, 0.5)
    draw = random.Random(5)
    for n in (100, 10**7, 10**12):
        masks = simhash.choose_masks(n, together * n, 2)
        for _ in range(300):
            change = (1 << draw.randrange(64)) | (1 << draw.randrange(64))
            assert any(change & m % 2**64 == 0 for m in masks)


def test_near_duplicates_of_odd_rows(spark):
    rows = [(5, "a b c d"), (3, "A b  c d"), (9, None), (7, ""), (None, "a b c d"), (8, "q " * 50_000), (5, "a b c d")]
    df = spark.createDataFrame([(*r, *EXTRA) for r in rows], SCHEMA)
    found = simhash.near_duplicates(df, shingle=3, distance=2).collect()
    assert sorted((str(r.doc_id), r.component_id) for r in found) == [("3", 3), ("5", 3), ("5", 3), ("7", 7), ("8", 8), ("9", 7), ("None", 3)]
    assert simhash.near_duplicates(df.limit(0), 3, 2).count() == 0
