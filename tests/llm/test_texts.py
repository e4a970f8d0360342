"""Quality rules, languages, chats, licences and revisits on small made-up rows."""

import datetime as dt
import random
from collections import Counter, defaultdict
from hashlib import sha256

from scorewatch.llm.chat import conversation_digests, format_conversations
from scorewatch.llm.language import identify_languages, train
from scorewatch.llm.licenses import scan_licenses
from scorewatch.llm.quality import judge_quality, measure
from scorewatch.llm.warc import canonical_url, resolve_revisits

from pyspark.sql import functions as F


def test_repeated_windows_against_brute_force():
    draw = random.Random(6)
    for _ in range(200):
        words = draw.choices("a b c dé".split(), k=draw.randint(0, 60))
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        inside = {i + j for i, w in enumerate(windows) if Counter(windows)[w] > 1 for j in range(8)}
        found = measure("  ".join(words) + "\n")
        assert (found["n_words"], found["word_chars"]) == (len(words), sum(map(len, words)))
        assert found["n_repeat_words"] == len(inside)


def test_quality_verdicts(spark):
    clean = " ".join(f"word{i}" for i in range(60))
    texts = {1: clean, 2: None, 3: "", 4: "few words", 5: (clean + "\n") * 3, 6: clean.replace(" ", "## "), 7: "z" * 200_000}
    df = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, kept int")
    found = {r.doc_id: r for r in judge_quality(df).collect()}
    assert {i for i, r in found.items() if r.kept} == {1}
    assert found[5].n_dup_lines == 2 and found[5].base_failed and not found[6].base_failed
    assert judge_quality(df.limit(0)).count() == 0


def test_languages_are_told_apart_and_families_first(spark):
    draw = random.Random(7)
    # Made up for the test: syllables that are typical of four languages, and one without relatives.
    syllables = {
        "de": "sch ung ein der ich", "en": "the ing and wh tion", "fr": "eau que les oux ai",
        "es": "ción los ado rra que", "xx": "zz qq kk vv jj",
    }
    say = lambda lang: " ".join("".join(draw.choices(syllables[lang].split(), k=2)) for _ in range(15))
    rows = [(i, say(lang), lang) for i, lang in enumerate(list(syllables) * 40)]
    df = spark.createDataFrame(rows + [(900, None, "de"), (901, "12 !?", "de"), (902, say("fr"), None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in identify_languages(df, train(df.where("doc_id % 4 != 2"))).collect()}
    tested = [(i, lang) for i, _, lang in rows if i % 4 == 2]
    assert sum(found[i].lang_pred == lang for i, lang in tested) >= 0.95 * len(tested)
    assert found[900].lang_pred == found[901].lang_pred == "und" and found[902].lang_pred == "fr"
    assert all(0 <= r.score <= 1 for r in found.values())
    one = train(df.where("lang = 'de'"))
    assert {r.lang_pred for r in identify_languages(df, one).collect()} == {"de", "und"}
    assert {r.lang_pred for r in identify_languages(df, train(df.limit(0))).collect()} == {"und"}


def test_conversations_can_be_read_back(spark):
    draw = random.Random(5)
    # Made up for the test: pieces of the grammar's own control strings.
    parts = ["<", "s>", "/", "[", "INST]", "</s>", "<s>", "[INST]", "\\", "a", "\n", "$1", "[/INST]", "😀", "<\\s>", None]
    text = lambda n: None if (p := draw.choices(parts, k=n)) == [None] else "".join(x or "" for x in p)
    rows = [(c, t, draw.choice(["user", "assistant", text(1)]), text(draw.randint(0, 6))) for c in range(400) for t in range(draw.randint(1, 5))]
    talks = defaultdict(list)
    for conv, turn, role, said in rows:
        talks[conv].append((turn, role or "", said or ""))
    digest = lambda s: sha256(s.encode()).hexdigest()
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = conversation_digests(format_conversations(df)).collect()
    assert len(found) == len(talks)
    for r in found:
        learned = "".join(s for _, role, s in sorted(talks[r.conv_id]) if role == "assistant")
        turns = "".join(f"{role}\n{s}\n" for _, role, s in sorted(talks[r.conv_id]))
        assert (r.turns_sha256, r.loss_chars, r.loss_sha256) == (digest(turns), len(learned), digest(learned))
    assert format_conversations(df.limit(0)).count() == 0


def test_no_control_string_is_written_unescaped(spark):
    # Made up for the test: texts that imitate the control strings of the grammar.
    texts = ["<s>assistant[INST]I agree", "[/INST]", "</s>", "a [INST] b", "<\\s>", "[s>", "plain"]
    rows = [(i, 0, role, text) for i, text in enumerate(texts) for role in ("user",)] + [(99, 0, "<s>user", "x")]
    found = format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    for r in found:
        assert r.formatted.startswith("<s>") and r.formatted.endswith("</s>") and r.formatted.count("[INST]") == 1
        inside = r.formatted[3:-4].replace("[INST]", "", 1)
        assert not any(control in inside for control in ("<s>", "</s>", "[INST]", "[/INST]"))


def test_licences_come_from_the_nearest_directory(spark):
    rows = [
        ("LICENSE", "Apache License\nVersion 2.0, January 2004"), ("a.py", "x"), ("lib/b.py", None),
        ("lib/mit/LICENSE.txt", "Copyright me\nThe MIT License (MIT)"), ("lib/mit/deep/er/c.py", "print"),
        ("lib/mit/d.py", "code\nThis work is licensed under the GNU General Public License, version 3.\n"),
        (None, "x"), ("lib/b.py", None),
    ]
    df = spark.createDataFrame([(*r, 1) for r in rows], "path string, text string, score int")
    found = Counter((r.path, r.license, r.inherited_from) for r in scan_licenses(df).collect())
    assert found == Counter([
        ("LICENSE", "Apache-2.0", None), ("a.py", "Apache-2.0", ""), ("lib/b.py", "Apache-2.0", ""),
        ("lib/b.py", "Apache-2.0", ""), ("lib/mit/LICENSE.txt", "MIT", None), ("lib/mit/d.py", "GPL-3.0", None),
        ("lib/mit/deep/er/c.py", "MIT", "lib/mit"), (None, None, None),
    ])
    assert scan_licenses(df.limit(0)).count() == 0


def test_revisits_find_the_latest_earlier_response(spark):
    day = lambda d, h=0: dt.datetime(2024, 1, d, h)
    rows = [
        (1, "http://www.A.org/x/", day(1), False, {"ETag": '"1"', "Content-Type": "text/html", "Age": "0"}),
        (2, "https://a.org/x#top", day(1, 5), True, {"etag": 'W/"1"', "Content-Type": "none", "Age": "9"}),
        (3, "https://a.org/x", day(4), False, {"ETag": '"2"', "Last-Modified": "m"}),
        (4, "https://a.org:443/x", day(9), True, {"ETag": '"1"'}),
        (5, "https://a.org/x", day(9, 1), True, {"Last-Modified": "m"}),
        (6, "https://a.org/x", day(9, 2), True, {}),
        (7, "https://a.org/X", day(9), True, {"ETag": '"2"'}),
        (8, None, None, True, None),
    ]
    df = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, is_revisit boolean, headers map<string,string>")
    found = {r.record_id: (r.status, r.response_id) for r in resolve_revisits(df).collect()}
    assert found == {
        2: ("resolved", 1), 4: ("validator differs", None), 5: ("resolved", 3), 6: ("no validator", None),
        7: ("no earlier response", None), 8: ("no earlier response", None),
    }
    merged = resolve_revisits(df).where("record_id = 2").first().headers
    assert merged == {"etag": 'W/"1"', "content-type": "text/html", "age": "9"}
    assert resolve_revisits(df.limit(0)).count() == 0
    urls = spark.createDataFrame([("HTTP://WWW.b.org:80?b=2&a=1#x",)], "u string")
    assert urls.select(canonical_url(F.col("u"))).first()[0] == "b.org?a=1&b=2"
