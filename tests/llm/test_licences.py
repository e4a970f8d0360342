"""Whole licence texts, headers of source files, and licence files that nobody knows."""

from hashlib import md5
from textwrap import fill

from scorewatch.llm.licenses import NOTICES, TEXTS, scan_licenses

CODE = "\ndef double(x):\n    return 2 * x\n" * 50


def test_whole_texts_and_headers_are_told_apart(spark):
    comment = lambda text: fill(text, 80, initial_indent="# ", subsequent_indent="# ")
    # Made up for the test: a holder of copyright, and code below the headers.
    rows = [(f"text/{name}", f"Copyright 2020 Jo Doe. All rights reserved.\n\n{text}") for name, text in TEXTS]
    rows += [(f"header/{name}", f"# Copyright 2020 Jo Doe. All Rights Reserved.\n{comment(text)}{CODE}") for name, text in NOTICES]
    bsd = dict(TEXTS)["BSD-3-Clause"]
    rows.append(("text/BSD-2-Clause", bsd[: bsd.index("3. Neither")] + bsd[bsd.index("THIS SOFTWARE") :]))
    found = scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()
    assert {r.path: r.license for r in found} == {path: path.split("/")[1] for path, _ in rows}


def test_unrecognised_licence_files_stop_inheritance(spark):
    rows = [
        ("LICENSE", dict(TEXTS)["MIT"]), ("a.py", CODE), ("lib/license.py", CODE), ("lib/b.py", CODE),
        # Made up for the test: terms that are no known licence.
        ("odd/COPYING", "All rights reserved. Permission to use this on Tuesdays is hereby granted."), ("odd/deep/c.py", CODE),
        ("own/d.py", "Copyright Jo Doe. All rights reserved.\n" + CODE),
    ]
    found = scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()
    assert {r.path: (r.license, r.inherited_from) for r in found} == {
        "LICENSE": ("MIT", None), "a.py": ("MIT", ""), "lib/license.py": ("MIT", ""), "lib/b.py": ("MIT", ""),
        "odd/COPYING": ("LicenseRef-unknown", None), "odd/deep/c.py": ("LicenseRef-unknown", "odd"),
        "own/d.py": ("LicenseRef-proprietary", None),
    }


def test_spdx_tags_count_before_similarity(spark):
    tag = "SPDX-License-" + "Identifier:"
    rows = {
        f"# {tag} MIT\n{CODE}": "MIT",
        f"/* {tag} (GPL-2.0-only WITH Linux-syscall-note) OR BSD-3-Clause */\n": "(GPL-2.0-only WITH Linux-syscall-note) OR BSD-3-Clause",
        f"// ({tag} Apache-2.0)\n": "Apache-2.0",
        f"<!-- {tag} MIT -->\n# {tag} CC0-1.0 OR ISC\n# {tag} MIT\n": "MIT AND (CC0-1.0 OR ISC)",
        f"# {tag} NOASSERTION\n# Released under the MIT License\n": "MIT",
        f"# {tag} <id> goes here\n": None,
        f"# {tag} (MIT OR\n": None,
    }
    name = lambda text: md5(text.encode()).hexdigest()
    found = scan_licenses(spark.createDataFrame([(name(t), t) for t in rows], "path string, text string"))
    assert {r.path: r.license for r in found.collect()} == {name(t): licence for t, licence in rows.items()}
