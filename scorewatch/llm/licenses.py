"""Licence detection by TF-IDF similarity to licence texts and notices, inherited by directory."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from importlib.resources import files as resources
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.skew import hot_keys, salted_join
from .text import stored

WORD = re.compile(r"[a-z]+|\d+(?:\.\d+)*")

# Whole licence texts: files named by SPDX identifier.
TEXTS = tuple(
    (file.name.removesuffix(".txt"), file.read_text("utf-8"))
    for file in sorted(resources(__package__).joinpath("license_texts").iterdir(), key=lambda f: f.name)
    if file.name.endswith(".txt")
)

_GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} Public "
    "License as published by the Free Software Foundation, either version {1} of the License, or (at your option) any "
    "later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without "
    "even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} Public License "
    "for more details. You should have received a copy of the GNU {0} Public License along with this program. If not, "
    "see <https://www.gnu.org/licenses/>."
)
# The standard headers of source files.
NOTICES = (
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the '
        "specific language governing permissions and limitations under the License.",
    ),
    ("GPL-2.0", _GNU.format("General", "2")),
    ("GPL-3.0", _GNU.format("General", "3")),
    ("LGPL-2.1", _GNU.format("Lesser General", "2.1")),
    ("LGPL-3.0", _GNU.format("Lesser General", "3")),
    ("AGPL-3.0", _GNU.format("Affero General", "3")),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
)

# Usual one-line statements and titles.
STATEMENTS = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "The MIT License (MIT)"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("GPL-2.0", "This program is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MPL-2.0", "Subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0"),
    ("LicenseRef-proprietary", "All rights reserved"),
)
# Says nothing about the licence where one is stated or permission is given, so it counts last.
RESERVED = "LicenseRef-proprietary"
GRANT = re.compile(
    r"hereby\s+grant|permission\s+is\s+granted|permission\s+to\s+use|(is|are)\s+permitted|licen[cs]ed\s+under|the\s+terms\s+of"
)
# A licence file whose text is none of the known ones.
UNKNOWN = "LicenseRef-unknown"

# The words of statements are the dimensions of their vectors.
TERMS = sorted({w for _, text in STATEMENTS for w in WORD.findall(text.lower())})
TERM_AT = {w: i for i, w in enumerate(TERMS)}
# Texts and notices are compared by pairs of words: licences share most words, but few pairs.
WHOLE = tuple([(name, [*pairwise(WORD.findall(text.lower()))]) for name, text in kind] for kind in (TEXTS, NOTICES))
PAIRS = sorted({p for kind in WHOLE for _, pairs in kind for p in pairs})
PAIR_AT = {p: i for i, p in enumerate(PAIRS)}
# All words that need a weight, those of statements first.
WORDS = TERMS + sorted({w for p in PAIRS for w in p} - TERM_AT.keys())
WORD_AT = {w: i for i, w in enumerate(WORDS)}
# Every text and notice has one of these, so that other files need no comparison with them.
CUE = re.compile("licen[cs]e|permission|redistribut|software")

# A machine-readable statement: licence identifiers, joined by operators and grouped by brackets.
_NAMED = r"\(* *[A-Za-z0-9][A-Za-z0-9.+:-]*(?: *\))*"
SPDX = re.compile(rf"SPDX-License-Identifier:[ \t]*({_NAMED}(?: +(?:AND|OR|WITH) +{_NAMED})*)")
# Values that say that nothing is stated.
NOT_STATED = ("NONE", "NOASSERTION")

# Names of files whose licence holds for their directory and everything below it; not source code.
LICENCE_FILE = (
    r"(?i)(^|/)(licen[cs]e|copying|unlicense)"
    r"(?![^/]*\.(c|cc|cpp|cs|css|go|h|hpp|java|jsx?|json|kt|lua|php|pl|py|rb|rs|scala|sh|sql|swift|tsx?|vue|xml|ya?ml)$)([.-][^/]*)?$"
)


def term_weights(files: DataFrame, text_col: str = "text") -> np.ndarray:
    """Inverse document frequency of every template word over all files."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = Counter(), 0
        for batch in batches:
            n += batch.num_rows
            for text in batch.column(0):
                found.update(WORD_AT.keys() & set(WORD.findall((text.as_py() or "").lower())))
        cells = [found[w] for w in WORDS] + [n]
        yield pa.record_batch([pa.array(range(len(cells)), pa.int32()), pa.array(cells, pa.int64())], ["term", "n"])

    counted = files.select(F.col(text_col).cast("string")).mapInArrow(count, "term int, n long")
    totals = np.zeros(len(WORDS) + 1)
    for row in counted.groupBy("term").agg(F.sum("n").alias("n")).collect():  # one row per template word
        totals[row.term] = row.n
    return np.log((1 + totals[-1]) / (1 + totals[:-1])) + 1


def spdx_expression(text: str) -> str | None:
    """The licence expression that a file's SPDX tags give; several tags hold together."""
    found = []
    for expression in SPDX.findall(text):
        while expression.count(")") > expression.count("("):  # closes a bracket before the tag
            expression = expression[: expression.rindex(")")].rstrip()
        whole = expression.count("(") == expression.count(")")
        if whole and expression not in NOT_STATED and expression not in found:
            found.append(expression)
    if len(found) > 1:
        found = [f"({e})" if " OR " in e else e for e in found]
    return " AND ".join(found) or None


def kin(name: str, words: list[str]) -> str:
    """Tells apart licences whose texts differ in a few passages only."""
    text = " ".join(words)
    if name == "GPL-3.0" and "remote network interaction" in text:
        return "AGPL-3.0"
    if name == "BSD-3-Clause" and "advertising materials mentioning" in text:
        return "BSD-4-Clause"
    if name == "BSD-3-Clause" and "endorse or promote" not in text:
        return "BSD-2-Clause"
    if name == "CC-BY-SA-4.0":
        parts = {"noncommercial": "-NC", "noderivatives": "-ND", "sharealike": "-SA"}
        return "CC-BY" + "".join(short for long, short in parts.items() if long in text) + "-4.0"
    return name


class Matcher:
    """Compares files with all templates by the cosine of their TF-IDF vectors."""

    def __init__(self, weights: np.ndarray, min_score: float):
        self.min_score = min_score
        self.weights = weights[: len(TERMS)]
        self.statements = np.stack([self.vector(WORD.findall(text.lower())) for _, text in STATEMENTS])
        self.pair_weights = np.array([weights[WORD_AT[a]] * weights[WORD_AT[b]] for a, b in PAIRS])
        self.whole = [[self.template(name, np.array([PAIR_AT[x] for x in p])) for name, p in kind] for kind in WHOLE]

    def vector(self, words: list[str]) -> np.ndarray:
        out = np.zeros(len(TERMS))
        for word in words:
            if word in TERM_AT:
                out[TERM_AT[word]] += 1
        out *= self.weights
        return out / (np.linalg.norm(out) or 1)

    def pair_vector(self, at: np.ndarray) -> np.ndarray:
        out = np.bincount(at, minlength=len(PAIRS) + 1)[:-1] * self.pair_weights
        return out / (np.linalg.norm(out) or 1)

    def template(self, name: str, at: np.ndarray) -> tuple[str, int, np.ndarray, int]:
        """Name, length, vector, and the fewest pairs that can reach ``min_score``: the heaviest ones."""
        vector = self.pair_vector(at)
        reached = np.cumsum(np.sort(vector**2)[::-1])
        return name, len(at), vector, int(np.searchsorted(reached, self.min_score**2 - 1e-9)) + 1

    def passage(self, at: np.ndarray, length: int, template: np.ndarray) -> tuple[float, int]:
        """The similarity and the start of the passage of a template's length that is most like it."""
        start = 0
        if len(at) > length:
            sums = np.cumsum(np.append(0, np.append(template * self.pair_weights, 0)[at]))
            start = int((sums[length:] - sums[:-length]).argmax())
        return float(self.pair_vector(at[start : start + length]) @ template), start

    def best(self, text: str) -> tuple[str | None, float]:
        """The licence that a file states, or None, and the similarity.

        SPDX tags count first, then a whole licence text, a header, and last a single line.
        """
        if tagged := spdx_expression(text):
            return tagged, 1.0
        text, min_score = text.lower(), self.min_score
        lines = [WORD.findall(line) for line in text.split("\n")]
        words = [w for line in lines for w in line]
        most = 0.0
        if CUE.search(text):
            at = np.array([PAIR_AT.get(p, len(PAIRS)) for p in pairwise(words)], np.int64)
            for kind, templates in zip((TEXTS, NOTICES), self.whole):
                found = [(*self.passage(at, n, t), n, name) for name, n, t, fewest in templates if len(at) >= fewest]
                score, start, n, name = max(found, default=(0.0, 0, 0, ""))
                if score >= min_score:
                    return kin(name, words[start : start + n + 1]) if kind is TEXTS else name, score
                most = max(most, score)
        # A statement has at least two template words in a row, which leaves few lines to compare.
        near = [p for p in [*lines, words] if any(a in TERM_AT and b in TERM_AT for a, b in pairwise(p))]
        if not near:
            return None, most
        scores = (np.stack([self.vector(p) for p in near]) @ self.statements.T).max(axis=0)
        for last in (False, True):
            score, name = max((s, name) for s, (name, _) in zip(scores.tolist(), STATEMENTS) if (name == RESERVED) == last)
            if score >= min_score and not (last and GRANT.search(text)):
                return name, score
            most = max(most, score)
        return None, most


def own_licenses(files: DataFrame, min_score: float, path_col: str, text_col: str) -> DataFrame:
    """``path``, ``own`` and ``score`` of every file; ``own`` is NULL if nothing reaches ``min_score``."""
    weights = term_weights(files, text_col)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(weights, min_score)
        for batch in batches:
            found = [matcher.best(t.as_py() or "") for t in batch.column(1)]
            names = pa.array([name for name, _ in found], pa.string())
            yield pa.record_batch([batch.column(0), names, pa.array([s for _, s in found], pa.float64())], ["path", "own", "score"])

    rows = files.select(F.col(path_col).cast("string").alias("path"), F.col(text_col).cast("string"))
    return rows.mapInArrow(match, "path string, own string, score double")


def scan_licenses(files: DataFrame, min_score: float = 0.8, path_col: str = "path", text_col: str = "text") -> DataFrame:
    """``path``, ``license``, ``score`` and ``inherited_from`` of every file.

    A file has the licence of its SPDX tags (an expression such as ``MIT OR Apache-2.0``), of its own
    notice or else that of the licence file in the nearest directory above it; ``inherited_from`` is
    that directory, the root being the empty string.  Of several licence files in a directory the best
    match counts, then the first name.  A licence file that matches nothing is ``LicenseRef-unknown``,
    and so is what inherits from it.  Files without any, and with a NULL path, get a NULL licence
    unless they state one.  A NULL or empty text states nothing, and texts are read whole.  Repeated
    rows all stay, and an empty table gives no rows.
    """
    directory = F.regexp_replace(F.concat(F.lit("/"), F.col("path")), "/[^/]*$", "")
    own = F.coalesce("own", F.when(F.col("path").rlike(LICENCE_FILE), UNKNOWN))
    found = stored(own_licenses(files, min_score, path_col, text_col).withColumns({"own": own, "directory": directory}))
    stated = found.where(F.col("path").rlike(LICENCE_FILE))
    best = F.min(F.struct(F.col("own") == UNKNOWN, -F.col("score"), F.col("own").alias("license"))).alias("best")
    licensed = stated.groupBy(F.col("directory").alias("above")).agg(best).select("above", "best.license")
    # Directories are few beside files, so ancestors are searched once per directory.
    parts = F.split("directory", "/")
    ancestors = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    above = found.select("directory").where("directory IS NOT NULL").distinct().withColumn("above", F.explode(ancestors))
    # A top directory is above very many others.
    hot = hot_keys(above.groupBy("above").count(), "above")
    nearest = salted_join(above, licensed, "above", hot, row_id="directory").groupBy("directory").agg(F.max(F.struct(F.length("above"), "above", "license")).alias("near"))
    joined = found.join(stored(nearest), "directory", "left")
    inherits = F.col("own").isNull()
    return joined.select(
        "path", F.coalesce("own", "near.license").alias("license"), "score",
        F.when(inherits, F.ltrim(F.col("near.above"), F.lit("/"))).alias("inherited_from"),
    )
