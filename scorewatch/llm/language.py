"""Language identification in two steps: the language family, then the language within it.

Both steps are one-versus-one linear support vector machines over hashed character n-grams.  Close
relatives are only ever told apart from each other, by machines trained on nothing else.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import annotate

# Families of languages by ISO 639-1 code.  A label outside this list is a family of its own.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "an ca co es fr gl it la oc pt ro sc wa",
    "slavic": "be bg bs cs hr mk pl ru sh sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd gv kw",
    "uralic": "et fi hu se",
    "turkic": "az ba crh kk ky tk tr tt ug uz",
    "indic": "as bn gu hi mr ne or pa sa sd si ur",
    "iranian": "fa ku ps tg",
    "dravidian": "kn ml ta te",
    "semitic": "am ar he mt ti",
    "malayic": "id jv ms su tl",
    "sinitic": "yue zh",
}
FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

UNDETERMINED = "und"
# Hashed features per text; n-grams of one to three characters share them.
DIMENSIONS = 4096
# Labelled texts that each language contributes to training, about.  A machine that separates two
# families gets no more texts of a family than this either.
TRAINING_TEXTS = 1500
STEPS = 200
REGULARISATION = 1e-4

_ASCII = np.array([c if chr(c).isalpha() else 32 for c in range(128)], np.uint32)


def family(language: str) -> str:
    return FAMILY.get(language.lower().replace("_", "-").split("-")[0], language)


def features(text: str) -> np.ndarray:
    """Square roots of hashed n-gram shares of a whole text, a vector of length one."""
    codes = np.frombuffer(text.lower().encode("utf-32-le"), "<u4")
    codes = np.where(codes < 128, _ASCII[codes & 127], codes)
    codes = codes[np.r_[True, (codes[1:] != 32) | (codes[:-1] != 32)]]  # one space between words
    counts, rolling = np.zeros(DIMENSIONS), codes
    for n in (1, 2, 3):
        if n > 1:
            rolling = rolling[:-1] * np.uint32(0x01000193) + codes[n - 1 :]
        counts += np.bincount((rolling * np.uint32(0x9E3779B1)) >> np.uint32(20), minlength=DIMENSIONS)
    return np.sqrt(counts / max(counts.sum(), 1)).astype(np.float32)


def separate(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights (the last is the bias) of a linear machine with squared hinge loss.

    ``y`` is 1 or -1; both sides weigh the same.  Accelerated full gradient steps: the rows have
    length one, so a fixed step is safe.
    """
    x = np.hstack((x, np.ones((len(x), 1), np.float32)))
    weight = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(STEPS):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead + 0.25 * (2 * ((weight * slack * y) @ x) - REGULARISATION * ahead)
        ahead = new + step / (step + 3) * (new - w)
        w = new
    return w


@dataclass(frozen=True)
class Machines:
    """What was learned: the languages, and a machine for each pair of names.

    A name is a language or, for the first step, ``family:`` and a family.
    """

    languages: tuple[str, ...]
    weights: dict[tuple[str, str], np.ndarray]

    def families(self) -> dict[str, list[str]]:
        members = defaultdict(list)
        for language in self.languages:
            members["family:" + family(language)].append(language)
        return dict(members)


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "lang") -> Machines:
    """One machine per pair of families and per pair of languages in a family.

    Trained on a sample of about ``TRAINING_TEXTS`` texts a language, chosen by a hash of the text
    after all distinct labelled texts have been counted.  Copies of a text count and teach once, rows
    without a text or a label not at all.  The label ``und`` means that nobody knows the language, so
    it teaches nothing either.
    """
    rows = labelled.select(F.col(text_col).cast("string").alias("text"), F.col(label_col).cast("string").alias("lang")).dropna()
    rows = rows.where(F.col("lang") != UNDETERMINED)
    rows = rows.withColumn("hash", F.xxhash64("text"))
    distinct = rows.select("lang", "hash").distinct()
    counts = {r.lang: r["count"] for r in distinct.groupBy("lang").count().collect()}  # one row a language
    languages = tuple(sorted(counts))
    families = Machines(languages, {}).families()
    roles = []  # which share of a language's texts takes which side in which machine
    for a, b in combinations(families, 2):
        for side, name in ((1, a), (-1, b)):
            members = families[name]
            roles += [(x, a, b, side, TRAINING_TEXTS / counts[x] / len(members)) for x in members]
    for members in families.values():
        for a, b in combinations(members, 2):
            roles += [(x, a, b, side, TRAINING_TEXTS / counts[x]) for side, x in ((1, a), (-1, b))]
    if not roles:
        return Machines(languages, {})
    table = labelled.sparkSession.createDataFrame(roles, "lang string, a string, b string, side int, share double")
    chance = F.pmod("hash", F.lit(1 << 20)) / (1 << 20)
    sample = rows.withColumn("chance", chance).join(F.broadcast(table), "lang").where("chance < share")
    sample = sample.dropDuplicates(["a", "b", "lang", "hash"])

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["side", "chance"])
        w = separate(np.stack([features(t) for t in group.text]), group.side.to_numpy(np.float32))
        return pd.DataFrame({"a": [group.a.iloc[0]], "b": [group.b.iloc[0]], "w": [w.tobytes()]})

    fitted = sample.groupBy("a", "b").applyInPandas(fit, "a string, b string, w binary")
    return Machines(languages, {(r.a, r.b): np.frombuffer(r.w, np.float32) for r in fitted.collect()})


class Identifier:
    """Applies trained machines to texts."""

    def __init__(self, machines: Machines):
        self.families = machines.families()
        self.pairs = sorted(machines.weights)
        self.weights = np.stack([machines.weights[p] for p in self.pairs] or [np.zeros(DIMENSIONS + 1, np.float32)], axis=1)

    def vote(self, names: list[str], margins: dict[tuple[str, str], float]) -> tuple[str, float]:
        """The name that wins most duels, and its confidence in the closest one (0 to 1)."""
        if len(names) == 1:
            return names[0], 1.0
        wins, sums, least = defaultdict(int), defaultdict(float), defaultdict(lambda: np.inf)
        for (a, b), margin in margins.items():
            if a in names and b in names:
                for name, m in ((a, margin), (b, -margin)):
                    wins[name] += m > 0
                    sums[name] += m
                    least[name] = min(least[name], m)
        best = max(names, key=lambda name: (wins[name], sums[name]))
        return best, 1 / (1 + float(np.exp(-4 * least[best])))

    def identify(self, texts: list[str]) -> list[tuple[str, float]]:
        out = [(UNDETERMINED, 0.0)] * len(texts)
        known = [i for i, t in enumerate(texts) if self.families and any(map(str.isalpha, t))]
        for start in range(0, len(known), 256):
            some = known[start : start + 256]
            x = np.stack([features(texts[i]) for i in some])
            margins = x @ self.weights[:-1] + self.weights[-1]
            for i, row in zip(some, margins.tolist()):
                duels = dict(zip(self.pairs, row))
                name, sure = self.vote([*self.families], duels)
                language, more = self.vote(self.families[name], duels)
                out[i] = language, min(sure, more)
        return out


def identify_languages(
    docs: DataFrame, machines: Machines, text_col: str = "text", carry: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """The ``carry`` columns of every document with ``lang_pred`` and ``score`` (0 to 1).

    Only the text is looked at.  A NULL text, or one without a letter, is ``und`` with score 0, as
    is every text if nothing was learned.  An empty table gives no rows.
    """

    def identify() -> Callable[[list[str]], list[pa.Array]]:
        identifier = Identifier(machines)

        def answer(texts: list[str]) -> list[pa.Array]:
            found = identifier.identify(texts)
            return [pa.array([x for x, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())]

        return answer

    return annotate(docs, text_col, carry, "lang_pred string, score double", identify)
