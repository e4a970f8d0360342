"""Model versions compared on the loans that both of them scored."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import MonitorConfig
from ..functions.scores import is_usable
from ..operators.metrics import Roles, evaluate

# The versions, oldest first, and the columns that hold their scores.
VERSIONS = {"retired": "score_retired", "old": "score_5_old", "new": "score_5_new"}


def compare_versions(loans: DataFrame, config: MonitorConfig) -> DataFrame:
    """One row per pair of versions: both AUCs over the loans with both scores, and how many of these
    loans one version flags and the other doesn't.

    ``loans`` is the base table with its working columns.  Every loan gives two rows to each pair
    that it belongs to, one per score, so all AUCs are found in one pass.
    """
    pairs = list(combinations(VERSIONS, 2))
    entries = []
    for a, b in pairs:
        scores = [F.col(VERSIONS[v]) for v in (a, b)]
        disagree = ((scores[0] > config.threshold) != (scores[1] > config.threshold)).cast("int")
        for side, score in zip("ab", scores):
            entry = F.struct(
                F.lit(a).alias("version_a"), F.lit(b).alias("version_b"), F.lit(side).alias("side"),
                score.alias("score"), disagree.alias("disagree"),
            )
            entries.append(F.when(is_usable(scores[0]) & is_usable(scores[1]), entry))
    rows = loans.select(config.label, F.inline(F.array_compact(F.array(*entries))))
    # With the disagreement as the prediction, the flagged rows are the disagreements.
    roles = Roles(label=config.label, prediction="disagree", score="score", amount=None)
    metrics = ["rows", "positives", "tp", "fp", "auc_roc", "auc_pr"]
    found = evaluate(rows, ["version_a", "version_b", "side"], metrics, roles)
    of = lambda side, value: F.max(F.when(F.col("side") == side, value))
    compared = found.groupBy("version_a", "version_b").agg(
        of("a", F.col("rows")).alias("loans"),
        of("a", F.col("positives")).alias("positives"),
        of("a", F.col("auc_roc")).alias("auc_roc_a"),
        of("b", F.col("auc_roc")).alias("auc_roc_b"),
        of("a", F.col("auc_pr")).alias("auc_pr_a"),
        of("b", F.col("auc_pr")).alias("auc_pr_b"),
        of("a", F.col("tp") + F.col("fp")).alias("disagreements"),
    )
    every = loans.sparkSession.createDataFrame(pairs, "version_a STRING, version_b STRING")
    return every.join(compared, ["version_a", "version_b"], "left").fillna(0, ["loans", "positives", "disagreements"])
