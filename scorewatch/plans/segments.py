"""Search for the segments in which the model ranks fraud worst.

A segment fixes the values of some dimensions.  Each combination of values is counted once, and the
counts tell which segments have enough loans of both kinds; only those get their scores ranked.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import MonitorConfig
from ..operators.metrics import Roles, evaluate_cells, rollup_cells, score_cells
from ..session import materialize

DIMENSIONS = ("product_type", "channel", "state", "payment_method")
# Loans of each kind that a segment needs, and how much worse than all wider ones it must be.
LEAST_OF_EACH = 20
LEAST_GAP = 0.02


def subsets(dimensions: Sequence[str]) -> list[tuple[str, ...]]:
    """All choices of dimensions, none and all of them included."""
    return [c for k in range(len(dimensions) + 1) for c in combinations(dimensions, k)]


def segment(fixed: Sequence[str], dimensions: Sequence[str], value=F.col) -> Column:
    """A segment as one value: the names of the fixed dimensions tell a fixed NULL from no value."""
    values = [(value(d) if d in fixed else F.lit(None).cast("string")).alias(d) for d in dimensions]
    return F.struct(F.lit(",".join(fixed)).alias("dimensions"), *values)


def weakest_segments(scored: DataFrame, config: MonitorConfig, dimensions: Sequence[str] = DIMENSIONS) -> DataFrame:
    """The segments whose ROC AUC is clearly below that of every wider segment.

    Wider segments fix only some of the same values; the whole table is one of them.  ``auc_gap`` is
    how far the segment is below the whole table.
    """
    cells = materialize(score_cells(scored, dimensions, Roles.of(config)))
    choices = subsets(dimensions)
    every = F.explode(F.array(*[segment(c, dimensions) for c in choices])).alias("segment")
    combined = cells.groupBy(*dimensions).agg(F.sum("_pos").alias("pos"), F.sum("_neg").alias("neg"))
    sizes = combined.select("pos", "neg", every).groupBy("segment").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    enough = sizes.where((F.col("pos") >= LEAST_OF_EACH) & (F.col("neg") >= LEAST_OF_EACH)).select("segment")
    chosen = cells.select("*", every).join(enough, "segment", "left_semi")
    metrics = ["rows", "positives", "recall", "auc_roc"]
    found = materialize(evaluate_cells(rollup_cells(chosen, ["segment"]), ["segment"], metrics))

    value = lambda d: F.col(f"segment.{d}")
    wider = F.array_compact(
        F.array(
            *[
                F.when(F.col("segment.dimensions") == ",".join(mine), segment(theirs, dimensions, value))
                for mine in choices for theirs in choices if set(theirs) < set(mine)
            ]
        )
    )
    others = found.select(F.col("segment").alias("wider"), F.col("auc_roc").alias("wider_auc"))
    least = found.select("segment", F.explode(wider).alias("wider")).join(others, "wider").groupBy("segment").agg(
        F.min("wider_auc").alias("least"), F.max(F.when(F.col("wider.dimensions") == "", F.col("wider_auc"))).alias("whole")
    )
    worse = found.join(least, "segment").where(F.col("auc_roc") < F.col("least") - LEAST_GAP)
    return worse.select(
        "segment.*", F.col("rows").alias("loans"), "positives", "recall", "auc_roc",
        (F.col("whole") - F.col("auc_roc")).alias("auc_gap"),
    )
