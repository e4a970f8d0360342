"""Classifier-quality metrics as distributed aggregates.

``evaluate(df, by, metrics, roles)`` computes any of the metrics below for every group of
``by`` in one plan.  Count, rate and money metrics are sums with map-side partial
aggregation.  The two ranking metrics (ROC AUC and average precision) are exact: rows are
first reduced to one *cell* per distinct ``(group, score)`` with positive and negative counts,
and running counts in descending score order are taken with a two-level prefix sum:

1. the scores are cut into *ranges* at quantiles of their distinct values, so that ranges hold
   about equally many cells wherever the scores bunch, and equal scores share a range;
2. per ``(group, range)`` totals are summed and a window over ranges gives the counts of
   every higher range;
3. a window inside each ``(group, range)`` adds the counts of higher scores in the range.

No window ever holds a whole group, so one huge group (the overall period, or a week that
holds most of the data) is spread over many tasks while the result stays exact.  The cell
table, which both levels read, is checkpointed once so the input is never computed twice.

An optional weight column counts each row that many times, which reproduces a join that
repeats rows without materialising the copies.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import MonitorConfig
from ..session import materialize

# Exact decimal types for sums that must not depend on summation order.
# A score times its weight must keep all its decimals within 38 digits; the few scores outside
# this range (a million or more) are summed as doubles beside the others.
SCORE_TYPE = "decimal(24,18)"
WEIGHT_TYPE = "decimal(13,0)"
PAIR_SUM_TYPE = "decimal(38,0)"

# Grid of the score buckets: 2**10 buckets per power of two of |score|.  |log2| of a finite
# double is below 1100, which bounds the shift that keeps positive buckets above zero.
BUCKETS_PER_OCTAVE = 1024
_MAX_OCTAVES = 1100

# Score ranges per shuffle partition, so that every task of a window gets several.
RANGES_PER_PARTITION = 4

COUNT_METRICS = ("tp", "fp", "fn", "tn", "n", "rows", "positives", "negatives")
# Additive sums carried by a score cell; any grouping of cells can be summed again.
CELL_SUMS = ("_pos", "_neg", "_tp", "_fp", "_fn", "_tn", "_sum_s", "_sum_large_s", "_a_missed", "_a_pos", "_a_all")
RANKING_METRICS = ("auc_pr", "auc_roc")


@dataclass(frozen=True)
class Roles:
    """Which columns hold the label y, prediction p, score s, amount a and row weight w."""

    label: str = "suspected_fraud"
    prediction: str = "prediction"
    score: str = "score_5"
    amount: str | None = "loan_amount"
    weight: str | None = None

    @classmethod
    def of(cls, config: MonitorConfig, **overrides) -> "Roles":
        base = dict(
            label=config.label,
            prediction=config.prediction,
            score=config.score,
            amount=config.amount,
        )
        base.update(overrides)
        return cls(**base)


def score_bucket(score: Column, per_octave: int = BUCKETS_PER_OCTAVE) -> Column:
    """A monotone integer bucket of a score: equal scores share a bucket, order is kept.

    ``floor(log2(|s|) * per_octave)`` is non-decreasing in ``|s|`` (log is semi-monotonic and
    the scaling is exact), so sorting by bucket never contradicts sorting by score.
    """
    shift = _MAX_OCTAVES * per_octave
    infinite = 2 * shift

    def octave_index(x: Column) -> Column:
        return F.floor(F.log2(x) * F.lit(float(per_octave)))

    return (
        F.when(score == F.lit(float("inf")), F.lit(infinite))
        .when(score == F.lit(float("-inf")), F.lit(-infinite))
        .when(score > 0, octave_index(score) + F.lit(shift))
        .when(score < 0, -(octave_index(-score) + F.lit(shift)))
        .otherwise(F.lit(0))
        .cast("long")
    )


def _row_sums(roles: Roles) -> dict[str, Column]:
    """Per-row contributions to the additive sums every metric is derived from."""
    y = F.col(roles.label)
    p = F.col(roles.prediction)
    s = F.col(roles.score)
    w = F.col(roles.weight).cast("long") if roles.weight else F.lit(1).cast("long")
    pos = F.coalesce(y == 1, F.lit(False))
    flagged = F.coalesce(p == 1, F.lit(False))
    zero = F.lit(0).cast("long")
    sums = {
        "_tp": F.sum(F.when(pos & flagged, w).otherwise(zero)),
        "_fp": F.sum(F.when(~pos & flagged, w).otherwise(zero)),
        "_fn": F.sum(F.when(pos & ~flagged, w).otherwise(zero)),
        "_tn": F.sum(F.when(~pos & ~flagged, w).otherwise(zero)),
    }
    exact = s.try_cast(SCORE_TYPE)
    sums["_sum_s"] = F.sum(exact * w.cast(WEIGHT_TYPE) if roles.weight else exact)
    sums["_sum_large_s"] = F.sum(F.when(exact.isNull(), s * w))
    if roles.amount:
        a = F.col(roles.amount)
        a_w = a * w if roles.weight else a
        sums["_a_missed"] = F.sum(F.when(pos & ~flagged, a_w))
        sums["_a_pos"] = F.sum(F.when(pos, a_w))
        sums["_a_all"] = F.sum(a_w)
    return sums


def _resum(names: Sequence[str]) -> list[Column]:
    return [F.sum(n).alias(n) for n in names]


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def _metric(name: str) -> Column:
    tp, fp, fn, tn = (F.col(c) for c in ("_tp", "_fp", "_fn", "_tn"))
    n = tp + fp + fn + tn
    pos_count = tp + fn
    neg_count = fp + tn
    zero = F.lit(0.0)
    if name == "tp":
        return tp
    if name == "fp":
        return fp
    if name == "fn":
        return fn
    if name == "tn":
        return tn
    if name in ("n", "rows"):
        return n
    if name == "positives":
        return pos_count
    if name == "negatives":
        return neg_count
    if name == "precision":
        return F.coalesce(_ratio(tp, tp + fp), zero)
    if name == "recall":
        return F.coalesce(_ratio(tp, tp + fn), zero)
    if name == "f1score":
        return F.coalesce(_ratio(2 * tp, 2 * tp + fp + fn), zero)
    if name == "false_positive_rate":
        return _ratio(fp, fp + tn)
    if name == "fraud_rate":
        return _ratio(pos_count, n)
    if name == "fraudmissed_rate":
        return _ratio(fn, n)
    if name == "avg_score":
        large = F.coalesce(F.col("_sum_large_s"), zero)
        return _ratio(F.coalesce(F.col("_sum_s").cast("double"), zero) + large, n)
    if name == "fraudmissed_dollar":
        return F.coalesce(F.col("_a_missed"), F.lit(0)).cast("double")
    if name == "fraudmissed_dollar_rate":
        missed = F.coalesce(F.col("_a_missed"), F.lit(0)) * F.lit(100)
        return _ratio(missed, F.col("_a_pos"))
    if name == "fraudrate_dollar":
        return _ratio(F.coalesce(F.col("_a_pos"), F.lit(0)), F.col("_a_all"))
    if name == "auc_roc":
        pairs = pos_count.cast("double") * neg_count.cast("double") * F.lit(2.0)
        return F.when((pos_count > 0) & (neg_count > 0), F.col("_roc_num").cast("double") / pairs)
    if name == "auc_pr":
        return F.when(pos_count > 0, F.col("_pr_num") / pos_count.cast("double"))
    raise ValueError(f"unknown metric {name!r}")


def score_cells(df: DataFrame, by: Sequence[str], roles: Roles) -> DataFrame:
    """One row per distinct ``(group, score)`` with positive and negative counts and sums."""
    sums = _row_sums(roles)
    y = F.coalesce(F.col(roles.label) == 1, F.lit(False))
    w = F.col(roles.weight).cast("long") if roles.weight else F.lit(1).cast("long")
    zero = F.lit(0).cast("long")
    return df.groupBy(*by, F.col(roles.score).alias("_s")).agg(
        F.sum(F.when(y, w).otherwise(zero)).alias("_pos"),
        F.sum(F.when(~y, w).otherwise(zero)).alias("_neg"),
        *[v.alias(k) for k, v in sums.items()],
    )


def with_ranges(cells: DataFrame, name: str) -> DataFrame:
    """``cells`` with the number of their score's range, rising with the score.

    The cuts are approximate quantiles of the scores in all cells: only the balance of the ranges
    depends on them, never a result.  The driver gets one number per range.
    """
    ranges = RANGES_PER_PARTITION * int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)]
    found = cells.agg(F.percentile_approx("_s", shares, 10 * ranges)).first()[0] or []
    cuts = sorted({c + 0.0 for c in found if math.isfinite(c)}) or [0.0]
    splits = [-math.inf, *cuts, math.inf]
    return Bucketizer(splits=splits, inputCol="_s", outputCol=name, handleInvalid="keep").transform(cells)


def cumulative_cells(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``_tp_cum`` and ``_fp_cum``: positives and negatives with score >= this cell's.

    ``cells`` is read twice, once to find the score ranges.

    The group keys travel as one struct column ``_g``: struct equality treats NULL fields as
    equal, so a NULL segment still meets its own offsets, and the join and the running window
    share one partitioning on ``(_g, _b)`` instead of shuffling the cells twice.
    """
    by = list(by)
    group = ["_g"] if by else []
    extra = [F.struct(*by).alias("_g")] if by else []
    bucketed = with_ranges(cells, "_b").select("*", *extra)
    totals = bucketed.groupBy(*group, "_b").agg(
        F.sum("_pos").alias("_bpos"), F.sum("_neg").alias("_bneg")
    )
    higher = Window.partitionBy(*group).orderBy(F.col("_b").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        *group,
        "_b",
        F.coalesce(F.sum("_bpos").over(higher), F.lit(0)).alias("_pos_above"),
        F.coalesce(F.sum("_bneg").over(higher), F.lit(0)).alias("_neg_above"),
    )
    joined = bucketed.join(offsets, [*group, "_b"], "inner")
    running = Window.partitionBy(*group, "_b").orderBy(F.col("_s").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return joined.withColumn("_tp_cum", F.col("_pos_above") + F.sum("_pos").over(running)).withColumn(
        "_fp_cum", F.col("_neg_above") + F.sum("_neg").over(running)
    )


def check_roles(df: DataFrame, by: Sequence[str], roles: Roles) -> None:
    """Fail early, with the missing names, when ``df`` lacks a key or role column."""
    needed = [*by, roles.label, roles.prediction, roles.score, roles.amount, roles.weight]
    missing = [c for c in needed if c is not None and c not in df.columns]
    if missing:
        raise ValueError(f"columns {missing} are missing; the table has {df.columns}")


def rollup_cells(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Re-group cells to coarser keys ``by`` (for example days to weeks); all sums add up."""
    sums = [c for c in cells.columns if c in CELL_SUMS]
    return cells.groupBy(*by, "_s").agg(*_resum(sums))


def evaluate_cells(
    cells: DataFrame, by: Sequence[str], metrics: Sequence[str], shared_input: bool = True
) -> DataFrame:
    """Metrics per group of ``by`` from score cells (see :func:`score_cells`).

    The cells feed the score ranges, their offsets and the running sums.  With ``shared_input`` they
    are checkpointed first so their input is computed once; pass ``False`` when the cells are
    a cheap re-grouping of an already checkpointed table.
    """
    by = list(by)
    names = [c for c in cells.columns if c in CELL_SUMS and c not in ("_pos", "_neg")]
    if any(m in RANKING_METRICS for m in metrics):
        cum = cumulative_cells(materialize(cells) if shared_input else cells, by)
        tp_cum, fp_cum = F.col("_tp_cum"), F.col("_fp_cum")
        roc = F.col("_neg").cast(PAIR_SUM_TYPE) * (2 * tp_cum - F.col("_pos"))
        pr = F.when(F.col("_pos") > 0, F.col("_pos") * _ratio(tp_cum, tp_cum + fp_cum)).otherwise(
            F.lit(0.0)
        )
        agg = cum.groupBy(*by).agg(
            *_resum(names), F.sum(roc).alias("_roc_num"), F.sum(pr).alias("_pr_num")
        )
    else:
        agg = cells.groupBy(*by).agg(*_resum(names))
    return metrics_of_sums(agg, by, metrics)


def metrics_of_sums(agg: DataFrame, by: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """The metrics of each row of ``agg``, which holds the sums of one group of ``by``."""
    n = F.col("_tp") + F.col("_fp") + F.col("_fn") + F.col("_tn")
    # A global aggregate over no rows still yields one row: counts of zero and undefined ratios.
    cols = [
        (F.coalesce(_metric(m), F.lit(0)) if m in COUNT_METRICS else F.when(n > 0, _metric(m))).alias(m) for m in metrics
    ]
    return agg.select(*by, *cols)


def evaluate(
    df: DataFrame,
    by: Sequence[str],
    metrics: Sequence[str],
    roles: Roles,
) -> DataFrame:
    """Metrics per group of ``by`` (no keys: one row over all of ``df``).

    ``df`` must hold the role columns; rows whose score is unusable should be removed first.
    The output has the ``by`` columns then one column per metric, in the given order.
    """
    by = list(by)
    check_roles(df, by, roles)
    if any(m in RANKING_METRICS for m in metrics):
        return evaluate_cells(score_cells(df, by, roles), by, metrics)
    sums = _row_sums(roles)
    agg = df.groupBy(*by).agg(*[v.alias(k) for k, v in sums.items()])
    return metrics_of_sums(agg, by, metrics)


def curve_points(df: DataFrame, roles: Roles) -> DataFrame:
    """Per distinct score: ``threshold``, ``tp`` and ``fp`` of flagging rows with score >= it,
    with the totals ``positives`` and ``negatives`` of the whole table."""
    counted = materialize(score_cells(df, [], roles))
    cells = cumulative_cells(counted, [])
    totals = counted.agg(
        F.struct(F.sum("_pos").alias("p"), F.sum("_neg").alias("n"))
    ).scalar()
    return cells.select(
        F.col("_s").alias("threshold"),
        F.col("_tp_cum").alias("tp"),
        F.col("_fp_cum").alias("fp"),
        totals["p"].alias("positives"),
        totals["n"].alias("negatives"),
    )
