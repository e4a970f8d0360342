"""How far a metric's change between two periods can come from chance alone.

The loans of a customer share one fraud label, so customers are resampled, not loans.  In every
resample a customer counts as often as a Poisson variable of mean one says, which is how often it
would be drawn with replacement.  The count is a hash of customer and resample: it needs no draws to
be dealt out, and a repeated task finds the same.

A score cell is never copied per resample.  The cells are dealt out by score range, and each task adds
up its range for all resamples at once.  Ranking metrics need a second pass over the cells, which
starts from the sums of all higher ranges.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import REPORT_METRICS, MonitorConfig, Period
from ..operators.metrics import CELL_SUMS, Roles, evaluate_cells, metrics_of_sums, rollup_cells, score_cells
from ..session import materialize
from .reports import dated, rows_of_periods, tag_periods

# With so many resamples the 2.5% quantile found is one between 1% and 4%, by more than four
# standard errors.
RESAMPLES = 2000
SEED = 20_200_701
# Resample that holds every customer once, and so the metrics themselves.
ALL = -1
# Metrics that are totals, not ratios, and so depend on how many customers a resample has.
TOTALS = ("fraudmissed_dollar",)
# A range has about so many cells, whatever the size of the table.
CELLS_PER_RANGE = 5000
# Resamples that are computed together, a multiple of four.
BLOCK = 100
# How often a customer is drawn, for each value of 16 random bits.
_BELOW = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])
DRAWN = np.searchsorted(_BELOW, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.float64)


def copies(keys: np.ndarray, first: int, count: int) -> np.ndarray:
    """How often the customers with these hashes count in ``count`` resamples from ``first`` on.

    ``first`` is a multiple of four, because one hash of 64 bits serves four resamples.
    """
    steps = np.arange(first // 4 + 1, (first + count + 3) // 4 + 1, dtype=np.uint64)
    x = keys.astype(np.int64).view(np.uint64)[:, None] + steps * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return DRAWN[x.view(np.uint16)[:, :count]]


def blocks(resamples: int) -> list[tuple[int, int]]:
    """First resample and size of each block."""
    return [(first, min(BLOCK, resamples - first)) for first in range(0, resamples, BLOCK)]


def customers_drawn(customers: DataFrame, resamples: int) -> DataFrame:
    """How many customers each resample has, from the hash ``_key`` of every customer."""

    def count(batches):
        for batch in batches:
            keys = batch["_key"].to_numpy()
            drawn = np.concatenate([copies(keys, *block).sum(0) for block in blocks(resamples)])
            yield pd.DataFrame({"resample": np.arange(resamples), "drawn": drawn})

    return customers.mapInPandas(count, "resample int, drawn double").groupBy("resample").agg(F.sum("drawn").alias("drawn"))


def with_pieces(cells: DataFrame) -> DataFrame:
    """``cells`` with their score range ``_b``, rising with the score, and their ``_piece`` of it.

    A score that alone would fill several ranges gets one of its own, cut into as many pieces.
    ``_tied`` marks such a range.  The driver gets one number per range.
    """
    ranges = 2 + cells.count() // CELLS_PER_RANGE
    shares = [i / ranges for i in range(1, ranges)]
    found = cells.agg(F.percentile_approx("_s", shares, 10 * ranges)).first()[0] or [0.0]
    held = Counter(c + 0.0 for c in found if math.isfinite(c)) or Counter([0.0])
    after = {math.nextafter(c, math.inf) for c, n in held.items() if n > 1}
    splits = [-math.inf, *sorted({*held, *after} - {math.inf}), math.inf]
    pieces = F.get(F.lit([max(held[c], 1) for c in splits[:-1]]), F.col("_b").cast("int"))
    ranged = Bucketizer(splits=splits, inputCol="_s", outputCol="_b").transform(cells)
    return ranged.withColumn("_tied", pieces > 1).withColumn("_piece", F.pmod("_key", pieces))


def range_sums(cells: DataFrame, resamples: int) -> DataFrame:
    """The additive sums of every period, piece of a range and resample."""
    names = [c for c in CELL_SUMS if c in cells.columns]
    plain = [c for c in names if c != "_sum_large_s"]

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        values = rows[plain].fillna(0).to_numpy(np.float64)
        # Large scores may be infinite, and those count only where they are drawn.
        large = rows[rows["_sum_large_s"].notna()]
        parts = []
        for first, count in blocks(resamples):
            sums = pd.DataFrame(copies(rows["_key"].to_numpy(), first, count).T @ values, columns=plain)
            drawn = copies(large["_key"].to_numpy(), first, count)
            scores = np.where(drawn > 0, large["_sum_large_s"].to_numpy(np.float64)[:, None], 0.0)
            parts.append(sums.assign(_sum_large_s=(drawn * scores).sum(0), resample=np.arange(first, first + count)))
        key = {c: rows[c].iloc[0] for c in ("period", "_b", "_tied")}
        return pd.concat(parts).assign(**key)[["period", "_b", "_tied", "resample", *names]]

    schema = "period string, _b double, _tied boolean, resample int, " + ", ".join(f"{c} double" for c in names)
    return cells.groupBy("period", "_b", "_piece").applyInPandas(add, schema)


def ranking_sums(cells: DataFrame, sums: DataFrame, resamples: int) -> DataFrame:
    """Per period and resample, in parts to be added up: the sums behind both ranking metrics."""
    higher = Window.partitionBy("period", "resample").orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranges = sums.groupBy("period", "_b", "_tied", "resample").agg(F.sum("_pos").alias("_pos"), F.sum("_neg").alias("_neg"))
    above = ranges.withColumns({f"{c}_above": F.coalesce(F.sum(c).over(higher), F.lit(0.0)) for c in ("_pos", "_neg")})

    def rank(rows: pd.DataFrame, offsets: pd.DataFrame) -> pd.DataFrame:
        rows, offsets = rows.sort_values("_s", ascending=False), offsets.sort_values("resample")
        scores, keys = rows["_s"].to_numpy(), rows["_key"].to_numpy()
        starts = np.flatnonzero(np.r_[True, scores[1:] != scores[:-1]])
        parts = []
        for first, count in blocks(resamples):
            drawn, over = copies(keys, first, count), offsets.iloc[first:first + count]
            pos, neg = (np.add.reduceat(drawn * rows[c].to_numpy(np.float64)[:, None], starts) for c in ("_pos", "_neg"))
            tp, fp = over["_pos_above"].to_numpy() + pos.cumsum(0), over["_neg_above"].to_numpy() + neg.cumsum(0)
            precision = np.divide(tp, tp + fp, out=np.zeros_like(tp), where=pos > 0)
            roc, pr = (neg * (2 * tp - pos)).sum(0), (pos * precision).sum(0)
            parts.append(pd.DataFrame({"resample": over["resample"], "_roc_num": roc, "_pr_num": pr}))
        return pd.concat(parts).assign(period=rows["period"].iloc[0])

    mixed = cells.where("not _tied").groupBy("period", "_b").cogroup(above.where("not _tied").groupBy("period", "_b"))
    tp, fp = F.col("_pos_above") + F.col("_pos"), F.col("_neg_above") + F.col("_neg")
    tied = above.where("_tied").select(
        "resample",
        (F.col("_neg") * (2 * tp - F.col("_pos"))).alias("_roc_num"),
        F.coalesce(F.col("_pos") * F.try_divide(tp, tp + fp), F.lit(0.0)).alias("_pr_num"),
        "period",
    )
    return mixed.applyInPandas(rank, "resample int, _roc_num double, _pr_num double, period string").unionByName(tied)


def resampled_metrics(cells: DataFrame, metrics: Sequence[str], resamples: int) -> DataFrame:
    """The metrics of every resample and period, from score cells with the hash ``_key`` of their customer."""
    sums = [F.col(c).cast("double").alias(c) for c in CELL_SUMS if c in cells.columns]
    dealt = with_pieces(cells.select("period", "_key", "_s", *sums))
    added = materialize(range_sums(dealt, resamples))
    parts = added.unionByName(ranking_sums(dealt, added, resamples), allowMissingColumns=True)
    names = [c for c in parts.columns if c in (*CELL_SUMS, "_roc_num", "_pr_num")]
    return metrics_of_sums(parts.groupBy("resample", "period").agg(*[F.sum(c).alias(c) for c in names]), ["resample", "period"], metrics)


def change_intervals(
    scored: DataFrame, config: MonitorConfig, later: Period, earlier: Period, customer: str = "customer_id",
    metrics: Sequence[str] = REPORT_METRICS, resamples: int = RESAMPLES,
) -> DataFrame:
    """Per metric: its ``change`` from ``earlier`` to ``later`` and the bounds of the 95% interval.

    All are NULL where the metric is undefined in one of the periods.
    """
    recent = rows_of_periods(scored, config, [later, earlier])
    tagged = tag_periods(dated(recent, config), config, [later, earlier])
    cells = materialize(score_cells(tagged, [customer, "period"], Roles.of(config)).withColumn("_key", F.xxhash64(customer, F.lit(SEED))))
    itself = evaluate_cells(rollup_cells(cells, ["period"]), ["period"], metrics).withColumn("resample", F.lit(ALL))
    columns = ["resample", "period", *[F.col(m).cast("double").alias(m) for m in metrics]]
    values = itself.select(columns).unionByName(resampled_metrics(cells, metrics, resamples).select(columns))
    customers = cells.select("_key", customer).distinct()
    everyone = customers.agg(F.count("*").cast("double").alias("drawn"))
    drawn = customers_drawn(customers.select("_key"), resamples).unionByName(everyone.withColumn("resample", F.lit(ALL)))

    def difference(metric: str) -> Column:
        one = lambda p: F.max(F.when(F.col("period") == p.name, F.col(metric).cast("double")))
        scale = everyone.scalar() / F.first("drawn") if metric in TOTALS else F.lit(1.0)
        return ((one(later) - one(earlier)) * scale).alias(metric)

    changes = values.join(drawn, "resample").groupBy("resample").agg(*map(difference, metrics))
    found = [
        F.struct(
            F.max(F.when(F.col("resample") == ALL, F.col(m))).alias("change"),
            F.percentile(F.when(F.col("resample") != ALL, F.col(m)), [0.025, 0.975]).alias("bounds"),
        ).alias(m)
        for m in metrics
    ]
    bound = lambda m, i: F.when(F.col(f"{m}.change").isNotNull(), F.get(F.col(f"{m}.bounds"), i))
    rows = [
        F.struct(F.lit(m).alias("metric"), F.col(f"{m}.change").alias("change"), bound(m, 0).alias("lower"), bound(m, 1).alias("upper"))
        for m in metrics
    ]
    return changes.agg(*found).select(F.inline(F.array(*rows)))
