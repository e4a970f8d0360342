"""The three published reports and their variants.

* :func:`metrics_over_time` -- metrics per calendar bucket (week, month or day).
* :func:`compare_periods` -- metrics per comparison period, one row per metric.
* :func:`baseline_series` -- launch-period metrics repeated on every observed week.

Periods may overlap, so rows are tagged with every period they fall in and the metrics are
computed in one grouped pass over the tagged rows; period bounds that depend on the data (the
first scored day) are taken with a scalar subquery rather than collected to the driver.
Functions that read ``scored`` more than once (for a bound or the list of weeks) should get a
materialised table, see :func:`scorewatch.session.materialize`.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import AS_OF, FIRST_SEEN, MODEL_START, REPORT_METRICS, MonitorConfig, Period
from ..functions.display import date_text, number_text
from ..functions.time import bucket_of, midnight
from ..operators.metrics import Roles, evaluate, evaluate_cells, rollup_cells, score_cells
from ..session import materialize


def metrics_over_time(
    scored: DataFrame,
    config: MonitorConfig,
    grain: str | None = None,
    bucket_name: str | None = None,
    metrics: Sequence[str] = REPORT_METRICS,
    roles: Roles | None = None,
) -> DataFrame:
    """Metrics per calendar bucket of event time, ascending; empty buckets are absent.

    The bucket is the configured one unless ``grain`` names another.
    """
    name = bucket_name or config.bucket
    roles = roles or Roles.of(config)
    df = scored.withColumn(name, bucket_of(F.col(config.event_time), grain or config.grain))
    return evaluate(df, [name], metrics, roles).orderBy(name)


def dated(scored: DataFrame, config: MonitorConfig) -> DataFrame:
    """``scored`` with what decides about its periods: the day, and whether it is exactly midnight."""
    t = F.col(config.event_time)
    day = F.to_date(t)
    return scored.withColumn("_day", day).withColumn("_at_midnight", t == midnight(day))


def day_cells(scored: DataFrame, config: MonitorConfig, roles: Roles | None = None) -> DataFrame:
    """The scored rows reduced to one cell per (day, at-midnight flag, score), checkpointed.

    Every period bound is a date compared at midnight, so a day and whether the event fell
    exactly at midnight decide membership in any period; weeks are unions of days.  The cells
    carry all additive sums, so the comparison, baseline and weekly reports are computed from
    this small table instead of the loan-level rows.
    """
    return materialize(score_cells(dated(scored, config), ["_day", "_at_midnight"], roles or Roles.of(config)))


def first_seen(cells: DataFrame) -> Column:
    """The first day with a scored row, as a scalar subquery over day cells."""
    return cells.agg(F.min("_day")).scalar()


def anchor_date(anchor: str, offset: int, config: MonitorConfig, seen: Column | None) -> Column:
    if anchor == AS_OF:
        base = F.lit(config.as_of)
    elif anchor == MODEL_START:
        base = F.lit(config.model_start)
    elif anchor == FIRST_SEEN:
        if seen is None:
            raise ValueError("a first-seen anchor needs the scored table")
        base = seen
    else:
        raise ValueError(f"unknown anchor {anchor!r}")
    return F.date_add(base, offset)


def period_bounds(
    period: Period, config: MonitorConfig, seen: Column | None
) -> tuple[Column, Column | None]:
    start = anchor_date(*period.start, config, seen)
    end = anchor_date(*period.end, config, seen) if period.end is not None else None
    return start, end


def in_period(period: Period, config: MonitorConfig, seen: Column | None) -> Column:
    """Whether a day cell falls in the period, bounds being dates compared at midnight.

    ``t >= midnight(start)`` is ``day >= start``; ``t > midnight(start)`` also needs the event
    not to sit exactly at midnight of the start day; ``t < midnight(end)`` is ``day < end``.
    """
    start, end = period_bounds(period, config, seen)
    day = F.col("_day")
    if period.include_start:
        lo = day >= start
    else:
        lo = (day > start) | ((day == start) & ~F.col("_at_midnight"))
    return lo if end is None else lo & (day < end)


def rows_of_periods(scored: DataFrame, config: MonitorConfig, periods: Sequence[Period]) -> DataFrame:
    """The scored rows from the days of ``periods``, so that other days are never read.

    Where a period starts or ends with the first scored row, all rows are needed to find that.
    """
    if _needs_first_seen(periods):
        return scored
    t, spans = F.col(config.event_time), []
    for period in periods:
        start, end = period_bounds(period, config, None)
        after = t >= midnight(start)
        spans.append(after if end is None else after & (t < midnight(end)))
    return scored.where(reduce(Column.__or__, spans))


def _needs_first_seen(periods: Sequence[Period]) -> bool:
    return any(
        p.start[0] == FIRST_SEEN or (p.end is not None and p.end[0] == FIRST_SEEN) for p in periods
    )


def tag_periods(cells: DataFrame, config: MonitorConfig, periods: Sequence[Period]) -> DataFrame:
    """One row per (day cell, period it falls in); cells outside every period are dropped."""
    seen = first_seen(cells) if _needs_first_seen(periods) else None
    tags = F.array(*[F.when(in_period(p, config, seen), F.lit(p.name)) for p in periods])
    return cells.withColumn("period", F.explode(F.array_compact(tags)))


def period_metrics(
    cells: DataFrame,
    config: MonitorConfig,
    periods: Sequence[Period],
    metrics: Sequence[str] = REPORT_METRICS,
) -> DataFrame:
    """One row per non-empty period with its metrics, from day cells."""
    tagged = rollup_cells(tag_periods(cells, config, periods), ["period"])
    return evaluate_cells(tagged, ["period"], metrics, shared_input=False)


def compare_periods(
    scored: DataFrame,
    config: MonitorConfig,
    periods: Sequence[Period] | None = None,
    metrics: Sequence[str] = REPORT_METRICS,
    roles: Roles | None = None,
    column_order: Sequence[str] | None = None,
    cells: DataFrame | None = None,
) -> DataFrame:
    """A metric-by-period table: one row per metric in the given order and one
    ``<period>_values`` column per period, NULL for a period with no rows.

    ``cells`` may pass day cells already built from ``scored`` (see :func:`day_cells`).
    """
    periods = list(periods or config.periods)
    cells = cells if cells is not None else day_cells(rows_of_periods(scored, config, periods), config, roles)
    by_period = period_metrics(cells, config, periods, metrics)
    names = list(column_order or sorted(p.name for p in periods))
    # A global aggregate always yields one row, so every metric row exists even when a
    # period (or all of them) is empty.
    wide = by_period.agg(
        *[
            F.first(F.when(F.col("period") == p, F.col(m).cast("double")), ignorenulls=True).alias(
                f"{p}__{m}"
            )
            for p in names
            for m in metrics
        ]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(m).alias("metric"),
                F.lit(i).alias("_order"),
                *[F.col(f"{p}__{m}").alias(f"{p}_values") for p in names],
            )
            for i, m in enumerate(metrics)
        ]
    )
    return (
        wide.select(F.inline(rows))
        .orderBy("_order")
        .select("metric", *[f"{p}_values" for p in names])
    )


def baseline_values(
    scored: DataFrame,
    config: MonitorConfig,
    period: Period | None = None,
    metrics: Sequence[str] = REPORT_METRICS,
    roles: Roles | None = None,
    cells: DataFrame | None = None,
) -> DataFrame:
    """One row of metrics over the baseline period (all NULL when it is empty)."""
    period = period or config.baseline
    cells = cells if cells is not None else day_cells(scored, config, roles)
    seen = first_seen(cells) if _needs_first_seen([period]) else None
    inside = rollup_cells(cells.where(in_period(period, config, seen)), [])
    return evaluate_cells(inside, [], metrics, shared_input=False)


def observed_buckets(cells: DataFrame, config: MonitorConfig) -> DataFrame:
    return cells.select(bucket_of(F.col("_day"), config.grain).alias(config.bucket)).distinct()


def baseline_series(
    scored: DataFrame,
    config: MonitorConfig,
    period: Period | None = None,
    metrics: Sequence[str] = REPORT_METRICS,
    roles: Roles | None = None,
    cells: DataFrame | None = None,
) -> DataFrame:
    """The baseline metrics repeated on every observed bucket of the scored table.

    The single baseline row is attached as a scalar subquery, so nothing is joined or
    broadcast beyond one row of numbers.
    """
    cells = cells if cells is not None else day_cells(scored, config, roles)
    values = baseline_values(scored, config, period, metrics, roles, cells)
    return attach_row(observed_buckets(cells, config), values, metrics, "_baseline").orderBy(
        config.bucket
    )


def series_from_cells(cells: DataFrame, config: MonitorConfig, metrics: Sequence[str] = REPORT_METRICS) -> DataFrame:
    """The metrics per configured bucket from day cells."""
    bucket = bucket_of(F.col("_day"), config.grain)
    buckets = rollup_cells(cells.withColumn(config.bucket, bucket), [config.bucket])
    return evaluate_cells(buckets, [config.bucket], metrics, shared_input=False).orderBy(config.bucket)


def attach_row(df: DataFrame, one_row: DataFrame, columns: Sequence[str], suffix: str = "") -> DataFrame:
    """Add the columns of a one-row DataFrame to every row of ``df``.

    The row is read once as a scalar subquery holding a struct, so nothing is joined and the
    one-row plan runs a single time whatever the number of columns.
    """
    packed = one_row.select(F.struct(*[F.col(c).cast("double").alias(c) for c in columns])).scalar()
    return df.withColumn("_attached", packed).select(
        *df.columns, *[F.col(f"_attached.{c}").alias(f"{c}{suffix}") for c in columns]
    )


def single_class_buckets(scored: DataFrame, config: MonitorConfig) -> DataFrame:
    """Buckets whose scored rows all carry one label, where ROC AUC is undefined."""
    y = F.col(config.label)
    return (
        scored.groupBy(config.bucket)
        .agg(F.min(y).alias("_lo"), F.max(y).alias("_hi"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("_lo") == F.col("_hi"))
        .select(config.bucket, F.col("_lo").cast("int").alias("only_label"), "rows")
        .orderBy(config.bucket)
    )


def for_display(report: DataFrame, bucket: str, metrics: Sequence[str] = REPORT_METRICS) -> DataFrame:
    """The report as text: bucket as yyyy-MM-dd, metrics blank when NULL or zero."""
    return report.select(
        date_text(F.col(bucket)).alias(bucket), *[number_text(F.col(m)).alias(m) for m in metrics]
    )


def metric_drift(
    baseline: DataFrame, comparison: DataFrame, metrics: Sequence[str] = REPORT_METRICS,
    current: str = "last30_values",
) -> DataFrame:
    """Per metric: the baseline value, the current value and their absolute difference."""
    with_base = attach_row(comparison, baseline, metrics, "__base")
    base_value = F.element_at(
        F.create_map(*[x for m in metrics for x in (F.lit(m), F.col(f"{m}__base"))]), F.col("metric")
    )
    return with_base.select(
        "metric",
        base_value.alias("baseline_value"),
        F.col(current).alias("current_value"),
    ).withColumn("abs_drift", F.abs(F.col("current_value") - F.col("baseline_value")))


def week_vs_baseline(
    weekly: DataFrame, baseline: DataFrame, bucket: str, metrics: Sequence[str] = REPORT_METRICS
) -> DataFrame:
    """Long form: one row per (bucket, metric) with the value, baseline and difference."""
    wide = attach_row(weekly, baseline, metrics, "__base")
    long = wide.select(
        bucket,
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(m).alias("metric"),
                        F.col(m).cast("double").alias("value"),
                        F.col(f"{m}__base").alias("baseline_value"),
                    )
                    for m in metrics
                ]
            )
        ),
    )
    return long.withColumn("difference", F.col("value") - F.col("baseline_value"))


def period_sizes(
    scored: DataFrame, config: MonitorConfig, periods: Sequence[Period], cells: DataFrame | None = None
) -> DataFrame:
    """Per period: first included date, first excluded date, rows and positives."""
    cells = cells if cells is not None else day_cells(scored, config)
    seen = first_seen(cells) if _needs_first_seen(periods) else None
    counts = tag_periods(cells, config, periods).groupBy("period").agg(
        F.sum(F.col("_pos") + F.col("_neg")).alias("rows"), F.sum("_pos").alias("positives")
    )
    wide = counts.agg(
        *[
            F.struct(
                F.coalesce(F.sum(F.when(F.col("period") == p.name, F.col("rows"))), F.lit(0)).alias("rows"),
                F.coalesce(F.sum(F.when(F.col("period") == p.name, F.col("positives"))), F.lit(0)).alias(
                    "positives"
                ),
            ).alias(p.name)
            for p in periods
        ]
    )
    entries = []
    for p in periods:
        start, end = period_bounds(p, config, seen)
        entries.append(
            F.struct(
                F.lit(p.name).alias("period"),
                start.alias("period_start"),
                (end if end is not None else F.lit(None).cast("date")).alias("period_end"),
                F.col(f"{p.name}.rows").cast("long").alias("rows"),
                F.col(f"{p.name}.positives").cast("long").alias("positives"),
            )
        )
    return wide.select(F.inline(F.array(*entries)))
