"""Latest-record selection as a grouped aggregate.

"The newest row per key" is usually written as a window ranked per key and filtered to rank 1.
That shuffles every row with all its columns and sorts each key's rows in one task, so a hot
key (an application re-scored thousands of times) lands in one task.  Taking the maximum of a
struct ``(order columns..., payload...)`` per key gives the same row with map-side partial
aggregation: each task keeps one candidate per key before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[str],
    payload: Sequence[str] = (),
) -> DataFrame:
    """One row per ``key`` holding the row with the greatest ``order`` tuple.

    Ties on the whole ``order`` tuple are broken by the payload values, so callers should end
    ``order`` with a unique column (such as an id).  Rows whose first order column is NULL
    lose to any row where it is set.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = list(order) + [c for c in payload if c not in order]
    best = F.max(F.struct(*[F.col(c) for c in cols])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col("_best")[c].alias(c) for c in cols])


def chosen_if(condition: Column, value: Column) -> Column:
    """``value`` where ``condition`` holds, else NULL (of the same type)."""
    return F.when(condition, value)
