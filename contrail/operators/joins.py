"""Join helpers that keep broadcasts behind a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimensions (airports, carriers, calendar days, lookups) are broadcast only up
# to this many rows, or when the optimizer's size bound is at most this many bytes;
# beyond that the planner's shuffle join is used.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` (bytes), or None where the plan is not reachable.

    Without cost-based statistics the estimate starts from file sizes and is
    carried unchanged through filters, projections, joins and aggregations, so
    it bounds the result from above. A generator (explode) can multiply rows
    beyond the estimate, so plans containing one get no estimate.
    """
    try:
        plan = df._jdf.queryExecution().optimizedPlan()
        if "Generate" in plan.toString():
            return None
        size = plan.stats().sizeInBytes()
        return int(size if isinstance(size, int) else size.toString())
    except Exception:
        return None


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                      max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Hint a broadcast only when the side is proven small.

    First the optimizer's size bound is checked (no job runs); when it is too
    large or unknown, the side is counted. A side above both bounds is left to
    the optimizer (sort-merge or shuffled hash join, with AQE re-planning).
    """
    est = estimated_bytes(df)
    if est is not None and est <= max_bytes:
        return F.broadcast(df)
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def key_set(df: DataFrame, col: str, alias: str = "_known") -> DataFrame:
    """Distinct non-NULL values of one column, broadcast when small."""
    keys = df.select(F.col(col).alias(alias)).where(F.col(alias).isNotNull()).distinct()
    return bounded_broadcast(keys)


def semi_join_known(df: DataFrame, col: str, keys: DataFrame, alias: str = "_known") -> DataFrame:
    """Keep rows whose ``col`` is in ``keys`` (a ``key_set``); NULL never matches."""
    return df.join(keys, F.col(col) == F.col(alias), "left_semi")


def anti_join_known(df: DataFrame, col: str, keys: DataFrame, alias: str = "_known") -> DataFrame:
    """Rows whose non-NULL ``col`` is absent from ``keys``."""
    return df.where(F.col(col).isNotNull()).join(keys, F.col(col) == F.col(alias), "left_anti")
