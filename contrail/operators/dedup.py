"""Keep the newest version of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str] | Sequence[Column],
    order_by: str = "_loaded_at",
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """One row per key: the row with the greatest ``order_by``.

    NULL keys form one group. Ties are settled by ``tie_break`` columns
    (descending), so the choice is repeatable when tied rows differ.

    ``row_number() == 1`` lets Spark insert a group limit before the shuffle,
    so each map task forwards at most one row per key: a key holding a third
    of the table costs no more than any other.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    order = [F.col(order_by).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in tie_break]
    w = Window.partitionBy(*key_cols).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
