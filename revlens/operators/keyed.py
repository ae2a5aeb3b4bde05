"""Keyed-row operators: the latest delivery per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: str | Sequence[str], order: Sequence[Column | str] = ("ingested_at",),
                  tie_break: Sequence[str] = ()) -> DataFrame:
    """One row per key: the row greatest in ``order`` (nulls last), other columns kept whole.

    Rows of a key that tie on ``order`` must be exact copies (as the landing
    tables promise for key and delivery time) unless ``tie_break`` names more
    columns to decide; keeping the ordering narrow lets Catalyst prune every
    column a query does not use, such as review text, from the scan. Spark
    plans the ``row_number() = 1`` filter with a partial window group limit
    before the shuffle, so repeats are dropped map-side.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    sort = [c.desc_nulls_last() for c in order_cols] + [F.col(c).desc_nulls_last() for c in tie_break]
    if not sort:
        sort = [F.col(keys[0])]
    w = Window.partitionBy(*keys).orderBy(*sort)
    return (df.withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") == 1).drop("_rn"))
