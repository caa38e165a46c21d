"""Top one row per key.

``row_number() == 1`` lets Catalyst insert a partial window group limit before the
shuffle, so even a key holding a large share of the rows sends at most one row per
map task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under ``order``."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(window)).where(F.col("_pick") == 1).drop("_pick")


def descending(columns: Sequence[str]) -> list[Column]:
    """Greatest first, NULLs lowest."""
    return [F.col(c).desc_nulls_last() for c in columns]


def ascending(columns: Sequence[str]) -> list[Column]:
    """Least first, NULLs last."""
    return [F.col(c).asc_nulls_last() for c in columns]
