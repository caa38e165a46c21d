"""Attribute values as of a point in time, from a type 2 history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_of(df: DataFrame, key: str, at: Column, history: DataFrame, history_key: str,
          columns: Sequence[str], prefix: str) -> DataFrame:
    """Add ``prefix + column`` from the history row valid at ``at`` (NULL when none).

    An equi-join on the key with the validity interval as a residual condition: each
    event meets only its own key's versions, which never overlap, so at most one
    matches. ``prefix + 'found'`` tells whether a version exists.
    """
    versions = history.select(
        F.col(history_key).alias(f"{prefix}key"),
        F.col("valid_from").alias(f"{prefix}from"),
        F.col("valid_to").alias(f"{prefix}to"),
        *[F.col(c).alias(f"{prefix}{c}") for c in columns],
    )
    cond = (
        (F.col(key) == F.col(f"{prefix}key"))
        & (F.col(f"{prefix}from") <= at)
        & (F.col(f"{prefix}to").isNull() | (at < F.col(f"{prefix}to")))
    )
    joined = df.join(versions, cond, "left")
    return joined.withColumn(f"{prefix}found", F.col(f"{prefix}key").isNotNull()).drop(
        f"{prefix}key", f"{prefix}from", f"{prefix}to"
    )
