"""Telling which foreign keys have a parent, without joining the parents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_parent_known(values: DataFrame, is_parent_key: Column) -> DataFrame:
    """Add ``known``: whether a parent key has the same ``target`` and ``value`` as the row.

    Parent keys and foreign keys stand in one table of counted values, so a value has at most one
    row for each column that holds it, and a frequent key costs no more than a rare one.
    """
    same = Window.partitionBy("target", "value")
    return values.withColumn("known", F.coalesce(F.max(is_parent_key).over(same), F.lit(False)))
