"""Type 2 history: validity intervals of tracked attributes per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylake.operators.latest import descending


def scd2_history(
    versions: DataFrame,
    key: str,
    time_column: str,
    tie_order: Sequence[str],
    tracked: Sequence[str],
) -> DataFrame:
    """One row per kept version with ``valid_from``, ``valid_to`` and ``is_current``.

    ``versions`` holds every parsed delivery of the key. One version is kept per
    (key, time), the first under ``tie_order``; then, in time order, a version whose
    tracked values all equal the previous one's (NULL equals NULL) is merged into it.
    Late deliveries fall into place by time, not by arrival. All three windows share
    one hash partitioning on the key, so the plan has a single exchange.
    """
    by_time = Window.partitionBy(key).orderBy(F.col(time_column).asc_nulls_first(), *descending(tie_order))
    first_per_time = (
        versions.withColumn("_seq", F.row_number().over(by_time))
        .withColumn("_prev_time", F.lag(time_column).over(by_time))
        .where((F.col("_seq") == 1) | ~F.col("_prev_time").eqNullSafe(F.col(time_column)))
    )
    in_time = Window.partitionBy(key).orderBy(F.col(time_column).asc_nulls_first())
    values = F.struct(*[F.col(c) for c in tracked])
    changes = (
        first_per_time.withColumn("_values", values)
        .withColumn("_prev_values", F.lag("_values").over(in_time))
        .where(F.col("_prev_values").isNull() | ~F.col("_prev_values").eqNullSafe(F.col("_values")))
    )
    return changes.select(
        key,
        F.col(time_column).alias("valid_from"),
        F.lead(time_column).over(in_time).alias("valid_to"),
        F.lead(F.lit(True)).over(in_time).isNull().alias("is_current"),
        *tracked,
    )
