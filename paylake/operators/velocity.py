"""Per-card velocity over trailing time windows, split by day so hot cards spread out.

A plain window partitioned by card would put every event of a hot card into one
task. Here each event is placed in its own UTC-day bucket and copied, as context
only, into the next day's bucket: a trailing window of up to one day never reaches
further back than the previous bucket. Windows are partitioned by (card, day), so a
card's work spreads over as many tasks as it has active days.

Trailing sums are differences of running totals: each event also leaves a mark one
hour and one day before its time, and the total at that mark is taken off the total
at the event. Work therefore grows with a card's events, not with their square.

The time since the previous event is unbounded, so it comes from the same windows
when the previous event lies within the context, and otherwise from the card's
latest event of any earlier day: a window over one row per (card, day).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake.functions import epoch_micros

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
VELOCITY_COLUMNS = ["card_events_1h", "card_events_24h", "card_usd_1h", "card_usd_24h", "seconds_since_prev"]


def with_card_velocity(
    events: DataFrame, card_col: str, time_col: str, amount_col: str | None, keep: Sequence[str],
    key: str = "payment_event_id",
) -> DataFrame:
    """``keep`` columns of each event plus its card's velocity features.

    For an event of card c at time t: other events of c in [t-1h, t) and [t-24h, t),
    the sums of their amounts (0 if none), and whole seconds since c's latest event
    strictly before t. A NULL card or time gives NULL features. ``key`` identifies an event.
    """
    keep = list(keep)
    t = epoch_micros(time_col)
    day = F.floor(t / F.lit(MICROS_PER_DAY))
    amount = F.col(amount_col) if amount_col else F.lit(None).cast("bigint")
    has_key = F.col(card_col).isNotNull() & t.isNotNull()

    def mark(kind: str, at: Column, bucket: Column) -> Column:
        return F.struct(F.lit(kind).alias("_kind"), at.cast("bigint").alias("_t"), bucket.cast("bigint").alias("_day"))

    # Rows without a card or time have a bucket each, so they never form a large window partition.
    marks = F.when(has_key, F.array(
        mark("event", t, day), mark("context", t, day + 1),
        mark("hour ago", t - MICROS_PER_HOUR, day), mark("day ago", t - MICROS_PER_DAY, day),
    )).otherwise(F.array(mark("event", F.lit(None), F.xxhash64(key))))
    kind = F.col("_kind")
    placed = events.select(
        F.struct(*keep).alias("_kept"), F.col(key).alias("_event"), F.when(has_key, F.col(card_col)).alias("_card"),
        amount.alias("_amount"), F.inline(marks),
    ).select(
        F.when(kind == "event", F.col("_kept")).alias("_kept"), "_event", "_card", "_kind", "_t", "_day",
        F.when(kind.isin("event", "context"), F.col("_t")).alias("_event_t"),
        F.when(kind.isin("event", "context"), F.col("_amount")).alias("_amount"),
    )
    before = Window.partitionBy("_card", "_day").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    totals = placed.select(
        "_kept", "_event", "_card", "_kind", "_t", "_day",
        F.struct(F.count("_event_t").over(before).alias("events"),
                 F.coalesce(F.sum("_amount").over(before), F.lit(0)).cast("bigint").alias("usd")).alias("_total"),
        F.max("_event_t").over(before).alias("_prev"),
    ).where(kind != "context")

    def of(mark_kind: str, column: str) -> Column:
        return F.max(F.when(kind == mark_kind, F.col(column)))

    # The marks of an event share its (card, day), so this needs no further shuffle.
    windowed = totals.groupBy("_card", "_day", "_event").agg(
        F.first("_kept", ignorenulls=True).alias("_kept"), of("event", "_t").alias("_t"),
        of("event", "_prev").alias("_prev_in_bucket"), of("event", "_total").alias("_now"),
        of("hour ago", "_total").alias("_hour_ago"), of("day ago", "_total").alias("_day_ago"))

    # From the events themselves: taken from the windows, all of them would be computed a second time.
    per_day = events.where(has_key).select(F.col(card_col).alias("_card"), day.alias("_day"), t.alias("_t")).groupBy(
        "_card", "_day").agg(F.max("_t").alias("_day_last"))
    earlier_days = Window.partitionBy("_card").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = per_day.select(
        F.col("_card").alias("_e_card"), F.col("_day").alias("_e_day"),
        F.max("_day_last").over(earlier_days).alias("_prev_earlier"),
    )
    joined = windowed.join(earlier, (F.col("_card") == F.col("_e_card")) & (F.col("_day") == F.col("_e_day")),
                           "left")
    prev = F.coalesce(F.col("_prev_in_bucket"), F.col("_prev_earlier"))
    # Rows without a card or time have no marks in the past, so every difference below is NULL for them.
    out = joined.select(
        "_kept.*",
        (F.col("_now.events") - F.col("_hour_ago.events")).alias("card_events_1h"),
        (F.col("_now.events") - F.col("_day_ago.events")).alias("card_events_24h"),
        (F.col("_now.usd") - F.col("_hour_ago.usd")).alias("card_usd_1h"),
        (F.col("_now.usd") - F.col("_day_ago.usd")).alias("card_usd_24h"),
        ((F.col("_t") - prev) / F.lit(MICROS_PER_SECOND)).cast("bigint").alias("seconds_since_prev"),
    )
    if not amount_col:
        out = out.drop("card_usd_1h", "card_usd_24h")
    return out
