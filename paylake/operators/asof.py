"""As-of currency conversion to USD minor units.

Rates are quote units per USD. The rate of an event is the one of the latest
``rate_date`` on or before the event's date, the last quote of that day winning.

Instead of a range join, the small rate feed is expanded into a day calendar: one
row per currency and day from the currency's first rate date to its last. Events
look up ``least(event_date, last_rate_date)`` with an equi-join, so each event does
constant work. The calendar grows with the number of currencies and days, not with
payment volume; adaptive execution broadcasts it while it is small and falls back
to a sort-merge join beyond that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake.operators.latest import descending, latest_per_key

BASE_CURRENCY = "USD"
# Up to these, twice the amount in millionths plus the rate in millionths fits a bigint.
MAX_WHOLE_AMOUNT = 4 * 10**12
MAX_WHOLE_RATE = 10**18


def chosen_daily_rates(staged_fx: DataFrame) -> DataFrame:
    """The deciding quote per (currency, rate_date): greatest event_ts, then fx_rate_id.

    Its rate may be NULL or non-positive; such a day gives no usable rate and does
    not fall back to an earlier day.
    """
    usd_quotes = staged_fx.where(
        (F.col("base_currency") == F.lit(BASE_CURRENCY))
        & F.col("quote_currency").isNotNull()
        & F.col("rate_date").isNotNull()
    )
    chosen = latest_per_key(usd_quotes, ["quote_currency", "rate_date"], descending(["event_ts", "fx_rate_id"]))
    return chosen.select(
        F.col("quote_currency").alias("currency_code"), "rate_date", F.col("conversion_rate").alias("rate")
    )


def rate_calendar(staged_fx: DataFrame, daily: DataFrame | None = None) -> DataFrame:
    """One row per currency and day between its first and last rate date, with the
    applicable rate date and rate."""
    daily = daily if daily is not None else chosen_daily_rates(staged_fx)
    per_currency = Window.partitionBy("currency_code").orderBy("rate_date")
    next_date = F.lead("rate_date").over(per_currency)
    spans = daily.withColumn("_until", F.coalesce(F.date_sub(next_date, 1), F.col("rate_date")))
    return spans.select(
        "currency_code",
        F.explode(F.sequence(F.col("rate_date"), F.col("_until"))).alias("day"),
        "rate_date",
        "rate",
    )


def last_rate_dates(staged_fx: DataFrame, daily: DataFrame | None = None) -> DataFrame:
    """Per currency, its newest rate date (one row per quoted currency)."""
    daily = daily if daily is not None else chosen_daily_rates(staged_fx)
    return daily.groupBy("currency_code").agg(F.max("rate_date").alias("last_rate_date"))


def usd_minor(amount: Column, rate: Column) -> Column:
    """amount / rate rounded half up to a whole minor unit, sign kept, computed exactly.

    With r the rate in millionths: (2 * |a| * 10^6 + r) div (2 * r). Nearly all amounts fit
    whole-number arithmetic, which is much faster; the others are divided as decimals, so that
    nothing overflows silently. NULL when the result does not fit a bigint.
    """
    r = (rate * F.lit(1_000_000)).cast("decimal(38,0)")
    whole = (rate * F.lit(1_000_000)).try_cast("bigint")
    small = amount.between(-MAX_WHOLE_AMOUNT, MAX_WHOLE_AMOUNT) & whole.between(1, MAX_WHOLE_RATE)
    numerator = F.abs(amount).cast("decimal(38,0)") * F.lit(2_000_000) + r
    denominator = r * F.lit(2)
    exact = ((numerator - numerator % denominator) / denominator).try_cast("bigint")
    doubled = F.abs(amount).cast("bigint") * F.lit(2_000_000).cast("bigint") + whole
    quotient = F.when(small, F.call_function("div", doubled, whole * F.lit(2))).otherwise(exact)
    return F.when(amount < 0, -quotient).otherwise(quotient)


def with_usd_rate(
    df: DataFrame,
    staged_fx: DataFrame,
    currency: str,
    on_date: Column,
    rate_alias: str = "fx_rate",
    rate_date_alias: str | None = None,
) -> DataFrame:
    """Add the as-of rate (NULL when unusable) for ``currency`` on ``on_date``.

    USD uses 1. A NULL currency or date, no earlier quote, or a NULL or non-positive
    chosen rate gives NULL.
    """
    # Both lookups share one plan of the daily choice, so its exchanges run once.
    daily = chosen_daily_rates(staged_fx)
    bounds = last_rate_dates(staged_fx, daily).select(F.col("currency_code").alias("_b_currency"), "last_rate_date")
    calendar = rate_calendar(staged_fx, daily).select(
        F.col("currency_code").alias("_c_currency"),
        F.col("day").alias("_c_day"),
        F.col("rate_date").alias("_c_rate_date"),
        F.col("rate").alias("_c_rate"),
    )
    with_date = df.select("*", on_date.alias("_on_date"))
    # One row per quoted currency: a size bound that does not grow with the data.
    looked_up = with_date.join(F.broadcast(bounds), F.col(currency) == F.col("_b_currency"), "left")
    joined = looked_up.join(
        calendar,
        (F.col(currency) == F.col("_c_currency"))
        & (F.least(F.col("_on_date"), F.col("last_rate_date")) == F.col("_c_day")),
        "left",
    )
    is_usd = F.col(currency) == F.lit(BASE_CURRENCY)
    usable = F.when(F.col("_c_rate") > 0, F.col("_c_rate"))
    rate = (
        F.when(F.col(currency).isNull() | F.col("_on_date").isNull(), F.lit(None))
        .when(is_usd, F.lit(1).cast("decimal(18,6)"))
        .otherwise(usable)
        .cast("decimal(18,6)")
    )
    extra = [rate.alias(rate_alias)]
    if rate_date_alias:
        extra.append(F.when(F.col(currency).isNotNull() & F.col("_on_date").isNotNull() & ~is_usd,
                            F.col("_c_rate_date")).alias(rate_date_alias))
    return joined.select(*[F.col(c) for c in df.columns], *extra)
