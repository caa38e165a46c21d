"""Checks between amounts that should agree: payment stages, open disputes against volume, and FX quotes of one day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.functions import parse_utc
from paylake.operators.staging import STAGE_FX_RATES_SQL, STAGE_PAYMENT_EVENTS_SQL
from paylake.plans.facts import FCT_CHARGEBACKS_SQL, PAYMENT_AMOUNTS_USD_SQL


def _total(amount: str, of: Column) -> Column:
    return F.coalesce(F.sum(F.when(of, F.col(amount))), F.lit(0)).cast("bigint")


def _before(as_of: str, days: int) -> Column:
    return parse_utc(F.lit(as_of)) - F.lit(dt.timedelta(days=days))


def settlement_reconciliation(events: DataFrame, as_of: str = "2026-11-01T00:00:00Z", days: int = 3) -> DataFrame:
    """Payments whose amounts disagree, one row per issue.

    More settled than authorised, more refunded than settled, or captured amounts still unsettled after ``days``. Each
    currency of a payment is judged for itself.
    """
    status, captured_at = F.col("payment_status"), F.when(F.col("payment_status") == "captured", F.col("event_ts"))
    totals = events.where("payment_id IS NOT NULL").groupBy("payment_id", "currency_code").agg(
        *[_total("amount_minor", status == name).alias(f"{name}_minor") for name in ("authorized", "captured", "settled", "refunded")],
        F.max(captured_at).alias("captured_at"))

    def issue(name: str, more: str, less: str, also: Column = F.lit(True)) -> Column:
        excess = F.col(f"{more}_minor") - F.col(f"{less}_minor")
        return F.when((excess > 0) & also, F.struct(F.lit(name).alias("issue"), excess.alias("difference_minor")))

    issues = F.array_compact(F.array(issue("settled_over_authorized", "settled", "authorized"), issue("refunded_over_settled", "refunded", "settled"),
                                     issue("unsettled", "captured", "settled", F.col("captured_at") < _before(as_of, days))))
    return totals.select("*", F.inline(issues)).select(
        "payment_id", "currency_code", "issue", "authorized_minor", "captured_minor", "settled_minor", "refunded_minor", "difference_minor")


def merchant_dispute_exposure(chargebacks: DataFrame, usd_events: DataFrame, as_of: str = "2026-11-01T00:00:00Z", days: int = 90) -> DataFrame:
    """Per merchant, open disputes in USD against the settled volume of the last ``days``.

    ``usd_events`` has staged events with ``amount_usd_minor``. Disputes without a USD amount are counted apart.
    """
    disputes = chargebacks.where("merchant_id IS NOT NULL AND chargeback_status = 'open'").groupBy("merchant_id").agg(
        F.count("*").alias("open_disputes"), _total("amount_usd_minor", F.lit(True)).alias("open_usd"),
        F.count(F.when(F.col("amount_usd_minor").isNull(), 1)).alias("unpriced_disputes"))
    recent = (F.col("event_ts") >= _before(as_of, days)) & (F.col("event_ts") < parse_utc(F.lit(as_of)))
    settled = usd_events.where((F.col("payment_status") == "settled") & F.col("merchant_id").isNotNull() & recent).groupBy("merchant_id").agg(
        _total("amount_usd_minor", F.lit(True)).alias("settled_usd"))
    filled = disputes.join(settled, "merchant_id", "full").na.fill(0)
    return filled.select("merchant_id", "open_disputes", "open_usd", "unpriced_disputes", "settled_usd",
                         F.when(F.col("settled_usd") != 0, F.col("open_usd") / F.col("settled_usd")).alias("exposure_ratio"))


def fx_quote_outliers(quotes: DataFrame, factor: float = 1.5) -> DataFrame:
    """Staged quotes that are off the median of their currency and day by more than ``factor``, or not positive."""
    valid = quotes.where("base_currency = 'USD' AND quote_currency IS NOT NULL AND rate_date IS NOT NULL AND conversion_rate IS NOT NULL")
    rate = F.col("conversion_rate").cast("double")
    medians = valid.groupBy("quote_currency", "rate_date").agg(F.median(F.when(rate > 0, rate)).alias("median_rate"))
    judged = valid.join(medians, ["quote_currency", "rate_date"])
    off = (rate <= 0) | (rate > F.col("median_rate") * factor) | (rate < F.col("median_rate") / factor)
    return judged.where(off).select("fx_rate_id", "source_endpoint", "quote_currency", "rate_date", "conversion_rate", "median_rate",
                                    (rate / F.col("median_rate")).alias("deviation"))


# Reference SQL (DuckDB), used by the tests.
SETTLEMENT_RECONCILIATION_SQL = f"""
WITH t AS (
  SELECT payment_id, currency_code,
    coalesce(sum(amount_minor) FILTER (payment_status = 'authorized'), 0) AS a, coalesce(sum(amount_minor) FILTER (payment_status = 'captured'), 0) AS c,
    coalesce(sum(amount_minor) FILTER (payment_status = 'settled'), 0) AS s, coalesce(sum(amount_minor) FILTER (payment_status = 'refunded'), 0) AS r,
    max(event_ts) FILTER (payment_status = 'captured') AS captured_at
  FROM ({STAGE_PAYMENT_EVENTS_SQL}) WHERE payment_id IS NOT NULL GROUP BY payment_id, currency_code),
issues AS (
  SELECT *, 'settled_over_authorized' AS issue, s - a AS d FROM t WHERE s > a
  UNION ALL SELECT *, 'refunded_over_settled', r - s FROM t WHERE r > s
  UNION ALL SELECT *, 'unsettled', c - s FROM t WHERE c > s AND captured_at < TIMESTAMP '2026-10-29')
SELECT payment_id, currency_code, issue, CAST(a AS BIGINT) AS authorized_minor, CAST(c AS BIGINT) AS captured_minor, CAST(s AS BIGINT) AS settled_minor,
  CAST(r AS BIGINT) AS refunded_minor, CAST(d AS BIGINT) AS difference_minor
FROM issues
"""
MERCHANT_DISPUTE_EXPOSURE_SQL = f"""
WITH disputes AS (
  SELECT merchant_id, count(*) AS n, coalesce(sum(amount_usd_minor), 0) AS usd, count(*) - count(amount_usd_minor) AS unpriced
  FROM ({FCT_CHARGEBACKS_SQL}) WHERE merchant_id IS NOT NULL AND chargeback_status = 'open' GROUP BY merchant_id),
settled AS (
  SELECT merchant_id, coalesce(sum(amount_usd_minor), 0) AS usd
  FROM ({STAGE_PAYMENT_EVENTS_SQL}) e JOIN (SELECT payment_event_id, amount_usd_minor FROM ({PAYMENT_AMOUNTS_USD_SQL})) u USING (payment_event_id)
  WHERE payment_status = 'settled' AND merchant_id IS NOT NULL AND event_ts < TIMESTAMP '2026-11-01' AND event_ts >= TIMESTAMP '2026-11-01' - INTERVAL 90 DAY
  GROUP BY merchant_id)
SELECT merchant_id, coalesce(d.n, 0) AS open_disputes, CAST(coalesce(d.usd, 0) AS BIGINT) AS open_usd, coalesce(d.unpriced, 0) AS unpriced_disputes,
  CAST(coalesce(s.usd, 0) AS BIGINT) AS settled_usd, CASE WHEN s.usd <> 0 THEN coalesce(d.usd, 0) / s.usd END AS exposure_ratio
FROM disputes d FULL JOIN settled s USING (merchant_id)
"""
_ALL_QUOTES = STAGE_FX_RATES_SQL.replace("FROM fx_rates_raw", "FROM (SELECT * FROM fx_rates_raw UNION ALL SELECT * FROM fx_backup_raw)")
FX_QUOTE_OUTLIERS_SQL = f"""
WITH quotes AS (
  SELECT *, CAST(conversion_rate AS DOUBLE) AS rate FROM ({_ALL_QUOTES})
  WHERE base_currency = 'USD' AND quote_currency IS NOT NULL AND rate_date IS NOT NULL AND conversion_rate IS NOT NULL),
medians AS (SELECT quote_currency, rate_date, median(rate) FILTER (rate > 0) AS median_rate FROM quotes GROUP BY quote_currency, rate_date)
SELECT fx_rate_id, source_endpoint, quote_currency, rate_date, conversion_rate, median_rate, rate / median_rate AS deviation
FROM quotes JOIN medians USING (quote_currency, rate_date)
WHERE rate <= 0 OR rate > median_rate * 1.5 OR rate < median_rate / 1.5
"""
