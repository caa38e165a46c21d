"""Payment lifecycle, USD amounts, enrichment and the fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.functions import surrogate_key, utc_date, whole_seconds_between
from paylake.operators.asof import usd_minor, with_usd_rate

STATUS_TIMES = {"authorized": "authorized_at", "captured": "captured_at", "settled": "settled_at",
                "refunded": "refunded_at"}


def payment_lifecycle(stage_events: DataFrame) -> DataFrame:
    """One row per payment_id: first time of each status, event count and latest values.

    The latest event has the greatest event_ts (NULL lowest), then the greatest
    payment_event_id. A single partial-then-final aggregate; no window, no join.
    """
    latest_order = F.struct(F.col("event_ts"), F.col("payment_event_id"))
    latest = F.max_by(
        F.struct("payment_status", "merchant_id", "currency_code", "amount_minor"), latest_order
    )
    aggregated = (
        stage_events.where(F.col("payment_id").isNotNull())
        .groupBy("payment_id")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            *[F.min(F.when(F.col("payment_status") == F.lit(s), F.col("event_ts"))).alias(a)
              for s, a in STATUS_TIMES.items()],
            F.min("event_ts").alias("first_event_at"),
            F.max("event_ts").alias("last_event_at"),
            latest.alias("_latest"),
        )
    )
    return aggregated.select(
        "payment_id",
        "event_count",
        *STATUS_TIMES.values(),
        "first_event_at",
        "last_event_at",
        F.col("_latest.payment_status").alias("latest_status"),
        F.col("_latest.merchant_id").alias("merchant_id"),
        F.col("_latest.currency_code").alias("currency_code"),
        F.col("_latest.amount_minor").alias("amount_minor"),
    )


def events_in_usd(stage_events: DataFrame, stage_fx: DataFrame) -> DataFrame:
    """Staged events with event_date, the as-of USD rate, USD amounts and fx_missing."""
    with_rate = with_usd_rate(stage_events, stage_fx, "currency_code", utc_date("event_ts"))
    return with_rate.select(
        "*",
        utc_date("event_ts").alias("event_date"),
        usd_minor(F.col("amount_minor"), F.col("fx_rate")).alias("amount_usd_minor"),
        usd_minor(F.col("fee_minor"), F.col("fx_rate")).alias("fee_usd_minor"),
        F.col("fx_rate").isNull().alias("fx_missing"),
    )


def payment_amounts_usd(usd_events: DataFrame) -> DataFrame:
    return usd_events.select(
        "payment_event_id", "currency_code", "event_date", "fx_rate", "amount_minor", "fee_minor",
        "amount_usd_minor", "fee_usd_minor", "fx_missing",
    )


def _attach(df: DataFrame, entity: DataFrame, key: str, columns: list[str], prefix: str) -> DataFrame:
    """Left join of a one-row-per-key entity on an exact key match; keeps the grain."""
    renamed = entity.select(F.col(key).alias(f"{prefix}_{key}"), *[F.col(c).alias(f"{prefix}_{c}") for c in columns])
    joined = df.join(renamed, F.col(key) == F.col(f"{prefix}_{key}"), "left")
    return joined


def enrich_payment_events(events: DataFrame, customers: DataFrame, accounts: DataFrame, cards: DataFrame,
                          merchants: DataFrame) -> DataFrame:
    """Every staged event with its current customer, account, card and merchant attributes."""
    out = _attach(events, customers, "customer_id", ["customer_segment", "kyc_status", "risk_band"], "_cu")
    out = _attach(out, accounts, "account_id", ["product_type", "account_status"], "_ac")
    out = _attach(out, cards, "card_id", ["card_brand", "card_type", "card_status"], "_ca")
    out = _attach(out, merchants, "merchant_id",
                  ["merchant_name", "merchant_country", "merchant_category_code", "pricing_tier"], "_me")
    return out.select(
        "payment_event_id", "payment_id", "customer_id", "account_id", "card_id", "merchant_id",
        "payment_status", "currency_code", "amount_minor", "event_ts",
        F.col("_cu_customer_segment").alias("customer_segment"), F.col("_cu_kyc_status").alias("kyc_status"),
        F.col("_cu_risk_band").alias("risk_band"), F.col("_ac_product_type").alias("product_type"),
        F.col("_ac_account_status").alias("account_status"), F.col("_ca_card_brand").alias("card_brand"),
        F.col("_ca_card_type").alias("card_type"), F.col("_ca_card_status").alias("card_status"),
        F.col("_me_merchant_name").alias("merchant_name"), F.col("_me_merchant_country").alias("merchant_country"),
        F.col("_me_merchant_category_code").alias("merchant_category_code"),
        F.col("_me_pricing_tier").alias("pricing_tier"),
    )


def _dimension_key(df: DataFrame, entity: DataFrame, key: str, alias: str) -> DataFrame:
    """The entity's surrogate key for ``key`` when the id is a staged entity, else NULL.

    Every staged entity row has the md5 of its id as its dimension key, so only the
    id's existence is needed: a join with the entity's key column alone.
    """
    present = entity.select(F.col(key).alias(f"_{alias}"))
    joined = df.join(present, F.col(key) == F.col(f"_{alias}"), "left")
    return joined.select(*[F.col(c) for c in df.columns],
                         F.when(F.col(f"_{alias}").isNotNull(), surrogate_key(key)).alias(alias))


def measured_events(usd_events: DataFrame) -> DataFrame:
    """One row per staged event with its ids, date, gross, fee and net in local and USD.

    Marts that need no dimension key start here, so they join no dimension.
    """
    return usd_events.select(
        "payment_event_id", "payment_id", "payment_status", "currency_code", "event_date",
        F.col("amount_minor").alias("gross_minor"), "fee_minor",
        (F.col("amount_minor") - F.col("fee_minor")).alias("net_minor"),
        F.col("amount_usd_minor").alias("gross_usd_minor"), "fee_usd_minor",
        (F.col("amount_usd_minor") - F.col("fee_usd_minor")).alias("net_usd_minor"),
        "fx_missing", "customer_id", "account_id", "card_id", "merchant_id", "country_code", "event_ts",
    )


def with_merchant_key(events: DataFrame, merchants: DataFrame) -> DataFrame:
    """The events with the dimension key of their merchant, NULL if the merchant is unknown."""
    return _dimension_key(events, merchants, "merchant_id", "merchant_key")


def fct_payment_events(usd_events: DataFrame, customers: DataFrame, accounts: DataFrame,
                       cards: DataFrame, merchants: DataFrame, keep_ids: bool = False) -> DataFrame:
    """One row per staged event: dimension keys, date, gross, fee and net in local and USD.

    ``customers`` .. ``merchants`` are the staged entities (or their dimensions): the
    dimension keys are the md5 surrogate keys of the ids found there.
    """
    out = _dimension_key(usd_events, customers, "customer_id", "_cu_customer_key")
    out = _dimension_key(out, accounts, "account_id", "_ac_account_key")
    out = _dimension_key(out, cards, "card_id", "_ca_card_key")
    out = _dimension_key(out, merchants, "merchant_id", "_me_merchant_key")
    columns = [
        "payment_event_id", "payment_id",
        F.col("_cu_customer_key").alias("customer_key"), F.col("_ac_account_key").alias("account_key"),
        F.col("_ca_card_key").alias("card_key"), F.col("_me_merchant_key").alias("merchant_key"),
        "payment_status", "currency_code", "event_date",
        F.col("amount_minor").alias("gross_minor"), "fee_minor",
        (F.col("amount_minor") - F.col("fee_minor")).alias("net_minor"),
        F.col("amount_usd_minor").alias("gross_usd_minor"), "fee_usd_minor",
        (F.col("amount_usd_minor") - F.col("fee_usd_minor")).alias("net_usd_minor"),
        "fx_missing",
    ]
    if keep_ids:
        columns += ["customer_id", "account_id", "card_id", "merchant_id", "country_code", "event_ts"]
    return out.select(*columns)


def fct_settlements(facts_with_ids: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """One row per settled event, with whole seconds since the payment's first authorisation."""
    settled = facts_with_ids.where(F.col("payment_status") == F.lit("settled"))
    auth = lifecycle.select(F.col("payment_id").alias("_l_payment_id"), "authorized_at")
    joined = settled.join(auth, F.col("payment_id") == F.col("_l_payment_id"), "left")
    seconds = F.when(F.col("authorized_at") < F.col("event_ts"),
                     whole_seconds_between(F.col("authorized_at"), F.col("event_ts")))
    return joined.select(
        "payment_event_id", "payment_id", "merchant_key", "currency_code",
        F.col("event_ts").alias("settled_at"),
        "gross_minor", "fee_minor", "net_minor", "gross_usd_minor", "fee_usd_minor", "net_usd_minor",
        seconds.alias("seconds_to_settle"),
    )


def fct_chargebacks(stage_chargebacks: DataFrame, lifecycle: DataFrame, stage_fx: DataFrame) -> DataFrame:
    """One row per staged chargeback, converted at its own date in its payment's currency."""
    payments = lifecycle.select(
        F.col("payment_id").alias("_l_payment_id"),
        F.col("currency_code").alias("_l_currency"),
        F.col("first_event_at").alias("_l_first"),
    )
    joined = stage_chargebacks.join(payments, F.col("payment_id") == F.col("_l_payment_id"), "left").select(
        "*", utc_date("event_ts").alias("event_date"))
    with_rate = with_usd_rate(joined, stage_fx, "_l_currency", F.col("event_date"))
    is_orphan = F.col("_l_payment_id").isNull()
    return with_rate.select(
        "chargeback_id", "payment_id", "merchant_id", "chargeback_reason", "chargeback_status", "event_date",
        F.col("_l_currency").alias("currency_code"),
        "amount_minor",
        usd_minor(F.col("amount_minor"), F.col("fx_rate")).alias("amount_usd_minor"),
        (F.col("fx_rate").isNull() | is_orphan).alias("fx_missing"),
        F.datediff(F.col("event_date"), utc_date(F.col("_l_first"))).alias("days_to_dispute"),
        F.coalesce(F.col("chargeback_status") == F.lit("lost"), F.lit(False)).alias("is_loss"),
        is_orphan.alias("is_orphan"),
    )


# Reference SQL (DuckDB) for the facts, written as plain joins and windows and used by the tests.
def _usd_sql(amount: str, rate: str) -> str:
    return (
        f"CAST(sign({amount}) * ((2 * abs(CAST({amount} AS HUGEINT)) * 1000000 + CAST({rate} * 1000000 AS HUGEINT))"
        f" // (2 * CAST({rate} * 1000000 AS HUGEINT))) AS BIGINT)"
    )


def _as_of_rate_sql(source: str, id_col: str, currency: str, on_date: str) -> str:
    """Rows of ``source`` with fx_rate and fx_rate_date by the as-of rule."""
    from paylake.operators.staging import STAGE_FX_RATES_SQL

    return (
        f"WITH src AS (SELECT * FROM ({source})), "
        f"fx AS (SELECT * FROM ({STAGE_FX_RATES_SQL}) WHERE base_currency = 'USD' AND quote_currency IS NOT NULL "
        f"AND rate_date IS NOT NULL), "
        f"cand AS (SELECT src.{id_col} AS _id, fx.conversion_rate, fx.rate_date, row_number() OVER ("
        f"PARTITION BY src.{id_col} ORDER BY fx.rate_date DESC, fx.event_ts DESC NULLS LAST, fx.fx_rate_id DESC) AS rn "
        f"FROM src JOIN fx ON fx.quote_currency = src.{currency} AND fx.rate_date <= {on_date}), "
        f"pick AS (SELECT * FROM cand WHERE rn = 1) "
        f"SELECT src.*, CASE WHEN src.{currency} IS NULL OR {on_date} IS NULL THEN NULL "
        f"WHEN src.{currency} = 'USD' THEN 1::DECIMAL(18,6) "
        f"WHEN pick.conversion_rate > 0 THEN pick.conversion_rate END AS fx_rate, "
        f"CASE WHEN src.{currency} <> 'USD' THEN pick.rate_date END AS fx_rate_date "
        f"FROM src LEFT JOIN pick ON pick._id = src.{id_col}"
    )


def _facts_sql() -> dict[str, str]:
    from paylake.operators.staging import STAGED_SQL
    from paylake.plans.dimensions import DIM_ACCOUNTS_SQL, DIM_CARDS_SQL, DIM_CUSTOMERS_SQL, DIM_MERCHANTS_SQL

    pe = STAGED_SQL["payment_events"]
    sql = {}
    sql["payment_lifecycle"] = (
        f"WITH e AS (SELECT * FROM ({pe}) WHERE payment_id IS NOT NULL), "
        f"latest AS (SELECT payment_id, payment_status AS latest_status, merchant_id, currency_code, amount_minor, "
        f"row_number() OVER (PARTITION BY payment_id ORDER BY event_ts DESC NULLS LAST, payment_event_id DESC) AS rn "
        f"FROM e) "
        f"SELECT a.*, l.latest_status, l.merchant_id, l.currency_code, l.amount_minor FROM ("
        f"SELECT payment_id, count(*) AS event_count, "
        f"min(event_ts) FILTER (WHERE payment_status = 'authorized') AS authorized_at, "
        f"min(event_ts) FILTER (WHERE payment_status = 'captured') AS captured_at, "
        f"min(event_ts) FILTER (WHERE payment_status = 'settled') AS settled_at, "
        f"min(event_ts) FILTER (WHERE payment_status = 'refunded') AS refunded_at, "
        f"min(event_ts) AS first_event_at, max(event_ts) AS last_event_at FROM e GROUP BY payment_id) a "
        f"JOIN latest l ON l.payment_id = a.payment_id AND l.rn = 1"
    )
    usd = _as_of_rate_sql(f"SELECT *, CAST(event_ts AS DATE) AS event_date FROM ({pe})", "payment_event_id",
                          "currency_code", "src.event_date")
    sql["usd_events"] = (
        f"SELECT *, {_usd_sql('amount_minor', 'fx_rate')} AS amount_usd_minor, "
        f"{_usd_sql('fee_minor', 'fx_rate')} AS fee_usd_minor, fx_rate IS NULL AS fx_missing FROM ({usd})"
    )
    sql["payment_amounts_usd"] = (
        f"SELECT payment_event_id, currency_code, event_date, fx_rate, amount_minor, fee_minor, amount_usd_minor, "
        f"fee_usd_minor, fx_missing FROM ({sql['usd_events']})"
    )
    sql["enrich_payment_events"] = (
        f"SELECT e.payment_event_id, e.payment_id, e.customer_id, e.account_id, e.card_id, e.merchant_id, "
        f"e.payment_status, e.currency_code, e.amount_minor, e.event_ts, c.customer_segment, c.kyc_status, "
        f"c.risk_band, a.product_type, a.account_status, k.card_brand, k.card_type, k.card_status, m.merchant_name, "
        f"m.merchant_country, m.merchant_category_code, m.pricing_tier FROM ({pe}) e "
        f"LEFT JOIN ({STAGED_SQL['customers']}) c ON c.customer_id = e.customer_id "
        f"LEFT JOIN ({STAGED_SQL['accounts']}) a ON a.account_id = e.account_id "
        f"LEFT JOIN ({STAGED_SQL['cards']}) k ON k.card_id = e.card_id "
        f"LEFT JOIN ({STAGED_SQL['merchants']}) m ON m.merchant_id = e.merchant_id"
    )
    sql["facts_with_ids"] = (
        f"SELECT e.payment_event_id, e.payment_id, c.customer_key, a.account_key, k.card_key, m.merchant_key, "
        f"e.payment_status, e.currency_code, e.event_date, e.amount_minor AS gross_minor, e.fee_minor, "
        f"e.amount_minor - e.fee_minor AS net_minor, e.amount_usd_minor AS gross_usd_minor, e.fee_usd_minor, "
        f"e.amount_usd_minor - e.fee_usd_minor AS net_usd_minor, e.fx_missing, e.customer_id, e.account_id, "
        f"e.card_id, e.merchant_id, e.country_code, e.event_ts FROM ({sql['usd_events']}) e "
        f"LEFT JOIN ({DIM_CUSTOMERS_SQL}) c ON c.customer_id = e.customer_id "
        f"LEFT JOIN ({DIM_ACCOUNTS_SQL}) a ON a.account_id = e.account_id "
        f"LEFT JOIN ({DIM_CARDS_SQL}) k ON k.card_id = e.card_id "
        f"LEFT JOIN ({DIM_MERCHANTS_SQL}) m ON m.merchant_id = e.merchant_id"
    )
    sql["fct_payment_events"] = (
        f"SELECT payment_event_id, payment_id, customer_key, account_key, card_key, merchant_key, payment_status, "
        f"currency_code, event_date, gross_minor, fee_minor, net_minor, gross_usd_minor, fee_usd_minor, "
        f"net_usd_minor, fx_missing FROM ({sql['facts_with_ids']})"
    )
    sql["fct_settlements"] = (
        f"SELECT f.payment_event_id, f.payment_id, f.merchant_key, f.currency_code, f.event_ts AS settled_at, "
        f"f.gross_minor, f.fee_minor, f.net_minor, f.gross_usd_minor, f.fee_usd_minor, f.net_usd_minor, "
        f"CASE WHEN l.authorized_at < f.event_ts THEN CAST(floor(epoch_us(f.event_ts - l.authorized_at) / 1000000) "
        f"AS BIGINT) END AS seconds_to_settle FROM ({sql['facts_with_ids']}) f "
        f"LEFT JOIN ({sql['payment_lifecycle']}) l ON l.payment_id = f.payment_id WHERE f.payment_status = 'settled'"
    )
    cb = (
        f"SELECT c.*, CAST(c.event_ts AS DATE) AS event_date, l.payment_id AS l_payment_id, "
        f"l.currency_code AS l_currency, l.first_event_at AS l_first FROM ({STAGED_SQL['chargebacks']}) c "
        f"LEFT JOIN ({sql['payment_lifecycle']}) l ON l.payment_id = c.payment_id"
    )
    cb_rate = _as_of_rate_sql(cb, "chargeback_id", "l_currency", "src.event_date")
    sql["fct_chargebacks"] = (
        f"SELECT chargeback_id, payment_id, merchant_id, chargeback_reason, chargeback_status, event_date, "
        f"l_currency AS currency_code, amount_minor, {_usd_sql('amount_minor', 'fx_rate')} AS amount_usd_minor, "
        f"fx_rate IS NULL OR l_payment_id IS NULL AS fx_missing, "
        f"CAST(event_date - CAST(l_first AS DATE) AS INTEGER) AS days_to_dispute, "
        f"coalesce(chargeback_status = 'lost', false) AS is_loss, l_payment_id IS NULL AS is_orphan "
        f"FROM ({cb_rate})"
    )
    return sql


FACTS_SQL = _facts_sql()
PAYMENT_LIFECYCLE_SQL = FACTS_SQL["payment_lifecycle"]
PAYMENT_AMOUNTS_USD_SQL = FACTS_SQL["payment_amounts_usd"]
ENRICH_PAYMENT_EVENTS_SQL = FACTS_SQL["enrich_payment_events"]
FCT_PAYMENT_EVENTS_SQL = FACTS_SQL["fct_payment_events"]
FCT_SETTLEMENTS_SQL = FACTS_SQL["fct_settlements"]
FCT_CHARGEBACKS_SQL = FACTS_SQL["fct_chargebacks"]
