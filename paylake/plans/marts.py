"""Business marts over the facts: portfolio, fraud features, statements and rankings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake.functions import epoch_micros, utc_date
from paylake.operators.velocity import with_card_velocity


def _ratio(numerator: Column, denominator: Column) -> Column:
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


def _sum0(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def _status_is(status: str) -> Column:
    return F.col("payment_status") == F.lit(status)


def _null_safe_full_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Full outer join on keys where NULL matches NULL; keys are coalesced."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        part = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = part if cond is None else cond & part
    joined = left.join(r, cond, "full")
    return joined.select(
        *[F.coalesce(F.col(k), F.col(f"_r_{k}")).alias(k) for k in keys],
        *[c for c in left.columns if c not in keys],
        *[c for c in right.columns if c not in keys],
    )


# Portfolio -----------------------------------------------------------------------------------
def _activity(facts: DataFrame) -> DataFrame:
    """Events, distinct ids and USD volume by status, per date and currency and per date alone.

    An event becomes one row for each of its ids and one for its status, so that equal values meet in narrow rows. The
    daily totals follow from the same rows: there, an id counts only under the first of its currencies.
    """
    ids = {"payments": "payment_id", "customers": "customer_key", "merchants": "merchant_key"}
    by_value = facts.withColumn("_status", F.col("payment_status")).unpivot(
        ["event_date", "currency_code", "gross_usd_minor", "fee_usd_minor"], [*ids.values(), "_status"], "_column", "_value")
    is_status = F.col("_column") == F.lit("_status")
    values = by_value.groupBy("event_date", "currency_code", "_column", "_value").agg(
        F.count(F.when(is_status, 1)).alias("_events"),
        F.sum(F.when(is_status, F.col("gross_usd_minor"))).alias("_gross"),
        F.sum(F.when(is_status, F.col("fee_usd_minor"))).alias("_fees"),
    )
    currencies = Window.partitionBy("event_date", "_column", "_value").orderBy("currency_code")
    is_first = F.row_number().over(currencies) == 1

    def of_status(status: str, column: str) -> Column:
        return F.sum(F.when(is_status & (F.col("_value") == F.lit(status)), F.col(column)))

    def of_id(column: str) -> Column:
        return F.when(F.col("_column") == F.lit(column), F.col("_value"))

    per_currency = values.withColumn("_first", is_first).groupBy("event_date", "currency_code").agg(
        F.sum("_events").alias("events"),
        *[F.count(of_id(column)).alias(name) for name, column in ids.items()],
        *[F.count(F.when(F.col("_first"), of_id(column))).alias(f"_first_{name}") for name, column in ids.items()],
        *[of_status(s, "_gross").alias(f"{s}_usd") for s in ("authorized", "captured", "settled", "refunded")],
        F.sum("_fees").alias("fees_usd"),
        *[of_status(s, "_events").alias(f"_{s}_events") for s in ("settled", "refunded")],
    )
    is_total = F.grouping("currency_code") == 1
    return per_currency.groupingSets([["event_date", "currency_code"], ["event_date"]], "event_date", "currency_code").agg(
        is_total.alias("is_total"),
        *[F.when(is_total, F.sum(f"_first_{name}")).otherwise(F.sum(name)).alias(name) for name in ids],
        *[_sum0(F.col(c)).alias(c) for c in ("events", "authorized_usd", "captured_usd", "settled_usd", "refunded_usd",
                                             "fees_usd", "_settled_events", "_refunded_events")],
    )


def mart_daily_portfolio(facts: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Per date and currency plus a daily total: activity, USD volume by status, ratios.

    Events and disputes are each summed per date and currency and per date; the two small
    results meet in a null-safe full join that keeps chargeback-only dates.
    """
    events = _activity(facts)
    disputes = (
        chargebacks.rollup("event_date", "currency_code")
        .agg(F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("chargebacks"))
        .where(F.col("_g") < 2)
        .withColumn("is_total", F.col("_g") == 1)
        .drop("_g")
    )
    joined = _null_safe_full_join(events, disputes, ["event_date", "currency_code", "is_total"])
    zero = F.lit(0).cast("bigint")
    filled = joined.select(
        "event_date", "currency_code", "is_total",
        *[F.coalesce(F.col(c), zero).alias(c) for c in (
            "events", "payments", "customers", "merchants", "authorized_usd", "captured_usd", "settled_usd",
            "refunded_usd", "fees_usd", "chargebacks", "_settled_events", "_refunded_events")],
    )
    return filled.select(
        "event_date", "currency_code", "is_total", "events", "payments", "customers", "merchants",
        "authorized_usd", "captured_usd", "settled_usd", "refunded_usd", "fees_usd", "chargebacks",
        _ratio(F.col("_refunded_events"), F.col("_settled_events")).alias("refund_ratio"),
        _ratio(F.col("chargebacks"), F.col("_settled_events")).alias("chargeback_ratio"),
    )


# Fraud features ------------------------------------------------------------------------------
def _risk_signals(events: DataFrame, risk: DataFrame, keep: list[str]) -> DataFrame:
    """Greatest risk score and decline count of the payment's risk events up to each event.

    Risk events and payment events of a payment are merged into one time line (risk
    first on ties) and read with a running window: no pair of rows is ever formed.
    Events without a payment or time have a time line each, so all events go through one plan.
    """
    signals = risk.where(F.col("payment_id").isNotNull() & F.col("event_ts").isNotNull()).select(
        *[F.lit(None).cast(events.schema[c].dataType).alias(c) for c in keep],
        F.col("payment_id").alias("_p"),
        F.lit(None).cast("bigint").alias("_alone"),
        epoch_micros("event_ts").alias("_t"),
        F.lit(0).alias("_kind"),
        F.col("risk_score").alias("_score"),
        F.when(F.col("decision") == F.lit("decline"), 1).otherwise(0).alias("_decline"),
    )
    timed = F.col("payment_id").isNotNull() & F.col("event_ts").isNotNull()
    mine = events.select(
        *keep, F.when(timed, F.col("payment_id")).alias("_p"), F.when(~timed, F.xxhash64("payment_event_id")).alias("_alone"),
        epoch_micros("event_ts").alias("_t"), F.lit(1).alias("_kind"),
        F.lit(None).cast("decimal(10,4)").alias("_score"), F.lit(0).alias("_decline"),
    )
    running = Window.partitionBy("_p", "_alone").orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    return signals.unionByName(mine).select(
        *keep, "_kind",
        F.max("_score").over(running).alias("max_risk_score"),
        F.sum("_decline").over(running).cast("bigint").alias("declines"),
    ).where(F.col("_kind") == 1).drop("_kind")


def mart_fraud_features(facts_with_ids: DataFrame, stage_customers: DataFrame, stage_risk: DataFrame,
                        stage_chargebacks: DataFrame, with_payment: bool = False) -> DataFrame:
    """Per staged event: card velocity, recency, cross-border, risk band, risk signals so far,
    and whether its payment was ever charged back (a training label, not a feature).
    ``with_payment`` adds its payment_id."""
    keep = ["payment_event_id", "payment_id", "card_id", "customer_id", "country_code", "event_ts"]
    velocity = with_card_velocity(facts_with_ids, "card_id", "event_ts", "gross_usd_minor", keep)
    customers = stage_customers.select(
        F.col("customer_id").alias("_c_id"), F.col("country_code").alias("_c_country"), "risk_band"
    )
    with_customer = velocity.join(customers, F.col("customer_id") == F.col("_c_id"), "left")
    cross = F.when(F.col("country_code").isNotNull() & F.col("_c_country").isNotNull(),
                   F.col("country_code") != F.col("_c_country"))
    with_customer = with_customer.withColumn("is_cross_border", cross).drop("_c_id", "_c_country")
    cols = with_customer.columns
    with_risk = _risk_signals(with_customer, stage_risk, cols)
    charged = stage_chargebacks.where(F.col("payment_id").isNotNull()).select(
        F.col("payment_id").alias("_cb_payment")).distinct()
    labelled = with_risk.join(charged, F.col("payment_id") == F.col("_cb_payment"), "left")
    return labelled.select(
        "payment_event_id", "card_id", "event_ts", "card_events_1h", "card_events_24h", "card_usd_1h",
        "card_usd_24h", "seconds_since_prev", "is_cross_border", "risk_band", "max_risk_score", "declines",
        F.col("_cb_payment").isNotNull().alias("has_chargeback"), *(["payment_id"] if with_payment else []),
    )


def card_velocity_alerts(features: DataFrame, max_events_1h: int = 5, max_usd_24h: int = 1_000_000) -> DataFrame:
    """Events whose card had many events in the prior hour or a high USD spend in the prior day."""
    by_count = F.coalesce(F.col("card_events_1h") >= F.lit(max_events_1h), F.lit(False))
    by_usd = F.coalesce(F.col("card_usd_24h") >= F.lit(max_usd_24h), F.lit(False))
    reason = F.when(by_count & by_usd, "both").when(by_count, "count_1h").otherwise("usd_24h")
    return features.where(by_count | by_usd).select(
        "payment_event_id", "card_id", "event_ts", "card_events_1h", "card_usd_24h", reason.alias("reason")
    )


# Merchant views ------------------------------------------------------------------------------
def _month(date_col: Column) -> Column:
    return F.trunc(date_col, "month")


def merchant_monthly_statement(facts_with_ids: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Monthly USD statement per merchant: settled volume, fees, refunds, losses and net."""
    events = facts_with_ids.groupBy("merchant_id", _month(F.col("event_date")).alias("month")).agg(
        _sum0(F.when(_status_is("settled"), F.col("gross_usd_minor"))).alias("settled_usd"),
        _sum0(F.when(_status_is("settled"), F.col("fee_usd_minor"))).alias("fees_usd"),
        _sum0(F.when(_status_is("refunded"), F.col("gross_usd_minor"))).alias("refunded_usd"),
    )
    disputes = chargebacks.groupBy("merchant_id", _month(F.col("event_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("chargebacks"),
        _sum0(F.when(F.col("is_loss"), F.col("amount_usd_minor"))).alias("loss_usd"),
    )
    joined = _null_safe_full_join(events, disputes, ["merchant_id", "month"])
    zero = F.lit(0).cast("bigint")
    filled = joined.select("merchant_id", "month", *[F.coalesce(F.col(c), zero).alias(c) for c in (
        "settled_usd", "fees_usd", "refunded_usd", "chargebacks", "loss_usd")])
    return filled.withColumn(
        "net_usd", F.col("settled_usd") - F.col("fees_usd") - F.col("refunded_usd") - F.col("loss_usd")
    )


def merchant_chargeback_ratio(stage_events: DataFrame, stage_chargebacks: DataFrame) -> DataFrame:
    """Per merchant over the whole period: settled events, chargebacks and their ratio."""
    settled = stage_events.where(F.col("merchant_id").isNotNull()).groupBy("merchant_id").agg(
        F.count(F.when(_status_is("settled"), 1)).alias("settled_events"))
    disputes = stage_chargebacks.where(F.col("merchant_id").isNotNull()).groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("chargebacks"))
    joined = settled.join(disputes, "merchant_id", "full")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "merchant_id",
        F.coalesce("settled_events", zero).alias("settled_events"),
        F.coalesce("chargebacks", zero).alias("chargebacks"),
    ).withColumn("chargeback_ratio", _ratio(F.col("chargebacks"), F.col("settled_events")))


def _settled_with_merchant(facts_with_ids: DataFrame) -> DataFrame:
    return facts_with_ids.where(_status_is("settled"))


def top_merchants_by_volume(facts_with_ids: DataFrame, k: int = 10) -> DataFrame:
    """Each month's k merchants with the highest settled USD volume."""
    monthly = (
        _settled_with_merchant(facts_with_ids)
        .where(F.col("merchant_id").isNotNull())
        .groupBy(_month(F.col("event_date")).alias("month"), "merchant_id")
        .agg(_sum0(F.col("gross_usd_minor")).alias("settled_usd"))
    )
    ranked = Window.partitionBy("month").orderBy(F.col("settled_usd").desc(), F.col("merchant_id").asc())
    return monthly.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select(
        "month", "rank", "merchant_id", "settled_usd"
    )


def fee_take_rate_by_tier(facts_with_ids: DataFrame, stage_merchants: DataFrame) -> DataFrame:
    """Fee take rate on settled USD volume by the merchant's current tier and category."""
    merchants = stage_merchants.select(F.col("merchant_id").alias("_m_id"), "pricing_tier", "merchant_category_code")
    settled = _settled_with_merchant(facts_with_ids).join(merchants, F.col("merchant_id") == F.col("_m_id"), "left")
    grouped = settled.groupBy("pricing_tier", "merchant_category_code").agg(
        F.count(F.lit(1)).alias("settled_events"),
        _sum0(F.col("gross_usd_minor")).alias("settled_usd"),
        _sum0(F.col("fee_usd_minor")).alias("fees_usd"),
    )
    return grouped.withColumn("take_rate", _ratio(F.col("fees_usd"), F.col("settled_usd")))


def merchant_volume_anomalies(facts_with_ids: DataFrame, window_days: int = 28, min_days: int = 7,
                              sigmas: float = 3.0) -> DataFrame:
    """Days where a merchant's settled USD volume exceeds its trailing mean by > sigmas std.

    The daily series runs from the merchant's first settled day to the data's last,
    with zeros on quiet days; it has one row per merchant and day.
    """
    daily = (
        _settled_with_merchant(facts_with_ids)
        .where(F.col("merchant_id").isNotNull() & F.col("event_date").isNotNull())
        .groupBy("merchant_id", F.col("event_date").alias("day"))
        .agg(_sum0(F.col("gross_usd_minor")).alias("settled_usd"))
    )
    # The last settled day of the data (any merchant or none): a one-row aggregate
    # attached to every merchant.
    last_day = _settled_with_merchant(facts_with_ids).agg(F.max("event_date").alias("_last_day")).withColumn(
        "_one", F.lit(1))
    spans = daily.groupBy("merchant_id").agg(F.min("day").alias("_first_day")).withColumn("_one", F.lit(1))
    spans = spans.join(F.broadcast(last_day), "_one").drop("_one")
    calendar = spans.select("merchant_id", F.explode(F.sequence("_first_day", "_last_day")).alias("day"))
    series = calendar.join(daily, ["merchant_id", "day"], "left").withColumn(
        "settled_usd", F.coalesce(F.col("settled_usd"), F.lit(0).cast("bigint"))
    )
    trailing = Window.partitionBy("merchant_id").orderBy(F.datediff(F.col("day"), F.lit(dt.date(1970, 1, 1)))) \
        .rangeBetween(-window_days, -1)
    scored = series.select(
        "merchant_id", "day", "settled_usd",
        F.count("settled_usd").over(trailing).alias("_n"),
        F.avg(F.col("settled_usd").cast("double")).over(trailing).alias("baseline_mean"),
        F.stddev_samp(F.col("settled_usd").cast("double")).over(trailing).alias("baseline_std"),
    )
    return scored.where(
        (F.col("_n") >= min_days)
        & (F.col("settled_usd") > F.col("baseline_mean") + F.lit(sigmas) * F.col("baseline_std"))
    ).drop("_n")


# Customer and account views ------------------------------------------------------------------
def customer_360(stage_customers: DataFrame, stage_accounts: DataFrame, stage_cards: DataFrame,
                 facts_with_ids: DataFrame, stage_chargebacks: DataFrame) -> DataFrame:
    """One profile row per staged customer: holdings, activity, settled volume and disputes."""
    accounts = stage_accounts.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("accounts"))
    owners = stage_accounts.where(F.col("customer_id").isNotNull()).select(
        F.col("account_id").alias("_a_id"), F.col("customer_id").alias("_owner"))
    cards = stage_cards.join(owners, F.col("account_id") == F.col("_a_id")).groupBy(
        F.col("_owner").alias("customer_id")).agg(F.count(F.lit(1)).alias("cards"))
    events = facts_with_ids.where(F.col("customer_id").isNotNull())
    activity = events.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("payment_id").alias("payments"),
        _sum0(F.when(_status_is("settled"), F.col("gross_usd_minor"))).alias("settled_usd"),
        F.max("event_ts").alias("last_event_at"),
    )
    paid = events.where(F.col("payment_id").isNotNull()).select(
        F.col("customer_id").alias("_cust"), F.col("payment_id").alias("_pay")).distinct()
    disputes = stage_chargebacks.join(paid, F.col("payment_id") == F.col("_pay")).groupBy(
        F.col("_cust").alias("customer_id")).agg(F.countDistinct("chargeback_id").alias("chargebacks"))
    zero = F.lit(0).cast("bigint")
    profile = (
        stage_customers.select("customer_id", "kyc_status", "risk_band")
        .join(accounts, "customer_id", "left")
        .join(cards, "customer_id", "left")
        .join(activity, "customer_id", "left")
        .join(disputes, "customer_id", "left")
    )
    return profile.select(
        "customer_id", "kyc_status", "risk_band",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("accounts", "cards", "events", "payments", "settled_usd",
                                                        "chargebacks")],
        "last_event_at",
    )


def account_product_mix(stage_accounts: DataFrame, stage_cards: DataFrame, facts_with_ids: DataFrame) -> DataFrame:
    """Accounts, customers, cards and settled USD volume by account product and status."""
    groups = ["product_type", "account_status"]
    accounts = stage_accounts.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("accounts"), F.countDistinct("customer_id").alias("customers"))
    account_group = stage_accounts.select(F.col("account_id").alias("_a_id"), *groups)
    cards = stage_cards.join(account_group, F.col("account_id") == F.col("_a_id")).groupBy(*groups).agg(
        F.count(F.lit(1)).alias("cards"))
    settled = _settled_with_merchant(facts_with_ids).join(
        account_group, F.col("account_id") == F.col("_a_id")).groupBy(*groups).agg(
        _sum0(F.col("gross_usd_minor")).alias("settled_usd"))
    joined = _null_safe_full_join(_null_safe_full_join(accounts, cards, groups), settled, groups)
    zero = F.lit(0).cast("bigint")
    return joined.where(F.col("accounts").isNotNull()).select(
        *groups, "accounts", "customers",
        F.coalesce("cards", zero).alias("cards"), F.coalesce("settled_usd", zero).alias("settled_usd"),
    )


def cross_border_volume(facts_with_ids: DataFrame, stage_customers: DataFrame) -> DataFrame:
    """Settled volume per corridor from the customer's home country to the payment country."""
    homes = stage_customers.where(F.col("country_code").isNotNull()).select(
        F.col("customer_id").alias("_c_id"), F.col("country_code").alias("home_country"))
    settled = _settled_with_merchant(facts_with_ids).where(F.col("country_code").isNotNull())
    corridors = settled.join(homes, F.col("customer_id") == F.col("_c_id")).where(
        F.col("home_country") != F.col("country_code"))
    return corridors.groupBy("home_country", F.col("country_code").alias("payment_country")).agg(
        F.count(F.lit(1)).alias("settled_events"), _sum0(F.col("gross_usd_minor")).alias("settled_usd"))


def payment_status_funnel(lifecycle: DataFrame) -> DataFrame:
    """Per authorisation day: payments authorised, captured, settled and refunded, with rates."""
    funnel = lifecycle.where(F.col("authorized_at").isNotNull()).groupBy(
        utc_date("authorized_at").alias("auth_date")).agg(
        F.count(F.lit(1)).alias("authorized"),
        F.count("captured_at").alias("captured"),
        F.count("settled_at").alias("settled"),
        F.count("refunded_at").alias("refunded"),
    )
    return funnel.select(
        "*",
        _ratio(F.col("captured"), F.col("authorized")).alias("capture_rate"),
        _ratio(F.col("settled"), F.col("authorized")).alias("settle_rate"),
        _ratio(F.col("refunded"), F.col("settled")).alias("refund_rate"),
    )


def risk_decision_outcomes(stage_risk: DataFrame, lifecycle: DataFrame, stage_chargebacks: DataFrame) -> DataFrame:
    """Per risk decision: risk events, checked payments, how many settled and were charged back."""
    counts = stage_risk.groupBy("decision").agg(F.count(F.lit(1)).alias("risk_events"))
    checked = stage_risk.where(F.col("payment_id").isNotNull()).select("decision", "payment_id").distinct()
    settled = lifecycle.select(F.col("payment_id").alias("_l_id"), F.col("settled_at").isNotNull().alias("_settled"))
    charged = stage_chargebacks.where(F.col("payment_id").isNotNull()).select(
        F.col("payment_id").alias("_cb_id")).distinct()
    outcomes = (
        checked.join(settled, F.col("payment_id") == F.col("_l_id"), "left")
        .join(charged, F.col("payment_id") == F.col("_cb_id"), "left")
        .groupBy("decision")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.count(F.when(F.col("_settled"), 1)).alias("settled_payments"),
            F.count(F.when(F.col("_settled") & F.col("_cb_id").isNotNull(), 1)).alias("charged_back_payments"),
        )
    )
    joined = _null_safe_full_join(counts, outcomes, ["decision"])
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "decision", F.coalesce("risk_events", zero).alias("risk_events"),
        *[F.coalesce(c, zero).alias(c) for c in ("payments", "settled_payments", "charged_back_payments")],
    ).withColumn("chargeback_rate", _ratio(F.col("charged_back_payments"), F.col("settled_payments")))


# Reference SQL (DuckDB) for the marts, written from their definitions and used by the tests.
def _marts_sql() -> dict[str, str]:
    from paylake.operators.staging import STAGED_SQL
    from paylake.plans.facts import FACTS_SQL

    fwi, fcb, lc = FACTS_SQL["facts_with_ids"], FACTS_SQL["fct_chargebacks"], FACTS_SQL["payment_lifecycle"]
    pe, cu, ac, ca, me = (STAGED_SQL[n] for n in ("payment_events", "customers", "accounts", "cards", "merchants"))
    cb, ri = STAGED_SQL["chargebacks"], STAGED_SQL["risk_events"]
    status_sums = ", ".join(
        f"coalesce(sum(gross_usd_minor) FILTER (WHERE payment_status = '{s}'), 0) AS {s}_usd"
        for s in ("authorized", "captured", "settled", "refunded"))
    measures = (
        f"count(*) AS events, count(DISTINCT payment_id) AS payments, count(DISTINCT customer_key) AS customers, "
        f"count(DISTINCT merchant_key) AS merchants, {status_sums}, coalesce(sum(fee_usd_minor), 0) AS fees_usd, "
        f"count(*) FILTER (WHERE payment_status = 'settled') AS s, "
        f"count(*) FILTER (WHERE payment_status = 'refunded') AS r"
    )
    sql = {}
    sql["mart_daily_portfolio"] = (
        f"WITH f AS ({fwi}), c AS ({fcb}), "
        f"fe AS (SELECT event_date, currency_code, false AS is_total, {measures} FROM f GROUP BY event_date, "
        f"currency_code UNION ALL SELECT event_date, NULL, true, {measures} FROM f GROUP BY event_date), "
        f"ce AS (SELECT event_date, currency_code, false AS is_total, count(*) AS chargebacks FROM c "
        f"GROUP BY event_date, currency_code UNION ALL SELECT event_date, NULL, true, count(*) FROM c GROUP BY event_date) "
        f"SELECT coalesce(fe.event_date, ce.event_date) AS event_date, "
        f"CASE WHEN fe.is_total IS NULL THEN ce.currency_code ELSE fe.currency_code END AS currency_code, "
        f"coalesce(fe.is_total, ce.is_total) AS is_total, coalesce(events, 0) AS events, coalesce(payments, 0) AS payments, "
        f"coalesce(customers, 0) AS customers, coalesce(merchants, 0) AS merchants, "
        f"coalesce(authorized_usd, 0) AS authorized_usd, coalesce(captured_usd, 0) AS captured_usd, "
        f"coalesce(settled_usd, 0) AS settled_usd, coalesce(refunded_usd, 0) AS refunded_usd, "
        f"coalesce(fees_usd, 0) AS fees_usd, coalesce(chargebacks, 0) AS chargebacks, "
        f"CASE WHEN coalesce(s, 0) > 0 THEN coalesce(r, 0)::DOUBLE / s END AS refund_ratio, "
        f"CASE WHEN coalesce(s, 0) > 0 THEN coalesce(chargebacks, 0)::DOUBLE / s END AS chargeback_ratio "
        f"FROM fe FULL JOIN ce ON fe.event_date IS NOT DISTINCT FROM ce.event_date "
        f"AND fe.currency_code IS NOT DISTINCT FROM ce.currency_code AND fe.is_total = ce.is_total"
    )
    sql["merchant_monthly_statement"] = (
        f"WITH f AS ({fwi}), c AS ({fcb}), "
        f"fe AS (SELECT merchant_id, date_trunc('month', event_date)::DATE AS month, "
        f"coalesce(sum(gross_usd_minor) FILTER (WHERE payment_status = 'settled'), 0) AS settled_usd, "
        f"coalesce(sum(fee_usd_minor) FILTER (WHERE payment_status = 'settled'), 0) AS fees_usd, "
        f"coalesce(sum(gross_usd_minor) FILTER (WHERE payment_status = 'refunded'), 0) AS refunded_usd "
        f"FROM f GROUP BY ALL), "
        f"ce AS (SELECT merchant_id, date_trunc('month', event_date)::DATE AS month, count(*) AS chargebacks, "
        f"coalesce(sum(amount_usd_minor) FILTER (WHERE is_loss), 0) AS loss_usd FROM c GROUP BY ALL) "
        f"SELECT coalesce(fe.merchant_id, ce.merchant_id) AS merchant_id, coalesce(fe.month, ce.month) AS month, "
        f"coalesce(settled_usd, 0) AS settled_usd, coalesce(fees_usd, 0) AS fees_usd, "
        f"coalesce(refunded_usd, 0) AS refunded_usd, coalesce(chargebacks, 0) AS chargebacks, "
        f"coalesce(loss_usd, 0) AS loss_usd, coalesce(settled_usd, 0) - coalesce(fees_usd, 0) - "
        f"coalesce(refunded_usd, 0) - coalesce(loss_usd, 0) AS net_usd "
        f"FROM fe FULL JOIN ce ON fe.merchant_id IS NOT DISTINCT FROM ce.merchant_id "
        f"AND fe.month IS NOT DISTINCT FROM ce.month"
    )
    sql["merchant_chargeback_ratio"] = (
        f"WITH m AS (SELECT merchant_id FROM ({pe}) WHERE merchant_id IS NOT NULL UNION "
        f"SELECT merchant_id FROM ({cb}) WHERE merchant_id IS NOT NULL), "
        f"s AS (SELECT merchant_id, count(*) AS n FROM ({pe}) WHERE payment_status = 'settled' GROUP BY ALL), "
        f"c AS (SELECT merchant_id, count(*) AS n FROM ({cb}) GROUP BY ALL) "
        f"SELECT m.merchant_id, coalesce(s.n, 0) AS settled_events, coalesce(c.n, 0) AS chargebacks, "
        f"CASE WHEN coalesce(s.n, 0) > 0 THEN coalesce(c.n, 0)::DOUBLE / s.n END AS chargeback_ratio "
        f"FROM m LEFT JOIN s USING (merchant_id) LEFT JOIN c USING (merchant_id)"
    )
    sql["top_merchants_by_volume"] = (
        f"WITH v AS (SELECT date_trunc('month', event_date)::DATE AS month, merchant_id, "
        f"coalesce(sum(gross_usd_minor), 0) AS settled_usd FROM ({fwi}) WHERE payment_status = 'settled' "
        f"AND merchant_id IS NOT NULL GROUP BY ALL) "
        f"SELECT month, CAST(rank AS INTEGER) AS rank, merchant_id, settled_usd FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY month ORDER BY settled_usd DESC, merchant_id) AS rank FROM v) WHERE rank <= 10"
    )
    sql["fee_take_rate_by_tier"] = (
        f"SELECT m.pricing_tier, m.merchant_category_code, count(*) AS settled_events, "
        f"coalesce(sum(f.gross_usd_minor), 0) AS settled_usd, coalesce(sum(f.fee_usd_minor), 0) AS fees_usd, "
        f"CASE WHEN coalesce(sum(f.gross_usd_minor), 0) <> 0 THEN coalesce(sum(f.fee_usd_minor), 0)::DOUBLE / "
        f"sum(f.gross_usd_minor) END AS take_rate FROM ({fwi}) f LEFT JOIN ({me}) m ON m.merchant_id = f.merchant_id "
        f"WHERE f.payment_status = 'settled' GROUP BY ALL"
    )
    sql["customer_360"] = (
        f"WITH a AS ({ac}), e AS ({fwi}), "
        f"na AS (SELECT customer_id, count(*) AS n FROM a GROUP BY ALL), "
        f"nc AS (SELECT a.customer_id, count(*) AS n FROM ({ca}) k JOIN a ON a.account_id = k.account_id GROUP BY ALL), "
        f"ev AS (SELECT customer_id, count(*) AS events, count(DISTINCT payment_id) AS payments, "
        f"coalesce(sum(gross_usd_minor) FILTER (WHERE payment_status = 'settled'), 0) AS settled_usd, "
        f"max(event_ts) AS last_event_at FROM e GROUP BY ALL), "
        f"cbs AS (SELECT p.customer_id, count(DISTINCT c.chargeback_id) AS n FROM ({cb}) c JOIN "
        f"(SELECT DISTINCT customer_id, payment_id FROM e) p ON p.payment_id = c.payment_id GROUP BY ALL) "
        f"SELECT c.customer_id, c.kyc_status, c.risk_band, coalesce(na.n, 0) AS accounts, coalesce(nc.n, 0) AS cards, "
        f"coalesce(ev.events, 0) AS events, coalesce(ev.payments, 0) AS payments, "
        f"coalesce(ev.settled_usd, 0) AS settled_usd, coalesce(cbs.n, 0) AS chargebacks, ev.last_event_at "
        f"FROM ({cu}) c LEFT JOIN na ON na.customer_id = c.customer_id LEFT JOIN nc ON nc.customer_id = c.customer_id "
        f"LEFT JOIN ev ON ev.customer_id = c.customer_id LEFT JOIN cbs ON cbs.customer_id = c.customer_id"
    )
    sql["account_product_mix"] = (
        f"WITH a AS ({ac}) SELECT a.product_type, a.account_status, count(*) AS accounts, "
        f"count(DISTINCT a.customer_id) AS customers, "
        f"coalesce(sum((SELECT count(*) FROM ({ca}) k WHERE k.account_id = a.account_id)), 0) AS cards, "
        f"coalesce(sum((SELECT sum(gross_usd_minor) FROM ({fwi}) f WHERE f.account_id = a.account_id "
        f"AND f.payment_status = 'settled')), 0) AS settled_usd FROM a GROUP BY ALL"
    )
    sql["cross_border_volume"] = (
        f"SELECT c.country_code AS home_country, f.country_code AS payment_country, count(*) AS settled_events, "
        f"coalesce(sum(f.gross_usd_minor), 0) AS settled_usd FROM ({fwi}) f JOIN ({cu}) c "
        f"ON c.customer_id = f.customer_id WHERE f.payment_status = 'settled' AND c.country_code IS NOT NULL "
        f"AND f.country_code IS NOT NULL AND c.country_code <> f.country_code GROUP BY ALL"
    )
    sql["payment_status_funnel"] = (
        f"SELECT CAST(authorized_at AS DATE) AS auth_date, count(*) AS authorized, count(captured_at) AS captured, "
        f"count(settled_at) AS settled, count(refunded_at) AS refunded, "
        f"count(captured_at)::DOUBLE / count(*) AS capture_rate, count(settled_at)::DOUBLE / count(*) AS settle_rate, "
        f"CASE WHEN count(settled_at) > 0 THEN count(refunded_at)::DOUBLE / count(settled_at) END AS refund_rate "
        f"FROM ({lc}) WHERE authorized_at IS NOT NULL GROUP BY ALL"
    )
    sql["risk_decision_outcomes"] = (
        f"WITH r AS ({ri}), l AS ({lc}), "
        f"p AS (SELECT DISTINCT decision, payment_id FROM r WHERE payment_id IS NOT NULL), "
        f"o AS (SELECT p.decision, count(*) AS payments, count(*) FILTER (WHERE l.settled_at IS NOT NULL) AS sp, "
        f"count(*) FILTER (WHERE l.settled_at IS NOT NULL AND EXISTS (SELECT 1 FROM ({cb}) c WHERE c.payment_id = "
        f"p.payment_id)) AS cp FROM p LEFT JOIN l ON l.payment_id = p.payment_id GROUP BY ALL), "
        f"n AS (SELECT decision, count(*) AS risk_events FROM r GROUP BY ALL) "
        f"SELECT n.decision, n.risk_events, coalesce(o.payments, 0) AS payments, coalesce(o.sp, 0) AS settled_payments, "
        f"coalesce(o.cp, 0) AS charged_back_payments, CASE WHEN coalesce(o.sp, 0) > 0 THEN o.cp::DOUBLE / o.sp END "
        f"AS chargeback_rate FROM n LEFT JOIN o ON o.decision IS NOT DISTINCT FROM n.decision"
    )
    sql["mart_fraud_features"] = (
        f"WITH e AS ({fwi}), "
        f"v AS (SELECT e.payment_event_id, "
        f"(SELECT count(*) FROM e o WHERE o.card_id = e.card_id AND o.event_ts >= e.event_ts - INTERVAL 1 HOUR "
        f"AND o.event_ts < e.event_ts) AS n1, "
        f"(SELECT count(*) FROM e o WHERE o.card_id = e.card_id AND o.event_ts >= e.event_ts - INTERVAL 24 HOUR "
        f"AND o.event_ts < e.event_ts) AS n24, "
        f"(SELECT coalesce(sum(o.gross_usd_minor), 0) FROM e o WHERE o.card_id = e.card_id "
        f"AND o.event_ts >= e.event_ts - INTERVAL 1 HOUR AND o.event_ts < e.event_ts) AS u1, "
        f"(SELECT coalesce(sum(o.gross_usd_minor), 0) FROM e o WHERE o.card_id = e.card_id "
        f"AND o.event_ts >= e.event_ts - INTERVAL 24 HOUR AND o.event_ts < e.event_ts) AS u24, "
        f"(SELECT max(o.event_ts) FROM e o WHERE o.card_id = e.card_id AND o.event_ts < e.event_ts) AS prev "
        f"FROM e WHERE e.card_id IS NOT NULL AND e.event_ts IS NOT NULL) "
        f"SELECT e.payment_event_id, e.card_id, e.event_ts, v.n1 AS card_events_1h, v.n24 AS card_events_24h, "
        f"v.u1 AS card_usd_1h, v.u24 AS card_usd_24h, "
        f"CAST(floor(epoch_us(e.event_ts - v.prev) / 1000000) AS BIGINT) AS seconds_since_prev, "
        f"CASE WHEN e.country_code IS NOT NULL AND c.country_code IS NOT NULL THEN e.country_code <> c.country_code END "
        f"AS is_cross_border, c.risk_band, "
        f"(SELECT max(r.risk_score) FROM ({ri}) r WHERE r.payment_id = e.payment_id AND r.event_ts <= e.event_ts) "
        f"AS max_risk_score, "
        f"(SELECT count(*) FROM ({ri}) r WHERE r.payment_id = e.payment_id AND r.event_ts <= e.event_ts "
        f"AND r.decision = 'decline') AS declines, "
        f"EXISTS (SELECT 1 FROM ({cb}) k WHERE k.payment_id = e.payment_id) AS has_chargeback "
        f"FROM e LEFT JOIN v ON v.payment_event_id = e.payment_event_id LEFT JOIN ({cu}) c ON c.customer_id = e.customer_id"
    )
    sql["card_velocity_alerts"] = (
        f"SELECT payment_event_id, card_id, event_ts, card_events_1h, card_usd_24h, CASE WHEN card_events_1h >= 5 "
        f"AND card_usd_24h >= 1000000 THEN 'both' WHEN card_events_1h >= 5 THEN 'count_1h' ELSE 'usd_24h' END AS "
        f"reason FROM ({sql['mart_fraud_features']}) WHERE card_events_1h >= 5 OR card_usd_24h >= 1000000"
    )
    sql["merchant_volume_anomalies"] = (
        f"WITH d AS (SELECT merchant_id, event_date AS day, coalesce(sum(gross_usd_minor), 0) AS settled_usd "
        f"FROM ({fwi}) WHERE payment_status = 'settled' AND merchant_id IS NOT NULL AND event_date IS NOT NULL "
        f"GROUP BY ALL), last AS (SELECT max(event_date) AS last_day FROM ({fwi}) WHERE payment_status = 'settled'), "
        f"s AS (SELECT m.merchant_id, CAST(g.day AS DATE) AS day FROM (SELECT merchant_id, min(day) AS first_day "
        f"FROM d GROUP BY ALL) m, last, LATERAL generate_series(m.first_day, last.last_day, INTERVAL 1 DAY) g(day)), "
        f"series AS (SELECT s.merchant_id, s.day, coalesce(d.settled_usd, 0) AS settled_usd FROM s LEFT JOIN d "
        f"USING (merchant_id, day)), "
        f"w AS (SELECT *, count(*) OVER b AS n, avg(settled_usd::DOUBLE) OVER b AS baseline_mean, "
        f"stddev_samp(settled_usd::DOUBLE) OVER b AS baseline_std FROM series WINDOW b AS (PARTITION BY merchant_id "
        f"ORDER BY day RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)) "
        f"SELECT merchant_id, day, settled_usd, baseline_mean, baseline_std FROM w "
        f"WHERE n >= 7 AND settled_usd > baseline_mean + 3 * baseline_std"
    )
    sql["chargeback_outcomes_by_reason"] = (
        f"SELECT chargeback_reason, date_trunc('month', event_date)::DATE AS month, count(*) AS disputes, "
        f"count(*) FILTER (WHERE chargeback_status = 'won') AS won, count(*) FILTER (WHERE chargeback_status = "
        f"'lost') AS lost, count(*) FILTER (WHERE chargeback_status = 'open') AS still_open, "
        f"coalesce(sum(amount_usd_minor) FILTER (WHERE is_loss), 0) AS loss_usd FROM ({fcb}) GROUP BY ALL"
    )
    return sql


MARTS_SQL = _marts_sql()
CHARGEBACK_OUTCOMES_BY_REASON_SQL = MARTS_SQL["chargeback_outcomes_by_reason"]
CARD_VELOCITY_ALERTS_SQL = MARTS_SQL["card_velocity_alerts"]
MERCHANT_VOLUME_ANOMALIES_SQL = MARTS_SQL["merchant_volume_anomalies"]
MART_DAILY_PORTFOLIO_SQL = MARTS_SQL["mart_daily_portfolio"]
MERCHANT_MONTHLY_STATEMENT_SQL = MARTS_SQL["merchant_monthly_statement"]
MERCHANT_CHARGEBACK_RATIO_SQL = MARTS_SQL["merchant_chargeback_ratio"]
TOP_MERCHANTS_BY_VOLUME_SQL = MARTS_SQL["top_merchants_by_volume"]
FEE_TAKE_RATE_BY_TIER_SQL = MARTS_SQL["fee_take_rate_by_tier"]
CUSTOMER_360_SQL = MARTS_SQL["customer_360"]
ACCOUNT_PRODUCT_MIX_SQL = MARTS_SQL["account_product_mix"]
CROSS_BORDER_VOLUME_SQL = MARTS_SQL["cross_border_volume"]
PAYMENT_STATUS_FUNNEL_SQL = MARTS_SQL["payment_status_funnel"]
RISK_DECISION_OUTCOMES_SQL = MARTS_SQL["risk_decision_outcomes"]
MART_FRAUD_FEATURES_SQL = MARTS_SQL["mart_fraud_features"]


# Dispute and settlement views ------------------------------------------------------------------
def chargeback_outcomes_by_reason(chargebacks: DataFrame) -> DataFrame:
    """Per chargeback reason and month of the dispute: disputes opened, won, lost and still
    open, and the USD amount lost."""
    status = F.col("chargeback_status")
    return chargebacks.groupBy("chargeback_reason", _month(F.col("event_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("disputes"),
        F.count(F.when(status == F.lit("won"), 1)).alias("won"),
        F.count(F.when(status == F.lit("lost"), 1)).alias("lost"),
        F.count(F.when(status == F.lit("open"), 1)).alias("still_open"),
        _sum0(F.when(F.col("is_loss"), F.col("amount_usd_minor"))).alias("loss_usd"),
    )


def settlement_latency_by_merchant(settlements: DataFrame, facts_with_ids: DataFrame) -> DataFrame:
    """Per merchant and week of settlement: settled events with a known authorisation, and
    the median and 95th percentile seconds from first authorisation to settlement.

    The percentiles are approximate (relative rank error 1/10000) so that a hot
    merchant's week aggregates map-side instead of collecting its values in one task.
    """
    merchants = facts_with_ids.select(F.col("payment_event_id").alias("_e"), "merchant_id")
    timed = settlements.where(F.col("seconds_to_settle").isNotNull()).join(
        merchants, F.col("payment_event_id") == F.col("_e"))
    grouped = timed.groupBy("merchant_id", F.date_trunc("week", F.col("settled_at")).cast("date").alias("week")).agg(
        F.count(F.lit(1)).alias("settled_events"),
        F.percentile_approx("seconds_to_settle", [0.5, 0.95], 10_000).alias("_q"),
    )
    return grouped.select("merchant_id", "week", "settled_events", F.col("_q")[0].alias("median_seconds"),
                          F.col("_q")[1].alias("p95_seconds"))
