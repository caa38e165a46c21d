"""Investigations and data-health reports over the staged models and histories."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylake.functions import epoch_micros, utc_date
from paylake.operators.asof import with_usd_rate
from paylake.operators.asof_history import as_of
from paylake.operators.references import with_parent_known

MICROS = 1_000_000


def _ts(value: str) -> dt.datetime:
    """An ISO 8601 instant as a naive UTC datetime, for literals in a UTC session."""
    parsed = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if parsed.tzinfo is not None:
        parsed = parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return parsed


def payments_on_inactive_cards(stage_events: DataFrame, card_history: DataFrame,
                               account_history: DataFrame) -> DataFrame:
    """Events made while their card or account was, at that moment, known and not active."""
    events = stage_events.select("payment_event_id", "card_id", "account_id", "event_ts")
    with_card = as_of(events, "card_id", F.col("event_ts"), card_history, "card_id", ["card_status"], "_c_")
    with_both = as_of(with_card, "account_id", F.col("event_ts"), account_history, "account_id",
                      ["account_status"], "_a_")
    card_status, account_status = F.col("_c_card_status"), F.col("_a_account_status")
    inactive = (card_status.isNotNull() & (card_status != F.lit("active"))) | (
        account_status.isNotNull() & (account_status != F.lit("active")))
    return with_both.where(inactive).select(
        "payment_event_id", "card_id", "account_id", "event_ts",
        card_status.alias("card_status"), account_status.alias("account_status"),
    )


def unapproved_kyc_activity(usd_events: DataFrame, customer_history: DataFrame) -> DataFrame:
    """Events by customers whose KYC status at that time was not approved."""
    events = usd_events.select("payment_event_id", "customer_id", "event_ts", "amount_usd_minor")
    dated = as_of(events, "customer_id", F.col("event_ts"), customer_history, "customer_id", ["kyc_status"], "_k_")
    status = F.col("_k_kyc_status")
    flagged = F.col("_k_found") & (status.isNull() | (status != F.lit("approved")))
    return dated.where(flagged).select(
        "payment_event_id", "customer_id", "event_ts", status.alias("kyc_status"), "amount_usd_minor"
    )


def possible_double_charges(stage_events: DataFrame, window_seconds: int = 300) -> DataFrame:
    """Pairs of authorisations on one card, merchant, amount and currency within the window
    that belong to different payments.

    A band join: both sides carry a time bucket as wide as the window, and each
    event meets only its own and the previous bucket. Only pairs at most two windows
    apart are ever formed, so a busy card never produces all pairs of its day.
    """
    keys = ["card_id", "merchant_id", "amount_minor", "currency_code"]
    width = window_seconds * MICROS
    auths = stage_events.where(
        (F.col("payment_status") == F.lit("authorized"))
        & F.col("card_id").isNotNull() & F.col("merchant_id").isNotNull() & F.col("amount_minor").isNotNull()
        & F.col("currency_code").isNotNull() & F.col("event_ts").isNotNull() & F.col("payment_id").isNotNull()
    ).select(*keys, "payment_event_id", "payment_id", epoch_micros("event_ts").alias("t"))
    first = auths.withColumn("bucket", F.floor(F.col("t") / F.lit(width)))
    second = auths.select(
        *[F.col(k).alias(f"s_{k}") for k in keys],
        F.col("payment_event_id").alias("s_id"), F.col("payment_id").alias("s_payment"), F.col("t").alias("s_t"),
        F.explode(F.array(F.floor(F.col("t") / F.lit(width)), F.floor(F.col("t") / F.lit(width)) - 1)).alias(
            "s_bucket"),
    )
    cond = (F.col("bucket") == F.col("s_bucket"))
    for k in keys:
        cond = cond & (F.col(k) == F.col(f"s_{k}"))
    earlier = (F.col("t") < F.col("s_t")) | ((F.col("t") == F.col("s_t")) & (F.col("payment_event_id") < F.col("s_id")))
    pairs = first.join(second, cond).where(
        earlier & (F.col("s_t") - F.col("t") <= F.lit(width)) & (F.col("payment_id") != F.col("s_payment"))
    )
    return pairs.select(
        "card_id", "merchant_id", "amount_minor",
        F.col("payment_event_id").alias("first_event_id"), F.col("s_id").alias("second_event_id"),
        ((F.col("s_t") - F.col("t")) / F.lit(MICROS)).cast("bigint").alias("seconds_apart"),
    )


# Staged model, foreign key and what it points at. A payment is known once an event names it.
RELATIONS = (
    ("accounts", "customer_id", "customers"), ("cards", "account_id", "accounts"),
    ("payment_events", "customer_id", "customers"), ("payment_events", "account_id", "accounts"),
    ("payment_events", "card_id", "cards"), ("payment_events", "merchant_id", "merchants"),
    ("chargebacks", "payment_id", "payments"), ("risk_events", "payment_id", "payments"),
)
PARENT_KEYS = {"customers": ("customers", "customer_id"), "accounts": ("accounts", "account_id"), "cards": ("cards", "card_id"),
               "merchants": ("merchants", "merchant_id"), "payments": ("payment_events", "payment_id")}


def orphan_event_report(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Per foreign key, child rows with a key and how many point at nothing. Each staged model is read once."""
    def held(model: str) -> DataFrame:
        """(model, column_name, target, value): the model's foreign keys, and its own keys without a column_name."""
        entry = lambda column, name, target: F.struct(
            name.cast("string").alias("column_name"), F.lit(target).alias("target"), F.col(column).alias("value"))
        entries = [entry(column, F.lit(column), target) for child, column, target in RELATIONS if child == model]
        entries += [entry(column, F.lit(None), target) for target, (parent, column) in PARENT_KEYS.items() if parent == model]
        return staged[model].select(F.lit(model).alias("model"), F.inline(F.array(*entries))).where(F.col("value").isNotNull())

    models = sorted({child for child, _, _ in RELATIONS} | {parent for parent, _ in PARENT_KEYS.values()})
    counted = reduce(DataFrame.unionByName, [held(model) for model in models]).groupBy(
        "model", "column_name", "target", "value").agg(F.count(F.lit(1)).alias("n"))
    found = with_parent_known(counted, F.col("column_name").isNull()).where(F.col("column_name").isNotNull()).groupBy(
        "model", "column_name").agg(F.sum("n").alias("rows"), F.sum(F.when(~F.col("known"), F.col("n"))).alias("orphans"))
    relations = counted.sparkSession.createDataFrame([r[:2] for r in RELATIONS], "model string, column_name string")
    none = F.lit(0).cast("bigint")
    # Eight relations: a bounded, tiny side.
    return F.broadcast(relations).join(found, ["model", "column_name"], "left").select(
        "model", "column_name", F.coalesce("rows", none).alias("rows"), F.coalesce("orphans", none).alias("orphans"),
        (F.coalesce("orphans", none) / F.col("rows")).alias("orphan_share"))


def fx_rate_coverage(usd_events: DataFrame, stage_fx: DataFrame) -> DataFrame:
    """Per non-USD currency and day of activity: events, events without a usable rate,
    same-day quotes, and the age of the rate applied."""
    activity = usd_events.where(
        F.col("event_date").isNotNull() & F.col("currency_code").isNotNull()
        & (F.col("currency_code") != F.lit("USD"))
    ).groupBy("currency_code", "event_date").agg(
        F.count(F.lit(1)).alias("events"), F.count(F.when(F.col("fx_missing"), 1)).alias("fx_missing_events"))
    quotes = stage_fx.where(F.col("base_currency") == F.lit("USD")).groupBy(
        F.col("quote_currency").alias("_q"), F.col("rate_date").alias("_d")).agg(
        F.count(F.lit(1)).alias("same_day_rates"))
    with_quotes = activity.join(
        quotes, (F.col("currency_code") == F.col("_q")) & (F.col("event_date") == F.col("_d")), "left")
    with_rate = with_usd_rate(with_quotes, stage_fx, "currency_code", F.col("event_date"), "_rate", "_rate_date")
    return with_rate.select(
        "currency_code", "event_date", "events", "fx_missing_events",
        F.coalesce(F.col("same_day_rates"), F.lit(0).cast("bigint")).alias("same_day_rates"),
        F.datediff(F.col("event_date"), F.col("_rate_date")).alias("rate_age_days"),
    )


def risk_band_migration(customer_history: DataFrame) -> DataFrame:
    """Monthly counts of customers moving between risk bands."""
    ordered = Window.partitionBy("customer_id").orderBy(F.col("valid_from").asc_nulls_first())
    steps = customer_history.select(
        "customer_id", "valid_from", F.col("risk_band").alias("to_band"),
        F.lag("risk_band").over(ordered).alias("from_band"),
        F.row_number().over(ordered).alias("_n"),
    )
    moves = steps.where((F.col("_n") > 1) & ~F.col("from_band").eqNullSafe(F.col("to_band")))
    return moves.groupBy(F.trunc(utc_date("valid_from"), "month").alias("month"), "from_band", "to_band").agg(
        F.count(F.lit(1)).alias("moves"), F.countDistinct("customer_id").alias("customers"))


def dormant_cards(stage_cards: DataFrame, stage_events: DataFrame, as_of_time: str = "2026-11-01T00:00:00Z",
                  days: int = 30) -> DataFrame:
    """Active cards with no payment in the ``days`` before ``as_of_time``, with their last activity."""
    cutoff = _ts(as_of_time)
    since = cutoff - dt.timedelta(days=days)
    last = stage_events.where(F.col("card_id").isNotNull() & (F.col("event_ts") < F.lit(cutoff))).groupBy(
        F.col("card_id").alias("_card")).agg(F.max("event_ts").alias("last_event_at"))
    active = stage_cards.where(F.col("card_status") == F.lit("active")).select("card_id", "account_id")
    joined = active.join(last, F.col("card_id") == F.col("_card"), "left")
    dormant = joined.where(F.col("last_event_at").isNull() | (F.col("last_event_at") < F.lit(since)))
    idle = ((epoch_micros(F.lit(cutoff)) - epoch_micros("last_event_at")) / F.lit(86_400 * MICROS))
    return dormant.select("card_id", "account_id", "last_event_at", F.floor(idle).cast("int").alias("idle_days"))


def payment_event_revisions(versions: DataFrame) -> DataFrame:
    """Payment events delivered in more than one version: counts, first and final amount.

    One aggregate per event id: the first version by arrival and the staged winner
    are both picked with max_by/min_by over ordering structs. Most events have one version
    only; they are left out first, by a count that needs nothing but ids and hashes.
    """
    revised = versions.groupBy(F.col("payment_event_id").alias("_revised")).agg(
        F.countDistinct("payload_hash").alias("_n")).where(F.col("_n") >= 2)
    versions = versions.join(revised, F.col("payment_event_id") == F.col("_revised"), "left_semi")
    first_order = F.struct(
        F.col("arrived_at").isNull(), "arrived_at", F.col("loaded_at").isNull(), "loaded_at", "payload_hash")
    staged_order = F.struct("event_ts", "arrived_at", "loaded_at", "payload_hash", "ingestion_batch_id")
    grouped = versions.groupBy("payment_event_id").agg(
        F.countDistinct("payload_hash").alias("versions"),
        F.countDistinct("ingestion_batch_id").alias("batches"),
        F.countDistinct("amount_minor").alias("amounts"),
        F.min_by("amount_minor", first_order).alias("first_amount"),
        F.max_by("amount_minor", staged_order).alias("final_amount"),
    )
    return grouped.where(F.col("versions") >= 2)


def approx_distinct_cards_per_merchant_day(stage_events: DataFrame, log2_size: int = 14) -> DataFrame:
    """Exact events and HyperLogLog distinct cards per merchant and day; sketches merge
    map-side, so the hot marketplace merchant costs no more than any other. A sketch starts as a
    short list and grows with its cards, up to ``2 ** log2_size`` cells: most days need a few bytes.
    The relative standard error is below 1%."""
    return stage_events.where(F.col("merchant_id").isNotNull() & F.col("event_ts").isNotNull()).groupBy(
        "merchant_id", utc_date("event_ts").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("card_id", log2_size)), F.lit(0)).cast("double").alias("approx_cards"),
    )


def amount_quantiles_by_currency(stage_events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate 50th, 90th and 99th percentile amounts per currency."""
    q = F.percentile_approx("amount_minor", [0.5, 0.9, 0.99], accuracy)
    grouped = stage_events.where(F.col("amount_minor").isNotNull()).groupBy("currency_code").agg(
        F.count(F.lit(1)).alias("amounts"), q.alias("_q"))
    return grouped.select("currency_code", "amounts", *[F.col("_q")[i].alias(n) for i, n in
                                                        enumerate(("p50", "p90", "p99"))])


def device_sessions(stage_risk: DataFrame, gap_minutes: int = 30, bucket_minutes: int = 60) -> DataFrame:
    """A device's risk events grouped into sessions split by gaps longer than ``gap_minutes``.

    Two levels, so a device shared by many cards never lands in one task as events:
    sessions are first cut within (device, hour bucket) windows; then the partial
    sessions, far fewer than events, are merged across bucket edges per device when
    the next one starts within the gap of the previous one's end (exactly the gap
    still joins). Distinct payments are counted over (session, payment) pairs.
    """
    gap = gap_minutes * 60 * MICROS
    bucket = bucket_minutes * 60 * MICROS
    timed = stage_risk.where(F.col("device_id").isNotNull() & F.col("event_ts").isNotNull()).select(
        "device_id", "payment_id", "risk_score", "event_ts", epoch_micros("event_ts").alias("_t"))
    timed = timed.withColumn("_b", F.floor(F.col("_t") / F.lit(bucket)))
    in_bucket = Window.partitionBy("device_id", "_b").orderBy("_t")
    cut = timed.withColumn(
        "_new", F.when(F.col("_t") - F.lag("_t").over(in_bucket) <= F.lit(gap), 0).otherwise(1)
    ).withColumn("_ps", F.sum("_new").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    partial = cut.groupBy("device_id", "_b", "_ps").agg(
        F.min("_t").alias("_start"), F.max("_t").alias("_end"), F.min("event_ts").alias("_first"),
        F.max("event_ts").alias("_last"), F.count(F.lit(1)).alias("_n"), F.max("risk_score").alias("_score"))
    in_device = Window.partitionBy("device_id").orderBy("_start", "_b", "_ps")
    merged = partial.withColumn(
        "_prev_end", F.max("_end").over(in_device.rowsBetween(Window.unboundedPreceding, -1))
    ).withColumn(
        "_joins", F.when(F.col("_start") - F.col("_prev_end") <= F.lit(gap), 0).otherwise(1)
    ).withColumn("_session", F.sum("_joins").over(in_device.rowsBetween(Window.unboundedPreceding, 0)))
    sessions = merged.groupBy("device_id", "_session").agg(
        F.min("_first").alias("session_start"), F.max("_last").alias("last_event_at"),
        F.sum("_n").cast("bigint").alias("risk_events"), F.max("_score").alias("max_risk_score"))
    pairs = cut.where(F.col("payment_id").isNotNull()).select("device_id", "_b", "_ps", "payment_id").distinct()
    payments = pairs.join(merged.select("device_id", "_b", "_ps", "_session"), ["device_id", "_b", "_ps"]).groupBy(
        "device_id", "_session").agg(F.countDistinct("payment_id").alias("payments"))
    return sessions.join(payments, ["device_id", "_session"], "left").select(
        "device_id", "session_start", "last_event_at", "risk_events",
        F.coalesce(F.col("payments"), F.lit(0).cast("bigint")).alias("payments"), "max_risk_score")


def shared_device_rings(stage_risk: DataFrame, stage_events: DataFrame) -> DataFrame:
    """Cards linked through shared devices, grouped into rings of two or more cards.

    A device and a card are linked when a risk event of the device names a payment
    that an event of the card has. Rings are connected components, labelled by their
    smallest card_id.
    """
    from paylake.operators.components import connected_components

    device_payments = stage_risk.where(F.col("device_id").isNotNull() & F.col("payment_id").isNotNull()).select(
        "device_id", F.col("payment_id").alias("_p")).distinct()
    card_payments = stage_events.where(F.col("card_id").isNotNull() & F.col("payment_id").isNotNull()).select(
        "card_id", "payment_id").distinct()
    links = card_payments.join(device_payments, F.col("payment_id") == F.col("_p")).select(
        "card_id", "device_id").distinct()
    labelled = connected_components(links, "card_id", "device_id")
    rings = labelled.groupBy("label").agg(
        F.countDistinct("card_id").alias("ring_cards"), F.countDistinct("device_id").alias("ring_devices"))
    members = labelled.select("card_id", "label").distinct().join(rings, "label").where(F.col("ring_cards") >= 2)
    return members.select("card_id", F.col("label").alias("ring_id"), "ring_cards", "ring_devices")


# Reference SQL (DuckDB) for the exact investigations, used by the tests.
def _investigations_sql() -> dict[str, str]:
    from paylake.operators.staging import STAGED_SQL, VERSIONS_SQL
    from paylake.plans.dimensions import ACCOUNT_HISTORY_SQL, CARD_HISTORY_SQL, CUSTOMER_HISTORY_SQL
    from paylake.plans.facts import FACTS_SQL
    from paylake.operators.staging import STAGE_FX_RATES_SQL

    pe = STAGED_SQL["payment_events"]
    lc, usd = FACTS_SQL["payment_lifecycle"], FACTS_SQL["usd_events"]

    def as_of_join(alias: str, history: str, key: str) -> str:
        return (f"LEFT JOIN ({history}) {alias} ON {alias}.{key} = e.{key} AND {alias}.valid_from <= e.event_ts "
                f"AND ({alias}.valid_to IS NULL OR e.event_ts < {alias}.valid_to)")

    sql = {}
    sql["payments_on_inactive_cards"] = (
        f"SELECT e.payment_event_id, e.card_id, e.account_id, e.event_ts, c.card_status, a.account_status "
        f"FROM ({pe}) e {as_of_join('c', CARD_HISTORY_SQL, 'card_id')} {as_of_join('a', ACCOUNT_HISTORY_SQL, 'account_id')} "
        f"WHERE (c.card_status IS NOT NULL AND c.card_status <> 'active') "
        f"OR (a.account_status IS NOT NULL AND a.account_status <> 'active')"
    )
    sql["unapproved_kyc_activity"] = (
        f"SELECT e.payment_event_id, e.customer_id, e.event_ts, k.kyc_status, e.amount_usd_minor "
        f"FROM ({usd}) e {as_of_join('k', CUSTOMER_HISTORY_SQL, 'customer_id')} "
        f"WHERE k.customer_id IS NOT NULL AND (k.kyc_status IS NULL OR k.kyc_status <> 'approved')"
    )
    sql["possible_double_charges"] = (
        f"WITH a AS (SELECT * FROM ({pe}) WHERE payment_status = 'authorized' AND card_id IS NOT NULL "
        f"AND merchant_id IS NOT NULL AND amount_minor IS NOT NULL AND currency_code IS NOT NULL "
        f"AND event_ts IS NOT NULL AND payment_id IS NOT NULL) "
        f"SELECT x.card_id, x.merchant_id, x.amount_minor, x.payment_event_id AS first_event_id, "
        f"y.payment_event_id AS second_event_id, CAST(floor(epoch_us(y.event_ts - x.event_ts) / 1000000) AS BIGINT) "
        f"AS seconds_apart FROM a x JOIN a y ON x.card_id = y.card_id AND x.merchant_id = y.merchant_id "
        f"AND x.amount_minor = y.amount_minor AND x.currency_code = y.currency_code AND x.payment_id <> y.payment_id "
        f"AND (x.event_ts < y.event_ts OR (x.event_ts = y.event_ts AND x.payment_event_id < y.payment_event_id)) "
        f"AND y.event_ts <= x.event_ts + INTERVAL 300 SECOND"
    )
    relations = [
        ("accounts", "customer_id", STAGED_SQL["accounts"], STAGED_SQL["customers"], "customer_id"),
        ("cards", "account_id", STAGED_SQL["cards"], STAGED_SQL["accounts"], "account_id"),
        ("payment_events", "customer_id", pe, STAGED_SQL["customers"], "customer_id"),
        ("payment_events", "account_id", pe, STAGED_SQL["accounts"], "account_id"),
        ("payment_events", "card_id", pe, STAGED_SQL["cards"], "card_id"),
        ("payment_events", "merchant_id", pe, STAGED_SQL["merchants"], "merchant_id"),
        ("chargebacks", "payment_id", STAGED_SQL["chargebacks"], lc, "payment_id"),
        ("risk_events", "payment_id", STAGED_SQL["risk_events"], lc, "payment_id"),
    ]
    parts = [
        f"SELECT '{m}' AS model, '{c}' AS column_name, count(*) AS rows, "
        f"count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM ({parent}) p WHERE p.{pk} = x.{c})) AS orphans "
        f"FROM ({child}) x WHERE x.{c} IS NOT NULL"
        for m, c, child, parent, pk in relations
    ]
    sql["orphan_event_report"] = (
        "SELECT *, CASE WHEN rows > 0 THEN orphans::DOUBLE / rows END AS orphan_share FROM ("
        + " UNION ALL ".join(parts) + ")"
    )
    sql["fx_rate_coverage"] = (
        f"WITH e AS ({usd}), fx AS ({STAGE_FX_RATES_SQL}), "
        f"g AS (SELECT currency_code, event_date, count(*) AS events, count(*) FILTER (WHERE fx_missing) "
        f"AS fx_missing_events, max(fx_rate_date) AS chosen FROM e WHERE event_date IS NOT NULL AND "
        f"currency_code IS NOT NULL AND currency_code <> 'USD' GROUP BY ALL) "
        f"SELECT g.currency_code, g.event_date, g.events, g.fx_missing_events, "
        f"(SELECT count(*) FROM fx WHERE fx.base_currency = 'USD' AND fx.quote_currency = g.currency_code "
        f"AND fx.rate_date = g.event_date) AS same_day_rates, CAST(g.event_date - g.chosen AS INTEGER) AS rate_age_days "
        f"FROM g"
    )
    sql["risk_band_migration"] = (
        f"WITH h AS (SELECT customer_id, valid_from, risk_band, lag(risk_band) OVER (PARTITION BY customer_id "
        f"ORDER BY valid_from NULLS FIRST) AS prev, row_number() OVER (PARTITION BY customer_id "
        f"ORDER BY valid_from NULLS FIRST) AS n FROM ({CUSTOMER_HISTORY_SQL})) "
        f"SELECT date_trunc('month', valid_from)::DATE AS month, prev AS from_band, risk_band AS to_band, "
        f"count(*) AS moves, count(DISTINCT customer_id) AS customers FROM h "
        f"WHERE n > 1 AND prev IS DISTINCT FROM risk_band GROUP BY ALL"
    )
    sql["dormant_cards"] = (
        f"WITH l AS (SELECT card_id, max(event_ts) AS last_event_at FROM ({pe}) "
        f"WHERE event_ts < TIMESTAMP '2026-11-01 00:00:00' GROUP BY ALL) "
        f"SELECT c.card_id, c.account_id, l.last_event_at, "
        f"CAST(floor(epoch_us(TIMESTAMP '2026-11-01 00:00:00' - l.last_event_at) / 86400000000) AS INTEGER) AS idle_days "
        f"FROM ({STAGED_SQL['cards']}) c LEFT JOIN l ON l.card_id = c.card_id WHERE c.card_status = 'active' "
        f"AND NOT EXISTS (SELECT 1 FROM ({pe}) e WHERE e.card_id = c.card_id "
        f"AND e.event_ts >= TIMESTAMP '2026-10-02 00:00:00' AND e.event_ts < TIMESTAMP '2026-11-01 00:00:00')"
    )
    sql["payment_event_revisions"] = (
        f"WITH v AS (SELECT * FROM ({VERSIONS_SQL['payment_events']}) WHERE payment_event_id IS NOT NULL), "
        f"firsts AS (SELECT payment_event_id, amount_minor AS first_amount FROM (SELECT *, row_number() OVER ("
        f"PARTITION BY payment_event_id ORDER BY arrived_at NULLS LAST, loaded_at NULLS LAST, payload_hash) AS n "
        f"FROM v) WHERE n = 1) "
        f"SELECT v.payment_event_id, count(DISTINCT v.payload_hash) AS versions, "
        f"count(DISTINCT v.ingestion_batch_id) AS batches, count(DISTINCT v.amount_minor) AS amounts, "
        f"any_value(f.first_amount) AS first_amount, any_value(s.amount_minor) AS final_amount FROM v "
        f"JOIN firsts f ON f.payment_event_id = v.payment_event_id JOIN ({pe}) s ON s.payment_event_id = v.payment_event_id "
        f"GROUP BY v.payment_event_id HAVING count(DISTINCT v.payload_hash) >= 2"
    )
    sql["device_sessions"] = (
        f"WITH r AS (SELECT * FROM ({STAGED_SQL['risk_events']}) WHERE device_id IS NOT NULL AND event_ts IS NOT NULL), "
        f"m AS (SELECT *, CASE WHEN event_ts - lag(event_ts) OVER (PARTITION BY device_id ORDER BY event_ts) "
        f"<= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS new_session FROM r), "
        f"s AS (SELECT *, sum(new_session) OVER (PARTITION BY device_id ORDER BY event_ts "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM m) "
        f"SELECT device_id, min(event_ts) AS session_start, max(event_ts) AS last_event_at, count(*) AS risk_events, "
        f"count(DISTINCT payment_id) AS payments, max(risk_score) AS max_risk_score FROM s GROUP BY device_id, session"
    )
    return sql


INVESTIGATIONS_SQL = _investigations_sql()
PAYMENTS_ON_INACTIVE_CARDS_SQL = INVESTIGATIONS_SQL["payments_on_inactive_cards"]
UNAPPROVED_KYC_ACTIVITY_SQL = INVESTIGATIONS_SQL["unapproved_kyc_activity"]
POSSIBLE_DOUBLE_CHARGES_SQL = INVESTIGATIONS_SQL["possible_double_charges"]
ORPHAN_EVENT_REPORT_SQL = INVESTIGATIONS_SQL["orphan_event_report"]
FX_RATE_COVERAGE_SQL = INVESTIGATIONS_SQL["fx_rate_coverage"]
RISK_BAND_MIGRATION_SQL = INVESTIGATIONS_SQL["risk_band_migration"]
DORMANT_CARDS_SQL = INVESTIGATIONS_SQL["dormant_cards"]
PAYMENT_EVENT_REVISIONS_SQL = INVESTIGATIONS_SQL["payment_event_revisions"]
DEVICE_SESSIONS_SQL = INVESTIGATIONS_SQL["device_sessions"]
