"""Named jobs over a lake folder: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds the raw feed tables (``<feed>_raw``), the landing area
(``incoming_lines``) and the operational ledgers (``ingest_run_audit``,
``replay_queue``), as Parquet files or folders.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake import feeds
from paylake.plans import backfill, cycle, drift, investigations, ledgers, marts, observability, payments, quality, rebuild, reconciliation, refresh, replay, restatements, risk_model
from paylake.operators.staging import stage
from paylake.plans.models import Models
from paylake.sources.lake import GrowingLake, Lake
from paylake.session import checkpoint_root, work_dir
from paylake.sources import landing
from paylake.sources.raw import path_exists, read_envelope, scan_raw
from paylake.streaming import declines as stream_declines
from paylake.streaming import dedup as stream_dedup
from paylake.streaming import totals as stream_totals
from paylake.streaming import upsert as stream_upsert
from paylake.streaming import velocity as stream_velocity
from paylake.streaming.common import run_until_done


# Staging ---------------------------------------------------------------------------------
def stage_customers(spark: SparkSession, root: str) -> DataFrame:
    """Current segment, country, currency, KYC status and risk band per customer."""
    return Models(spark, root).stage_customers


def stage_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Current owner, product, status and currency per account, with its opening time."""
    return Models(spark, root).stage_accounts


def stage_cards(spark: SparkSession, root: str) -> DataFrame:
    """Current account, brand, type and status per card, with its issue time."""
    return Models(spark, root).stage_cards


def stage_merchants(spark: SparkSession, root: str) -> DataFrame:
    """Current name, country, category code and pricing tier per merchant."""
    return Models(spark, root).stage_merchants


def stage_payment_events(spark: SparkSession, root: str) -> DataFrame:
    """Typed current state of each payment event, latest delivery per payment_event_id."""
    return Models(spark, root).stage_payment_events


def stage_chargebacks(spark: SparkSession, root: str) -> DataFrame:
    """Latest reason, status and amount per chargeback."""
    return Models(spark, root).stage_chargebacks


def stage_risk_events(spark: SparkSession, root: str) -> DataFrame:
    """Latest device, reason, score and decision per risk event."""
    return Models(spark, root).stage_risk_events


def stage_fx_rates(spark: SparkSession, root: str) -> DataFrame:
    """Latest currency pair, rate date and rate per FX quote."""
    return Models(spark, root).stage_fx_rates


# Payment rollups ------------------------------------------------------------------------
def daily_payment_totals(spark: SparkSession, root: str) -> DataFrame:
    """Daily event count, amount and fees per currency and status, after staging."""
    return payments.daily_payment_totals(Models(spark, root).stage_payment_events)


# Dimensions and histories ------------------------------------------------------------------
def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension with surrogate key and KYC-approved flag."""
    return Models(spark, root).dim_customers


def dim_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Account dimension with its own and its customer's surrogate keys."""
    return Models(spark, root).dim_accounts


def dim_cards(spark: SparkSession, root: str) -> DataFrame:
    """Card dimension with card, account and customer surrogate keys."""
    return Models(spark, root).dim_cards


def dim_merchants(spark: SparkSession, root: str) -> DataFrame:
    """Merchant dimension with surrogate key, name, country, category and tier."""
    return Models(spark, root).dim_merchants


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 history of customer segment, country, currency, KYC status and risk band."""
    return Models(spark, root).customer_history


def account_history(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 history of account owner, product, status, country and currency."""
    return Models(spark, root).account_history


def card_history(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 history of card account, brand, type and status."""
    return Models(spark, root).card_history


def merchant_history(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 history of merchant name, country, category code and pricing tier."""
    return Models(spark, root).merchant_history


# Facts -------------------------------------------------------------------------------------
def payment_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """One row per payment: first time per status, event count, latest values."""
    return Models(spark, root).payment_lifecycle


def payment_amounts_usd(spark: SparkSession, root: str) -> DataFrame:
    """Each staged event's amount and fee in USD minor units at the as-of FX rate."""
    return Models(spark, root).payment_amounts_usd


def enrich_payment_events(spark: SparkSession, root: str) -> DataFrame:
    """Staged events with current customer, account, card and merchant attributes."""
    return Models(spark, root).enriched_payment_events


def fct_payment_events(spark: SparkSession, root: str) -> DataFrame:
    """Payment event fact with dimension keys and local and USD amounts."""
    return Models(spark, root).fct_payment_events


def fct_settlements(spark: SparkSession, root: str) -> DataFrame:
    """Settled events with amounts and seconds since first authorisation."""
    return Models(spark, root).fct_settlements


def fct_chargebacks(spark: SparkSession, root: str) -> DataFrame:
    """Chargebacks with payment currency, USD amount, days to dispute and flags."""
    return Models(spark, root).fct_chargebacks


# Marts -------------------------------------------------------------------------------------
def mart_daily_portfolio(spark: SparkSession, root: str) -> DataFrame:
    """Daily portfolio per date and currency plus daily totals."""
    m = Models(spark, root)
    return marts.mart_daily_portfolio(m.fct_payment_events, m.fct_chargebacks)


def mart_fraud_features(spark: SparkSession, root: str) -> DataFrame:
    """Per event card velocity, recency, cross-border, risk band, risk signals and label."""
    return Models(spark, root).mart_fraud_features


def card_velocity_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Events whose card shows many events in an hour or a high USD spend in a day."""
    return marts.card_velocity_alerts(Models(spark, root).mart_fraud_features)


def merchant_monthly_statement(spark: SparkSession, root: str) -> DataFrame:
    """Monthly USD statement per merchant."""
    m = Models(spark, root)
    return marts.merchant_monthly_statement(m.measured_events, m.fct_chargebacks)


def merchant_chargeback_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant: settled events, chargebacks and their ratio."""
    m = Models(spark, root)
    return marts.merchant_chargeback_ratio(m.stage_payment_events, m.stage_chargebacks)


def top_merchants_by_volume(spark: SparkSession, root: str) -> DataFrame:
    """Each month's top ten merchants by settled USD volume."""
    return marts.top_merchants_by_volume(Models(spark, root).measured_events)


def fee_take_rate_by_tier(spark: SparkSession, root: str) -> DataFrame:
    """Fee take rate on settled USD volume by pricing tier and category code."""
    m = Models(spark, root)
    return marts.fee_take_rate_by_tier(m.measured_events, m.stage_merchants)


def merchant_volume_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Merchant days more than three standard deviations above the trailing 28-day mean."""
    return marts.merchant_volume_anomalies(Models(spark, root).measured_events)


def customer_360(spark: SparkSession, root: str) -> DataFrame:
    """One profile row per customer."""
    m = Models(spark, root)
    return marts.customer_360(m.stage_customers, m.stage_accounts, m.stage_cards, m.measured_events,
                              m.stage_chargebacks)


def account_product_mix(spark: SparkSession, root: str) -> DataFrame:
    """Accounts, customers, cards and settled volume by product and status."""
    m = Models(spark, root)
    return marts.account_product_mix(m.stage_accounts, m.stage_cards, m.measured_events)


def cross_border_volume(spark: SparkSession, root: str) -> DataFrame:
    """Settled cross-border volume per corridor."""
    m = Models(spark, root)
    return marts.cross_border_volume(m.measured_events, m.stage_customers)


def payment_status_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per authorisation day, payments reaching each later status."""
    return marts.payment_status_funnel(Models(spark, root).payment_lifecycle)


def risk_decision_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per risk decision, how many checked payments settled and were charged back."""
    m = Models(spark, root)
    return marts.risk_decision_outcomes(m.stage_risk_events, m.payment_lifecycle, m.stage_chargebacks)


# Investigations ----------------------------------------------------------------------------
def payments_on_inactive_cards(spark: SparkSession, root: str) -> DataFrame:
    """Events made while the card or account was not active at that moment."""
    m = Models(spark, root)
    return investigations.payments_on_inactive_cards(m.stage_payment_events, m.card_history, m.account_history)


def unapproved_kyc_activity(spark: SparkSession, root: str) -> DataFrame:
    """Events by customers whose KYC status at that time was not approved."""
    m = Models(spark, root)
    return investigations.unapproved_kyc_activity(m.usd_events, m.customer_history)


def possible_double_charges(spark: SparkSession, root: str) -> DataFrame:
    """Authorisation pairs that look like the same purchase charged twice."""
    return investigations.possible_double_charges(Models(spark, root).stage_payment_events)


def orphan_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Per foreign key, staged rows pointing at records that do not exist."""
    return investigations.orphan_event_report(Models(spark, root).staged_models)


def fx_rate_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per currency and day of activity, FX rate availability and age."""
    m = Models(spark, root)
    return investigations.fx_rate_coverage(m.usd_events, m.stage_fx_rates)


def risk_band_migration(spark: SparkSession, root: str) -> DataFrame:
    """Monthly customer moves between risk bands."""
    return investigations.risk_band_migration(Models(spark, root).customer_history)


def dormant_cards(spark: SparkSession, root: str) -> DataFrame:
    """Active cards idle for the 30 days before 2026-11-01."""
    m = Models(spark, root)
    return investigations.dormant_cards(m.stage_cards, m.stage_payment_events)


def payment_event_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Payment events delivered in several versions, with first and final amounts."""
    return investigations.payment_event_revisions(Models(spark, root).versions("payment_events"))


def approx_distinct_cards_per_merchant_day(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct cards per merchant and day."""
    return investigations.approx_distinct_cards_per_merchant_day(Models(spark, root).stage_payment_events)


def amount_quantiles_by_currency(spark: SparkSession, root: str) -> DataFrame:
    """Approximate amount percentiles per currency."""
    return investigations.amount_quantiles_by_currency(Models(spark, root).stage_payment_events)


def device_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Device activity sessions split by 30-minute gaps."""
    return investigations.device_sessions(Models(spark, root).stage_risk_events)


# Raw lake ----------------------------------------------------------------------------------
def scan_raw_lake(spark: SparkSession, root: str) -> DataFrame:
    """All stored batches of the eight feeds as the typed ten-column raw view."""
    lake = Lake(spark, root)
    views = [scan_raw(lake.spark, lake.path(feeds.feed(name).raw_table)) for name in feeds.FEED_NAMES]
    out = views[0]
    for view in views[1:]:
        out = out.unionByName(view)
    return out


def empty_feed_relation(spark: SparkSession, root: str) -> DataFrame:
    """The FX feed as the raw view, or a typed empty relation when it was never loaded."""
    lake = Lake(spark, root)
    return scan_raw(lake.spark, lake.path(feeds.FX_RATES.raw_table))


def dedup_payload_hash(spark: SparkSession, root: str) -> DataFrame:
    """First delivery of each well-formed payload of every feed; re-deliveries dropped."""
    lake = Lake(spark, root)
    parts = [observability.dedup_payload_hash(lake.envelope(name)) for name in feeds.FEED_NAMES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Quality -----------------------------------------------------------------------------------
def quality_violation_rows(spark: SparkSession, root: str) -> DataFrame:
    """Offending values behind each failing declared data test."""
    return quality.quality_violation_rows(Models(spark, root).staged_models)


def staging_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The 46 declared data tests with failure counts and verdicts."""
    m = Models(spark, root)
    return quality.staging_quality_report(m.spark, quality.quality_violation_rows(m.staged_models))


def business_rule_violations(spark: SparkSession, root: str) -> DataFrame:
    """Staged records that break money, score, rate and date rules."""
    return quality.business_rule_violations(Models(spark, root).staged_models)


# Observability -----------------------------------------------------------------------------
def _raw(lake: Lake) -> DataFrame:
    return observability.all_envelopes(lake.envelopes)


def lake_batch_counts(spark: SparkSession, root: str) -> DataFrame:
    """Delivered, duplicate, late and malformed rows per stored batch."""
    return observability.lake_batch_counts(_raw(Lake(spark, root)))


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries per feed and days of lag, marking those beyond the three-day grace."""
    return observability.late_arrival_profile(_raw(Lake(spark, root)))


def arrival_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate delivery lag percentiles per feed."""
    return observability.arrival_lag_quantiles(_raw(Lake(spark, root)))


def mart_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and load day: well-formed rows, exact duplicates and superseded versions."""
    m = Models(spark, root)
    return observability.mart_duplicates(m.lake.envelopes, m.staged_models)


def feed_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Freshness grade of each feed as of 2026-11-01."""
    lake = Lake(spark, root)
    return observability.feed_freshness(lake.spark, lake.envelopes)


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Fields and value types that each feed really delivers, missing expected fields included."""
    lake = Lake(spark, root)
    return drift.schema_drift_report(lake.spark, lake.envelopes)


def run_audit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Load attempts per batch: retries, failures, timing and final state."""
    return observability.run_audit_summary(Lake(spark, root).table("ingest_run_audit"))


def _ledger(lake: Lake) -> DataFrame:
    return observability.manifest_ledger_current(lake.table("ingest_run_audit"), _raw(lake))


def manifest_ledger_current(spark: SparkSession, root: str) -> DataFrame:
    """One current ledger row per batch: latest load attempt and the lake's counts."""
    return _ledger(Lake(spark, root))


def reconcile_manifest_expectations(spark: SparkSession, root: str) -> DataFrame:
    """Expected against observed duplicate, late and malformed counts per batch."""
    return observability.reconcile_manifest_expectations(_ledger(Lake(spark, root)))


def mart_ingest_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and day: load count, duration percentiles, throughput and late share."""
    return observability.mart_ingest_latency(_ledger(Lake(spark, root)))


def mart_replay_volume(spark: SparkSession, root: str) -> DataFrame:
    """Per feed, request day and status: replay requests, rows replayed, time to complete."""
    lake = Lake(spark, root)
    return observability.mart_replay_volume(lake.table("replay_queue"), observability.lake_batch_counts(_raw(lake)))


def _ledger_copy(lake: Lake, name: str) -> str:
    """A copy of a stored ledger that a job may append to."""
    path = f"{work_dir(lake.spark, 'ledgers')}/{name}"
    lake.table(name).write.parquet(path)
    return path


def replay_queue_update(spark: SparkSession, root: str) -> DataFrame:
    """Queue a replay for failed or stuck batches without an open one; returns the appended requests."""
    lake = Lake(spark, root)
    path = _ledger_copy(lake, "replay_queue")
    rows = observability.replay_queue_update(lake.table("ingest_run_audit"), lake.table("replay_queue"))
    return ledgers.append_new(lake.spark, path, rows, "replay_id").join(rows.select("replay_id"), "replay_id", "left_semi").select(rows.columns)


def quarantine_rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """Append every raw row that staging rejects to a quarantine ledger, and return the ledger."""
    lake = Lake(spark, root)
    rows = observability.quarantine_rejected_rows(_raw(lake))
    return ledgers.append_new(lake.spark, f"{work_dir(lake.spark, 'ledgers')}/quarantine", rows, "quarantine_id").select(rows.columns)


def ledger_schema_evolution(spark: SparkSession, root: str) -> DataFrame:
    """The run audit ledger after appending retry rows that carry a new retry_of column."""
    lake = Lake(spark, root)
    retries = ledgers.retry_rows(lake.table("ingest_run_audit"))
    stored = ledgers.append_evolving(lake.spark, _ledger_copy(lake, "ingest_run_audit"), retries, {"error_message": "n/a"})
    return stored


# Landing -----------------------------------------------------------------------------------
DEFAULT_LOADED_AT = "2026-11-01T06:00:00Z"


def land_feed_batch(spark: SparkSession, root: str) -> DataFrame:
    """Land every delivery file of the landing area into a fresh partitioned lake and
    return the stored envelope rows."""
    lake = Lake(spark, root)
    target = work_dir(lake.spark, "lake")
    landing.land(lake.spark, lake.table("incoming_lines"), target, DEFAULT_LOADED_AT)
    return landing.read_lake(lake.spark, target)


def batch_file_stats(spark: SparkSession, root: str) -> DataFrame:
    """Land the delivery files into a fresh lake and report each batch's files and paths."""
    lake = Lake(spark, root)
    target = work_dir(lake.spark, "lake")
    landing.land(lake.spark, lake.table("incoming_lines"), target, DEFAULT_LOADED_AT)
    return landing.batch_file_stats(lake.spark, target)


def ingest_and_transform(spark: SparkSession, root: str) -> DataFrame:
    """Land all waiting deliveries, keep the ledgers, test and publish the models; returns the daily portfolio mart."""
    home = work_dir(spark, "cycle")
    return cycle.run(spark, root, home, prefix="cycle_")


# Replay and incremental refresh ------------------------------------------------------------
def replay_queued_batches(spark: SparkSession, root: str) -> DataFrame:
    """Replace the batches of open replay requests with their redelivered files; returns the DONE rows."""
    lake = Lake(spark, root)
    checkpoint_root(lake.spark)
    home = work_dir(lake.spark, "replay")
    ledgers.append_new(lake.spark, f"{home}/quarantine", observability.quarantine_rejected_rows(_raw(lake)), "quarantine_id")
    return replay.replay_batches(lake.spark, f"{home}/raw", lake.table("incoming_lines"), _ledger_copy(lake, "replay_queue"),
                                 f"{home}/quarantine", "2026-11-02T00:00:00Z", DEFAULT_LOADED_AT)


def _refreshed_events(m: Models, table: str, grace_days: int = 3) -> DataFrame:
    """Store the staged events, merge the newest batch within its grace, and return the rows set aside."""
    lines = refresh.new_payment_lines(m.lake.table("incoming_lines"), m.lake.envelope("payment_events"))
    accepted, set_aside = refresh.split_by_grace(refresh.landed_versions(lines, DEFAULT_LOADED_AT), "2026-10-31T00:00:00Z", grace_days)
    refresh.refresh_stored(m.spark, table, m.stage_payment_events)
    refresh.refresh_stored(m.spark, table, accepted)
    return set_aside


def incremental_payment_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Staged payment events after merging the newest delivered batch within its grace."""
    m = Models(spark, root)
    table = f"{work_dir(m.spark, 'refresh')}/payment_events"
    _refreshed_events(m, table)
    return refresh.stored_events(m.spark, table).select(m.stage_payment_events.columns)


def late_payment_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Staged payment events that change once the rows older than the refresh's grace are replayed."""
    m = Models(spark, root)
    home = work_dir(m.spark, "backfill")
    set_aside = _refreshed_events(m, f"{home}/payment_events")
    lines = m.lake.table("incoming_lines")
    payments_only = lines.where(landing.delivery_feed(F.col("file_name")) == "payment_events")
    landing.land(m.spark, payments_only, f"{home}/raw", DEFAULT_LOADED_AT)
    rebuilt = Models(m.spark, root, GrowingLake(m.spark, root, f"{home}/raw")).stage_payment_events.checkpoint(eager=True)
    return backfill.backfill(m.spark, f"{home}/payment_events", f"{home}/replay_queue", set_aside, rebuilt, "2026-11-02T00:00:00Z")


def shared_device_rings(spark: SparkSession, root: str) -> DataFrame:
    """Rings of cards connected through shared devices."""
    m = Models(spark, root)
    return investigations.shared_device_rings(m.stage_risk_events, m.stage_payment_events)


def chargeback_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Chargeback probability for held-out payment events, from a model trained on the rest."""
    m = Models(spark, root)
    features = marts.mart_fraud_features(m.measured_events, m.stage_customers, m.stage_risk_events, m.stage_chargebacks, with_payment=True)
    return risk_model.chargeback_risk_scores(features, f"{work_dir(m.spark, 'models')}/chargeback_risk")


# Streaming ---------------------------------------------------------------------------------
def _stream_dirs(spark: SparkSession, purpose: str) -> tuple[str, str]:
    base = work_dir(spark, purpose)
    return f"{base}/out", f"{base}/checkpoint"


def stream_dedup_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Each feed read as its own stream with repeated deliveries dropped; one watermark per feed."""
    lake = Lake(spark, root)
    running = []
    for name in feeds.FEED_NAMES:
        path = lake.path(feeds.feed(name).raw_table)
        if path_exists(lake.spark, path):
            sink, checkpoint = _stream_dirs(lake.spark, f"stream-dedup-{name}")
            running.append((sink, stream_dedup.start_dedup(lake.spark, path, sink, checkpoint)))
    for _, query in running:
        run_until_done(query)
    return reduce(DataFrame.unionByName, [stream_dedup.read_kept(lake.spark, sink) for sink, _ in running])


def stream_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Daily payment totals maintained from the payment event stream."""
    lake = Lake(spark, root)
    sink, checkpoint = _stream_dirs(lake.spark, "stream-totals")
    return stream_totals.totals_stream(lake.spark, lake.path("payment_events_raw"), sink, checkpoint)


def stream_entity_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The current merchant table maintained from the streamed merchant deliveries."""
    lake = Lake(spark, root)
    table, checkpoint = _stream_dirs(lake.spark, "stream-upsert")
    return stream_upsert.upsert_stream(lake.spark, lake.path("merchants_raw"), table, checkpoint, "merchants")


def stream_card_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Card velocity features maintained from the payment event stream."""
    lake = Lake(spark, root)
    base = work_dir(lake.spark, "stream-velocity")
    return stream_velocity.velocity_stream(lake.spark, lake.path("payment_events_raw"), f"{base}/log",
                                           f"{base}/features", f"{base}/checkpoint")


def stream_declined_authorizations(spark: SparkSession, root: str) -> DataFrame:
    """Payments authorised although a risk check had declined them, kept up to date while both feeds stream in."""
    lake = Lake(spark, root)
    checkpoint_root(lake.spark)
    return stream_declines.decline_stream(lake.spark, lake.path("payment_events_raw"), lake.path("risk_events_raw"),
                                          work_dir(lake.spark, "stream-declines"))


# Publishing --------------------------------------------------------------------------------
def publish_models(spark: SparkSession, root: str) -> DataFrame:
    """Create the namespaces, publish staging models and a documented mart; list them."""
    return rebuild.run_publish(spark, root)


def full_refresh_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild and publish every model in dependency order, also if data tests fail; one row per model."""
    return rebuild.run_full_refresh(spark, root)


def chargeback_outcomes_by_reason(spark: SparkSession, root: str) -> DataFrame:
    """Disputes opened, won, lost and still open per reason and month, with USD lost."""
    return marts.chargeback_outcomes_by_reason(Models(spark, root).fct_chargebacks)


def settlement_latency_by_merchant(spark: SparkSession, root: str) -> DataFrame:
    """Median and 95th percentile seconds from authorisation to settlement per merchant and week."""
    m = Models(spark, root)
    return marts.settlement_latency_by_merchant(m.fct_settlements, m.measured_events)


def settled_volume_restatements(spark: SparkSession, root: str) -> DataFrame:
    """How each day's settled volume changed after it was first reported."""
    return restatements.settled_volume_restatements(Models(spark, root).versions("payment_events"))


def settlement_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Payments whose authorised, captured, settled and refunded amounts do not agree."""
    return reconciliation.settlement_reconciliation(Models(spark, root).stage_payment_events)


def merchant_dispute_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Open disputes of each merchant against its settled volume of the last 90 days."""
    m = Models(spark, root)
    return reconciliation.merchant_dispute_exposure(m.fct_chargebacks, m.usd_events)


def fx_quote_outliers(spark: SparkSession, root: str) -> DataFrame:
    """FX quotes of all providers that are off their day's median; stored, so that conversions can leave them out."""
    lake = Lake(spark, root)
    envelopes = lake.envelope("fx_rates")
    if lake.exists("fx_backup_raw"):
        envelopes = envelopes.unionByName(read_envelope(lake.spark, lake.path("fx_backup_raw")))
    path = f"{work_dir(lake.spark, 'fx')}/quote_outliers"
    reconciliation.fx_quote_outliers(stage(envelopes, feeds.FX_RATES)).write.parquet(path)
    return lake.spark.read.parquet(path)
