"""Full rebuild of every model from the raw lake, in dependency order.

Each model is published as a table and downstream models read the published table,
which cuts lineage at every layer: a lost executor recomputes at most one layer, and
no plan grows with the depth of the model graph.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from paylake import feeds
from paylake.plans import facts, investigations, marts, observability, payments, publish, quality
from paylake.plans.models import Models
from paylake.session import checkpoint_root, work_dir

STAGE_DOCS = {
    "customers": "Current customer attributes, latest valid delivery per customer_id.",
    "accounts": "Current account attributes and opening time, latest valid delivery per account_id.",
    "cards": "Current card attributes and issue time, latest valid delivery per card_id.",
    "merchants": "Current merchant name, country, category and tier, latest valid delivery per merchant_id.",
    "payment_events": "Typed payment events, latest valid delivery per payment_event_id.",
    "chargebacks": "Chargebacks, latest valid delivery per chargeback_id.",
    "risk_events": "Risk checks, latest valid delivery per risk_event_id.",
    "fx_rates": "FX quotes (quote units per USD), latest valid delivery per fx_rate_id.",
}

# Reports that no other model reads: name, description, and how they follow from the models published before.
CURATED_REPORTS = (
    ("daily_payment_totals", "Daily event count, amount and fees per currency and status.",
     lambda m: payments.daily_payment_totals(m.stage_payment_events)),
    ("payment_amounts_usd", "Event amounts and fees in USD.", lambda m: m.payment_amounts_usd),
    ("enriched_payment_events", "Events with current customer, account, card and merchant attributes.",
     lambda m: m.enriched_payment_events),
    ("card_velocity_alerts", "Events of unusually busy cards.", lambda m: marts.card_velocity_alerts(m.mart_fraud_features)),
    ("merchant_chargeback_ratio", "Settled events, chargebacks and their ratio per merchant.",
     lambda m: marts.merchant_chargeback_ratio(m.stage_payment_events, m.stage_chargebacks)),
    ("top_merchants_by_volume", "Each month's top merchants.", lambda m: marts.top_merchants_by_volume(m.measured_events)),
    ("fee_take_rate_by_tier", "Fee take rate by pricing tier and category.",
     lambda m: marts.fee_take_rate_by_tier(m.measured_events, m.stage_merchants)),
    ("merchant_volume_anomalies", "Merchant days far above their trailing mean.",
     lambda m: marts.merchant_volume_anomalies(m.measured_events)),
    ("customer_360", "One profile row per customer.",
     lambda m: marts.customer_360(m.stage_customers, m.stage_accounts, m.stage_cards, m.measured_events, m.stage_chargebacks)),
    ("account_product_mix", "Accounts, cards and volume by product and status.",
     lambda m: marts.account_product_mix(m.stage_accounts, m.stage_cards, m.measured_events)),
    ("cross_border_volume", "Settled cross-border volume per corridor.",
     lambda m: marts.cross_border_volume(m.measured_events, m.stage_customers)),
    ("payment_status_funnel", "Payments reaching each later status.", lambda m: marts.payment_status_funnel(m.payment_lifecycle)),
    ("risk_decision_outcomes", "Settled and disputed payments per risk decision.",
     lambda m: marts.risk_decision_outcomes(m.stage_risk_events, m.payment_lifecycle, m.stage_chargebacks)),
    ("chargeback_outcomes_by_reason", "Disputes and their outcome per reason and month.",
     lambda m: marts.chargeback_outcomes_by_reason(m.fct_chargebacks)),
    ("settlement_latency_by_merchant", "Time to settlement per merchant and week.",
     lambda m: marts.settlement_latency_by_merchant(m.fct_settlements, m.measured_events)),
    ("payments_on_inactive_cards", "Events while the card or account was not active.",
     lambda m: investigations.payments_on_inactive_cards(m.stage_payment_events, m.card_history, m.account_history)),
    ("unapproved_kyc_activity", "Events of customers without KYC approval at that time.",
     lambda m: investigations.unapproved_kyc_activity(m.usd_events, m.customer_history)),
    ("possible_double_charges", "Authorisation pairs that look like one purchase.",
     lambda m: investigations.possible_double_charges(m.stage_payment_events)),
    ("fx_rate_coverage", "FX rate availability and age per currency and day.",
     lambda m: investigations.fx_rate_coverage(m.usd_events, m.stage_fx_rates)),
    ("risk_band_migration", "Monthly moves between risk bands.", lambda m: investigations.risk_band_migration(m.customer_history)),
    ("dormant_cards", "Active cards without recent events.",
     lambda m: investigations.dormant_cards(m.stage_cards, m.stage_payment_events)),
    ("payment_event_revisions", "Events delivered in several versions.",
     lambda m: investigations.payment_event_revisions(m.versions("payment_events"))),
    ("approx_distinct_cards_per_merchant_day", "Approximate distinct cards per merchant and day.",
     lambda m: investigations.approx_distinct_cards_per_merchant_day(m.stage_payment_events)),
    ("amount_quantiles_by_currency", "Approximate amount percentiles per currency.",
     lambda m: investigations.amount_quantiles_by_currency(m.stage_payment_events)),
    ("device_sessions", "Device activity split by 30-minute gaps.", lambda m: investigations.device_sessions(m.stage_risk_events)),
    ("shared_device_rings", "Cards connected through shared devices.",
     lambda m: investigations.shared_device_rings(m.stage_risk_events, m.stage_payment_events)),
)
HEALTH_REPORTS = (
    ("orphan_event_report", "Staged rows that point at missing records.", lambda m, raw, delivered: investigations.orphan_event_report(m.staged_models)),
    ("business_rule_violations", "Staged records that break business rules.",
     lambda m, raw, delivered: quality.business_rule_violations(m.staged_models)),
    ("late_arrival_profile", "Deliveries per feed and days of lag.", lambda m, raw, delivered: observability.lag_profile(delivered)),
    ("arrival_lag_quantiles", "Delivery lag percentiles per feed.", lambda m, raw, delivered: observability.lag_quantiles(delivered)),
    ("feed_freshness", "Freshness grade of each feed.", lambda m, raw, delivered: observability.feed_freshness(m.spark, m.lake.envelopes)),
    ("quarantined_rows", "Raw rows that staging rejects.", lambda m, raw, delivered: observability.quarantine_rejected_rows(raw)),
)


def _inject(models: Models, name: str, table: DataFrame) -> DataFrame:
    """Make later models read the published table instead of recomputing it."""
    models.__dict__[name] = table
    return table


def publish_curated(models: Models, step: Callable[..., DataFrame]) -> None:
    """Publish dimensions, histories, facts and marts through ``step(layer, name, description, df, partitions)``.

    Each model reads the published tables of those before it.
    """
    for name, description in (("dim_customers", "Customer dimension with surrogate key and KYC flag."), ("dim_accounts", "Account dimension."),
                              ("dim_cards", "Card dimension."), ("dim_merchants", "Merchant dimension with surrogate key.")):
        _inject(models, name, step("curated", name, description, getattr(models, name)))
    for entity in ("customer", "account", "card", "merchant"):
        name = f"{entity}_history"
        _inject(models, name, step("curated", name, f"Type 2 history of {entity} attributes.", getattr(models, name)))
    _inject(models, "payment_lifecycle", step("curated", "payment_lifecycle", "One row per payment.", models.payment_lifecycle))
    _inject(models, "usd_events", step("curated", "int_payment_events_usd", "Staged events with USD amounts.", models.usd_events))
    _inject(models, "facts_with_ids", step("curated", "int_payment_events", "Payment event fact with natural ids.", models.facts_with_ids))
    fact_columns = facts.fct_payment_events(models.usd_events, models.dim_customers, models.dim_accounts, models.dim_cards, models.dim_merchants).columns
    _inject(models, "fct_payment_events", step("curated", "fct_payment_events", "Payment event fact.",
                                               models.facts_with_ids.select(*fact_columns), ["event_date"]))
    _inject(models, "fct_settlements", step("curated", "fct_settlements", "Settlement fact.", models.fct_settlements))
    _inject(models, "fct_chargebacks", step("curated", "fct_chargebacks", "Chargeback fact.", models.fct_chargebacks))
    step("curated", "mart_daily_portfolio", "Daily activity, USD volume by status, refund and chargeback ratios.",
         marts.mart_daily_portfolio(models.fct_payment_events, models.fct_chargebacks))
    _inject(models, "mart_fraud_features", step("curated", "mart_fraud_features", "Per-event fraud features and label.",
                                                models.mart_fraud_features))
    step("curated", "merchant_monthly_statement", "Monthly merchant statement.",
         marts.merchant_monthly_statement(models.facts_with_ids, models.fct_chargebacks))


def publish_staged(models: Models, ns: dict[str, str]) -> None:
    """Publish staging as views. The models of this run read a checkpoint, so that each feed is staged once."""
    publish.publish_staging(models.spark, ns, models.lake, STAGE_DOCS)
    checkpoint_root(models.spark)
    for name in feeds.FEED_NAMES:
        models.staged_models[name] = models.staged(name).checkpoint(eager=True)


def publish_models(spark: SparkSession, models: Models, warehouse: str) -> DataFrame:
    """Create the namespaces, expose raw feeds, and publish staging as views and every mart as a documented table."""
    ns = publish.create_namespaces(spark, warehouse)
    publish_staged(models, ns)
    publish_curated(models, lambda layer, *model: publish.publish(model[2], ns[layer], model[0], model[1], *model[3:]))
    return publish.catalog_listing(spark, ns)


def full_refresh(spark: SparkSession, models: Models, warehouse: str, allow_failed_tests: bool = False) -> DataFrame:
    """Rebuild staging, tests, dimensions, histories, facts, marts and ingestion reports.

    When a declared data test fails, the run stops after the report is published. With
    ``allow_failed_tests`` it goes on, and the report tells what to look into.
    """
    ns = publish.create_namespaces(spark, warehouse)
    results = []

    def step(layer: str, name: str, description: str, df: DataFrame, partitions=None) -> DataFrame:
        table = publish.publish(df, ns[layer], name, description, partitions)
        results.append((layer, name, table.count()))
        return table

    publish_staged(models, ns)
    results += [("stage", f"stg_{name}", models.staged(name).count()) for name in feeds.FEED_NAMES]
    violations = step("observability", "quality_violation_rows", "Offending values of failing data tests.",
                      quality.quality_violation_rows(models.staged_models))
    report = step("observability", "staging_quality_report", "The declared data tests and their verdicts.",
                  quality.staging_quality_report(spark, violations))
    if not allow_failed_tests:
        quality.require_passed(report)
    publish_curated(models, step)
    for name, description, build in CURATED_REPORTS:
        step("curated", name, description, build(models))
    raw = observability.all_envelopes(models.lake.envelopes)
    # Several reports start from these two, and each reads every stored payload.
    delivered = observability.deliveries(raw).select("source_endpoint", "lag_micros").checkpoint(eager=True)
    hashed_counts = observability.batch_counts_with_hash(raw).checkpoint(eager=True)
    for name, description, build in HEALTH_REPORTS:
        step("observability", name, description, build(models, raw, delivered))
    counts = step("observability", "lake_batch_counts", "Row counts per stored batch.", hashed_counts.drop("batch_hash"))
    if models.lake.exists("ingest_run_audit"):
        ledger = step("observability", "manifest_ledger_current", "Current ledger row per batch.",
                      observability.ledger_of_counts(models.lake.table("ingest_run_audit"), hashed_counts))
        step("observability", "reconcile_manifest_expectations", "Expected against observed counts per batch.",
             observability.reconcile_manifest_expectations(ledger))
        step("observability", "mart_ingest_latency", "Load durations and throughput per feed and day.",
             observability.mart_ingest_latency(ledger))
        step("observability", "run_audit_summary", "Load attempts per batch.",
             observability.run_audit_summary(models.lake.table("ingest_run_audit")))
    if models.lake.exists("replay_queue"):
        step("observability", "mart_replay_volume", "Replay requests and rows replayed.",
             observability.mart_replay_volume(models.lake.table("replay_queue"), counts))
    step("observability", "mart_duplicates", "Duplicate and superseded deliveries per feed and day.",
         observability.mart_duplicates(models.lake.envelopes, models.staged_models))
    return spark.createDataFrame(results, "layer string, model string, rows bigint")


def run_full_refresh(spark: SparkSession, root: str) -> DataFrame:
    models = Models(spark, root)
    return full_refresh(models.spark, models, work_dir(models.spark, "warehouse"), allow_failed_tests=True)


def run_publish(spark: SparkSession, root: str) -> DataFrame:
    models = Models(spark, root)
    return publish_models(models.spark, models, work_dir(models.spark, "warehouse"))

