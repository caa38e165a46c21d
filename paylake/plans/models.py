"""All models of one lake, built lazily and shared within a job.

Each property is a DataFrame plan, not a materialised result: a query that uses a
model twice hands Catalyst the same subtree, and identical exchanges are reused.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from paylake import feeds
from paylake.plans import dimensions, facts, marts
from paylake.operators.staging import parse_versions, stage
from paylake.sources.lake import Lake


class _LazyStaged(dict):
    """Staged models by feed name, each built on first use and then shared."""

    def __init__(self, models: "Models"):
        super().__init__()
        self._models = models

    def __missing__(self, feed_name: str) -> DataFrame:
        staged = stage(self._models.lake.envelope(feed_name), feeds.feed(feed_name))
        self[feed_name] = staged
        return staged

    def __contains__(self, feed_name: object) -> bool:
        return feed_name in feeds.FEEDS


class Models:
    def __init__(self, spark: SparkSession, root: str, lake: Lake | None = None):
        self.lake = lake or Lake(spark, root)
        self.spark = self.lake.spark

    # Staging -------------------------------------------------------------------------
    def staged(self, feed_name: str) -> DataFrame:
        return self.staged_models[feed_name]

    def versions(self, feed_name: str) -> DataFrame:
        return parse_versions(self.lake.envelope(feed_name), feeds.feed(feed_name))

    @cached_property
    def staged_models(self) -> "_LazyStaged":
        """Staged models by feed name; a job may replace one with its published table."""
        return _LazyStaged(self)

    @property
    def stage_customers(self) -> DataFrame:
        return self.staged("customers")

    @property
    def stage_accounts(self) -> DataFrame:
        return self.staged("accounts")

    @property
    def stage_cards(self) -> DataFrame:
        return self.staged("cards")

    @property
    def stage_merchants(self) -> DataFrame:
        return self.staged("merchants")

    @property
    def stage_payment_events(self) -> DataFrame:
        return self.staged("payment_events")

    @property
    def stage_chargebacks(self) -> DataFrame:
        return self.staged("chargebacks")

    @property
    def stage_risk_events(self) -> DataFrame:
        return self.staged("risk_events")

    @property
    def stage_fx_rates(self) -> DataFrame:
        return self.staged("fx_rates")

    # Dimensions and histories --------------------------------------------------------
    @cached_property
    def dim_customers(self) -> DataFrame:
        return dimensions.dim_customers(self.stage_customers)

    @cached_property
    def dim_accounts(self) -> DataFrame:
        return dimensions.dim_accounts(self.stage_accounts, self.stage_customers)

    @cached_property
    def dim_cards(self) -> DataFrame:
        return dimensions.dim_cards(self.stage_cards, self.dim_accounts)

    @cached_property
    def dim_merchants(self) -> DataFrame:
        return dimensions.dim_merchants(self.stage_merchants)

    def history(self, feed_name: str) -> DataFrame:
        return dimensions.entity_history(self.versions(feed_name), feeds.feed(feed_name))

    @cached_property
    def customer_history(self) -> DataFrame:
        return self.history("customers")

    @cached_property
    def account_history(self) -> DataFrame:
        return self.history("accounts")

    @cached_property
    def card_history(self) -> DataFrame:
        return self.history("cards")

    @cached_property
    def merchant_history(self) -> DataFrame:
        return self.history("merchants")

    # Facts ---------------------------------------------------------------------------
    @cached_property
    def payment_lifecycle(self) -> DataFrame:
        return facts.payment_lifecycle(self.stage_payment_events)

    @cached_property
    def usd_events(self) -> DataFrame:
        return facts.events_in_usd(self.stage_payment_events, self.stage_fx_rates)

    @cached_property
    def payment_amounts_usd(self) -> DataFrame:
        return facts.payment_amounts_usd(self.usd_events)

    @cached_property
    def enriched_payment_events(self) -> DataFrame:
        return facts.enrich_payment_events(self.stage_payment_events, self.stage_customers, self.stage_accounts,
                                           self.stage_cards, self.stage_merchants)

    @cached_property
    def measured_events(self) -> DataFrame:
        return facts.measured_events(self.usd_events)

    @cached_property
    def facts_with_ids(self) -> DataFrame:
        """The payment event fact plus the event's natural ids, country and time."""
        return facts.fct_payment_events(self.usd_events, self.stage_customers, self.stage_accounts,
                                        self.stage_cards, self.stage_merchants, keep_ids=True)

    @cached_property
    def fct_payment_events(self) -> DataFrame:
        return facts.fct_payment_events(self.usd_events, self.stage_customers, self.stage_accounts,
                                        self.stage_cards, self.stage_merchants)

    @cached_property
    def fct_settlements(self) -> DataFrame:
        return facts.fct_settlements(facts.with_merchant_key(self.measured_events, self.stage_merchants),
                                     self.payment_lifecycle)

    @cached_property
    def fct_chargebacks(self) -> DataFrame:
        return facts.fct_chargebacks(self.stage_chargebacks, self.payment_lifecycle, self.stage_fx_rates)

    # Marts ---------------------------------------------------------------------------
    @cached_property
    def mart_fraud_features(self) -> DataFrame:
        return marts.mart_fraud_features(self.measured_events, self.stage_customers, self.stage_risk_events,
                                         self.stage_chargebacks)
