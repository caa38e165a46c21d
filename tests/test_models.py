"""Dimensions, histories and facts against their reference SQL on the dirty tables."""

from __future__ import annotations

import pytest

from paylake import queries
from paylake.plans import dimensions, facts
from tests.helpers import assert_matches_sql

CASES = {
    "dim_customers": dimensions.DIM_CUSTOMERS_SQL,
    "dim_accounts": dimensions.DIM_ACCOUNTS_SQL,
    "dim_cards": dimensions.DIM_CARDS_SQL,
    "dim_merchants": dimensions.DIM_MERCHANTS_SQL,
    "customer_history": dimensions.CUSTOMER_HISTORY_SQL,
    "account_history": dimensions.ACCOUNT_HISTORY_SQL,
    "card_history": dimensions.CARD_HISTORY_SQL,
    "merchant_history": dimensions.MERCHANT_HISTORY_SQL,
    "payment_lifecycle": facts.PAYMENT_LIFECYCLE_SQL,
    "payment_amounts_usd": facts.PAYMENT_AMOUNTS_USD_SQL,
    "enrich_payment_events": facts.ENRICH_PAYMENT_EVENTS_SQL,
    "fct_payment_events": facts.FCT_PAYMENT_EVENTS_SQL,
    "fct_settlements": facts.FCT_SETTLEMENTS_SQL,
    "fct_chargebacks": facts.FCT_CHARGEBACKS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_model_matches_reference(spark, odd_dir, name):
    assert_matches_sql(getattr(queries, name)(spark, odd_dir), odd_dir, CASES[name])


def test_history_intervals_do_not_overlap(spark, odd_dir):
    h = queries.card_history(spark, odd_dir)
    bad = h.where("valid_to IS NOT NULL AND valid_to <= valid_from")
    assert bad.count() == 0
    assert h.where("is_current").count() == h.select("card_id").distinct().count()
