"""Staged models against their reference SQL, on regular and dirty tables."""

from __future__ import annotations

import pytest

from paylake import feeds, queries
from paylake.operators.staging import STAGED_SQL
from tests.helpers import assert_matches_sql

STAGED_SCHEMAS = {
    "customers": "customer_id string, customer_segment string, country_code string, preferred_currency string, "
    "kyc_status string, risk_band string, updated_at timestamp, ingestion_batch_id string, source_endpoint string, "
    "event_ts timestamp, arrived_at timestamp, payload_hash string, file_name string, loaded_at timestamp",
    "payment_events": "payment_event_id string, payment_id string, customer_id string, account_id string, "
    "card_id string, merchant_id string, payment_status string, country_code string, currency_code string, "
    "amount_minor bigint, fee_minor bigint, event_ts timestamp, ingested_at timestamp, ingestion_batch_id string, "
    "source_endpoint string, arrived_at timestamp, payload_hash string, file_name string, loaded_at timestamp",
    "risk_events": "risk_event_id string, payment_id string, device_id string, risk_reason string, "
    "risk_score decimal(10,4), decision string, event_ts timestamp, ingestion_batch_id string, "
    "source_endpoint string, arrived_at timestamp, payload_hash string, file_name string, loaded_at timestamp",
    "fx_rates": "fx_rate_id string, base_currency string, quote_currency string, rate_date date, "
    "conversion_rate decimal(18,6), event_ts timestamp, ingestion_batch_id string, source_endpoint string, "
    "arrived_at timestamp, payload_hash string, file_name string, loaded_at timestamp",
}


@pytest.mark.parametrize("feed_name", feeds.FEED_NAMES)
def test_staged_matches_reference(spark, odd_dir, feed_name):
    df = getattr(queries, f"stage_{feed_name}")(spark, odd_dir)
    assert_matches_sql(df, odd_dir, STAGED_SQL[feed_name], drop=("file_name",))


@pytest.mark.parametrize("feed_name", sorted(STAGED_SCHEMAS))
def test_staged_schema(spark, small_dir, feed_name):
    df = getattr(queries, f"stage_{feed_name}")(spark, small_dir)
    assert df.schema.simpleString() == f"struct<{STAGED_SCHEMAS[feed_name].replace(' ', ':').replace(',:', ',')}>"


def test_one_row_per_key(spark, odd_dir):
    df = queries.stage_payment_events(spark, odd_dir)
    assert df.count() == df.select("payment_event_id").distinct().count()
    assert df.where("file_name IS NULL").count() == 0
