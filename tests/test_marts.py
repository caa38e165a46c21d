"""Marts against their reference SQL on the dirty tables."""

from __future__ import annotations

import datetime as dt

import pytest

from paylake import queries
from paylake.plans import marts
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize("name", sorted(marts.MARTS_SQL))
def test_mart_matches_reference(spark, odd_dir, name):
    assert_matches_sql(getattr(queries, name)(spark, odd_dir), odd_dir, marts.MARTS_SQL[name])


def test_daily_portfolio_totals_reconcile(spark, odd_dir):
    portfolio = queries.mart_daily_portfolio(spark, odd_dir)
    by_currency = portfolio.where("NOT is_total").groupBy("event_date").sum("events", "settled_usd")
    totals = portfolio.where("is_total").select("event_date", "events", "settled_usd")
    joined = by_currency.join(totals, "event_date", "full")
    assert joined.where("`sum(events)` <> events OR `sum(settled_usd)` <> settled_usd").count() == 0


def test_daily_portfolio_counts_an_id_once_per_currency_and_once_per_day(spark):
    day = dt.date(2026, 10, 1)
    event = "payment_id string, customer_key string, merchant_key string, payment_status string, currency_code string, event_date date, gross_usd_minor bigint, fee_usd_minor bigint"
    # Made-up events: ids that change their currency, a repeated row, and rows without ids, status, currency, amount or date.
    facts = spark.createDataFrame([
        ("p1", "c1", "m1", "authorized", "EUR", day, 100, 1), ("p1", "c1", "m1", "settled", "EUR", day, 100, 2),
        ("p1", "c1", "m1", "settled", "EUR", day, 100, 2), ("p1", "c2", "m1", "refunded", "GBP", day, 50, None),
        ("p2", "c2", "m1", "odd", None, day, 7, 1), (None, None, None, None, None, day, 9, 1),
        (None, "c1", "", "captured", "GBP", day, None, 1), ("p1", "c1", "m2", "settled", "EUR", None, 30, 3),
    ], event)
    disputes = spark.createDataFrame([(day, "EUR"), (day, None), (dt.date(2026, 10, 2), "EUR")], "event_date date, currency_code string")
    got = {(r.event_date and r.event_date.day, r.currency_code, r.is_total): r[3:13] for r in marts.mart_daily_portfolio(facts, disputes).collect()}
    # events, payments, customers, merchants, authorized, captured, settled, refunded, fees, chargebacks
    assert got == {
        (1, "EUR", False): (3, 1, 1, 1, 100, 0, 200, 0, 5, 1), (1, "GBP", False): (2, 1, 2, 2, 0, 0, 0, 50, 1, 0),
        (1, None, False): (2, 1, 1, 1, 0, 0, 0, 0, 2, 1), (1, None, True): (7, 2, 2, 2, 100, 0, 200, 50, 8, 2),
        (None, "EUR", False): (1, 1, 1, 1, 0, 0, 30, 0, 3, 0), (None, None, True): (1, 1, 1, 1, 0, 0, 30, 0, 3, 0),
        (2, "EUR", False): (0, 0, 0, 0, 0, 0, 0, 0, 0, 1), (2, None, True): (0, 0, 0, 0, 0, 0, 0, 0, 0, 1),
    }


def test_settlement_latency_percentiles_are_present_values(spark, odd_dir):
    from paylake.plans.facts import FACTS_SQL
    from tests.helpers import duck

    rows = queries.settlement_latency_by_merchant(spark, odd_dir).collect()
    exact = duck(odd_dir).execute(
        f"SELECT f.merchant_id, CAST(date_trunc('week', s.settled_at) AS DATE) AS week, list(s.seconds_to_settle) "
        f"FROM ({FACTS_SQL['fct_settlements']}) s JOIN ({FACTS_SQL['facts_with_ids']}) f USING (payment_event_id) "
        f"WHERE s.seconds_to_settle IS NOT NULL GROUP BY ALL").fetchall()
    want = {(m, w): sorted(v) for m, w, v in exact}
    assert len(rows) == len(want)
    for r in rows:
        values = want[(r.merchant_id, r.week)]
        assert r.settled_events == len(values)
        assert r.median_seconds in values and r.p95_seconds in values and r.median_seconds <= r.p95_seconds
