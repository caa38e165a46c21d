"""Hand-built edge cases for the FX rule, type 2 history and quarantine numbering."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from paylake import feeds
from paylake.operators.staging import parse_versions, stage
from paylake.plans import facts
from paylake.plans.dimensions import entity_history
from paylake.plans.observability import quarantine_rejected_rows
from paylake.sources.raw import empty_envelope


def _envelope(spark, feed, payloads, status="LOADED", malformed=False, hashes=None):
    """Envelope rows around made-up payloads for the test."""
    t = "2026-10-01T00:00:00Z"
    rows = [(f"{feed}_b1", feed, t, t, (hashes or {}).get(i, f"h{i}"), status, malformed, json.dumps(p), t,
             "2026-10-01", "00", "f") for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, empty_envelope(spark).schema)


def test_fx_as_of_rule(spark):
    fx = stage(_envelope(spark, "fx_rates", [
        {"fx_rate_id": "F1", "base_currency": "USD", "quote_currency": "EUR", "rate_date": "2026-10-01",
         "conversion_rate": 0.5, "event_ts": "2026-10-01T08:00:00Z"},
        {"fx_rate_id": "F2", "base_currency": "USD", "quote_currency": "EUR", "rate_date": "2026-10-01",
         "conversion_rate": 0.8, "event_ts": "2026-10-01T20:00:00Z"},
        {"fx_rate_id": "F3", "base_currency": "USD", "quote_currency": "GBP", "rate_date": "2026-10-03",
         "conversion_rate": 0, "event_ts": "2026-10-03T08:00:00Z"},
        {"fx_rate_id": "F4", "base_currency": "usd", "quote_currency": "CAD", "rate_date": "2026-10-01",
         "conversion_rate": 1.25, "event_ts": "2026-10-01T08:00:00Z"},
    ]), feeds.FX_RATES)

    def event(i, currency, day, amount):
        return {"payment_event_id": f"E{i}", "currency_code": currency, "amount_minor": amount, "fee_minor": 1,
                "event_ts": f"2026-10-{day:02d}T12:00:00Z"}

    events = stage(_envelope(spark, "payment_events", [
        event(1, "USD", 1, 1000),   # USD uses rate 1
        event(2, "EUR", 1, 1001),   # two rates in a day: the later quote wins
        event(3, "EUR", 5, -1001),  # gap days: the prior rate; sign kept
        event(4, "EUR", 1, None),   # NULL amount: NULL USD amount, rate still known
        event(5, "GBP", 2, 100),    # no earlier rate: missing
        event(6, "GBP", 4, 100),    # chosen rate is zero: missing, no fallback
        event(7, "CAD", 2, 100),    # base in other case does not count
        event(8, None, 2, 100),     # NULL currency: missing
    ]), feeds.PAYMENT_EVENTS)
    got = {r.payment_event_id: r for r in facts.payment_amounts_usd(facts.events_in_usd(events, fx)).collect()}
    assert (got["E1"].fx_rate, got["E1"].amount_usd_minor, got["E1"].fx_missing) == (Decimal("1.000000"), 1000, False)
    assert (got["E2"].fx_rate, got["E2"].amount_usd_minor) == (Decimal("0.800000"), 1251)
    assert (got["E3"].fx_rate, got["E3"].amount_usd_minor) == (Decimal("0.800000"), -1251)
    assert (got["E4"].amount_usd_minor, got["E4"].fee_usd_minor, got["E4"].fx_missing) == (None, 1, False)
    for missing in ("E5", "E6", "E7", "E8"):
        assert got[missing].fx_missing and got[missing].fx_rate is None and got[missing].amount_usd_minor is None


def test_history_collapses_repeats_and_orders_late_versions(spark):
    def version(day, band, arrived_day):
        return {"customer_id": "C1", "risk_band": band, "updated_at": f"2026-10-{day:02d}T00:00:00Z",
                "arrived": arrived_day}

    # A, A, B, A by business time, delivered out of order.
    payloads = [version(4, "A", 4), version(1, "A", 9), version(3, "B", 3), version(2, "A", 8)]
    env = _envelope(spark, "customers", payloads)
    history = entity_history(parse_versions(env, feeds.CUSTOMERS), feeds.CUSTOMERS).orderBy("valid_from").collect()
    assert [(h.valid_from.day, h.valid_to.day if h.valid_to else None, h.is_current, h.risk_band) for h in history] \
        == [(1, 3, False, "A"), (3, 4, False, "B"), (4, None, True, "A")]


def test_two_malformed_rows_with_one_hash_get_two_ids(spark):
    error = {"error": "schema drift", "source_endpoint": "customers"}
    env = _envelope(spark, "customers", [error, error, {"error": None}], status="QUARANTINED", malformed=True,
                    hashes={0: "same", 1: "same", 2: "same"})
    rows = quarantine_rejected_rows(env.withColumn("file_name", F.lit("f"))).collect()
    assert len(rows) == 3 and len({r.quarantine_id for r in rows}) == 3
    assert sorted(r.error_code for r in rows) == ["schema drift", "schema drift", "unknown_error"]
    again = {r.quarantine_id for r in quarantine_rejected_rows(env.withColumn("file_name", F.lit("f"))).collect()}
    assert again == {r.quarantine_id for r in rows}
    assert all(r.quarantined_at == dt.datetime(2026, 11, 2) for r in rows)
