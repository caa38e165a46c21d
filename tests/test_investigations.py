"""Investigations against reference SQL, and approximate reports against exact answers."""

from __future__ import annotations

import math

import pytest

from paylake import queries
from paylake.plans import investigations
from tests.helpers import assert_matches_sql, duck


@pytest.mark.parametrize("name", sorted(investigations.INVESTIGATIONS_SQL))
def test_investigation_matches_reference(spark, odd_dir, name):
    assert_matches_sql(getattr(queries, name)(spark, odd_dir), odd_dir, investigations.INVESTIGATIONS_SQL[name])


def test_approx_distinct_cards_within_five_percent(spark, odd_dir):
    from paylake.operators.staging import STAGE_PAYMENT_EVENTS_SQL

    got = {(r.merchant_id, r.event_date): (r.events, r.approx_cards) for r in
           queries.approx_distinct_cards_per_merchant_day(spark, odd_dir).collect()}
    exact = duck(odd_dir).execute(
        f"SELECT merchant_id, CAST(event_ts AS DATE), count(*), count(DISTINCT card_id) FROM ({STAGE_PAYMENT_EVENTS_SQL}) "
        f"WHERE merchant_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL").fetchall()
    assert len(got) == len(exact)
    for merchant, day, events, cards in exact:
        g_events, g_cards = got[(merchant, day)]
        assert g_events == events
        assert abs(g_cards - cards) <= 0.05 * cards


def test_amount_quantiles_are_present_values_of_the_right_rank(spark, odd_dir):
    from paylake.operators.staging import STAGE_PAYMENT_EVENTS_SQL

    con = duck(odd_dir)
    rows = queries.amount_quantiles_by_currency(spark, odd_dir).collect()
    assert rows
    for r in rows:
        cond = "currency_code IS NULL" if r.currency_code is None else f"currency_code = '{r.currency_code}'"
        values = sorted(v for (v,) in con.execute(
            f"SELECT amount_minor FROM ({STAGE_PAYMENT_EVENTS_SQL}) WHERE amount_minor IS NOT NULL AND {cond}").fetchall())
        assert r.amounts == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(values) + 1


def _rings_brute_force(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for card, device in edges:
        parent[find(("c", card))] = find(("d", device))
    groups = {}
    for card, device in edges:
        groups.setdefault(find(("c", card)), (set(), set()))
        groups[find(("c", card))][0].add(card)
        groups[find(("c", card))][1].add(device)
    out = {}
    for cards, devices in groups.values():
        if len(cards) >= 2:
            for card in cards:
                out[card] = (min(cards), len(cards), len(devices))
    return out


def test_shared_device_rings_match_union_find(spark, odd_dir):
    from paylake.operators.staging import STAGE_PAYMENT_EVENTS_SQL, STAGE_RISK_EVENTS_SQL

    edges = duck(odd_dir).execute(
        f"SELECT DISTINCT e.card_id, r.device_id FROM ({STAGE_PAYMENT_EVENTS_SQL}) e JOIN ({STAGE_RISK_EVENTS_SQL}) r "
        f"ON r.payment_id = e.payment_id WHERE e.card_id IS NOT NULL AND r.device_id IS NOT NULL").fetchall()
    want = _rings_brute_force(edges)
    got = {r.card_id: (r.ring_id, r.ring_cards, r.ring_devices)
           for r in queries.shared_device_rings(spark, odd_dir).collect()}
    assert got == want


def test_device_sessions_across_bucket_edges(spark):
    import datetime as dt

    from paylake.plans.investigations import device_sessions

    base = dt.datetime(2026, 10, 1, 0, 50)
    # Made-up risk events: one device active across hour edges, gaps of exactly 30 and of 31 minutes.
    minutes = [0, 20, 50, 80, 111, 115]
    rows = [("D1", f"P{i % 2}", base + dt.timedelta(minutes=m), 0.5) for i, m in enumerate(minutes)]
    df = spark.createDataFrame(rows, "device_id string, payment_id string, event_ts timestamp, risk_score double")
    got = sorted((r.session_start, r.risk_events, r.payments) for r in device_sessions(df).collect())
    assert got == [(base, 4, 2), (base + dt.timedelta(minutes=111), 2, 2)]
