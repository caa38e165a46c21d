"""Ingestion reports against reference SQL on the dirty tables."""

from __future__ import annotations

import collections

import pytest

from paylake import queries
from paylake.plans import observability
from paylake.sources.lake import Lake
from tests.helpers import assert_matches_sql

DROP: dict[str, tuple[str, ...]] = {}


@pytest.mark.parametrize("name", sorted(observability.OBSERVABILITY_SQL))
def test_report_matches_reference(spark, odd_dir, name):
    assert_matches_sql(getattr(queries, name)(spark, odd_dir), odd_dir, observability.OBSERVABILITY_SQL[name],
                       drop=DROP.get(name, ()))


def test_arrival_lag_quantiles_cover_every_feed(spark, odd_dir):
    rows = queries.arrival_lag_quantiles(spark, odd_dir).collect()
    assert {r.source_endpoint for r in rows} >= {"payment_events", "customers"}
    for r in rows:
        assert r.p50_seconds <= r.p95_seconds <= r.p99_seconds


def test_ledger_ids_and_hash_are_stable(spark, odd_dir):
    first = {(r.source_endpoint, r.ingestion_batch_id): r.batch_hash
             for r in queries.manifest_ledger_current(spark, odd_dir).collect()}
    second = {(r.source_endpoint, r.ingestion_batch_id): r.batch_hash
              for r in queries.manifest_ledger_current(spark, odd_dir).repartition(3).collect()}
    assert first == second
    quarantine = queries.quarantine_rejected_rows(spark, odd_dir)
    assert quarantine.count() == quarantine.select("quarantine_id").distinct().count()


def test_numbered_copies_in_small_chunks(spark):
    from paylake.plans.observability import numbered_copies

    # Made-up rows: one group holds many identical copies and two distinct rows.
    rows = [("g", "b")] * 25 + [("g", "a"), ("g", "c"), ("h", "a")]
    df = spark.createDataFrame(rows, "grp string, payload string")
    got = numbered_copies(df, ["grp"], ["payload"], chunk=4).collect()
    assert len(got) == len(rows)
    by_group = {}
    for r in got:
        by_group.setdefault(r.grp, []).append((r.occurrence, r.payload))
    assert sorted(o for o, _ in by_group["g"]) == list(range(1, 28))
    assert sorted(by_group["g"])[0] == (1, "a") and sorted(by_group["g"])[-1] == (27, "c")
    assert by_group["h"] == [(1, "a")]


def test_lag_quantiles_have_the_right_rank(spark, odd_dir):
    lags = collections.defaultdict(list)
    for row in observability.deliveries(observability.all_envelopes(Lake(spark, odd_dir).envelopes)).where("lag_micros IS NOT NULL").collect():
        lags[row.source_endpoint].append(row.lag_micros / 1_000_000)
    rows = queries.arrival_lag_quantiles(spark, odd_dir).collect()
    assert {r.source_endpoint: r.deliveries for r in rows} == {feed: len(values) for feed, values in lags.items()}
    for r in rows:
        values = lags[r.source_endpoint]
        for share, found in ((0.5, r.p50_seconds), (0.95, r.p95_seconds), (0.99, r.p99_seconds)):
            below, up_to = sum(v < found for v in values), sum(v <= found for v in values)
            assert below - 1 <= share * len(values) <= up_to + 1
