"""Column helpers and row rules on small hand-built rows, odd ones included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from paylake import feeds
from paylake.functions import (
    canonical_json, format_iso, has_json_key, md5_bigint, parse_utc, safe_bigint, safe_date, safe_decimal,
    surrogate_key,
)
from paylake.operators.staging import accepted_rows, parse_versions, stage
from paylake.sources.raw import empty_envelope


def _one(spark, values, expr, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_parse_utc(spark):
    got = _one(spark, ["2026-09-26T05:52:52+00:00", "2024-01-01T01:30:00+02:00", "2024-01-01 10:00:00",
                       "2024-01-01T10:00:00.5Z", "2024", "10:00:00", "2024-02-30T00:00:00", "", None,
                       "2024-01-01T10:00:00+0200"], parse_utc("s"))
    assert got == [dt.datetime(2026, 9, 26, 5, 52, 52), dt.datetime(2023, 12, 31, 23, 30),
                   dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 10, 0, 0, 500000), None, None, None, None,
                   None, None]


def test_safe_casts(spark):
    assert _one(spark, ["12.5", "1e3", "9223372036854775808", "n/a", "1234.0", "-12.5", None],
                safe_bigint("s")) == [13, 1000, None, None, 1234, -13, None]
    assert _one(spark, ["0.12345", "1234567.1", "abc"], safe_decimal("s", 10, 4)) == [
        Decimal("0.1235"), None, None]
    assert _one(spark, ["2026-09-01", "2026-02-30", "2026-09-01T00:00:00", "2026"], safe_date("s")) == [
        dt.date(2026, 9, 1), None, None, None]


def test_surrogate_key_vectors(spark):
    df = spark.createDataFrame([("a", None, "7"), ("a|b", "c", None), ("a", "b|c", None)], "x string, y string, z string")
    rows = df.select(surrogate_key("x", "y", "z").alias("k3"), surrogate_key("x", "y").alias("k2")).collect()
    assert rows[0].k3 == "4205a8d3049c23e66d2fbb35d842fe93"
    assert rows[1].k2 == rows[2].k2 == "2e077b3ec5932ac3cf914ebdf242b4ee"


def test_md5_bigint_is_positive_and_stable(spark):
    got = _one(spark, ["customers|b1|h|1", "customers|b1|h|2"], md5_bigint(F.col("s")))
    assert all(v is not None and 0 <= v < 16 ** 15 for v in got) and got[0] != got[1]


def test_format_iso(spark):
    got = _one(spark, [dt.datetime(2026, 9, 1, 8, 0, 0), dt.datetime(2026, 9, 1, 8, 0, 0, 120)],
               format_iso("s"), "s timestamp")
    assert got == ["2026-09-01T08:00:00+00:00", "2026-09-01T08:00:00.000120+00:00"]


def test_json_helpers(spark):
    # Made-up payloads for the test.
    rows = ['{"b": 1, "a": "x", "error": null}', "[1, 2]", "<html>oops</html>", '{"a": 1']
    assert _one(spark, rows, has_json_key("s", "error")) == [True, False, False, False]
    assert _one(spark, rows[:1], canonical_json("s")) == ['{"a":"x","b":1,"error":null}']


def _envelope(spark, rows):
    """Envelope rows from (payload, flag, status, event_ts, arrived_at, hash) tuples, made up for the test."""
    data = [("b1", "payment_events", ev, arr, h, status, flag, payload, "2026-10-02T00:10:00+00:00", "2026-10-01",
             "00", "f") for payload, flag, status, ev, arr, h in rows]
    return spark.createDataFrame(data, empty_envelope(spark).schema)


def test_row_filter(spark):
    rows = [("{}", None, None, "2026-10-01T00:00:00Z", "2026-10-01T00:00:00Z", "h1"),
            ("{}", False, "loaded", "2026-10-01T00:00:00Z", "2026-10-01T00:00:00Z", "h2"),
            ("{}", True, "LOADED", "2026-10-01T00:00:00Z", "2026-10-01T00:00:00Z", "h3"),
            ("{}", False, "QUARANTINED", "2026-10-01T00:00:00Z", "2026-10-01T00:00:00Z", "h4"),
            ("{}", False, " LOADED", "2026-10-01T00:00:00Z", "2026-10-01T00:00:00Z", "h5")]
    kept = sorted(r.payload_hash for r in accepted_rows(_envelope(spark, rows)).collect())
    assert kept == ["h1", "h2"]


def test_keys_fallbacks_and_ties(spark):
    t = "2026-10-01T00:00:00Z"
    rows = [
        ('{"payment_event_id": "A", "amount_minor": "abc", "extra": 1}', False, "LOADED", t, t, "h1"),
        ('{"amount_minor": 5}', False, "LOADED", t, t, "h2"),
        ('{"payment_event_id": null}', False, "LOADED", t, t, "h3"),
        ('{"payment_event_id": "", "event_ts": ""}', False, "LOADED", t, t, "h4"),
        ('{"payment_event_id": "B", "event_ts": "2026-10-01T00:00:00Z"}', False, "LOADED", t, t, "h5"),
        ('{"payment_event_id": "B", "event_ts": "2026-10-01T00:00:00Z"}', False, "LOADED", t, None, "h6"),
        ('{"payment_event_id": "C", "event_ts": "2026-10-01T00:00:00Z"}', False, "LOADED", t, t, "h7"),
        ('{"payment_event_id": "C", "event_ts": "2026-10-01T00:00:00Z"}', False, "LOADED", t, t, "h8"),
    ]
    env = _envelope(spark, rows)
    versions = parse_versions(env, feeds.PAYMENT_EVENTS)
    assert sorted(r.payment_event_id for r in versions.collect()) == ["", "A", "B", "B", "C", "C"]
    staged = {r.payment_event_id: r for r in stage(env, feeds.PAYMENT_EVENTS).collect()}
    assert staged["A"].amount_minor is None
    assert staged[""].event_ts == dt.datetime(2026, 10, 1)
    assert staged["B"].payload_hash == "h5"
    assert staged["C"].payload_hash == "h8"
    for parts in (1, 3, 7):
        again = {r.payment_event_id: r.payload_hash for r in stage(env.repartition(parts), feeds.PAYMENT_EVENTS).collect()}
        assert again == {k: v.payload_hash for k, v in staged.items()}


def test_entity_newer_business_time_wins(spark):
    older_batch = ('{"customer_id": "C1", "risk_band": "low", "updated_at": "2026-10-05T00:00:00Z"}', False,
                   "LOADED", "2026-10-05T00:00:00Z", "2026-10-05T00:00:00Z", "h1")
    late_old = ('{"customer_id": "C1", "risk_band": "high", "updated_at": "2026-10-01T00:00:00Z"}', False,
                "LOADED", "2026-10-01T00:00:00Z", "2026-10-09T00:00:00Z", "h2")
    env = _envelope(spark, [older_batch, late_old]).withColumn("source_endpoint", F.lit("customers"))
    staged = stage(env, feeds.CUSTOMERS).collect()
    assert len(staged) == 1 and staged[0].risk_band == "low"


def test_payload_hash_ignores_column_order(spark):
    from paylake.functions import payload_hash

    df = spark.createDataFrame([("x", 1, None)], "a string, b int, c string")
    one = df.select(payload_hash("a", "b", "c")).first()[0]
    two = df.select(payload_hash("c", "a", "b")).first()[0]
    assert one == two and len(one) == 32


def test_normalize_status(spark):
    from paylake.functions import normalize_status

    assert _one(spark, [None, "loaded", " LOADED"], normalize_status("s")) == ["LOADED", "LOADED", " LOADED"]


def test_stamp_lineage_and_late_flag(spark):
    from paylake.sources.landing import default_batch_id, flag_late, stamp_lineage

    # Made-up records for the test; the second already carries its lineage.
    records = spark.createDataFrame(
        [("C1", "2026-10-01T00:00:00Z", None, None, None, None),
         ("C2", "2026-10-02T00:00:00Z", "customers", "given", "2026-10-02T01:00:00Z", "h2")],
        "customer_id string, event_ts string, source_endpoint string, ingestion_batch_id string, "
        "arrived_at string, payload_hash string")
    stamped = {r.customer_id: r for r in stamp_lineage(records, "customers", None, "2026-10-01T12:00:00Z").collect()}
    assert stamped["C1"].ingestion_batch_id == default_batch_id("customers", "2026-10-01T12:00:00Z") \
        == "customers_20261001120000"
    assert stamped["C1"].arrived_at == "2026-10-01T12:00:00+00:00" and len(stamped["C1"].payload_hash) == 32
    assert (stamped["C2"].ingestion_batch_id, stamped["C2"].payload_hash) == ("given", "h2")
    late = {r.customer_id: r.is_late_arrival for r in flag_late(records, "2026-10-02T00:00:00Z").collect()}
    assert late == {"C1": True, "C2": False}


def test_usd_minor_is_exact_for_amounts_of_any_size(spark):
    from paylake.operators.asof import MAX_WHOLE_AMOUNT, usd_minor

    amounts = [0, 1, -1, 5, MAX_WHOLE_AMOUNT, -MAX_WHOLE_AMOUNT, MAX_WHOLE_AMOUNT + 1, -MAX_WHOLE_AMOUNT - 1, 9 * 10**18]
    rates = [Decimal("0.000001"), Decimal("0.8"), Decimal("2"), Decimal("999999999999.999999")]
    df = spark.createDataFrame([(a, r) for a in amounts for r in rates], "a bigint, r decimal(18,6)")
    for row in df.select("a", "r", usd_minor(F.col("a"), F.col("r")).alias("usd")).collect():
        r = int(row.r * 1_000_000)
        expected = (2 * abs(row.a) * 1_000_000 + r) // (2 * r)
        assert row.usd == (None if expected >= 2**63 else -expected if row.a < 0 else expected)
