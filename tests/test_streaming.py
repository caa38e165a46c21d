"""Streaming jobs against their batch equivalents, with inputs split into several files
and a stop and restart in the middle."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from paylake import queries
from paylake.sources import landing
from paylake.streaming import declines, dedup, land, totals, upsert, velocity


def _split(spark, table_path, out_dir, parts, order):
    """Write a table as ``parts`` files, rows ordered by ``order``; returns the file folders."""
    df = spark.read.parquet(table_path).withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    folders = []
    for i in range(1, parts + 1):
        folder = os.path.join(out_dir, f"part{i}")
        df.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(folder)
        folders.append(folder)
    return folders


def _move_in(folders, source):
    """Make the given part folders visible to the stream, in order."""
    for folder in folders:
        for name in os.listdir(folder):
            if name.endswith(".parquet"):
                os.link(os.path.join(folder, name), os.path.join(source, f"{os.path.basename(folder)}-{name}"))


def _same(a, b, cols=None):
    cols = cols or a.columns
    return a.select(*cols).exceptAll(b.select(*cols)).count() == 0 and b.select(*cols).exceptAll(
        a.select(*cols)).count() == 0


def test_totals_stream_restarts_to_batch_result(spark, scratch, odd_dir):
    parts = _split(spark, f"{odd_dir}/payment_events_raw.parquet", os.path.join(scratch, "parts"), 4,
                   [F.col("payload_hash")])
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    deltas, checkpoint = os.path.join(scratch, "deltas"), os.path.join(scratch, "ckpt")
    _move_in(parts[:2], source)
    totals.totals_stream(spark, source, deltas, checkpoint, files_per_trigger=1)
    _move_in(parts[2:], source)
    result = totals.totals_stream(spark, source, deltas, checkpoint, files_per_trigger=1)
    assert _same(result, queries.daily_payment_totals(spark, odd_dir))


@pytest.mark.parametrize("newest_first", [False, True])
def test_dedup_stream_matches_batch(spark, scratch, odd_dir, newest_first):
    parts = _split(spark, f"{odd_dir}/payment_events_raw.parquet", os.path.join(scratch, "parts"), 3,
                   [F.col("arrived_at").desc() if newest_first else F.col("arrived_at")])
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    sink, checkpoint = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    _move_in(parts[:1], source)
    dedup.dedup_stream(spark, source, sink, checkpoint, files_per_trigger=1)
    _move_in(parts[1:], source)
    result = dedup.dedup_stream(spark, source, sink, checkpoint, files_per_trigger=1)
    expected = queries.dedup_payload_hash(spark, odd_dir).where(F.col("source_endpoint") == "payment_events")
    assert _same(result, expected)


def test_upsert_stream_ignores_older_versions_arriving_later(spark, scratch, odd_dir):
    parts = _split(spark, f"{odd_dir}/merchants_raw.parquet", os.path.join(scratch, "parts"), 3,
                   [F.col("arrived_at").desc()])
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    table, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    _move_in(parts[:2], source)
    upsert.upsert_stream(spark, source, table, checkpoint, "merchants", files_per_trigger=1)
    _move_in(parts[2:], source)
    result = upsert.upsert_stream(spark, source, table, checkpoint, "merchants", files_per_trigger=1)
    expected = queries.stage_merchants(spark, odd_dir)
    cols = [c for c in expected.columns if c != "file_name"]
    assert _same(result, expected, cols)
    snapshot = upsert.compact(spark, table, os.path.join(scratch, "snapshot"), "merchants")
    assert _same(snapshot, expected, cols)


def test_velocity_stream_matches_batch_features(spark, scratch, odd_dir):
    parts = _split(spark, f"{odd_dir}/payment_events_raw.parquet", os.path.join(scratch, "parts"), 3,
                   [F.col("payload_hash").desc()])
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    base = os.path.join(scratch, "velocity")
    _move_in(parts, source)
    result = velocity.velocity_stream(spark, source, f"{base}/log", f"{base}/features", f"{base}/ckpt",
                                      files_per_trigger=1)
    expected = queries.mart_fraud_features(spark, odd_dir)
    assert _same(result, expected, velocity.FEATURES)


def test_landing_stream_matches_batch_landing(spark, scratch, odd_dir):
    lines = spark.read.parquet(f"{odd_dir}/incoming_lines.parquet")
    incoming = os.path.join(scratch, "incoming")
    files = sorted({r.file_name for r in lines.select("file_name").distinct().collect()})
    for name in files:
        rows = lines.where(F.col("file_name") == name).orderBy("line_no").select("line").collect()
        target = os.path.join(scratch, "all", name)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8") as handle:
            handle.write("\n".join(r.line for r in rows) + "\n")
    os.makedirs(incoming)
    lake, checkpoint = os.path.join(scratch, "lake"), os.path.join(scratch, "ckpt")

    def publish(subset):
        for name in subset:
            target = os.path.join(incoming, name)
            os.makedirs(os.path.dirname(target), exist_ok=True)
            os.link(os.path.join(scratch, "all", name), target)

    publish(files[: len(files) // 2])
    land.land_stream(spark, incoming, lake, checkpoint, "2026-11-01T06:00:00Z", files_per_trigger=3)
    publish(files[len(files) // 2:])
    streamed = land.land_stream(spark, incoming, lake, checkpoint, "2026-11-01T06:00:00Z", files_per_trigger=3)
    batch_lake = os.path.join(scratch, "batch_lake")
    landing.land(spark, lines, batch_lake, "2026-11-01T06:00:00Z")
    assert _same(streamed, landing.read_lake(spark, batch_lake))


def test_dedup_horizon_keeps_late_first_delivery(spark, scratch):
    from paylake.sources.raw import ENVELOPE_SCHEMA

    source = os.path.join(scratch, "source")
    sink, checkpoint = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")

    def delivery(hash_, arrived):
        # Made-up envelope rows for the test.
        return ("b1", "payment_events", arrived, arrived, hash_, "LOADED", False, "{}", arrived, "2026-10-10", "00")

    batches = [
        [delivery("h-new", "2026-10-10T00:00:00+00:00"), delivery("h-new", "2026-10-10T00:00:00+00:00")],
        [delivery("h-late", "2026-10-06T01:00:00+00:00"), delivery("h-new", "2026-10-10T00:00:00+00:00")],
        [delivery("h-old", "2026-10-01T00:00:00+00:00"), delivery("h-old", "2026-10-01T00:00:00+00:00"), delivery("h-odd", "soon")],
        [delivery("h-next", "2026-10-20T00:00:00+00:00"), delivery("h-odd", "soon"), delivery("h-old", "2026-10-01T00:00:00+00:00")],
        [delivery("h-last", "2026-10-10T00:00:00+00:00"), delivery("h-new", "2026-10-10T00:00:00+00:00"), delivery("h-odd", "soon")],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.parquet(os.path.join(scratch, f"p{i}"))
        os.makedirs(source, exist_ok=True)
        _move_in([os.path.join(scratch, f"p{i}")], source)
        result = dedup.dedup_stream(spark, source, sink, checkpoint, horizon="4 days", files_per_trigger=1)
    kept = sorted(r.payload_hash for r in result.collect())
    assert kept == ["h-last", "h-late", "h-new", "h-next", "h-odd", "h-old"]


def test_only_features_that_an_event_can_change_are_written_again(spark):
    # Events of two cards made up for the test; all versions arrive in order of ``version``.
    def version(event, card, time, number):
        return (event, card, dt.datetime.fromisoformat(time), dt.datetime(2026, 10, 1, number), None, f"h{number}", "b1")

    schema = "payment_event_id string, card_id string, event_ts timestamp, arrived_at timestamp, loaded_at timestamp, payload_hash string, ingestion_batch_id string"
    stored = spark.createDataFrame([version("a", "c1", "2026-09-01T10:00", 1), version("b", "c1", "2026-09-02T09:00", 1), version("c", "c1", "2026-09-05T09:00", 1),
                                    version("d", "c1", "2026-09-08T09:00", 1), version("x", "c2", "2026-09-01T10:00", 1), version("y", "c2", "2026-09-03T10:00", 1)], schema)

    def changed(*rows):
        return {r.payment_event_id: (r.card_id, r.card_events_24h, r.seconds_since_prev) for r in velocity.changed_features(
            stored, spark.createDataFrame(rows, schema)).collect()}

    late = changed(version("e", "c1", "2026-09-01T12:00", 2))
    assert late == {"e": ("c1", 1, 7200), "b": ("c1", 2, 75600)}
    assert changed(version("f", "c1", "2026-09-06T09:00", 2)) == {"f": ("c1", 1, 86400), "d": ("c1", 0, 172800)}
    moved = changed(version("c", "c2", "2026-09-05T10:00", 2))
    assert moved == {"c": ("c2", 0, 172800), "d": ("c1", 0, 518400)}
    assert changed(version("c", None, "2026-09-05T10:00", 2)) == {"c": (None, None, None), "d": ("c1", 0, 518400)}
    assert changed(version("c", "c1", "2026-09-04T10:00", 0)) == {}


@pytest.mark.parametrize("risks_first", [False, True])
def test_decline_alerts_match_batch_whichever_feed_comes_first(spark, scratch, odd_dir, risks_first):
    payments, risks = os.path.join(scratch, "payments"), os.path.join(scratch, "risks")
    order = [F.col("payload_hash")]
    parts = {folder: _split(spark, f"{odd_dir}/{table}.parquet", os.path.join(scratch, table), 2, order)
             for folder, table in ((payments, "payment_events_raw"), (risks, "risk_events_raw"))}
    for folder in parts:
        os.makedirs(folder)
    first, second = (risks, payments) if risks_first else (payments, risks)
    _move_in(parts[first], first)
    _move_in(parts[second][:1], second)
    declines.decline_stream(spark, payments, risks, f"{scratch}/home", files_per_trigger=1)
    _move_in(parts[second][1:], second)
    result = declines.decline_stream(spark, payments, risks, f"{scratch}/home", files_per_trigger=1)
    expected = declines.declined_authorizations(queries.stage_payment_events(spark, odd_dir), queries.stage_risk_events(spark, odd_dir))
    assert _same(result, expected, declines.ALERT_COLUMNS)


def test_a_revised_check_withdraws_its_alert(spark, scratch):
    from paylake.sources.raw import ENVELOPE_SCHEMA

    # Made-up deliveries of one payment and one risk check.
    def row(feed, hour, **payload):
        at = f"2026-10-01T{hour:02}:00:00Z"
        return ("b1", feed, at, at, f"{feed}{hour}", "LOADED", False, json.dumps(payload | {"event_ts": at}), at, "2026-10-01", "00")

    def deliver(number, folder, *rows):
        spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/p{number}")
        os.makedirs(folder, exist_ok=True)
        _move_in([f"{scratch}/p{number}"], folder)

    payments, risks, home = (os.path.join(scratch, name) for name in ("payments", "risks", "home"))
    deliver(1, payments, row("payment_events", 5, payment_event_id="e1", payment_id="p1", payment_status="authorized"))
    deliver(2, risks, row("risk_events", 3, risk_event_id="r1", payment_id="p1", decision="decline"))
    alert = declines.decline_stream(spark, payments, risks, home).collect()
    assert [(a.payment_event_id, a.risk_event_id, a.declines, a.seconds_after_decline) for a in alert] == [("e1", "r1", 1, 7200)]
    deliver(3, risks, row("risk_events", 4, risk_event_id="r1", payment_id="p2", decision="decline"))
    assert declines.decline_stream(spark, payments, risks, home).count() == 0
    deliver(4, payments, row("payment_events", 6, payment_event_id="e1", payment_id="p2", payment_status="authorized"))
    assert [(a.payment_id, a.seconds_after_decline) for a in declines.decline_stream(spark, payments, risks, home).collect()] == [("p2", 7200)]


def _micro_batches(spark, monkeypatch, scratch, odd_dir, job, tables):
    """Run a streaming job over tables of three files each; returns how many micro-batches each of its outputs had."""
    for table in tables:
        spark.read.parquet(f"{odd_dir}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/lake/{table}")
    monkeypatch.setattr(queries, "work_dir", lambda spark, purpose: f"{scratch}/work/{purpose}")
    result = job(spark, f"{scratch}/lake")
    outputs = {}
    for folder, names, _ in os.walk(f"{scratch}/work"):
        if epochs := [name for name in names if name.startswith("epoch=")]:
            outputs[os.path.relpath(folder, f"{scratch}/work")] = len(epochs)
    return result, outputs


def test_velocity_job_reads_all_waiting_files_at_once(spark, monkeypatch, scratch, odd_dir):
    result, outputs = _micro_batches(spark, monkeypatch, scratch, odd_dir, queries.stream_card_velocity, ["payment_events_raw"])
    assert outputs == {"stream-velocity/log": 1, "stream-velocity/features": 1}
    assert _same(result, queries.mart_fraud_features(spark, odd_dir), velocity.FEATURES)


def test_totals_job_reads_all_waiting_files_at_once(spark, monkeypatch, scratch, odd_dir):
    result, outputs = _micro_batches(spark, monkeypatch, scratch, odd_dir, queries.stream_daily_totals, ["payment_events_raw"])
    assert outputs == {"stream-totals/out": 1, "stream-totals/out/_kept/versions": 1}
    assert _same(result, queries.daily_payment_totals(spark, odd_dir))


def test_decline_job_reads_all_waiting_files_at_once(spark, monkeypatch, scratch, odd_dir):
    result, outputs = _micro_batches(spark, monkeypatch, scratch, odd_dir, queries.stream_declined_authorizations, ["payment_events_raw", "risk_events_raw"])
    assert outputs == {f"stream-declines/{name}": 1 for name in ("payment_events", "risk_events", "alerts")}
    expected = declines.declined_authorizations(queries.stage_payment_events(spark, odd_dir), queries.stage_risk_events(spark, odd_dir))
    assert _same(result, expected, declines.ALERT_COLUMNS)


def test_dedup_job_reads_all_waiting_files_at_once(spark, monkeypatch, scratch, odd_dir):
    result, outputs = _micro_batches(spark, monkeypatch, scratch, odd_dir, queries.stream_dedup_deliveries, ["merchants_raw"])
    # One micro-batch with rows, and the empty one in which the stream forgets what is past its horizon.
    assert outputs == {"stream-dedup-merchants/out/rows": 2, "stream-dedup-merchants/out/newest": 2}
    assert _same(result, queries.dedup_payload_hash(spark, odd_dir).where("source_endpoint = 'merchants'"))
