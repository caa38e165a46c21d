"""Landing delivered lines: envelope rules on odd lines, whole-batch replacement, manifests."""

from __future__ import annotations

import json
import os
import time

import pytest
from pyspark.sql import functions as F

from paylake.sources import landing

LOADED = "2026-11-01T06:00:00Z"
BOM = "﻿"


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def _record(**fields):
    return json.dumps(fields)


def test_envelope_rules(spark):
    # Made-up deliveries covering the odd cases of a landing area.
    name = "landing/customers/customers_20261031000000_s00.ndjson"
    good = _record(customer_id="C1", updated_at="2026-10-31T08:54:52+02:00", arrived_at="2026-10-31T09:00:00+00:00",
                   payload_hash="h-good", ingestion_batch_id="something_else")
    rows = [
        (name, 1, BOM + good),
        (name, 2, "   "),
        (name, 3, ""),
        (name, 4, "[1, 2]"),
        (name, 5, "<html>502 Bad Gateway</html>"),
        (name, 6, '{"customer_id": "C2", "updated_at": '),
        (name, 7, _record(error=None, arrived_at="2026-10-31T10:00:00Z", payload_hash="h-err")),
        (name, 8, _record(customer_id="C3", event_ts="", updated_at="yesterday", payload_hash="h-badtime")),
        (name, 9, _record(customer_id="C4", payload_hash="h-notime")),
        (name, 10, good),
        ("landing/unknown_feed/b1.ndjson", 1, good),
        ("landing/customers/..bad.ndjson", 1, good),
    ]
    out = landing.envelope_lines(_lines(spark, rows), LOADED).collect()
    assert len(out) == 8
    assert {r.ingestion_batch_id for r in out} == {"customers_20261031000000_s00"}
    by_hash = {r.payload_hash: r for r in out}
    g = by_hash["h-good"]
    assert (g.load_status, g.is_malformed, g.event_ts, g.partition_date, g.partition_hour) == (
        "LOADED", False, "2026-10-31T06:54:52+00:00", "2026-10-31", "06")
    assert json.loads(g.raw_payload)["customer_id"] == "C1" and g.raw_payload.startswith('{"arrived_at"')
    assert sum(1 for r in out if r.payload_hash == "h-good") == 2
    err = by_hash["h-err"]
    assert (err.load_status, err.is_malformed, err.event_ts) == ("QUARANTINED", True, "2026-10-31T10:00:00+00:00")
    bad = by_hash["h-badtime"]
    assert (bad.load_status, bad.event_ts, bad.arrived_at) == ("QUARANTINED", "2026-11-01T06:00:00+00:00",
                                                               "2026-11-01T06:00:00+00:00")
    assert by_hash["h-notime"].load_status == "LOADED"
    assert by_hash["h-notime"].event_ts == "2026-11-01T06:00:00+00:00"
    texts = {r.raw_payload for r in out if r.is_malformed}
    assert "[1, 2]" in texts and "<html>502 Bad Gateway</html>" in texts
    rejected = {r.file_name for r in landing.rejected_deliveries(_lines(spark, rows)).collect()}
    assert rejected == {"landing/unknown_feed/b1.ndjson", "landing/customers/..bad.ndjson"}


def _batch(feed, batch, n, hour_step=1):
    name = f"landing/{feed}/{batch}.ndjson"
    return [(name, i + 1, _record(customer_id=f"C{i}", updated_at=f"2026-10-31T{(i * hour_step) % 24:02d}:00:00Z",
                                  payload_hash=f"{batch}-{i}")) for i in range(n)]


def test_rerun_replaces_whole_batch_and_leaves_others(spark, scratch):
    lake = os.path.join(scratch, "lake")
    landing.land(spark, _lines(spark, _batch("customers", "b1", 24) + _batch("customers", "b2", 5)), lake, LOADED)
    landing.land(spark, _lines(spark, _batch("customers", "b1", 3)), lake, LOADED)
    stored = landing.read_lake(spark, lake)
    counts = {r.ingestion_batch_id: r["count"] for r in stored.groupBy("ingestion_batch_id").count().collect()}
    assert counts == {"b1": 3, "b2": 5}
    manifests = spark.read.json(os.path.join(lake, "_manifests"))
    b1 = manifests.where(F.col("_batch") == "b1").collect()
    assert len(b1) == 1 and b1[0].delivered_rows == 3
    stats = {r.ingestion_batch_id: r for r in landing.batch_file_stats(spark, lake).collect()}
    assert stats["b1"].rows == 3 and stats["b1"].relative_path == "customers_raw/ingestion_batch_id=b1"


def test_failed_write_keeps_old_batch(spark, scratch):
    lake = os.path.join(scratch, "lake")
    landing.land(spark, _lines(spark, _batch("customers", "b1", 4)), lake, LOADED)
    broken = landing.envelope_lines(_lines(spark, _batch("customers", "b1", 2)), LOADED).withColumn(
        "raw_payload", F.raise_error(F.lit("simulated failure while writing")))
    with pytest.raises(Exception):
        landing.write_batches(spark, broken, lake)
    assert landing.read_lake(spark, lake).count() == 4


def test_chunk_cap_splits_files(spark, scratch):
    lake = os.path.join(scratch, "lake")
    rows = [("landing/customers/b9.ndjson", i + 1, _record(customer_id=f"C{i}", updated_at="2026-10-31T05:00:00Z",
                                                           payload_hash=f"h{i}")) for i in range(25)]
    env = landing.envelope_lines(_lines(spark, rows), LOADED)
    landing.write_batches(spark, env, lake, max_rows_per_file=10)
    stats = landing.batch_file_stats(spark, lake).collect()
    assert stats[0].file_count == 3 and stats[0].rows == 25


def test_joined_records_and_trailing_text_are_quarantined_whole(spark):
    record = '{"customer_id": "CUST_1", "updated_at": "2026-10-01T00:00:00Z"}'
    closing = record + "] " + record
    lines = [record, record + record, record + " trailing", closing, "\t", "\r", "  "]
    frame = spark.createDataFrame([("landing/customers/b9.ndjson", x) for x in lines], "file_name string, line string")
    rows = {r.raw_payload: r.load_status for r in landing.envelope_lines(frame, LOADED).collect()}
    assert len(rows) == 4
    assert rows[record + record] == rows[record + " trailing"] == rows[closing] == "QUARANTINED"


def test_an_empty_redelivery_empties_its_batch(spark, scratch):
    lake = f"{scratch}/lake"
    landing.land(spark, _lines(spark, _batch("customers", "b1", 4) + _batch("customers", "b2", 2)), lake, LOADED)
    blank = spark.createDataFrame([("landing/customers/b1.ndjson", " ")], "file_name string, line string")
    landing.land(spark, blank, lake, LOADED)
    assert {r.ingestion_batch_id for r in landing.read_lake_feed(spark, lake, "customers").collect()} == {"b2"}
    manifest = spark.read.json(f"{lake}/_manifests/_feed=customers/_batch=b1").first().asDict()
    assert not any(v for v in manifest.values() if isinstance(v, int))


def test_long_folder_names_do_not_slow_down_every_line(spark):
    name = f"/{'a' * 20_000}/customers/b1.ndjson"
    lines = _lines(spark, [(name, i, "{}") for i in range(200)])
    started = time.monotonic()
    assert landing.delivered_batches(lines) == [("customers", "b1")]
    assert time.monotonic() - started < 10


def test_batches_and_manifests_share_one_parse_of_the_lines(spark, scratch):
    rows, read = _batch("customers", "b1", 4), spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    lines = spark.createDataFrame(spark.sparkContext.parallelize(rows, 1).map(counted), "file_name string, line_no long, line string")
    landing.land(spark, lines, f"{scratch}/lake", LOADED)
    # Once for the names of the files and once for the lines.
    assert read.value == 2 * len(rows)
    assert spark.read.json(f"{scratch}/lake/_manifests").first().delivered_rows == 4
