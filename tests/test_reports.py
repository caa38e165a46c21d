"""Reports on what the feeds deliver and how the books changed, against reference SQL."""

from __future__ import annotations

import json
import os

import pytest

from paylake import queries
from paylake.plans import drift, reconciliation, restatements
from paylake.sources.raw import ENVELOPE_SCHEMA
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_settled_volume_restatements(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_matches_sql(queries.settled_volume_restatements(spark, root), root, restatements.SETTLED_VOLUME_RESTATEMENTS_SQL)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_schema_drift_report(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_matches_sql(queries.schema_drift_report(spark, root), root, drift.SCHEMA_DRIFT_REPORT_SQL)


@pytest.mark.parametrize("name", ["settlement_reconciliation", "merchant_dispute_exposure", "fx_quote_outliers"])
def test_reconciliation(spark, odd_dir, name):
    assert_matches_sql(getattr(queries, name)(spark, odd_dir), odd_dir, getattr(reconciliation, f"{name.upper()}_SQL"))


def test_drift_of_odd_records(spark, scratch):
    # Payloads made up for the test.
    def row(hash_: str, payload: str, batch: str = "b1", malformed: bool | None = None):
        return (batch, "merchants", None, None, hash_, "LOADED", malformed, payload, "2026-10-01T00:00:00Z", None, None)

    full = json.dumps({name: "x" for name in drift.expected_fields(drift.feeds.MERCHANTS)})
    rows = [row("h1", full), row("h1", full), row("h2", full[:-1] + ', "channel": 1, "channel": {"a": 1}, "a.b": [1]}', "b2"), row("h3", "[1]"),
            row("h4", '{"error": null}'), row("h5", "not json"), row("h6", full, malformed=True), row("h7", '{"merchant_id": 1.5}')]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.parquet(os.path.join(scratch, "merchants_raw"))
    got = {(r.field_name, r.json_type): (r.is_expected, r.records, r.batches) for r in queries.schema_drift_report(spark, scratch).collect()}
    assert got["channel", "object"] == got["a.b", "array"] == (False, 1, 1)
    assert got["merchant_id", "string"] == (True, 2, 2) and got["merchant_id", "number"] == (True, 1, 1)
    assert got["merchant_name", "absent"] == (True, 1, 1) and ("channel", "number") not in got
