"""Ledgers, replay, incremental refresh, quality gate, publishing and the chargeback model."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from paylake import feeds, queries
from paylake.plans import backfill, ledgers, quality, refresh, replay, risk_model
from paylake.plans.models import Models
from paylake.sources import landing
from paylake.sources.lake import GrowingLake


def test_ledger_schema_evolution_in_place(spark, scratch, odd_dir):
    path = os.path.join(scratch, "audit")
    audit = spark.read.parquet(f"{odd_dir}/ingest_run_audit.parquet")
    audit.write.parquet(path)
    before = audit.count()
    retries = ledgers.retry_rows(audit)
    stored = ledgers.append_evolving(spark, path, retries, defaults={"error_message": "n/a"})
    assert stored.columns == audit.columns + ["retry_of"]
    assert stored.count() == before + retries.count()
    assert stored.where("retry_of IS NULL").count() == before
    assert stored.where("retry_of IS NOT NULL AND error_message <> 'n/a'").count() == 0
    # An older reader that asks only for the columns it knows keeps working.
    assert spark.read.parquet(path).select(*audit.columns).count() == stored.count()
    expected = queries.ledger_schema_evolution(spark, odd_dir)
    assert expected.count() == stored.count()


def test_quarantine_append_is_idempotent(spark, scratch, odd_dir):
    path = os.path.join(scratch, "quarantine")
    rows = queries.quarantine_rejected_rows(spark, odd_dir)
    first = ledgers.append_new(spark, path, rows, "quarantine_id").count()
    second = ledgers.append_new(spark, path, rows, "quarantine_id").count()
    assert first == second == rows.count()


def test_replay_serves_open_requests_once(spark, scratch, odd_dir):
    lake = os.path.join(scratch, "lake")
    lines = spark.read.parquet(f"{odd_dir}/incoming_lines.parquet")
    landing.land(spark, lines, lake, "2026-11-01T06:00:00Z")
    queue_path = os.path.join(scratch, "queue")
    spark.read.parquet(f"{odd_dir}/replay_queue.parquet").write.parquet(queue_path)
    quarantine_path = os.path.join(scratch, "quarantine")
    raw = landing.read_lake(spark, lake).withColumn("file_name", F.lit("lake"))
    from paylake.plans.observability import quarantine_rejected_rows

    quarantine_rejected_rows(raw).write.parquet(quarantine_path)
    expected = queries.replay_queued_batches(spark, odd_dir).count()
    done = replay.replay_batches(spark, lake, lines, queue_path, quarantine_path, "2026-11-02T00:00:00Z",
                                 "2026-11-02T00:00:00Z")
    assert done.count() == expected
    again = replay.replay_batches(spark, lake, lines, queue_path, quarantine_path, "2026-11-02T00:00:00Z",
                                  "2026-11-02T00:00:00Z")
    assert again.count() == 0
    queue = spark.read.parquet(queue_path)
    assert queue.where("replay_status = 'DONE' AND replay_completed_at = TIMESTAMP '2026-11-02 00:00:00'").count() \
        == expected


def test_incremental_refresh_equals_full_rebuild(spark, scratch, odd_dir):
    m = Models(spark, odd_dir)
    lines = refresh.new_payment_lines(m.lake.table("incoming_lines"), m.lake.envelope("payment_events"))
    versions = refresh.landed_versions(lines, "2026-11-01T06:00:00Z")
    accepted, aside = refresh.split_by_grace(versions, "2026-10-31T00:00:00Z", 3)
    merged = refresh.merge_staged(m.stage_payment_events, accepted)
    full = refresh.merge_staged(m.versions("payment_events"), accepted)
    cols = [c for c in merged.columns if c != "file_name"]
    assert merged.select(*cols).exceptAll(full.select(*cols)).count() == 0
    assert merged.count() == full.count()
    assert accepted.count() + aside.count() == versions.count()

    table = os.path.join(scratch, "staged_payments")
    refresh.refresh_stored(spark, table, m.stage_payment_events.where(F.col("ingestion_batch_id").isNotNull()))
    touched = refresh.refresh_stored(spark, table, accepted)
    stored = spark.read.parquet(table)
    assert stored.count() == merged.count()
    assert stored.select("payment_event_id").distinct().count() == stored.count()
    rerun = refresh.refresh_stored(spark, table, accepted)
    assert sorted(rerun) == sorted(touched) and spark.read.parquet(table).count() == merged.count()


def test_backfill_brings_stored_events_in_line_with_a_rebuild(spark, scratch, odd_dir):
    m = Models(spark, odd_dir)
    table, queue = os.path.join(scratch, "events"), os.path.join(scratch, "queue")
    set_aside = queries._refreshed_events(m, table, grace_days=0).checkpoint()
    lines = m.lake.table("incoming_lines").where("file_name LIKE '%/payment_events/%'")
    landing.land(spark, lines, f"{scratch}/raw", "2026-11-01T06:00:00Z")
    rebuilt = Models(spark, odd_dir, GrowingLake(spark, odd_dir, f"{scratch}/raw")).stage_payment_events.checkpoint()
    before = {r.payment_event_id: r for r in spark.read.parquet(table).collect()}
    after = {r.payment_event_id: r for r in rebuilt.collect()}
    day = lambda row: row and row.event_ts and row.event_ts.date()
    expected = {}
    for key in before.keys() | after.keys():
        old, new = before.get(key), after.get(key)
        if not (old and new and all(old[c] == new[c] for c in backfill.BUSINESS)):
            change = "added" if not old else "removed" if not new else "changed"
            expected[key] = (change, day(old), day(new), old and old.amount_minor, new and new.amount_minor)

    changes = backfill.backfill(spark, table, queue, set_aside, rebuilt, "2026-11-02T00:00:00Z").collect()
    assert {r[0]: tuple(r[1:]) for r in changes} == expected and len(changes) == len(expected) > 0
    columns = [c for c in rebuilt.columns if c != "file_name"]
    stored = spark.read.parquet(table)
    assert stored.select(columns).exceptAll(rebuilt.select(columns)).count() == rebuilt.select(columns).exceptAll(stored.select(columns)).count() == 0
    requests = spark.read.parquet(queue).groupBy("replay_status").count().collect()
    assert {r["count"] for r in requests} == {set_aside.select("ingestion_batch_id").distinct().count()} and len(requests) == 2
    assert backfill.backfill(spark, table, queue, set_aside, rebuilt, "2026-11-02T00:00:00Z").count() == 0
    assert spark.read.parquet(queue).count() == sum(r["count"] for r in requests)


def test_quality_report_and_gate(spark, scratch, odd_dir):
    report = queries.staging_quality_report(spark, odd_dir)
    rows = report.collect()
    assert len(rows) == 46
    assert {r.check_name for r in rows} == {"not_null", "unique", "accepted_values", "relationships"}
    violations = queries.quality_violation_rows(spark, odd_dir)
    failing = {(r.model, r.column_name, r.check_name) for r in rows if not r.passed}
    assert failing == {(r.model, r.column_name, r.check_name) for r in violations.collect()}
    assert failing, "the dirty tables must fail some tests"
    with pytest.raises(quality.QualityGateError):
        quality.enforce_quality_gate(report, os.path.join(scratch, "report"))
    assert spark.read.parquet(os.path.join(scratch, "report")).count() == 46


def test_business_rules_skip_null_operands(spark):
    from paylake.operators.staging import stage
    from paylake.sources.raw import empty_envelope

    t = "2026-10-01T00:00:00Z"
    # Made-up payment payloads for the test.
    payloads = [{"payment_event_id": "ok", "amount_minor": 100, "fee_minor": 2},
                {"payment_event_id": "neg", "amount_minor": -1, "fee_minor": 0},
                {"payment_event_id": "fee", "amount_minor": 10, "fee_minor": 11},
                {"payment_event_id": "null-amount", "fee_minor": -5}]
    rows = [("b", "payment_events", t, t, f"h{i}", "LOADED", False, json.dumps(p), t, "2026-10-01", "00", "f")
            for i, p in enumerate(payloads)]
    env = spark.createDataFrame(rows, empty_envelope(spark).schema)
    staged = {name: stage(env.where("false"), feeds.feed(name)) for name in feeds.FEED_NAMES}
    staged["payment_events"] = stage(env, feeds.PAYMENT_EVENTS)
    got = {(r.record_key, r.rule_name) for r in quality.business_rule_violations(staged).collect()}
    # -1 breaks both rules: it is not positive, and 0 <= fee <= -1 cannot hold.
    assert got == {("neg", "amount_positive"), ("neg", "fee_within_amount"), ("fee", "fee_within_amount")}


def test_chargeback_model_round_trip(spark, scratch, mid_dir):
    m = Models(spark, mid_dir)
    features = m.mart_fraud_features.join(
        m.stage_payment_events.select(F.col("payment_event_id").alias("_e"), "payment_id"),
        F.col("payment_event_id") == F.col("_e")).drop("_e")
    path = os.path.join(scratch, "model")
    scores = risk_model.chargeback_risk_scores(features, path)
    held_out = features.where(risk_model.held_out()).count()
    collected = scores.collect()
    assert len(collected) == held_out > 0
    assert all(0.0 <= r.score <= 1.0 for r in collected)
    reloaded = risk_model.score(risk_model.load(path), features.where(risk_model.held_out()))
    again = {r.payment_event_id: r.score for r in reloaded.collect()}
    assert all(abs(again[r.payment_event_id] - r.score) < 1e-9 for r in collected)


def test_publish_models_lists_namespaces(spark, small_dir):
    listing = queries.publish_models(spark, small_dir).collect()
    namespaces = {r.namespace for r in listing}
    assert {"raw", "stage", "curated"} <= namespaces
    assert any(r.table_name == "stg_payment_events" for r in listing)
    assert spark.table("stage.stg_payment_events").count() == queries.stage_payment_events(spark, small_dir).count()


def test_single_checks_return_violating_rows(spark):
    # Made-up staged rows for the test.
    child = spark.createDataFrame([("a1", "c1", "active"), ("a2", None, "ACTIVE"), ("a2", "c9", None)],
                                  "account_id string, customer_id string, account_status string")
    parent = spark.createDataFrame([("c1",)], "customer_id string")
    assert quality.check_not_null(child, "customer_id").count() == 1
    assert [r.account_id for r in quality.check_unique(child, "account_id").collect()] == ["a2"]
    assert [r.account_status for r in quality.check_accepted_values(child, "account_status", ["active"]).collect()] \
        == ["ACTIVE"]
    assert [r.customer_id for r in quality.check_relationships(child, "customer_id", parent, "customer_id")
            .collect()] == ["c9"]


def test_ledger_versions_and_attempts(spark, scratch):
    import datetime as dt

    path = os.path.join(scratch, "manifest_ledger")
    first = spark.createDataFrame([("b1", "customers", 10)], "ingestion_batch_id string, source_endpoint string, "
                                                             "delivered_rows bigint")
    ledgers.record_ledger_versions(spark, path, first, ["source_endpoint", "ingestion_batch_id"],
                                   dt.datetime(2026, 11, 1))
    second = first.withColumn("delivered_rows", F.lit(12).cast("bigint"))
    latest = ledgers.record_ledger_versions(spark, path, second, ["source_endpoint", "ingestion_batch_id"],
                                            dt.datetime(2026, 11, 2)).collect()
    assert [r.delivered_rows for r in latest] == [12]
    audit = os.path.join(scratch, "audit")
    rows = spark.range(7).withColumnRenamed("id", "n")
    attempt = {"audit_id": 1, "dag_id": "d", "task_id": "land_customers", "run_id": "r", "ingestion_batch_id": "b1",
               "source_endpoint": "customers", "started_at": dt.datetime(2026, 11, 1)}
    stored = ledgers.record_attempt(spark, audit, rows, attempt,
                                    lambda df: df.write.mode("overwrite").parquet(os.path.join(scratch, "out")))
    assert [(r.status, r.row_count) for r in stored.collect()] == [("SUCCESS", 7)]
    with pytest.raises(Exception):
        ledgers.record_attempt(spark, audit, rows, dict(attempt, audit_id=2),
                               lambda df: df.select(F.raise_error(F.lit("simulated load failure"))).collect())
    assert {r.status for r in spark.read.parquet(audit).collect()} == {"SUCCESS", "FAILED"}


@pytest.mark.parametrize("name", sorted(quality.QUALITY_SQL))
def test_quality_matches_reference(spark, odd_dir, name):
    from tests.helpers import assert_matches_sql

    assert_matches_sql(getattr(queries, name)(spark, odd_dir), odd_dir, quality.QUALITY_SQL[name])


def test_full_refresh_publishes_every_layer(spark, small_dir):
    summary = {r.model: r for r in queries.full_refresh_rebuild(spark, small_dir).collect()}
    assert {r.layer for r in summary.values()} == {"stage", "observability", "curated"}
    assert summary["stg_payment_events"].rows == queries.stage_payment_events(spark, small_dir).count()
    assert summary["fct_payment_events"].rows == summary["stg_payment_events"].rows
    assert summary["staging_quality_report"].rows == 46
    assert summary["dim_customers"].rows == summary["stg_customers"].rows
    for name in ("customer_360", "device_sessions", "top_merchants_by_volume", "feed_freshness", "account_product_mix"):
        assert summary[name].rows == getattr(queries, name)(spark, small_dir).count()
    assert {"enriched_payment_events", "merchant_volume_anomalies", "merchant_chargeback_ratio", "fee_take_rate_by_tier",
            "cross_border_volume", "quarantined_rows", "reconcile_manifest_expectations"} <= set(summary)


def test_full_refresh_stops_after_a_report_with_failures(spark, scratch, odd_dir):
    from paylake.plans import rebuild

    with pytest.raises(quality.QualityGateError):
        rebuild.full_refresh(spark, Models(spark, odd_dir), os.path.join(scratch, "warehouse"))
    assert spark.table("observability.staging_quality_report").where("not passed").count() > 0


def test_cli_runs_a_job(spark, scratch, small_dir):
    from paylake import cli

    out = os.path.join(scratch, "totals")
    assert "daily_payment_totals" in cli.jobs()
    assert cli.main(["daily_payment_totals", small_dir, out]) == 0
    assert spark.read.parquet(out).count() == queries.daily_payment_totals(spark, small_dir).count()


def test_cli_lists_jobs_and_rejects_unknown(capsys):
    from paylake import cli

    assert cli.main(["--list"]) == 0
    listed = capsys.readouterr().out
    assert "stage_payment_events:" in listed and "mart_daily_portfolio:" in listed
    with pytest.raises(SystemExit):
        cli.main(["no_such_job", "root", "out"])


def test_stored_dates_have_one_file_each_when_small(spark, scratch, small_dir):
    import glob

    from paylake.plans import refresh

    events = queries.stage_payment_events(spark, small_dir)
    dates = refresh.refresh_stored(spark, f"{scratch}/events", events)
    assert len(dates) > 1
    assert len(glob.glob(f"{scratch}/events/event_date=*/*.parquet")) == len(dates)
