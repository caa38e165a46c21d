"""Physical plan shapes that keep the jobs scalable."""

from __future__ import annotations

import re

import pytest

from paylake import queries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_has_one_key_exchange_and_pushed_filter(spark, small_dir):
    plan = _plan(queries.stage_payment_events(spark, small_dir))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "PushedFilters: [Not(EqualNullSafe(is_malformed,true))]" in plan
    assert "ReadSchema" in plan and "partition_date" not in plan.split("ReadSchema")[1].split("\n")[0]


@pytest.mark.parametrize("name", [
    "daily_payment_totals", "fct_payment_events", "mart_fraud_features", "possible_double_charges",
    "device_sessions", "staging_quality_report", "payment_lifecycle", "quarantine_rejected_rows",
])
def test_no_python_no_cartesian_no_single_partition(spark, small_dir, name):
    plan = _plan(getattr(queries, name)(spark, small_dir))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
                   "SinglePartition"):
        assert banned not in plan, f"{name}: {banned}"


def test_aggregates_combine_before_the_shuffle(spark, small_dir):
    plan = _plan(queries.daily_payment_totals(spark, small_dir))
    assert "partial_count" in plan and "partial_sum" in plan
    lifecycle = _plan(queries.payment_lifecycle(spark, small_dir))
    assert "partial_max_by" in lifecycle or "partial_min" in lifecycle


def test_hot_keys_are_split_by_time_buckets(spark, small_dir):
    velocity = _plan(queries.mart_fraud_features(spark, small_dir))
    assert re.search(r"hashpartitioning\(_card#\d+, _day#\d+", velocity)
    pairs = _plan(queries.possible_double_charges(spark, small_dir))
    # Broadcast or sort-merge, the band join's keys include the time bucket.
    assert re.search(r"(HashJoin|SortMergeJoin) \[[^\]]*bucket#\d+", pairs)
    sessions = _plan(queries.device_sessions(spark, small_dir))
    assert re.search(r"hashpartitioning\(device_id#\d+, _b#\d+", sessions)


def test_merchant_marts_scan_only_payments_and_rates(spark, small_dir):
    from paylake import queries

    for job in (queries.top_merchants_by_volume, queries.merchant_volume_anomalies):
        files = " ".join(job(spark, small_dir).inputFiles())
        assert "payment_events_raw" in files
        assert not any(f"{table}_raw" in files for table in ("customers", "accounts", "cards"))


@pytest.mark.parametrize("name, feeds", [("staging_quality_report", 8), ("quality_violation_rows", 8), ("orphan_event_report", 7)])
def test_data_tests_read_each_feed_once(spark, small_dir, name, feeds):
    assert _plan(getattr(queries, name)(spark, small_dir)).count("FileScan parquet") == feeds


def test_distinct_card_sketches_grow_with_their_cards(spark, small_dir):
    plan = _plan(queries.approx_distinct_cards_per_merchant_day(spark, small_dir))
    # A sketch of full size for each merchant and day would fill a task's memory.
    assert "partial_hll_sketch_agg" in plan and "approx_count_distinct" not in plan


def test_risk_model_stages_payments_only_for_its_features(spark, small_dir, monkeypatch):
    monkeypatch.setattr(queries.risk_model, "chargeback_risk_scores", lambda features, path: features)
    features = queries.chargeback_risk_model(spark, small_dir)
    assert "payment_id" in features.columns
    assert _plan(features).count("FileScan parquet") == _plan(queries.mart_fraud_features(spark, small_dir)).count("FileScan parquet")


def test_fraud_features_compute_velocity_once(spark, small_dir):
    assert _plan(queries.mart_fraud_features(spark, small_dir)).count("Generate inline") == 1


def test_revisions_copy_only_revised_events(spark, small_dir):
    plan = _plan(queries.payment_event_revisions(spark, small_dir))
    assert "LeftSemi" in plan.split("Expand")[1]


def test_daily_portfolio_holds_each_id_once(spark, small_dir):
    # Counting distinct ids side by side copies every event for each id and once more for the daily totals.
    assert "gid#" not in _plan(queries.mart_daily_portfolio(spark, small_dir))
