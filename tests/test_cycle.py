"""The scheduled cycle: its result, its ledgers, and a second run that changes nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from paylake import feeds, queries
from paylake.plans import cycle
from paylake.sources import landing
from paylake.sources.lake import Lake
from tests.helpers import rows_of_spark


def test_a_cycle_equals_a_rebuild_and_can_be_repeated(spark, scratch, small_dir):
    home, rebuilt = os.path.join(scratch, "home"), os.path.join(scratch, "rebuilt")
    first = cycle.run(spark, small_dir, home, prefix="test_cycle_")

    # The same lake put together by hand: stored batches without those delivered again, and the delivered ones.
    lake = Lake(spark, small_dir)
    lines = lake.table("incoming_lines")
    delivered = landing.envelope_lines(lines, "2026-11-02T00:00:00Z")
    for name in feeds.FEED_NAMES:
        batches = [batch for feed, batch in landing.delivered_batches(lines) if feed == name]
        kept = lake.envelope(name).drop("file_name").where(~F.col("ingestion_batch_id").isin(batches))
        kept.unionByName(delivered.where(F.col("source_endpoint") == name)).coalesce(1).write.parquet(f"{rebuilt}/{name}_raw")
    assert rows_of_spark(first) == rows_of_spark(queries.mart_daily_portfolio(spark, rebuilt))

    for name in ("merchants", "payment_events"):
        view, staged = spark.newSession().table(f"test_cycle_stage.stg_{name}"), getattr(queries, f"stage_{name}")(spark, rebuilt)
        columns = [c for c in staged.columns if c != "file_name"]
        assert rows_of_spark(view, columns) == rows_of_spark(staged, columns)
    assert spark.table("test_cycle_observability.staging_quality_report").count() == 46

    def ledgers():
        return {name: rows_of_spark(spark.read.parquet(f"{home}/ledgers/{name}")) for name in ("ingest_run_audit", "replay_queue", "quarantine")}

    before = ledgers()
    files = lines.select("file_name").distinct().count()
    assert len(before["ingest_run_audit"]) == files and before["quarantine"]
    statuses = {row.replay_id: row.replay_status for row in spark.read.parquet(f"{home}/ledgers/replay_queue").collect()}
    assert len(statuses) == len(before["replay_queue"])
    again = cycle.run(spark, small_dir, home, prefix="test_cycle_")
    assert ledgers() == before and rows_of_spark(again) == rows_of_spark(first)
