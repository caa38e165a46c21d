"""Serving replay requests: redelivered batches replace the stored ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.plans.ledgers import read_ledger
from paylake.plans.observability import open_replays
from paylake.sources import landing
from paylake.sources.raw import path_exists


def _instant(value: str) -> dt.datetime:
    parsed = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    return parsed.astimezone(dt.timezone.utc).replace(tzinfo=None) if parsed.tzinfo else parsed


def delivered_batches(lines: DataFrame) -> DataFrame:
    """(source_endpoint, ingestion_batch_id) of every valid delivery file present."""
    name = F.col("file_name")
    return lines.where(landing.valid_delivery(name)).select(
        landing.delivery_feed(name).alias("_f"), landing.delivery_batch(name).alias("_b")).distinct()


def replay_queued_batches(queue: DataFrame, lines: DataFrame, as_of: str = "2026-11-02T00:00:00Z") -> DataFrame:
    """DONE rows for open requests whose batch has been redelivered; others stay open."""
    open_ids = open_replays(queue).select(F.col("replay_id").alias("_id"))
    queued = queue.where(F.col("replay_status") == F.lit("QUEUED")).dropDuplicates(["replay_id"])
    served = (
        queued.join(open_ids, F.col("replay_id") == F.col("_id"), "left_semi")
        .join(delivered_batches(lines), (F.col("source_endpoint") == F.col("_f"))
              & (F.col("ingestion_batch_id") == F.col("_b")), "left_semi")
    )
    return served.select(
        "replay_id", "ingestion_batch_id", "source_endpoint", "requested_at", "requested_by", "replay_reason",
        F.lit("DONE").alias("replay_status"), F.lit(_instant(as_of)).alias("replay_completed_at"),
    )


def replay_batches(spark: SparkSession, lake_root: str, lines: DataFrame, queue_path: str,
                   quarantine_path: str | None, as_of: str, loaded_at: str) -> DataFrame:
    """Serve open replay requests end to end and return the DONE rows appended.

    Each served batch is replaced in the lake with its redelivered file, its PENDING
    quarantine rows get a REPLAYED version, and the DONE rows are appended to the
    queue. A second run finds no open request and changes nothing.
    """
    # Once these rows are in the queue, the requests are no longer open.
    done = replay_queued_batches(read_ledger(spark, queue_path), lines, as_of).checkpoint(eager=True)
    served = [(r.source_endpoint, r.ingestion_batch_id) for r in
              done.select("source_endpoint", "ingestion_batch_id").distinct().collect()]
    if not served:
        return done.limit(0)
    keys = spark.createDataFrame(served, "_f string, _b string")
    name = F.col("file_name")
    # One row per served request: bounded by the replay queue, not by the data.
    redelivered = lines.join(F.broadcast(keys), (landing.delivery_feed(name) == F.col("_f"))
                             & (landing.delivery_batch(name) == F.col("_b")), "left_semi")
    landing.land(spark, redelivered, lake_root, loaded_at)
    if quarantine_path and path_exists(spark, quarantine_path):
        quarantine = read_ledger(spark, quarantine_path)
        replayed = quarantine.where(F.col("replay_status") == F.lit("PENDING")).join(
            F.broadcast(keys), (F.col("source_endpoint") == F.col("_f")) & (F.col("ingestion_batch_id") == F.col("_b")),
            "left_semi").withColumn("replay_status", F.lit("REPLAYED"))
        already = quarantine.where(F.col("replay_status") == F.lit("REPLAYED")).select(
            F.col("quarantine_id").alias("_q"))
        replayed.join(already, F.col("quarantine_id") == F.col("_q"), "left_anti").write.mode("append").parquet(
            quarantine_path)
    # Open requests have no DONE row yet, so these rows are new to the queue.
    done.write.mode("append").parquet(queue_path)
    return done


def current_quarantine(quarantine: DataFrame) -> DataFrame:
    """Latest status per quarantine_id: REPLAYED supersedes PENDING."""
    rank = F.when(F.col("replay_status") == F.lit("REPLAYED"), 1).otherwise(0)
    return quarantine.withColumn("_rank", rank).groupBy("quarantine_id").agg(
        F.max_by(F.struct(*[c for c in quarantine.columns if c != "quarantine_id"]), F.col("_rank")).alias("_row")
    ).select("quarantine_id", "_row.*")
