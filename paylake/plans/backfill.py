"""Replaying payment rows that came too late for the incremental refresh.

The refresh merges what lies within its grace and sets older rows aside. The backfill queues a replay for each batch with
such rows, compares the stored events with a rebuild over the lake that holds the whole batches, and rewrites the event
dates on which they differ. Afterwards the stored events equal the rebuild, so a second run finds nothing to do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake import feeds
from paylake.functions import md5_bigint, parse_utc, utc_date
from paylake.plans.ledgers import append_evolving, append_new, read_ledger
from paylake.plans.observability import open_replays
from paylake.plans.refresh import event_date, replace_dates, stored_events

KEY = feeds.PAYMENT_EVENTS.key
BUSINESS = [KEY, *[f.name for f in feeds.PAYMENT_EVENTS.fields]]


def late_requests(set_aside: DataFrame, as_of: str, requested_by: str = "scheduler") -> DataFrame:
    """One replay request per batch that has rows older than the grace."""
    batches = set_aside.select("ingestion_batch_id", "source_endpoint").distinct()
    return batches.select(
        md5_bigint(F.concat_ws("|", "source_endpoint", "ingestion_batch_id", F.lit("late_delivery"))).alias("replay_id"),
        "ingestion_batch_id", "source_endpoint", parse_utc(F.lit(as_of)).alias("requested_at"), F.lit(requested_by).alias("requested_by"),
        F.lit("late_delivery").alias("replay_reason"), F.lit("QUEUED").alias("replay_status"), F.lit(None).cast("timestamp").alias("replay_completed_at"))


def differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Events that differ in any column but the source file: ids, what changed, and dates and amounts of both sides.

    ``change`` is NULL where only lineage differs.
    """
    compared = [c for c in after.columns if c != "file_name"]
    old = before.select(F.col(KEY).alias("_old_key"), F.struct(*compared).alias("old"))
    new = after.select(F.col(KEY).alias("_new_key"), F.struct(*compared).alias("new"))

    def of(side: str, columns: list[str]) -> Column:
        return F.struct(*[F.col(f"{side}.{c}") for c in columns])

    same = of("old", BUSINESS).eqNullSafe(of("new", BUSINESS))
    both = old.join(new, F.col("_old_key") == F.col("_new_key"), "full").where(~F.col("old").eqNullSafe(F.col("new")))
    return both.select(
        F.coalesce("_new_key", "_old_key").alias(KEY),
        F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(~same, "changed").alias("change"),
        utc_date("old.event_ts").alias("old_event_date"), utc_date("new.event_ts").alias("new_event_date"),
        F.col("old.amount_minor").alias("old_amount_minor"), F.col("new.amount_minor").alias("new_amount_minor"),
        F.when(F.col("old").isNotNull(), F.coalesce(utc_date("old.event_ts").cast("string"), F.lit("unknown"))).alias("_old_folder"),
        F.when(F.col("new").isNotNull(), F.coalesce(utc_date("new.event_ts").cast("string"), F.lit("unknown"))).alias("_new_folder"))


def backfill(spark: SparkSession, table_path: str, queue_path: str, set_aside: DataFrame, rebuilt: DataFrame, as_of: str) -> DataFrame:
    """Bring the stored events in line with ``rebuilt`` and return what that added, removed or changed.

    ``set_aside`` has the rows that the refresh left out. Their batches are queued as late deliveries, and done once the
    events are stored.
    """
    requests = late_requests(set_aside, as_of).checkpoint(eager=True)
    append_new(spark, queue_path, requests, "replay_id")
    changes = differences(stored_events(spark, table_path).drop("event_date"), rebuilt).checkpoint(eager=True)
    # One row per calendar day at most.
    folders = [row[0] for row in changes.select(F.explode(F.array_compact(F.array("_old_folder", "_new_folder")))).distinct().collect()]
    if folders:
        replace_dates(spark, table_path, rebuilt.withColumn("event_date", event_date()).where(F.col("event_date").isin(folders)), folders)
    still_open = open_replays(read_ledger(spark, queue_path)).select("replay_id")
    done = requests.join(still_open, "replay_id", "left_semi").withColumns(
        {"replay_status": F.lit("DONE"), "replay_completed_at": parse_utc(F.lit(as_of))})
    append_evolving(spark, queue_path, done.checkpoint(eager=True))
    return changes.where("change is not null").drop("_old_folder", "_new_folder")
