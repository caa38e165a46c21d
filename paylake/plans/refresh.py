"""Incremental refresh of staged payment events from a newly delivered batch."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake import feeds
from paylake.functions import utc_date
from paylake.operators.latest import descending, latest_per_key
from paylake.operators.staging import parse_versions
from paylake.session import checkpoint_root
from paylake.sources import landing
from paylake.sources.raw import path_exists


def _instant(value: str) -> dt.datetime:
    parsed = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    return parsed.astimezone(dt.timezone.utc).replace(tzinfo=None) if parsed.tzinfo else parsed


def new_payment_lines(lines: DataFrame, stored_envelope: DataFrame) -> DataFrame:
    """Payment event delivery files whose batch is not stored yet."""
    name = F.col("file_name")
    stored = stored_envelope.select(F.col("ingestion_batch_id").alias("_stored")).distinct()
    fresh = lines.where(landing.valid_delivery(name) & (landing.delivery_feed(name) == F.lit("payment_events")))
    return fresh.join(stored, landing.delivery_batch(name) == F.col("_stored"), "left_anti")


def landed_versions(lines: DataFrame, loaded_at: str) -> DataFrame:
    """Delivered lines landed as envelope rows and parsed like the staged model.

    The source file of each row is its delivery file.
    """
    envelope = landing.envelope_lines(lines.select("file_name", "line"), loaded_at)
    with_file = envelope.withColumn("file_name", F.concat(
        F.lit("landing/"), F.col("source_endpoint"), F.lit("/"), F.col("ingestion_batch_id"), F.lit(".ndjson")))
    return parse_versions(with_file, feeds.PAYMENT_EVENTS)


def split_by_grace(versions: DataFrame, batch_start: str, grace_days: int) -> tuple[DataFrame, DataFrame]:
    """(accepted, set aside): rows dated on or after the batch start's date minus the grace.

    A NULL event time counts as within the grace.
    """
    earliest = _instant(batch_start).date() - dt.timedelta(days=grace_days)
    in_grace = F.col("event_ts").isNull() | (utc_date("event_ts") >= F.lit(earliest))
    return versions.where(in_grace), versions.where(~in_grace)


def merge_staged(current: DataFrame, accepted: DataFrame) -> DataFrame:
    """One row per payment_event_id over current and accepted rows, as a full rebuild would give."""
    spec = feeds.PAYMENT_EVENTS
    return latest_per_key(current.unionByName(accepted), [spec.key], descending(spec.order_columns))


def _write_dates(rows: DataFrame, path: str) -> None:
    """Write rows by event date. Those of one date come together, or every task would write a file for every date."""
    rows.hint("rebalance", "event_date").write.partitionBy("event_date").parquet(path)


def replace_dates(spark: SparkSession, table_path: str, rows: DataFrame, dates: list[str]) -> None:
    """Store ``rows`` as the whole content of these event dates.

    They are written aside and swapped in date by date. What was there moves into the hidden ``_replaced/<run>`` folder.
    """
    table, run = table_path.rstrip("/"), uuid.uuid4().hex
    staging = f"{table}/_staging_{run}"
    _write_dates(rows, staging)
    for day in dates:
        target, written = f"{table}/event_date={day}", f"{staging}/event_date={day}"
        if path_exists(spark, target):
            landing._rename(spark, target, f"{table}/_replaced/{run}/event_date={day}")
        if path_exists(spark, written):
            landing._rename(spark, written, target)
    landing._delete(spark, staging)


def event_date() -> Column:
    """The folder that a staged event is stored in."""
    return F.coalesce(utc_date("event_ts").cast("string"), F.lit("unknown"))


def stored_events(spark: SparkSession, table_path: str) -> DataFrame:
    """The staged events of a table stored by event date."""
    stored = spark.read.option("basePath", table_path).parquet(table_path)
    return stored.withColumn("event_date", F.col("event_date").cast("string"))


def refresh_stored(spark: SparkSession, table_path: str, accepted: DataFrame) -> list[str]:
    """Merge accepted rows into a staged table stored by event_date, rewriting only the
    dates the merge touches: dates of the new winners and of the versions they replace.

    New date folders are written aside and swapped in, so a failed write leaves the
    table as it was; replaced date folders are moved into the hidden
    ``_replaced/<run>`` folder, which readers skip. Rerunning with the same rows
    rewrites the same dates to the same content. Returns the rewritten dates.
    """
    spec = feeds.PAYMENT_EVENTS
    key = spec.key
    stored = stored_events(spark, table_path) if path_exists(spark, table_path) else None
    incoming = accepted.withColumn("event_date", event_date())
    if stored is None:
        winners = latest_per_key(incoming, [key], descending(spec.order_columns))
        _write_dates(winners, table_path)
        return [r.event_date for r in stored_events(spark, table_path).select("event_date").distinct().collect()]
    checkpoint_root(spark)
    keys = incoming.select(F.col(key).alias("_k")).distinct()
    old = stored.join(keys, F.col(key) == F.col("_k"), "left_semi")
    winners = latest_per_key(old.unionByName(incoming), [key], descending(spec.order_columns)).checkpoint(eager=True)
    touched = [r.event_date for r in old.select("event_date").union(winners.select("event_date")).distinct().collect()]
    kept = stored.where(F.col("event_date").isin(touched)).join(keys, F.col(key) == F.col("_k"), "left_anti")
    rewritten = kept.unionByName(winners.where(F.col("event_date").isin(touched)))
    replace_dates(spark, table_path, rewritten, touched)
    return touched
