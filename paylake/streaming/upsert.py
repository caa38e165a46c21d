"""Keeping a current-state entity table up to date from streamed deliveries.

Each micro-batch is staged (latest valid delivery per key within the batch) and
merged into the stored table by key. The table is merge-on-read: every micro-batch
adds its winners as one epoch folder, and readers keep the latest version per key,
so an older version arriving later never overwrites a newer one. ``compact``
rewrites the epochs into a single snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from paylake import feeds
from paylake.operators.latest import descending, latest_per_key
from paylake.operators.staging import stage
from paylake.sources.raw import empty_envelope, path_exists
from paylake.streaming.common import read_envelope_stream, run_until_done, write_epoch


def current_table(spark: SparkSession, table: str, feed_name: str) -> DataFrame:
    """The table's current state: latest version per key over all epochs."""
    spec = feeds.feed(feed_name)
    stored = spark.read.parquet(table).select(*spec.staged_columns)
    return latest_per_key(stored, [spec.key], descending(spec.order_columns))


def start_upsert(spark: SparkSession, source: str, table: str, checkpoint: str, feed_name: str,
                 files_per_trigger: int | None = None) -> StreamingQuery:
    spec = feeds.feed(feed_name)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(stage(batch, spec), table, epoch_id)

    stream = read_envelope_stream(spark, source, files_per_trigger)
    return (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def upsert_stream(spark: SparkSession, source: str, table: str, checkpoint: str, feed_name: str,
                  files_per_trigger: int | None = None) -> DataFrame:
    """Run the upsert stream to completion and return the current table."""
    run_until_done(start_upsert(spark, source, table, checkpoint, feed_name, files_per_trigger))
    if not path_exists(spark, table):
        return stage(empty_envelope(spark), feeds.feed(feed_name))
    return current_table(spark, table, feed_name)


def compact(spark: SparkSession, table: str, snapshot: str, feed_name: str) -> DataFrame:
    """Write the current state as a single snapshot to a new folder and return it."""
    current_table(spark, table, feed_name).write.mode("errorifexists").parquet(snapshot)
    return spark.read.parquet(snapshot)
