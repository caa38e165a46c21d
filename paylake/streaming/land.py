"""Landing NDJSON delivery files as they arrive, one replaceable batch per file."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paylake.sources import landing
from paylake.streaming.common import run_until_done


def read_delivery_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Delivery files as a stream of (file_name, line); a file is never split across micro-batches."""
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true").option(
        "pathGlobFilter", "*.ndjson")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(landing_dir).select(F.col("_metadata.file_path").alias("file_name"),
                                           F.col("value").alias("line"))


def start_landing(spark: SparkSession, landing_dir: str, lake_root: str, checkpoint: str,
                  loaded_at: str | dt.datetime, files_per_trigger: int | None = None) -> StreamingQuery:
    """Land every available delivery file, then stop.

    Each micro-batch replaces the batches of its files whole and writes their
    manifests, so a micro-batch replayed after a failure lands the same rows again;
    the checkpoint makes sure no file is landed twice across restarts or skipped.
    """
    def land_micro_batch(batch: DataFrame, epoch_id: int) -> None:
        landing.land(batch.sparkSession, batch, lake_root, loaded_at)

    stream = read_delivery_stream(spark, landing_dir, files_per_trigger)
    return (stream.writeStream.foreachBatch(land_micro_batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def land_stream(spark: SparkSession, landing_dir: str, lake_root: str, checkpoint: str,
                loaded_at: str | dt.datetime, files_per_trigger: int | None = None) -> DataFrame:
    """Run the landing stream to completion and return the stored envelope rows."""
    run_until_done(start_landing(spark, landing_dir, lake_root, checkpoint, loaded_at, files_per_trigger))
    return landing.read_lake(spark, lake_root)
