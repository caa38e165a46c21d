"""Landing NDJSON deliveries as raw envelope batches in the partitioned lake.

A delivery file ``landing/<feed>/<batch>.ndjson`` is one batch. Each non-empty line
becomes one envelope row; lines that are not JSON objects, error records and records
whose time does not parse are kept, quarantined, with their text. Batches are written
aside in one distributed job and then swapped into place directory by directory, so a
failed write leaves the old batch readable and a rerun replaces a batch whole.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake import feeds
from paylake.functions import canonical_json, format_iso, parse_utc
from paylake.sources.raw import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA, path_exists

# <anything>/<feed>/<batch>.ndjson
DELIVERY_NAME = r"([^/]+)/([^/]+)\.ndjson$"
# Batch ids become directory names: letters, digits, underscore, dash and dot, not starting with a dot.
BATCH_ID_PATTERN = r"^[A-Za-z0-9_\-][A-Za-z0-9_.\-]*$"
MAX_ROWS_PER_FILE = 100_000
WHITE_SPACE = " \t\n\x0b\x0c\r"
BOM = "﻿"


def _instant(value: str | dt.datetime) -> dt.datetime:
    if isinstance(value, dt.datetime):
        parsed = value
    else:
        parsed = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if parsed.tzinfo is not None:
        parsed = parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return parsed


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """NDJSON files under ``path`` as (file_name, line), each line kept whole, read as UTF-8."""
    lines = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.ndjson").text(path)
    return lines.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))


def _delivery_part(file_name: Column, group: int) -> Column:
    # Searching a whole path tries every folder name, for each line again; only its last two parts count.
    return F.regexp_extract(F.substring_index(file_name, "/", -2), DELIVERY_NAME, group)


def delivery_feed(file_name: Column) -> Column:
    return _delivery_part(file_name, 1)


def delivery_batch(file_name: Column) -> Column:
    return _delivery_part(file_name, 2)


def valid_delivery(file_name: Column) -> Column:
    """Known feed and a batch id that is safe as a directory name."""
    return delivery_feed(file_name).isin(list(feeds.FEED_NAMES)) & delivery_batch(file_name).rlike(BATCH_ID_PATTERN)


def rejected_deliveries(lines: DataFrame) -> DataFrame:
    """Delivery files refused for an unknown feed or an invalid batch id."""
    return lines.where(~valid_delivery(F.col("file_name"))).select("file_name").distinct()


def _nonempty(c: Column) -> Column:
    return F.when(F.length(c) > 0, c)


def envelope_lines(lines: DataFrame, loaded_at: str | dt.datetime) -> DataFrame:
    """Delivered lines as the eleven-column raw envelope; one row per non-empty line.

    Feed and batch come from the file name, whatever the record says.
    """
    loaded = _instant(loaded_at)
    loaded_text = format_iso(F.lit(loaded))
    text = F.btrim(F.regexp_replace(F.col("line"), f"^{BOM}", ""), F.lit(WHITE_SPACE))
    prepared = lines.where(valid_delivery(F.col("file_name"))).select(
        delivery_feed(F.col("file_name")).alias("source_endpoint"),
        delivery_batch(F.col("file_name")).alias("ingestion_batch_id"),
        "line",
        text.alias("_text"),
    ).where(F.length("_text") > 0)
    fields = ["event_ts", "updated_at", "arrived_at", "payload_hash"]
    # JSON functions stop after the first value of a line. A line that holds more than one record, or text
    # behind it, is no record: as the content of an array it has another length than 1, or none. A number behind
    # the line must count as well, or the line closes the array itself.
    def length_with(end: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), F.col("_text"), F.lit(end)))

    whole = (length_with("]") == 1) & (length_with(",0]") == 2)
    parsed = prepared.withColumn("_record", F.when(whole, F.col("_text"))).select(
        "*",
        F.json_object_keys("_record").alias("_keys"),
        F.json_tuple("_record", *fields).alias(*[f"_r_{f}" for f in fields]),
    )
    is_object = F.col("_keys").isNotNull()
    has_error = F.coalesce(F.array_contains("_keys", F.lit("error")), F.lit(False))
    chosen_text = F.coalesce(_nonempty(F.col("_r_event_ts")), _nonempty(F.col("_r_updated_at")),
                             _nonempty(F.col("_r_arrived_at")))
    chosen = F.when(chosen_text.isNull(), F.lit(loaded)).otherwise(parse_utc(chosen_text))
    quarantined = ~is_object | has_error | chosen.isNull()
    arrived_text = _nonempty(F.col("_r_arrived_at"))
    quarantine_time = F.coalesce(parse_utc(arrived_text), F.lit(loaded))
    event_time = F.when(quarantined, quarantine_time).otherwise(chosen)
    payload = F.when(is_object, F.coalesce(canonical_json("_text"), F.col("_text"))).otherwise(F.col("line"))
    envelope = parsed.select(
        "ingestion_batch_id",
        "source_endpoint",
        format_iso(event_time).alias("event_ts"),
        F.coalesce(arrived_text, loaded_text).alias("arrived_at"),
        F.coalesce(_nonempty(F.col("_r_payload_hash")), F.md5(F.col("line"))).alias("payload_hash"),
        F.when(quarantined, "QUARANTINED").otherwise("LOADED").alias("load_status"),
        quarantined.alias("is_malformed"),
        payload.alias("raw_payload"),
        loaded_text.alias("loaded_at"),
        F.date_format(event_time, "yyyy-MM-dd").alias("partition_date"),
        F.date_format(event_time, "HH").alias("partition_hour"),
    )
    return envelope.select(*ENVELOPE_COLUMNS)


# Writing and swapping batches ----------------------------------------------------------------
def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def _delete(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created (its staging area); never a caller's data."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def feed_root(lake_root: str, feed_name: str) -> str:
    return f"{lake_root.rstrip('/')}/{feeds.feed(feed_name).raw_table}"


def batch_dir(lake_root: str, feed_name: str, batch_id: str) -> str:
    return f"{feed_root(lake_root, feed_name)}/ingestion_batch_id={batch_id}"


def delivered_batches(lines: DataFrame) -> list[tuple[str, str]]:
    """(feed, batch) of every valid delivery file among the lines, whatever the lines hold."""
    name = F.col("file_name")
    rows = lines.where(valid_delivery(name)).select(delivery_feed(name).alias("f"), delivery_batch(name).alias("b")).distinct()
    return [(r.f, r.b) for r in rows.collect()]


def write_batches(spark: SparkSession, envelope: DataFrame, lake_root: str, max_rows_per_file: int = MAX_ROWS_PER_FILE,
                  delivered: Sequence[tuple[str, str]] = ()) -> list[tuple[str, str]]:
    """Write envelope rows and replace each (feed, batch) they contain as a whole.

    ``delivered`` names batches that are replaced even if they have no rows any more.

    The rows are written once, partitioned by feed, batch, date and hour, into a
    hidden staging folder of this run. Only after that write succeeds is each batch
    directory swapped in: the old one is moved aside into the hidden
    ``_replaced/<run>`` folder, which readers skip and which is kept for recovery or
    cleanup by its owner, and the new one is moved in. Other batches are never
    touched. Only this run's own staging folder is removed. Returns the replaced
    batches.
    """
    lake_root = lake_root.rstrip("/")
    run = uuid.uuid4().hex
    staging = f"{lake_root}/_staging/{run}"
    replaced_root = f"{lake_root}/_replaced/{run}"
    (
        envelope.withColumn("_feed", F.col("source_endpoint"))
        # Rows of one hour folder come together, but a large folder is still written by several tasks.
        .hint("rebalance", "_feed", "ingestion_batch_id", "partition_date", "partition_hour")
        .write.mode("error")
        .option("compression", "zstd")
        .option("maxRecordsPerFile", max_rows_per_file)
        .partitionBy("_feed", "ingestion_batch_id", "partition_date", "partition_hour")
        .parquet(staging)
    )
    replaced = []
    for feed_dir in _list_dirs(spark, staging):
        if not feed_dir.startswith("_feed="):
            continue
        feed_name = feed_dir[len("_feed="):]
        for part in _list_dirs(spark, f"{staging}/{feed_dir}"):
            batch_id = part[len("ingestion_batch_id="):]
            target = batch_dir(lake_root, feed_name, batch_id)
            if path_exists(spark, target):
                _rename(spark, target, f"{replaced_root}/{feed_name}/{part}")
            _rename(spark, f"{staging}/{feed_dir}/{part}", target)
            replaced.append((feed_name, batch_id))
    for feed_name, batch_id in sorted(set(delivered) - set(replaced)):
        target = batch_dir(lake_root, feed_name, batch_id)
        if path_exists(spark, target):
            _rename(spark, target, f"{replaced_root}/{feed_name}/ingestion_batch_id={batch_id}")
        replaced.append((feed_name, batch_id))
    _delete(spark, staging)
    return replaced


def landed_batches(spark: SparkSession, lake_root: str, feed_name: str) -> list[str]:
    """Every batch of a feed that has landed, by its manifest; empty ones included."""
    folders = _list_dirs(spark, f"{lake_root.rstrip('/')}/_manifests/_feed={feed_name}")
    return sorted(name.removeprefix("_batch=") for name in folders if name.startswith("_batch="))


def read_lake_feed(spark: SparkSession, lake_root: str, feed_name: str) -> DataFrame:
    """Stored envelope rows of one feed of a partitioned lake (empty when never loaded)."""
    root = feed_root(lake_root, feed_name)
    if not path_exists(spark, root):
        return spark.createDataFrame([], ENVELOPE_SCHEMA)
    return spark.read.schema(ENVELOPE_SCHEMA).option("basePath", root).parquet(root).select(*ENVELOPE_COLUMNS)


def read_lake(spark: SparkSession, lake_root: str) -> DataFrame:
    """Stored envelope rows of every feed of a partitioned lake."""
    frames = [read_lake_feed(spark, lake_root, name) for name in feeds.FEED_NAMES]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def write_manifests(counts: DataFrame, lake_root: str) -> None:
    """One JSON manifest per feed and batch, overwritten when the batch is reloaded."""
    (
        counts.withColumn("_feed", F.col("source_endpoint")).withColumn("_batch", F.col("ingestion_batch_id"))
        .repartition("_feed", "_batch")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("_feed", "_batch")
        .json(f"{lake_root.rstrip('/')}/_manifests")
    )


def land(spark: SparkSession, lines: DataFrame, lake_root: str, loaded_at: str | dt.datetime,
         max_rows_per_file: int = MAX_ROWS_PER_FILE) -> list[tuple[str, str]]:
    """Land delivered lines: envelope, write and swap batches, then write their manifests.

    Each line is parsed once and kept on disk until its manifest is written. Manifests are counted
    from there, so the many small hour files of a batch are not listed and read again.
    """
    from paylake.plans.observability import lake_batch_counts

    envelope = envelope_lines(lines, loaded_at).persist(StorageLevel.DISK_ONLY)
    try:
        replaced = write_batches(spark, envelope, lake_root, max_rows_per_file, delivered_batches(lines))
        if replaced:
            counts = lake_batch_counts(envelope)
            batches = spark.createDataFrame(replaced, "source_endpoint string, ingestion_batch_id string")
            # A batch that is empty now gets a manifest of zeros.
            write_manifests(batches.join(counts, ["source_endpoint", "ingestion_batch_id"], "left").na.fill(0).select(counts.columns), lake_root)
    finally:
        envelope.unpersist()
    return replaced


def batch_file_stats(spark: SparkSession, lake_root: str, chunk_rows: int = MAX_ROWS_PER_FILE) -> DataFrame:
    """Per landed batch: Parquet file count, path relative to the lake, storage path and chunk size."""
    lake_root = lake_root.rstrip("/")
    frames = []
    for name in feeds.FEED_NAMES:
        root = feed_root(lake_root, name)
        if not path_exists(spark, root):
            continue
        stored = spark.read.schema(ENVELOPE_SCHEMA).option("basePath", root).parquet(root)
        relative = F.concat(F.lit(f"{feeds.feed(name).raw_table}/ingestion_batch_id="), F.col("ingestion_batch_id"))
        frames.append(stored.groupBy("ingestion_batch_id").agg(
            F.countDistinct(F.col("_metadata.file_path")).alias("file_count"),
            F.count(F.lit(1)).alias("rows"),
        ).select(
            F.lit(name).alias("source_endpoint"), "ingestion_batch_id", "file_count", "rows",
            relative.alias("relative_path"),
            F.concat(F.lit(lake_root + "/"), relative).alias("storage_path"),
            F.lit(chunk_rows).cast("bigint").alias("chunk_rows"),
        ))
    if not frames:
        return spark.createDataFrame([], "source_endpoint string, ingestion_batch_id string, file_count bigint, "
                                         "rows bigint, relative_path string, storage_path string, chunk_rows bigint")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


# Lineage for records delivered without it ------------------------------------------------------
def default_batch_id(feed_name: str, window_start: str | dt.datetime) -> str:
    """``<feed>_<yyyyMMddHHmmss>`` of the delivery window's start, in UTC."""
    return f"{feeds.feed(feed_name).name}_{_instant(window_start).strftime('%Y%m%d%H%M%S')}"


def stamp_lineage(records: DataFrame, feed_name: str, batch_id: str | None, arrived_at: str | dt.datetime,
                  business_columns: list[str] | None = None) -> DataFrame:
    """Fill in feed, batch id, arrival time and payload hash where records lack them.

    Existing values are kept. The hash covers the business columns as key-sorted JSON,
    so the order of the columns does not change it.
    """
    from paylake.functions import payload_hash as hash_of

    spec = feeds.feed(feed_name)
    arrived = _instant(arrived_at)
    batch = batch_id or default_batch_id(feed_name, arrived)
    business = business_columns or [c for c in records.columns if c not in (
        "source_endpoint", "ingestion_batch_id", "payload_hash", "arrived_at", "is_late_arrival")]

    def present(name: str, fallback) -> F.Column:
        return F.coalesce(F.col(name), fallback) if name in records.columns else fallback

    return records.select(
        *[c for c in records.columns if c not in ("source_endpoint", "ingestion_batch_id", "arrived_at",
                                                   "payload_hash")],
        present("source_endpoint", F.lit(spec.name)).alias("source_endpoint"),
        present("ingestion_batch_id", F.lit(batch)).alias("ingestion_batch_id"),
        present("arrived_at", format_iso(F.lit(arrived))).alias("arrived_at"),
        present("payload_hash", hash_of(*business)).alias("payload_hash"),
    )


def flag_late(records: DataFrame, batch_start: str | dt.datetime, time_column: str = "event_ts") -> DataFrame:
    """Set ``is_late_arrival`` when the record's time is strictly before the batch window's start."""
    start = _instant(batch_start)
    return records.withColumn("is_late_arrival", F.coalesce(parse_utc(time_column) < F.lit(start), F.lit(False)))
