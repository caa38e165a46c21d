"""The raw envelope on disk and the typed raw view that staging reads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType, TimestampType

from paylake.functions import parse_utc

# Eleven columns per delivered record; times stay ISO text, the payload stays JSON text.
ENVELOPE_SCHEMA = StructType(
    [
        StructField("ingestion_batch_id", StringType()),
        StructField("source_endpoint", StringType()),
        StructField("event_ts", StringType()),
        StructField("arrived_at", StringType()),
        StructField("payload_hash", StringType()),
        StructField("load_status", StringType()),
        StructField("is_malformed", BooleanType()),
        StructField("raw_payload", StringType()),
        StructField("loaded_at", StringType()),
        StructField("partition_date", StringType()),
        StructField("partition_hour", StringType()),
    ]
)
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]
PARTITION_COLUMNS = ["ingestion_batch_id", "partition_date", "partition_hour"]

# The typed ten-column view every staging model starts from.
RAW_VIEW_SCHEMA = StructType(
    [
        StructField("ingestion_batch_id", StringType()),
        StructField("source_endpoint", StringType()),
        StructField("event_ts", TimestampType()),
        StructField("arrived_at", TimestampType()),
        StructField("payload_hash", StringType()),
        StructField("load_status", StringType()),
        StructField("is_malformed", BooleanType()),
        StructField("raw_payload", StringType()),
        StructField("file_name", StringType()),
        StructField("loaded_at", TimestampType()),
    ]
)
RAW_VIEW_COLUMNS = [f.name for f in RAW_VIEW_SCHEMA.fields]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def is_partitioned(spark: SparkSession, path: str) -> bool:
    """Whether a feed is stored in batch folders, as the landing job writes it."""
    return path_exists(spark, path) and any("ingestion_batch_id=" in file for file in spark.read.schema(ENVELOPE_SCHEMA).parquet(path).inputFiles()[:1])


def read_envelope(spark: SparkSession, path: str) -> DataFrame:
    """Raw envelope rows with the source file path as ``file_name``.

    The schema is always given: partition discovery would otherwise turn batch
    ``001`` or hour ``00`` into integers.
    """
    df = spark.read.schema(ENVELOPE_SCHEMA).parquet(path)
    return df.select(*ENVELOPE_COLUMNS, F.col("_metadata.file_path").alias("file_name"))


def empty_envelope(spark: SparkSession) -> DataFrame:
    schema = StructType(ENVELOPE_SCHEMA.fields + [StructField("file_name", StringType())])
    return spark.createDataFrame([], schema)


def filter_partitions(
    envelope: DataFrame, batches: Sequence[str] | None = None, dates: Sequence[str] | None = None
) -> DataFrame:
    """Restrict to some batches or partition dates; both prune directories on a partitioned lake."""
    if batches is not None:
        envelope = envelope.where(F.col("ingestion_batch_id").isin(list(batches)))
    if dates is not None:
        envelope = envelope.where(F.col("partition_date").isin(list(dates)))
    return envelope


def typed_times(envelope: DataFrame) -> list[Column]:
    return [
        parse_utc("event_ts").alias("event_ts"),
        parse_utc("arrived_at").alias("arrived_at"),
        parse_utc("loaded_at").alias("loaded_at"),
    ]


def raw_view(envelope: DataFrame) -> DataFrame:
    """Envelope rows as the typed raw view; times become UTC timestamps, text is unchanged."""
    return envelope.select(
        "ingestion_batch_id",
        "source_endpoint",
        parse_utc("event_ts").alias("event_ts"),
        parse_utc("arrived_at").alias("arrived_at"),
        "payload_hash",
        "load_status",
        "is_malformed",
        "raw_payload",
        "file_name",
        parse_utc("loaded_at").alias("loaded_at"),
    )


def empty_raw(spark: SparkSession) -> DataFrame:
    """A typed, zero-row raw view for a feed that has never been loaded."""
    return spark.createDataFrame([], RAW_VIEW_SCHEMA)


def scan_raw(
    spark: SparkSession,
    path: str,
    batches: Sequence[str] | None = None,
    dates: Sequence[str] | None = None,
) -> DataFrame:
    """All stored batches of one feed as the typed raw view; duplicates kept.

    A missing path gives the typed empty relation instead of failing.
    """
    if not path_exists(spark, path):
        return empty_raw(spark)
    return raw_view(filter_partitions(read_envelope(spark, path), batches, dates))
