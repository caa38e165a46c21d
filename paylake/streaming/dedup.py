"""Dropping repeated deliveries from a feed read as a stream, with bounded state.

Copies of a delivery share their arrival time. The stream remembers the hashes of recent arrivals only, up to
``horizon`` behind the newest arrival read so far. A delivery from further back, or one whose arrival time does not
parse, is looked up in the stored result instead, among the rows that arrived on the same day. So every payload is kept
once, whatever the order of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paylake.functions import parse_utc
from paylake.sources.raw import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA, path_exists
from paylake.streaming.common import read_envelope_stream, run_until_done, write_epoch

# How a stored row was judged: by the stream's state, against the stored rows, or not yet.
IN_TIME, LATE, TO_CHECK = "in_time", "late", "to_check"
STORED = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in ENVELOPE_SCHEMA.fields)}, epoch bigint, judged string, arrived_on string"


def read_kept(spark: SparkSession, sink: str) -> DataFrame:
    """The deliveries kept so far."""
    return _stored(spark, sink).where(F.col("judged") != TO_CHECK).select(*ENVELOPE_COLUMNS)


def _stored(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema(STORED).option("basePath", f"{sink}/rows").parquet(f"{sink}/rows")


def _marked(stream: DataFrame, horizon: str) -> DataFrame:
    """Every row as it came, and once more the first of each recent hash, with ``_first`` true."""
    rows = stream.select(*ENVELOPE_COLUMNS, parse_utc("arrived_at").alias("_arrived"))
    hashed = ~F.col("is_malformed").eqNullSafe(True) & F.col("payload_hash").isNotNull()
    first = rows.where(hashed & F.col("_arrived").isNotNull()).withWatermark("_arrived", horizon).dropDuplicatesWithinWatermark(
        ["source_endpoint", "payload_hash"])
    return first.withColumns({"_hashed": F.lit(True), "_first": F.lit(True)}).unionByName(
        rows.withColumns({"_hashed": hashed, "_first": F.lit(False)}))


def _newest(spark: SparkSession, sink: str, epoch: int):
    """The newest arrival read before an epoch, or None."""
    path = f"{sink}/newest/epoch={epoch - 1}"
    return spark.read.schema("newest timestamp").parquet(path).agg(F.max("newest")).first()[0] if path_exists(spark, path) else None


def _keep_epoch(batch: DataFrame, sink: str, epoch: int, horizon: str) -> None:
    """Store a micro-batch's rows; repeating it stores the same rows again."""
    spark, rows = batch.sparkSession, f"{sink}/rows"
    before = F.lit(_newest(spark, sink, epoch)).cast("timestamp")
    # The stream forgets at the same moment; a missing arrival time is never recent.
    recent = F.coalesce(F.col("_arrived") > before - F.expr(f"interval {horizon}"), F.col("_arrived").isNotNull() & before.isNull())
    judged = F.when(~F.col("_hashed"), IN_TIME).when(recent & F.col("_first"), IN_TIME).when(~recent & ~F.col("_first"), TO_CHECK)
    arrived_on = F.coalesce(F.to_date("_arrived").cast("string"), F.lit("unknown"))
    read = Observation()
    kept = batch.observe(read, F.max("_arrived").alias("newest")).withColumns({"judged": judged, "arrived_on": arrived_on}).where("judged is not null")
    kept.select(*ENVELOPE_COLUMNS, "judged", "arrived_on").hint("rebalance", "judged", "arrived_on").write.mode("overwrite").partitionBy("judged", "arrived_on").parquet(f"{rows}/epoch={epoch}")

    stored = _stored(spark, sink)
    to_check = stored.where((F.col("epoch") == epoch) & (F.col("judged") == TO_CHECK))
    days = [row.arrived_on for row in to_check.select("arrived_on").distinct().collect()]
    if days:
        key = ["arrived_on", "source_endpoint", "payload_hash"]
        hashed = ~F.col("is_malformed").eqNullSafe(True)
        known = stored.where((F.col("epoch") < epoch) & (F.col("judged") != TO_CHECK) & F.col("arrived_on").isin(days) & hashed).select(*key)
        missing = to_check.dropDuplicates(key).join(known.hint("merge"), key, "left_anti")
        missing.select(*ENVELOPE_COLUMNS, "arrived_on").hint("rebalance", "arrived_on").write.mode("overwrite").partitionBy("arrived_on").parquet(f"{rows}/epoch={epoch}/judged={LATE}")
    newest = spark.range(1).select(F.greatest(F.lit(read.get["newest"]).cast("timestamp"), before).alias("newest"))
    write_epoch(newest, f"{sink}/newest", epoch)


def start_dedup(spark: SparkSession, source: str, sink: str, checkpoint: str, horizon: str = "4 days",
                files_per_trigger: int | None = None) -> StreamingQuery:
    """Judge all available deliveries, then stop. Malformed rows and rows without a hash are all kept."""
    sink = sink.rstrip("/")
    stream = _marked(read_envelope_stream(spark, source, files_per_trigger), horizon)
    return (stream.writeStream.foreachBatch(lambda batch, epoch: _keep_epoch(batch, sink, epoch, horizon))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def dedup_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, horizon: str = "4 days",
                 files_per_trigger: int | None = None) -> DataFrame:
    """Run the dedup stream to completion and return the kept rows."""
    run_until_done(start_dedup(spark, source, sink, checkpoint, horizon, files_per_trigger))
    return read_kept(spark, sink)
