"""Daily payment totals kept current while payment events stream in.

A revision replaces the earlier version of its event in the totals, and late rows
update their own day however late they are. Every micro-batch stores the latest
version that it holds of each payment event, and compares it with the version that
counted before. Where the new one wins, it takes the old version off its group and
adds the new one to its own. These deltas, summed per (day, currency, status), are
written under the micro-batch's epoch, so replays overwrite themselves; the
published totals are the sum of all deltas, a table that grows with days and
groups, not with events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paylake import feeds
from paylake.functions import utc_date
from paylake.operators.latest import descending, latest_per_key
from paylake.operators.staging import parse_versions
from paylake.streaming.common import earlier_epochs, read_envelope_stream, run_until_done, write_epoch

KEY, ORDER = feeds.PAYMENT_EVENTS.key, feeds.PAYMENT_EVENTS.order_columns
GROUP = ["event_date", "currency_code", "payment_status"]
AMOUNTS = ["amount_minor", "fee_minor"]


def _latest(versions: DataFrame) -> DataFrame:
    return latest_per_key(versions, [KEY], descending(ORDER))


def _delta(version: Column, sign: int) -> Column:
    """What a version adds to its group, or takes off it."""
    counted = [F.lit(sign).cast("bigint").alias("events")]
    for amount, values in zip(AMOUNTS, ("amount_values", "fee_values")):
        counted += [(F.coalesce(version[amount], F.lit(0)) * sign).alias(amount), F.when(version[amount].isNull(), 0).otherwise(sign).cast("bigint").alias(values)]
    return F.struct(*[version[c].alias(c) for c in GROUP], *counted)


def version_deltas(fresh: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Retractions and additions where ``fresh`` versions, one per event, win over the ``stored`` ones."""
    columns = F.struct(*GROUP, *AMOUNTS)
    new = fresh.select(KEY, F.struct(*ORDER).alias("new_rank"), columns.alias("new"))
    if stored is None:
        return new.select(F.inline(F.array(_delta(F.col("new"), 1))))
    old = _latest(stored.join(fresh.select(KEY), KEY, "left_semi")).select(KEY, F.struct(*ORDER).alias("old_rank"), columns.alias("old"))
    # NULL is lower than any value, as in the staged order.
    won = new.join(old, KEY, "left").where(F.col("old_rank").isNull() | (F.col("new_rank") > F.col("old_rank")))
    return won.select(F.inline(F.when(F.col("old_rank").isNull(), F.array(_delta(F.col("new"), 1))).otherwise(
        F.array(_delta(F.col("old"), -1), _delta(F.col("new"), 1)))))


def published_totals(spark: SparkSession, deltas_path: str) -> DataFrame:
    """Current totals: the sum of every micro-batch's deltas, empty groups dropped."""
    deltas = spark.read.parquet(deltas_path)
    summed = deltas.groupBy("event_date", "currency_code", "payment_status").agg(
        F.sum("events").alias("events"), F.sum("amount_minor").alias("_amount"),
        F.sum("amount_values").alias("_amount_n"), F.sum("fee_minor").alias("_fee"),
        F.sum("fee_values").alias("_fee_n"))
    return summed.where(F.col("events") != 0).select(
        "event_date", "currency_code", "payment_status", F.col("events").cast("bigint").alias("events"),
        F.when(F.col("_amount_n") > 0, F.col("_amount")).cast("bigint").alias("amount_minor"),
        F.when(F.col("_fee_n") > 0, F.col("_fee")).cast("bigint").alias("fee_minor"),
    )


def start_totals(spark: SparkSession, source: str, deltas_path: str, checkpoint: str,
                 files_per_trigger: int | None = None) -> StreamingQuery:
    """Count what has arrived since the last run, then stop. Versions are kept in a hidden folder beside the deltas."""
    kept = f"{deltas_path.rstrip('/')}/_kept/versions"

    def publish(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        versions = parse_versions(batch, feeds.PAYMENT_EVENTS).withColumn("event_date", utc_date("event_ts"))
        write_epoch(_latest(versions.select(KEY, *ORDER, *GROUP, *AMOUNTS)), kept, epoch_id)
        deltas = version_deltas(session.read.parquet(f"{kept}/epoch={epoch_id}"), earlier_epochs(session, kept, epoch_id))
        write_epoch(deltas.groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in deltas.columns if c not in GROUP]), deltas_path, epoch_id)

    stream = read_envelope_stream(spark, source, files_per_trigger)
    return (stream.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def totals_stream(spark: SparkSession, source: str, deltas_path: str, checkpoint: str,
                  files_per_trigger: int | None = None) -> DataFrame:
    """Run the totals stream to completion and return the published totals."""
    run_until_done(start_totals(spark, source, deltas_path, checkpoint, files_per_trigger))
    return published_totals(spark, deltas_path)
