"""Card velocity features maintained from a stream of payment event deliveries.

Every micro-batch appends its parsed versions to a version log (one epoch folder
per micro-batch, so replays overwrite themselves). An event that is new, late or
revised changes its own features, those of its card's events in the 24 hours after it,
and the time since the previous event of the next one. The same holds for the place it
was moved away from. Only these rows are written again. Readers take, per
payment_event_id, the row of the newest epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paylake import feeds
from paylake.functions import epoch_micros
from paylake.operators.latest import descending, latest_per_key
from paylake.operators.staging import parse_versions
from paylake.operators.velocity import MICROS_PER_DAY, with_card_velocity
from paylake.streaming.common import earlier_epochs, read_envelope_stream, run_until_done, write_epoch

FEATURES = ["payment_event_id", "card_id", "event_ts", "card_events_1h", "card_events_24h", "seconds_since_prev"]


def changed_features(stored: DataFrame | None, new: DataFrame) -> DataFrame:
    """The features that the ``new`` versions change, given the versions ``stored`` before, if there are any."""
    order = descending(feeds.PAYMENT_EVENTS.order_columns)
    if stored is None:
        return with_card_velocity(latest_per_key(new, ["payment_event_id"], order), "card_id", "event_ts", None, FEATURES[:3]).select(*FEATURES)
    ids = new.select("payment_event_id").distinct()
    winners = latest_per_key(stored.join(ids, "payment_event_id", "left_semi").withColumn("_new", F.lit(False)).unionByName(
        new.withColumn("_new", F.lit(True))), ["payment_event_id"], order)
    replacing = winners.where("_new").select("payment_event_id", "card_id", "event_ts")
    replaced = latest_per_key(stored.join(replacing, "payment_event_id", "left_semi"), ["payment_event_id"], order)
    # Where events appear or disappear on a card's time line.
    places = replacing.select("card_id", "event_ts").unionByName(replaced.select("card_id", "event_ts")).where(
        "card_id IS NOT NULL AND event_ts IS NOT NULL").distinct()

    cards = places.select("card_id").distinct()
    on_cards = stored.unionByName(new).join(stored.unionByName(new).join(cards, "card_id", "left_semi").select("payment_event_id").distinct(),
                                            "payment_event_id", "left_semi")
    current = latest_per_key(on_cards, ["payment_event_id"], order).join(cards, "card_id", "left_semi")
    earlier = Window.partitionBy("card_id").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    line = current.select("payment_event_id", "card_id", "event_ts", F.lit(False).alias("_place")).unionByName(
        places.select(F.lit(None).cast("string").alias("payment_event_id"), "card_id", "event_ts", F.lit(True).alias("_place"))).withColumn(
            "_t", epoch_micros("event_ts"))
    reached = line.select("payment_event_id", "_place", "_t", F.max(F.when(F.col("_place"), F.col("_t"))).over(earlier).alias("_last"),
                          F.max(F.when(~F.col("_place"), F.col("_t"))).over(earlier).alias("_previous")).where(
        ~F.col("_place") & ((F.col("_t") - F.col("_last") <= MICROS_PER_DAY) | (F.col("_last") >= F.coalesce("_previous", "_last"))))
    changed = reached.select("payment_event_id").unionByName(replacing.select("payment_event_id")).distinct()

    without_place = replacing.where("card_id IS NULL OR event_ts IS NULL").select(*FEATURES[:3])
    located = current.where("event_ts IS NOT NULL").select(*FEATURES[:3])
    features = with_card_velocity(located.unionByName(without_place), "card_id", "event_ts", None, FEATURES[:3])
    return features.join(changed, "payment_event_id", "left_semi").select(*FEATURES)


def start_velocity(spark: SparkSession, source: str, log_path: str, features_path: str, checkpoint: str,
                   files_per_trigger: int | None = None) -> StreamingQuery:
    spec = feeds.PAYMENT_EVENTS

    def process(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        versions = parse_versions(batch, spec).select("payment_event_id", "card_id", *spec.order_columns)
        write_epoch(versions, log_path, epoch_id)
        features = changed_features(earlier_epochs(session, log_path, epoch_id), session.read.parquet(f"{log_path}/epoch={epoch_id}"))
        write_epoch(features, features_path, epoch_id)

    stream = read_envelope_stream(spark, source, files_per_trigger)
    return (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def current_features(spark: SparkSession, features_path: str) -> DataFrame:
    """Per payment_event_id, the features written by the newest micro-batch."""
    written = spark.read.parquet(features_path)
    newest = Window.partitionBy("payment_event_id").orderBy(F.col("epoch").desc())
    return written.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") == 1).select(*FEATURES)


def velocity_stream(spark: SparkSession, source: str, log_path: str, features_path: str, checkpoint: str,
                    files_per_trigger: int | None = None) -> DataFrame:
    run_until_done(start_velocity(spark, source, log_path, features_path, checkpoint, files_per_trigger))
    return current_features(spark, features_path)
