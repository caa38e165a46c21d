"""Alerts on payments that were authorised although a risk check had declined them, from two live feeds.

Payment and risk events arrive in any order. Every micro-batch appends its versions of both to a log and works out the
alerts of the payments it touched, those that a revision moved an event away from included. Compared with the alerts
published before, it writes what is new or changed, and withdraws what no longer holds. Readers take the newest entry of
each payment event. An epoch that is replayed after a failure writes the same entries again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paylake import feeds
from paylake.functions import whole_seconds_between
from paylake.operators.latest import descending, latest_per_key
from paylake.operators.staging import parse_versions
from paylake.streaming.common import earlier_epochs, read_envelope_stream, run_until_done, write_epoch

EVENT_COLUMNS = ["payment_event_id", "payment_id", "card_id", "merchant_id", "currency_code", "amount_minor", "event_ts"]
# What the logs keep of each version, besides the columns that order versions.
LOGGED = {"payment_events": [*EVENT_COLUMNS, "payment_status"],
          "risk_events": ["risk_event_id", "payment_id", "event_ts", "decision", "risk_reason", "risk_score"]}
ALERT_COLUMNS = [*EVENT_COLUMNS, "risk_event_id", "risk_reason", "risk_score", "declines", "seconds_after_decline"]


def declined_authorizations(events: DataFrame, checks: DataFrame) -> DataFrame:
    """One row per authorised event of ``events`` with declining risk checks of its payment at or before its time.

    Each check meets each event of its payment at most once; a payment has a handful of both.
    """
    authorized = events.where("payment_status = 'authorized'").select(*EVENT_COLUMNS)
    declining = checks.where("decision = 'decline'").select(
        F.col("payment_id").alias("_payment"), F.struct(F.col("event_ts").alias("at"), "risk_event_id", "risk_reason", "risk_score").alias("check"))
    met = authorized.join(declining, (F.col("payment_id") == F.col("_payment")) & (F.col("check.at") <= F.col("event_ts")))
    found = met.groupBy(*EVENT_COLUMNS).agg(F.max("check").alias("check"), F.count("*").alias("declines"))
    return found.select(*EVENT_COLUMNS, "check.risk_event_id", "check.risk_reason", "check.risk_score", "declines",
                        whole_seconds_between("check.at", "event_ts").alias("seconds_after_decline"))


def current_alerts(spark: SparkSession, home: str, before: int | None = None) -> DataFrame:
    """The alerts that hold now, or held before an epoch."""
    entries = spark.read.parquet(f"{home}/alerts")
    entries = entries if before is None else entries.where(F.col("epoch") < before)
    return latest_per_key(entries, ["payment_event_id"], [F.col("epoch").desc()]).where("NOT withdrawn").select(*ALERT_COLUMNS)


def _publish(batch: DataFrame, home: str, epoch: int) -> None:
    """Log a micro-batch's versions and write the alerts that they change."""
    spark, touched, current = batch.sparkSession, [], {}
    for name, columns in LOGGED.items():
        versions = parse_versions(batch.where(F.col("source_endpoint") == name), feeds.feed(name))
        write_epoch(versions.select(*dict.fromkeys([*columns, *feeds.feed(name).order_columns])), f"{home}/{name}", epoch)
    if earlier_epochs(spark, f"{home}/alerts", epoch) is None:
        # Nothing came before, so every payment is new.
        events, checks = (latest_per_key(spark.read.parquet(f"{home}/{spec.name}/epoch={epoch}"), [spec.key], descending(spec.order_columns))
                          for spec in (feeds.PAYMENT_EVENTS, feeds.RISK_EVENTS))
        write_epoch(declined_authorizations(events, checks).select(*ALERT_COLUMNS, F.lit(False).alias("withdrawn")), f"{home}/alerts", epoch)
        return
    for spec in (feeds.PAYMENT_EVENTS, feeds.RISK_EVENTS):
        path = f"{home}/{spec.name}"
        log = spark.read.parquet(path).where(F.col("epoch") <= epoch)
        ids = log.where(F.col("epoch") == epoch).select(spec.key).distinct()
        touched.append(log.join(ids, spec.key, "left_semi").select("payment_id"))
        current[spec.name] = log
    payments = reduce(DataFrame.unionByName, touched).where("payment_id IS NOT NULL").distinct().checkpoint(eager=True)
    for spec in (feeds.PAYMENT_EVENTS, feeds.RISK_EVENTS):
        # All versions of an event count, also those with another payment: the latest one decides.
        log = current[spec.name]
        ids = log.join(payments, "payment_id", "left_semi").select(spec.key).distinct()
        current[spec.name] = latest_per_key(log.join(ids, spec.key, "left_semi"), [spec.key], descending(spec.order_columns))
    alerts = declined_authorizations(current["payment_events"], current["risk_events"]).join(payments, "payment_id", "left_semi")

    earlier = current_alerts(spark, home, before=epoch).join(payments, "payment_id", "left_semi").select(F.struct(*ALERT_COLUMNS).alias("old"))
    compared = alerts.select(F.struct(*ALERT_COLUMNS).alias("new")).join(
        earlier, F.col("new.payment_event_id") == F.col("old.payment_event_id"), "full").where(~F.col("new").eqNullSafe(F.col("old")))
    # An event that moved to another payment has its new alert there; its old one is only withdrawn if there is none.
    entries = compared.select(F.coalesce("new", "old").alias("alert"), F.col("new").isNull().alias("withdrawn"))
    write_epoch(entries.select("alert.*", "withdrawn").checkpoint(eager=True), f"{home}/alerts", epoch)


def start_declines(spark: SparkSession, payments: str, risks: str, home: str, files_per_trigger: int | None = None) -> StreamingQuery:
    """Read what both feeds have delivered since the last run, then stop. ``home`` keeps the checkpoint, logs and alerts."""
    home = home.rstrip("/")
    stream = reduce(DataFrame.unionByName, [read_envelope_stream(spark, path, files_per_trigger).withColumn("source_endpoint", F.lit(spec.name))
                                            for path, spec in ((payments, feeds.PAYMENT_EVENTS), (risks, feeds.RISK_EVENTS))])
    return (stream.writeStream.foreachBatch(lambda batch, epoch: _publish(batch, home, epoch))
            .option("checkpointLocation", f"{home}/checkpoint").trigger(availableNow=True).start())


def decline_stream(spark: SparkSession, payments: str, risks: str, home: str, files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream to completion and return the alerts that hold."""
    run_until_done(start_declines(spark, payments, risks, home, files_per_trigger))
    return current_alerts(spark, home.rstrip("/"))
