"""How reported settled volume changed as late and corrected payment events were loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylake import feeds
from paylake.functions import utc_date
from paylake.operators.staging import VERSIONS_SQL


def settled_volume_restatements(versions: DataFrame) -> DataFrame:
    """Per event date, currency and load date: settled events and amount in the books of that day, and their change.

    ``versions`` holds all typed versions of payment events. The books of a load date keep the latest version that was
    loaded by then. An event's versions are first reduced to the best one of each load date; a running maximum then gives
    the event's state on every load date, and only changes of that state are added up. So the events are read once.
    """
    spec = feeds.PAYMENT_EVENTS
    state = F.struct(*spec.order_columns, F.struct(
        utc_date("event_ts").alias("event_date"), "currency_code", (F.col("payment_status") == "settled").alias("settled"),
        F.coalesce("amount_minor", F.lit(0)).alias("amount")).alias("event"))
    loaded = versions.withColumn("load_date", utc_date("loaded_at")).where("load_date is not null")
    best = loaded.groupBy(spec.key, "load_date").agg(F.max(state).alias("state"))
    by_load = Window.partitionBy(spec.key).orderBy("load_date")
    current = best.withColumn("state", F.max("state").over(by_load.rowsBetween(Window.unboundedPreceding, 0)))
    changed = current.select("load_date", F.col("state.event").alias("new"), F.lag("state.event").over(by_load).alias("old")).where(
        ~F.col("new").eqNullSafe(F.col("old")))

    def entry(side: str, sign: int):
        return F.when(F.col(f"{side}.settled"), F.struct(f"{side}.event_date", f"{side}.currency_code", F.lit(sign).alias("events"),
                                                         (F.col(f"{side}.amount") * sign).alias("minor")))

    entries = changed.select("load_date", F.explode(F.array_compact(F.array(entry("new", 1), entry("old", -1)))).alias("e"))
    moves = entries.groupBy("e.event_date", "e.currency_code", "load_date").agg(
        F.sum("e.events").alias("change_events"), F.sum("e.minor").alias("change_minor")).where("change_events != 0 OR change_minor != 0")
    so_far = Window.partitionBy("event_date", "currency_code").orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0)
    return moves.select("event_date", "currency_code", "load_date", F.sum("change_events").over(so_far).alias("settled_events"),
                        F.sum("change_minor").over(so_far).alias("settled_minor"), "change_events", "change_minor")


_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in feeds.PAYMENT_EVENTS.order_columns)
SETTLED_VOLUME_RESTATEMENTS_SQL = f"""
WITH versions AS (SELECT * FROM ({VERSIONS_SQL["payment_events"]}) WHERE payment_event_id IS NOT NULL AND loaded_at IS NOT NULL),
load_dates AS (SELECT DISTINCT CAST(loaded_at AS DATE) AS load_date FROM versions),
books AS (
  SELECT load_date, CAST(event_ts AS DATE) AS event_date, currency_code, payment_status, amount_minor
  FROM load_dates JOIN versions ON CAST(loaded_at AS DATE) <= load_date
  QUALIFY row_number() OVER (PARTITION BY load_date, payment_event_id ORDER BY {_ORDER}) = 1),
totals AS (
  SELECT load_date, event_date, currency_code, count(*) AS settled_events, coalesce(sum(amount_minor), 0) AS settled_minor
  FROM books WHERE payment_status = 'settled' GROUP BY ALL),
filled AS (
  SELECT g.event_date, g.currency_code, d.load_date, coalesce(t.settled_events, 0) AS settled_events, coalesce(t.settled_minor, 0) AS settled_minor
  FROM (SELECT DISTINCT event_date, currency_code FROM totals) g CROSS JOIN load_dates d LEFT JOIN totals t
    ON t.load_date = d.load_date AND t.event_date IS NOT DISTINCT FROM g.event_date AND t.currency_code IS NOT DISTINCT FROM g.currency_code),
compared AS (
  SELECT *, settled_events - lag(settled_events, 1, 0) OVER w AS change_events, settled_minor - lag(settled_minor, 1, 0) OVER w AS change_minor
  FROM filled WINDOW w AS (PARTITION BY event_date, currency_code ORDER BY load_date))
SELECT event_date, currency_code, load_date, settled_events, CAST(settled_minor AS BIGINT) AS settled_minor, change_events,
  CAST(change_minor AS BIGINT) AS change_minor
FROM compared WHERE change_events <> 0 OR change_minor <> 0
"""
