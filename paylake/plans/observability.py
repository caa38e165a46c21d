"""Ingestion health: batch counts, delivery lag, duplicates, freshness, run audit,
the batch ledger and replay activity."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylake import feeds
from paylake.functions import epoch_micros, has_json_key, md5_bigint, parse_utc, utc_date, whole_seconds_between
from paylake.operators.latest import descending, latest_per_key
from paylake.operators.staging import accepted_rows

MICROS = 1_000_000


def _instant(value: str) -> dt.datetime:
    parsed = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if parsed.tzinfo is not None:
        parsed = parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return parsed


def all_envelopes(envelopes: Mapping[str, DataFrame]) -> DataFrame:
    """The eight feeds' stored envelope rows in one relation."""
    frames = list(envelopes.values())
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def _is_malformed(envelope_row_flag: Column, payload: Column) -> Column:
    return F.coalesce(envelope_row_flag, F.lit(False)) | has_json_key(payload, "error")


# Batch counts ---------------------------------------------------------------------------------
def batch_counts_with_hash(raw: DataFrame) -> DataFrame:
    """Per feed and batch: delivered, duplicate, late and malformed rows, plus an
    order-independent hash of the stored payload hashes."""
    keys = F.json_object_keys("raw_payload")
    parseable = keys.isNotNull()
    malformed = F.coalesce(F.col("is_malformed"), F.lit(False)) | F.coalesce(
        F.array_contains(keys, F.lit("error")), F.lit(False))
    late = F.coalesce(F.get_json_object("raw_payload", "$.is_late_arrival") == F.lit("true"), F.lit(False))
    counted = ~malformed & parseable
    hash_value = F.conv(F.substring("payload_hash", 1, 15), 16, 10).cast("decimal(38,0)")
    grouped = raw.select(
        "source_endpoint", "ingestion_batch_id", "payload_hash",
        malformed.alias("_malformed"), late.alias("_late"), counted.alias("_counted"),
        hash_value.alias("_h"),
    ).groupBy("source_endpoint", "ingestion_batch_id").agg(
        F.count(F.lit(1)).alias("delivered_rows"),
        F.count(F.when(F.col("_counted"), 1)).alias("_counted_rows"),
        F.countDistinct(F.when(F.col("_counted"), F.col("payload_hash"))).alias("_distinct_hashes"),
        F.count(F.when(F.col("_late"), 1)).alias("late_rows"),
        F.count(F.when(F.col("_malformed"), 1)).alias("malformed_rows"),
        F.sum("_h").alias("_hash_sum"),
    )
    return grouped.select(
        "source_endpoint", "ingestion_batch_id", "delivered_rows",
        (F.col("_counted_rows") - F.col("_distinct_hashes")).alias("duplicate_rows"),
        "late_rows", "malformed_rows",
        F.md5(F.concat_ws(":", F.col("delivered_rows").cast("string"), F.col("_hash_sum").cast("string"))).alias(
            "batch_hash"),
    )


def lake_batch_counts(raw: DataFrame) -> DataFrame:
    """Delivered, duplicate, late and malformed rows of every stored batch of every feed."""
    return batch_counts_with_hash(raw).drop("batch_hash")


# Deliveries and lag ---------------------------------------------------------------------------
def deliveries(raw: DataFrame) -> DataFrame:
    """Non-malformed rows, one per (feed, payload hash), with lag in microseconds."""
    good = raw.where(~_is_malformed(F.col("is_malformed"), F.col("raw_payload")))
    lag = epoch_micros(parse_utc("arrived_at")) - epoch_micros(parse_utc("event_ts"))
    return good.groupBy("source_endpoint", "payload_hash").agg(F.first(lag).alias("lag_micros"))


def late_arrival_profile(raw: DataFrame, grace_days: int = 3) -> DataFrame:
    """Per feed and whole days of lag: deliveries, and whether beyond the grace."""
    return lag_profile(deliveries(raw), grace_days)


def lag_profile(delivered: DataFrame, grace_days: int = 3) -> DataFrame:
    """:func:`late_arrival_profile` of given deliveries."""
    lagged = delivered.where(F.col("lag_micros").isNotNull())
    days = F.floor(F.col("lag_micros") / F.lit(86_400 * MICROS)).cast("int")
    return lagged.groupBy("source_endpoint", days.alias("lag_days")).agg(
        F.count(F.lit(1)).alias("deliveries")).withColumn("beyond_grace", F.col("lag_days") >= grace_days)


def arrival_lag_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per feed: exact delivery count and approximate 50th, 95th and 99th percentile lag."""
    return lag_quantiles(deliveries(raw), accuracy)


def lag_quantiles(delivered: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """:func:`arrival_lag_quantiles` of given deliveries."""
    seconds = (F.col("lag_micros") / F.lit(MICROS)).cast("double")
    grouped = delivered.where(F.col("lag_micros").isNotNull()).groupBy("source_endpoint").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.percentile_approx(seconds, [0.5, 0.95, 0.99], accuracy).alias("_q"),
    )
    return grouped.select("source_endpoint", "deliveries", *[F.col("_q")[i].alias(n) for i, n in enumerate(
        ("p50_seconds", "p95_seconds", "p99_seconds"))])


# Duplicates -----------------------------------------------------------------------------------
def mart_duplicates(envelopes: Mapping[str, DataFrame], staged: Mapping[str, DataFrame]) -> DataFrame:
    """Per feed and load day: well-formed rows, exact duplicates and superseded versions."""
    parts = []
    for name, envelope in envelopes.items():
        spec = feeds.feed(name)
        well_formed = accepted_rows(envelope).select(
            "source_endpoint", "payload_hash",
            utc_date(parse_utc("loaded_at")).alias("load_date"),
            F.get_json_object("raw_payload", f"$.{spec.key}").alias("_key"),
        )
        winners = staged[name].select(F.col(spec.key).alias("_w_key"), F.col("payload_hash").alias("_w_hash"))
        marked = well_formed.join(winners, F.col("_key") == F.col("_w_key"), "left")
        superseded = F.col("_key").isNotNull() & ~F.col("payload_hash").eqNullSafe(F.col("_w_hash"))
        parts.append(marked.groupBy("source_endpoint", "load_date").agg(
            F.count(F.lit(1)).alias("well_formed_rows"),
            F.countDistinct("payload_hash").alias("_distinct"),
            F.countDistinct(F.when(superseded, F.col("payload_hash"))).alias("superseded_rows"),
        ))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    def rate(c: str) -> Column:
        return F.when(F.col("well_formed_rows") != 0,
                      F.col(c).cast("double") / F.col("well_formed_rows").cast("double"))

    out = out.withColumn("exact_duplicates", F.col("well_formed_rows") - F.col("_distinct"))
    return out.select("source_endpoint", "load_date", "well_formed_rows", "exact_duplicates", "superseded_rows",
                      rate("exact_duplicates").alias("duplicate_rate"), rate("superseded_rows").alias("superseded_rate"))


# Freshness ------------------------------------------------------------------------------------
def feed_freshness(spark: SparkSession, envelopes: Mapping[str, DataFrame], as_of: str = "2026-11-01T00:00:00Z",
                   warn_after_hours: float = 24, error_after_hours: float = 72) -> DataFrame:
    """Grade each feed by the age of its newest load; an empty or missing feed is an error."""
    newest = None
    for name in feeds.FEED_NAMES:
        part = envelopes[name].agg(F.max(parse_utc("loaded_at")).alias("newest_loaded_at")).select(
            F.lit(name).alias("source_endpoint"), "newest_loaded_at")
        newest = part if newest is None else newest.unionByName(part)
    cutoff = _instant(as_of)
    age = whole_seconds_between(F.col("newest_loaded_at"), F.lit(cutoff))
    grade = (
        F.when(F.col("newest_loaded_at").isNull(), "error")
        .when(age > F.lit(int(error_after_hours * 3600)), "error")
        .when(age > F.lit(int(warn_after_hours * 3600)), "warn")
        .otherwise("pass")
    )
    return newest.select("source_endpoint", "newest_loaded_at", age.alias("age_seconds"), grade.alias("freshness"))


# Run audit and the batch ledger --------------------------------------------------------------
LATEST_ATTEMPT_ORDER = ["started_at", "inserted_at", "audit_id"]


def distinct_attempts(audit: DataFrame) -> DataFrame:
    """Identical log rows count once; rows sharing an audit_id are copies."""
    return audit.dropDuplicates(["audit_id"])


def run_audit_summary(audit: DataFrame) -> DataFrame:
    """Per batch: attempts, failures, first start, last finish, final state, runtime, last error."""
    attempts = distinct_attempts(audit)
    order = F.struct(*LATEST_ATTEMPT_ORDER)
    failed = F.col("status") == F.lit("FAILED")
    return attempts.groupBy("source_endpoint", "ingestion_batch_id").agg(
        F.countDistinct("audit_id").alias("attempts"),
        F.countDistinct(F.when(failed, F.col("audit_id"))).alias("failed_attempts"),
        F.min("started_at").alias("first_started_at"),
        F.max("finished_at").alias("last_finished_at"),
        F.max_by("status", order).alias("last_status"),
        F.coalesce(F.sum(whole_seconds_between(F.col("started_at"), F.col("finished_at"))), F.lit(0)).cast(
            "bigint").alias("runtime_seconds"),
        F.max_by("error_message", F.when(failed, order)).alias("last_error"),
    )


def manifest_ledger_current(audit: DataFrame, raw: DataFrame) -> DataFrame:
    """One current ledger row per batch: its latest attempt joined with the lake's counts."""
    return ledger_of_counts(audit, batch_counts_with_hash(raw))


def ledger_of_counts(audit: DataFrame, counts: DataFrame) -> DataFrame:
    """:func:`manifest_ledger_current` from given :func:`batch_counts_with_hash`."""
    attempts = distinct_attempts(audit)
    order = F.struct(*LATEST_ATTEMPT_ORDER)
    per_batch = attempts.groupBy("source_endpoint", "ingestion_batch_id").agg(
        F.max_by(F.struct("status", "started_at", "finished_at"), order).alias("_latest"),
        F.max_by("row_count", F.when(F.col("status") == F.lit("SUCCESS"), order)).alias("requested_rows"),
        F.countDistinct("audit_id").alias("attempts"),
    )
    joined = per_batch.join(counts, ["source_endpoint", "ingestion_batch_id"], "full")
    return joined.select(
        "ingestion_batch_id", "source_endpoint", "requested_rows", "delivered_rows", "duplicate_rows", "late_rows",
        "malformed_rows",
        F.col("_latest.started_at").alias("batch_started_at"),
        F.col("_latest.finished_at").alias("batch_finished_at"),
        F.col("_latest.status").alias("status"),
        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
        "batch_hash",
    )


def reconcile_manifest_expectations(ledger: DataFrame, duplicate_rate: float = 0.01, late_rate: float = 0.02,
                                    malformed_rate: float = 0.001) -> DataFrame:
    """Expected counts (requested rows times a rate, floored) against the observed ones."""
    def expected(rate: float) -> Column:
        return F.floor(F.col("requested_rows").cast("decimal(38,6)") * F.lit(rate).cast("decimal(38,6)")).cast(
            "bigint")

    out = ledger.select(
        "source_endpoint", "ingestion_batch_id", "requested_rows",
        expected(duplicate_rate).alias("expected_duplicate_rows"),
        expected(late_rate).alias("expected_late_rows"),
        expected(malformed_rate).alias("expected_malformed_rows"),
        "duplicate_rows", "late_rows", "malformed_rows",
    )
    return out.select(
        "source_endpoint", "ingestion_batch_id", "requested_rows", "expected_duplicate_rows", "expected_late_rows",
        "expected_malformed_rows",
        (F.col("duplicate_rows") - F.col("expected_duplicate_rows")).alias("duplicate_gap"),
        (F.col("late_rows") - F.col("expected_late_rows")).alias("late_gap"),
        (F.col("malformed_rows") - F.col("expected_malformed_rows")).alias("malformed_gap"),
    )


def mart_ingest_latency(ledger: DataFrame) -> DataFrame:
    """Per feed and start day of successful loads: count, median, p95 and longest duration,
    throughput and late share."""
    done = ledger.where((F.col("status") == F.lit("SUCCESS")) & F.col("batch_started_at").isNotNull()
                        & F.col("batch_finished_at").isNotNull())
    seconds = ((epoch_micros("batch_finished_at") - epoch_micros("batch_started_at")) / F.lit(MICROS)).cast("double")
    grouped = done.withColumn("_d", seconds).groupBy(
        "source_endpoint", utc_date("batch_started_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("batches"),
        F.percentile("_d", F.lit(0.5)).alias("median_seconds"),
        F.percentile("_d", F.lit(0.95)).alias("p95_seconds"),
        F.max("_d").alias("max_seconds"),
        F.sum("delivered_rows").alias("_rows"),
        F.sum("_d").alias("_secs"),
        F.sum("late_rows").alias("_late"),
    )
    return grouped.select(
        "source_endpoint", "load_date", "batches", "median_seconds", "p95_seconds", "max_seconds",
        F.when(F.col("_secs") != 0, F.col("_rows").cast("double") / F.col("_secs")).alias("rows_per_second"),
        F.when(F.col("_rows") != 0, F.col("_late").cast("double") / F.col("_rows").cast("double")).alias(
            "late_share"),
    )


# Replay ---------------------------------------------------------------------------------------
def replay_requests(queue: DataFrame) -> DataFrame:
    """Current state per replay_id: DONE when any row is DONE, with request and completion times."""
    rows = queue.dropDuplicates()
    done = F.col("replay_status") == F.lit("DONE")
    return rows.groupBy("replay_id").agg(
        F.min("source_endpoint").alias("source_endpoint"),
        F.min("ingestion_batch_id").alias("ingestion_batch_id"),
        F.min("requested_at").alias("requested_at"),
        F.max(done).alias("_done"),
        F.max(F.col("replay_status") == F.lit("QUEUED")).alias("_queued"),
        F.min(F.when(done, F.col("replay_completed_at"))).alias("completed_at"),
    ).withColumn("replay_status", F.when(F.col("_done"), "DONE").otherwise("QUEUED"))


def mart_replay_volume(queue: DataFrame, batch_counts: DataFrame) -> DataFrame:
    """Per feed, request day and current status: requests, rows replayed, mean time to complete."""
    requests = replay_requests(queue)
    delivered = batch_counts.select(F.col("source_endpoint").alias("_f"), F.col("ingestion_batch_id").alias("_b"),
                                    "delivered_rows")
    joined = requests.join(delivered, (F.col("source_endpoint") == F.col("_f"))
                           & (F.col("ingestion_batch_id") == F.col("_b")), "left")
    is_done = F.col("replay_status") == F.lit("DONE")
    seconds = (epoch_micros("completed_at") - epoch_micros("requested_at")) / F.lit(MICROS)
    return joined.groupBy("source_endpoint", utc_date("requested_at").alias("request_date"), "replay_status").agg(
        F.countDistinct("replay_id").alias("requests"),
        F.coalesce(F.sum(F.when(is_done, F.col("delivered_rows"))), F.lit(0)).cast("bigint").alias("rows_replayed"),
        F.avg(F.when(is_done, seconds)).alias("mean_seconds_to_complete"),
    )


def open_replays(queue: DataFrame) -> DataFrame:
    """Requests with a QUEUED row and no DONE row."""
    return replay_requests(queue).where(F.col("_queued") & ~F.col("_done"))


def replay_queue_update(audit: DataFrame, queue: DataFrame, as_of: str = "2026-11-02T00:00:00Z",
                        max_delay_hours: float = 6, requested_by: str = "scheduler") -> DataFrame:
    """Replay requests to append for batches whose latest load failed or is stuck running."""
    attempts = distinct_attempts(audit)
    latest = latest_per_key(attempts, ["source_endpoint", "ingestion_batch_id"], descending(LATEST_ATTEMPT_ORDER))
    cutoff = _instant(as_of)
    stuck_before = cutoff - dt.timedelta(hours=max_delay_hours)
    reason = (
        F.when(F.col("status") == F.lit("FAILED"), "load_failed")
        .when((F.col("status") == F.lit("RUNNING")) & (F.col("started_at") < F.lit(stuck_before)), "load_delayed")
    )
    candidates = latest.withColumn("replay_reason", reason).where(F.col("replay_reason").isNotNull())
    already = open_replays(queue).select(F.col("source_endpoint").alias("_f"), F.col("ingestion_batch_id").alias("_b"))
    remaining = candidates.join(already, (F.col("source_endpoint") == F.col("_f"))
                                & (F.col("ingestion_batch_id") == F.col("_b")), "left_anti")
    replay_id = md5_bigint(F.concat_ws("|", F.col("source_endpoint"), F.col("ingestion_batch_id"), F.lit(as_of)))
    return remaining.select(
        replay_id.alias("replay_id"), "ingestion_batch_id", "source_endpoint",
        F.lit(cutoff).alias("requested_at"), F.lit(requested_by).alias("requested_by"), "replay_reason",
        F.lit("QUEUED").alias("replay_status"), F.lit(None).cast("timestamp").alias("replay_completed_at"),
    )


# Quarantine -----------------------------------------------------------------------------------
OCCURRENCE_CHUNK = 100_000


def numbered_copies(rows: DataFrame, group: list[str], order: list[str], chunk: int = OCCURRENCE_CHUNK) -> DataFrame:
    """Every row with an occurrence number 1, 2, ... within its group, identical rows
    numbered consecutively and distinct rows in ``order``.

    Copies are first collapsed to one row and a count, which aggregates map-side, so
    a group of copies holding a large share of the data never reaches one task as
    rows. The numbers are then generated back in chunks of ``chunk``, spread over the
    cluster before each chunk is expanded.
    """
    content = group + order
    counted = rows.groupBy(*content).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counted.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    chunks = offsets.select(
        "*", F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / F.lit(chunk)).cast("bigint"))).alias("_chunk")
    ).repartition(F.col("_chunk"), *[F.col(c) for c in group])
    first = F.col("_offset") + F.col("_chunk") * F.lit(chunk) + 1
    last = F.col("_offset") + F.least(F.col("_n"), (F.col("_chunk") + 1) * F.lit(chunk))
    return chunks.select(*content, F.explode(F.sequence(first, last)).alias("occurrence"))


def quarantine_rejected_rows(raw: DataFrame, quarantined_at: str = "2026-11-02T00:00:00Z") -> DataFrame:
    """Every raw row staging rejects, as PENDING quarantine ledger rows with stable ids.

    Rows sharing feed, batch and payload hash are numbered 1, 2, ... (identical rows
    consecutively, others in a fixed order), so identical rows keep distinct ids
    that survive reruns.
    """
    from paylake.operators.staging import rejected_rows

    group = ["source_endpoint", "ingestion_batch_id", "payload_hash"]
    order = ["raw_payload", "event_ts", "arrived_at", "loaded_at", "load_status", "is_malformed",
             "partition_date", "partition_hour"]
    numbered = numbered_copies(rejected_rows(raw), group, order)
    error = F.get_json_object("raw_payload", "$.error")
    code = F.coalesce(
        error,
        F.when(F.col("is_malformed").eqNullSafe(True), F.lit("unknown_error")),
        F.concat(F.lit("status_"), F.col("load_status")),
    )
    qid = md5_bigint(F.concat_ws("|", "source_endpoint", "ingestion_batch_id", "payload_hash",
                                 F.col("occurrence").cast("string")))
    message = F.concat(F.lit("rejected by staging: is_malformed="), F.coalesce(
        F.col("is_malformed").cast("string"), F.lit("null")), F.lit(", load_status="),
        F.coalesce(F.col("load_status"), F.lit("null")))
    return numbered.select(
        qid.alias("quarantine_id"), "ingestion_batch_id", "source_endpoint", code.alias("error_code"),
        message.alias("error_message"), "raw_payload", "payload_hash",
        F.lit(_instant(quarantined_at)).alias("quarantined_at"), F.lit("PENDING").alias("replay_status"),
    )


# Deduplication of deliveries ------------------------------------------------------------------
def dedup_payload_hash(envelope: DataFrame) -> DataFrame:
    """First delivery of each well-formed payload; malformed or unhashed rows pass through."""
    passthrough = F.col("is_malformed").eqNullSafe(True) | F.col("payload_hash").isNull()
    columns = [c for c in envelope.columns if c != "file_name"]
    candidates = envelope.where(~passthrough).withColumn("_arrived", parse_utc("arrived_at")).withColumn(
        "_loaded", parse_utc("loaded_at"))
    first = latest_per_key(
        candidates, ["source_endpoint", "payload_hash"],
        [F.col("_arrived").asc_nulls_last(), F.col("_loaded").asc_nulls_last(),
         F.col("ingestion_batch_id").asc_nulls_last()],
    )
    return first.select(*columns).unionByName(envelope.where(passthrough).select(*columns))


# Reference SQL (DuckDB) for the exact ingestion reports, used by the tests.
def _observability_sql() -> dict[str, str]:
    from paylake.feeds import FEEDS
    from paylake.operators.staging import STAGED_SQL, _sql_time

    raw = " UNION ALL ".join(f"SELECT * FROM {spec.raw_table}" for spec in FEEDS.values())
    valid = "json_valid(raw_payload) AND json_type(raw_payload) = 'OBJECT'"
    has_error = f"coalesce({valid} AND json_exists(raw_payload, '$.error'), false)"
    malformed = f"(coalesce(is_malformed, false) OR {has_error})"
    sql = {}
    sql["lake_batch_counts"] = (
        f"SELECT source_endpoint, ingestion_batch_id, count(*) AS delivered_rows, "
        f"count(*) FILTER (WHERE NOT {malformed} AND {valid}) - count(DISTINCT payload_hash) FILTER (WHERE NOT "
        f"{malformed} AND {valid}) AS duplicate_rows, "
        f"count(*) FILTER (WHERE {valid} AND json_extract(raw_payload, '$.is_late_arrival')::VARCHAR = 'true') "
        f"AS late_rows, count(*) FILTER (WHERE {malformed}) AS malformed_rows FROM ({raw}) GROUP BY ALL"
    )
    lag = f"epoch_us({_sql_time('arrived_at')} - {_sql_time('event_ts')})"
    deliveries = (
        f"SELECT source_endpoint, payload_hash, any_value({lag}) AS lag_us FROM ({raw}) "
        f"WHERE NOT {malformed} GROUP BY source_endpoint, payload_hash"
    )
    sql["late_arrival_profile"] = (
        f"SELECT source_endpoint, CAST(floor(lag_us / 86400000000) AS INTEGER) AS lag_days, count(*) AS deliveries, "
        f"floor(lag_us / 86400000000) >= 3 AS beyond_grace FROM ({deliveries}) WHERE lag_us IS NOT NULL GROUP BY ALL"
    )
    audit = "SELECT DISTINCT ON (audit_id) * FROM ingest_run_audit"
    sql["run_audit_summary"] = (
        f"WITH a AS ({audit}), l AS (SELECT source_endpoint, ingestion_batch_id, status, error_message, row_number() "
        f"OVER (PARTITION BY source_endpoint, ingestion_batch_id ORDER BY started_at DESC NULLS LAST, inserted_at DESC "
        f"NULLS LAST, audit_id DESC) AS n, row_number() OVER (PARTITION BY source_endpoint, ingestion_batch_id, "
        f"status = 'FAILED' ORDER BY started_at DESC NULLS LAST, inserted_at DESC NULLS LAST, audit_id DESC) AS nf FROM a) "
        f"SELECT a.source_endpoint, a.ingestion_batch_id, count(DISTINCT a.audit_id) AS attempts, "
        f"count(DISTINCT a.audit_id) FILTER (WHERE a.status = 'FAILED') AS failed_attempts, "
        f"timezone('UTC', min(a.started_at)) AS first_started_at, timezone('UTC', max(a.finished_at)) AS last_finished_at, "
        f"(SELECT l.status FROM l WHERE l.source_endpoint = a.source_endpoint AND l.ingestion_batch_id = "
        f"a.ingestion_batch_id AND l.n = 1) AS last_status, "
        f"coalesce(sum(CAST(floor(epoch_us(a.finished_at - a.started_at) / 1000000) AS BIGINT)), 0) AS runtime_seconds, "
        f"(SELECT l.error_message FROM l WHERE l.source_endpoint = a.source_endpoint AND l.ingestion_batch_id = "
        f"a.ingestion_batch_id AND l.status = 'FAILED' AND l.nf = 1) AS last_error FROM a GROUP BY ALL"
    )
    sql["mart_replay_volume"] = (
        f"WITH q AS (SELECT DISTINCT * FROM replay_queue), "
        f"r AS (SELECT replay_id, min(source_endpoint) AS source_endpoint, min(ingestion_batch_id) AS ingestion_batch_id, "
        f"min(requested_at) AS requested_at, bool_or(replay_status = 'DONE') AS done, "
        f"min(replay_completed_at) FILTER (WHERE replay_status = 'DONE') AS completed_at FROM q GROUP BY replay_id), "
        f"c AS ({sql['lake_batch_counts']}) "
        f"SELECT r.source_endpoint, CAST(timezone('UTC', r.requested_at) AS DATE) AS request_date, "
        f"CASE WHEN done THEN 'DONE' ELSE 'QUEUED' END AS replay_status, count(DISTINCT replay_id) AS requests, "
        f"coalesce(sum(c.delivered_rows) FILTER (WHERE done), 0) AS rows_replayed, "
        f"avg(epoch_us(completed_at - requested_at) / 1000000.0) FILTER (WHERE done) AS mean_seconds_to_complete "
        f"FROM r LEFT JOIN c ON c.source_endpoint = r.source_endpoint AND c.ingestion_batch_id = r.ingestion_batch_id "
        f"GROUP BY ALL"
    )
    sql["dedup_payload_hash"] = (
        f"WITH r AS ({raw}) SELECT * EXCLUDE (n) FROM (SELECT *, row_number() OVER (PARTITION BY source_endpoint, "
        f"payload_hash ORDER BY {_sql_time('arrived_at')} NULLS LAST, {_sql_time('loaded_at')} NULLS LAST, "
        f"ingestion_batch_id NULLS LAST) AS n FROM r WHERE is_malformed IS DISTINCT FROM true AND payload_hash IS NOT "
        f"NULL) WHERE n = 1 UNION ALL SELECT * FROM r WHERE is_malformed IS NOT DISTINCT FROM true OR payload_hash IS NULL"
    )
    freshness_rows = " UNION ALL ".join(
        f"SELECT '{spec.name}' AS source_endpoint, max({_sql_time('loaded_at')}) AS newest_loaded_at FROM "
        f"{spec.raw_table}" for spec in FEEDS.values())
    sql["feed_freshness"] = (
        f"SELECT source_endpoint, newest_loaded_at, CAST(floor(epoch_us(TIMESTAMP '2026-11-01 00:00:00' - "
        f"newest_loaded_at) / 1000000) AS BIGINT) AS age_seconds, CASE WHEN newest_loaded_at IS NULL THEN 'error' "
        f"WHEN TIMESTAMP '2026-11-01 00:00:00' - newest_loaded_at > INTERVAL 72 HOUR THEN 'error' "
        f"WHEN TIMESTAMP '2026-11-01 00:00:00' - newest_loaded_at > INTERVAL 24 HOUR THEN 'warn' ELSE 'pass' END "
        f"AS freshness FROM ({freshness_rows})"
    )
    parts = []
    for spec in FEEDS.values():
        parts.append(
            f"SELECT w.source_endpoint, CAST({_sql_time('w.loaded_at')} AS DATE) AS load_date, w.payload_hash, "
            f"CASE WHEN json_valid(w.raw_payload) THEN json_extract_string(w.raw_payload, '$.{spec.key}') END AS k, "
            f"s.payload_hash AS winner FROM {spec.raw_table} w LEFT JOIN ({STAGED_SQL[spec.name]}) s ON s.{spec.key} = "
            f"(CASE WHEN json_valid(w.raw_payload) THEN json_extract_string(w.raw_payload, '$.{spec.key}') END) "
            f"WHERE w.is_malformed IS DISTINCT FROM true AND upper(coalesce(w.load_status, 'LOADED')) = 'LOADED'")
    sql["mart_duplicates"] = (
        f"SELECT source_endpoint, load_date, count(*) AS well_formed_rows, count(*) - count(DISTINCT payload_hash) "
        f"AS exact_duplicates, count(DISTINCT payload_hash) FILTER (WHERE k IS NOT NULL AND payload_hash IS DISTINCT "
        f"FROM winner) AS superseded_rows, CASE WHEN count(*) > 0 THEN (count(*) - count(DISTINCT payload_hash))::DOUBLE "
        f"/ count(*) END AS duplicate_rate, CASE WHEN count(*) > 0 THEN (count(DISTINCT payload_hash) FILTER (WHERE k IS "
        f"NOT NULL AND payload_hash IS DISTINCT FROM winner))::DOUBLE / count(*) END AS superseded_rate FROM ("
        + " UNION ALL ".join(parts) + ") GROUP BY ALL"
    )
    rejected = f"SELECT * FROM ({raw}) WHERE is_malformed IS NOT DISTINCT FROM true OR upper(coalesce(load_status, 'LOADED')) <> 'LOADED'"
    sql["quarantine_rejected_rows"] = (
        f"WITH r AS (SELECT *, row_number() OVER (PARTITION BY source_endpoint, ingestion_batch_id, payload_hash "
        f"ORDER BY raw_payload, event_ts, arrived_at, loaded_at, load_status, is_malformed) AS occ FROM ({rejected})) "
        f"SELECT CAST(('0x' || substr(md5(concat_ws('|', source_endpoint, ingestion_batch_id, payload_hash, "
        f"CAST(occ AS VARCHAR))), 1, 15))::UBIGINT AS BIGINT) AS quarantine_id, ingestion_batch_id, source_endpoint, "
        f"coalesce(CASE WHEN json_valid(raw_payload) THEN json_extract_string(raw_payload, '$.error') END, "
        f"CASE WHEN is_malformed IS NOT DISTINCT FROM true THEN 'unknown_error' END, 'status_' || load_status) "
        f"AS error_code, 'rejected by staging: is_malformed=' || coalesce(CAST(is_malformed AS VARCHAR), 'null') || "
        f"', load_status=' || coalesce(load_status, 'null') AS error_message, "
        f"raw_payload, payload_hash, TIMESTAMP '2026-11-02 00:00:00' AS quarantined_at, "
        f"'PENDING' AS replay_status FROM r"
    )
    hashed_counts = (
        f"SELECT source_endpoint, ingestion_batch_id, count(*) AS delivered_rows, "
        f"count(*) FILTER (WHERE NOT {malformed} AND {valid}) - count(DISTINCT payload_hash) FILTER (WHERE NOT "
        f"{malformed} AND {valid}) AS duplicate_rows, "
        f"count(*) FILTER (WHERE {valid} AND json_extract(raw_payload, '$.is_late_arrival')::VARCHAR = 'true') "
        f"AS late_rows, count(*) FILTER (WHERE {malformed}) AS malformed_rows, "
        f"md5(concat_ws(':', CAST(count(*) AS VARCHAR), CAST(sum(CAST(('0x' || substr(payload_hash, 1, 15))::UBIGINT "
        f"AS HUGEINT)) AS VARCHAR))) AS batch_hash FROM ({raw}) GROUP BY ALL"
    )
    latest = (
        f"SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_endpoint, ingestion_batch_id ORDER BY "
        f"started_at DESC NULLS LAST, inserted_at DESC NULLS LAST, audit_id DESC) AS n FROM ({audit})) WHERE n = 1"
    )
    success = (
        f"SELECT source_endpoint, ingestion_batch_id, row_count FROM (SELECT *, row_number() OVER (PARTITION BY "
        f"source_endpoint, ingestion_batch_id ORDER BY started_at DESC NULLS LAST, inserted_at DESC NULLS LAST, "
        f"audit_id DESC) AS n FROM ({audit}) WHERE status = 'SUCCESS') WHERE n = 1"
    )
    attempts = f"SELECT source_endpoint, ingestion_batch_id, count(DISTINCT audit_id) AS attempts FROM ({audit}) GROUP BY ALL"
    sql["manifest_ledger_current"] = (
        f"WITH c AS ({hashed_counts}), l AS ({latest}), s AS ({success}), a AS ({attempts}), "
        f"k AS (SELECT source_endpoint, ingestion_batch_id FROM c UNION SELECT source_endpoint, ingestion_batch_id "
        f"FROM a) SELECT k.ingestion_batch_id, k.source_endpoint, s.row_count AS requested_rows, c.delivered_rows, "
        f"c.duplicate_rows, c.late_rows, c.malformed_rows, timezone('UTC', l.started_at) AS batch_started_at, "
        f"timezone('UTC', l.finished_at) AS batch_finished_at, l.status, coalesce(a.attempts, 0) AS attempts, "
        f"c.batch_hash FROM k LEFT JOIN c USING (source_endpoint, ingestion_batch_id) LEFT JOIN l USING "
        f"(source_endpoint, ingestion_batch_id) LEFT JOIN s USING (source_endpoint, ingestion_batch_id) LEFT JOIN a "
        f"USING (source_endpoint, ingestion_batch_id)"
    )
    ledger = sql["manifest_ledger_current"]
    sql["reconcile_manifest_expectations"] = (
        f"WITH l AS ({ledger}), e AS (SELECT *, CAST(floor(requested_rows * 0.01) AS BIGINT) AS ed, "
        f"CAST(floor(requested_rows * 0.02) AS BIGINT) AS el, CAST(floor(requested_rows * 0.001) AS BIGINT) AS em "
        f"FROM l) SELECT source_endpoint, ingestion_batch_id, requested_rows, ed AS expected_duplicate_rows, "
        f"el AS expected_late_rows, em AS expected_malformed_rows, duplicate_rows - ed AS duplicate_gap, "
        f"late_rows - el AS late_gap, malformed_rows - em AS malformed_gap FROM e"
    )
    sql["mart_ingest_latency"] = (
        f"WITH l AS (SELECT *, epoch_us(batch_finished_at - batch_started_at) / 1000000.0 AS d FROM ({ledger}) "
        f"WHERE status = 'SUCCESS' AND batch_started_at IS NOT NULL AND batch_finished_at IS NOT NULL) "
        f"SELECT source_endpoint, CAST(batch_started_at AS DATE) AS load_date, count(*) AS batches, "
        f"quantile_cont(d, 0.5) AS median_seconds, quantile_cont(d, 0.95) AS p95_seconds, max(d) AS max_seconds, "
        f"CASE WHEN sum(d) <> 0 THEN sum(delivered_rows) / sum(d) END AS rows_per_second, "
        f"CASE WHEN sum(delivered_rows) <> 0 THEN sum(late_rows)::DOUBLE / sum(delivered_rows) END AS late_share "
        f"FROM l GROUP BY ALL"
    )
    open_requests = (
        "SELECT replay_id FROM replay_queue GROUP BY replay_id HAVING bool_or(replay_status = 'QUEUED') "
        "AND NOT bool_or(replay_status = 'DONE')"
    )
    sql["replay_queue_update"] = (
        f"WITH l AS ({latest}), c AS (SELECT *, CASE WHEN status = 'FAILED' THEN 'load_failed' WHEN status = "
        f"'RUNNING' AND started_at < TIMESTAMPTZ '2026-11-01 18:00:00+00' THEN 'load_delayed' END AS reason FROM l) "
        f"SELECT CAST(('0x' || substr(md5(source_endpoint || '|' || ingestion_batch_id || '|2026-11-02T00:00:00Z'), "
        f"1, 15))::UBIGINT AS BIGINT) AS replay_id, ingestion_batch_id, source_endpoint, "
        f"TIMESTAMP '2026-11-02 00:00:00' AS requested_at, 'scheduler' AS requested_by, reason AS replay_reason, "
        f"'QUEUED' AS replay_status, NULL::TIMESTAMP AS replay_completed_at FROM c WHERE reason IS NOT NULL "
        f"AND NOT EXISTS (SELECT 1 FROM replay_queue q WHERE q.replay_id IN ({open_requests}) "
        f"AND q.source_endpoint = c.source_endpoint AND q.ingestion_batch_id = c.ingestion_batch_id)"
    )
    sql["ledger_schema_evolution"] = (
        "SELECT *, NULL::BIGINT AS retry_of FROM ingest_run_audit UNION ALL "
        "SELECT -audit_id, dag_id, task_id, run_id, ingestion_batch_id, source_endpoint, started_at, finished_at, "
        "'RETRY_SCHEDULED', row_count, 'n/a', inserted_at, audit_id FROM (SELECT DISTINCT * FROM ingest_run_audit "
        "WHERE status = 'FAILED')"
    )
    return sql


OBSERVABILITY_SQL = _observability_sql()
MANIFEST_LEDGER_CURRENT_SQL = OBSERVABILITY_SQL["manifest_ledger_current"]
RECONCILE_MANIFEST_EXPECTATIONS_SQL = OBSERVABILITY_SQL["reconcile_manifest_expectations"]
MART_INGEST_LATENCY_SQL = OBSERVABILITY_SQL["mart_ingest_latency"]
REPLAY_QUEUE_UPDATE_SQL = OBSERVABILITY_SQL["replay_queue_update"]
LEDGER_SCHEMA_EVOLUTION_SQL = OBSERVABILITY_SQL["ledger_schema_evolution"]
LAKE_BATCH_COUNTS_SQL = OBSERVABILITY_SQL["lake_batch_counts"]
LATE_ARRIVAL_PROFILE_SQL = OBSERVABILITY_SQL["late_arrival_profile"]
RUN_AUDIT_SUMMARY_SQL = OBSERVABILITY_SQL["run_audit_summary"]
MART_REPLAY_VOLUME_SQL = OBSERVABILITY_SQL["mart_replay_volume"]
DEDUP_PAYLOAD_HASH_SQL = OBSERVABILITY_SQL["dedup_payload_hash"]
FEED_FRESHNESS_SQL = OBSERVABILITY_SQL["feed_freshness"]
MART_DUPLICATES_SQL = OBSERVABILITY_SQL["mart_duplicates"]
QUARANTINE_REJECTED_ROWS_SQL = OBSERVABILITY_SQL["quarantine_rejected_rows"]
