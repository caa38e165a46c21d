"""Raw envelope rows to typed, current-state staged tables.

Each staged model is: keep accepted rows, parse the named payload fields once with
``json_tuple``, cast safely, drop rows without a key, and keep the latest delivery
per key. The only shuffle is the exchange on the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake import feeds
from paylake.feeds import BIGINT, DATE, TEXT, TIME, FeedSpec
from paylake.functions import json_fields, normalize_status, parse_utc, safe_bigint, safe_date, safe_decimal
from paylake.functions.casts import safe_bigint_sql, safe_date_sql, safe_decimal_sql
from paylake.functions.times import parse_utc_sql
from paylake.operators.latest import descending, latest_per_key


def accepted_rows(envelope: DataFrame) -> DataFrame:
    """Rows that are not flagged malformed and whose status is LOADED in any case.

    A NULL flag and a NULL status both pass; the status is not trimmed.
    """
    not_malformed = ~F.col("is_malformed").eqNullSafe(True)
    loaded = normalize_status("load_status") == F.lit("LOADED")
    return envelope.where(not_malformed & loaded)


def rejected_rows(envelope: DataFrame) -> DataFrame:
    """The complement of :func:`accepted_rows`: rows staging never reads."""
    not_malformed = ~F.col("is_malformed").eqNullSafe(True)
    loaded = normalize_status("load_status") == F.lit("LOADED")
    return envelope.where(~(not_malformed & loaded))


def _typed(spec_field, raw: str, envelope_event_ts: str) -> Column:
    """The typed value of a payload field read as text into column ``raw``."""
    if spec_field.kind == TEXT:
        value = F.col(raw)
    elif spec_field.kind == BIGINT:
        value = safe_bigint(raw)
    elif spec_field.kind == TIME:
        value = parse_utc(raw)
        if spec_field.fallback_to_envelope:
            value = F.coalesce(value, F.col(envelope_event_ts))
    elif spec_field.kind == DATE:
        value = safe_date(raw)
    else:
        value = safe_decimal(raw, spec_field.precision, spec_field.scale)
    return value.alias(spec_field.name)


def parse_versions(envelope: DataFrame, spec: FeedSpec) -> DataFrame:
    """Accepted rows of one feed, typed and keyed, before keeping one row per key.

    Unknown payload keys are ignored; a missing key, JSON null, a failed cast or an
    unparseable payload gives NULL for that field only. Rows without a key are
    dropped; empty text is a valid key.
    """
    names = [spec.key] + [f.name for f in spec.fields]
    aliases = [f"_j_{n}" for n in names]
    lineage = ["ingestion_batch_id", "source_endpoint", "payload_hash", "file_name"]
    parsed = accepted_rows(envelope).select(
        *lineage,
        parse_utc("event_ts").alias("_envelope_event_ts"),
        parse_utc("arrived_at").alias("arrived_at"),
        parse_utc("loaded_at").alias("loaded_at"),
        json_fields("raw_payload", names).alias(*aliases),
    )
    columns = [F.col(f"_j_{spec.key}").alias(spec.key)]
    columns += [_typed(f, f"_j_{f.name}", "_envelope_event_ts") for f in spec.fields]
    columns += [F.col(c) for c in lineage + ["arrived_at", "loaded_at"]]
    if spec.is_entity:
        columns.append(F.col("_envelope_event_ts").alias("event_ts"))
    typed = parsed.select(*columns).where(F.col(spec.key).isNotNull())
    return typed.select(*spec.staged_columns)


def stage(envelope: DataFrame, spec: FeedSpec) -> DataFrame:
    """Typed current state: one row per key, the latest valid delivery."""
    versions = parse_versions(envelope, spec)
    return latest_per_key(versions, [spec.key], descending(spec.order_columns))


def _typed_sql(spec_field) -> str:
    """SQL text of :func:`_typed` for a payload field."""
    raw = f"_j_{spec_field.name}"
    if spec_field.kind == TIME:
        parsed = parse_utc_sql(raw)
        return f"coalesce({parsed}, _envelope_event_ts)" if spec_field.fallback_to_envelope else parsed
    return {TEXT: lambda: f"`{raw}`", BIGINT: lambda: safe_bigint_sql(raw), DATE: lambda: safe_date_sql(raw)}.get(
        spec_field.kind, lambda: safe_decimal_sql(raw, spec_field.precision, spec_field.scale))()


def staging_query(spec: FeedSpec, source: str) -> str:
    """Spark SQL that gives the rows of :func:`stage` from a table of envelope rows with ``file_name``.

    A catalog view needs SQL text, so that later sessions can read it without this library.
    """
    names = [spec.key, *[f.name for f in spec.fields]]
    fields = ", ".join(f"'{name}'" for name in names)
    times = ", ".join(f"{parse_utc_sql(c)} AS {alias}" for c, alias in (
        ("event_ts", "_envelope_event_ts"), ("arrived_at", "_arrived_at"), ("loaded_at", "_loaded_at")))
    typed = ", ".join([f"`_j_{spec.key}` AS {spec.key}", *[f"{_typed_sql(f)} AS {f.name}" for f in spec.fields],
                       "_arrived_at AS arrived_at", "_loaded_at AS loaded_at", *(["_envelope_event_ts AS event_ts"] if spec.is_entity else [])])
    order = ", ".join(f"{c} DESC NULLS LAST" for c in spec.order_columns)
    return f"""
SELECT {", ".join(spec.staged_columns)} FROM (
  SELECT *, row_number() OVER (PARTITION BY {spec.key} ORDER BY {order}) AS _pick FROM (
    SELECT ingestion_batch_id, source_endpoint, payload_hash, file_name, {typed} FROM (
      SELECT ingestion_batch_id, source_endpoint, payload_hash, file_name, {times},
        json_tuple(raw_payload, {fields}) AS ({", ".join(f"`_j_{name}`" for name in names)})
      FROM {source} WHERE NOT (is_malformed <=> true) AND upper(coalesce(load_status, 'LOADED')) = 'LOADED'))
  WHERE {spec.key} IS NOT NULL)
WHERE _pick = 1"""


# Reference SQL (DuckDB) for the staged models, written independently of the plan above
# and used by the tests to check it. Each reads the raw table as a view named <feed>_raw.
_SQL_TIME = (
    "CASE WHEN regexp_full_match({x}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?"
    "(Z|[+-]\\d{{2}}:\\d{{2}})?') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches({x}, "
    "'(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN {x} ELSE {x} || 'Z' END AS TIMESTAMPTZ)) END"
)


def _sql_time(x: str) -> str:
    return _SQL_TIME.format(x=x)


def _sql_field(f, envelope_ts: str) -> str:
    raw = f"(CASE WHEN json_valid(raw_payload) THEN json_extract_string(raw_payload, '$.{f.name}') END)"
    if f.kind == TEXT:
        return raw
    if f.kind == BIGINT:
        return f"try_cast(round(try_cast({raw} AS DECIMAL(38,18)), 0) AS BIGINT)"
    if f.kind == TIME:
        parsed = _sql_time(raw)
        return f"coalesce({parsed}, {envelope_ts})" if f.fallback_to_envelope else parsed
    if f.kind == DATE:
        return f"CASE WHEN regexp_full_match({raw}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_cast({raw} AS DATE) END"
    return f"try_cast(round(try_cast({raw} AS DECIMAL(38,18)), {f.scale}) AS DECIMAL({f.precision},{f.scale}))"


def _versions_sql(spec: FeedSpec) -> str:
    envelope_ts = _sql_time("event_ts")
    key = f"(CASE WHEN json_valid(raw_payload) THEN json_extract_string(raw_payload, '$.{spec.key}') END)"
    fields = ",\n       ".join(f"{_sql_field(f, envelope_ts)} AS {f.name}" for f in spec.fields)
    entity_ts = f",\n       {envelope_ts} AS event_ts" if spec.is_entity else ""
    return (
        f"SELECT {key} AS {spec.key},\n       {fields},\n"
        f"       ingestion_batch_id, source_endpoint, payload_hash, NULL::VARCHAR AS file_name,\n"
        f"       {_sql_time('arrived_at')} AS arrived_at, {_sql_time('loaded_at')} AS loaded_at{entity_ts}\n"
        f"FROM {spec.raw_table}\n"
        f"WHERE is_malformed IS DISTINCT FROM TRUE AND upper(coalesce(load_status, 'LOADED')) = 'LOADED'"
    )


def _stage_sql(spec: FeedSpec) -> str:
    order = ", ".join(f"{c} DESC NULLS LAST" for c in spec.order_columns)
    columns = ", ".join(spec.staged_columns)
    return (
        f"SELECT {columns} FROM (\n"
        f"  SELECT *, row_number() OVER (PARTITION BY {spec.key} ORDER BY {order}) AS pick\n"
        f"  FROM ({_versions_sql(spec)}) WHERE {spec.key} IS NOT NULL\n"
        f") WHERE pick = 1"
    )


STAGE_CUSTOMERS_SQL = _stage_sql(feeds.CUSTOMERS)
STAGE_ACCOUNTS_SQL = _stage_sql(feeds.ACCOUNTS)
STAGE_CARDS_SQL = _stage_sql(feeds.CARDS)
STAGE_MERCHANTS_SQL = _stage_sql(feeds.MERCHANTS)
STAGE_PAYMENT_EVENTS_SQL = _stage_sql(feeds.PAYMENT_EVENTS)
STAGE_CHARGEBACKS_SQL = _stage_sql(feeds.CHARGEBACKS)
STAGE_RISK_EVENTS_SQL = _stage_sql(feeds.RISK_EVENTS)
STAGE_FX_RATES_SQL = _stage_sql(feeds.FX_RATES)
STAGED_SQL = {name: _stage_sql(spec) for name, spec in feeds.FEEDS.items()}
VERSIONS_SQL = {name: _versions_sql(spec) for name, spec in feeds.FEEDS.items()}
