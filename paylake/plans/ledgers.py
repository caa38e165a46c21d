"""Append-only operational ledgers on plain Parquet, with additive schema evolution.

Parquet tables cannot be updated in place, so every change is a new row version and
readers take the latest one. New columns are added by writing files that carry them;
readers merge the schemas, so older rows read NULL in new columns and older readers,
which ask only for the columns they know, keep working.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.sources.raw import path_exists


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """All stored rows, with the union of every schema version."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def append_evolving(spark: SparkSession, path: str, rows: DataFrame,
                    defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Append rows that may carry new columns; columns they lack take their defaults.

    Returns the ledger as stored after the append.
    """
    defaults = dict(defaults or {})
    if path_exists(spark, path):
        stored = read_ledger(spark, path)
        for field in stored.schema.fields:
            if field.name not in rows.columns:
                value = defaults.get(field.name)
                rows = rows.withColumn(field.name, F.lit(value).cast(field.dataType))
        ordered = [f.name for f in stored.schema.fields] + [c for c in rows.columns if c not in stored.columns]
        rows = rows.select(*ordered)
    rows = rows.select(*[
        F.coalesce(F.col(c), F.lit(defaults[c]).cast(rows.schema[c].dataType)).alias(c) if c in defaults else F.col(c)
        for c in rows.columns
    ])
    rows.write.mode("append").parquet(path)
    return read_ledger(spark, path)


def append_new(spark: SparkSession, path: str, rows: DataFrame, key: str) -> DataFrame:
    """Append only rows whose ``key`` is not stored yet, so reruns add nothing."""
    if path_exists(spark, path):
        stored_keys = read_ledger(spark, path).select(F.col(key).alias("_stored")).distinct()
        rows = rows.join(stored_keys, F.col(key) == F.col("_stored"), "left_anti")
    rows.write.mode("append").parquet(path)
    return read_ledger(spark, path)


def retry_rows(audit: DataFrame) -> DataFrame:
    """For each distinct FAILED attempt, a RETRY_SCHEDULED row pointing back at it."""
    failed = audit.where(F.col("status") == F.lit("FAILED")).dropDuplicates()
    return failed.select(
        (-F.col("audit_id")).alias("audit_id"), "dag_id", "task_id", "run_id", "ingestion_batch_id",
        "source_endpoint", "started_at", "finished_at", F.lit("RETRY_SCHEDULED").alias("status"), "row_count",
        "inserted_at", F.col("audit_id").alias("retry_of"),
    )


def ledger_with_retries(audit: DataFrame) -> DataFrame:
    """The audit ledger after appending retry rows with the new ``retry_of`` column.

    Stored rows read NULL in ``retry_of``; appended rows take the default 'n/a' for
    the error_message they lack.
    """
    appended = retry_rows(audit).withColumn("error_message", F.lit("n/a"))
    stored = audit.withColumn("retry_of", F.lit(None).cast("bigint"))
    return stored.unionByName(appended.select(*stored.columns))


def record_ledger_versions(spark: SparkSession, path: str, current: DataFrame, keys: list[str],
                           recorded_at) -> DataFrame:
    """Append a new version of every ledger row and return the latest version per key.

    ``recorded_at`` stamps the versions; readers keep, per key, the row with the
    greatest ``inserted_at``.
    """
    from paylake.operators.latest import descending, latest_per_key

    versions = current.withColumn("inserted_at", F.lit(recorded_at).cast("timestamp"))
    versions.write.mode("append").parquet(path)
    return latest_per_key(read_ledger(spark, path), keys, descending(["inserted_at"]))


def record_attempt(spark: SparkSession, path: str, rows: DataFrame, attempt: dict, write) -> DataFrame:
    """Run ``write(rows)`` as one load attempt and append its audit row.

    The row count is observed while the rows are written, so counting costs no
    second pass. A failure is logged with its message and raised again.
    """
    from pyspark.sql import Observation

    observation = Observation("attempt")
    observed = rows.observe(observation, F.count(F.lit(1)).alias("row_count"))
    record = dict(attempt)
    try:
        write(observed)
        record.update(status="SUCCESS", row_count=observation.get["row_count"], error_message=None)
        failure = None
    except Exception as exc:
        record.update(status="FAILED", row_count=None, error_message=str(exc))
        failure = exc
    finished = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    record.setdefault("finished_at", finished)
    record.setdefault("inserted_at", finished)
    schema = ("audit_id bigint, dag_id string, task_id string, run_id string, ingestion_batch_id string, "
              "source_endpoint string, started_at timestamp, finished_at timestamp, status string, "
              "row_count bigint, error_message string, inserted_at timestamp")
    names = [part.split()[0] for part in schema.split(", ")]
    spark.createDataFrame([tuple(record.get(n) for n in names)], schema).write.mode("append").parquet(path)
    if failure is not None:
        raise failure
    return read_ledger(spark, path)
