"""Which payload fields and value types each feed really delivers."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake import feeds
from paylake.functions import has_json_key, parse_utc

# Fields that every good record carries besides those of its feed.
DELIVERY_FIELDS = ("source_endpoint", "ingestion_batch_id", "payload_hash", "arrived_at", "is_late_arrival")


def expected_fields(spec: feeds.FeedSpec) -> list[str]:
    return [spec.key, *[f.name for f in spec.fields], *DELIVERY_FIELDS]


def schema_drift_report(spark: SparkSession, envelopes: Mapping[str, DataFrame]) -> DataFrame:
    """Per feed, top-level field and JSON type: records, batches and the first load; ``absent`` for missing expected fields.

    Most records of a feed look alike. Each is reduced to its shape, the names and types of its fields, and only one
    example of every shape is taken apart.
    """
    rows = reduce(DataFrame.unionByName, [envelope.where(~F.col("is_malformed").eqNullSafe(True)).select(
        F.lit(name).alias("feed"), "payload_hash", "ingestion_batch_id", "loaded_at", "raw_payload") for name, envelope in envelopes.items()])
    record = F.try_parse_json("raw_payload")
    shaped = rows.where(~has_json_key("raw_payload", "error")).withColumn("shape", F.schema_of_variant(record)).where("shape LIKE 'OBJECT<%'").withColumn(
        "shape_id", F.xxhash64("shape"))
    examples = shaped.groupBy("feed", "shape_id").agg(F.first("raw_payload").alias("example"))
    fields = examples.select("feed", "shape_id", F.try_parse_json("example").alias("record")).lateralJoin(
        spark.tvf.variant_explode(F.col("record").outer()).select(F.col("key").alias("field_name"), F.schema_of_variant("value").alias("kind"))).drop("record")
    json_type = (F.when(F.col("kind") == "STRING", "string").when(F.col("kind") == "BOOLEAN", "boolean").when(F.col("kind") == "VOID", "null")
                 .when(F.col("kind").startswith("OBJECT<"), "object").when(F.col("kind").startswith("ARRAY<"), "array").otherwise("number"))
    fields = fields.select("feed", "shape_id", "field_name", json_type.alias("json_type"))

    expected = spark.createDataFrame([(spec.name, name) for spec in feeds.FEEDS.values() for name in expected_fields(spec)], "feed string, field_name string")
    absent = examples.select("feed", "shape_id").join(expected, "feed").join(fields, ["feed", "shape_id", "field_name"], "left_anti")
    fields = fields.unionByName(absent.withColumn("json_type", F.lit("absent")))

    # A delivery counts once, however often its copies were stored.
    deliveries = shaped.groupBy("feed", "payload_hash").agg(
        F.min(F.struct("ingestion_batch_id", "shape_id")).alias("d"), F.min(parse_utc("loaded_at")).alias("loaded_at"))
    counted = deliveries.groupBy("feed", "d.shape_id", "d.ingestion_batch_id").agg(F.count("*").alias("records"), F.min("loaded_at").alias("loaded_at"))
    known = expected.withColumn("is_expected", F.lit(True))
    return counted.join(fields, ["feed", "shape_id"]).groupBy("feed", "field_name", "json_type").agg(
        F.sum("records").alias("records"), F.countDistinct("ingestion_batch_id").alias("batches"), F.min("loaded_at").alias("first_loaded_at")).join(
            known, ["feed", "field_name"], "left").select(
                "feed", "field_name", "json_type", F.coalesce("is_expected", F.lit(False)).alias("is_expected"), "records", "batches", "first_loaded_at")


_EXPECTED_ROWS = ", ".join(f"('{spec.name}', '{name}')" for spec in feeds.FEEDS.values() for name in expected_fields(spec))
_RECORDS = " UNION ALL ".join(
    f"SELECT '{name}' AS feed, payload_hash, any_value(ingestion_batch_id) AS batch, min(loaded_at) AS loaded_at, any_value(raw_payload) AS doc "
    f"FROM {name}_raw WHERE is_malformed IS DISTINCT FROM TRUE AND json_valid(raw_payload) AND json_type(raw_payload) = 'OBJECT' "
    f"AND NOT list_contains(json_keys(raw_payload), 'error') GROUP BY payload_hash" for name in feeds.FEED_NAMES)
SCHEMA_DRIFT_REPORT_SQL = f"""
WITH records AS ({_RECORDS}),
expected(feed, field_name) AS (VALUES {_EXPECTED_ROWS}),
delivered AS (SELECT DISTINCT feed, payload_hash, batch, loaded_at, doc, unnest(json_keys(doc)) AS field_name FROM records),
typed AS (
  SELECT feed, batch, loaded_at, field_name,
    CASE json_type(doc, '$."' || field_name || '"') WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
      WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type
  FROM delivered
  UNION ALL
  SELECT feed, batch, loaded_at, field_name, 'absent' FROM records JOIN expected USING (feed) WHERE NOT list_contains(json_keys(doc), field_name))
SELECT feed, field_name, json_type, (feed, field_name) IN (SELECT (feed, field_name) FROM expected) AS is_expected, count(*) AS records,
  count(DISTINCT batch) AS batches, min(timezone('UTC', CAST(loaded_at AS TIMESTAMPTZ))) AS first_loaded_at
FROM typed GROUP BY feed, field_name, json_type
"""
