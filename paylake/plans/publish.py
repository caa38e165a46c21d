"""Publishing models into the raw, stage, curated and observability namespaces.

Staging models become views in ``stage``, dimensions, facts and marts documented
tables in ``curated`` (facts partitioned by date), and operational reports tables in
``observability``. Namespaces live under a folder the caller chooses, so published
tables survive the session and can be read by any later job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylake import feeds
from paylake.operators.staging import staging_query
from paylake.sources.lake import Lake
from paylake.sources.raw import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA, PARTITION_COLUMNS, is_partitioned

NAMESPACES = ("raw", "stage", "curated", "observability")


def create_namespaces(spark: SparkSession, warehouse: str, prefix: str = "") -> dict[str, str]:
    """Create the four namespaces (if missing) under ``warehouse``; returns their names."""
    names = {}
    for ns in NAMESPACES:
        name = f"{prefix}{ns}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{warehouse.rstrip('/')}/{name}.db'")
        names[ns] = name
    return names


def publish(df: DataFrame, namespace: str, name: str, description: str,
            partition_by: list[str] | None = None) -> DataFrame:
    """Write a model as a documented table and return the table, so downstream models
    read the published rows instead of recomputing their lineage."""
    spark = df.sparkSession
    table = f"{namespace}.{name}"
    if partition_by:
        # Otherwise every task writes a file into every folder.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('comment' = '{description.replace(chr(39), '')}')")
    return spark.table(table)


def publish_view(spark: SparkSession, namespace: str, name: str, description: str, query: str) -> DataFrame:
    """Define a documented view that outlives the session, or define it anew."""
    text = description.replace("'", "")
    spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{name} TBLPROPERTIES ('comment' = '{text}') AS {query}")
    return spark.table(f"{namespace}.{name}")


def register_raw(spark: SparkSession, namespace: str, name: str, path: str) -> None:
    """Expose a raw feed's stored files as an external table of the raw namespace."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ENVELOPE_SCHEMA.fields)
    folders = f"PARTITIONED BY ({', '.join(PARTITION_COLUMNS)})" if is_partitioned(spark, path) else ""
    spark.sql(f"DROP TABLE IF EXISTS {namespace}.{name}")  # external: the files stay
    spark.sql(f"CREATE TABLE {namespace}.{name} ({columns}) USING parquet {folders} LOCATION '{path}'")
    if folders:
        spark.sql(f"MSCK REPAIR TABLE {namespace}.{name}")


def publish_staging(spark: SparkSession, namespaces: dict[str, str], lake: Lake, descriptions: dict[str, str]) -> None:
    """Expose the raw feeds, and over them every staging model as a view ``stg_<feed>``.

    A view reads all of a feed's files at the time it is queried. Batches that landed beside a stored lake replace the
    stored ones.
    """
    raw = namespaces["raw"]
    for name, description in descriptions.items():
        table, parts = feeds.feed(name).raw_table, []
        for suffix, path, replaced in lake.stored_parts(name):
            register_raw(spark, raw, table + suffix, path)
            hidden = ", ".join(f"'{batch}'" for batch in replaced)
            kept = f" WHERE coalesce(ingestion_batch_id NOT IN ({hidden}), true)" if replaced else ""
            parts.append(f"SELECT {', '.join(ENVELOPE_COLUMNS)}, _metadata.file_path AS file_name FROM {raw}.{table}{suffix}{kept}")
        nothing = f"SELECT {', '.join(f'CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}' for f in ENVELOPE_SCHEMA.fields)}, '' AS file_name WHERE false"
        source = " UNION ALL ".join(parts) or nothing
        publish_view(spark, namespaces["stage"], f"stg_{name}", description, staging_query(feeds.feed(name), f"({source})"))


def catalog_listing(spark: SparkSession, namespaces: dict[str, str]) -> DataFrame:
    """(namespace, table_name, description) of everything published."""
    rows = []
    for ns, name in namespaces.items():
        for table in spark.catalog.listTables(name):
            props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {name}.{table.name}").collect()}
            rows.append((ns, table.name, props.get("comment")))
    return spark.createDataFrame(rows, "namespace string, table_name string, description string")
