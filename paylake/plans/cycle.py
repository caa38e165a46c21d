"""One scheduled cycle of the lake: land what was delivered, keep the ledgers, test and publish the models.

The stored lake is read and never changed. Everything the job writes lies under ``home``, which stays from cycle to cycle:

- ``raw``: the landed batches and their manifests; they replace stored batches of the same id
- ``ledgers``: rows added to the run audit, the replay queue and the quarantine
- ``warehouse``: the published tables

Every step can be repeated. Batches are replaced whole, ledger rows have ids that depend on what they record, and
published tables are written anew. A cycle that failed halfway is simply run again, and a second run over the same
deliveries adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.functions import md5_bigint, parse_utc
from paylake.plans import observability, publish, quality, rebuild, replay
from paylake.plans.ledgers import append_evolving, append_new, read_ledger
from paylake.plans.models import Models
from paylake.session import checkpoint_root
from paylake.sources import landing
from paylake.sources.lake import GrowingLake
from paylake.sources.raw import path_exists

JOB = "ingest_and_transform"


def _ledger(lake: GrowingLake, home: str, name: str) -> DataFrame:
    """A ledger's stored rows and those that cycles have added."""
    parts = [lake.table(name)] if lake.exists(name) else []
    if path_exists(lake.spark, f"{home}/ledgers/{name}"):
        parts.append(read_ledger(lake.spark, f"{home}/ledgers/{name}"))
    if not parts:
        raise FileNotFoundError(f"the lake {lake.root} has no {name}")
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1], allowMissingColumns=True)


def landing_attempts(lines: DataFrame, landed: DataFrame, loaded_at: str) -> DataFrame:
    """One audit row per delivery file: its row count, or why it was refused.

    Files without a usable line count 0 rows. ``landed`` holds the stored envelope rows.
    """
    name, at = F.col("file_name"), parse_utc(F.lit(loaded_at))
    rows = landed.groupBy("source_endpoint", "ingestion_batch_id").agg(F.count("*").alias("rows"))
    valid = landing.valid_delivery(name)
    files = lines.select("file_name").distinct().select(
        name, valid.alias("valid"), landing.delivery_feed(name).alias("source_endpoint"), landing.delivery_batch(name).alias("ingestion_batch_id"))
    return files.join(rows, ["source_endpoint", "ingestion_batch_id"], "left").select(
        md5_bigint(F.concat_ws("|", F.lit(JOB), name, F.lit(loaded_at))).alias("audit_id"), F.lit(JOB).alias("dag_id"),
        F.concat(F.lit("land_"), F.col("source_endpoint")).alias("task_id"), F.lit(f"scheduled__{loaded_at}").alias("run_id"),
        "ingestion_batch_id", "source_endpoint", at.alias("started_at"), at.alias("finished_at"),
        F.when(F.col("valid"), "SUCCESS").otherwise("FAILED").alias("status"), F.when(F.col("valid"), F.coalesce("rows", F.lit(0))).alias("row_count"),
        F.when(~F.col("valid"), "unknown feed or invalid batch id").alias("error_message"), at.alias("inserted_at"))


def update_quarantine(spark: SparkSession, path: str, rejected: DataFrame, replaced: list[tuple[str, str]]) -> None:
    """Add newly rejected rows, and mark those REPLAYED that the replaced batches delivered without fault."""
    rejected = rejected.checkpoint(eager=True)
    if path_exists(spark, path) and replaced:
        batches = spark.createDataFrame(replaced, "source_endpoint string, ingestion_batch_id string")
        pending = replay.current_quarantine(read_ledger(spark, path)).where("replay_status = 'PENDING'")
        solved = pending.join(batches, ["source_endpoint", "ingestion_batch_id"], "left_semi").join(rejected, "quarantine_id", "left_anti")
        append_evolving(spark, path, solved.withColumn("replay_status", F.lit("REPLAYED")).checkpoint(eager=True))
    append_new(spark, path, rejected, "quarantine_id")


def run(spark: SparkSession, root: str, home: str, loaded_at: str = "2026-11-02T00:00:00Z", prefix: str = "") -> DataFrame:
    """Run one cycle and return the daily portfolio mart over the lake as it is then.

    ``root`` is the stored lake, with the deliveries in ``incoming_lines``. Failing data tests are reported in
    ``observability.staging_quality_report`` and do not stop the cycle. ``prefix`` is put before the namespaces' names.
    """
    home = home.rstrip("/")
    lake = GrowingLake(spark, root, f"{home}/raw")
    checkpoint_root(lake.spark)
    lines = lake.table("incoming_lines")
    replaced = landing.land(lake.spark, lines, lake.landed, loaded_at)

    names = lines.select("file_name").distinct().checkpoint(eager=True)
    attempts = landing_attempts(names, landing.read_lake(lake.spark, lake.landed), loaded_at)
    append_new(lake.spark, f"{home}/ledgers/ingest_run_audit", attempts, "audit_id")
    update_quarantine(lake.spark, f"{home}/ledgers/quarantine", observability.quarantine_rejected_rows(
        observability.all_envelopes(lake.envelopes), loaded_at), replaced)
    queue = f"{home}/ledgers/replay_queue"
    served = replay.replay_queued_batches(_ledger(lake, home, "replay_queue"), names, loaded_at)
    append_evolving(lake.spark, queue, served.checkpoint(eager=True))
    missing = observability.replay_queue_update(_ledger(lake, home, "ingest_run_audit"), _ledger(lake, home, "replay_queue"), loaded_at)
    append_evolving(lake.spark, queue, missing.checkpoint(eager=True))

    models = Models(lake.spark, root, lake)
    ns = publish.create_namespaces(lake.spark, f"{home}/warehouse", prefix)
    rebuild.publish_staged(models, ns)
    report = quality.staging_quality_report(lake.spark, quality.quality_violation_rows(models.staged_models))
    publish.publish(report, ns["observability"], "staging_quality_report", "The declared data tests and their verdicts.")
    rebuild.publish_curated(models, lambda layer, *model: publish.publish(model[2], ns[layer], model[0], model[1], *model[3:]))
    # A later cycle replaces the table; the returned rows stay.
    return lake.spark.table(f"{ns['curated']}.mart_daily_portfolio").checkpoint(eager=True)
