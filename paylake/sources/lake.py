"""Named tables of one lake folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.feeds import FEED_NAMES, feed
from paylake.session import prepare
from paylake.sources import landing
from paylake.sources.raw import empty_envelope, path_exists, read_envelope


class Lake:
    """Tables of a lake folder: ``<root>/<table>.parquet`` files or ``<root>/<table>`` folders.

    Raw feeds are ``<feed>_raw``; ``incoming_lines``, ``ingest_run_audit`` and
    ``replay_queue`` are the landing area and the two operational ledgers.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = prepare(spark)
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        file_path = f"{self.root}/{table}.parquet"
        if path_exists(self.spark, file_path):
            return file_path
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        return path_exists(self.spark, self.path(table))

    def table(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    def envelope(self, feed_name: str) -> DataFrame:
        """One feed's stored envelope rows; a feed never loaded gives zero typed rows."""
        spec = feed(feed_name)
        path = self.path(spec.raw_table)
        if not path_exists(self.spark, path):
            return empty_envelope(self.spark)
        return read_envelope(self.spark, path)

    def stored_parts(self, feed_name: str) -> list[tuple[str, str, list[str]]]:
        """Where a feed's rows lie: (name suffix, path, batches that are no longer valid there)."""
        path = self.path(feed(feed_name).raw_table)
        return [("", path, [])] if path_exists(self.spark, path) else []

    @cached_property
    def envelopes(self) -> dict[str, DataFrame]:
        return {name: self.envelope(name) for name in FEED_NAMES}


class GrowingLake(Lake):
    """A stored lake that is only read, and the batches that have landed beside it since.

    A landed batch replaces the stored one whole, also if it has no rows.
    """

    def __init__(self, spark: SparkSession, root: str, landed: str):
        super().__init__(spark, root)
        self.landed = landed.rstrip("/")

    def stored_parts(self, feed_name: str) -> list[tuple[str, str, list[str]]]:
        batches = landing.landed_batches(self.spark, self.landed, feed_name)
        parts = [(suffix, path, batches) for suffix, path, _ in super().stored_parts(feed_name)]
        path = landing.feed_root(self.landed, feed_name)
        return [*parts, ("_landed", path, [])] if path_exists(self.spark, path) else parts

    def envelope(self, feed_name: str) -> DataFrame:
        rows = empty_envelope(self.spark)
        for _, path, replaced in self.stored_parts(feed_name):
            part = read_envelope(self.spark, path)
            rows = rows.unionByName(part.where(F.coalesce(~F.col("ingestion_batch_id").isin(replaced), F.lit(True))) if replaced else part)
        return rows
