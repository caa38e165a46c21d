"""The typed raw view over stored, missing and all feeds."""

from __future__ import annotations

import os

from paylake import feeds, queries
from paylake.sources.raw import scan_raw


def test_missing_feed_is_an_empty_relation_of_the_same_type(spark, scratch, small_dir):
    stored = queries.empty_feed_relation(spark, small_dir)
    missing = scan_raw(spark, os.path.join(scratch, "never_loaded"))
    assert stored.count() > 0 and missing.count() == 0
    assert missing.dtypes == stored.dtypes and len(missing.columns) == 10


def test_lake_scan_returns_every_stored_row(spark, odd_dir):
    tables = [f"{odd_dir}/{feeds.feed(name).raw_table}.parquet" for name in feeds.FEED_NAMES]
    stored = sum(spark.read.parquet(path).count() for path in tables if os.path.exists(path))
    assert queries.scan_raw_lake(spark, odd_dir).count() == stored
