"""paylake: a Spark-native payments lake.

Lands NDJSON payment feeds as idempotent Parquet batches, stages them into typed
current-state tables, checks their quality and builds dimensions, type 2 histories,
currency-normalised facts and portfolio, fraud and ingestion marts. Every job is a
DataFrame plan, so the same code runs on a laptop and on a large cluster.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
