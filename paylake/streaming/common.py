"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paylake.sources.raw import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA, path_exists


def stream_path(path: str) -> str:
    """A path the file stream source accepts: a folder, or a glob naming single files.

    The source reads a plain path as a folder; a single Parquet file is turned into a
    one-file glob.
    """
    if path.endswith(".parquet") and not any(ch in path for ch in "*?[{"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_envelope_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Raw envelope files as a stream, with the source file path as ``file_name``.

    All files that wait form one micro-batch unless ``files_per_trigger`` says otherwise. A micro-batch has fixed costs and
    looks up what came before it, so many small ones take far longer over the same rows.
    """
    path = stream_path(path)
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path).select(*ENVELOPE_COLUMNS, F.col("_metadata.file_path").alias("file_name"))


def run_until_done(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query to process everything, surfacing its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def write_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    """Write one micro-batch's output under its epoch; a replayed epoch overwrites itself."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/epoch={epoch_id}")


def earlier_epochs(spark: SparkSession, path: str, epoch_id: int) -> DataFrame | None:
    """What micro-batches before this one wrote, or None for the first. A replayed micro-batch must not see later ones."""
    if not path_exists(spark, f"{path}/epoch={epoch_id - 1}"):
        return None
    return spark.read.parquet(path).where(F.col("epoch") < epoch_id).drop("epoch")
