"""From raw documents to an encoded training corpus, in five stages.

Each stage takes ``(spark, docs, root)`` and works on everything its predecessor kept. All but the last
return the columns of ``documents``:

1. quality rules: documents that break a rule go
2. near duplicates: one document of each group stays
3. secrets: found credentials are masked in the text
4. mix: documents are left out or repeated until every source has its share of words
5. encode: the texts become token ids

``run`` writes each stage to the shared work folder and reads it again, so a failure repeats one stage at
most. Rows are told apart by all of their columns, so that texts which share a doc_id, or have none, are documents of their
own; a NULL source is a source of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm import bpe, mixing, near_dups, quality, secrets
from paylake.llm.queries import table
from paylake.session import work_dir


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return quality.keep_accepted(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return near_dups.keep_one_of_each(docs)


def masked_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    masked = secrets.redact(docs, secrets.scan_secrets(docs))
    return masked.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return mixing.take(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return bpe.encode(docs).withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("secrets", masked_documents),
    ("source mix", mixed_documents),
    ("encoding", encoded_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs, folder = table(spark, root, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
