"""The training-text operators applied to a folder's ``documents`` table: ``(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm import bpe, fill_in_middle, fingerprints, language_model, licences, mixing, near_dups, ngram_join, quality, secrets, token_counts, toxicity
from paylake.session import prepare


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    judged = quality.apply_rules(table(spark, root, "documents").select("doc_id", "text"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *[F.col(f"measures.{c}").alias(c) for c in counts],
                         (F.size("base_failures") > 0).alias("base_failed"), quality.accepted().alias("kept"),
                         "failures")


def fingerprint_edits(spark: SparkSession, root: str) -> DataFrame:
    """Winnowed fingerprints of every document and of its edited text, with their likeness."""
    return fingerprints.fingerprint_edits(table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    mixed = mixing.mix(table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def licence_findings(spark: SparkSession, root: str) -> DataFrame:
    """The licences that each document states, with the licence sentences found."""
    return licences.scan_licences(table(spark, root, "documents").select("doc_id", "text")).drop("text")


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Every secret candidate of the documents with its chance of being real; values are shown as digests."""
    found = secrets.scan_secrets(table(spark, root, "documents"))
    return found.select("doc_id", "position", F.length("value").alias("length"), F.sha2("value", 256).alias("value_sha256"),
                        "score", "is_secret")


def _remainder(of: int) -> Column:
    """crc32 of the document's id as text, modulo ``of``: a fixed split of the documents."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % of


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a third of the documents takes no part in training."""
    docs = table(spark, root, "documents").select("doc_id", "text", "lang")
    labels = table(spark, root, "labels").select("doc_id", "toxic")
    # The sample has a fixed size, so its ids can go to the texts.
    sample = toxicity.sampled(labels.where(_remainder(3) != 1))
    model = toxicity.fit(docs.join(F.broadcast(sample), "doc_id"))
    scored = toxicity.score(docs.withColumn("held_out", _remainder(3) == 1), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"),
                         toxicity.flagged(F.col("score"), F.col("lang"), model).alias("flagged"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Byte-level BPE ids of every document and the text decoded from them, as digests."""
    coded = bpe.decode(bpe.encode(table(spark, root, "documents").select("doc_id", "text")))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs.withColumn("n_bytes", F.octet_length(F.coalesce("text", F.lit(""))).cast("long")))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one to keep."""
    return near_dups.find_groups(table(spark, root, "documents"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document under a word model learned from nine tenths of them."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return language_model.score_texts(docs.withColumn("held_out", _remainder(10) == 0))


def middles_moved(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its middle moved to the end, and the text restored from that, as digests."""
    moved = fill_in_middle.rearrange(table(spark, root, "documents").select("doc_id", "text"))
    restored = fill_in_middle.restore(moved.withColumn("output_sha256", F.sha2("output", 256)))
    return restored.select("doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars", "output_sha256",
                           F.sha2("restored", 256).alias("restored_sha256"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of every document under an exact join of word n-gram sets."""
    return ngram_join.find_groups(table(spark, root, "documents"))
