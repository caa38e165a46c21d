"""Byte-level BPE encoding and decoding of whole texts, long ones in overlapping chunks.

A text is first split into pre-tokens by a pattern, and byte pairs are merged within each. The pattern
reads from left to right and looks at most a few characters ahead, so two readings of the same text that
begin a pre-token at the same place agree from there on. Long texts use that: they are cut into
overlapping chunks, which are pre-tokenised in parallel; neighbouring chunks are joined at the first
place in their overlap where both begin a pre-token; the pieces between these places are encoded in
parallel, and their ids put together. A text whose chunks never fall into step within an overlap (one
run of thousands of letters, for example) is encoded in one piece instead. Short texts are one piece.

Decoding puts the bytes of the ids together. It gives back the text's UTF-8 bytes exactly.

Defined cases: a NULL or empty text has no ids. Special tokens are never produced. Equal long texts are
encoded once.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylake.llm.text import full_text

# How texts are split before merging, as published with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK, OVERLAP = 65_536, 1_024
# No decision of the pattern depends on more characters behind a pre-token's start than a contraction has.
MARGIN = 8


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@lru_cache(maxsize=4)
def encoding(ranks: str) -> tiktoken.Encoding:
    """The encoding of a rank file; each worker process loads it once."""
    with open(ranks, "rb") as lines:
        table = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
    return tiktoken.Encoding(os.path.basename(ranks), pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def _encoded(texts: DataFrame, ranks: str, text: str = "__text") -> DataFrame:
    """Replace the text column by ``ids``."""
    kept = [f for f in texts.schema.fields if f.name != text]
    schema = T.StructType([*kept, T.StructField("ids", T.ArrayType(T.IntegerType()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoding(ranks)
        for batch in batches:
            ids = [np.asarray(bpe.encode_to_numpy(t.as_py(), disallowed_special=()), dtype=np.int32) for t in batch.column(text)]
            offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids], dtype=np.int64)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids or [np.empty(0, np.int32)])))
            yield pa.RecordBatch.from_arrays([*[batch.column(f.name) for f in kept], lists], names=[*[f.name for f in kept], "ids"])

    return texts.mapInArrow(encode, schema)


def _chunk_starts(chunks: DataFrame, overlap: int) -> DataFrame:
    """Add ``head`` and ``tail``: where pre-tokens begin in the first and last ``overlap`` characters, as text offsets.

    Starts behind white space are left out: how white space is split depends on what follows it, so a
    piece must not end there.
    """
    schema = T.StructType([*chunks.schema.fields, T.StructField("head", T.ArrayType(T.IntegerType())),
                           T.StructField("tail", T.ArrayType(T.IntegerType()))])

    def starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = regex.compile(PATTERN)
        for batch in batches:
            heads, tails = [], []
            for start, part in zip(batch.column("start").to_pylist(), batch.column("part").to_pylist()):
                begins = [m.start() for m in pattern.finditer(part) if m.start() and not part[m.start() - 1].isspace()]
                heads.append([start + b for b in begins if b < overlap])
                tails.append([start + b for b in begins if len(part) - overlap <= b < len(part) - MARGIN])
            kind = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(heads, kind), pa.array(tails, kind)],
                                             names=[*batch.schema.names, "head", "tail"])

    return chunks.mapInArrow(starts, schema)


def _pieces(texts: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """(key, part_no, __text): every text of (key, text) as pieces that can be encoded apart."""
    begins = F.sequence(F.lit(0), F.greatest(F.length("text") - overlap - 1, F.lit(0)), F.lit(chunk))
    chunks = texts.select("key", F.explode(begins).alias("start"), "text").select(
        "key", "start", F.substring(F.col("text"), F.col("start") + 1, F.lit(chunk + overlap)).alias("part"))
    in_text = Window.partitionBy("key").orderBy("start")
    stitched = (_chunk_starts(chunks, overlap)
                .withColumn("cut", F.when(F.col("start") == 0, 0).otherwise(
                    F.array_min(F.array_intersect("head", F.lag("tail").over(in_text)))))
                .withColumn("next_cut", F.lead("cut").over(in_text))
                .withColumn("in_step", F.min(F.col("cut").isNotNull()).over(Window.partitionBy("key"))))
    end = F.coalesce(F.col("next_cut"), F.col("start") + F.length("part"))
    cut = stitched.where("in_step").select("key", F.col("start").alias("part_no"), F.substring(
        F.col("part"), F.col("cut") - F.col("start") + 1, end - F.col("cut")).alias("__text"))
    apart = stitched.where("not in_step and start = 0").select("key")
    return cut.unionByName(texts.join(apart, "key", "left_semi").select("key", F.lit(0).alias("part_no"), F.col("text").alias("__text")))


def encode(docs: DataFrame, text: str = "text", ranks: str | None = None, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Every input row without its text, with ``ids``: the token ids of the whole text."""
    ranks = ranks or default_ranks()
    ready = docs.drop("ids").withColumn("__text", full_text(F.col(text))).drop(text)
    long = F.length("__text") > chunk + overlap
    short_ids = _encoded(ready.where(~long), ranks)
    keyed = ready.where(long).withColumn("__key", F.sha2("__text", 256))
    texts = keyed.groupBy(F.col("__key").alias("key")).agg(F.first("__text").alias("text"))
    whole = (_encoded(_pieces(texts, chunk, overlap), ranks).groupBy(F.col("key").alias("__key"))
             .agg(F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("part_no", "ids"))), lambda p: p["ids"])).alias("ids")))
    return short_ids.unionByName(keyed.drop("__text").join(whole, "__key").drop("__key"))


def decode(encoded: DataFrame, ranks: str | None = None, into: str = "decoded") -> DataFrame:
    """Add the bytes that the ``ids`` of each row stand for."""
    ranks = ranks or default_ranks()
    schema = T.StructType([*encoded.schema.fields, T.StructField(into, T.BinaryType())])

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoding(ranks)
        for batch in batches:
            texts = [bpe.decode_bytes(ids.values.to_numpy().tolist()) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=[*batch.schema.names, into])

    return encoded.mapInArrow(decoded, schema)
