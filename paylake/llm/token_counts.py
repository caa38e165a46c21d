"""Token counts without token ids.

A byte-level tokenizer merges bytes within pre-tokens only, so a text has as many tokens as its
pre-tokens have together. Words repeat a lot. Each task therefore tokenises every distinct pre-token it
meets once, keeps only the number of pieces, looks that number up for the pre-tokens of each document,
and adds up.

The lookup table lives in the task: the pre-tokens of all documents are several times the size of the
stored texts, and joining them across the cluster would move all of that.

Defined cases: a NULL or empty text has no tokens. Strings of the tokenizer's added tokens count as one
token each, as the tokenizer reads them by default.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from paylake.llm.bpe import PATTERN
from paylake.llm.text import full_text

# Distinct pre-tokens that a worker remembers before it starts afresh. It bounds memory, not results.
REMEMBERED = 500_000


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class PieceCounter:
    """Counts tokens of texts with one tokenizer file."""

    def __init__(self, path: str, remembered: int = REMEMBERED):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task for each core
        self.tokenizer, self.remembered, self.pieces = Tokenizer.from_file(path), remembered, {}
        with open(path, encoding="utf-8") as file:
            added = sorted((token["content"] for token in json.load(file)["added_tokens"]), key=len, reverse=True)
        self.added = regex.compile("|".join(map(regex.escape, added))) if added else None
        self.split = regex.compile(PATTERN).findall

    def count(self, texts: list[str]) -> list[int]:
        fixed = [0] * len(texts)
        found = []
        for at, text in enumerate(texts):
            if self.added and (hits := self.added.findall(text)):
                fixed[at] = len(hits)
                found.append([token for part in self.added.split(text) for token in self.split(part)])
            else:
                found.append(self.split(text))
        if len(self.pieces) > self.remembered:
            self.pieces = {}
        unseen = list(set().union(*found) - self.pieces.keys())
        encoded = self.tokenizer.encode_batch_fast(unseen, add_special_tokens=False)
        self.pieces.update((token, len(e)) for token, e in zip(unseen, encoded))
        return [own + sum(map(self.pieces.__getitem__, tokens)) for own, tokens in zip(fixed, found)]


@lru_cache(maxsize=2)
def counter(path: str) -> PieceCounter:
    return PieceCounter(path)


def count_tokens(docs: DataFrame, text: str = "text", tokenizer: str | None = None, chars_at_once: int = 1_000_000) -> DataFrame:
    """Every input row without its text, with ``n_tokens``."""
    path = tokenizer or default_tokenizer()
    kept = [f for f in docs.schema.fields if f.name not in (text, "n_tokens")]
    schema = T.StructType([*kept, T.StructField("n_tokens", T.LongType())])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = counter(path)
        for batch in batches:
            numbers, waiting, size = [], [], 0
            for value in batch.column("__text"):
                waiting.append(value.as_py())
                size += len(waiting[-1])
                if size >= chars_at_once:
                    numbers += pieces.count(waiting)
                    waiting, size = [], 0
            numbers += pieces.count(waiting)
            yield pa.RecordBatch.from_arrays([*[batch.column(f.name) for f in kept], pa.array(numbers, pa.int64())],
                                             names=[*[f.name for f in kept], "n_tokens"])

    return docs.select(*[f.name for f in kept], full_text(F.col(text)).alias("__text")).mapInArrow(counted, schema)
