"""Small document tables made up for these tests, odd rows included."""

from __future__ import annotations

import random

import pytest


SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, measures int, ids string, score string"


def made_up_texts(count: int, seed: int = 3) -> list[str]:
    """Sentences of invented words, with some near copies."""
    rng = random.Random(seed)
    words = [a + b for a in ("ba", "ko", "ti", "ren", "sul", "mo") for b in ("la", "the", "ni", "dor", "es", "va", "x")] + ["the", "of", "and"]
    texts = []
    for i in range(count):
        if i % 5 == 4:
            body = texts[-1].split(" ")
            body[rng.randrange(len(body))] = "changed"
        else:
            body = [rng.choice(words) for _ in range(rng.randrange(60, 160))]
        texts.append(" ".join(body))
    return texts


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Normal rows, NULLs in every column, empty and blank texts, repeated rows, a very long text and clashing columns."""
    texts = made_up_texts(40)
    rows = [(i, t, "en", f"s{i % 3}", len(t), 1, "x", "y") for i, t in enumerate(texts)]
    rows += [(100, None, "en", "s1", None, None, None, None), (101, "", None, None, 0, 1, "x", "y"), (102, " \n\t ", "de", "s2", 4, 1, "x", "y"),
             (None, texts[0], None, "s1", 1, 1, "x", "y"), (103, "one two", "en", "s0", 7, 1, "x", "y"), rows[1], rows[1],
             (104, "long words here " * 20_000, "en", "s0", 320_000, 1, "x", "y"), (105, "a" * 70_000 + " é\U0001f600 end", "fr", "s0", 1, 1, "x", "y")]
    return spark.createDataFrame(rows, SCHEMA)
