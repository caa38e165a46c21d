"""Fill-in-the-middle texts against a plain version, and back."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from paylake.llm import fill_in_middle
from tests.llm.conftest import SCHEMA

COLUMNS = ["n_lines", "form", "prefix_chars", "middle_chars", "output"]


def plain(doc_id: int | None, text: str | None, rate: int, spm_share: int) -> tuple:
    text, drawn = text or "", hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(drawn[8 * k: 8 * k + 8], 16) for k in range(4)]
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    i, j = sorted(x % (len(lines) + 1) for x in h[:2])
    p, m, s = ("".join(part) for part in (lines[:i], lines[i:j], lines[j:]))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= rate:
        return len(lines), "plain", None, None, text
    return (len(lines), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}") if h[3] % 100 < spm_share else (
        len(lines), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}")


def made_up_lines(count: int) -> list[str]:
    """Short texts, made up of characters of one to four bytes, line breaks, marks and parts of marks."""
    rng, parts = random.Random(8), ["a", "é", "\n", "\n", "\n\n", "\U0001f600", "word ", "<", "S>", "P>", "<M"]
    return ["".join(rng.choices([*parts, "<P>", "<M>"] if i % 9 == 0 else parts, k=rng.randrange(14))) for i in range(count)]


def test_output_matches_the_plain_version_and_gives_back_the_text(spark, monkeypatch):
    monkeypatch.setattr(fill_in_middle, "BYTES_AT_ONCE", 500)
    texts = made_up_lines(3000)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for rate, spm_share in ((100, 50), (70, 20)):
        moved = fill_in_middle.rearrange(docs, rate=rate, spm_share=spm_share)
        rows = fill_in_middle.restore(moved.withColumn("kept", F.col("output"))).collect()
        assert {r.doc_id: r.restored for r in rows} == dict(enumerate(texts))
        assert {r.doc_id: (r.n_lines, r.form, r.prefix_chars, r.middle_chars, r.kept) for r in rows} == {
            i: plain(i, t, rate, spm_share) for i, t in enumerate(texts)}


def test_odd_rows_keep_their_other_columns(spark, odd_docs):
    moved = fill_in_middle.rearrange(odd_docs.withColumn("form", F.lit(5)))
    assert moved.columns == [*[c for c in odd_docs.columns if c != "text"], *COLUMNS]
    rows = sorted((str(r.doc_id), *[str(r[c]) for c in COLUMNS]) for r in moved.collect())
    assert rows == sorted((str(r.doc_id), *map(str, plain(r.doc_id, r.text, 100, 50))) for r in odd_docs.collect())
    none = fill_in_middle.rearrange(spark.createDataFrame([], SCHEMA))
    assert fill_in_middle.restore(none).count() == 0
