"""The Merkle manifest against a plain tree, and proofs of changed rows."""

from __future__ import annotations

import collections
import hashlib

import pytest
from pyspark.sql import functions as F

from paylake.llm import manifest
from tests.llm.conftest import SCHEMA

VALUES = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_root(nodes: list[str], fanout: int) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0]


@pytest.mark.parametrize(("fanout", "height"), [(3, 8), (3, 1), (2, 1), (4, 0)])
def test_roots_match_a_plain_tree_and_every_proof_leads_there(odd_docs, fanout, height):
    groups = collections.defaultdict(list)
    for row in odd_docs.collect():
        leaf = digest(*["-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in VALUES])
        groups[row.source].append((row.doc_id is not None, row.doc_id or 0, leaf))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    roots = {s: plain_root([leaf for *_, leaf in sorted(groups[s])], fanout) for s in order}
    rows = manifest.build(odd_docs, VALUES, fanout=fanout, height=height).withColumn("folded", manifest.folded(F.col("leaf"), F.col("proof"))).collect()
    assert sorted(r.leaf for r in rows) == sorted(leaf for g in groups.values() for *_, leaf in g)
    assert {(r.source, r.group_root) for r in rows} == set(roots.items())
    assert {(r.root, r.folded) for r in rows} == {(plain_root([roots[s] for s in order], fanout),) * 2}


def test_a_changed_row_does_not_lead_to_the_root(odd_docs):
    changed = manifest.leaf_digest(*[F.col(c) for c in VALUES[:-1]], F.when(F.col("doc_id") == 3, "other").otherwise(F.col("text")))
    rows = manifest.build(odd_docs.withColumn("now", changed), VALUES, carried=("now",))
    wrong = rows.where(manifest.folded(F.col("now"), F.col("proof")) != F.col("root")).collect()
    assert [r.doc_id for r in wrong] == [3]


def test_single_rows_empty_tables_and_clashing_names(spark):
    one = spark.createDataFrame([(1, "a", None, None, None, 1, "x", "y")], SCHEMA)
    row = manifest.build(one, VALUES).first()
    assert row.root == row.group_root == row.leaf and row.proof == []
    assert manifest.build(spark.createDataFrame([], SCHEMA), VALUES).count() == 0
    with pytest.raises(ValueError, match="root"):
        manifest.build(one.withColumn("root", F.lit(1)), VALUES, carried=("root",))
