"""The n-gram join against a comparison of all pairs, on made-up documents."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from paylake.llm import ngram_join
from tests.llm.conftest import SCHEMA, made_up_texts

WORD = r"[^\x20\x09-\x0D]+"


def all_pairs(texts: dict[int, str | None], percent: int) -> dict[int, tuple[int, int]]:
    """Set size and smallest reachable id of every document."""
    sets = {}
    for i, text in texts.items():
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def found(docs) -> dict[int, tuple[int, int]]:
    return {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.find_groups(docs).collect() if r.doc_id is not None}


def test_groups_match_all_pairs(odd_docs):
    texts = {r.doc_id: r.text for r in odd_docs.collect() if r.doc_id is not None}
    assert found(odd_docs) == all_pairs(texts, 80)
    assert ngram_join.find_groups(odd_docs).count() == odd_docs.count()


def edited_copies(count: int, seed: int) -> dict[int, str]:
    """Copies of a few texts with some words changed, so that many pairs lie close to the threshold; all share a passage."""
    rng = random.Random(seed)
    originals = [t.split()[:90] for t in made_up_texts(4, seed)]
    passage, texts = "a passage that every one of these texts quotes in full".split(), {}
    for i in range(count):
        body = [*originals[i % 4], *passage]
        for _ in range(rng.randrange(5)):
            body[rng.randrange(len(body))] = f"new{rng.randrange(40)}"
        texts[i] = " ".join(body)
    return texts


@pytest.mark.parametrize("percent", [60, 80, 95])
def test_a_tree_finds_the_links_between_groups(percent):
    texts = edited_copies(120, seed=2)
    names = {}
    sets = [np.unique([names.setdefault(tuple(w[k:k + 5]), len(names)) for k in range(len(w) - 4)]) for w in map(str.split, texts.values())]
    everyone = np.arange(len(sets))
    group = {i: i for i in everyone}
    for a, b in ngram_join.joining_links(sets, everyone, everyone, everyone, percent):
        assert 100 * len(np.intersect1d(sets[a], sets[b])) >= percent * len(np.union1d(sets[a], sets[b])) and group[a] != group[b]
        old, new = max(group[a], group[b]), min(group[a], group[b])
        group = {i: new if g == old else g for i, g in group.items()}
    wanted = {i: g for i, (_, g) in all_pairs(texts, percent).items()}
    assert group == wanted and 1 < len(set(wanted.values())) < len(texts)


def test_large_neighbourhoods_are_compared_in_blocks(spark):
    texts = edited_copies(90, seed=4)
    rows = spark.createDataFrame([(i, 7, t.split()) for i, t in texts.items()], "node bigint, area bigint, words array<string>")
    sets = rows.select("node", F.array_distinct(F.transform(F.sequence(F.lit(0), F.size("words") - 5), lambda i: F.xxhash64(
        F.slice("words", i + 1, 5)))).alias("shingles"))
    members = rows.join(sets, "node").select("node", "area", F.size("shingles").cast("bigint").alias("n"))
    group = {i: i for i in texts}
    for link in ngram_join.links_between(members, sets, ngram_join.ALIKE, block_sets=20).collect():
        old, new = max(group[link.a], group[link.b]), min(group[link.a], group[link.b])
        group = {i: new if g == old else g for i, g in group.items()}
    assert group == {i: g for i, (_, g) in all_pairs(texts, 80).items()}


def test_a_widespread_passage_does_not_connect_other_texts(spark):
    rng = random.Random(6)
    passage = [f"quoted{i}" for i in range(40)]
    texts = {i: [*(f"own{i // 2}x{rng.randrange(10**6) if i % 2 and k == 99 else k}" for k in range(100)), *passage] for i in range(60)}
    rows = spark.createDataFrame([(i, 7, t) for i, t in texts.items()], "node bigint, area bigint, words array<string>")
    sets = rows.select("node", F.transform(F.sequence(F.lit(0), F.size("words") - 5), lambda i: F.xxhash64(F.slice("words", i + 1, 5))).alias("shingles"))
    members = rows.join(sets, "node").select("node", "area", F.size("shingles").cast("bigint").alias("n"))
    divided = {r.node: r.area for r in ngram_join.narrowed(members, sets, ngram_join.ALIKE, block_sets=20).collect()}
    assert divided == {i: i - i % 2 for i in texts}
    assert {r.area for r in ngram_join.narrowed(members, sets, ngram_join.ALIKE).collect()} == {7}  # small enough to be compared at once


def test_an_empty_table_has_no_groups(spark):
    assert ngram_join.find_groups(spark.createDataFrame([], SCHEMA)).count() == 0
