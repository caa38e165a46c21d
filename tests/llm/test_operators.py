"""The training-text operators against plain Python versions, on made-up documents."""

from __future__ import annotations

import collections
import hashlib
import math
import re
import textwrap

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paylake.llm import bpe, fingerprints, language_model, licences, mixing, near_dups, quality, secrets, token_counts, toxicity
from tests.llm.conftest import SCHEMA, made_up_texts

WORD = r"[^\x20\x09-\x0D]+"


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_quality_counts_match_a_plain_count(odd_docs):
    def plain(text):
        tokens, lines = re.findall(WORD, text or ""), [x for x in (text or "").split("\n") if re.search(WORD, x)]
        seen = collections.Counter(zip(tokens, tokens[1:], tokens[2:]))
        covered = {i + k for i, w in enumerate(zip(tokens, tokens[1:], tokens[2:])) if seen[w] > 1 for k in range(3)}
        return len(tokens), sum(map(len, tokens)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)

    for row in quality.measures(odd_docs, into="counts").collect():
        c = row.counts
        assert (c.n_words, c.word_chars, c.n_symbols, c.n_dup_lines, c.n_repeat_words) == plain(row.text), row.doc_id


def test_quality_keeps_own_columns_and_drops_symbol_noise(spark, odd_docs):
    kept = quality.keep_accepted(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert 0 in ids and not ids & {100, 101, 102, 103, 104}
    noisy = spark.createDataFrame([(1, " ".join(f"{w}###" for w in made_up_texts(1)[0].split()))], "doc_id bigint, text string")
    assert quality.keep_accepted(noisy).count() == 0


def test_a_repeated_short_line_does_not_condemn_a_text_of_few_lines(spark):
    body = made_up_texts(6)
    texts = [f"A heading.\n{body[0]}\nA heading.", "\n".join([body[1], body[2][:300], body[2][:300]]), "\n".join([body[3], *["More."] * 9])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    failed = {r.doc_id: "repeated lines" in r.failures for r in quality.apply_rules(docs).collect()}
    assert failed == {0: False, 1: True, 2: True}


def test_winnowing_keeps_the_rightmost_smallest_hash_of_each_window(spark):
    text = made_up_texts(1)[0]
    row = spark.createDataFrame([(text,)], "text string").select(
        fingerprints.winnow(F.col("text")).alias("e"), F.transform(F.sequence(F.lit(0), F.size(F.split("text", " ")) - 3), lambda i: F.shiftrightunsigned(
            F.xxhash64(*[F.get(F.split("text", " "), i + k) for k in range(3)]), 33)).alias("h")).select(
        fingerprints.entry_positions(F.col("e")).alias("p"), "h").first()
    expected = []
    for start in range(len(row.h) - 7):
        at = min(range(start, start + 8), key=lambda i: (row.h[i], -i))
        if at not in expected:
            expected.append(at)
    assert list(row.p) == expected


def test_fingerprints_follow_the_next_document(odd_docs):
    rows = {r.doc_id: r for r in fingerprints.fingerprint_edits(odd_docs.where("doc_id < 40").dropDuplicates(["doc_id"]), buckets=5).collect()}
    texts = made_up_texts(40)
    for i, text in enumerate(texts):
        quarter, following = len(text) // 4, texts[(i + 1) % 40]
        edited = text[: len(text) - quarter] + following[:quarter]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert rows[3].near_next > 0.5 > rows[0].near_next
    assert fingerprints.fingerprint_edits(odd_docs).count() == odd_docs.count()


def test_licence_rules_match_ordered_sentences(spark):
    mit = licences.SENTENCES["mit-grant"] + " " + licences.SENTENCES["mit-condition"]
    docs = spark.createDataFrame([(1, mit), (2, "Text.\nReleased under the MIT License.\nMore."), (3, "no licence"), (4, None),
                                  (5, " ".join(licences.SENTENCES[s] for s in ("bsd-grant", "bsd-source", "bsd-binary")))], "doc_id bigint, text string")
    found = {r.doc_id: [tuple(x) for x in r.licences] for r in licences.scan_licences(docs).collect()}
    assert found == {1: [("MIT", 1)], 2: [("MIT", 1)], 3: [], 4: [], 5: [("BSD-2-Clause", 1)]}
    assert all(any(cue in wording.lower() for cue in licences.CUES) for wording in licences.SENTENCES.values())


def test_licences_are_found_in_wrapped_texts(spark):
    def lines(names, width, mark="", start=""):
        return "\n".join(mark + line for name in names for line in [*textwrap.wrap(start + licences.SENTENCES[name], width), ""])

    bsd = ("bsd-grant", "bsd-source", "bsd-binary")
    head = "MIT License\nCopyright (c) 2020 Somebody\n"
    texts = {1: head + lines(("mit-grant", "mit-condition"), 75), 2: lines(bsd, 70, " * "), 3: lines(bsd, 72, "# ", "1. "),
             4: lines(("gpl-grant", "gpl-warranty"), 72), 5: lines(("apache-header", "apache-copy"), 46, "// ") + "http://host",
             6: "A tool\nReleased under the MIT License\nby somebody", 7: lines(bsd, 70, "", "a) ").replace("\n", "\r\n")}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = {r.doc_id: [tuple(x) for x in r.licences] for r in licences.scan_licences(docs).collect()}
    assert found == {i: [(name, 1)] for i, name in enumerate(
        ("MIT", "BSD-2-Clause", "BSD-2-Clause", "GPL-3.0-or-later", "Apache-2.0", "MIT", "BSD-2-Clause"), 1)}


def test_every_known_licence_is_found_in_its_wrapped_wording(spark):
    expected = dict(enumerate(licences.RULES))
    texts = {i: "A tool.\n\n" + "\n".join(" * " + line for s in ids for line in [*textwrap.wrap(licences.SENTENCES[s], 64), ""]) + "\nThe end."
             for i, (_, ids) in expected.items()}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = {r.doc_id: [tuple(x) for x in r.licences] for r in licences.scan_licences(docs).collect()}
    assert found == {i: [(name, 1)] for i, (name, _) in expected.items()}


def test_secrets_are_found_and_masked(spark):
    # Tokens made up for the test.
    token = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [(i, f'some words token = "{token(i)}" more' if i % 2 else f"plain {'internationalisation' * 2} word", "s") for i in range(60)]
    nameless = [(None, f'some words token = "{token(1)}" more', "s"), (None, f"the words {token(1)} stay", "s")]
    docs = spark.createDataFrame([*rows, (99, None, None), (98, "", "s")], "doc_id bigint, text string, source string")
    found = secrets.scan_secrets(docs)
    assert {r.value for r in found.where("is_secret").collect()} == {token(i) for i in range(1, 60, 2)}
    masked = {r.doc_id: r.text for r in secrets.redact(docs, found).collect()}
    # Rows without an id are masked by their own findings.
    without_id = spark.createDataFrame(nameless, docs.schema)
    own = secrets.candidates(without_id.limit(1)).withColumn("is_secret", F.lit(True))
    assert {r.text for r in secrets.redact(without_id, own).collect()} == {'some words token = "[secret]" more', nameless[1][1]}
    assert masked[1] == 'some words token = "[secret]" more' and masked[0] == rows[0][1] and masked[99] is None


def test_values_named_after_parts_of_harmless_words_are_secrets(spark):
    # Tokens made up for the test.
    token = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    names = ["token", "shared_secret", "SharedAccessKey", "mail@example.com token"]
    rows = [(i, f"text {names[i % 4]} = {token(i)} end" if i % 2 or i % 3 else f"checksum sha256: {token(i)} end", "s") for i in range(120)]
    found = {r.doc_id: r.is_secret for r in secrets.scan_secrets(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()}
    assert found == {i: bool(i % 2 or i % 3) for i in range(120)}


def test_every_part_of_a_key_and_short_passwords_are_masked(spark):
    # Tokens and passwords made up for the test.
    token = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [(i, f'some words token = "{token(i)}" more' if i % 2 else f"plain {'internationalisation' * 2} word") for i in range(60)]
    rows += [(i, f"password = pw{token(i)[:8]} then" if i % 2 else "the token: string and secret: patience") for i in range(60, 100)]
    parts = [token(i) for i in range(200, 207)]
    rows += [(100, f'token = "{parts[0]}.{parts[1]}.{parts[2]}" end'), (101, f'{{"token":"{parts[3]}","secret":"{parts[4]}"}}'),
             (102, f"http://host/?token={parts[5]}&secret={parts[6]}"), (103, "the 4dmin1 has password: '4dmin1' here"),
             (104, 'db password="x9$k\\E2!q7" end')]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("source", F.lit("s"))
    found = secrets.scan_secrets(docs)
    values = {r.value for r in found.collect()}
    assert all(any(part in value for value in values) for part in parts) and set(parts[:5]) <= values
    masked = {r.doc_id: r.text for r in secrets.redact(docs, found).collect()}
    assert not [part for part in parts if any(part in text for text in masked.values())]
    assert masked[61] == "password = [secret] then" and masked[60] == rows[60][1]
    assert masked[103] == "the 4dmin1 has password: '[secret]' here" and masked[104] == 'db password="[secret]" end'


def test_mix_takes_each_source_near_its_target(spark, odd_docs):
    rows = mixing.mix(odd_docs).collect()
    assert len(rows) == odd_docs.count() and max(r.copies for r in rows) <= 2
    texts = made_up_texts(600)
    docs = spark.createDataFrame([(i, t, f"s{min(i % 7, 3)}") for i, t in enumerate(texts)], "doc_id bigint, text string, source string")
    taken, target = collections.Counter(), {}
    first = mixing.mix(docs).collect()
    for r in first:
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 200 for s in target)
    assert sorted(first) == sorted(mixing.mix(docs.repartition(5)).collect())
    assert mixing.take(docs).count() == sum(r.copies for r in first)


def test_targets_share_what_full_sources_leave(spark):
    sizes = {"a": 100, "b": 1000, "c": 10, None: 500}
    got = {r.source: r.target for r in mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")).collect()}
    weights, open_, left, expected = {"a": 5, "b": 2, "c": 1, None: 5}, set(sizes), 1.5 * 1610, {}
    while True:
        share = {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] > 2 * sizes[s]}
        if not full:
            break
        expected |= {s: 2 * sizes[s] for s in full}
        left, open_ = left - sum(2 * sizes[s] for s in full), open_ - full
    assert got == pytest.approx(expected | share)


def test_bpe_matches_the_library_and_decodes_exactly(odd_docs):
    coder = bpe.encoding(bpe.default_ranks())
    # Small chunks, so that most texts are stitched; one text has no place to stitch at.
    coded = bpe.decode(bpe.encode(odd_docs.withColumn("copy", F.col("text")), chunk=200, overlap=60)).collect()
    assert len(coded) == odd_docs.count()
    for row in coded:
        assert row.ids == coder.encode_ordinary(row.copy or "") and bytes(row.decoded) == (row.copy or "").encode()


def test_token_counts_match_the_library(spark):
    texts = [*made_up_texts(10), "", None, "a <|endoftext|> b  <|endoftext|>\n\n c", "it's  \n\n 12 é"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    library = Tokenizer.from_file(token_counts.default_tokenizer())
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs).collect()}
    assert got == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}


def test_near_duplicate_groups_match_all_pairs(odd_docs):
    sets = {}
    for r in odd_docs.where("doc_id is not null").collect():
        w = re.findall(WORD, lowered(r.text))
        sets[r.doc_id] = {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    rows = near_dups.find_groups(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows if r.doc_id is not None} == {i: (len(sets[i]), group[i]) for i in sets}
    kept = near_dups.keep_one_of_each(odd_docs)
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(set(group.values()))


def test_different_texts_that_share_an_id_all_stay(spark):
    texts = made_up_texts(4)
    rows = [(1, texts[0], "a"), (1, texts[1], "a"), (1, texts[2], "b"), (1, texts[2], "b"), (2, texts[2], "c"), (None, texts[3], "a"), (None, texts[0], "a"), (-5, texts[1], "b")]
    kept = near_dups.keep_one_of_each(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, texts[0], "a"), (-5, texts[1], "b"), (1, texts[2], "b"), (None, texts[3], "a")], key=str)


def test_links_in_blocks_join_the_same_groups_as_all_pairs(spark):
    words = made_up_texts(1, seed=3)[0].split()[:60]
    texts = {i: " ".join([*words[:60 - i % 9 * 2], *[f"own{i % 12}x{k}" for k in range(i % 9 * 2)]]) for i in range(60)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    sets = {i: {tuple(t.split()[k:k + 5]) for k in range(56)} for i, t in texts.items()}
    members = spark.createDataFrame([(7, i, i // 2, 56) for i in texts], "bucket bigint, node bigint, label bigint, n bigint")

    def groups(pairs):
        group = {i: i // 2 for i in texts}
        for a, b in pairs:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
        return group

    alike = {(a, b) for a in texts for b in texts if a != b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    for block_sets in (7, 1000):
        found = {(r.a, r.b) for r in near_dups.links_in_blocks(members, docs, "text", near_dups.Settings(), block_sets).collect()}
        assert found <= alike and groups(found) == groups(alike) and len(set(groups(found).values())) > 1


def test_language_model_scores_match_a_plain_model(odd_docs):
    docs = odd_docs.dropDuplicates(["doc_id"]).withColumn("held_out", F.col("doc_id") % 4 == 0)
    texts = {r.doc_id: (bool(r.held_out), [*re.findall(WORD, lowered(r.text)), 0]) for r in docs.collect()}
    grams = collections.Counter()  # a text starts behind an end, written as 0

    def contexts(t):
        return [tuple([0, *t][max(0, i - 1):i + 1]) for i in range(len(t))]

    for held_out, t in texts.values():
        if not held_out:
            grams.update((w,) for w in t)
            grams.update((h[-1], w) for h, w in zip(contexts(t), t))
            grams.update((*h, w) for h, w in zip(contexts(t), t) if len(h) == 2)
    single = {g: c for g, c in grams.items() if len(g) == 1}
    total = sum(single.values())
    unseen = (sum(c == 1 for c in single.values()) + 1) / (total + 1)

    def chance(h, w):
        if not h:
            return (1 - unseen) * grams[w,] / total if grams[w,] else unseen
        return (grams[*h, w] + 4 * chance(h[1:], w)) / (grams[h] + 4) if grams[h] else chance(h[1:], w)

    for r in language_model.score_texts(docs).collect():
        t = texts[r.doc_id][1]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t), sum(grams[w,] > 0 for w in t), total)
        assert r.score == pytest.approx(sum(math.log10(chance(h, w)) for h, w in zip(contexts(t), t)))


def test_vocabularies_travel_in_fewer_bytes():
    rng = np.random.default_rng(1)
    words, uses = np.unique(rng.integers(0, 2**64, 50_000, np.uint64)), rng.geometric(0.6, 50_000)
    vocabulary = words[np.argsort(-uses, kind="stable")]
    packed = pa.scalar(language_model._pack_steps(vocabulary), pa.binary())
    assert (language_model._unpack_steps(packed) == vocabulary).all() and len(packed.as_py()) < 0.9 * vocabulary.nbytes


def test_toxicity_separates_held_out_texts(spark, odd_docs):
    texts = made_up_texts(400, seed=5)
    rows = [(i, t + (" nastyword indeed" if i % 4 == 0 else ""), int(i % 4 == 0), "en") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int, lang string")
    model = toxicity.fit(docs.where("doc_id % 3 != 0"))
    held_out = toxicity.score(docs.where("doc_id % 3 = 0"), model).collect()
    assert sum((r.score >= 0.7) == bool(r.toxic) for r in held_out) >= 0.95 * len(held_out)
    scored = toxicity.score(odd_docs, model)
    assert scored.count() == odd_docs.count() and scored.where("score is null or score not between 0 and 1").count() == 0
    assert toxicity.fit(docs.where("toxic = 0")) is None


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    for result in (quality.keep_accepted(none), fingerprints.fingerprint_edits(none), licences.scan_licences(none), secrets.scan_secrets(none),
                   mixing.take(none), bpe.decode(bpe.encode(none)), token_counts.count_tokens(none), near_dups.keep_one_of_each(none),
                   language_model.score_texts(none.withColumn("held_out", F.lit(False))), toxicity.score(none, None)):
        assert result.count() == 0
