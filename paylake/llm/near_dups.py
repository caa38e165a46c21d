"""Near-duplicate documents by MinHash, checked by odd sketches and then on the full shingle sets.

1. Every document becomes the set of its distinct word shingles. Documents with equal sets form a class;
   only one of each class goes on.
2. A class gets ``bands * rows`` MinHash samples. Classes that agree in a whole band share a bucket. With the
   defaults a pair at the threshold shares none in fewer than 2 of 10,000 cases.
3. The samples are also folded into an odd sketch: a bitmap that holds the parity of the samples falling on
   each bit. The number of differing bits of two sketches estimates high similarities well, so most
   false candidates go here, at the price of a few machine words.
4. What is left is compared on the full shingle sets.

Pairs within a bucket are not listed. Each member is compared with the bucket's smallest one first, which
joins groups of copies with one comparison each. Where members of a bucket are still in different groups, those
outside the largest group try single members of it, the most similar sketch first, as long as that links many.
What is then still apart is compared with the whole bucket, block by block.

Defined cases: a NULL text, or one without words, has an empty set and is linked with nothing. A text with
fewer words than a shingle is one shingle. Rows that repeat a doc_id count as one document; a row without a
doc_id is never linked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.llm.text import ascii_lower, word_hashes
from paylake.operators.components import component_labels
from paylake.session import checkpoint_root

SKETCH_LONGS = 8
BROADCAST_IDS = 1_000_000  # 16 bytes each at most


@dataclass(frozen=True)
class Settings:
    """What counts as a near duplicate, and how candidates are found."""

    shingle: int = 5
    percent: int = 75
    bands: int = 32
    rows: int = 5
    seed: int = 11

    @property
    def samples(self) -> int:
        return self.bands * self.rows

    @property
    def most_differing_bits(self) -> int:
        """Bits in which two sketches differ at a similarity five standard deviations below the threshold."""
        t, bits = self.percent / 100, 64 * SKETCH_LONGS
        low = t - 5 * math.sqrt(t * (1 - t) / self.samples)
        return math.ceil(bits * (1 - math.exp(-4 * self.samples * (1 - low) / bits)) / 2 + math.sqrt(bits) / 2)


def shingles_of(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct 64-bit hashes of all runs of ``size`` words, sorted; all words as one run if there are fewer."""
    if not len(words):
        return np.empty(0, np.uint64)
    runs = max(len(words) - size + 1, 1)
    mixed = np.zeros(runs, np.uint64)
    for k in range(min(size, len(words))):
        mixed = (mixed ^ words[k: k + runs]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def _samples(sets: list[np.ndarray], s: Settings) -> np.ndarray:
    """MinHash samples, one row for each (non-empty) set."""
    rng = np.random.default_rng(s.seed)
    factors = rng.integers(0, 2**31, s.samples, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    offsets = rng.integers(0, 2**32, s.samples, dtype=np.uint32)
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.concatenate([[0], np.cumsum([len(x) for x in sets])[:-1]])
    return np.stack([np.minimum.reduceat(values * a ^ b, starts) for a, b in zip(factors, offsets)], axis=1)


def _band_keys(samples: np.ndarray, s: Settings) -> np.ndarray:
    keys = np.broadcast_to(np.arange(1, s.bands + 1, dtype=np.uint64), (len(samples), s.bands)).copy()
    for part in range(s.rows):
        keys = (keys ^ samples[:, part::s.rows].astype(np.uint64)) * np.uint64(0xBF58476D1CE4E5B9)
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def _odd_sketches(samples: np.ndarray) -> np.ndarray:
    bits = 64 * SKETCH_LONGS
    mixed = (samples.astype(np.uint64) + (np.arange(samples.shape[1], dtype=np.uint64) << np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    place = (mixed >> np.uint64(40)).astype(np.int64) % bits + np.arange(len(samples))[:, None] * bits
    odd = np.bincount(place.ravel(), minlength=len(samples) * bits) & 1
    return np.packbits(odd.astype(np.uint8).reshape(len(samples), bits), axis=1).view(np.int64)


def _lists(rows: np.ndarray, kept: np.ndarray) -> pa.Array:
    """One list per document from the rows of those that are ``kept``; the others have an empty one."""
    offsets = np.concatenate([[0], np.cumsum(kept * (rows.shape[1] if len(rows) else 0))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.ravel(), pa.int64()))


def signatures(docs: DataFrame, text: str = "text", s: Settings = Settings(), words_at_once: int = 250_000) -> DataFrame:
    """(doc_id, n_shingles, set_key, bands, sketch): ``set_key`` is equal for equal shingle sets."""
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("words")
            ends, hashes = np.asarray(words.offsets, dtype=np.int64), np.asarray(words.values).view(np.uint64)
            at = 0
            while at < len(words):  # whole texts, about ``words_at_once`` words together
                to = max(at + 1, int(np.searchsorted(ends, ends[at] + words_at_once, side="right")) - 1)
                sets = [shingles_of(hashes[ends[i]: ends[i + 1]], s.shingle) for i in range(at, to)]
                full = [x for x in sets if len(x)]
                samples = _samples(full, s) if full else np.empty((0, s.samples), np.uint32)
                kept = np.array([len(x) > 0 for x in sets])
                keys = [int(x.sum(dtype=np.uint64)).to_bytes(8, "big") + int(np.bitwise_xor.reduce(x * x)).to_bytes(8, "big")
                        if len(x) else None for x in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, to - at), pa.array([len(x) for x in sets], pa.int64()), pa.array(keys, pa.binary()),
                     _lists(_band_keys(samples, s), kept), _lists(_odd_sketches(samples), kept)],
                    names=["doc_id", "n_shingles", "set_key", "bands", "sketch"])
                at = to

    hashed = docs.select("doc_id", word_hashes(ascii_lower(F.col(text))).alias("words"))
    kind = dict(docs.dtypes)["doc_id"]
    return hashed.mapInArrow(signed, f"doc_id {kind}, n_shingles bigint, set_key binary, bands array<bigint>, sketch array<bigint>")


def shingle_sets(docs: DataFrame, text: str = "text", s: Settings = Settings(), wanted: DataFrame | None = None) -> DataFrame:
    """(doc_id, shingles) with the full set of each document, or of those whose doc_id is in ``wanted``."""
    if wanted is not None:
        # Texts are far larger than ids: as long as the ids fit in a small broadcast, the texts stay where they are.
        few = dict(wanted.dtypes)["doc_id"] in ("bigint", "binary") and wanted.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
        docs = docs.select("doc_id", text).join(F.broadcast(wanted) if few else wanted, "doc_id", "left_semi")

    def as_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles_of(np.asarray(x.values).view(np.uint64), s.shingle).view(np.int64) for x in batch.column("words")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], names=["doc_id", "shingles"])

    hashed = docs.select("doc_id", word_hashes(ascii_lower(F.col(text))).alias("words"))
    return hashed.mapInArrow(as_sets, f"doc_id {dict(docs.dtypes)['doc_id']}, shingles array<bigint>")


def _differing_bits(a: Column, b: Column) -> Column:
    return sum((F.bit_count(F.get(a.sketch, F.lit(i)).bitwiseXOR(F.get(b.sketch, F.lit(i)))) for i in range(SKETCH_LONGS)), F.lit(0))


def _alike(a: Column, b: Column, s: Settings) -> Column:
    """Whether two (n, sketch) structs may belong to similar sets."""
    return (F.least(a.n, b.n) * 100 >= F.greatest(a.n, b.n) * s.percent) & (_differing_bits(a, b) <= s.most_differing_bits)


def confirmed(pairs: DataFrame, docs: DataFrame, text: str, s: Settings) -> DataFrame:
    """The (a, b) pairs whose full shingle sets reach the threshold."""
    pairs = pairs.select("a", "b").distinct().checkpoint(eager=True)
    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct().checkpoint(eager=True)
    sets = shingle_sets(docs, text, s, wanted)
    left, right = (sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"{side}_set")) for side in ("a", "b"))
    shared = pairs.join(left, "a").join(right, "b").withColumn("shared", F.size(F.array_intersect("a_set", "b_set")))
    return shared.where(F.col("shared") * 100 >= (F.size("a_set") + F.size("b_set") - F.col("shared")) * s.percent).select("a", "b")


def _shared_shingles(rows: list[np.ndarray], columns: list[np.ndarray], at_once: int = 4096) -> np.ndarray:
    """How many shingles each set of ``rows`` shares with each of ``columns``."""
    both = [*rows, *columns]
    _, place, uses = np.unique(np.concatenate(both), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(both)), [len(x) for x in both])
    several = uses[place] > 1
    place, owner = np.unique(place[several], return_inverse=True)[1], owner[several]
    order = np.argsort(place, kind="stable")
    place, owner = place[order], owner[order]
    shared = np.zeros((len(rows), len(columns)), np.float32)
    for first in range(0, int(place[-1]) + 1 if len(place) else 0, at_once):
        part = slice(*np.searchsorted(place, [first, first + at_once]))
        holds = np.zeros((len(both), at_once), np.float32)
        holds[owner[part], place[part] - first] = 1
        shared += holds[:len(rows)] @ holds[len(rows):].T
    return shared.astype(np.int64)


def _joining(linked: np.ndarray, labels: np.ndarray) -> Iterator[tuple[int, int]]:
    """Those of the links (row, column) that join two groups; ``labels`` has the groups of rows, then of columns."""
    group = np.unique(labels, return_inverse=True)[1]
    for row in np.flatnonzero(linked.any(axis=1)):
        columns = np.flatnonzero(linked[row])
        met, at = np.unique(group[len(linked) + columns], return_index=True)
        yield from ((row, column) for column in columns[at[met != group[row]]])
        group[np.isin(group, met)] = group[row]


def links_in_blocks(members: DataFrame, docs: DataFrame, text: str, s: Settings, block_sets: int = 1000,
                    block_shingles: int = 1_000_000) -> DataFrame:
    """(a, b) links on full sets that join all groups with a link between them in some bucket.

    ``members`` has (bucket, node, label, n): the members of each bucket, their groups and set sizes. A bucket is cut
    into blocks of bounded size. Each task compares two blocks, so sets travel once per block and not once per pair.
    """
    members = members.checkpoint(eager=True)
    blocks = members.groupBy("bucket").agg(
        F.greatest(F.ceil(F.count("*") / block_sets), F.ceil(F.sum("n") / block_shingles)).cast("int").alias("blocks"))
    sets = shingle_sets(docs, text, s, members.select(F.col("node").alias("doc_id")).distinct().checkpoint(eager=True))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (members.join(blocks, "bucket").withColumn("block", block)
             .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("bucket", "node", "label", "block", F.least("block", "partner").alias("low"), F.greatest("block", "partner").alias("high"))
             .join(sets.dropDuplicates(["doc_id"]).withColumnRenamed("doc_id", "node"), "node"))
    kind = dict(docs.dtypes)["doc_id"]

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        block, node = table.column("block").to_numpy(), table.column("node").combine_chunks()
        found = [np.asarray(x.values) for x in table.column("shingles")]
        rows, columns = (np.flatnonzero(block == side.as_py()) for side in key[1:])
        shared = _shared_shingles([found[i] for i in rows], [found[i] for i in columns]) if len(rows) and len(columns) else np.zeros((0, 0))
        size = np.array([len(x) for x in found], np.int64)
        linked = shared * 100 >= (size[rows][:, None] + size[columns] - shared) * s.percent if shared.size else shared > 0
        labels = table.column("label").to_numpy()
        pairs = [(rows[i], columns[j]) for i, j in _joining(linked, np.concatenate([labels[rows], labels[columns]]))] if shared.size else []
        a, b = (pa.array([pair[side] for pair in pairs], pa.int64()) for side in (0, 1))
        return pa.table({"a": node.take(a), "b": node.take(b)})

    return dealt.groupBy("bucket", "low", "high").applyInArrow(compare, f"a {kind}, b {kind}")


def find_groups(docs: DataFrame, text: str = "text", s: Settings = Settings()) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row; the smallest doc_id of a group is its id and is kept."""
    checkpoint_root(docs.sparkSession)
    signed = signatures(docs, text, s).checkpoint(eager=True)
    classes = signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("node"), F.first("bands").alias("bands"),
        F.struct(F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch")).alias("about")).checkpoint(eager=True)
    banded = classes.select("node", F.explode("bands").alias("bucket"))
    hubs = banded.groupBy("bucket").agg(F.min("node").alias("hub"), F.max("node").alias("top")).where("hub != top").select("bucket", "hub")
    members = banded.join(hubs, "bucket").checkpoint(eager=True)
    about = classes.select("node", "about")

    def plausible(pairs: DataFrame) -> DataFrame:
        a, b = (about.select(F.col("node").alias(side), F.col("about").alias(f"{side}_about")) for side in ("a", "b"))
        return pairs.join(a, "a").join(b, "b").where(_alike(F.col("a_about"), F.col("b_about"), s))

    to_hub = members.where("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    links = confirmed(plausible(to_hub), docs, text, s).checkpoint(eager=True)

    def still_open(members: DataFrame, groups: DataFrame) -> DataFrame:
        """Members of the buckets that hold several groups, with their group and the bucket's largest one."""
        grouped = members.join(groups, "node", "left").select("bucket", "node", F.coalesce("label", "node").alias("label"))
        sizes = grouped.groupBy("bucket", "label").agg(F.count("*").alias("size"))
        mixed = sizes.groupBy("bucket").agg(F.max_by("label", F.struct("size", "label")).alias("main"), F.count("*").alias("labels"))
        return grouped.join(mixed.where("labels > 1"), "bucket").join(about, "node").select(
            "bucket", "node", "label", "main", "about").checkpoint(eager=True)

    # Members outside their bucket's largest group try one of its members: of all their buckets, the one with the
    # most similar sketch. That goes on, with other members, while it links at least a tenth of them.
    attempt, open_members = 0, members
    while True:
        open_members = still_open(open_members.select("bucket", "node"), component_labels(links, "a", "b"))
        guides = open_members.where("label = main").groupBy("bucket").agg(
            F.min_by(F.struct("node", "about"), F.xxhash64("node", F.lit(attempt))).alias("guide"))
        tried = open_members.where("label != main").join(guides, "bucket").where(_alike(F.col("about"), F.col("guide.about"), s))
        best = tried.groupBy(F.col("node").alias("a")).agg(
            F.min_by("guide.node", F.struct(_differing_bits(F.col("about"), F.col("guide.about")), "guide.node")).alias("b"))
        found = confirmed(best, docs, text, s).checkpoint(eager=True)
        links, attempt = links.unionByName(found), attempt + 1
        if found.count() * 10 <= open_members.where("label != main").select("node").distinct().count():
            break

    # What is still apart is compared with all of its buckets, in blocks.
    this, other = open_members.alias("this"), open_members.select("bucket", "label", "about").alias("other")
    apart = this.join(other, (F.col("this.bucket") == F.col("other.bucket")) & (F.col("this.label") != F.col("other.label"))
                      & _alike(F.col("this.about"), F.col("other.about"), s), "left_semi").select("bucket", "node", "label", "about.n")
    more = links_in_blocks(apart, docs, text, s)
    final = component_labels(links.unionByName(more), "a", "b")

    by_class = classes.select("set_key", "node").join(final, "node", "left").select("set_key", F.coalesce("label", "node").alias("component"))
    return (signed.select("doc_id", "n_shingles", "set_key").join(by_class, "set_key", "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def _sortable(number: Column) -> Column:
    """Eight bytes in the order of the numbers; NULL comes last."""
    return F.coalesce(F.unhex(F.lpad(F.hex(number.cast("bigint").bitwiseXOR(F.lit(-2**63))), 16, "0")), F.unhex(F.lit("FF" * 8)))


def keep_one_of_each(docs: DataFrame, text: str = "text", s: Settings = Settings()) -> DataFrame:
    """One row of each near-duplicate group: the one with the smallest doc_id, a number.

    Rows are told apart by all of their columns. Different texts that share a doc_id, or have none, are different
    documents here, and of rows that are equal throughout one stays.
    """
    row = F.concat(_sortable(F.col("doc_id")), _sortable(F.xxhash64(*docs.columns)))
    rows = docs.select("*", row.alias("__row"))
    groups = find_groups(rows.select(F.col("__row").alias("doc_id"), F.col(text).alias("text")), "text", s)
    kept = groups.where("kept").select(F.col("doc_id").alias("__row")).distinct()
    return rows.join(kept, "__row", "left_semi").dropDuplicates(["__row"]).select(docs.columns)
