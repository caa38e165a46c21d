"""Scores texts with a three-word model kept as a weighted backoff automaton.

A state is a context: the last two words, the last one, or none (the root). An arc leads on from a context for every
word that followed it in training; a failure arc leads to the next shorter context. Reading a text from left to right,
the automaton takes the arc of the next word, or failure arcs until a state has one, and adds up the logarithms of their
weights. It goes on from the longest context that training knows. A text starts behind the end of another one.

    arc h -> w       (count(h w) + prior * p(w after the shorter context)) / (count(h) + prior)
    failure arc      prior / (count(h) + prior)
    root -> w        (1 - unseen) * count(w) / N, or ``unseen`` for words that training never saw

``unseen`` is the share of words that occur once, the usual estimate for new words. Unknown words are one
class, so the probabilities of all words and that class add up to 1 in every state.

The automaton covers all training text and grows with it, so no machine holds all of it. Documents are
taken in blocks. A block asks for the counts of its own n-grams, shards of the count table answer, and the
block's part of the automaton then scores its documents. Counts are summed within a block before they
travel, so frequent n-grams cost no more than rare ones.

Defined cases: a NULL or empty text is just an end. A word that only held-out documents use is unknown.
Without training documents, every word is unknown and has probability 1.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm.text import ascii_lower, word_hashes
from paylake.session import checkpoint_root

ORDER = 3
END = np.uint64(0x5851F42D4C957F2D)
PRIOR = 4.0
BLOCK_WORDS = 1_500_000
SHARD_WORDS = 2_000_000
SHARD_KEY_BITS = 36


def _pack(numbers: np.ndarray) -> bytes:
    """Unsigned integers in compressed form; small or similar ones take little room."""
    planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpack(packed: pa.BinaryScalar) -> np.ndarray:
    content = packed.as_py()
    size = int.from_bytes(content[:8], "little")
    planes = np.frombuffer(pa.decompress(content[8:], decompressed_size=size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view("<u8").ravel()


def _pack_steps(numbers: np.ndarray) -> bytes:
    """Like ``_pack``, for numbers that mostly ascend: only the steps between them are kept."""
    return _pack(np.diff(numbers, prepend=np.uint64(0)))


def _unpack_steps(packed: pa.BinaryScalar) -> np.ndarray:
    return np.cumsum(_unpack(packed), dtype=np.uint64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (block, ids, held_out, lengths, vocabulary, words): texts of about ``BLOCK_WORDS`` words together.

    ``words`` has their places in the block's vocabulary, with an end behind each text.
    """
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        column, at = batch.column("words"), 0
        ends, hashes = np.asarray(column.offsets, dtype=np.int64), np.asarray(column.values).view(np.uint64)
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + BLOCK_WORDS, side="right")) - 1)
            lengths = np.diff(ends[at: to + 1])
            vocabulary, place, uses = np.unique(np.insert(hashes[ends[at]: ends[to]], np.cumsum(lengths), END),
                                                return_inverse=True, return_counts=True)
            order = np.argsort(-uses, kind="stable")  # frequent words get low numbers, which pack well; equally frequent ones ascend
            number_of = np.empty(len(order), np.int64)
            number_of[order] = np.arange(len(order))
            rows = batch.slice(at, to - at)
            yield pa.RecordBatch.from_arrays([
                pa.array([number], pa.int64()), pa.array([rows.column("doc_id").to_pylist()], pa.list_(rows.schema.field("doc_id").type)),
                pa.array([rows.column("held_out").to_pylist()], pa.list_(pa.bool_())), pa.array([(lengths + 1).tolist()], pa.list_(pa.int64())),
                pa.array([_pack_steps(vocabulary[order])], pa.binary()), pa.array([_pack(number_of[place])], pa.binary())],
                names=["block", "ids", "held_out", "lengths", "vocabulary", "words"])
            number, at = number + 1, to


def _trained_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (word, times): how often the training texts of a block use each word."""
    for batch in batches:
        for row in range(len(batch)):
            trained = np.repeat(~np.array(batch.column("held_out")[row].as_py(), dtype=bool), np.asarray(batch.column("lengths")[row].values))
            vocabulary = _unpack_steps(batch.column("vocabulary")[row]).view(np.int64)
            times = np.bincount(_unpack(batch.column("words")[row]).astype(np.int64)[trained], minlength=len(vocabulary))
            yield pa.RecordBatch.from_arrays([pa.array(vocabulary[times > 0]), pa.array(times[times > 0])], names=["word", "times"])


def _ngrams(vocabulary: pa.BinaryScalar, words: pa.BinaryScalar, shard_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a block in order, and for each length the number of the one that ends at each word.

    A key has the shard in its highest bits, then two bits for the length, then the rest of a hash. Of longer n-grams,
    ``SHARD_KEY_BITS`` of the rest are kept: a shard holds a few million of them at every size of the corpus, so about one
    in 10,000 shares its key and is counted too often. Single words keep the whole hash. The first text of a block starts behind an end, too.
    """
    rest = np.uint64(62 - shard_bits)
    kept = np.uint64(max(62 - shard_bits - SHARD_KEY_BITS, 0))
    words = _unpack_steps(vocabulary)[_unpack(words).astype(np.int64)]
    keys, mixed = [], np.zeros(len(words), np.uint64)
    for back in range(ORDER):
        earlier = np.concatenate([np.full(min(back, len(words)), END), words[:max(len(words) - back, 0)]])
        mixed = (mixed * np.uint64(0x9E3779B97F4A7C15) ^ earlier) * np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(32)
        low = mixed & (np.uint64(1) << rest) - np.uint64(1)
        low = low if back == 0 else low >> kept  # without low bits that are always 0, the steps between keys pack well
        keys.append(mixed >> np.uint64(64 - shard_bits) << np.uint64(64 - shard_bits) | np.uint64(back) << rest | low)
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, place.reshape(ORDER, -1)


def _starts(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)[:-1]])


def _questions(shard_bits: int):
    """Rows (block, shard, keys, counts): the distinct n-grams of a block with their training counts."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                block = {name: batch.column(name)[row] for name in batch.schema.names}
                keys, place = _ngrams(block["vocabulary"], block["words"], shard_bits)
                lengths = np.asarray(block["lengths"].values)
                trained = np.tile(np.repeat(~np.array(block["held_out"].as_py(), dtype=bool), lengths), (ORDER, 1))
                trained[2:, _starts(lengths)] = False  # a text's first word has one end before it, not the text before that
                counts = np.bincount(place.ravel(), weights=trained.ravel(), minlength=len(keys)).astype(np.uint64)
                shards = keys >> np.uint64(64 - shard_bits)
                cuts = np.append(np.searchsorted(shards, np.arange(2 ** shard_bits, dtype=np.uint64)), len(keys))
                used = [i for i in range(2 ** shard_bits) if cuts[i] < cuts[i + 1]]
                yield pa.RecordBatch.from_arrays([
                    pa.array([block["block"].as_py()] * len(used), pa.int64()), pa.array(used, pa.int32()),
                    pa.array([_pack_steps(keys[cuts[i]: cuts[i + 1]]) for i in used], pa.binary()),
                    pa.array([_pack(counts[cuts[i]: cuts[i + 1]]) for i in used], pa.binary())], names=["block", "shard", "keys", "counts"])
    return ask


def _answer(table: pa.Table) -> pa.Table:
    """The corpus-wide counts of the n-grams that each block asked a shard for."""
    parts = [_unpack_steps(keys) for keys in table.column("keys")]
    keys, place = np.unique(np.concatenate(parts), return_inverse=True)
    totals = np.bincount(place, weights=np.concatenate([_unpack(c) for c in table.column("counts")])).astype(np.uint64)
    cuts = np.cumsum([len(p) for p in parts])[:-1]
    return pa.table({"block": table.column("block"), "shard": table.column("shard"),
                     "totals": pa.array([_pack(t) for t in np.split(totals[place], cuts)], pa.binary())})


def _traversed(counts: np.ndarray, contexts: np.ndarray, root: np.ndarray, prior: float) -> np.ndarray:
    """The log10 weight that the automaton adds at each word.

    ``counts[k]`` says how often training saw the word after the k words before it, ``contexts[k]`` how often it saw these.
    The state before a word is the longest context with a count. All texts are read at once: each pass takes the arcs that
    the states of one length have, and the failure arcs of the others to the next shorter state.
    """
    arcs = [root]
    for count, context in zip(counts[1:], contexts[1:]):
        arcs.append(np.where(context > 0, (count + prior * arcs[-1]) / (context + prior), arcs[-1]))
    added, reading = np.zeros(len(root)), np.ones(len(root), bool)
    for length in range(ORDER - 1, 0, -1):
        here = reading & (contexts[length] > 0)
        taken = here & (counts[length] > 0)
        added[taken] += np.log10(arcs[length][taken])
        added[here & ~taken] += np.log10(prior / (contexts[length][here & ~taken] + prior))
        reading &= ~taken
    added[reading] += np.log10(root[reading])
    return added


def _scores(tokens: int, types: int, single: int, prior: float, shard_bits: int):
    unseen = (single + 1) / (tokens + 1) if tokens else 1.0

    def score(documents: pa.Table, answers: pa.Table) -> pa.Table:
        row = {name: documents.column(name)[0] for name in documents.column_names}
        lengths = np.asarray(row["lengths"].values)
        _, place = _ngrams(row["vocabulary"], row["words"], shard_bits)
        totals = np.concatenate([_unpack(t) for t in answers.sort_by("shard").column("totals")])
        counts, starts = totals[place].astype(float), _starts(lengths)
        # A context of k words is the k-gram that ends at the word before; texts start behind an end.
        contexts = np.roll(np.concatenate([counts[:1], counts[:-1]]), 1, axis=1)
        contexts[1, starts] = counts[0, lengths[0] - 1]
        contexts[2:, starts] = 0
        root = np.where(counts[0] > 0, (1 - unseen) * counts[0] / max(tokens, 1), unseen)
        base = np.log10((counts[0] + 0.1) / (tokens + 0.1 * (types + 1)))
        return pa.table({
            "doc_id": row["ids"].values, "held_out": row["held_out"].values, "n_tokens": pa.array(lengths, pa.int64()),
            "n_known": pa.array(np.add.reduceat((counts[0] > 0).astype(np.int64), starts), pa.int64()),
            "train_tokens": pa.array([tokens] * len(lengths), pa.int64()),
            "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(_traversed(counts, contexts, root, prior), starts)})
    return score


def score_texts(docs: DataFrame, held_out: str = "held_out", text: str = "text", prior: float = PRIOR) -> DataFrame:
    """Learn from the rows that are not held out and score all.

    Returns doc_id, held_out, n_tokens (with the end), n_known, train_tokens, base_score (single words with
    0.1 added to each count) and score, the automaton's log10 probability of the text. ``prior`` is how many
    observations the shorter context counts for: the higher, the more it has a say in rare contexts.
    """
    checkpoint_root(docs.sparkSession)
    hashed = docs.select("doc_id", F.coalesce(F.col(held_out), F.lit(False)).alias("held_out"), word_hashes(ascii_lower(F.col(text))).alias("words"))
    kind = dict(docs.dtypes)["doc_id"]
    blocks = hashed.mapInArrow(_blocks, f"block bigint, ids array<{kind}>, held_out array<boolean>, lengths array<bigint>, vocabulary binary, words binary")
    blocks = blocks.checkpoint(eager=True)  # the texts are read once
    trained = blocks.mapInArrow(_trained_words, "word bigint, times bigint").groupBy("word").agg(F.sum("times").alias("times"))
    known = trained.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*"), F.count(F.when(F.col("times") == 1, 1))).first()
    words = blocks.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, b: a + b))).first()[0] or 0
    shard_bits = max(3, math.ceil(math.log2(words / SHARD_WORDS + 1)))
    answers = blocks.mapInArrow(_questions(shard_bits), "block bigint, shard int, keys binary, counts binary").groupBy("shard").applyInArrow(
        _answer, "block bigint, shard int, totals binary")
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _scores(*known, prior, shard_bits), f"doc_id {kind}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
