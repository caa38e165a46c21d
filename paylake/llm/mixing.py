"""Mixing sources to target weights by pivotal dependent rounding.

Every document of a source should appear ``target / source size`` times on average. Whole copies
are given at once; what remains is a fraction. Two documents with fractions are paired and words
are moved from one to the other, in a random direction whose chances keep both expectations, until
one of them is a whole copy or none. So the words a source takes stay at its target all the way,
and only the last fraction of a source is rounded to the nearer side.

The pairs form a reduction tree. Documents are dealt into small blocks within their source; each
block is folded to one document with a fraction, and those are dealt into blocks again, until one
per source is left. A source of n documents needs log(n) / log(64) rounds, and the work of all
rounds is that of the first one plus a sixty-fourth.

Random numbers are hashes of the document and the seed, so a rerun takes the same documents.

Defined cases: a NULL source is a source of its own, in last place. A document without words, with
a NULL or an empty text, takes nothing. Rows that repeat a doc_id are separate documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake.llm.text import full_text, let, words
from paylake.session import checkpoint_root

BLOCK = 64
MOST_COPIES = 2.0
WEIGHTS = (5, 2, 1)
SHARE = 1.5


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most: float = MOST_COPIES) -> DataFrame:
    """(source, source_size, target) from one row per source with its ``source_size``.

    Sources in code-point order, NULL last, take the weights in turn and split ``share`` of all
    words by them. A target stops at ``most`` times its source; what is over is shared again by
    weight among the others. The level at which that settles is found in one pass: sources reach
    their limit in order of limit per weight, so running sums tell which of them do.
    """
    # One row per source, so windows over all of them stay small.
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    order = Window.orderBy("reach", F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    ranked = (sizes
              .withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
              .withColumn("limit", F.col("source_size") * most)
              .withColumn("reach", F.col("limit") / F.col("weight")))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    levelled = (ranked
                .withColumn("budget", F.sum("source_size").over(everything) * share)
                .withColumn("level", (F.col("budget") - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                            / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))))
    # The first source whose limit lies above its level fixes the level for itself and all after it.
    fixed = levelled.withColumn("open_level", F.min(F.when(F.col("reach") > F.col("level"), F.struct("reach", "level"))).over(everything))
    return fixed.select("source", "source_size", F.least(
        "limit", F.coalesce(F.col("open_level.level") * F.col("weight"), F.col("limit"))).alias("target"))


def _chance(*parts: Column) -> Column:
    """A number in [0, 1) that depends on nothing but its arguments."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / float(2**53)


def _fold(block: Column, seed: int) -> Column:
    """Fold a block's documents into decided ones and at most one that keeps a fraction."""
    item = "struct<doc:bigint,size:bigint,part:double>"
    start = F.struct(F.lit(None).cast(item).alias("open"), F.array().cast(f"array<{item}>").alias("done"))

    def settle(a: Column, b: Column) -> Column:
        """Move words between two fractions until one is 0 or 1."""
        up = F.least((1 - a.part) * a.size, b.part * b.size)  # words that a can gain from b
        down = F.least(a.part * a.size, (1 - b.part) * b.size)  # words that b can gain from a
        gain = let(F.struct(up.alias("up"), down.alias("down")), lambda m: F.when(
            _chance(F.lit(seed), a.doc, b.doc, a.part, b.part) * (m.up + m.down) < m.down, m.up).otherwise(-m.down))

        def moved(words_gained: Column) -> Column:
            # A fraction within rounding error of a whole number is that number.
            snap = lambda part: F.when(part < 1e-9, F.lit(0.0)).when(part > 1 - 1e-9, F.lit(1.0)).otherwise(part)
            return F.struct(
                F.struct(a.doc.alias("doc"), a.size.alias("size"), snap(a.part + words_gained / a.size).alias("part")).alias("a"),
                F.struct(b.doc.alias("doc"), b.size.alias("size"), snap(b.part - words_gained / b.size).alias("part")).alias("b"))

        return let(gain, moved)

    whole = lambda x: x.part.isin(0.0, 1.0)

    def step(state: Column, x: Column) -> Column:
        return F.when(state.open.isNull(), F.struct(x.alias("open"), state.done.alias("done"))).otherwise(
            let(settle(state.open, x), lambda pair: F.struct(
                F.when(~whole(pair.a), pair.a).when(~whole(pair.b), pair.b).alias("open"),
                F.concat(state.done, F.filter(F.array(pair.a, pair.b), whole)).alias("done"))))

    return F.aggregate(block, start, step)


def round_copies(fractions: DataFrame, seed: int = 7) -> DataFrame:
    """Round ``part`` of (source, doc, size, part) to 0 or 1 so that each source keeps its sum of size * part.

    ``doc`` identifies a row. Returns (doc, extra) with extra 0 or 1.
    """
    checkpoint_root(fractions.sparkSession)
    left, decided, level = fractions, None, 0
    while True:
        # Blocks within a source: hashing spreads a large source over many tasks, numbering bounds each block.
        spread = F.pmod(F.xxhash64(F.lit(level), "doc"), F.col("spread")).alias("deal")
        counts = left.groupBy("source").agg(F.ceil(F.count("*") / (BLOCK * 32)).alias("spread"), F.count("*").alias("n"))
        dealt = left.join(counts, left.source.eqNullSafe(counts.source)).select(left["*"], "n", spread)
        # Larger documents first: their fractions are settled by many smaller ones, and a small one is left over.
        place = Window.partitionBy("source", "deal").orderBy(F.desc("size"), "doc")
        folded = (dealt.withColumn("block", F.floor((F.row_number().over(place) - 1) / BLOCK))
                  .groupBy("source", "deal", "block")
                  .agg(F.sort_array(F.collect_list(F.struct((-F.col("size")).alias("order"), "doc", "size", "part"))).alias("items"),
                       (F.first("n") <= BLOCK).alias("last"))
                  .select("source", "last", _fold(F.transform(
                      "items", lambda i: F.struct(i["doc"].alias("doc"), i["size"].alias("size"), i["part"].alias("part"))), seed + level).alias("f"))
                  .checkpoint(eager=True))
        done = folded.select(F.inline("f.done")).select("doc", F.col("part").cast("int").alias("extra"))
        final = folded.where("last and f.open is not null").select("f.open.doc", F.round("f.open.part").cast("int").alias("extra"))
        decided = done.unionByName(final) if decided is None else decided.unionByName(done).unionByName(final)
        left = folded.where("not last and f.open is not null").select("source", "f.open.doc", "f.open.size", "f.open.part")
        level += 1
        if left.isEmpty():
            return decided


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES,
        seed: int = 7) -> DataFrame:
    """(row, doc_id, size, source_size, target, copies) for every document; copies 0 leaves it out."""
    checkpoint_root(docs.sparkSession)
    sized = docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("bigint").alias("size"),
                        F.xxhash64(full_text(F.col("text"))).alias("text_hash"))
    # Rows are told apart by a number among those that are equal in everything the mix looks at.
    alike = Window.partitionBy("doc_id", "source", "text_hash").orderBy("size")
    rows = sized.withColumn("doc", F.xxhash64("doc_id", "source", "text_hash", F.row_number().over(alike))).checkpoint(eager=True)
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    rated = rows.join(targets, rows.source.eqNullSafe(targets.source)).select(
        rows["*"], "source_size", "target", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate"))
    fractions = rated.where((F.col("size") > 0) & (F.col("rate") > F.floor("rate"))).select(
        "source", "doc", "size", (F.col("rate") - F.floor("rate")).alias("part"))
    extra = round_copies(fractions, seed)
    return rated.join(extra, "doc", "left").select(
        "doc_id", "source", "text_hash", "size", "source_size", "target",
        F.when(F.col("size") > 0, F.floor("rate") + F.coalesce("extra", F.lit(0))).otherwise(0).cast("int").alias("copies"))


def take(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES,
         seed: int = 7) -> DataFrame:
    """The mixed documents themselves: each input row as many times as the mix takes it."""
    keys = ["doc_id", "source", "text_hash"]
    copies = mix(docs, weights, share, most, seed).groupBy(*[F.col(k).alias(f"__{k}") for k in keys]).agg(
        F.sum("copies").alias("__copies"), F.count("*").alias("__rows"))
    hashed = docs.withColumn("__hash", F.xxhash64(full_text(F.col("text"))))
    same = F.col("doc_id").eqNullSafe(F.col("__doc_id")) & F.col("source").eqNullSafe(F.col("__source")) & (F.col("__hash") == F.col("__text_hash"))
    # Equal rows share their copies evenly.
    number = F.row_number().over(Window.partitionBy("__doc_id", "__source", "__text_hash").orderBy("__hash"))
    times = F.floor(F.col("__copies") / F.col("__rows")) + (number <= F.col("__copies") % F.col("__rows")).cast("int")
    return (hashed.join(copies, same).withColumn("__times", times.cast("int"))
            .withColumn("__copy", F.explode(F.array_repeat(F.lit(True), F.col("__times")))).select(docs.columns))
