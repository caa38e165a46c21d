"""Groups of documents with similar n-gram sets: an exact Jaccard join on prefix trees.

A document is the set of its distinct word n-grams ("shingles"). Two documents link when the sets share at least
``percent`` of their union; nothing is estimated, and no link between different texts is lost.

1. Equal sets form a class, and one of each class goes on.
2. A set of n shingles shares at least ``percent`` of them with a partner. Whatever order all sets are read in, the
   first shingles of two partners therefore have some in common. Each set sends such a prefix, in the order of the
   shingles' hashes, and learns how many sets hold each. Sets with too few shared ones have no partner, which settles
   most documents. The others keep their rarest shared shingles: partners have at least one of these in common, while
   passages that many documents quote do not bring them together.
3. Sets connected by kept shingles form a neighbourhood, and only sets of one neighbourhood are compared. One task
   stores its full sets, common shingles first, in a prefix tree and looks up all of them at once, walking the tree
   from the root: what a lookup has in common with a path is counted once for all sets below. It leaves a subtree as
   soon as the shingles still to come cannot reach the threshold, and where all sets already are in its own group.
4. A large neighbourhood is divided once more, by the rarest shingles of its full sets. What is still large, such as
   very many near copies of one text, is cut into blocks. Blocks are formed anew as long as this joins many groups; what is still
   outside the largest group is then looked up in all blocks. Work for a large neighbourhood of sets that stay just
   below the threshold grows with the square of its size.

Defined cases: a NULL text, or one without words, has an empty set and is linked with nothing. A text with fewer words
than a shingle is one shingle. Rows that repeat a doc_id count as one document; a row without one is never linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.llm.near_dups import Settings, shingle_sets, shingles_of
from paylake.llm.text import ascii_lower, word_hashes
from paylake.operators.components import component_labels
from paylake.session import checkpoint_root

ALIKE = Settings(percent=80)
BLOCK_SETS, BLOCK_SHINGLES = 2_000, 1_000_000
CELLS = 16_000_000  # lookups at once times shingles of the tree


def _surplus(size: int) -> int:
    """How many shingles partners of at least this size have in common in their prefixes, beyond what a prefix needs."""
    return (size + 19) // 20


def _needed(size: int, percent: int) -> int:
    """The fewest shingles that a set of this size shares with a partner; also the smallest size of a partner."""
    return (size * percent + 99) // 100


def set_prefixes(docs: DataFrame, text: str, s: Settings) -> DataFrame:
    """(doc_id, n_shingles, set_key, prefix): ``set_key`` is equal for equal sets, ``prefix`` has the smallest hashes."""
    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles_of(np.asarray(words.values).view(np.uint64), s.shingle) for words in batch.column("words")]
            keys = [int(x.sum(dtype=np.uint64)).to_bytes(8, "big") + int(np.bitwise_xor.reduce(x * x)).to_bytes(8, "big")
                    if len(x) else None for x in sets]
            heads = [x[:len(x) - _needed(len(x), s.percent) + _surplus(len(x))].view(np.int64) for x in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(x) for x in sets], pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(heads, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "set_key", "prefix"])

    hashed = docs.select("doc_id", word_hashes(ascii_lower(F.col(text))).alias("words"))
    return hashed.mapInArrow(prefixes, f"doc_id {dict(docs.dtypes)['doc_id']}, n_shingles bigint, set_key binary, prefix array<bigint>")


def _connected(held: DataFrame, sizes: DataFrame, common: Column) -> DataFrame:
    """(node, area, n): sets have one area if the rarest shingles of (node, shingle) connect them.

    Partners have at least ``common`` of these shingles in common, a number that depends on a set's size n. Without the most
    frequent ones, one less than that, at least one is left.
    """
    holders = held.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    shared = held.join(holders, "shingle").join(sizes, "node")
    rarest = shared.selectExpr("*", "row_number() OVER (PARTITION BY node ORDER BY holders DESC, shingle) AS nth").where(
        F.col("nth") >= common).select("node", "shingle").checkpoint(eager=True)
    hubs = rarest.groupBy("shingle").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub != last")
    areas = component_labels(rarest.join(hubs, "shingle").where("node != hub"), "node", "hub")
    return areas.join(sizes, "node").select("node", F.col("label").alias("area"), "n")


def neighbourhoods(classes: DataFrame, sizes: DataFrame, s: Settings) -> DataFrame:
    """(node, area, n) for the sets of (node, prefix) that may have a partner; partners have the same area.

    ``sizes`` has the size n of each node's set.
    """
    held = classes.select("node", F.explode("prefix").alias("shingle"))
    return _connected(held, sizes, F.floor((F.floor((F.col("n") * s.percent + 99) / 100) + 19) / 20))


def _blocks(block_sets: int, block_shingles: int) -> Column:
    return F.greatest(F.ceil(F.count("*") / block_sets), F.ceil(F.sum("n") / block_shingles)).cast("int")


def narrowed(members: DataFrame, sets: DataFrame, s: Settings, block_sets: int = BLOCK_SETS, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """The (node, area, n) of ``members``, with areas of more than one block divided by their full sets.

    A prefix may hold so much of a widespread passage that the passage connects texts which share nothing else. In the full
    set, the passage is among the frequent shingles that partners do not need.
    """
    large = members.groupBy("area").agg(_blocks(block_sets, block_shingles).alias("blocks")).where("blocks > 1").select("area").checkpoint(eager=True)
    if large.isEmpty():
        return members
    wide = members.join(large, "area", "left_semi").select("node", "n").checkpoint(eager=True)
    held = sets.join(wide, "node", "left_semi").select("node", F.explode("shingles").alias("shingle"))
    needed = F.floor((F.col("n") * s.percent + 99) / 100)
    return members.join(large, "area", "left_anti").select("node", "area", "n").unionByName(_connected(held, wide, needed)).checkpoint(eager=True)


class PrefixTree:
    """Sets of ranks in a compact tree, in which one node holds what all sets below it have in common there.

    Nodes are numbered level by level, so that the children of a node follow each other.
    """

    def __init__(self, ranks: np.ndarray, ends: np.ndarray, sizes: np.ndarray):
        content = ranks.astype(">u4").tobytes()
        self.order = np.array(sorted(range(len(sizes)), key=lambda i: content[4 * ends[i]: 4 * ends[i + 1]]))
        self.ranks = ranks
        begin, length = ends[:-1][self.order], np.diff(ends)[self.order]
        together = np.zeros(len(begin), np.int64)  # the common beginning of a set and the one before it
        for i in range(1, len(begin)):
            most = min(length[i - 1], length[i])
            differ = ranks[begin[i - 1]: begin[i - 1] + most] != ranks[begin[i]: begin[i] + most]
            together[i] = differ.argmax() if differ.any() else most
        nodes, at = [[0, len(begin), 0, 0, 0, 0]], 0  # first set, behind the last, from and to depth, first child, children
        while at < len(nodes):
            low, high, depth = nodes[at][:3]
            if high - low == 1:
                nodes[at][3] = length[low]
            else:
                deeper = together[low + 1: high].min()
                cuts = [low, *(np.flatnonzero(together[low + 1: high] == deeper) + low + 1), high]
                nodes[at][3:] = deeper, len(nodes), len(cuts) - 1
                nodes += [[a, b, deeper, 0, 0, 0] for a, b in zip(cuts, cuts[1:])]
            at += 1
        self.low, self.high, start, self.end, self.child, self.children = np.array(nodes, np.int64).T
        self.first, self.length = begin[self.low] + start, self.end - start
        self.smallest = np.array([sizes[self.order[a:b]].min() for a, b in zip(self.low, self.high)])
        self.to_come = np.array([length[a:b].max() for a, b in zip(self.low, self.high)]) - self.end

    def partners(self, held: np.ndarray, sizes: np.ndarray, groups: np.ndarray, stored_groups: np.ndarray,
                 percent: int) -> tuple[np.ndarray, np.ndarray]:
        """(lookup, set) numbers of links between different groups.

        ``held`` has a row for each lookup: how many of its shingles have a rank below the column's number.
        """
        changes = np.concatenate([[0], np.cumsum(np.diff(stored_groups[self.order]) != 0)])
        group = np.where(changes[self.high - 1] == changes[self.low], stored_groups[self.order[self.low]], -1)
        who, node = np.arange(len(held)), np.zeros(len(held), np.int64)
        shared, found = np.zeros(len(held), np.int64), []
        while len(who):
            length = self.length[node]
            ends = np.cumsum(length)
            place = np.arange(ends[-1]) + np.repeat(self.first[node] - ends + length, length)
            row, rank = np.repeat(who, length), self.ranks[place]
            hits = np.concatenate([[0], np.cumsum(held[row, rank + 1] - held[row, rank])])
            shared = shared + hits[ends] - hits[ends - length]
            behind = np.where(self.end[node] > 0, np.append(self.ranks, 0)[self.first[node] + length - 1] + 1, 0)
            most = shared + np.minimum(self.to_come[node], held[who, -1] - held[who, behind])
            open_ = (most * (100 + percent) >= percent * (sizes[who] + self.smallest[node])) & (group[node] != groups[who])
            leaf = open_ & (self.children[node] == 0)
            found.append((who[leaf], self.order[self.low[node[leaf]]]))
            who, node, shared = (x[open_ & ~leaf] for x in (who, node, shared))
            left = held[who, -1] - held[who, behind[open_ & ~leaf]]
            fan = self.children[node]
            node = np.repeat(self.child[node] - np.cumsum(fan) + fan, fan) + np.arange(fan.sum())
            who, shared, left = (np.repeat(x, fan) for x in (who, shared, left))
            most = shared + np.minimum(self.length[node] + self.to_come[node], left)
            worth = (most * (100 + percent) >= percent * (sizes[who] + self.smallest[node])) & (group[node] != groups[who])
            who, node, shared = who[worth], node[worth], shared[worth]
        return tuple(np.concatenate(side) for side in zip(*found))


def joining_links(sets: list[np.ndarray], stored: np.ndarray, looked_up: np.ndarray, groups: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between the ``looked_up`` and the ``stored`` sets (their numbers) that join all groups with a link between them."""
    sizes, groups = np.array([len(x) for x in sets]), np.unique(groups, return_inverse=True)[1]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    _, place, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(uses), np.int64)
    rank[np.argsort(-uses, kind="stable")] = np.arange(len(uses))
    several = int((uses > 1).sum())  # shingles of one set link nothing and stay out of the tree

    def ranked(i: int) -> np.ndarray:
        ranks = np.sort(rank[place[ends[i]: ends[i + 1]]])
        return ranks[: np.searchsorted(ranks, several)]

    kept = [ranked(i) for i in stored]
    tree = PrefixTree(np.concatenate(kept), np.concatenate([[0], np.cumsum([len(x) for x in kept])]), sizes[stored])
    most = max(1, CELLS // max(len(tree.ranks), several + 1))
    links, at, at_once = [], 0, 4
    while at < len(looked_up):
        some = looked_up[at: at + min(at_once, most)]
        held = np.zeros((len(some), several + 1), np.int32)
        for row, i in enumerate(some):
            held[row, ranked(i) + 1] = 1
        lookup, partner = tree.partners(np.cumsum(held, axis=1, dtype=np.int32), sizes[some], groups[some], groups[stored], percent)
        a, b = some[lookup], stored[partner]
        _, one_each = np.unique(groups[a] * len(sets) + groups[b], return_index=True)
        for i, j in zip(a[one_each], b[one_each]):
            if groups[i] != groups[j]:
                links.append((int(i), int(j)))
                groups[groups == groups[i]] = groups[j]
        at, at_once = at + len(some), at_once * 2
    return links


def _compared(dealt: DataFrame, sets: DataFrame, keys: list[str], s: Settings) -> DataFrame:
    """(a, b) links within each group of ``keys``; rows with ``stored`` form the tree, those with ``looked_up`` search it."""
    kind = dict(dealt.dtypes)["node"]

    def compare(block: pa.Table) -> pa.Table:
        stored, looked_up = (np.flatnonzero(block.column(role).to_numpy()) for role in ("stored", "looked_up"))
        node, links = block.column("node").combine_chunks(), []
        if len(stored) and len(looked_up):
            sets = [np.asarray(x.values) for x in block.column("shingles")]
            groups = np.unique(block.column("label").to_numpy(), return_inverse=True)[1]
            links = joining_links(sets, stored, looked_up, groups, s.percent)
        a, b = (node.take(pa.array([link[side] for link in links], pa.int64())) for side in (0, 1))
        return pa.table({"a": a, "b": b})

    return dealt.join(sets, "node").groupBy(*keys).applyInArrow(compare, f"a {kind}, b {kind}")


def links_between(members: DataFrame, sets: DataFrame, s: Settings, block_sets: int = BLOCK_SETS, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """(a, b) links that connect all sets of (node, area, n) which links within an area connect.

    ``sets`` has (node, shingles).
    """
    blocks = _blocks(block_sets, block_shingles)
    areas = members.groupBy("area").agg(blocks.alias("blocks"))
    areas = areas.checkpoint(eager=True)
    open_members = members.join(areas, "area").withColumn("label", F.col("node")).checkpoint(eager=True)
    both = {"stored": F.lit(True), "looked_up": F.lit(True)}
    links, attempt, apart = None, 0, None
    while True:
        dealt = open_members.withColumn("block", F.pmod(F.xxhash64("node", F.lit(attempt)), F.col("blocks")).cast("int"))
        # One set of a large area is in all of its blocks and joins what resembles it.
        guides = dealt.where("blocks > 1").groupBy("area").agg(F.min_by(F.struct("node", "n", "blocks", "label", "block"), F.xxhash64(
            "node", F.lit(attempt), F.lit("guide"))).alias("g")).select("area", "g.*").withColumn("other", F.explode(
                F.sequence(F.lit(0), F.col("blocks") - 1))).where("other != block").withColumn("block", F.col("other"))
        found = _compared(dealt.unionByName(guides.select(dealt.columns)).withColumns(both), sets, ["area", "block"], s).checkpoint(eager=True)
        links = found if links is None else links.unionByName(found)
        if areas.where("blocks > 1").isEmpty():
            return links
        # Areas of one block are done. In the others, groups that blocks kept apart may still have links.
        grouped = open_members.where("blocks > 1").drop("label").join(component_labels(links, "a", "b"), "node", "left").withColumn(
            "label", F.coalesce("label", "node"))
        labels = grouped.groupBy("area", "label").agg(F.count("*").alias("sets")).groupBy("area").agg(
            F.max_by("label", F.struct("sets", "label")).alias("main"), F.count("*").alias("labels")).where("labels > 1")
        open_members = grouped.join(labels.drop("labels"), "area").select("node", "area", "n", "blocks", "label", "main").checkpoint(eager=True)
        before, apart = apart, open_members.where("label != main").count()
        if not apart:
            return links
        if before is not None and apart * 10 > before * 9:
            break
        open_members, attempt = open_members.drop("main"), attempt + 1

    others = open_members.where("label != main")
    other_blocks = others.groupBy("area").agg(blocks.alias("other_blocks"))
    everyone = open_members.join(other_blocks, "area")

    def in_blocks(rows: DataFrame, own: str, across: str, count: str, across_count: str) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("node"), F.col(count)).cast("int")).withColumn(
            across, F.explode(F.sequence(F.lit(0), F.col(across_count) - 1)))

    stored = in_blocks(everyone, "block", "other", "blocks", "other_blocks").withColumns({"stored": F.lit(True), "looked_up": F.lit(False)})
    looked_up = in_blocks(everyone.where("label != main"), "other", "block", "other_blocks", "blocks").withColumns(
        {"stored": F.lit(False), "looked_up": F.lit(True)})
    # A set that is stored and looked up in one task travels once.
    roles = stored.unionByName(looked_up).groupBy("area", "block", "other", "node", "label").agg(
        F.max("stored").alias("stored"), F.max("looked_up").alias("looked_up"))
    return links.unionByName(_compared(roles, sets, ["area", "block", "other"], s))


def find_groups(docs: DataFrame, text: str = "text", s: Settings = ALIKE) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row; the smallest doc_id that links reach is the group's id."""
    checkpoint_root(docs.sparkSession)
    signed = set_prefixes(docs, text, s).withColumn("row", F.monotonically_increasing_id()).checkpoint(eager=True)
    classes = signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_key").agg(
        F.min(F.struct("doc_id", "row")).alias("first"), F.first("n_shingles").alias("n")).select(
            "set_key", F.col("first.doc_id").alias("node"), "first.row", "n").checkpoint(eager=True)
    prefixes = classes.select("row", "node").join(signed.select("row", "prefix"), "row")
    members = neighbourhoods(prefixes, classes.groupBy("node").agg(F.min("n").alias("n")), s).checkpoint(eager=True)
    sets = shingle_sets(docs, text, s, members.select(F.col("node").alias("doc_id"))).dropDuplicates(["doc_id"]).select(
        F.col("doc_id").alias("node"), "shingles").checkpoint(eager=True)
    groups = component_labels(links_between(narrowed(members, sets, s), sets, s), "a", "b")
    by_class = classes.select("set_key", "node").join(groups, "node", "left").select("set_key", F.coalesce("label", "node").alias("component"))
    return signed.drop("prefix").join(by_class, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
