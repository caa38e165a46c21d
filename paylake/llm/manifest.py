"""A Merkle manifest of a dataset: one root digest, and for every row the proof that ties it to the root.

Rows are the leaves. The leaves of a group (a source, for example) ascend by their order column; while several nodes
remain, every ``fanout`` consecutive ones become one parent, the digest of their digests. What remains is the group's
root, and the group roots, in order of the groups, lead to the root of the dataset in the same way.

1. The leaves are numbered within their group, by a range sort and the sizes of its parts.
2. They are cut into aligned blocks of ``fanout ** height`` leaves. One task hashes a block up to its own root and notes
   each leaf's siblings on the way.
3. The blocks of a group then exchange roots like a butterfly network. In round r, the ``fanout`` blocks whose places
   differ in digit r only (to the base ``fanout``) send each other the root of the subtree they know, and each hashes
   the common parent itself. After the last round every block holds the group's root and all siblings of its path, so
   nothing has to be passed down again. Places behind the last block take part as empty ones: every block has a
   partner in every round, and none gets more than ``fanout`` messages.
4. Group roots meet in the same exchange.

A step of a proof holds the sibling digests left and right of the path, each side in one string. Digests are
lower-case hex text throughout.

Defined cases: NULLs are leaves' values like any other and differ from empty text; a NULL group is a group of its own
and comes first, as does a NULL order value. Rows with equal order values are ordered by their digests. A group of one
leaf has that leaf as its root. An empty table has no root and gives no rows.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylake.session import checkpoint_root

STEPS = "array<struct<left:string,right:string>>"


def leaf_digest(*values: Column) -> Column:
    """The digest of a row's values: each as ``-`` if NULL, else its length in UTF-8 bytes, a colon and the text."""
    texts = [value.cast("string") for value in values]
    marked = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*marked), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """The digest of all siblings of a proof in order."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``place``, each row's number from 0 within its group, and ``size``, the group's number of rows.

    Every range of the sorted rows counts its groups, and what lies before a range is added up from these counts. So no
    task holds a whole group. ``order`` must tell rows apart, or equal rows may fall into one range.
    """
    ranges = (rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
              .withColumn("__at", F.monotonically_increasing_id()).checkpoint(eager=True)
              .withColumn("__range", F.shiftright("__at", 33)))
    counts = ranges.groupBy(F.col(group).alias("__group"), F.col("__range").alias("__part")).agg(
        F.min("__at").alias("__first"), F.count("*").alias("__rows"))
    counts = counts.selectExpr("*", "sum(__rows) OVER (PARTITION BY __group ORDER BY __part) - __rows AS __before",
                               "sum(__rows) OVER (PARTITION BY __group) AS size")
    joined = ranges.join(counts, F.col(group).eqNullSafe(F.col("__group")) & (F.col("__range") == F.col("__part")))
    return joined.withColumn("place", F.col("__before") + F.col("__at") - F.col("__first")).select(*rows.columns, "place", "size")


def _parents(nodes: list[str], fanout: int) -> tuple[list[str], list[dict[str, str]]]:
    """The next level, and the step that leads each node there."""
    runs = [nodes[at: at + fanout] for at in range(0, len(nodes), fanout)]
    steps = [{"left": "".join(run[:i]), "right": "".join(run[i + 1:])} for run in runs for i in range(len(run))]
    return [hashlib.sha256("".join(run).encode()).hexdigest() for run in runs], steps


def _block_proofs(leaves: DataFrame, group: str, fanout: int, height: int) -> DataFrame:
    """Add ``block_root`` and ``steps``, each leaf's proof within its block; needs ``block``, ``place`` and ``size``."""
    schema = T.StructType([*leaves.schema.fields, T.StructField("block_root", T.StringType()),
                           T.StructField("steps", T.ArrayType(T.StructType([T.StructField("left", T.StringType()),
                                                                            T.StructField("right", T.StringType())])))])
    kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))

    def hashed(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        nodes, size = block.column("leaf").to_pylist(), block.column("size")[0].as_py()
        proofs, width = [[] for _ in nodes], 1
        while width < min(size, fanout ** height):
            nodes, steps = _parents(nodes, fanout)
            for i, proof in enumerate(proofs):
                proof.append(steps[i // width])
            width *= fanout
        return block.append_column("block_root", pa.array(nodes * len(proofs), pa.string())).append_column("steps", pa.array(proofs, kind))

    return leaves.groupBy(group, "block").applyInArrow(hashed, schema)


def exchanged(nodes: DataFrame, fanout: int) -> DataFrame:
    """(tree, place, root, steps) for nodes (tree, place, size, node), after rounds of exchange between them."""
    grid = F.get(F.filter(F.array(*[F.lit(fanout ** k) for k in range(64) if fanout ** k < 2**62]), lambda width: width >= F.col("size")), F.lit(0))
    empty = F.transform(F.sequence(F.lit(1), F.lit(fanout)), lambda turn: F.col("place") + turn * F.col("size"))
    padding = nodes.select("tree", F.explode(F.filter(empty, lambda place: place < grid)).alias("place"), "size", F.lit(None).cast("string").alias("node"))
    state = nodes.select("tree", "place", "size", "node").unionByName(padding).withColumn("steps", F.array().cast(STEPS))
    largest = nodes.agg(F.max("size")).first()[0] or 0
    span, done = 1, []
    while span < largest:
        done.append(state.where(F.col("size") <= span))
        digit = (F.floor(F.col("place") / span) % fanout).cast("int")
        sent = state.where(F.col("size") > span).select("tree", "place", "size", "node", "steps", digit.alias("digit")).select(
            "tree", "size", "node", "digit", "place", "steps", F.explode(F.sequence(F.lit(0), F.lit(fanout - 1))).alias("to"))
        own = F.col("digit") == F.col("to")
        met = sent.groupBy("tree", "size", (F.col("place") + (F.col("to") - F.col("digit")) * span).alias("place")).agg(
            F.sort_array(F.collect_list(F.when(F.col("node").isNotNull(), F.struct("digit", "node")))).alias("met"),
            F.first(F.when(own, F.col("steps")), ignorenulls=True).alias("steps"), F.first("to").alias("digit"))

        def side(chosen) -> Column:
            return F.array_join(F.transform(F.filter("met", chosen), lambda x: x["node"]), "")

        step = F.struct(side(lambda x: x["digit"] < F.col("digit")).alias("left"), side(lambda x: x["digit"] > F.col("digit")).alias("right"))
        state = met.select("tree", "place", "size", F.when(F.size("met") > 0, F.sha2(side(lambda x: F.lit(True)), 256)).alias("node"),
                           F.concat("steps", F.array(step)).alias("steps")).checkpoint(eager=True)
        span *= fanout
    for part in done:
        state = state.unionByName(part)
    return state.where("place < size").select("tree", "place", F.col("node").alias("root"), "steps")


def build(docs: DataFrame, values: list[str], group: str = "source", order: str = "doc_id", carried: tuple[str, ...] = (),
          fanout: int = 3, height: int = 8) -> DataFrame:
    """(order, group, leaf, group_root, root, proof) for every row, with the ``carried`` columns.

    A leaf covers the columns in ``values``. ``folded(leaf, proof)`` equals the root as long as the row is unchanged.
    """
    checkpoint_root(docs.sparkSession)
    own = ("leaf", "place", "size", "block", "block_root", "steps", "group_root", "root", "proof")
    if clashing := {group, order, *carried} & set(own):
        raise ValueError(f"rename the columns {sorted(clashing)} first")
    digests = docs.select(order, group, *carried, leaf_digest(*[F.col(v) for v in values]).alias("leaf")).withColumn(
        "__row", F.monotonically_increasing_id()).checkpoint(eager=True)  # the texts are read once
    placed = numbered(digests, group, [order, "leaf", "__row"]).drop("__row")
    leaves = _block_proofs(placed.withColumn("block", F.floor(F.col("place") / fanout ** height)), group, fanout, height).checkpoint(eager=True)

    blocks = leaves.groupBy(F.col(group).alias("tree"), F.col("block").alias("place")).agg(
        F.ceil(F.first("size") / fanout ** height).alias("size"), F.first("block_root").alias("node"))
    blocks = exchanged(blocks.checkpoint(eager=True), fanout)
    roots = numbered(blocks.where("place = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("member"), F.col("root").alias("node")),
                     "tree", ["member"]).checkpoint(eager=True)
    top = roots.join(exchanged(roots, fanout), ["tree", "place"]).select("member", F.col("node").alias("group_root"), "root", F.col("steps").alias("top"))
    above = blocks.drop("root").join(top, F.col("tree").eqNullSafe(F.col("member"))).select(
        "tree", F.col("place").alias("__block"), "group_root", "root", F.concat("steps", "top").alias("above"))
    joined = leaves.join(above, F.col(group).eqNullSafe(F.col("tree")) & (F.col("block") == F.col("__block")))
    return joined.select(order, group, *carried, "leaf", "group_root", "root", F.concat("steps", "above").alias("proof"))
