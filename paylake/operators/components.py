"""Connected components by alternating stars.

Every round points each node's larger neighbours at its smallest neighbour, then does the same for
its smaller neighbours. Chains fold together instead of passing a label along link by link, so the
number of rounds grows with the logarithm of a component's size, not with its longest chain. The loop ends
when a round changes no link; nothing else ends it. Links are checkpointed to the shared checkpoint folder
each round, so lineage stays short and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.session import checkpoint_root

FEWEST_TASKS = 16
LINKS_PER_TASK = 100_000


def _large_star(links: DataFrame, tasks: int) -> DataFrame:
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = both.groupBy("high").agg(F.least(F.min("low"), F.first("high")).alias("root"))
    larger = both.where("low > high").join(smallest, "high")
    return larger.select(F.col("low").alias("high"), F.col("root").alias("low")).coalesce(tasks).distinct().coalesce(tasks)


def _small_star(links: DataFrame, tasks: int) -> DataFrame:
    smallest = links.groupBy("high").agg(F.min("low").alias("root"))
    others = links.join(smallest, "high").where("low != root").select(F.col("low").alias("high"), F.col("root").alias("low"))
    return others.unionByName(smallest.select("high", F.col("root").alias("low"))).coalesce(tasks).distinct().coalesce(tasks)


def component_labels(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, label) for every node of a link between two different nodes; the label is the smallest node it reaches.

    Both columns have one type. Links with a NULL end are ignored.
    """
    checkpoint_root(links.sparkSession)
    current = links.where(F.col(left) != F.col(right)).select(
        F.greatest(left, right).alias("high"), F.least(left, right).alias("low")).distinct().checkpoint(eager=True)
    state = None
    while True:
        seen = current.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if seen == state:
            return current.select(F.col("high").alias("node"), F.col("low").alias("label")).unionByName(
                current.select(F.col("low").alias("node"), F.col("low").alias("label")).distinct())
        state = seen
        # Few links need few tasks: every task of every exchange leaves files behind.
        tasks = max(FEWEST_TASKS, seen[0] // LINKS_PER_TASK)
        current = _small_star(_large_star(current.coalesce(tasks), tasks), tasks).checkpoint(eager=True)


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Label every ``left`` node of a two-sided graph with the smallest ``left`` value of its component.

    ``edges`` holds (left, right) pairs, both non-NULL. Returns (left, right, label) for every distinct edge.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.select(left, right).distinct().checkpoint(eager=True)
    # All left nodes of one right node belong together: linking each to the smallest says so.
    hubs = links.groupBy(right).agg(F.min(left).alias("hub"))
    labels = component_labels(links.join(hubs, right), left, "hub")
    return links.join(labels.withColumnRenamed("node", left), left, "left").select(
        left, right, F.coalesce("label", left).alias("label"))
