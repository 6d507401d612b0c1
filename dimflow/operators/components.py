"""Connected components of a graph that is too large for one machine.

Alternating stars: every node points its larger neighbours at the smallest
node it knows, then every node points its smaller neighbours there too. Both
steps are an aggregation and a join on the node, so a node with very many
links is pre-aggregated in each task, and its join can be split. The number
of rounds grows with the logarithm of the longest path. A round starts with
the smallest neighbour of every node; where all links join nodes that agree on
it, it names the component, so a graph of stars needs no full round. Each step
is written to the checkpoint folder, which survives the loss of executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.sources.files import stored

BROADCAST = 1_000_000  # nodes, each with one or two others
HUB = 100_000  # members above which a shared value is joined by broadcast


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of ``edges``; a component is named by its smallest node.

    Rows with a NULL end are ignored; links of a node to itself only name the
    node. An empty table gives an empty result.
    """
    named = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    links = stored(named.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")))
    while True:
        smallest = stored(links.select(F.explode(F.array("u", "v")).alias("node"), "v")
                          .groupBy("node").agg(F.min("v").alias("component")))
        # With few nodes, what is known of each is broadcast, so that no link is shuffled to be joined.
        known = F.broadcast if smallest.count() <= BROADCAST else lambda table: table
        large = stored(links.join(known(smallest.select(F.col("node").alias("u"), F.col("component").alias("own"))), "u")
                       .join(known(smallest.select(F.col("node").alias("v"), F.col("component").alias("other"))), "v")
                       .select("u", "own", "other"))
        if large.where("own <> other").isEmpty():
            return smallest
        lowest = known(large.groupBy("u").agg(F.min("other").alias("v")))
        links = stored(large.join(lowest, "u").select("u", "v", F.explode(F.array("u", "own", "other")).alias("node"))
                       .where("node <> v OR u = v").select(F.col("node").alias("u"), "v").distinct())


def join_counted(rows: DataFrame, per_key: DataFrame, key: str, count: str) -> DataFrame:
    """Join stored ``rows`` to one row per key, where ``count`` is how many of ``rows`` have that key.

    Keys of more than ``HUB`` rows are at most ``rows / HUB``, so they are
    broadcast and never meet in one task; all others are joined by any plan.
    """
    heavy = F.broadcast(per_key.where(F.col(count) > HUB))
    return (rows.join(heavy, key)
            .unionByName(rows.join(heavy.select(key), key, "left_anti").join(per_key.where(F.col(count) <= HUB), key)))


def grouped_by_shared_values(pairs: DataFrame, node: str, value: str) -> DataFrame:
    """(``node``, group_id, members): nodes connected through values they share, however long the chain.

    ``pairs`` has a row for each value of a node; NULL values link nothing, but
    name the node. A group is named by its smallest node. Each value links its
    nodes to the smallest of them, so one that very many share makes as many
    links, never pairs of its nodes.
    """
    held = stored(pairs.where(F.col(node).isNotNull()).select(node, value).distinct())
    shared = stored(held.where(F.col(value).isNotNull()).groupBy(value)
                    .agg(F.min(node).alias("least"), F.count("*").alias("nodes")).where("nodes > 1"))
    links = join_counted(held, shared, value, "nodes").where(F.col(node) != F.col("least"))
    named = connected_components(links, node, "least")
    groups = stored(held.select(node).distinct().join(named.withColumnRenamed("node", node), node, "left")
                    .select(node, F.coalesce("component", node).alias("group_id")))
    return (join_counted(groups, groups.groupBy("group_id").agg(F.count("*").alias("members")), "group_id", "members")
            .select(node, "group_id", "members"))
