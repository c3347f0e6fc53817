"""Link device IDs that occur on the same ad event into persons (connected components).

Every non-blank device ID of an event, written as a prefixed key, is a node. IDs on the
same event are linked, and links are transitive; a person is a connected component,
named by its smallest key in code-point order.

The components are found with the alternating large-star / small-star rounds of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Each round
is two joins and two aggregations over an edge list; the number of rounds grows with
the logarithm of the component size, not with its diameter. Edges are generated as a
star per event (every ID to the event's smallest ID), never as all pairs, and a hot ID
that sits on a third of all events only yields one edge per distinct partner. Each round's
edges are stored in the shared folder, which cuts the lineage and lets a lost executor
recompute one round, not the whole history. The minima of each neighbourhood are stored
too: joined as a table of their own, Spark's skew handling can split the edges of a hot ID
over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.operators.identity import ID_PREFIXES, prefixed_id
from bidlens.session import stored


def id_nodes(events: DataFrame) -> DataFrame:
    """Per event, the array of its non-blank prefixed device IDs, deduplicated."""
    ids = F.array_compact(F.array(*[prefixed_id(c, p) for c, p in ID_PREFIXES]))
    return events.select(F.array_distinct(ids).alias("ids"))


def _star_pairs(nodes: DataFrame) -> DataFrame:
    """``(hi, lo)`` for every ID of an event with ``lo`` the event's smallest ID, deduplicated.

    Pairs with ``hi == lo`` keep IDs that occur alone; the others are the star edges.
    """
    return (
        nodes.where(F.size("ids") > 0)
        .select(F.explode("ids").alias("hi"), F.array_min("ids").alias("lo"))
        .distinct()
    )


def _large_star(edges: DataFrame, most_rows: int) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    smallest = stored(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "least-neighbours", most_rows)
    return (
        both.join(smallest, "u")
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("hi"), F.col("m").alias("lo"))
        .where(F.col("hi") != F.col("lo"))
        .distinct()
    )


def _small_star(edges: DataFrame, most_rows: int) -> DataFrame:
    """Link a node and all its smaller neighbours to the smallest of them."""
    smallest = stored(edges.groupBy("hi").agg(F.min("lo").alias("m")), "least-neighbours", most_rows)
    joined = edges.join(smallest, "hi")
    to_min = joined.select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    self_to_min = smallest.select("hi", F.col("m").alias("lo"))
    return to_min.unionByName(self_to_min).where(F.col("hi") != F.col("lo")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every node has at most one smaller neighbour and that one is a root.

    One aggregation over the node roles answers both questions in a single job.
    """
    roles = edges.select(
        F.col("hi").alias("node"), F.lit(1).alias("parents"), F.lit(0).alias("is_parent")
    ).unionByName(
        edges.select(F.col("lo").alias("node"), F.lit(0).alias("parents"), F.lit(1).alias("is_parent"))
    )
    per_node = roles.groupBy("node").agg(
        F.sum("parents").alias("parents"), F.max("is_parent").alias("is_parent")
    )
    bad = per_node.where((F.col("parents") > 1) | ((F.col("parents") == 1) & (F.col("is_parent") == 1)))
    return bad.isEmpty()


def round_limit(edge_count: int) -> int:
    """A safety bound on rounds: the alternating stars settle in O(log^2 n) rounds.

    Real graphs settle in a handful; the bound only stops a run that makes no progress.
    """
    return 4 * math.ceil(math.log2(edge_count + 2)) ** 2 + 8


def connected_components(
    edges: DataFrame, max_rounds: int | None = None, is_stored: bool = False
) -> DataFrame:
    """``(node, root)`` for every node of an undirected edge list ``(hi, lo)``, hi > lo.

    ``root`` is the smallest node of the component. Nodes without edges are not listed. The result
    reads from a stored table, and edges that are settled from the start take no round.
    Pass ``is_stored=True`` when ``edges`` already reads from a stored table. Without
    ``max_rounds`` the bound grows with the number of edges (``round_limit``).
    """
    current = edges if is_stored else stored(edges, "edges")
    edge_count = current.count()
    if max_rounds is None:
        max_rounds = round_limit(edge_count)
    # No star step adds edges, and each reads an edge twice at most.
    most_rows = 2 * edge_count
    rounds = 0
    while not _is_star_forest(current):
        if rounds == max_rounds:
            raise RuntimeError(f"components did not settle within {max_rounds} rounds")
        for star in (_large_star, _small_star):
            current = stored(star(current, most_rows), "edges", most_rows)
        rounds += 1
    return current.select(F.col("hi").alias("node"), F.col("lo").alias("root"))


def linked_user_keys(events: DataFrame) -> DataFrame:
    """``(user_key, person_key)`` for every prefixed device ID seen on any event."""
    pairs = stored(_star_pairs(id_nodes(events)), "id-pairs")
    all_keys = pairs.select(F.col("hi").alias("user_key")).distinct()
    roots = connected_components(pairs.where(F.col("hi") != F.col("lo")), is_stored=True)
    return all_keys.join(roots, all_keys["user_key"] == roots["node"], "left").select(
        "user_key", F.coalesce(F.col("root"), F.col("user_key")).alias("person_key")
    )


def linked_profiles(profiles: DataFrame, links: DataFrame) -> DataFrame:
    """Merge ``(user_key, tag, weight)`` profiles over linked keys: ``(person_key, tag, weight)``."""
    joined = profiles.join(links, "user_key", "left")
    person = F.coalesce(F.col("person_key"), F.col("user_key")).alias("person_key")
    return (
        joined.select(person, "tag", "weight")
        .groupBy("person_key", "tag")
        .agg(F.sum("weight").cast("bigint").alias("weight"))
    )
