"""Graph algorithms implemented as iterative joins. Each runs to convergence and materializes every iteration."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from fleetroll.operators.joins import join_on, left_join
from fleetroll.workspace import materialize


def build_star_edges(df: DataFrame, node_col: str, link_col: str) -> DataFrame:
    """Build edges (node, other) that connect all nodes sharing a value of ``link_col``.

    Each node is linked to the smallest node with that value, which takes n - 1 edges instead of all pairs.
    """
    members = df.select(col(node_col).alias("node"), link_col).dropna().distinct()
    hubs = members.groupBy(link_col).agg(F.min("node").alias("other"))
    return join_on(members, hubs, [link_col]).select("node", "other")


def connected_components(
    nodes: DataFrame, node_col: str, edges: DataFrame
) -> DataFrame:
    """Add ``component``, which labels each connected component of ``edges`` (node, other) with one member's id.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the member
    of its neighbourhood with the smallest hash. Each iteration shrinks the graph by a constant factor,
    so the number of iterations is logarithmic regardless of path length.
    """
    mappings = []
    edges = _simplify_graph(edges)
    while not edges.isEmpty():
        representatives = _choose_representatives(edges, seed=len(mappings))
        mappings.append(representatives)
        source_mapped = join_on(
            edges, representatives.toDF("node", "new_node"), ["node"]
        )
        both_mapped = join_on(
            source_mapped, representatives.toDF("other", "new_other"), ["other"]
        )
        edges = _simplify_graph(
            both_mapped.selectExpr("new_node AS node", "new_other AS other")
        )

    labelled = nodes.withColumn("component", col(node_col))
    if not mappings:
        return labelled
    # Compose the mappings in reverse so that each join is no larger than its own iteration.
    return _relabel_components(
        labelled,
        reduce(
            lambda acc, mapping: _relabel_components(mapping, acc), reversed(mappings)
        ),
    )


def find_nearest_origin(memberships: DataFrame, origins: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search from ``origins`` (node) over ``memberships`` (node, club).

    Nodes are adjacent if they share a group (``club``). Returns (node, hops, origin) for every reachable
    node, breaking ties by the smallest origin. The search traverses the bipartite graph, so a group of n
    members costs n rows, not n^2. The graph is materialized once, and each hop writes only newly visited nodes.
    """
    graph = materialize(memberships.distinct())
    levels = [
        materialize(
            origins.distinct().selectExpr("node", "0 AS hops", "node AS origin")
        )
    ]
    while not levels[-1].isEmpty():
        frontier_groups = (
            join_on(graph, levels[-1], ["node"])
            .groupBy("club")
            .agg(F.min("origin").alias("origin"))
        )
        agg_exprs = lit(len(levels)).alias("hops"), F.min("origin").alias("origin")
        neighbours = (
            join_on(graph, frontier_groups, ["club"]).groupBy("node").agg(*agg_exprs)
        )
        # An already visited neighbour can only be on the frontier or in the previous level.
        visited = reduce(DataFrame.unionByName, levels[-2:])
        levels.append(materialize(join_on(neighbours, visited, ["node"], "left_anti")))
    return reduce(DataFrame.unionByName, levels)


def rank_chain_nodes(links: DataFrame) -> DataFrame:
    """Rank the nodes of linked lists given as (node, successor, is_start), one row per node.

    Returns (node, place), where ``place`` is 1 for a start node and null for a node unreachable from any start.
    A list may end in a cycle. Uses pointer jumping, so n nodes take about log2(n) iterations.
    """
    state = materialize(
        links.select("node", "successor", when(col("is_start"), 1).alias("place"))
    )
    is_resolved = isnotnull("place") & isnull("successor")
    resolved, jump_distance = [], 1
    while not state.where(col("place") == jump_distance).isEmpty():
        resolved.append(state.where(is_resolved))
        state = materialize(
            _pointer_jumping_step(state.where(~is_resolved), jump_distance)
        )
        jump_distance *= 2
    return reduce(DataFrame.unionByName, resolved, state).drop("successor")


def _pointer_jumping_step(state: DataFrame, jump_distance: int) -> DataFrame:
    """Rank the nodes ``jump_distance`` hops after a ranked node, and double the distance of every pointer."""
    successor_ranks = (
        state.dropna(subset=["place", "successor"])
        .groupBy(col("successor").alias("node"))
        .agg((F.min("place") + jump_distance).alias("arrival"))
    )
    next_pointers = state.selectExpr("node AS successor", "successor AS beyond")
    joined = left_join(
        left_join(state, successor_ranks, ["node"]), next_pointers, ["successor"]
    )
    return joined.selectExpr(
        "node", "beyond AS successor", "coalesce(place, arrival) AS place"
    )


def _simplify_graph(edges: DataFrame) -> DataFrame:
    endpoints = least("node", "other").alias("node"), greatest("node", "other").alias(
        "other"
    )
    return materialize(
        edges.where(col("node") != col("other")).select(*endpoints).distinct()
    )


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    priorities = [
        struct(xxhash64(lit(seed), column).alias("lot"), col(column).alias("id"))
        for column in edges.columns
    ]
    endpoints = edges.select(
        explode(array("node", "other")).alias("node"),
        least(*priorities).alias("winner"),
    )
    return endpoints.groupBy("node").agg(F.min("winner")["id"].alias("component"))


def _relabel_components(labelled: DataFrame, mapping: DataFrame) -> DataFrame:
    new_labels = mapping.selectExpr("node AS component", "component AS _merged")
    joined = left_join(labelled, new_labels, ["component"])
    return joined.withColumn("component", coalesce("_merged", "component")).drop(
        "_merged"
    )
