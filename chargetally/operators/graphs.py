"""Graph algorithms that traverse paths of any length in far fewer iterations than hops."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargetally.operators.lookups import look_up
from chargetally.workspace import materialize


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Resolve each chain to its terminal node, given a two-column edge list with at most one edge out of each node.

    Returns `start`, `end` and `hops`; the last two are null if the chain leads to a cycle. Pointer jumping
    doubles the path length each iteration. Once an iteration resolves no new chain, only cycles remain.
    """
    edges = edges.toDF("start", "end")
    non_terminal = edges.selectExpr("start AS end", "false AS finished")
    chains = look_up(edges, non_terminal, ["end"]).selectExpr(
        "start", "end", "1L AS hops", "finished IS NULL"
    )
    chains = materialize(chains.toDF("start", "end", "hops", "finished"))
    prev_unresolved = None
    while (num_unresolved := chains.filter("NOT finished").count()) not in (
        0,
        prev_unresolved,
    ):
        prev_unresolved = num_unresolved
        successors = chains.toDF("end", "next_end", "next_hops", "next_finished")
        chains = materialize(
            look_up(chains, successors, ["end"]).selectExpr(
                "start",
                "coalesce(next_end, end) AS end",
                "hops + zeroifnull(next_hops) AS hops",
                "coalesce(next_finished, true) AS finished",
            )
        )
    return chains.selectExpr(
        "start", "if(finished, end, NULL) AS end", "if(finished, hops, NULL) AS hops"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    return look_up(edges, min_neighbours, ["root"]).selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    joined = look_up(edges, min_neighbours, ["node"])
    return joined.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _degrees(edges: DataFrame) -> DataFrame:
    """Return each node's degree (`edges`) and its number of edges to smaller nodes (`roots`)."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (name, is_node)")
    return endpoints.groupBy("name").agg(
        F.sum("is_node").alias("roots"), F.count("*").alias("edges")
    )


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label each non-isolated `node` in a two-column edge list with its component's minimum node as `root`.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every node with a root has no other edge. The edge count never
    grows, and each step is an aggregation and a join, so a high-degree node's neighbours are never
    collected. Leaves, which make up most of them, skip the loop and then inherit their neighbour's root.
    """
    edges = (
        pairs.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )
    leaves = (
        _degrees(edges)
        .filter("edges = 1")
        .selectExpr("name AS node", "true AS is_leaf")
    )
    edges = materialize(look_up(edges, leaves, ["node"]))

    core_edges = edges.filter("is_leaf IS NULL").drop("is_leaf")
    while not _degrees(core_edges).filter("roots > 0 AND edges > 1").isEmpty():
        core_edges = materialize(_small_star(_large_star(core_edges)))

    leaf_edges = look_up(
        edges.filter("is_leaf"), core_edges.toDF("root", "least"), ["root"]
    )
    stars = core_edges.unionByName(
        leaf_edges.selectExpr("node", "coalesce(least, root) AS root")
    )
    return materialize(
        stars.unionByName(stars.selectExpr("root AS node", "root").distinct())
    )
