"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations.

Each iteration is materialized as a table. A checkpoint would retain Spark's size estimate, which the self-joins
square on every iteration until computing the estimate takes longer than the iteration itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_audit.operators.joins import look_up, look_up_salted
from ledger_audit.workspace import stage


def group_by_shared_tokens(member_tokens: DataFrame) -> DataFrame:
    """Group members that share tokens, directly or transitively.

    ``member_tokens`` has ``member`` and ``token`` columns. The smallest member of each group is its ``leader``,
    and the result maps every other ``member`` to that leader.

    Members that share a token are linked only to its smallest member rather than pairwise, so even a token shared
    by all members adds just one edge per member.
    """
    hubs = member_tokens.groupBy("token").agg(
        F.min("member").alias("low"), F.count("*").alias("holders")
    )
    edges = look_up_salted(
        member_tokens,
        hubs.filter("holders > 1"),
        ["token"],
        "inner",
        spread_by=["member"],
    )
    return find_connected_components(
        edges.filter("member != low").selectExpr("member AS high", "low")
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-leader ``member`` to its ``leader``, the smallest node in its connected component.

    Edges run from ``high`` to ``low``. Uses the alternating large-star/small-star algorithm from Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014).
    """
    edges = stage(edges.distinct(), "edges")
    while not _is_star_forest(edges):
        edges = stage(_small_star(_large_star(edges)), "edges")
    return edges.selectExpr("high AS member", "low AS leader")


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that endpoint's smallest neighbour, if smaller."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    return look_up_salted(
        edges, min_neighbours, ["low"], spread_by=["high"]
    ).selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest neighbour, and reconnect its other smaller neighbours to that neighbour."""
    joined = look_up(edges, _get_min_neighbours(edges), ["high"])
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.bool_or("is_high").alias("is_high")
    )
    return degrees.filter("is_high AND degree > 1").isEmpty()


def find_chain_roots(parents: DataFrame) -> DataFrame:
    """Find the ``root`` and ``depth`` of each ``node`` by following its single ``parent`` pointer.

    Both are null for nodes that are in a cycle or lead into one. Pointer jumping doubles the distance covered by
    unresolved nodes on each iteration. An acyclic chain resolves at least one node per iteration, so if an
    iteration resolves none, only cycles remain.
    """
    unresolved = stage(
        parents.selectExpr(
            "node", "parent", "parent AS root", "1L AS depth", "false AS done"
        ),
        "chains",
    )
    resolved = unresolved.filter("false")
    while True:
        next_hops = resolved.union(unresolved).selectExpr(
            "node AS root", "root AS next_root", "depth AS steps", "done AS ends"
        )
        advanced = look_up_salted(
            unresolved, next_hops, ["root"], spread_by=["node"]
        ).selectExpr(
            "node",
            "parent",
            "coalesce(next_root, root) AS root",
            "depth + coalesce(steps, 0) AS depth",
            "coalesce(ends, true) AS done",
        )
        staged = stage(advanced, "chains")
        newly_resolved = staged.filter("done")
        unresolved = staged.filter("NOT done")
        if newly_resolved.isEmpty():
            return resolved.drop("done").unionByName(
                unresolved.select("node", "parent"), allowMissingColumns=True
            )
        resolved = resolved.union(newly_resolved)
