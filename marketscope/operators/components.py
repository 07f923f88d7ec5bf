"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node merges into the neighbour with the smallest hash. The graph shrinks by a constant factor
regardless of its shape, so a chain of a million edges takes about twenty iterations, each cheaper than the last.
A node with a lower hash than all its neighbours maps to itself, so a hub would lose only half its spokes per iteration.
Every second iteration therefore disallows self-mapping, which merges all spokes at once.

Neighbours are aggregated rather than collected into lists, and the joins are salted, so neither a hub nor a giant
component ends up in a single task. Every step is materialized, so query plans do not grow with the iteration count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketscope.operators.joins import (
    skew_safe_lookup,
    deterministic_salt,
    spread_lookup,
)
from marketscope.sources.scratch import checkpoint, staging


def _merge_targets(edges: DataFrame, seed: int, may_stay: bool) -> DataFrame:
    """Return each node's merge ``target``, its lowest-hash neighbour, with one row per ``node`` and edge ``salt``.

    If ``may_stay`` is set, the node itself is also a candidate. The ``first`` column flags one row per node.
    """
    a, b = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("hash"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("a", "b")
    ]
    candidates = (
        {"a": F.least(a, b), "b": F.least(a, b)} if may_stay else {"a": b, "b": a}
    )
    endpoints = [
        F.struct(F.col(endpoint).alias("node"), candidate.alias("offer"))
        for endpoint, candidate in candidates.items()
    ]
    salt_min_df = (
        edges.select("salt", F.inline(F.array(*endpoints)))
        .groupBy("node", "salt")
        .agg(F.min("offer").alias("offer"))
    )
    node_window = Window.partitionBy("node")
    is_first = F.col("salt") == F.min("salt").over(node_window)
    return salt_min_df.select(
        "node",
        "salt",
        F.min("offer").over(node_window)["node"].alias("target"),
        is_first.alias("first"),
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    return (
        edges.where("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def connected_components(edges: DataFrame, task_edges: int = 100_000) -> DataFrame:
    """Label each ``node`` of a two-column edge table with the smallest node of its ``component``.

    Nodes with only self-loops are excluded. An iteration with at most ``task_edges`` edges cannot overload a task,
    so its labels are propagated back without salting. This saves stages and does not affect the result.
    """
    with staging(edges.sparkSession) as stage:
        edges = stage(_simplify_edges(edges.toDF("a", "b")))
        iterations = []
        while (num_edges := edges.count()) or not iterations:
            edges = edges.withColumn("salt", deterministic_salt("a", "b"))
            targets_df = stage(
                _merge_targets(
                    edges, seed=len(iterations), may_stay=len(iterations) % 2 == 0
                )
            )
            iterations.append(
                (
                    targets_df.where("first").select("node", "target"),
                    ["node"] if num_edges > task_edges else [],
                )
            )
            for endpoint in ("a", "b"):
                edges = skew_safe_lookup(
                    edges,
                    targets_df.drop("first").toDF(endpoint, "salt", f"new_{endpoint}"),
                    [endpoint, "salt"],
                )
            edges = stage(
                _simplify_edges(edges.select("new_a", "new_b").toDF("a", "b"))
            )

        # Propagate roots from the last iteration back to the first, so that the joins start with the smallest graph.
        roots_df, salt_cols = iterations.pop()
        for targets_df, salt_cols in reversed(iterations):
            joined_df = spread_lookup(
                targets_df,
                stage(roots_df).toDF("target", "root"),
                ["target"],
                salt_cols,
                "left",
            )
            roots_df = joined_df.select(
                "node", F.coalesce("root", "target").alias("target")
            )
        roots_df = checkpoint(roots_df)
    labels_df = roots_df.groupBy("target").agg(F.min("node").alias("component"))
    return spread_lookup(roots_df, labels_df, ["target"], salt_cols).select(
        "node", "component"
    )
