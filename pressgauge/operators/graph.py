"""Graph algorithms implemented with joins and aggregations.

No step collects a node's neighbours, so nodes may have arbitrarily high degree. Joins run between
staged tables. Hot keys are detected while a table is written and salted in the next join.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from pressgauge.execution import (
    IterationCheckpointer,
    observe_count,
    stage,
    stage_and_count,
)
from pressgauge.operators.skew import HotKeys, salted_join, observe_hot_keys

SMALL_FOREST_NODES = 200_000
SMALL_FOREST_JUMPS = 3


def find_roots(parents: DataFrame) -> DataFrame:
    """Resolve a forest's (node, parent) rows to (node, root, hops). Roots have no row in either.

    Uses pointer jumping: each iteration moves a node to its ancestor's ancestor, so the number of
    iterations is logarithmic in the depth. Resolved nodes are not rewritten. Once too few nodes
    remain for any ancestor to overload a task, each iteration performs several jumps.
    """
    paths = parents.select(
        "node",
        F.col("parent").alias("root"),
        F.lit(1).alias("hops"),
        F.lit(False).alias("done"),
    )
    paths, unresolved_count, hot_ancestors = _stage_paths(paths)
    resolved: list[DataFrame] = []
    while True:
        ancestors = _union_all([*resolved, paths]).toDF(
            "root", "_root", "_hops", "_done"
        )
        for _ in range(
            SMALL_FOREST_JUMPS if unresolved_count <= SMALL_FOREST_NODES else 1
        ):
            paths = salted_join(
                paths, ancestors, "root", hot_ancestors, F.col("node"), "left"
            ).select(
                "node",
                F.coalesce("_root", "root").alias("root"),
                (F.col("hops") + F.coalesce("_hops", F.lit(0))).alias("hops"),
                F.coalesce("_done", F.lit(True)).alias("done"),
            )
        paths, unresolved_count, hot_ancestors = _stage_paths(paths)
        resolved.append(paths.filter("done"))
        if not unresolved_count:
            return _union_all(resolved).drop("done")
        paths = paths.filter(~F.col("done"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute (node, root) from undirected (a, b) edges; `root` is the component's lowest node.

    Roots have no row. Each iteration links every node to its lowest neighbour and contracts the
    resulting trees, which at least halves the number of connected nodes every two iterations.
    """
    root_mappings = []
    checkpointer = IterationCheckpointer()
    while True:
        edges, get_edge_count = observe_count(_canonicalize_edges(edges))
        edges, get_hot_a = observe_hot_keys(edges, "a")
        edges, get_hot_b = observe_hot_keys(edges, "b")
        edges = checkpointer.stage(edges)
        if root_mappings and not get_edge_count():
            break
        parents = edges.groupBy(F.col("a").alias("node")).agg(
            F.min("b").alias("parent")
        )
        roots = find_roots(parents).select("node", "root")
        root_mappings.append(roots)
        edges = edges.withColumn("edge", F.hash("a", "b"))
        for endpoint, hot_nodes in (("a", get_hot_a()), ("b", get_hot_b())):
            edges = salted_join(
                edges,
                roots.toDF(endpoint, "root"),
                endpoint,
                hot_nodes,
                F.col("edge"),
                "left",
            )
            edges = edges.withColumn(endpoint, F.coalesce("root", endpoint)).drop(
                "root"
            )
    if len(root_mappings) == 1:
        return root_mappings[0]
    return find_roots(_union_all(root_mappings).toDF("node", "parent")).select(
        "node", "root"
    )


class HubEdges(NamedTuple):
    """Edges from every origin of a hub to each of its targets, without materializing the pairs.

    `inbound` is (origin, hub, weight) and `outbound` is (hub, target, factor). The weight of an
    edge is `weight * factor`.
    """

    inbound: DataFrame
    outbound: DataFrame


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    iterations: int,
    damping: float,
    hubs: HubEdges | None = None,
) -> DataFrame:
    """Compute weighted PageRank, returning (node, in_weight, rank).

    Takes distinct (node) rows and (origin, target, weight) edges. A node distributes its rank in
    proportion to its outgoing weights; a dangling node distributes it evenly across all nodes.
    """
    nodes, node_count = stage_and_count(nodes)
    # Zero-weight self-loops keep nodes without incoming edges in every result.
    edges = stage(edges.union(nodes.select("node", "node", F.lit(0))))
    out_weights = stage(_sum_out_weights(edges, hubs))

    def normalize_weights(weighted_edges: DataFrame) -> DataFrame:
        damped_weight = F.coalesce(
            F.try_divide(damping * F.col("weight"), "out_weight"), F.lit(0.0)
        )
        return stage(
            weighted_edges.join(out_weights, "origin").withColumn(
                "weight", damped_weight
            )
        )

    transitions = normalize_weights(edges)
    hub_transitions = hubs and HubEdges(normalize_weights(hubs.inbound), hubs.outbound)

    # Ranks sum to 1, so any rank not propagated along edges is redistributed evenly to all nodes.
    ranks = nodes.withColumn("amount", F.lit(1 / (node_count or 1)))
    checkpointer = IterationCheckpointer()
    for _ in range(iterations if node_count else 0):
        propagated = Observation()
        received = _propagate_along_edges(ranks, transitions, hub_transitions).observe(
            propagated, F.sum("amount").alias("all")
        )
        received = checkpointer.stage(received)
        ranks = received.withColumn(
            "amount", F.col("amount") + (1 - propagated.get["all"]) / node_count
        )

    in_weights = _propagate_along_edges(
        nodes.withColumn("amount", F.lit(1)), edges, hubs
    )
    return in_weights.toDF("node", "in_weight").join(ranks.toDF("node", "rank"), "node")


def _propagate_along_edges(
    amounts: DataFrame, edges: DataFrame, hubs: HubEdges | None
) -> DataFrame:
    """Sum origin amount times edge weight over each node's incoming edges, as (node, amount)."""
    origins = amounts.toDF("origin", "amount")
    contribution = F.col("amount") * F.col("weight")
    messages = edges.join(origins, "origin").select(
        "target", contribution.alias("amount")
    )
    if hubs:
        hub_totals = (
            hubs.inbound.join(origins, "origin").groupBy("hub").agg(F.sum(contribution))
        )
        hub_messages = hubs.outbound.join(
            stage(hub_totals.toDF("hub", "amount")), "hub"
        )
        messages = messages.union(
            hub_messages.select("target", F.col("amount") * F.col("factor"))
        )
    return messages.groupBy("target").agg(F.sum("amount")).toDF("node", "amount")


def _sum_out_weights(edges: DataFrame, hubs: HubEdges | None) -> DataFrame:
    weights = edges.select("origin", "weight")
    if hubs:
        hub_factors = stage(
            hubs.outbound.groupBy("hub").agg(F.sum("factor").alias("factor"))
        )
        hub_weights = hubs.inbound.join(hub_factors, "hub")
        weights = weights.union(
            hub_weights.select("origin", F.col("weight") * F.col("factor"))
        )
    return weights.groupBy("origin").agg(F.sum("weight").alias("out_weight"))


def _stage_paths(paths: DataFrame) -> tuple[DataFrame, int, HotKeys]:
    """Stage the paths and return them with the unresolved count and the hot ancestor keys."""
    paths, get_hot_ancestors = observe_hot_keys(paths, "root")
    paths, unresolved_count = stage_and_count(paths, ~F.col("done"))
    return paths, unresolved_count, get_hot_ancestors()


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge so that `a` > `b`, and deduplicate."""
    non_loops = edges.filter(F.col("a") != F.col("b"))
    return (
        non_loops.select(F.greatest("a", "b"), F.least("a", "b"))
        .toDF("a", "b")
        .distinct()
    )


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
