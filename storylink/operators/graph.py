"""Iterative join-based graph algorithms that handle any path length and node degree.

Each step is checkpointed to the shared scratch directory, so query plans stay short and a lost
executor costs one task instead of the whole computation. Checkpoints are removed once unused.
"""

import functools
import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storylink.operators.skew import HotKeys, find_hot_keys, rows_per_salt, skew_join
from storylink.scratch import Workspace, materialize, materialize_with_metrics

_CHECKPOINT_INTERVAL = 6


def both_directions(edges: DataFrame) -> DataFrame:
    """Return each edge from ``src`` to ``dst`` together with its reverse."""
    forward = F.struct("src", "dst")
    backward = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return edges.select(
        F.inline(F.array(forward, backward)), *edges.drop("src", "dst").columns
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` to each ``node`` on an edge between integer ids ``src`` and ``dst``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges with its first
    neighbour in a new pseudo-random order, and the edges between the resulting groups form the next
    graph. Any graph shrinks by a constant factor per iteration, so a million-node path takes a few
    dozen iterations and the total cost is a small multiple of the first.
    """
    with Workspace(edges.sparkSession, "contraction") as workspace:
        checkpoint, n_edges = workspace.hold_counted(_simplify_edges(edges))
        merges = []
        for iteration in itertools.count():
            edges = _coalesce_if_small(checkpoint, n_edges)
            hash_node = functools.partial(F.xxhash64, F.lit(iteration))
            min_endpoint = F.when(
                hash_node("dst") < hash_node("src"), F.col("dst")
            ).otherwise(F.col("src"))
            components, n_nodes = workspace.hold_counted(
                both_directions(edges)
                .groupBy(F.col("src").alias("node"))
                .agg(F.min_by(min_endpoint, hash_node(min_endpoint)).alias("component"))
            )
            components = _coalesce_if_small(components, n_nodes)
            merges.append((components, n_nodes))
            hot_key_salts = find_hot_keys(
                edges, ["src"], n_edges, both_directions
            ).salts
            prev_checkpoint, contracted_edges = checkpoint, edges
            for endpoint in ("src", "dst"):
                labels = components.toDF(endpoint, f"{endpoint}_group")
                contracted_edges = skew_join(
                    contracted_edges,
                    labels,
                    [endpoint],
                    hot=HotKeys([endpoint], hot_key_salts),
                )
            contracted_edges = contracted_edges.select("src_group", "dst_group").toDF(
                "src", "dst"
            )
            checkpoint, n_edges = workspace.hold_counted(
                _simplify_edges(contracted_edges)
            )
            workspace.release(prev_checkpoint)
            if not n_edges:
                return materialize(_resolve_components(merges), "components")


def _coalesce_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Coalesce to one partition once the graph is small, so joins and aggregations skip shuffles."""
    return df.coalesce(1) if n_rows <= rows_per_salt(df.sparkSession) else df


def _simplify_edges(edges: DataFrame) -> DataFrame:
    endpoints = [
        F.least("src", "dst").alias("src"),
        F.greatest("src", "dst").alias("dst"),
    ]
    return edges.filter(F.col("src") != F.col("dst")).select(*endpoints).distinct()


def _resolve_components(merges: list[tuple[DataFrame, int]]) -> DataFrame:
    """Resolve each node's final component, starting from the last and smallest merge."""
    resolved = merges[-1][0]
    for components, n_nodes in reversed(merges[:-1]):
        hot_keys = find_hot_keys(components, ["component"], n_nodes)
        joined = skew_join(
            components,
            resolved.toDF("component", "later"),
            ["component"],
            "left",
            hot=hot_keys,
        )
        resolved = joined.select(
            "node", F.coalesce("later", "component").alias("component")
        )
    return resolved


def nearest_marked_ancestor(nodes: DataFrame) -> DataFrame:
    """Find each node's nearest ancestor (``origin``) with a non-null ``mark``, if it has one.

    ``nodes`` has one row per ``node`` with its ``parent`` and ``mark``. A marked node is its own
    origin, 0 ``hops`` away. Each iteration doubles the search distance (pointer jumping).
    Distances to an origin are contiguous, so once an iteration resolves no nodes, the remaining
    nodes are in a cycle or descend from one.
    """
    is_resolved = F.col("mark").isNotNull()
    metric_exprs = {"n_settled": F.count("mark"), "n_open": F.count_if(~is_resolved)}
    pointers = nodes.select(
        "node",
        F.when(is_resolved, F.col("node")).otherwise(F.col("parent")).alias("origin"),
        "mark",
        F.when(is_resolved, 0).otherwise(1).cast("long").alias("hops"),
    ).dropna(subset=["origin"])
    resolved_dfs = []
    while True:
        pointers, metrics = materialize_with_metrics(
            pointers, "ancestors", **metric_exprs
        )
        resolved_dfs.append(pointers.filter(is_resolved))
        if not metrics["n_settled"] or not metrics["n_open"]:
            return functools.reduce(DataFrame.unionByName, resolved_dfs)
        unresolved = pointers.filter(~is_resolved)
        all_pointers = functools.reduce(DataFrame.unionByName, resolved_dfs, unresolved)
        pointers = skew_join(
            unresolved.drop("mark"),
            all_pointers.toDF("origin", "further", "mark", "more_hops"),
            ["origin"],
            hot=find_hot_keys(unresolved, ["origin"], metrics["n_open"]),
        ).select(
            "node",
            F.col("further").alias("origin"),
            "mark",
            (F.col("hops") + F.col("more_hops")).alias("hops"),
        )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Compute each node's PageRank ``score`` from edges with ``src``, ``dst`` and ``weight``.

    Teleportation and dangling-node scores pass through a virtual hub node that redistributes them
    uniformly. Each iteration is then one join and aggregation that needs no global total from the
    previous one, so several iterations run as one Spark job. Iteration stops when the L1 change in
    scores is below ``tolerance``, which is guaranteed for ``damping`` below 1. Shuffle joins are
    forced: the materialized transitions look small to the optimizer, and broadcasting them would
    repeatedly send them all through the driver.
    """
    with Workspace(nodes.sparkSession, "page-rank") as workspace:
        states, n_nodes = workspace.hold_counted(
            nodes.select(F.struct("node").alias("state"))
        )
        if not n_nodes:
            return nodes.select("node", F.lit(0.0).alias("score"))
        transitions = workspace.hold(
            _build_transitions(states, n_nodes, edges, damping)
        )
        checkpoint, scores = states, states.withColumn("score", F.lit(1 / n_nodes))
        while True:
            prev_checkpoint, prev_scores = checkpoint, scores.toDF("state", "before")
            for _ in range(_CHECKPOINT_INTERVAL):
                scores = (
                    transitions.join(scores.hint("shuffle_hash"), "state")
                    .groupBy(F.col("next_state").alias("state"))
                    .agg(F.sum(F.col("score") * F.col("share")).alias("score"))
                )
            checkpoint, metrics = workspace.hold_measured(
                scores.join(prev_scores.hint("shuffle_hash"), "state", "left"),
                change=F.sum(F.abs(F.col("score") - F.coalesce("before", F.lit(0.0)))),
                on_nodes=F.sum(F.when(F.col("state.node").isNotNull(), F.col("score"))),
            )
            workspace.release(prev_checkpoint)
            scores = checkpoint.select("state", "score")
            if metrics["change"] < tolerance:
                normalized_score = (F.col("score") / metrics["on_nodes"]).alias("score")
                return materialize(
                    scores.select("state.node", normalized_score).dropna(), "ranks"
                )


def _build_transitions(
    states: DataFrame, n_nodes: int, edges: DataFrame, damping: float
) -> DataFrame:
    """Build the state transition probabilities. The virtual hub has a null node id."""
    hub = F.struct(F.lit(None).cast(edges.schema["src"].dataType).alias("node"))

    def to_state(endpoint: str) -> Column:
        return F.struct(F.col(endpoint).alias("node"))

    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("total")).hint("merge")
    edge_transitions = skew_join(edges, out_weights, ["src"]).select(
        to_state("src"), to_state("dst"), F.col("weight") / F.col("total") * damping
    )
    to_hub = states.join(
        out_weights, F.col("state.node") == F.col("src"), "left"
    ).select("state", hub, F.when(F.col("total").isNull(), 1.0).otherwise(1 - damping))
    # The hub needs a self-loop, or scores could oscillate between it and the nodes forever.
    from_hub = states.select(hub, "state", F.lit(damping / n_nodes))
    hub_self_loop = states.sparkSession.range(1).select(hub, hub, F.lit(1 - damping))
    transitions = functools.reduce(
        DataFrame.union, [edge_transitions, to_hub, from_hub, hub_self_loop]
    )
    return transitions.toDF("state", "next_state", "share")
