"""Weighted Louvain community detection (Blondel et al., 2008) using joins and aggregations.

Nodes move to the neighbouring community with the highest modularity gain; the communities then
become the nodes of a coarser graph, until no move improves modularity. Weights and gains are
integers and sampling is hash-based, so the result does not depend on partitioning.

Convergence takes dozens of iterations, so shuffling all edges in each one must be avoided. Nodes
and their edges are co-bucketed. A bounded number of nodes with the most edges are *hubs*, whose
labels are broadcast; an edge between a hub and a non-hub is stored only with the non-hub. An
iteration then shuffles only hub edge weights, pre-aggregated per bucket, and edges between non-hubs.
"""

import functools
import itertools
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storylink.operators.skew import (
    max_broadcast_bytes,
    rows_per_salt,
    broadcast_or_skew_join,
    skew_join,
)
from storylink.scratch import Workspace, materialize, observe_metrics

# Once a level's remaining modularity gain is below this, merging communities converges faster.
# This never ends the search: the remaining moves are deferred to node-level refinement.
_MERGE_GAIN_THRESHOLD = 0.005
# If all nodes moved at once, neighbours would keep swapping communities.
_MOVE_FRACTION = 0.75
_SAMPLING_BUCKETS = 1 << 30
# The product of two weight sums can overflow 64 bits.
_DECIMAL_TYPE = "decimal(19, 0)"
_DECIMAL_WEIGHT_THRESHOLD = 1 << 31
_EDGES_PER_BUCKET = 4_000_000
_LABEL_BYTES = 64
# Limit per-iteration broadcasts to a small fraction of the broadcast size limit.
_BYTES_PER_HUB = 4_096
_BYTES_PER_COMMUNITY = 256
_MEMBER_COLUMNS = ("node", "degree", "is_hub")


@dataclass(frozen=True)
class _Graph:
    """Materialized ``nodes`` and ``edges`` (from ``node`` to ``other``), bucketed by node."""

    nodes: DataFrame
    edges: DataFrame
    total: int
    n_nodes: int
    n_hubs: int
    n_buckets: int
    has_edges_without_hub: bool

    @classmethod
    def of(cls, edges: DataFrame, workspace: Workspace) -> "_Graph":
        spark = edges.sparkSession
        input_edges, metrics = workspace.hold_measured(
            edges, total=F.sum("weight"), n_edges=F.count("*")
        )
        n_edges = metrics["n_edges"] or 1
        cores = spark.sparkContext.defaultParallelism
        n_buckets = min(
            math.ceil(n_edges / rows_per_salt(spark)),
            cores * math.ceil(n_edges / cores / _EDGES_PER_BUCKET),
        )
        degrees, n_nodes = workspace.hold_counted(
            input_edges.groupBy(F.col("src").alias("node")).agg(
                F.sum("weight").alias("degree"), F.count("*").alias("n_edges")
            )
        )
        n_hubs = min(n_nodes, max(max_broadcast_bytes(spark) // _BYTES_PER_HUB, 0))
        hubs = (
            degrees.orderBy(F.desc("n_edges"), "node")
            .limit(n_hubs)
            .select("node", F.lit(True))
        )

        def with_hub_flag(df: DataFrame, join_key: str, flag_col: str) -> DataFrame:
            if n_hubs == n_nodes:
                return df.withColumn(flag_col, F.lit(True))
            return df.join(
                F.broadcast(hubs.toDF(join_key, flag_col)), join_key, "left"
            ).fillna(False, flag_col)

        adjacency = input_edges.select("src", "dst", "weight").toDF(
            "node", "other", "weight"
        )
        adjacency = with_hub_flag(
            with_hub_flag(adjacency, "node", "from_hub"), "other", "to_hub"
        )
        filtered_edges, observation = observe_metrics(
            adjacency.filter(F.col("to_hub") | ~F.col("from_hub")),
            n_without=F.count_if(~F.col("to_hub")),
        )
        bucketed_edges = workspace.hold_buckets(filtered_edges, ["node"], n_buckets)
        nodes = workspace.hold_buckets(
            with_hub_flag(degrees, "node", "is_hub"), ["node"], n_buckets
        )
        workspace.release(input_edges, degrees)
        has_edges_without_hub = n_hubs < n_nodes and observation.get["n_without"] > 0
        return cls(
            nodes,
            bucketed_edges,
            metrics["total"] or 1,
            n_nodes,
            n_hubs,
            n_buckets,
            has_edges_without_hub,
        )

    def each_alone(self) -> DataFrame:
        """Return each ``node`` and its ``degree``, assigned to a singleton ``community``."""
        return self.nodes.select(*_MEMBER_COLUMNS, F.col("node").alias("community"))

    def merged(self, members: DataFrame, workspace: Workspace) -> "_Graph":
        """Build the coarsened graph with one node per community."""
        labels = members.select("node", F.col("community").alias("src")).hint(
            "shuffle_hash"
        )
        hub_labels = (
            members.filter("is_hub").select("node", "community").toDF("other", "dst")
        )
        edges = self.edges.join(labels, "node")
        forward = F.array(F.struct("src", "dst"))
        backward = F.array(
            F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
        )
        bidirectional = F.inline(
            F.when(F.col("from_hub"), forward).otherwise(F.concat(forward, backward))
        )
        community_edges = edges.join(F.broadcast(hub_labels), "other").select(
            bidirectional, "weight"
        )
        if self.has_edges_without_hub:
            non_hub_edges = edges.filter(~F.col("to_hub")).join(
                labels.toDF("other", "dst"), "other"
            )
            community_edges = community_edges.union(
                non_hub_edges.select("src", "dst", "weight")
            )
        return _Graph.of(
            community_edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight")),
            workspace,
        )


def louvain(edges: DataFrame) -> DataFrame:
    """Assign a ``community`` to each ``node`` using the Louvain method.

    ``edges`` has ``src``, ``dst`` and ``weight`` and must list each edge in both directions.
    In the result, neither moving a node to a neighbouring community nor merging two communities
    would increase modularity.
    """
    with Workspace(edges.sparkSession, "louvain") as workspace:
        base_graph = graph = _Graph.of(edges, workspace)
        members = base_graph.each_alone()
        for level in itertools.count():
            n_communities = graph.n_nodes
            reassigned = _move_nodes(
                graph,
                graph.each_alone(),
                n_communities,
                level,
                workspace,
                _MERGE_GAIN_THRESHOLD,
            )
            if graph is base_graph:
                if reassigned is None:
                    break
                members, graph = reassigned, graph.merged(reassigned, workspace)
                continue
            to_release = [members, graph.nodes, graph.edges]
            if reassigned is not None:
                merges = reassigned.select("node", "community").toDF(
                    "community", "merged"
                )
                relabelled = broadcast_or_skew_join(
                    members, merges, n_communities * _LABEL_BYTES, ["community"]
                )
                relabelled = relabelled.select(
                    *_MEMBER_COLUMNS, F.col("merged").alias("community")
                )
                members = workspace.hold_buckets(
                    relabelled, ["node"], base_graph.n_buckets
                )
                graph = graph.merged(reassigned, workspace)
                to_release.append(reassigned)
            else:
                # Coarser levels move whole communities, so refine node by node on the base graph.
                reassigned = _move_nodes(
                    base_graph, members, n_communities, level, workspace
                )
                if reassigned is None:
                    break
                members, graph = reassigned, base_graph.merged(reassigned, workspace)
            workspace.release(*to_release)
        return materialize(members.select("node", "community"), "communities")


def _move_nodes(
    graph: _Graph,
    members: DataFrame,
    n_communities: int,
    level: int,
    workspace: Workspace,
    min_gain: float = 0,
) -> DataFrame | None:
    """Run the local moving phase and return the assignments, materialized in ``workspace``.

    Return None if ``members`` is already locally optimal. After the first improvement, remaining
    moves are deferred if their combined modularity gain is below ``min_gain``.

    Moves that improve modularity individually can reduce it when applied together. Each iteration
    therefore also scores its starting assignments; if they are no better, the moves are retried
    with half as many nodes. A single move always improves modularity, so the search cannot stall.
    """
    best_moves = None
    best_score = -math.inf
    move_fraction = _MOVE_FRACTION
    for iteration in itertools.count():
        moves, metrics = _evaluate_moves(graph, members, n_communities, workspace)
        score = int(metrics["fit"])
        if score > best_score:
            if best_moves is not None:
                workspace.release(best_moves)
            best_moves = moves
            best_score = score
            n_movable = metrics["n_willing"]
            n_communities = metrics["n_groups"]
            if not n_movable or (
                iteration and 2 * metrics["gain"] / graph.total**2 < min_gain
            ):
                return best_moves if iteration else None
            move_fraction = min(1.5 * move_fraction, _MOVE_FRACTION)
        else:
            workspace.release(moves)
            move_fraction = max(move_fraction, 1 / n_movable) / 2
        sample_bucket = F.pmod(
            F.xxhash64("node", F.lit(level), F.lit(iteration)), F.lit(_SAMPLING_BUCKETS)
        )
        community = F.when(
            sample_bucket < move_fraction * _SAMPLING_BUCKETS, F.col("best")
        ).otherwise(F.col("community"))
        members = best_moves.select(*_MEMBER_COLUMNS, community.alias("community"))


def _evaluate_moves(
    graph: _Graph, members: DataFrame, n_communities: int, workspace: Workspace
) -> tuple[DataFrame, dict]:
    """Materialize each node's best move and return the moves with summary metrics.

    ``n_communities`` is an approximate upper bound used to choose the join strategy.
    """
    members = members.select(*_MEMBER_COLUMNS, "community")
    volumes = members.groupBy("community").agg(F.sum("degree").alias("volume"))
    with Workspace(members.sparkSession, "volumes") as temp_workspace:
        if n_communities * _BYTES_PER_COMMUNITY <= max_broadcast_bytes(
            members.sparkSession
        ):
            members = members.join(F.broadcast(volumes), "community")
        else:
            members = skew_join(members, volumes.hint("merge"), ["community"])
            members = temp_workspace.hold_buckets(members, ["node"], graph.n_buckets)
        moves, observation = observe_metrics(
            _find_best_moves(graph, members),
            fit=F.zeroifnull(F.sum("fit")).cast("string"),
            gain=F.sum(F.col("best_fit") - F.col("fit")).cast("double"),
            n_willing=F.count_if(F.col("best") != F.col("community")),
            n_groups=F.approx_count_distinct("community", 0.2),
        )
        bucketed_moves = workspace.hold_buckets(
            moves.drop("fit", "best_fit"), ["node"], graph.n_buckets
        )
        return bucketed_moves, observation.get


def _find_best_moves(graph: _Graph, members: DataFrame) -> DataFrame:
    """Score each node's current community and find its ``best`` candidate community."""
    label_cols = ["node", F.col("community").alias("option"), "volume"]
    hubs = members.filter("is_hub")
    non_hubs = members.filter(~F.col("is_hub"))
    # A self-loop moves with its node, so it does not favour any community.
    non_loop_edges = graph.edges.filter(F.col("node") != F.col("other"))
    messages = non_loop_edges.join(
        members.select(label_cols).hint("shuffle_hash"), "node"
    )
    messages = messages.withColumn("node", F.col("other"))
    hub_moves = _select_best_communities(
        graph, [messages.filter("to_hub")], hubs, "broadcast"
    )
    if graph.n_hubs == graph.n_nodes:
        return hub_moves
    hub_labels = F.broadcast(hubs.select(label_cols).withColumnRenamed("node", "other"))
    candidate_edges = [graph.edges.filter(~F.col("from_hub")).join(hub_labels, "other")]
    if graph.has_edges_without_hub:
        candidate_edges.append(
            messages.filter(~F.col("to_hub")).repartition(graph.n_buckets, "node")
        )
    moves = _select_best_communities(graph, candidate_edges, non_hubs, "shuffle_hash")
    return moves.union(hub_moves.repartition(graph.n_buckets, "node"))


def _select_best_communities(
    graph: _Graph, candidate_edges: list[DataFrame], members: DataFrame, join_hint: str
) -> DataFrame:
    """Select each member's best move from its weighted edges to candidate communities (``option``)."""
    current_communities = members.select("node", "community", "volume", F.lit(0))
    candidate_dfs = [
        *(df.select("node", "option", "volume", "weight") for df in candidate_edges),
        current_communities,
    ]
    # A union preserves its inputs' common bucketing, provided each input re-aliases the key.
    community_weights = (
        functools.reduce(
            DataFrame.union,
            (df.withColumnRenamed("node", "key") for df in candidate_dfs),
        )
        .groupBy("key", "option", "volume")
        .agg(F.sum("weight").alias("pull"))
        .withColumnRenamed("key", "node")
    )
    is_current = F.col("option") == F.col("community")
    volume_without_node = F.col("volume") - F.when(
        is_current, F.col("degree")
    ).otherwise(0)
    # Scale by the total weight so that rounding cannot hide a gain or create a spurious one.
    exact_type = _DECIMAL_TYPE if graph.total >= _DECIMAL_WEIGHT_THRESHOLD else "bigint"
    score = (
        F.col("pull").cast(exact_type) * graph.total
        - F.col("degree").cast(exact_type) * volume_without_node
    )
    return (
        community_weights.join(members.drop("volume").hint(join_hint), "node")
        .groupBy(*_MEMBER_COLUMNS, "community")
        .agg(
            F.max_by("option", F.struct(score, is_current, "option")).alias("best"),
            F.max(score).alias("best_fit"),
            F.max(F.when(is_current, score)).alias("fit"),
        )
    )
