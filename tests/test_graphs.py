"""Tests comparing graph and set-similarity operators with brute-force results."""

import collections
import itertools
import random
from fractions import Fraction

import numpy as np
import pytest

from storylink.analytics.outlets import (
    _build_outlet_event_graph,
    outlet_communities,
    outlet_overlap,
)
from storylink.operators import communities, graph, neighbours, similarity
from storylink.operators.communities import louvain
from storylink.operators.skew import (
    BROADCAST_BYTES_SETTING,
    ROWS_PER_SALT_SETTING,
    find_hot_keys,
)
from storylink.plans import networks
from storylink.scratch import Workspace, shared_folder
from storylink.sources.archive import NEWS_MENTIONS_SCHEMA
from storylink.sources.files import Folder
from tests.support import (
    make_df,
    get_physical_plan,
    recorded_plans,
    collect_sorted_rows,
    settings,
    get_shuffle_schemas,
    query_archive_rows,
)

EDGES_SCHEMA = "src bigint, dst bigint"


def groups(node_labels) -> set[frozenset]:
    nodes_by_label = collections.defaultdict(set)
    for node, label in node_labels:
        nodes_by_label[label].add(node)
    return set(map(frozenset, nodes_by_label.values()))


def test_connected_components_of_long_chain_star_and_cycle(spark, as_if_large):
    chain = random.Random(0).sample(range(300), 300)
    edges = [*itertools.pairwise(chain), *((1_000, n) for n in range(1_001, 1_200))]
    edges += [(-1, -2), (-2, -3), (-3, -1), (-2, -1), (-2, -2)]
    result_df = graph.connected_components(make_df(spark, EDGES_SCHEMA, edges))
    assert groups(collect_sorted_rows(result_df)) == {
        frozenset(chain),
        frozenset(range(1_000, 1_200)),
        frozenset({-1, -2, -3}),
    }


def test_nearest_marked_ancestor_handles_long_chains_cycles_and_orphans(spark):
    chain = [(n, n - 1, n + 1_000 if n in (0, 140) else None) for n in range(200)]
    unmarked_cycles = [
        (500, 501, None),
        (501, 502, None),
        (502, 500, None),
        (503, 502, None),
        (504, 504, None),
    ]
    marked_cycle = [(600, 601, 7), (601, 600, None)]
    orphans = [(700, 9_999, None), (701, 700, None), (702, None, None)]
    nodes_df = make_df(
        spark,
        "node bigint, parent bigint, mark bigint",
        chain + unmarked_cycles + marked_cycle + orphans,
    )
    ancestors = [0] * 140 + [140] * 60
    assert collect_sorted_rows(graph.nearest_marked_ancestor(nodes_df)) == [
        *(
            (n, ancestor, ancestor + 1_000, n - ancestor)
            for n, ancestor in enumerate(ancestors)
        ),
        (600, 600, 7, 0),
        (601, 600, 7, 1),
    ]


def solve_page_rank(nodes: list, edges: list[tuple]) -> dict:
    node_index = {node: n for n, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[node_index[source], node_index[target]] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return dict(zip(nodes, scores))


@pytest.mark.parametrize("edges", [[], [(0, 1, 1), (1, 0, 1), (2, 0, 3), (2, 3, 1)]])
def test_page_rank_handles_dangling_nodes_and_cycles(spark, edges):
    nodes = list(range(5))
    scores_df = graph.page_rank(
        spark.range(5).toDF("node"),
        make_df(spark, f"{EDGES_SCHEMA}, weight bigint", edges),
    )
    assert dict(collect_sorted_rows(scores_df)) == pytest.approx(
        solve_page_rank(nodes, edges), abs=1e-9
    )


def test_page_rank_does_not_broadcast_transitions_or_scores(spark):
    edges_df = make_df(spark, f"{EDGES_SCHEMA}, weight bigint", [(0, 1, 1), (1, 2, 2)])
    with recorded_plans() as plans:
        graph.page_rank(spark.range(3).toDF("node"), edges_df, tolerance=0.1)
    iteration_plans = [plan for plan in plans if "before#" in plan]
    assert iteration_plans and not any(
        "BroadcastExchange" in plan for plan in iteration_plans
    )


def test_outlet_influence(spark, odd_archive):
    mentions = query_archive_rows(
        odd_archive,
        "SELECT event_id, mention_ts, source_name FROM news_mentions"
        " WHERE mention_ts IS NOT NULL AND source_name IS NOT NULL",
    )
    leader_by_event = {
        event: outlet for event, _, outlet in sorted(mentions, reverse=True)
    }
    edge_weights = collections.Counter(
        (outlet, leader_by_event[event])
        for event, outlet in {(event, outlet) for event, _, outlet in mentions}
        if outlet != leader_by_event[event]
    )
    outlets = sorted({outlet for _, _, outlet in mentions})
    scores = solve_page_rank(
        outlets, [(*edge, weight) for edge, weight in edge_weights.items()]
    )
    follower_counts = collections.Counter(leader for _, leader in edge_weights)
    assert collect_sorted_rows(networks.outlet_influence_rank(spark, odd_archive)) == [
        (outlet, follower_counts[outlet], pytest.approx(scores[outlet], abs=1e-10))
        for outlet in outlets
    ]


def test_outlet_influence_does_not_broadcast(spark, odd_archive):
    with recorded_plans() as plans:
        ranks_df = networks.outlet_influence_rank(spark, odd_archive)
    assert plans and not any(
        "BroadcastExchange" in plan for plan in [*plans, get_physical_plan(ranks_df)]
    )


def test_outlet_profile_uses_shuffle_join_on_event_id(spark, odd_archive):
    plan = get_physical_plan(networks.outlet_profile(spark, odd_archive))
    assert "Join [event_id" in plan and "BroadcastHashJoin [event_id" not in plan


def test_outlet_event_graph_does_not_broadcast(spark):
    coverage_df = make_df(
        spark, "event_id bigint, node bigint", [(1, 10), (1, 11), (2, 10)]
    )
    edges_df = _build_outlet_event_graph(coverage_df)
    assert "BroadcastExchange" not in get_physical_plan(edges_df)
    assert edges_df.count() == 4


def test_louvain_separates_a_ring_of_cliques(spark, as_if_large):
    cliques = [range(start, start + 6) for start in range(0, 36, 6)]
    edges = [pair for clique in cliques for pair in itertools.combinations(clique, 2)]
    edges += [(clique[0], (clique[-1] + 2) % 36) for clique in cliques]
    edges_df = make_df(
        spark, f"{EDGES_SCHEMA}, weight bigint", [(*edge, 1) for edge in edges]
    )
    assert groups(collect_sorted_rows(louvain(graph.both_directions(edges_df)))) == set(
        map(frozenset, cliques)
    )


@pytest.mark.parametrize("heavy", [10**4, 10**12])
def test_louvain_merges_component_with_tiny_relative_weight(spark, heavy):
    edges = [(0, 1, heavy), (2, 3, 5), (3, 4, 1), (4, 5, 5)]
    result_df = louvain(
        graph.both_directions(make_df(spark, f"{EDGES_SCHEMA}, weight bigint", edges))
    )
    assert groups(collect_sorted_rows(result_df)) == {
        frozenset([0, 1]),
        frozenset([2, 3, 4, 5]),
    }


@pytest.mark.parametrize("n_hubs", [0, 2, 4, 100])
def test_louvain_finds_same_moves_without_storing_edges_under_hubs(spark, n_hubs):
    pairs = [(n % 4, n) for n in range(4, 40)] + [
        ((n + 1) % 4, n) for n in range(4, 40)
    ]
    edges = pairs + [pair[::-1] for pair in pairs]
    degrees = collections.Counter(node for node, _ in edges)
    edges_df = make_df(
        spark, f"{EDGES_SCHEMA}, weight bigint", [(*edge, 1) for edge in edges]
    )
    conf = {BROADCAST_BYTES_SETTING: str(n_hubs * 4_096), ROWS_PER_SALT_SETTING: "50"}
    with settings(spark, conf), Workspace(spark, "sweep") as workspace:
        stored_graph = communities._Graph.of(edges_df, workspace)
        assert stored_graph.edges.count() == len(edges) - (
            18 * n_hubs if n_hubs <= 4 else 0
        )
        singletons_df = stored_graph.each_alone().selectExpr("*", "degree AS volume")
        singletons_df = workspace.hold_buckets(
            singletons_df, ["node"], stored_graph.n_buckets
        )
        assert (
            get_physical_plan(
                communities._find_best_moves(stored_graph, singletons_df)
            ).count("hashpartitioning(key")
            == 1
        )
        moves_df, _ = communities._evaluate_moves(
            stored_graph, stored_graph.each_alone(), 40, workspace
        )
        assert collect_sorted_rows(moves_df, "node", "best") == [
            (node, max((-degrees[dst], dst) for src, dst in edges if src == node)[1])
            for node in range(40)
        ]


@pytest.mark.parametrize("n_hubs", [1, 2])
def test_self_loop_does_not_prevent_community_change(spark, n_hubs):
    edges = [(0, 0, 10), (1, 1, 10), (0, 1, 1), (1, 0, 1), (2, 2, 10_000)]
    conf = {BROADCAST_BYTES_SETTING: str(n_hubs * 4_096)}
    with settings(spark, conf), Workspace(spark, "sweep") as workspace:
        stored_graph = communities._Graph.of(
            make_df(spark, f"{EDGES_SCHEMA}, weight bigint", edges), workspace
        )
        moves_df, _ = communities._evaluate_moves(
            stored_graph, stored_graph.each_alone(), 3, workspace
        )
        assert collect_sorted_rows(moves_df, "node", "best") == [(0, 1), (1, 0), (2, 2)]


def test_outlet_communities_recover_regions_despite_global_event(spark):
    rng = random.Random(0)
    regions = [[f"{region}{n}.example" for n in range(25)] for region in "abcd"]
    regional_outlets = list(itertools.chain(*regions))
    mentions = [(0, outlet) for outlet in regional_outlets] + [
        (-1, "alone.example"),
        (-1, None),
    ]
    syndicated_outlets = [f"chain{n}.example" for n in range(200)]
    mentions += [(-2, outlet) for outlet in syndicated_outlets]
    for event in range(1, 600):
        mentions += [(event, outlet) for outlet in rng.sample(regions[event % 4], 3)]
        mentions.append((event, rng.choice(regional_outlets)))
    mentions_df = make_df(
        spark,
        NEWS_MENTIONS_SCHEMA,
        [{"event_id": e, "source_name": s} for e, s in mentions * 2],
    )
    actual = collect_sorted_rows(
        outlet_communities(mentions_df), "source_name", "community"
    )
    assert groups(actual) == set(
        map(frozenset, [*regions, syndicated_outlets, ["alone.example"]])
    )


def test_extra_outlet_per_event_does_not_change_communities(spark):
    regions = [[f"{size}-{n}.example" for n in range(size)] for size in (32, 33)]
    mentions = [(event, outlet) for event in range(8) for outlet in regions[event % 2]]
    mentions += [(8, region[0]) for region in regions]
    mentions_df = make_df(
        spark,
        NEWS_MENTIONS_SCHEMA,
        [{"event_id": e, "source_name": s} for e, s in mentions],
    )
    actual = collect_sorted_rows(
        outlet_communities(mentions_df), "source_name", "community"
    )
    assert groups(actual) == set(map(frozenset, regions))


@pytest.mark.parametrize(
    "search",
    [
        graph.connected_components,
        lambda edges_df: louvain(graph.both_directions(edges_df)),
        lambda edges_df: graph.page_rank(
            edges_df.sparkSession.range(9).toDF("node"), edges_df, 0.3
        ),
    ],
)
def test_iterative_algorithm_leaves_only_result_in_shared_folder(spark, search):
    scratch_folder = Folder(spark, shared_folder(spark))
    initial_names = set(scratch_folder.names())
    chain_df = make_df(
        spark, f"{EDGES_SCHEMA}, weight bigint", [(n, n + 1, 1) for n in range(8)]
    )
    assert search(chain_df).count() == 9
    assert (
        initial_names <= set(scratch_folder.names())
        and len(scratch_folder.names()) == len(initial_names) + 1
    )


@pytest.mark.parametrize(
    "plan", [networks.outlet_influence_rank, networks.outlet_communities]
)
def test_empty_mentions_return_no_outlets(spark, empty_archive, plan):
    assert collect_sorted_rows(plan(spark, empty_archive)) == []


@pytest.fixture(scope="module")
def sets() -> dict[int, set[int]]:
    """Clusters of near-duplicate sets, most containing a few high-frequency items."""
    rng = random.Random(3)
    item_sets = []
    for _ in range(50):
        base_items = set(rng.sample(range(10, 250), rng.choice([0, 1, 2, 4, 9, 30])))
        for _ in range(rng.choice([1, 2, 9])):
            sampled_items = {item for item in base_items if rng.random() < 0.93}
            item_sets.append(
                sampled_items | {item for item in range(4) if rng.random() < 0.8}
            )
    return {owner: items for owner, items in enumerate(item_sets) if items}


def create_membership_df(spark, sets):
    pairs = [(owner, item) for owner, items in sets.items() for item in items]
    return make_df(
        spark, "owner bigint, item bigint", [*pairs, *pairs[:50], (1, None), (None, 1)]
    )


def compute_overlap_and_jaccard(left: set, right: set) -> tuple[int, Fraction]:
    return len(left & right), Fraction(len(left & right), len(left | right))


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
def test_similar_sets_match_brute_force(
    spark, sets, as_if_large, monkeypatch, threshold
):
    monkeypatch.setattr(similarity, "_COPIES_PER_LIST", 2)
    eligible_owners = [owner for owner in sets if len(sets[owner]) >= 3]
    scored = [
        (a, b, *compute_overlap_and_jaccard(sets[a], sets[b]))
        for a, b in itertools.combinations(eligible_owners, 2)
    ]
    result_df = similarity.find_similar_sets(
        create_membership_df(spark, sets), threshold, min_size=3
    )
    assert collect_sorted_rows(result_df, "owner", "partner", "n_shared") == [
        row[:3] for row in scored if row[3] >= threshold
    ]


@pytest.mark.parametrize("popular_above", [0, 8, 100, 10_000])
def test_nearest_sets_are_exact_for_any_popularity_threshold(
    spark, sets, monkeypatch, popular_above
):
    monkeypatch.setattr(neighbours, "_TILE_SIZE", 5)
    expected = []
    for owner, items in sets.items():
        scored = [
            (other, *compute_overlap_and_jaccard(items, sets[other]))
            for other in sets
            if other != owner
        ]
        top_k = sorted(
            (row for row in scored if row[1]), key=lambda row: (-row[2], row[0])
        )[:3]
        expected += [(owner, rank, *row[:2]) for rank, row in enumerate(top_k, 1)]
    result_df = neighbours.find_nearest_sets(
        create_membership_df(spark, sets), 3, popular_above
    )
    assert (
        collect_sorted_rows(result_df, "owner", "rank_no", "partner", "n_shared")
        == expected
    )


def test_outlet_overlap_breaks_ties_by_name_without_names_in_pair_shuffles(
    spark, as_if_large
):
    # Event 0 is a hot key. Two outlets do not cover it, so they have no popular events.
    events_by_outlet = {
        name: {0} for name in ["", " ", "B", "a", "\uffff", "\U0001f600"]
    }
    events_by_outlet |= {"both": {0, 1, 2}, "local": {1, 2}, "alone": {3}}
    records = [
        (name, event_id) for name, ids in events_by_outlet.items() for event_id in ids
    ]
    records = [*records, *records, (None, 1), ("a", None), ("silent", None)]
    result_df = outlet_overlap(
        make_df(spark, "source_name string, event_id bigint", records)
    )
    pair_schemas = [
        schema for schema in get_shuffle_schemas(result_df) if "n_ordinary" in schema
    ]
    expected = []
    for name, ids in sorted(events_by_outlet.items()):
        scored = [
            (other, *compute_overlap_and_jaccard(ids, events_by_outlet[other]))
            for other in events_by_outlet
            if other != name
        ]
        top_k = sorted(
            (row for row in scored if row[1]), key=lambda row: (-row[2], row[0])
        )[:5]
        expected += [(name, rank, *row[:2]) for rank, row in enumerate(top_k, 1)]
    assert collect_sorted_rows(result_df.drop("jaccard")) == expected
    assert pair_schemas and not any("string" in schema for schema in pair_schemas)


def test_inverted_index_splits_posting_list_of_hot_item(spark, as_if_large):
    membership_df = make_df(
        spark, "owner int, item bigint", [(owner, 7) for owner in range(40)]
    )
    index_df = neighbours._build_inverted_index(
        membership_df, find_hot_keys(membership_df, ["item"]), popular_above=64
    )
    chunks = [
        owners
        for (owners,) in collect_sorted_rows(index_df.filter("is_popular"), "owners")
    ]
    assert (
        sorted(itertools.chain(*chunks)) == list(range(40))
        and max(map(len, chunks)) == 5
    )
