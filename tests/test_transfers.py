"""Test the graph jobs against pure-Python reference implementations."""

import heapq
from collections import Counter

import pytest

from depotflow.operators.graphs import connected_components, page_rank, shortest_paths
from depotflow.plans.items import queries
from depotflow.plans.items.sql import SCANNING_WAREHOUSES, TRANSFER_LANES
from tests.support import create_df, collect_row_counts, run_sql


def reference_connected_components(nodes, edges) -> Counter:
    components = {node: {node} for node in nodes}
    for src, dst, *_ in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return Counter(
        (node, min(members), len(members)) for node, members in components.items()
    )


def reference_pagerank(nodes, edges, iterations: int) -> dict[int, float]:
    out_weights = Counter()
    for src, _, weight in edges:
        out_weights[src] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes, sum(scores[n] for n in nodes if not out_weights[n]) / len(nodes)
        )
        for src, dst, weight in edges:
            contributions[dst] += scores[src] * weight / out_weights[src]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def reference_shortest_paths(source, edges) -> Counter:
    best_paths, queue = {}, [(0, 0, source)]
    while queue:
        cost, n_edges, node = heapq.heappop(queue)
        if node not in best_paths:
            best_paths[node] = (node, cost, n_edges)
            for src, dst, edge_cost in edges:
                if src == node:
                    heapq.heappush(queue, (cost + edge_cost, n_edges + 1, dst))
    return Counter(best_paths.values())


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def sites(data_dir) -> list[int]:
    return run_sql(SCANNING_WAREHOUSES, data_dir)["wh_id"].to_pylist()


def get_lane_edges(data_dir, weight_col: str) -> list[tuple]:
    rows = run_sql(TRANSFER_LANES, data_dir).to_pylist()
    return [(row["from_wh_id"], row["to_wh_id"], row[weight_col]) for row in rows]


def test_network_components_match_reference(spark, data_dir):
    expected = reference_connected_components(
        sites(data_dir), get_lane_edges(data_dir, "n_transfers")
    )
    assert (
        collect_row_counts(queries.transfer_network_components(spark, data_dir))
        == expected
    )
    assert len({component_id for _, component_id, _ in expected}) > 1


def test_hub_rank_matches_reference(spark, data_dir):
    expected = reference_pagerank(
        sites(data_dir), get_lane_edges(data_dir, "n_transfers"), iterations=20
    )
    scores = dict(queries.transfer_hub_rank(spark, data_dir).collect())
    assert scores == pytest.approx(expected, rel=1e-9)


def test_fastest_routes_match_reference(spark, data_dir):
    outbound_counts = Counter()
    for src, _, n_transfers in get_lane_edges(data_dir, "n_transfers"):
        outbound_counts[src] += n_transfers
    expected = reference_shortest_paths(
        max(sorted(outbound_counts), key=outbound_counts.get),
        get_lane_edges(data_dir, "median_seconds"),
    )
    assert (
        collect_row_counts(queries.transfer_fastest_routes(spark, data_dir)) == expected
    )


def test_long_chain_and_star_each_form_one_component(spark, as_if_large):
    edges = [(n, n + 1) for n in range(100)] + [(n, 150) for n in range(110, 150)]
    components_df = connected_components(
        spark.range(155), create_df(spark, edges, "src bigint, dst bigint")
    )
    assert collect_row_counts(components_df) == reference_connected_components(
        range(155), edges
    )


def test_pagerank_redistributes_dangling_node_scores(spark, as_if_large):
    edges = [(0, n, n) for n in range(1, 8)] + [(1, 0, 1)]
    edges_df = create_df(spark, edges, "src bigint, dst bigint, weight bigint")
    scores = dict(page_rank(spark.range(9), edges_df, iterations=3).collect())
    assert scores == pytest.approx(
        reference_pagerank(range(9), edges, iterations=3), rel=1e-9
    )


def test_shortest_paths_breaks_ties_by_hops_and_handles_zero_cost_cycles(
    spark, as_if_large
):
    edges = [
        (0, 1, 0),
        (1, 0, 0),
        (1, 2, 5),
        (0, 2, 5),
        (0, 3, 9),
        (2, 3, 1),
        (4, 0, 1),
    ]
    paths_df = shortest_paths(
        spark.range(1), create_df(spark, edges, "src bigint, dst bigint, cost int")
    )
    assert collect_row_counts(paths_df) == Counter(
        [(0, 0, 0), (1, 0, 1), (2, 5, 1), (3, 6, 2)]
    )
