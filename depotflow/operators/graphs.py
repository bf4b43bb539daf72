"""Graph algorithms implemented as iterative joins.

Nodes have an `id`; edges have a `src` and a `dst`. Each iteration is checkpointed to shared
storage, so losing an executor costs at most one iteration and joins are planned from actual input
sizes. Each checkpoint is deleted as soon as the next one is written.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, least, lit, struct, xxhash64

from depotflow.operators.hot_keys import HotKeys, skew_aware_join
from depotflow.session import Steps, materialize


def connected_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return each node's `component`, labelled by its minimum node ID, and the component's `size`."""
    with Steps() as steps:
        membership_df, _ = contract_graph(nodes_df, edges_df, steps)
        min_id = F.min("id").alias("component")
        size = F.count("*").alias("size")
        components_df = steps.store(membership_df.groupBy("src").agg(min_id, size))
        return materialize(
            skew_aware_join(membership_df, components_df, ["src"]).drop("src")
        )


def contract_graph(
    nodes_df: DataFrame, edges_df: DataFrame, steps: Steps, max_edges: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Merge neighbours until at most `max_edges` edges remain, counting both directions.

    Returns a mapping from each `id` to its representative node `src`, and the contracted edges.

    Edges are treated as undirected. Each iteration maps every node to the lowest-hashed node among
    itself and its neighbours. The graph shrinks by a constant factor on average, so even a long
    chain takes a logarithmic number of iterations (Boegeholz, Brand and Todor, "In-database
    connected component analysis", 2020).
    """
    bidirectional_df = edges_df.selectExpr(
        "inline(array(struct(src, dst), struct(dst as src, src as dst)))"
    )
    edges_df, n_edges = steps.store_measuring(bidirectional_df.distinct(), F.count("*"))
    membership_df = steps.store(nodes_df.select("id", col("id").alias("src")))
    for iteration in count():
        if n_edges <= max_edges:
            break
        min_rank = least(
            F.min(_random_rank("dst", iteration)), _random_rank("src", iteration)
        )
        leaders_df = steps.store(
            edges_df.groupBy("src").agg(min_rank["id"].alias("leader"))
        )
        stale_checkpoints = (edges_df, membership_df, leaders_df)
        # Edges are symmetric, so `src` and `dst` have the same hot keys.
        hot_keys = HotKeys(edges_df, ["src"])
        reversed_df = hot_keys.join(edges_df, leaders_df).selectExpr(
            "dst as src", "leader as dst"
        )
        contracted_df = (
            hot_keys.join(reversed_df, leaders_df)
            .selectExpr("leader as src", "dst")
            .filter("src != dst")
        )
        edges_df, n_edges = steps.store_measuring(
            contracted_df.distinct(), F.count("*")
        )
        member_leaders_df = skew_aware_join(membership_df, leaders_df, ["src"])
        membership_df = steps.store(
            member_leaders_df.selectExpr("id", "nvl(leader, src) as src")
        )
        steps.drop(*stale_checkpoints)
    return membership_df, edges_df


def page_rank(
    nodes_df: DataFrame,
    edges_df: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute each node's PageRank `score` over a fixed number of iterations.

    `edges_df` needs a `weight` column and should be materialized. Sinks (nodes without outgoing
    edges) distribute their score evenly across all nodes, so the scores sum to 1.
    """
    out_weights_df = edges_df.select("src", "weight").union(
        nodes_df.select("id", lit(0))
    )
    with Steps() as steps:
        weight_totals_df, n_nodes = steps.store_measuring(
            out_weights_df.groupBy("src").agg(F.sum("weight").alias("total")),
            F.count("*"),
        )
        if n_nodes == 0:
            return nodes_df.selectExpr("id", "0d as score")
        # Zero-weight self-loops keep nodes with no incoming edges in the result.
        self_loops_df = weight_totals_df.selectExpr(
            "src", "src as dst", "0d as share", "total = 0 as is_sink"
        )
        hot_keys = HotKeys(edges_df, ["src"])
        normalized_edges_df = hot_keys.join(edges_df, weight_totals_df).selectExpr(
            "src", "dst", "weight / total", "false"
        )
        links_df, n_sinks = steps.store_measuring(
            self_loops_df.union(normalized_edges_df), count_if("is_sink")
        )

        scores_df = weight_totals_df.select("src", lit(1 / n_nodes).alias("score"))
        sink_mass = n_sinks / n_nodes
        incoming_score = F.sum(col("share") * col("score"))
        with hot_keys.joining(links_df, like=weight_totals_df) as join_links:
            for _ in range(iterations):
                previous_df = scores_df
                score = (
                    1 - damping + damping * sink_mass
                ) / n_nodes + damping * incoming_score
                scores_df, sink_mass = steps.store_measuring(
                    join_links(previous_df.select("src", "score"), "inner")
                    .groupBy(col("dst").alias("src"))
                    .agg(score.alias("score"), F.max("is_sink").alias("is_sink")),
                    expr("sum(if(is_sink, score, 0))"),
                )
                steps.drop(previous_df)
        return materialize(scores_df.select(col("src").alias("id"), "score"))


def shortest_paths(origins_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return each reachable node's minimum `cost` from any origin, breaking ties by `n_edges`.

    `edges_df` should be materialized, and edge costs must be non-negative. Each iteration relaxes
    only the outgoing edges of nodes whose path improved in the previous iteration.
    """
    best_paths_df = origins_df.selectExpr(
        "id", "0L as cost", "0 as n_edges", "true as improved"
    )
    edges_df = edges_df.selectExpr("src as id", "dst", "cost as edge_cost")
    with Steps() as steps, HotKeys(edges_df, ["id"]).joining(
        edges_df, like=edges_df
    ) as join_edges:
        best_paths_df, n_improved = steps.store_measuring(best_paths_df, F.count("*"))
        while n_improved:
            previous_df = best_paths_df
            frontier_edges_df = join_edges(previous_df.filter("improved"), "inner")
            best_paths_df, n_improved = steps.store_measuring(
                previous_df.selectExpr("id", "cost", "n_edges", "false as improved")
                .union(
                    frontier_edges_df.selectExpr(
                        "dst", "cost + edge_cost", "n_edges + 1", "true"
                    )
                )
                .groupBy("id")
                .agg(F.min(struct("cost", "n_edges", "improved")).alias("route"))
                .select("id", "route.*"),
                count_if("improved"),
            )
            steps.drop(previous_df)
        return materialize(best_paths_df.drop("improved"))


def _random_rank(node_col: str, seed: int) -> Column:
    return struct(
        xxhash64(lit(seed), node_col).alias("rank"), col(node_col).alias("id")
    )
