"""Connected components of the text similarity graph."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from depotflow.operators.graphs import contract_graph
from depotflow.operators.hot_keys import skew_aware_join
from depotflow.session import Steps

# Maximum number of edges one task resolves in memory. Affects the query plan, not the result.
MAX_EDGES_PER_TASK = 1_000_000


def find_connected_components(
    edges: DataFrame, steps: Steps, max_task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return the `key` and `component` label of each node in the materialized (`src`, `dst`) edges.

    The graph is contracted with distributed joins until the remaining edges fit in one task.
    """
    key_type = edges.schema["src"].dataType.simpleString()
    schema = f"src {key_type}, component {key_type}"
    if edges.count() <= max_task_edges:
        return steps.store(
            edges.coalesce(1)
            .mapInArrow(_resolve_components_locally, schema)
            .toDF("key", "component")
        )
    nodes = edges.selectExpr("explode(array(src, dst)) as id").distinct()
    members, remaining_edges = contract_graph(nodes, edges, steps, max_task_edges)
    resolved = steps.store(
        remaining_edges.coalesce(1).mapInArrow(_resolve_components_locally, schema)
    )
    joined = skew_aware_join(members, resolved, ["src"])
    return steps.store(
        joined.selectExpr("id as key", "nvl(component, src) as component")
    )


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Map nodes 0 to n - 1 to the smallest node in their component, given (`src`, `dst`) edges."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _resolve_components_locally(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        endpoints = [batch[side] for side in ("src", "dst") for batch in batches]
        nodes = pa.concat_arrays(endpoints).dictionary_encode()
        roots = find_component_roots(
            len(nodes.dictionary), *nodes.indices.to_numpy().reshape(2, -1)
        )
        yield pa.record_batch(
            {"src": nodes.dictionary, "component": nodes.dictionary.take(roots)}
        )
