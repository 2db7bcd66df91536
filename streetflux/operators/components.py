"""Connected components for multiple graphs in one DataFrame."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from streetflux.operators.frames import aggregate, lookup_join
from streetflux.operators.kernels import to_batch, to_rows
from streetflux.session import materialize

# Up to this total edge count, each graph is solved in a single task to avoid further shuffles.
MAX_LOCAL_EDGES = 500_000


def _find_local_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an edge list and the minimum node id in each node's component."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return nodes, nodes[root]


def _large_star(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbors = aggregate(edges, [*graph_keys, "a AS b"], lowest="min(b)")
    return (
        lookup_join(edges, min_neighbors, [*graph_keys, "b"])
        .selectExpr(*graph_keys, "a", "coalesce(lowest, b) AS b")
        .distinct()
    )


def _small_star(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = lookup_join(
        edges,
        aggregate(edges, [*graph_keys, "a"], lowest="min(b)"),
        [*graph_keys, "a"],
        "inner",
    )
    return joined.selectExpr(
        *graph_keys, "if(b = lowest, a, b) AS a", "lowest AS b"
    ).distinct()


def _is_star_forest(edges: DataFrame, graph_keys: Sequence[str]) -> bool:
    """Return whether every node has either a single edge to its root or only incoming edges."""
    endpoints = edges.selectExpr(
        *graph_keys, "stack(2, a, 1, b, 0) AS (node, outgoing)"
    )
    degrees = aggregate(
        endpoints, [*graph_keys, "node"], outgoing="sum(outgoing)", degree="count(*)"
    )
    return degrees.filter("outgoing > 0 AND degree > 1").isEmpty()


def connected_components(
    edges: DataFrame, graph_keys: Sequence[str], max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Return ``(*graph_keys, node, root)`` for edges with BIGINT columns ``(*graph_keys, a, b)``.

    The root is the component's minimum node id and has no row of its own. ``edges`` is read more than once. Large
    inputs alternate large-star and small-star steps (Kiveris et al. 2014), which converge in a logarithmic number of
    iterations even on a path graph and never collect a node's adjacency list.
    """
    edges = edges.filter("a <> b").selectExpr(
        *graph_keys, "greatest(a, b) AS a", "least(a, b) AS b"
    )
    if edges.count() > max_local_edges:
        while not _is_star_forest(edges, graph_keys):
            edges = materialize(_small_star(_large_star(edges, graph_keys), graph_keys))
        return edges.selectExpr(*graph_keys, "a AS node", "b AS root")

    def solve_locally(table: pa.Table) -> pa.Table:
        rows = to_rows(table)
        nodes, roots = _find_local_components(rows["a"], rows["b"])
        key = {name: rows[name][0] for name in graph_keys}
        return pa.Table.from_batches(
            [
                to_batch(
                    {
                        **key,
                        "node": nodes[nodes != roots],
                        "root": roots[nodes != roots],
                    }
                )
            ]
        )

    return edges.groupBy(*graph_keys).applyInArrow(
        solve_locally,
        ", ".join(f"{name} BIGINT" for name in (*graph_keys, "node", "root")),
    )
