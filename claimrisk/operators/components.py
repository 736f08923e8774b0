"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame

from claimrisk.functions.sql import aggregate, project
from claimrisk.sources.workspace import Store, stage

# Ordering by node id contracts stars and cliques immediately, but shortens a chain by only one node per pass.
_ORDERED_PASSES = 3


def connected_components(edges: DataFrame, store: Store = stage) -> DataFrame:
    """Map each ``node`` of the undirected edges ``(node, neighbour)`` to a ``component``, identified by a member node.

    Each pass maps every node to the minimum of itself and its neighbours. After a few passes the ordering is randomised
    on each pass (randomised contraction; Bögeholz, Brand and Todor, 2020), which shrinks any graph by a constant factor.
    Even a long chain therefore takes a logarithmic number of ever smaller passes. ``store`` materialises each pass.
    """
    edges = store(
        edges.selectExpr(
            "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
        ).distinct()
    )
    mappings: list[DataFrame] = []
    while not mappings or not edges.isEmpty():
        mapping = store(
            aggregate(edges, ["node"], component=_min_neighbour_expr(len(mappings)))
        )
        mappings.append(mapping)
        # Each iteration relabels one endpoint and reverses the edge, so two iterations relabel both endpoints.
        for _ in range(2):
            edges = project(
                edges.join(mapping, "node"), node="neighbour", neighbour="component"
            )
        edges = store(edges.filter("node != neighbour").distinct())

    components = mappings.pop()
    for mapping in reversed(mappings):
        resolved = project(components, moved_to="node", final="component")
        joined = project(mapping, "node", moved_to="component").join(
            resolved, "moved_to", "left"
        )
        components = project(joined, "node", component="coalesce(final, moved_to)")
    return components


def _min_neighbour_expr(pass_no: int) -> str:
    if pass_no < _ORDERED_PASSES:
        return "min(least(node, neighbour))"
    node_hash, neighbour_hash = (
        f"xxhash64({pass_no}, {endpoint})" for endpoint in ("node", "neighbour")
    )
    return f"min_by(if({node_hash} < {neighbour_hash}, node, neighbour), least({node_hash}, {neighbour_hash}))"
