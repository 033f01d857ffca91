"""Connected components by randomised contraction.

Each iteration merges nodes with the same minimum neighbour, under an ordering that changes every time. This shrinks
any graph, including long chains, by a constant fraction, so the number of iterations is logarithmic (Bögeholz,
Brand and Todor, "In-database Connected Component Analysis", ICDE 2020). Iteration stops when no edges remain.
"""

from itertools import count

from pyspark.sql import DataFrame

from quayside.functions.sql import aggregate
from quayside.runtime.joins import lookup
from quayside.runtime.staging import stage, stage_with_total


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) rows for undirected edges (a, b). Each component is labelled with one of its nodes."""
    mappings = []
    for iteration in count():
        edges = edges.where("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges, num_edges = stage_with_total(edges.distinct())
        if not num_edges:
            break
        mapping = stage(_min_neighbour_labels(edges, iteration))
        mappings.append(mapping)
        for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
            relabelled = lookup(
                edges, mapping.withColumnRenamed("node", endpoint), endpoint
            )
            edges = relabelled.selectExpr(f"component AS {endpoint}", other_endpoint)

    labels = (
        mappings.pop() if mappings else edges.selectExpr("a AS node", "b AS component")
    )
    for mapping in reversed(mappings):
        final_labels = labels.selectExpr("node AS component", "component AS final")
        joined = lookup(mapping, final_labels, "component", "left")
        labels = joined.selectExpr("node", "coalesce(final, component) AS component")
    return labels


def _min_neighbour_labels(edges: DataFrame, iteration: int) -> DataFrame:
    """Label each node with its minimum neighbour under this iteration's ordering.

    The first iteration uses natural node order, since callers link each group's members to its smallest node. Odd
    iterations exclude a node from its own neighbours, which merges all leaves of a star regardless of their order.
    """
    pairs_expr = (
        "stack(2, a, b, b, a)" if iteration % 2 else "stack(4, a, a, a, b, b, a, b, b)"
    )
    sort_key = f"xxhash64({iteration}, neighbour)" if iteration else "neighbour"
    neighbours = edges.selectExpr(f"{pairs_expr} AS (node, neighbour)")
    return aggregate(
        neighbours, ["node"], f"min_by(neighbour, {sort_key}) AS component"
    )
