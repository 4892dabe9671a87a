"""Connected components of a graph represented as an edge list."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Writes a DataFrame to shared storage under a name and reads it back, like ``Workspace.save``.
Save = Callable[[DataFrame, str], DataFrame]


def connected_components(edges: DataFrame, save: Save) -> DataFrame:
    """Assign a ``component`` label to each ``node`` of the undirected edges ``(a, b)``.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each step maps every node to the node with the smallest hash among itself and
    its neighbours. The graph shrinks by a constant factor on average, so chains of any length take
    O(log n) steps. A high-degree node costs only an aggregation and skewed joins that adaptive
    query execution splits. Each step is saved to truncate lineage and survive executor loss.
    """
    mappings = []
    for step in count():
        pairs = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
        candidates = ", ".join(
            f"named_struct('rank', xxhash64({step}, {endpoint}), 'node', {endpoint})"
            for endpoint in ("node", "other")
        )
        mapping = pairs.groupBy("node").agg(
            expr(f"min(least({candidates})).node AS component")
        )
        mappings.append(save(mapping, f"contraction_moves_{step}"))
        edges = save(_contract(edges, mappings[-1]), f"contraction_links_{step}")
        if edges.isEmpty():
            break

    # A node with no edges left represents its whole component, so its id is a unique label.
    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.toDF("component", "final")
        labels = mapping.join(final_labels, "component", "left").selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return labels


def _contract(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Map edge endpoints to their representatives, dropping self-loops and duplicate edges."""
    mapped = edges.join(mapping.toDF("a", "x"), "a").join(mapping.toDF("b", "y"), "b")
    return (
        mapped.filter("x != y")
        .selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
        .distinct()
    )
