"""Label connected components with their minimum row id."""

from pyspark.sql import DataFrame

from quayside.functions.sql import aggregate
from quayside.runtime.joins import lookup
from quayside.runtime.staging import stage


def with_component_id(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add component_id, the minimum first_id in each component, to rows of (node, first_id, ...).

    A node missing from ``components`` forms its own component.
    """
    joined = nodes.join(components, "node", "left")
    assignments = stage(
        joined.selectExpr(
            "* EXCEPT (component)", "coalesce(component, node) AS component"
        )
    )
    return lookup(
        assignments,
        aggregate(assignments, ["component"], "min(first_id) AS component_id"),
        "component",
    )
