"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eigentide.functions.expressions import exprs
from eigentide.operators.joins import join_aggregates, measure
from eigentide.sources.scratch import scratch_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for each node in the edges (a, b), where root is the smallest node in its component.

    Self-loops are ignored. Alternates the large-star and small-star steps of Kiveris, Lattanzi, Mirrokni, Rastogi
    and Vassilvitskii (2014) until every component is a star. The iteration count is logarithmic in the length of
    the longest path, the edge count never grows, and the neighbours of a high-degree node are aggregated rather
    than collected.
    """
    edges = scratch_table(
        edges.where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )
    while True:
        symmetric_edges = edges.selectExpr(
            "inline(array(struct(node, root AS other), struct(root AS node, node AS other)))"
        )
        neighbour_bounds = symmetric_edges.groupBy("node").agg(
            *exprs("min(other) AS lowest", "max(other) AS highest")
        )
        neighbourhoods = measure(
            neighbour_bounds, unsettled="count_if(lowest < node AND lowest != highest)"
        )
        if not neighbourhoods.figures["unsettled"]:
            return neighbourhoods.frame.selectExpr(
                "node", "least(node, lowest) AS root"
            )
        new_roots = neighbourhoods.frame.selectExpr(
            "node AS root", "least(node, lowest) AS lowest"
        )
        edges = scratch_table(
            _small_star(
                edges.join(new_roots, "root").selectExpr("node", "lowest AS root")
            )
        )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and all of its smaller neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.expr("min(root) AS lowest"))
    joined = join_aggregates(edges, min_neighbours, ["node"])
    relinked = joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )
    return relinked.distinct()
