"""Connected components via alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame

from starmart.operators.frames import named_columns
from starmart.operators.joins import lookup
from starmart.scratch import materialize, temporary_folder


def connected_components(
    input_edges: DataFrame, folder: str | None = None
) -> DataFrame:
    """Return ``(node, component)`` for the edges ``(a, b)``, omitting each component's minimum node.

    A component's id is its minimum node. Each iteration reattaches nodes to smaller ones until only
    stars remain. The iteration count grows with the logarithm of the longest chain, the edge count
    never increases, and adjacency lists are never collected. Intermediate tables are deleted at the
    end; only the result is kept, in ``folder``.
    """
    oriented = input_edges.filter("a <> b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    with temporary_folder(input_edges.sparkSession, "components") as temp_folder:
        edges = materialize(oriented.distinct(), temp_folder)
        while True:
            nodes = materialize(_aggregate_neighbourhoods(edges), temp_folder)
            if nodes.filter("lower_neighbours > 0 AND neighbours > 1").isEmpty():
                return materialize(edges.toDF("node", "component"), folder)
            edges = materialize(_small_star(_large_star(edges, nodes)), temp_folder)


def _aggregate_neighbourhoods(edges: DataFrame) -> DataFrame:
    adjacency = edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")
    return adjacency.groupBy("node").agg(
        *named_columns(
            least="least(node, min(neighbour))",
            neighbours="count(*)",
            lower_neighbours="count_if(neighbour < node)",
        )
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_nodes = nodes.selectExpr("node AS low", "least")
    return lookup(edges, min_nodes, "low").selectExpr("high", "least AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_nodes = edges.groupBy("high").agg(*named_columns(least="min(low)"))
    edges_with_min = lookup(edges, min_nodes, "high")
    return edges_with_min.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()
