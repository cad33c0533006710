"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows logarithmically with path length, and the edge count never increases. Minima are
computed by aggregation, so the edges of a high-degree node are not collected in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgestar.operators.joins import salted_join
from lodgestar.session import spool


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the two-column ``edges`` to ``component``, the smallest node it can reach.

    The smallest node of a component gets no row, and edges with a null endpoint are ignored. Each step
    is written to shared storage, which truncates the lineage and keeps size estimates from compounding.
    """
    valid_edges = edges.toDF("one", "other").filter("one <> other")
    directed_edges = valid_edges.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS neighbour"
    )
    directed_edges = spool(directed_edges.distinct())
    while not _is_star_forest(directed_edges):
        directed_edges = spool(_small_star(spool(_large_star(directed_edges))))
    return directed_edges.withColumnRenamed("neighbour", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has either a single outgoing edge and no others, or only incoming edges."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, neighbour, false) AS (node, points)"
    )
    node_status = endpoints.groupBy("node").agg(
        F.expr("bool_or(points) AND count(*) > 1").alias("unsettled")
    )
    return node_status.filter("unsettled").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "neighbour")
    joined = salted_join(edges, min_neighbours, "neighbour", "left", spread_by="node")
    return joined.selectExpr("node", "coalesce(smallest, neighbour) AS neighbour")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = salted_join(
        edges, _find_min_neighbours(edges), "node", spread_by="neighbour"
    )
    return joined.selectExpr(
        "if(neighbour = smallest, node, neighbour) AS node", "smallest AS neighbour"
    ).distinct()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("neighbour").alias("smallest"))
