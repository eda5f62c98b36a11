"""Connected components by alternating large-star and small-star passes.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of passes
is logarithmic in the graph's diameter, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    greatest,
    least,
    lit,
    when,
    xxhash64,
)

from brickyield.operators.ordered import OrderedGroups, agg_over_group
from brickyield.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph, given as `node` and `neighbour` columns.

    Returns each non-isolated `node` with its `component`: the smallest node in its connected
    component, which may be the node itself.
    """
    edges = materialize(_orient_edges(edges, "node", "neighbour"))
    while not _is_star_forest(edges):
        symmetric_edges = edges.union(edges.select("neighbour", "node"))
        groups = OrderedGroups.measure(
            symmetric_edges, ["node"], [xxhash64("neighbour")]
        )
        edges = materialize(_small_star(_large_star(symmetric_edges, groups), groups))
    roots = edges.select(col("neighbour").alias("node"), "neighbour").distinct()
    return edges.union(roots).withColumnRenamed("neighbour", "component")


def _orient_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Orient edges from the larger node to the smaller, dropping self-loops and duplicates."""
    endpoints = greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias(
        "neighbour"
    )
    return edges.filter(col(src_col) != col(dst_col)).select(*endpoints).distinct()


def _large_star(symmetric_edges: DataFrame, groups: OrderedGroups) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_min = groups.annotate(
        symmetric_edges, smallest=agg_over_group(F.min, least("node", "neighbour"))
    )
    return _orient_edges(
        with_min.filter(col("neighbour") > col("node")), "neighbour", "smallest"
    )


def _small_star(edges: DataFrame, groups: OrderedGroups) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    with_min = groups.annotate(edges, smallest=agg_over_group(F.min, col("neighbour")))
    is_smallest = col("neighbour") == col("smallest")
    src_node = when(is_smallest, col("node")).otherwise(col("neighbour"))
    return _orient_edges(
        with_min.withColumn("attached", src_node), "attached", "smallest"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select("node", lit(True).alias("points_down")).union(
        edges.select("neighbour", lit(False))
    )
    is_unconverged = bool_or("points_down") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
