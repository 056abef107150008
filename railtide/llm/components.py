"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
edges never grows, and long chains converge in a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, greatest, least, when

from railtide.llm.documents import join_aggregates
from railtide.sources.workspace import stage


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Reduce ``node, partner`` edges to one from each node to the smallest in its component.

    The smallest node of a component has no row of its own.
    """
    edge_cols = ("node", "partner")
    oriented_df = pairs_df.select(
        greatest(*edge_cols).alias("node"), least(*edge_cols).alias("partner")
    )
    edges_df = stage(oriented_df.filter("node != partner"))
    while not _is_star_forest(edges_df):
        edges_df = stage(_small_star(_large_star(edges_df)))
    return edges_df


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("partner").alias("smallest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("node", "partner")
    joined_df = join_aggregates(edges_df, min_neighbours_df, "partner", "left")
    return joined_df.select("node", coalesce("smallest", "partner").alias("partner"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    source_node = when(expr("partner = smallest"), col("node")).otherwise(
        col("partner")
    )
    joined_df = join_aggregates(edges_df, _min_neighbours(edges_df), "node")
    return joined_df.select(
        source_node.alias("node"), col("smallest").alias("partner")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, partner, false) AS (end, points)"
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return degrees_df.filter("points AND edges > 1").count() == 0
