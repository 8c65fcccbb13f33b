"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations is
logarithmic in the longest path length, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from barloom.operators.joins import join_summary
from barloom.session import checkpoint_dataframe


def connected_components(edges: DataFrame) -> DataFrame:
    """Given a two-column edge list, map each ``node`` to its ``root``, the minimum node in its component.

    Roots and isolated nodes have no row in the result.
    """
    src_col, dst_col = edges.columns
    directed_edges = edges.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    directed_edges = checkpoint_dataframe(
        directed_edges.filter(col("node") != col("root")).distinct()
    )
    while not _is_star_forest(directed_edges):
        directed_edges = checkpoint_dataframe(_small_star(_large_star(directed_edges)))
    return directed_edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    root_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return join_summary(edges, root_neighbours, ["root"], "left").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    new_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined = join_summary(edges, _min_neighbours(edges), ["node"])
    return joined.select(new_node, "lowest").toDF("node", "root").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has degree 1."""
    endpoints = edges.unpivot([], ["node", "root"], "role", "end")
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("links"), bool_or(col("role") == "node").alias("rooted")
    )
    return degrees.filter(col("rooted") & (col("links") > 1)).count() == 0
