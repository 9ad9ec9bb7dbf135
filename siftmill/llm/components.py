"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from siftmill.operators.joins import salted_join
from siftmill.session import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, return ``(node, root)`` rows mapping each node to the smallest node in its component.

    Root nodes have no row of their own. The number of iterations is logarithmic in the component size, and the edge
    count never grows. To avoid skew, a node's neighbours are only processed by aggregations and salted joins.
    """
    directed_df = pairs_df.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    edges_df = materialize(directed_df.filter(col("node") != col("root")).distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(materialize(_large_star(edges_df))))
    return edges_df


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every non-root node points to exactly one root and no root has an outgoing edge."""
    endpoints_df = edges_df.selectExpr("stack(2, node, 1, root, 0) AS (end, points)")
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("degree")
    )
    return degrees_df.filter("points = 1 AND degree > 1").count() == 0


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbour_df = (
        edges_df.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    )
    return salted_join(edges_df, min_neighbour_df, "root", ["node"]).select(
        "node", coalesce("smallest", "root").alias("root")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbour_df = edges_df.groupBy("node").agg(F.min("root").alias("smallest"))
    source_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    joined_df = salted_join(edges_df, min_neighbour_df, "node", ["root"], "inner")
    return joined_df.select(
        source_node.alias("node"), col("smallest").alias("root")
    ).distinct()
