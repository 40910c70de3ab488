"""Connected components of an edge list, using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It converges in
few iterations even on long chains, and the edge count never exceeds that of the input.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmood.llm.staging import Workspace, prepare_aggregate_for_skew_join


def connected_components(raw_edges_df: DataFrame, staging: Workspace) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node of its component. Roots get no row.

    ``raw_edges_df`` has two integer columns. Edges are undirected and may contain duplicates.
    """
    src, dst = raw_edges_df.columns
    edges_df = staging.store(
        raw_edges_df.select(
            F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
        )
        .filter("node != root")
        .distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = staging.store(_small_star(_large_star(edges_df)))
    return edges_df


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbour_df = edges_df.groupBy(F.col("node").alias("root")).agg(
        F.min(edges_df.root).alias("smallest")
    )
    return edges_df.join(
        prepare_aggregate_for_skew_join(min_neighbour_df), "root", "left"
    ).select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbour_df = edges_df.groupBy("node").agg(F.min("root").alias("smallest"))
    source_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        edges_df.join(prepare_aggregate_for_skew_join(min_neighbour_df), "node")
        .select(source_node.alias("node"), F.col("smallest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that points to a root has degree 1."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (id, points)"
    )
    degrees_df = endpoints_df.groupBy("id").agg(
        F.count("*").alias("degree"), F.max("points").alias("points")
    )
    return degrees_df.filter("points AND degree > 1").count() == 0
