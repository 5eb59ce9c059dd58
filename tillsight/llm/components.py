"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a per-node minimum followed by a join. The minimum is pre-aggregated and skewed join keys
can be split, so a high-degree node never has to fit in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.cluster import Store
from tillsight.operators.frames import skew_aware_join


def component_roots(links: DataFrame, store: Store) -> DataFrame:
    """Return ``node, root`` for every linked non-root node, where ``root`` is the smallest node in its component.

    ``links`` is a two-column edge list. ``store`` truncates the lineage after each iteration.
    """
    src, dst = links.columns
    edges = links.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    edges = store(edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = store(_small_star(_large_star(edges)))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.stack(F.lit(2), "node", "root", "root", "node").alias("node", "neighbour")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("least"), F.count("*").alias("degree"))
    )
    return node_stats.filter("least < node AND degree > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "least")
    return skew_aware_join(edges, min_neighbours, "root").select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = skew_aware_join(
        edges, edges.groupBy("node").agg(F.min("root").alias("least")), "node"
    )
    relinked_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(
        relinked_node.alias("node"), F.col("least").alias("root")
    ).distinct()
