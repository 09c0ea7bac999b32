"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorlake.llm.storage import Store, store


def _with_min_neighbour(edges: DataFrame, node_col: str, persist: Store) -> DataFrame:
    """Add `least`, the minimum of the node in `node_col` and all of its neighbours."""
    min_neighbours = persist(
        edges.groupBy(F.col("high").alias(node_col)).agg(F.min("low").alias("least"))
    )
    return edges.join(min_neighbours, node_col, "left").withColumn(
        "least", F.coalesce("least", node_col)
    )


def _large_stars(edges: DataFrame, persist: Store) -> DataFrame:
    return _with_min_neighbour(edges, "low", persist).select(
        F.col("least").alias("low"), "high"
    )


def _small_stars(edges: DataFrame, persist: Store) -> DataFrame:
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    edges_with_min = _with_min_neighbour(edges, "high", persist)
    return edges_with_min.select(
        F.col("least").alias("low"), high.alias("high")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("n") > 1)).count() == 0


def connected_components(edges: DataFrame, persist: Store = store) -> DataFrame:
    """Return an edge from each component's smallest node to each of its other nodes.

    Input edges must satisfy `low` < `high`. Converges in a logarithmic number of iterations, each
    materialised by `persist`. Neighbours are only aggregated or joined, never collected into a
    list, so components can be arbitrarily large.
    """
    edges = persist(edges.select("low", "high").distinct())
    while not _is_star_forest(edges):
        edges = persist(_small_stars(_large_stars(edges, persist), persist))
    return edges
