"""Shortest paths and connected components over edge tables.

Both iterate until convergence, with no limit on path length, and checkpoint after every
iteration so that losing an executor only requires recomputing the current iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    posexplode,
    struct,
)

from ridelens.operators.skew import salted_lookup_join
from ridelens.session import checkpoint_dataframe
from ridelens.sizing import broadcast_if_small

_EDGE_BYTES = 48


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Compute the shortest ``distance`` and its ``hops`` per ``origin`` and reachable ``node``.

    ``edges`` has ``node``, ``next_node`` and a non-negative integer ``length``; ``origins`` has
    ``origin``. Ties on distance are broken by fewest hops.

    Each iteration extends the frontier (the paths that just improved) by one edge and keeps the
    best path per origin and node, so with equal edge lengths this is a breadth-first search.
    """
    edges = checkpoint_dataframe(
        edges.select("node", "next_node", col("length").cast("long"))
    )
    estimated_bytes = F.sum(
        octet_length(concat_ws("", "node", "next_node")) + _EDGE_BYTES
    )
    edges = broadcast_if_small(edges, edges.agg(estimated_bytes).first()[0] or 0)
    best_paths = frontier = origins.select(
        "origin",
        col("origin").alias("node"),
        lit(0).cast("long").alias("distance"),
        lit(0).alias("hops"),
    )
    while True:
        candidate_paths = frontier.join(edges, "node").select(
            "origin",
            col("next_node").alias("node"),
            (col("distance") + col("length")).alias("distance"),
            (col("hops") + 1).alias("hops"),
        )
        merged_paths = _checkpoint(
            best_paths.withColumn("is_new", lit(False))
            .unionByName(candidate_paths.withColumn("is_new", lit(True)))
            .groupBy("origin", "node")
            .agg(F.min(struct("distance", "hops", "is_new")).alias("label"))
            .select("origin", "node", "label.*")
        )
        best_paths = merged_paths.drop("is_new")
        frontier = merged_paths.filter("is_new").drop("is_new")
        if frontier.isEmpty():
            return best_paths


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has ``node`` and ``other``. This alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which flatten even a
    long chain in a few iterations and never hold a node's neighbours in memory.
    """
    edges = checkpoint_dataframe(_orient_edges(edges, "node", "other"))
    while not _is_star_forest(edges):
        edges = _checkpoint(_small_star(_large_star(edges)))
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and discard Spark's size estimate, which iterative joins would compound."""
    spark = df.sparkSession
    jdf = checkpoint_dataframe(df)._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def _orient_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    endpoints = greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias(
        "low"
    )
    return edges.filter(col(src_col) != col(dst_col)).select(*endpoints).distinct()


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    lowest_neighbours = _lowest_neighbours(edges).withColumnRenamed("high", "low")
    joined = salted_lookup_join(edges, lowest_neighbours, "low", spread_by="high")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the lowest of them."""
    endpoints = explode(array("high", "low")).alias("member")
    new_edges = edges.join(_lowest_neighbours(edges), "high").select(
        "lowest", endpoints
    )
    return _orient_edges(new_edges, "member", "lowest")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees.filter((col("is_high") == 1) & (col("n") > 1)).isEmpty()
