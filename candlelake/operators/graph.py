"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from candlelake.functions.barriers import allow_skew_join
from candlelake.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two columns. The edges are rewired by alternating large-star and small-star steps
    (Kiveris et al., 2014), which takes a logarithmic number of iterations even on a long chain.
    """
    src, dst = edges.columns
    graph = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    graph = materialize(graph.where(col("node") != col("root")).distinct())
    while not _is_star_forest(graph):
        graph = materialize(_small_star(_large_star(graph)))
    return graph


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_leaf", "node"))
    has_extra_edges = (F.max("is_leaf") == 1) & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(has_extra_edges.alias("entangled"))
        .where("entangled")
        .isEmpty()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return allow_skew_join(edges.groupBy("node").agg(F.min("root").alias("smallest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    root_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = edges.join(root_neighbours, "root", "left")
    return joined.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    new_src = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    joined = edges.join(_min_neighbours(edges), "node")
    return joined.select(
        new_src.alias("node"), col("smallest").alias("root")
    ).distinct()
