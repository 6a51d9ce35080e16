"""Rank peers and cluster symbols by the correlation of their five-minute returns."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    count,
    lit,
    row_number,
    zeroifnull,
)

from candlelake.functions.barriers import allow_skew_join
from candlelake.functions.conditions import all_positive
from candlelake.operators.graph import connected_components
from candlelake.operators.tiles import (
    TILE_SYMBOLS,
    PairSums,
    map_tile_pairs,
    weekly_returns,
)
from candlelake.session import materialize

MIN_SHARED_BUCKETS = 12

# Compare correlations at this many decimals so that floating-point noise cannot break ties.
_DECIMALS = 10
# A variance this small relative to the mean square is floating-point noise: the series is constant.
_VARIANCE_TOLERANCE = 1e-12


def _pearson_correlations(sums: PairSums) -> np.ndarray:
    """Compute Pearson correlations over shared buckets.

    The result is NaN for self-pairs, constant series and pairs with too few shared buckets.
    """
    n, x, y, xx, yy, xy = sums.moments
    x_scaled_var = n * xx - x * x
    y_scaled_var = n * yy - y * y
    has_variance = (x_scaled_var > _VARIANCE_TOLERANCE * n * xx) & (
        y_scaled_var > _VARIANCE_TOLERANCE * n * yy
    )
    denominator = np.sqrt(
        np.where(
            has_variance & (n >= MIN_SHARED_BUCKETS),
            x_scaled_var * y_scaled_var,
            np.nan,
        )
    )
    correlations = np.clip((n * xy - x * y) / denominator, -1, 1)
    if sums.is_diagonal:
        correlations = (correlations + correlations.T) / 2
        np.fill_diagonal(correlations, np.nan)
    return correlations


def _top_peers_per_row(
    symbols: np.ndarray,
    peers: np.ndarray,
    shared_counts: np.ndarray,
    correlations: np.ndarray,
    top_k: int,
) -> pd.DataFrame:
    top_indices = np.argsort(-correlations.round(_DECIMALS), axis=1, kind="stable")[
        :, :top_k
    ]
    rows = np.repeat(np.arange(len(symbols)), top_indices.shape[1])
    columns = top_indices.ravel()
    return pd.DataFrame(
        {
            "symbol": symbols[rows],
            "peer": peers[columns],
            "shared_count": shared_counts[rows, columns].astype(np.int64),
            "correlation": correlations[rows, columns],
        }
    ).dropna()


def find_top_peers(
    archive: DataFrame, top_k: int = 3, tile_symbols: int = TILE_SYMBOLS
) -> DataFrame:
    """Return each symbol's ``top_k`` peers, ranked by return correlation.

    The result is exact: a symbol's global top peers are a subset of its per-tile top peers.
    """

    def find_tile_top_peers(sums: PairSums) -> pd.DataFrame:
        shared_counts = sums.moments[0]
        correlations = _pearson_correlations(sums)
        candidates = [
            _top_peers_per_row(
                sums.left, sums.right, shared_counts, correlations, top_k
            )
        ]
        if not sums.is_diagonal:
            candidates.append(
                _top_peers_per_row(
                    sums.right, sums.left, shared_counts.T, correlations.T, top_k
                )
            )
        return pd.concat(candidates)

    schema = "symbol string, peer string, shared_count bigint, correlation double"
    rounded_correlation = bround("correlation", _DECIMALS)
    rank_window = Window.partitionBy("symbol").orderBy(
        rounded_correlation.desc(), "peer"
    )
    return (
        map_tile_pairs(
            weekly_returns(archive), find_tile_top_peers, schema, tile_symbols
        )
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_k)
        .select("symbol", "place", "peer", "shared_count", "correlation")
    )


def _local_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's connected component, for a small adjacency matrix."""
    reachable = adjacency | np.eye(len(adjacency), dtype=bool)
    while True:
        paths = reachable.astype(np.float32)
        next_reachable = paths @ paths > 0
        if (next_reachable == reachable).all():
            return reachable.argmax(axis=1)
        reachable = next_reachable


def cluster_symbols(
    archive: DataFrame, threshold: float = 0.7, tile_symbols: int = TILE_SYMBOLS
) -> DataFrame:
    """Cluster symbols into connected components linked by correlations of at least ``threshold``.

    Each tile pair emits at most one edge per symbol. This preserves connectivity while avoiding a
    quadratic number of edges for large clusters.
    """

    def build_spanning_edges(sums: PairSums) -> pd.DataFrame:
        adjacency = _pearson_correlations(sums).round(_DECIMALS + 2) >= threshold
        symbols = sums.left
        if not sums.is_diagonal:
            symbols = np.concatenate([sums.left, sums.right])
            adjacency = np.pad(adjacency, ((0, len(sums.right)), (len(sums.left), 0)))
            adjacency = adjacency | adjacency.T
        edges = pd.DataFrame(
            {
                "symbol": symbols,
                "hub": symbols[_local_roots(adjacency)],
                "links": adjacency.sum(axis=1),
            }
        )
        return edges[edges["links"] > 0]

    schema = "symbol string, hub string, links bigint"
    returns_df = weekly_returns(archive)
    edges_df = materialize(
        map_tile_pairs(returns_df, build_spanning_edges, schema, tile_symbols)
    )
    components_df = connected_components(edges_df.select("symbol", "hub"))
    sizes_df = components_df.groupBy(col("root").alias("cluster")).agg(
        count("*").alias("followers")
    )
    members_df = (
        archive.where(all_positive("close_price"))
        .select("symbol", lit(0).alias("links"))
        .unionByName(edges_df.drop("hub"))
        .groupBy("symbol")
        .agg(F.sum("links").alias("link_count"))
        .join(components_df.withColumnRenamed("node", "symbol"), "symbol", "left")
        .withColumn("cluster", coalesce("root", "symbol"))
    )
    cluster_size = (zeroifnull("followers") + 1).alias("cluster_size")
    joined_df = members_df.join(allow_skew_join(sizes_df), "cluster", "left")
    return joined_df.select("symbol", "cluster", cluster_size, "link_count")
