"""Near-duplicate vector detection with NN-descent (Dong, Charikar and Li, 2011).

Each vector keeps a list of its nearest neighbours so far, initialised from random-hyperplane LSH
buckets. Each iteration compares a vector's forward and reverse neighbours with each other, since a
neighbour's neighbour is likely a neighbour too. A list that fills up with duplicates is enlarged,
so the number of links is not limited. After each iteration, recall is measured against brute force
on a sample of probe vectors, and the search ends only when that recall is high enough.

A dense cluster of near duplicates would add quadratically many edges, so large clusters are
detected from the probes. Vectors within half the threshold angle of a centroid are guaranteed to
link with each other, so those links are counted and never stored. Links from a cluster to other
vectors are still found by the search.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exists,
    forall,
    greatest,
    least,
    lit,
    log2,
    nvl,
    row_number,
    when,
    xxhash64,
)

from candlelake.functions.barriers import allow_skew_join
from candlelake.llm.arrays import RaggedArray, hash_uint64
from candlelake.llm.staging import Stage, staging
from candlelake.llm.tiles import Tile, compare_in_tiles
from candlelake.operators.graph import connected_components
from candlelake.session import materialize

log = logging.getLogger(__name__)

CELL_VECTORS = 128
BLOCK_VECTORS = 1024

# Expected number of initial LSH buckets shared by a pair exactly at the threshold.
SHARED_CELLS = 3

# Minimum number of linked probes in one block to detect a dense cluster.
CROWD_PROBES = 3


@dataclass(frozen=True)
class Descent:
    """Configuration for the NN-descent search.

    ``neighbours`` is the initial capacity of a neighbour list, and ``pivots`` is the number of
    entries sampled from it per iteration. ``probes`` caps the sample used to measure recall and
    centre the hyperplanes. The graph has converged when an iteration grows the link count by a
    fraction of at most ``settled_growth``.
    """

    threshold: float = 0.95
    neighbours: int = 6
    pivots: int = 3
    probes: int = 2048
    target_recall: float = 0.98
    settled_growth: float = 0.02
    max_passes: int = 20
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must lie in (0, 1]")

    def compare(self, tile: Tile) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each vector's top-k neighbours in a tile, plus all that meet the threshold."""
        ids = tile.numbers("id")
        vectors = _l2_normalize(tile.lists("vector").values.reshape(len(ids), -1))
        cosines = vectors[tile.left] @ vectors[tile.right].T
        directions = [(ids[tile.left], ids[tile.right], cosines)]
        if tile.left == tile.right:
            np.fill_diagonal(cosines, -np.inf)
        else:
            directions.append((ids[tile.right], ids[tile.left], cosines.T))
        for src_ids, dst_ids, scores in directions:
            kth = -min(self.neighbours, len(dst_ids))
            cutoff = np.partition(scores, kth, axis=1)[:, [kth]].clip(
                -2, self.threshold
            )
            rows, columns = np.nonzero(scores >= cutoff)
            yield src_ids[rows], dst_ids[columns], scores[rows, columns]


def find_near_duplicate_vectors(
    embeddings: DataFrame, config: Descent = Descent()
) -> DataFrame:
    """Link ``embedding`` vectors whose double-precision cosine similarity meets the threshold.

    Returns one row per ``vec_id`` with ``n_links``, ``component_id`` (the smallest id in its
    connected component), ``kept`` (whether that id is its own) and the ``audited_recall`` of the
    whole search. There are no false positives. Raises ``RuntimeError`` if the target recall is not
    reached within ``max_passes``.

    A vector that is null, empty or zero, or has a null or non-finite element, has no links, and
    vectors of different dimensions never link. Rows are deduplicated by id, keeping the greatest
    vector. Rows with a null id are dropped.
    """
    vector = col("embedding")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    valid_vector = when(is_finite & exists(vector, lambda value: value != 0), vector)
    rows_with_id = embeddings.where(col("vec_id").isNotNull())
    cleaned = rows_with_id.select(
        col("vec_id").cast("long"), valid_vector.alias("vector")
    )
    with staging(embeddings.sparkSession) as stage:
        rows = stage(cleaned.groupBy("vec_id").agg(F.max("vector").alias("vector")))
        by_vector = rows.dropna().groupBy("vector")
        nodes = stage(
            by_vector.agg(F.min("vec_id").alias("id"), count("*").alias("copies"))
        )
        search = _NNDescentSearch(nodes, config, stage)
        links, recall = search.run()

        members = search.crowd_members.join(nodes.select("id", "copies"), "id")
        aggs = F.min("id").alias("other"), F.sum("copies").alias("crowd_size")
        clustered = members.join(
            allow_skew_join(members.groupBy("crowd").agg(*aggs)), "crowd"
        )
        edges = _edges_to_smaller_ids(links).union(_edges_to_smaller_ids(clustered))
        roots = connected_components(edges).withColumnRenamed("node", "id")
        neighbours = links.join(
            nodes.select(col("id").alias("other"), "copies"), "other"
        )
        degrees = neighbours.groupBy("id").agg(F.sum("copies").alias("degree"))
        node_stats = nodes.join(degrees, "id", "left").join(roots, "id", "left")
        node_stats = node_stats.join(clustered.select("id", "crowd_size"), "id", "left")
        implicit_links = coalesce("crowd_size", "copies", lit(1)) - 1
        component = coalesce("root", "id", "vec_id")
        result = rows.join(node_stats, "vector", "left").select(
            "vec_id",
            (nvl("degree", lit(0)) + implicit_links).alias("n_links"),
            component.alias("component_id"),
            (component == col("vec_id")).alias("kept"),
            lit(recall).alias("audited_recall"),
        )
        return materialize(result)


def _edges_to_smaller_ids(links: DataFrame) -> DataFrame:
    return links.where(col("other") < col("id")).select("id", "other")


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors.astype(np.float64)
    scaled /= np.abs(scaled).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _iter_vector_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ids and unit vectors in size-limited blocks, grouped by dimension."""
    for batch in batches:
        ids = batch.column("id").to_numpy()
        vectors = RaggedArray.from_arrow(batch.column("vector"))
        for dim in np.unique(vectors.lengths):
            indices = np.flatnonzero(vectors.lengths == dim)
            for rows in np.array_split(
                indices, math.ceil(len(indices) / BLOCK_VECTORS)
            ):
                yield ids[rows], _l2_normalize(
                    vectors.take(rows).values.reshape(-1, dim)
                )


class _DenseClusters:
    """Centroids of dense clusters in the probes, far enough apart that no link spans clusters."""

    def __init__(
        self, probes: list[tuple[np.ndarray, np.ndarray]], threshold: float
    ) -> None:
        angle = math.acos(threshold)
        self._inside = math.cos(angle / 2) + 1e-12
        max_centroid_cosine = math.cos(2 * angle)
        self._centres: list[np.ndarray] = []
        for _, sample in probes:
            is_link = sample @ sample.T >= threshold
            support = is_link.sum(axis=1)
            while support.max() >= CROWD_PROBES:
                is_neighbour = is_link[densest := support.argmax()]
                support[is_neighbour] = support[densest] = 0
                centroid = _l2_normalize(
                    sample[is_neighbour].mean(axis=0, keepdims=True)
                )
                if self._cosines(centroid).max() < max_centroid_cosine:
                    self._centres.append(centroid[0])

    def _cosines(self, vectors: np.ndarray) -> np.ndarray:
        """Return cosine similarities to each centroid, with column 0 reserved for "no cluster"."""
        cosines = np.full((len(vectors), 1 + len(self._centres)), -np.inf)
        for cluster_id, centroid in enumerate(self._centres, start=1):
            if len(centroid) == vectors.shape[1]:
                cosines[:, cluster_id] = vectors @ centroid
        return cosines

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cluster id of each unit vector, or 0 if it is unclustered."""
        return (self._cosines(vectors) >= self._inside).argmax(axis=1)


class _NNDescentSearch:
    """NN-descent over the distinct vectors in ``nodes``. A graph has one row per directed edge."""

    def __init__(self, nodes: DataFrame, config: Descent, stage: Stage) -> None:
        self.nodes = nodes.select("id", "vector")
        self.settings = config
        self.stage = stage
        self.node_count = nodes.count()
        sample = self.nodes.orderBy(self._hash(-1, "id")).limit(config.probes).toArrow()
        self.probes = list(_iter_vector_blocks(sample.combine_chunks().to_batches()))
        self.crowds = _DenseClusters(self.probes, config.threshold)
        self.crowd_members = stage(self._members_of_crowds())
        self.true_links = stage(self._links_of_probes())

    def run(self) -> tuple[DataFrame, float]:
        """Return links in both directions, excluding intra-cluster ones, and estimated recall."""
        config = self.settings
        graph = self._improve(None, self._random_cells(0))
        n_links, recall = self._audit(graph)
        for iteration in range(1, config.max_passes + 1):
            graph = self._improve(graph, self._neighbourhoods(graph, iteration))
            prev_n_links, (n_links, recall) = n_links, self._audit(graph)
            log.info(
                "Pass %d: %d links, audited recall %.3f",
                iteration,
                n_links // 2,
                recall,
            )
            if n_links <= prev_n_links * (1 + config.settled_growth):
                if recall >= config.target_recall:
                    break
                # Converged below the target recall, so add candidates from new LSH buckets.
                graph = self._improve(graph, self._random_cells(iteration))
        if recall < config.target_recall:
            raise RuntimeError(f"The recall is only {recall:.3f} after the last pass")
        return self._links(graph), recall

    def _hash(self, salt: int, column: str) -> Column:
        return xxhash64(lit(self.settings.seed), lit(salt), column)

    def _links(self, graph: DataFrame) -> DataFrame:
        return graph.where(col("cosine") >= self.settings.threshold)

    def _members_of_crowds(self) -> DataFrame:
        clusters = self.crowds

        def assign_clusters(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for ids, vectors in _iter_vector_blocks(batches):
                yield pa.record_batch({"id": ids, "crowd": clusters.of(vectors)})

        return self.nodes.mapInArrow(assign_clusters, "id long, crowd long").where(
            col("crowd") > 0
        )

    def _random_cells(self, iteration: int) -> DataFrame:
        """Assign each vector to one random-hyperplane LSH bucket per hash table."""
        bits = max(self.node_count // CELL_VECTORS, 1).bit_length() - 1
        collision_prob = 1 - math.acos(self.settings.threshold) / math.pi
        n_tables = min(math.ceil(SHARED_CELLS / collision_prob**bits), 2**bits)
        mean_by_dim = {
            probes.shape[1]: probes.mean(axis=0) for _, probes in self.probes
        }
        seed = self.settings.seed

        def assign_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for ids, vectors in _iter_vector_blocks(batches):
                dim = vectors.shape[1]
                rng = np.random.default_rng([seed, iteration, dim])
                planes = rng.standard_normal((dim, n_tables * bits))
                sign_bits = (vectors - mean_by_dim.get(dim, 0)) @ planes > 0
                buckets = sign_bits.reshape(len(ids), n_tables, bits) @ (
                    1 << np.arange(bits)
                )
                groups = hash_uint64(
                    buckets, rng.integers(2**62, size=n_tables)
                ).view(np.int64)
                yield pa.record_batch(
                    [np.repeat(ids, n_tables), groups.ravel()], ["id", "group"]
                )

        return self.nodes.mapInArrow(assign_buckets, "id long, group long")

    def _neighbourhoods(self, graph: DataFrame, iteration: int) -> DataFrame:
        """Group each vector with its sampled forward and reverse neighbours.

        All neighbour lists include a self-loop and are sampled in the same random order. Members
        of a dense cluster therefore pick the same few pivots, and are compared in those groups
        instead of once per member.
        """
        self_loops = self.nodes.select("id", col("id").alias("other"))
        rank = row_number().over(
            Window.partitionBy("id").orderBy(self._hash(iteration, "other"))
        )
        edges = graph.select("id", "other").union(self_loops).withColumn("place", rank)
        forward = edges.where(col("place") <= self.settings.pivots).select(
            "id", "other"
        )
        bidirectional = forward.union(forward.select("other", "id")).union(self_loops)
        return bidirectional.distinct().withColumnRenamed("other", "group")

    def _improve(self, graph: DataFrame | None, memberships: DataFrame) -> DataFrame:
        """Compare vectors within each group and merge the candidates into the neighbour lists."""
        config = self.settings
        candidates = compare_in_tiles(
            self.stage(memberships.join(self.crowd_members, "id", "left")),
            self.nodes,
            lit(BLOCK_VECTORS),
            config.compare,
            "id long, other long, cosine double",
            is_active=col("crowd").isNull(),
        )
        edges = (candidates if graph is None else candidates.union(graph)).repartition(
            "id"
        )
        merged = edges.groupBy("id", "other").agg(F.max("cosine").alias("cosine"))

        # Double each list's capacity until it has room for a neighbour below the threshold.
        by_id = Window.partitionBy("id")
        min_capacity = count_if(col("cosine") >= config.threshold).over(by_id) + 1
        doublings = greatest(ceil(log2(min_capacity / config.neighbours)), lit(0))
        rank = row_number().over(by_id.orderBy(desc("cosine"), "other"))
        within_capacity = rank <= config.neighbours * F.pow(2, doublings)
        return self.stage(
            merged.withColumn("fits", within_capacity).where("fits").drop("fits")
        )

    def _links_of_probes(self) -> DataFrame:
        """Count each probe's ground-truth links by brute force, excluding intra-cluster links."""
        probes = self.probes
        clusters = self.crowds
        threshold = self.settings.threshold

        def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            unclustered_masks = [
                clusters.of(sample)[:, None] == 0 for _, sample in probes
            ]
            for ids, vectors in _iter_vector_blocks(batches):
                unclustered = clusters.of(vectors) == 0
                for (probe_ids, sample), probe_unclustered in zip(
                    probes, unclustered_masks
                ):
                    if sample.shape[1] == vectors.shape[1]:
                        eligible = (probe_ids[:, None] != ids) & (
                            probe_unclustered | unclustered
                        )
                        counts = (eligible & (sample @ vectors.T >= threshold)).sum(
                            axis=1
                        )
                        yield pa.record_batch({"id": probe_ids, "true": counts}).filter(
                            counts > 0
                        )

        partial_counts = self.nodes.mapInArrow(count_links, "id long, true long")
        return partial_counts.groupBy("id").agg(F.sum("true").alias("true"))

    def _audit(self, graph: DataFrame) -> tuple[int, float]:
        """Return the link count and the lower of macro- and micro-averaged probe recall."""
        link_counts = self._links(graph).groupBy("id").agg(count("*").alias("found"))
        joined = link_counts.join(self.true_links, "id", "full").fillna({"found": 0})
        macro_recall = avg(col("found") / col("true"))
        micro_recall = F.sum(when(col("true") > 0, col("found"))) / F.sum("true")
        min_recall = least(macro_recall, micro_recall, lit(1.0))
        total, recall = joined.agg(F.sum("found"), min_recall).first()
        return total or 0, recall
