"""An exact self-join of documents on the Jaccard similarity of their word n-grams.

Shingle sets are compared in tiles within a size band. In a tile, each set gets a hashed bitmap
signature. The Hamming distance between two signatures gives an upper bound on the sets' overlap
(Sandes et al., 2020), and only pairs that pass this filter have their sorted arrays intersected.

Tiling whole bands would take quadratic time, so each band is first split into candidate groups by
the pigeonhole principle: if the hash range is partitioned, two sets that differ in ``d`` shingles
differ in at most ``d`` partitions. Only sets with a matching partition need to share a tile, so
there are no false negatives.

A large cluster of near duplicates would still be quadratic, so a large group is first compared only
against a few pivots sampled from it. After that, only members outside the group's largest component
can change connectivity, so only they are compared with the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from candlelake.functions.barriers import allow_skew_join
from candlelake.llm.arrays import RaggedArray, map_texts, hash_uint64
from candlelake.llm.shingles import shingle_sets
from candlelake.llm.staging import Stage, staging
from candlelake.llm.tiles import Tile, compare_in_tiles
from candlelake.operators.graph import connected_components
from candlelake.session import broadcast_if_small, materialize

# Band ``b`` holds set sizes of bit length ``b``. Keys and group ids store it in their low bits.
BAND_MASK = 63

# Approximate maximum number of sets per tile block. Blocks of large sets hold fewer.
BLOCK_SETS = 1024
BLOCK_SHINGLES = 2**20
SCOUTS = 128

SKETCH = "struct<n_shingles: long, digest: binary, keys: array<long>>"
TILE_LINKS = "id long, root long, n_links long"


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
) -> DataFrame:
    """Link all documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle. Shingles are compared by 64-bit hashes.

    Returns one row per ``doc_id`` with ``n_shingles`` and ``component_id``, the smallest id in its
    connected component. ``count_links`` adds ``n_links``, the number of directly linked documents.
    That compares every pair in a group, so it is quadratic in the size of a near-duplicate cluster.

    A null or blank text has no shingles and no links. Rows are deduplicated by id, keeping the
    text with the smallest hash. Rows with a null id are dropped.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need a word at least, and the threshold must lie in (0, 1]"
        )
    kernels = _JaccardKernels(
        shingle_words, Fraction(threshold).limit_denominator(10**6)
    )
    texts = docs.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long").alias("id"),
        xxhash64("text").alias("version"),
        "text",
    )
    with staging(docs.sparkSession) as stage:
        sketched = texts.withColumn(
            "sketch", map_texts(kernels.sketch, SKETCH, col("text"))
        )
        sketches = stage(sketched.select("id", "version", "sketch.*"))
        doc_mapping = stage(_group_identical_sets(sketches))
        memberships = stage(_build_candidate_groups(sketches, doc_mapping))

        def compare(candidates: DataFrame, is_active: Column | bool) -> DataFrame:
            representatives = doc_mapping.join(candidates, "id", "left_semi")
            members = _shingle_representatives(
                texts, representatives, memberships, kernels
            )
            tile_args = _rows_per_block(), kernels.link, TILE_LINKS, is_active
            return stage(compare_in_tiles(candidates, members, *tile_args))

        if count_links:
            return materialize(
                _with_link_counts(doc_mapping, compare(memberships, True))
            )
        return materialize(
            _expand_to_documents(
                doc_mapping, _find_components(memberships, compare, stage)
            )
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each component found by :func:`jaccard_join`.

    Rows are also deduplicated by id. Rows with a null id are always kept, and null or blank texts
    are never treated as near duplicates.
    """
    components = jaccard_join(docs, shingle_words, threshold)
    root_ids = components.where(col("doc_id") == col("component_id")).select("doc_id")
    rows = docs.select("doc_id", struct("*").alias("row")).join(
        root_ids, "doc_id", "left_semi"
    )
    rank = row_number().over(Window.partitionBy("doc_id").orderBy(xxhash64("row.text")))
    deduplicated = (
        rows.withColumn("place", rank).where(col("place") == 1).select("row.*")
    )
    return deduplicated.union(docs.where(col("doc_id").isNull()))


def _group_identical_sets(sketches: DataFrame) -> DataFrame:
    """Map each document to its set's representative (``delegate``) and count (``copies``)."""
    min_version = F.min(struct("version", "n_shingles", "digest")).alias("chosen")
    documents = sketches.groupBy("id").agg(min_version).select("id", "chosen.*")
    by_digest = documents.where(col("n_shingles") > 0).groupBy("digest")
    representatives = by_digest.agg(
        F.min("id").alias("delegate"), count("*").alias("copies")
    )
    return documents.join(allow_skew_join(representatives), "digest", "left").select(
        "id",
        "version",
        "n_shingles",
        coalesce("delegate", "id").alias("delegate"),
        coalesce("copies", lit(1)).alias("copies"),
    )


def _build_candidate_groups(sketches: DataFrame, doc_mapping: DataFrame) -> DataFrame:
    """Group representatives within each size band so that every linked pair shares a group.

    Near duplicates match on most partitions. Deriving the group id from the smallest document id
    with a given key, instead of from the key itself, merges those matches into a few groups.
    """
    duplicates = doc_mapping.where(col("id") != col("delegate")).select("id")
    representatives = sketches.join(broadcast_if_small(duplicates), "id", "left_anti")
    keys = representatives.select("id", explode("keys").alias("key"))
    key_stats = keys.groupBy("key").agg(
        F.min("id").alias("first"), count("*").alias("holders")
    )
    band = col("key").bitwiseAND(BAND_MASK)
    group = xxhash64("first").bitwiseAND(~BAND_MASK).bitwiseOR(band)
    shared_keys = key_stats.where(col("holders") > 1).select(
        "key", group.alias("group")
    )
    return (
        keys.join(allow_skew_join(shared_keys), "key").select("id", "group").distinct()
    )


def _shingle_representatives(
    texts: DataFrame,
    representatives: DataFrame,
    memberships: DataFrame,
    kernels: _JaccardKernels,
) -> DataFrame:
    """Recompute shingle sets for ``representatives``, which is cheaper than storing all sets."""
    groups = memberships.groupBy("id").agg(
        sort_array(collect_list("group")).alias("groups")
    )
    return (
        texts.join(
            broadcast_if_small(representatives.select("id", "version", "copies")),
            ["id", "version"],
        )
        .dropDuplicates(["id"])
        .join(groups, "id")
        .withColumn("shingles", map_texts(kernels.sets, "array<long>", col("text")))
        .select("id", "copies", "groups", "shingles")
    )


def _rows_per_block() -> Column:
    capacity = BLOCK_SHINGLES / F.pow(2, col("group").bitwiseAND(BAND_MASK))
    return greatest(lit(1), least(lit(BLOCK_SETS), capacity))


def _find_components(
    memberships: DataFrame,
    compare: Callable[[DataFrame, Column], DataFrame],
    stage: Stage,
) -> DataFrame:
    """Return the ``root`` of each linked ``node``, skipping pairs known to be connected."""
    with_counts = memberships.join(
        allow_skew_join(memberships.groupBy("group").count()), "group"
    )
    is_pivot = pmod(xxhash64("group", "id"), ceil(col("count") / SCOUTS)) == 0
    flagged = stage(with_counts.select("id", "group", is_pivot.alias("is_scout")))
    roots = connected_components(compare(flagged, col("is_scout")).select("id", "root"))

    non_pivots = flagged.where(~col("is_scout")).join(
        roots.toDF("id", "root"), "id", "left"
    )
    labelled = non_pivots.select("id", "group", coalesce("root", "id").alias("root"))
    sizes = labelled.groupBy("group", "root").count().groupBy("group")
    stats = sizes.agg(
        F.max(struct("count", "root")).alias("main"), count("*").alias("parts")
    )
    unresolved = stage(
        labelled.join(allow_skew_join(stats.where(col("parts") > 1)), "group")
    )
    if unresolved.isEmpty():
        return roots
    extra_links = compare(unresolved, col("root") != col("main.root"))
    return connected_components(roots.union(extra_links.select("id", "root")))


def _expand_to_documents(
    doc_mapping: DataFrame, representatives: DataFrame, *extra_cols: Column
) -> DataFrame:
    roots = allow_skew_join(representatives.withColumnRenamed("node", "delegate"))
    component = coalesce("root", "delegate").alias("component_id")
    documents = doc_mapping.join(roots, "delegate", "left")
    return documents.select(
        col("id").alias("doc_id"), "n_shingles", component, *extra_cols
    )


def _with_link_counts(doc_mapping: DataFrame, links: DataFrame) -> DataFrame:
    degrees = links.groupBy(col("id").alias("node")).agg(
        F.sum("n_links").alias("n_links")
    )
    representatives = degrees.join(
        connected_components(links.select("id", "root")), "node", "left"
    )
    n_links = coalesce("n_links", lit(0)) + col("copies") - 1
    return _expand_to_documents(doc_mapping, representatives, n_links.alias("n_links"))


@dataclass(frozen=True)
class _JaccardKernels:
    """Kernels for the join. The threshold is a fraction so that boundary comparisons are exact."""

    shingle_words: int
    threshold: Fraction

    def sets(self, texts: pa.Array) -> pa.Array:
        return shingle_sets(texts, self.shingle_words).to_arrow()

    def sketch(self, texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, self.shingle_words)
        digests = pa.array(
            [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
        )
        fields = [pa.array(sets.lengths), digests, self.part_keys(sets).to_arrow()]
        return pa.StructArray.from_arrays(fields, ["n_shingles", "digest", "keys"])

    def slack(self, size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference between a set of ``size`` and any linked set."""
        return size * self.threshold.denominator // self.threshold.numerator - size

    def suffices(self, overlap: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        union = size_sums - overlap
        return overlap * self.threshold.denominator >= union * self.threshold.numerator

    def part_keys(self, sets: RaggedArray) -> RaggedArray:
        """Hash each set's partitions into blocking keys, such that linked sets share at least one.

        A pair is compared in the band of its smaller set, so each set is replicated to every band
        that could hold a smaller match. In each band it emits one more partition than can differ,
        largest first, as those are the least likely to match by chance.
        """
        sizes = sets.lengths
        min_match_size = -(
            -sizes * self.threshold.numerator // self.threshold.denominator
        )
        min_band = np.frexp(min_match_size)[1]
        max_band = np.frexp(sizes)[1]
        bands = RaggedArray.ranges(
            np.where(sizes > 0, max_band - min_band + 1, 0), min_band
        )
        replicas = sets.take(bands.owners())
        band_max_size = (1 << bands.values) - 1
        part_counts = (self.slack(band_max_size) + 1) * 5 // 4
        parts = RaggedArray.ranges(part_counts)

        # Partitions are hash ranges, so each is a contiguous slice of its sorted set.
        high_bits = (replicas.values >> np.uint64(32)).view(np.int64)
        part_idx = (high_bits * np.repeat(part_counts, replicas.lengths)) >> 32
        part_idx += np.repeat(parts.offsets[:-1], replicas.lengths)
        part_sizes = np.bincount(part_idx, minlength=len(parts.values))
        hashes = hash_uint64(
            RaggedArray.of_lengths(replicas.values, part_sizes).sums(), parts.values
        )

        replica_idx = parts.owners()
        keys = (hashes.view(np.int64) & ~BAND_MASK) | bands.values[replica_idx]
        sorted_keys = RaggedArray(
            keys[np.lexsort((-part_sizes, replica_idx))], parts.offsets
        )
        max_diff = self.slack(np.minimum(replicas.lengths, band_max_size))
        selected_keys = sorted_keys.where(parts.values <= max_diff[replica_idx])
        return RaggedArray(selected_keys.values, selected_keys.offsets[bands.offsets])

    def link(self, tile: Tile) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the id, tile-local component root and link count of each linked member.

        A pair that shares several groups is counted only in the first of them.
        """
        ids = tile.numbers("id")
        copies = tile.numbers("copies")
        sets = tile.lists("shingles")
        groups = tile.lists("groups")
        sizes = sets.lengths
        earlier_groups = groups.where(groups.values < tile.group)
        deltas = _diff_from_majority(sets)
        bitmaps = compute_signatures(
            deltas, words=2 + int(self.slack(sizes.max())) // 16
        )
        roots = ids.copy()
        n_links = np.zeros(len(ids), np.int64)

        for i in range(min(tile.left.stop, len(ids) - 1)):
            start = max(i + 1, tile.right.start)
            size_sums = sizes[i] + sizes
            diff_bits = np.bitwise_count(bitmaps[:, start:] ^ bitmaps[:, [i]])
            max_overlap = (
                size_sums[start:] - diff_bits.sum(axis=0, dtype=np.int64)
            ) // 2
            max_overlap = np.minimum(max_overlap, np.minimum(sizes[i], sizes[start:]))
            matches = start + np.flatnonzero(
                self.suffices(max_overlap, size_sums[start:])
            )
            matches = matches[intersection_sizes(earlier_groups, i, matches) == 0]
            if not len(matches):
                continue
            n_diff = len(deltas[i]) + deltas.lengths[matches]
            n_diff -= 2 * intersection_sizes(deltas, i, matches)
            matches = matches[
                self.suffices((size_sums[matches] - n_diff) // 2, size_sums[matches])
            ]

            n_links[i] += copies[matches].sum()
            n_links[matches] += copies[i]
            if (roots[matches] != roots[i]).any():
                roots_to_merge = np.append(roots[matches], roots[i])
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        yield ids[n_links > 0], roots[n_links > 0], n_links[n_links > 0]


def _diff_from_majority(sets: RaggedArray) -> RaggedArray:
    """Return each set's sorted symmetric difference with the shingles found in most of the sets.

    Two sets differ in exactly the same shingles as their deltas do, and for near duplicates the
    deltas are much shorter arrays.
    """
    shingles, counts = np.unique(sets.values, return_counts=True)
    majority = shingles[2 * counts > len(sets)]
    deltas = [np.setxor1d(row, majority, assume_unique=True) for row in sets]
    return RaggedArray.of_lengths(np.concatenate(deltas), [len(row) for row in deltas])


def compute_signatures(sets: RaggedArray, words: int) -> np.ndarray:
    """Return XOR bitmap signatures, with one column of ``words`` 64-bit integers per set.

    Each element flips the bit it hashes to. Common elements cancel, so the Hamming distance between
    two signatures is at most the size of their sets' symmetric difference.
    """
    bitmaps = np.zeros((words, len(sets)), np.uint64)
    word, bit = np.divmod(sets.values % (64 * words), 64)
    np.bitwise_xor.at(
        bitmaps, (word, sets.owners()), np.uint64(1) << bit.view(np.uint64)
    )
    return bitmaps


def intersection_sizes(sets: RaggedArray, one: int, others: np.ndarray) -> np.ndarray:
    """Return the intersection size of the sorted set at index ``one`` with each of ``others``."""
    query = sets[one]
    if not len(query) or not len(others):
        return np.zeros(len(others), np.int64)
    targets = sets.take(others)
    is_common = (
        query.take(np.searchsorted(query, targets.values), mode="clip")
        == targets.values
    )
    return targets.where(is_common).lengths
