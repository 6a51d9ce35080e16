"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from candlelake.llm import jaccard
from candlelake.llm.arrays import RaggedArray, hash_uint64
from candlelake.llm.shingles import shingle_sets
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    DETERMINISTIC_SETTINGS,
    index_by_id,
    documents,
    mutate_text,
    make_random_text,
    get_shingles,
    find_connected_components,
)


def make_near_duplicate_texts() -> dict[int, str | None]:
    """Generate exact and near duplicates, edit chains and shared passages near band boundaries."""
    rng = random.Random(1)
    texts = EDGE_CASE_TEXTS * 2
    for n_words in (4, 9, 17, 33, 64, 67, 130, 260):
        mutated = original = make_random_text(rng, n_words)
        for _ in range(8):
            mutated = mutate_text(rng, mutated + " end", 1)
            texts += [original, mutate_text(rng, original, rng.randint(1, 3)), mutated]
    cluster_base = make_random_text(rng, 130)
    passage = make_random_text(rng, 80)
    texts += [mutate_text(rng, cluster_base, rng.randint(1, 3)) for _ in range(70)]
    texts += [
        f"{passage} {make_random_text(rng, rng.randint(1, 30))}" for _ in range(40)
    ]
    return dict(zip(rng.sample(range(-500, 5000), len(texts)), texts))


def cluster_brute_force(
    texts: dict, width: int, threshold: Fraction
) -> dict[int, tuple]:
    shingles = {key: get_shingles(text, width) for key, text in texts.items()}
    links = {
        key: {
            other_key
            for other_key, right in shingles.items()
            if other_key != key
            and left
            and len(left & right) >= threshold * len(left | right)
        }
        for key, left in shingles.items()
    }
    roots = find_connected_components(links)
    return {
        key: (key, len(shingles[key]), roots[key], len(links[key])) for key in texts
    }


@pytest.mark.parametrize(
    ("width", "threshold", "block_sets"),
    [(3, "0.9", 2048), (5, "0.8", 7), (2, "0.3", 30), (1, "1", 9)],
)
def test_join_matches_brute_force(spark, monkeypatch, width, threshold, block_sets):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", block_sets)
    texts = make_near_duplicate_texts()
    docs = documents(spark, texts.items())
    result = jaccard.jaccard_join(docs, width, float(threshold), count_links=True)
    assert index_by_id(result) == cluster_brute_force(texts, width, Fraction(threshold))


@pytest.mark.parametrize(("width", "threshold"), [(3, "0.9"), (5, "0.8")])
def test_components_are_exact_with_minimal_sampling(
    spark, monkeypatch, width, threshold
):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 6)
    monkeypatch.setattr(jaccard, "SCOUTS", 1)
    texts = make_near_duplicate_texts()
    result = jaccard.jaccard_join(
        documents(spark, texts.items()), width, float(threshold)
    )
    expected = cluster_brute_force(texts, width, Fraction(threshold))
    assert index_by_id(result) == {key: row[:3] for key, row in expected.items()}


def test_large_near_duplicate_cluster_has_bounded_row_replication(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 20)
    monkeypatch.setattr(jaccard, "SCOUTS", 10)
    tile_row_count = spark.sparkContext.accumulator(0)
    original_link = jaccard._JaccardKernels.link

    def counting_link(kernels, tile):
        tile_row_count.add(len(tile.rows))
        return original_link(kernels, tile)

    monkeypatch.setattr(jaccard._JaccardKernels, "link", counting_link)
    text = make_random_text(random.Random(2), 100)
    docs = documents(spark, ((doc_id, f"{text} {doc_id}") for doc_id in range(3000)))
    assert {row.component_id for row in jaccard.jaccard_join(docs).collect()} == {0}
    assert 3000 <= tile_row_count.value < 10 * 3000


def test_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(71)]
    rows = [(size, " ".join(words[:size])) for size in (9, 10, 12, 63, 70)]
    result = index_by_id(jaccard.jaccard_join(documents(spark, rows), 1, 0.9))
    assert [result[size].component_id for size, _ in rows] == [9, 9, 12, 63, 63]


def test_dedup_keeps_first_row_per_component_and_preserves_schema(spark):
    text = make_random_text(random.Random(2), 90)
    rows = [
        (3, text),
        (3, text),
        (5, text + " more"),
        (None, text),
        (7, None),
        (8, None),
        (9, "x"),
    ]
    conflicting_cols = ("row", "place", "id", "component_id")
    docs = documents(spark, rows).withColumns(
        {name: lit(name) for name in conflicting_cols}
    )
    deduped_df = jaccard.drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert sorted(row.doc_id or 0 for row in deduped_df.collect()) == [0, 3, 7, 8, 9]


def test_empty_input_has_no_components(spark):
    assert jaccard.jaccard_join(documents(spark, [])).collect() == []


@pytest.mark.parametrize(("width", "threshold"), [(0, 0.8), (5, 0), (5, 1.1)])
def test_rejects_invalid_width_or_threshold(spark, width, threshold):
    with pytest.raises(ValueError):
        jaccard.jaccard_join(documents(spark, []), width, threshold)


@DETERMINISTIC_SETTINGS
@given(
    st.lists(st.none() | st.text("aAbé\x00 \n", max_size=40), min_size=2),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts, width):
    hashed = [
        set(row.tolist()) for row in shingle_sets(pa.array(texts, pa.string()), width)
    ]
    unhashed = [get_shingles(text, width) for text in texts]
    assert [len(s) for s in hashed] == [len(s) for s in unhashed]
    assert [len(s & hashed[0]) for s in hashed] == [
        len(s & unhashed[0]) for s in unhashed
    ]


@DETERMINISTIC_SETTINGS
@given(st.sets(st.integers(0, 400)), st.sets(st.integers(0, 400)), st.integers(1, 3))
def test_signature_hamming_distance_is_bounded_by_symmetric_difference(
    left, right, n_words
):
    hashes = hash_uint64(np.array([*left, *right], np.int64)).view(np.int64)
    bitmaps = jaccard.compute_signatures(
        RaggedArray.of_lengths(hashes, [len(left), len(right)]), n_words
    )
    assert np.bitwise_count(bitmaps[:, 0] ^ bitmaps[:, 1]).sum() <= len(left ^ right)
