"""Test NN-Descent against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from candlelake.llm import embeddings
from candlelake.llm.embeddings import Descent, find_near_duplicate_vectors
from tests.llm.texts import index_by_id, find_connected_components


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, embedding array<float>")


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    """Generate random vectors, pairs near the threshold, a tight cluster and a loose one."""
    rng = np.random.default_rng(10)
    base = rng.standard_normal((900, 32))

    def add_noise(centres: np.ndarray, count: int, stddev: float) -> np.ndarray:
        return centres + stddev * rng.standard_normal((count, 32))

    noisy = (
        add_noise(base[:300], 300, 0.28),
        add_noise(base[-1], 200, 0.05),
        add_noise(1, 150, 0.24),
    )
    return np.vstack([base, *noisy, base[:20]]).astype(np.float32)


def true_links(vectors: np.ndarray) -> dict[int, set[int]]:
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    return {
        n: set(np.flatnonzero(row).tolist()) - {n} for n, row in enumerate(adjacency)
    }


def test_full_audit_with_target_recall_one_finds_all_links(spark, monkeypatch, vectors):
    monkeypatch.setattr(embeddings, "BLOCK_VECTORS", 90)
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    result = find_near_duplicate_vectors(embeddings_df, Descent(target_recall=1))
    links = true_links(vectors)
    roots = find_connected_components(links)
    assert max(map(len, links.values())) >= 200
    assert index_by_id(result) == {
        n: (n, len(links[n]), roots[n], roots[n] == n, 1.0) for n in links
    }


def test_recovers_from_poor_initialization_and_reports_recall(
    spark, monkeypatch, vectors
):
    monkeypatch.setattr(embeddings, "SHARED_CELLS", 0.6)
    monkeypatch.setattr(embeddings, "CELL_VECTORS", 8)
    config = Descent(probes=600, pivots=6, target_recall=0.9)
    actual = index_by_id(
        find_near_duplicate_vectors(
            make_embeddings_df(spark, enumerate(vectors.tolist())), config
        )
    )
    recalls = [
        actual[n].n_links / len(links)
        for n, links in true_links(vectors).items()
        if links
    ]
    assert max(recalls) == 1 and np.mean(recalls) >= 0.9
    assert actual[0].audited_recall == pytest.approx(np.mean(recalls), abs=0.04)


def test_dense_cluster_pairs_are_counted_but_not_materialized(spark, caplog):
    rng = np.random.default_rng(11)
    cluster = 1 + 0.05 * rng.standard_normal((2000, 32))
    rows = np.vstack([cluster, cluster[:5], rng.standard_normal((500, 32))])
    with caplog.at_level("INFO", embeddings.__name__):
        actual = index_by_id(
            find_near_duplicate_vectors(
                make_embeddings_df(spark, enumerate(rows.tolist()))
            )
        )
    assert {actual[n][1:3] for n in range(2005)} == {(2004, 0)}
    assert "Pass 1: 0 links" in caplog.text


def test_raises_when_target_recall_is_not_met(spark, monkeypatch, vectors):
    monkeypatch.setattr(embeddings, "SHARED_CELLS", 0.1)
    with pytest.raises(RuntimeError, match="recall is only"):
        find_near_duplicate_vectors(
            make_embeddings_df(spark, enumerate(vectors.tolist())),
            Descent(max_passes=0),
        )


def test_invalid_vectors_have_no_links(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [1.0, math.inf]] * 2
    valid = [
        [1.0, 0.0],
        [1.0, -0.0],
        [3e38, 1e37],
        [1e-44, 0.0],
        [-1.0, 0.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [*enumerate(valid + invalid), (0, valid[0]), (None, valid[0])]
    actual = index_by_id(
        find_near_duplicate_vectors(
            make_embeddings_df(spark, rows).withColumn("vector", lit(1))
        )
    )
    expected = {n: (3, 0, n == 0) if n < 4 else (0, n, True) for n in range(18)}
    assert {n: row[1:4] for n, row in actual.items()} == expected


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(make_embeddings_df(spark, [])).collect() == []
