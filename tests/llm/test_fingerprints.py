"""Test MinHash similarity estimates against exact Jaccard similarity."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from candlelake.llm.fingerprints import MinHashLayout, with_fingerprints
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    make_random_text,
    get_shingles,
)


def estimate_similarities(
    spark, layout: MinHashLayout, pairs: list[tuple]
) -> list[float]:
    left, right = col("one"), col("other")
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    fingerprints_df = pairs_df.withColumns(
        {"one": layout.fingerprint(left), "other": layout.fingerprint(right)}
    )
    return [
        row[0]
        for row in fingerprints_df.select(layout.similarity(left, right)).collect()
    ]


@pytest.mark.parametrize(
    "layout",
    [MinHashLayout(), MinHashLayout(3, 1024, 1), MinHashLayout(2, 256, 8)],
    ids=str,
)
@pytest.mark.parametrize("words", [25, 1500], ids=["mostly empty bins", "full bins"])
def test_estimates_are_unbiased_with_low_variance(spark, layout, words):
    rng = random.Random(4)
    originals = [make_random_text(rng, words) for _ in range(200)]
    pairs = [
        (text, mutate_text(rng, text, rng.randint(1, words // 10)))
        for text in originals
    ]
    shingle_pairs = [
        [get_shingles(text, layout.shingle_words) for text in pair] for pair in pairs
    ]
    exact = [len(left & right) / len(left | right) for left, right in shingle_pairs]
    errors = np.subtract(estimate_similarities(spark, layout, pairs), exact)
    assert abs(errors.mean()) < 0.01 and errors.std() < 0.045


def test_unrelated_single_shingle_texts_have_low_similarity(spark):
    pairs = [(f"left{i}", f"right{i}") for i in range(200)]
    similarities = estimate_similarities(
        spark, MinHashLayout(), [*pairs, (None, "word")]
    )
    assert min(similarities) == 0 and max(similarities) < 0.08


def test_equal_texts_have_equal_fingerprints_across_partitions(spark):
    pairs = [
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS),
        (None, " "),
        ("One  two", "one\ntwo"),
    ]
    assert set(estimate_similarities(spark, MinHashLayout(), pairs)) == {1.0}
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS * 3)).withColumn(
        "fingerprint", col("doc_id")
    )
    actual = with_fingerprints(docs.repartition(5)).drop("doc_id").distinct().collect()
    assert [len(row.fingerprint) for row in actual] == [256] * len(EDGE_CASE_TEXTS)


def test_handles_empty_input_and_null_fingerprint(spark):
    assert with_fingerprints(documents(spark, [])).collect() == []
    similarity = MinHashLayout().similarity(lit(None).cast("string"), lit("0" * 256))
    assert spark.range(1).select(similarity).first()[0] is None


@pytest.mark.parametrize("layout", [(0, 256, 4), (5, 256, 3), (5, 100, 1)])
def test_rejects_invalid_layouts(layout):
    with pytest.raises(ValueError):
        MinHashLayout(*layout)
