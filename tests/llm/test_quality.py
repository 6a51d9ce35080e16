"""Test the ordinal regression model on held-out texts and grades sampled from a known model."""

from __future__ import annotations

import random
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from candlelake.llm import quality
from candlelake.llm.arrays import RaggedArray
from tests.llm.texts import EDGE_CASE_TEXTS, documents, make_random_text

RATED_SCHEMA = "doc_id long, text string, grade int"


def make_rated_texts(seed: int, count: int) -> list[tuple[int, str, int]]:
    """Generate synthetic rated texts: clean (5), with placeholder insults (2) and junk (1)."""
    rng = random.Random(seed)

    def make_text(grade: int) -> str:
        words = make_random_text(rng, rng.choice((30, 100, 600))).split()
        if grade == 1:
            return rng.choice(
                ["### ".join(words), " ".join(words).upper(), f"{words[0]} " * 80]
            )
        if grade == 2:
            words[::15] = rng.choices(["grump,", "Snarl", "oaf."], k=len(words[::15]))
        return " ".join(words)

    grades = rng.choices([1, 2, 5, 5], k=count)
    return [(doc_id, make_text(grade), grade) for doc_id, grade in enumerate(grades)]


@pytest.fixture(scope="module")
def model(spark) -> quality.QualityModel:
    rows = make_rated_texts(13, 900)
    train_df = spark.createDataFrame(
        [*rows, *rows[:9], (None, "a", 1), (-1, "b", None)], RATED_SCHEMA
    )
    return quality.fit_quality_model(train_df, train_df, max_examples=600)


def test_predicts_grades_for_held_out_texts(spark, model):
    held_out = spark.createDataFrame(make_rated_texts(14, 500), RATED_SCHEMA)
    predictions = quality.grade_documents(held_out, model, min_grade=5).collect()
    assert mean(row.kept == (row.grade == 5) for row in predictions) > 0.98
    assert mean(abs(row.expected_grade - row.grade) < 0.5 for row in predictions) > 0.95
    selected = quality.select_documents(held_out, model, min_grade=5)
    assert selected.collect() == [row[:3] for row in predictions if row.kept]


def test_tail_probabilities_are_non_increasing_in_grade(spark, model):
    tail_probs = [
        model.tail_probability(col("id") * 9.0, grade) for grade in (0, 1, 2, 3, 5, 6)
    ]
    for row in spark.range(-100, 100).select(*tail_probs).collect():
        assert 1 == row[0] == row[1] >= row[2] >= row[3] == row[4] >= row[5] == 0


def test_fit_recovers_known_parameters():
    rng = np.random.default_rng(15)
    features = rng.random((6000, 3))
    weights = [3.0, -2.0, 0.0]
    thresholds = [-1.0, 0.5, 2.5]
    levels = np.searchsorted(thresholds, features @ weights + rng.logistic(size=6000))
    fitted = quality._fit_ordinal_regression(
        RaggedArray.ranges(np.full(6000, 3)), features.ravel(), levels, 3, 0.02
    )
    assert np.concatenate(fitted) == pytest.approx(weights + thresholds, abs=0.25)


def test_edge_case_texts_are_graded_independently(spark, model):
    docs = documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    docs = docs.withColumns(
        {"kept": lit("replaced"), "expected_grade": lit("replaced")}
    )
    grades = [
        row.expected_grade for row in quality.grade_documents(docs, model, 5).collect()
    ]
    assert grades == grades[: len(EDGE_CASE_TEXTS)] * 2 and grades[:3] == [1, 1, 1]
    assert all(1 <= grade <= 5 for grade in grades)
    assert quality.grade_documents(documents(spark, []), model, 5).collect() == []


@pytest.mark.parametrize(
    ("rows", "expected"), [([], None), ([(1, None, 5), (2, "b", 5)], 5)]
)
def test_empty_or_single_class_training_set_keeps_all_documents(spark, rows, expected):
    train_df = spark.createDataFrame(rows, RATED_SCHEMA)
    model = quality.fit_quality_model(train_df, train_df)
    predictions = quality.grade_documents(documents(spark, [(7, "c")]), model, 5)
    assert predictions.collect() == [(7, "c", expected, 1.0, True)]
