"""Grade document quality with ordinal regression on hashed text features.

Uses the cumulative link (proportional odds) model (McCullagh, 1980). A single weight vector scores
each text, and ordered thresholds map the score to grades:
``P(grade >= g) = sigmoid(score - threshold[g])``.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, lit, when, xxhash64

from candlelake.llm.arrays import RaggedArray, map_texts, hash_uint64
from candlelake.llm.shingles import build_fold_table, encode_utf8, word_hashes

NUM_WORD_FEATURES = 2**20
STEM_BYTES = 6
NON_LETTER_FOLD_TABLE = build_fold_table(
    string.whitespace + string.punctuation + string.digits
)
BYTE_CLASSES = (string.ascii_uppercase, string.digits, " ", "\n", *string.punctuation)
NUM_FEATURES = NUM_WORD_FEATURES + len(BYTE_CLASSES) + 2

# Added to the byte or word count in each ratio's denominator to reduce noise in short texts.
LENGTH_SMOOTHING = 20

FEATURES_SCHEMA = "struct<slots: array<int>, values: array<float>>"
FIT_STEPS = 600
EXAMPLE_BATCH_SIZE = 500


@dataclass(frozen=True)
class QualityModel:
    """Sparse weights at feature indices ``slots``, with thresholds between adjacent ``grades``."""

    grades: np.ndarray
    thresholds: np.ndarray
    slots: np.ndarray
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the weighted sum of a text's features, or ``-inf`` for null or blank text."""
        dense_weights = np.zeros(NUM_FEATURES, np.float32)
        dense_weights[self.slots] = self.weights

        def score_batch(texts: pa.Array) -> pa.Array:
            indices, values = _extract_features(texts)
            return pa.array(
                np.bincount(
                    indices.owners(), dense_weights[indices.values] * values, len(texts)
                )
            )

        return when(
            text.rlike(r"\S"), map_texts(score_batch, "double", text)
        ).otherwise(-np.inf)

    def tail_probability(self, score: Column, grade: float) -> Column:
        """Return the probability of ``grade`` or higher."""
        num_lower_grades = int(np.searchsorted(self.grades, grade))
        if not 0 < num_lower_grades < len(self.grades):
            return lit(float(num_lower_grades == 0))
        return 1 / (1 + exp(float(self.thresholds[num_lower_grades - 1]) - score))

    def expected_grade(self, score: Column) -> Column:
        increments = zip(np.diff(self.grades, prepend=0).tolist(), self.grades)
        terms = [
            increment * self.tail_probability(score, grade)
            for increment, grade in increments
        ]
        return sum(terms) if terms else lit(None).cast("double")


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 8_000,
    max_weights: int = 2_000,
    penalty: float = 0.02,
) -> QualityModel:
    """Fit a model to ``ratings``, which map ``doc_id`` to a numeric ``grade`` (higher is better).

    Trains on a pseudorandom sample of up to ``max_examples`` rated documents, using the
    ``max_weights`` features most strongly associated with the grade. ``penalty`` is the L1
    regularization strength.

    Ratings that contain nulls or refer to unknown documents are ignored. If a document has several
    ratings, the lowest is used. With fewer than two distinct grades, all weights are 0.
    """
    non_null_ratings = ratings.select("doc_id", col("grade").cast("double")).dropna()
    matched_ratings = non_null_ratings.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    min_grades = matched_ratings.groupBy("doc_id").agg(F.min("grade").alias("grade"))
    sample = broadcast(min_grades.orderBy(xxhash64("doc_id")).limit(max_examples))
    texts = docs.select("doc_id", "text").join(sample, "doc_id")
    deduplicated = texts.groupBy("doc_id", "grade").agg(F.max("text").alias("text"))
    featurized = deduplicated.withColumn(
        "features", map_texts(_extract_arrow_features, FEATURES_SCHEMA, col("text"))
    )
    examples = featurized.select("doc_id", "grade", "features.*").toArrow()

    grades = np.unique(examples["grade"].to_numpy())
    if len(grades) < 2:
        return QualityModel(grades, np.zeros(0), np.zeros(0, np.int64), np.zeros(0))
    selected_features = _select_top_features(examples, grades, max_weights)
    projected = (
        _project_features(batch, selected_features)
        for batch in examples.to_batches(EXAMPLE_BATCH_SIZE)
    )
    (examples,) = (
        pa.Table.from_batches(projected).sort_by("doc_id").combine_chunks().to_batches()
    )
    pa.default_memory_pool().release_unused()
    levels = np.searchsorted(grades, examples["grade"].to_numpy())
    weights, thresholds = _fit_ordinal_regression(
        *_to_sparse_rows(examples), levels, len(selected_features), penalty
    )
    return QualityModel(
        grades, thresholds, selected_features[weights != 0], weights[weights != 0]
    )


def grade_documents(
    docs: DataFrame, model: QualityModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Add ``expected_grade``, the ``tail_probability`` of ``min_grade`` or higher, and ``kept``.

    Scores the full text of every row without a shuffle. Null or blank text gets the lowest grade.
    A model trained on no ratings keeps every row, with a null expected grade.
    """
    # Store the intermediate score in an output column to avoid a column name collision.
    scored = docs.withColumn("expected_grade", model.score(col("text")))
    score = col("expected_grade")
    grade = model.expected_grade(score)
    tail_prob = model.tail_probability(score, min_grade)
    graded = scored.withColumns(
        {"expected_grade": grade, "tail_probability": tail_prob}
    )
    return graded.withColumn("kept", col("tail_probability") >= min_probability)


def select_documents(
    docs: DataFrame, model: QualityModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Filter to the rows that :func:`grade_documents` marks as kept, without adding columns."""
    tail_prob = model.tail_probability(model.score(col("text")), min_grade)
    return docs.where(tail_prob >= min_probability)


def _extract_features(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Return the sparse feature indices and values for each text.

    Words and their stems (shared by inflected forms) are mapped to indices by feature hashing. The
    remaining indices hold byte class and repetition statistics. Each value is the square root of a
    relative frequency, which normalizes for text length.
    """
    words = word_hashes(texts, NON_LETTER_FOLD_TABLE)
    word_counts = words.lengths + LENGTH_SMOOTHING
    stems = hash_uint64(word_hashes(texts, NON_LETTER_FOLD_TABLE, STEM_BYTES).values)
    hashed = np.column_stack([words.values, stems]).astype(np.int32) & (
        NUM_WORD_FEATURES - 1
    )
    indices, counts = RaggedArray(hashed.ravel(), 2 * words.offsets).tally()
    stats = np.column_stack(
        [_byte_class_ratios(texts), _count_repeats(words) / word_counts[:, None]]
    )

    row_ends = np.repeat(indices.offsets[1:], stats.shape[1])
    stat_indices = np.tile(NUM_WORD_FEATURES + np.arange(stats.shape[1]), len(texts))
    ratios = np.insert(counts / word_counts[indices.owners()], row_ends, stats.ravel())
    all_indices = np.insert(indices.values, row_ends, stat_indices)
    return RaggedArray.of_lengths(
        all_indices, indices.lengths + stats.shape[1]
    ), np.sqrt(ratios)


def _byte_class_ratios(texts: pa.Array) -> np.ndarray:
    class_mask = np.zeros((256, len(BYTE_CLASSES)))
    for column, chars in enumerate(BYTE_CLASSES):
        class_mask[list(chars.encode()), column] = 1
    counts = np.zeros((len(texts), 256))
    for row, text in enumerate(encode_utf8(texts)):
        counts[row] = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return counts @ class_mask / (counts.sum(axis=1, keepdims=True) + LENGTH_SMOOTHING)


def _count_repeats(words: RaggedArray) -> np.ndarray:
    """Count the consecutive duplicate words and the repeated bigrams in each text."""
    previous = np.append(np.uint64(0), words.values)
    previous[words.offsets] = 0
    bigrams = RaggedArray(hash_uint64(words.values, previous[:-1]), words.offsets)
    consecutive_repeats = words.where(words.values == previous[:-1]).lengths
    return np.column_stack(
        [consecutive_repeats, words.lengths - bigrams.tally()[0].lengths]
    )


def _extract_arrow_features(texts: pa.Array) -> pa.Array:
    indices, values = _extract_features(texts)
    fields = [
        indices.to_arrow(),
        RaggedArray(values.astype(np.float32), indices.offsets).to_arrow(),
    ]
    return pa.StructArray.from_arrays(fields, ["slots", "values"])


def _to_sparse_rows(examples: pa.RecordBatch) -> tuple[RaggedArray, np.ndarray]:
    return (
        RaggedArray.from_arrow(examples["slots"]),
        RaggedArray.from_arrow(examples["values"]).values,
    )


def _select_top_features(
    examples: pa.Table, grades: np.ndarray, top_k: int
) -> np.ndarray:
    """Return the sorted indices of the top features by score test statistic at any threshold."""
    sums = np.zeros((len(grades), NUM_FEATURES))
    sum_squares = np.zeros(NUM_FEATURES)
    for batch in examples.to_batches(EXAMPLE_BATCH_SIZE):
        indices, values = _to_sparse_rows(batch)
        levels = np.searchsorted(grades, batch["grade"].to_numpy())
        np.add.at(
            sums, (levels[indices.owners()], indices.values), values.astype(float)
        )
        np.add.at(sum_squares, indices.values, values.astype(float) ** 2)

    observed = np.flatnonzero(sum_squares)
    total = sums.sum(axis=0)[observed]
    test_statistic = np.zeros(len(observed))
    centered_norm = np.sqrt(
        (sum_squares[observed] - total**2 / len(examples)).clip(1e-6)
    )
    for level in range(1, len(grades)):
        is_positive = examples["grade"].to_numpy() >= grades[level]
        deviation = sums[level:].sum(axis=0)[observed] - is_positive.mean() * total
        test_statistic = np.maximum(
            test_statistic, np.abs(deviation) / (centered_norm * is_positive.std())
        )
    return np.sort(observed[np.argsort(-test_statistic, kind="stable")[:top_k]])


def _project_features(
    examples: pa.RecordBatch, selected_features: np.ndarray
) -> pa.RecordBatch:
    """Keep only ``selected_features`` in each example and reindex them from 0."""
    indices, values = _to_sparse_rows(examples)
    is_selected = np.isin(indices.values, selected_features)
    filtered = indices.where(is_selected)
    new_indices = RaggedArray(
        np.searchsorted(selected_features, filtered.values), filtered.offsets
    ).to_arrow()
    new_values = RaggedArray(values[is_selected], filtered.offsets).to_arrow()
    return pa.record_batch(
        [*examples.columns[:2], new_indices, new_values], examples.schema.names
    )


def _fit_ordinal_regression(
    indices: RaggedArray,
    values: np.ndarray,
    levels: np.ndarray,
    num_features: int,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and thresholds by L1-penalized maximum likelihood, using proximal Adam.

    The parameters are the weights, the first threshold and the gaps between consecutive thresholds.
    Gaps are constrained to be positive so that the thresholds stay ordered.
    """
    row_indices = indices.owners()
    num_thresholds = levels.max()
    cdf = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    gaps = np.diff(np.log(cdf / (1 - cdf)), prepend=0)
    parameters = np.concatenate([np.zeros(num_features), gaps])
    weights = parameters[:num_features]
    gaps = parameters[num_features:]
    first_moment = np.zeros(len(parameters))
    second_moment = np.zeros(len(parameters))

    for step in range(1, FIT_STEPS + 1):
        scores = np.bincount(row_indices, weights[indices.values] * values, len(levels))
        bounds = np.concatenate([[-np.inf], np.cumsum(gaps), [np.inf]])
        # The likelihood of a level is sigmoid(upper) * sigmoid(-lower) * (1 - exp(lower - upper)).
        prob_above = 0.5 + 0.5 * np.tanh((scores - bounds[levels + 1]) / 2)
        prob_below = 0.5 + 0.5 * np.tanh((bounds[levels] - scores) / 2)
        weight_grad = np.bincount(
            indices.values,
            (prob_above - prob_below)[row_indices] * values,
            num_features,
        )
        threshold_grad = (
            np.bincount(levels, prob_below)[1:] - np.bincount(levels, prob_above)[:-1]
        )
        gap_grad = np.cumsum(threshold_grad[::-1])[::-1]
        gap_grad[1:] -= np.bincount(levels)[1:num_thresholds] / np.expm1(
            gaps[1:].clip(max=50)
        )

        gradient = np.concatenate([weight_grad, gap_grad])
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        step_size = (1 - step / FIT_STEPS) / (
            np.sqrt(second_moment / (1 - 0.95**step)) + penalty + 1e-9
        )
        parameters -= step_size * first_moment
        weights -= weights.clip(
            -step_size[:num_features] * penalty, step_size[:num_features] * penalty
        )
        gaps[1:] = gaps[1:].clip(1e-2)
    return weights, np.cumsum(gaps)
