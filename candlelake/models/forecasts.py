"""One-minute-ahead forecasts using a chronological train/test split.

One model is shared by all symbols. Features use only candles that start before the target candle.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    lag,
    lit,
    log1p,
    signum,
    tanh,
    try_divide,
    zeroifnull,
)

from candlelake.functions.clock import MINUTE_MS
from candlelake.functions.conditions import all_positive
from candlelake.functions.prices import safe_divide
from candlelake.operators.series import MINUTES
from candlelake.schema import MINUTE_KEY, PRICES, START
from candlelake.session import cached

TRAIN_FRACTION = Fraction(7, 10)
TURNOVER_MINUTES = (1, 5, 20, 120)
PRESSURE_MINUTES = (1, 5)


def find_split_time(
    candles: DataFrame, train_fraction: Fraction = TRAIN_FRACTION
) -> int:
    """Return the start of the test period, ``train_fraction`` of the way through the history."""
    min_start, max_start = candles.agg(F.min(START), F.max(START)).first()
    return (
        0
        if min_start is None
        else min_start + math.ceil(train_fraction * (max_start - min_start))
    )


def _split(candles: DataFrame, lookbacks: tuple[int, ...]) -> tuple[Column, Column]:
    """Return predicates for the training period and for the test period plus its lookback."""
    split_time = find_split_time(candles)
    return (
        col(START) < split_time,
        col(START) >= split_time - max(lookbacks) * MINUTE_MS,
    )


def _rolling_mean(col_name: str, minutes: int) -> Column:
    """Compute the mean over the preceding ``minutes`` from the difference of two running sums."""

    def rolling_sum(value: Column) -> Column:
        sum_before_row, sum_before_window = (
            F.sum(value).over(
                MINUTES.window.rangeBetween(Window.unboundedPreceding, -offset_ms - 1)
            )
            for offset_ms in (0, minutes * MINUTE_MS)
        )
        return sum_before_row - zeroifnull(sum_before_window)

    if minutes == 1:
        return lag(col_name).over(MINUTES.window)
    return try_divide(rolling_sum(col(col_name)), rolling_sum(lit(1)))


def _build_examples(
    candles: DataFrame, input_cols: tuple[str, ...], lookbacks: tuple[int, ...]
) -> DataFrame:
    """Return candles with no preceding gap, with rolling means of ``input_cols`` as ``inputs``."""
    is_consecutive = lag(START).over(MINUTES.window) == col(START) - MINUTE_MS
    inputs = array(
        *(_rolling_mean(name, minutes) for name in input_cols for minutes in lookbacks)
    )
    return (
        MINUTES.blocks(candles, before=max(lookbacks) * MINUTE_MS)
        .withColumns({"follows": is_consecutive, "inputs": inputs})
        .where(MINUTES.is_own & col("follows"))
        .withColumn("features", array_to_vector("inputs"))
    )


def forecast_turnover(archive: DataFrame) -> DataFrame:
    """Forecast ln(1 + turnover) by linear regression on its rolling means.

    ``baseline`` is the naive forecast for comparison: the previous minute's value.
    """
    candles = archive.where(
        all_positive("close_price") & (col("quote_volume") >= 0)
    ).select(*MINUTE_KEY, log1p("quote_volume").alias("actual"))
    is_train, is_test_or_lookback = _split(candles, TURNOVER_MINUTES)
    test_df = _build_examples(
        candles.where(is_test_or_lookback), ("actual",), TURNOVER_MINUTES
    ).where(~is_train)
    baseline = col("inputs")[0]
    train_examples = _build_examples(
        candles.where(is_train), ("actual",), TURNOVER_MINUTES
    )
    with cached(train_examples.select("features", "actual")) as train_df:
        min_label, max_label = train_df.agg(F.min("actual"), F.max("actual")).first()
        if min_label == max_label:
            forecasts = test_df.withColumn("predicted", baseline)
        else:
            estimator = LinearRegression(
                labelCol="actual",
                predictionCol="predicted",
                solver="normal",
                regParam=1e-6,
            )
            forecasts = estimator.fit(train_df).transform(test_df)
    return forecasts.select(
        *MINUTE_KEY, "actual", baseline.alias("baseline"), "predicted"
    )


def classify_direction(archive: DataFrame) -> DataFrame:
    """Predict the probability that a non-flat candle closes above its open, by logistic regression.

    The features are recent buying pressure, direction, and the close's position within the range.
    """
    open_, high, low, close = map(col, PRICES)

    def centre_ratio(ratio: Column) -> Column:
        return coalesce(tanh(2 * ratio - 1), lit(0.0))

    signals = {
        "pressure": centre_ratio(
            safe_divide(col("taker_buy_base_volume"), col("base_volume"))
        ),
        "direction": signum(close - open_),
        "strength": centre_ratio(safe_divide(close - low, high - low)),
    }
    candles = (
        archive.where(all_positive(*PRICES))
        .withColumns(signals)
        .select(*MINUTE_KEY, *signals)
    )

    def build_labelled_examples(df: DataFrame) -> DataFrame:
        examples = _build_examples(df, tuple(signals), PRESSURE_MINUTES).where(
            "direction != 0"
        )
        return examples.withColumn("went_up", col("direction") > 0)

    is_train, is_test_or_lookback = _split(candles, PRESSURE_MINUTES)
    test_df = build_labelled_examples(candles.where(is_test_or_lookback)).where(
        ~is_train
    )
    label = col("went_up").cast("double").alias("label")
    with cached(
        build_labelled_examples(candles.where(is_train)).select("features", label)
    ) as train_df:
        example_count, positive_count = train_df.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        if positive_count in (0, example_count):
            probability = lit((positive_count + 1) / (example_count + 2))
        else:
            probability = _predict_probability(
                LogisticRegression(regParam=1e-3, tol=1e-4).fit(train_df)
            )
    return test_df.select(*MINUTE_KEY, "went_up", probability.alias("probability"))


def _predict_probability(model: LogisticRegressionModel) -> Column:
    """Compute the positive-class probability directly from ``inputs`` and the model coefficients.

    ``transform`` would send the model to the tasks along with its training summary, which holds the
    session. A session cannot be serialized once an ``Observation`` has been used in it.
    """
    weights = enumerate(model.coefficients.toArray().tolist())
    margin = (
        sum(col("inputs")[index] * weight for index, weight in weights)
        + model.intercept
    )
    return 1 - 1 / (1 + exp(margin))
