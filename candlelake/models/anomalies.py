"""Per-symbol anomaly detection for candles."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    col,
    covar_pop,
    greatest,
    lit,
    log,
    sqrt,
    struct,
    try_divide,
    when,
)

from candlelake.functions.conditions import all_positive
from candlelake.functions.prices import to_price_units
from candlelake.operators.series import MINUTES
from candlelake.schema import MINUTE_KEY, PRICES

FEATURES = ("move", "range", "volume", "trades")

# With four normally distributed features, 1 in 10,000 candles exceeds this Mahalanobis distance.
ANOMALY_THRESHOLD = 4.85

# Added to every variance to avoid division by zero for constant features.
VARIANCE_FLOOR = 1e-12


def candle_features(archive: DataFrame) -> DataFrame:
    """Compute approximately normally distributed features for candles with positive prices."""
    open_, high, low, close = (to_price_units(col(name)) for name in PRICES)
    return archive.where(all_positive(*PRICES)).select(
        *MINUTE_KEY,
        log(close / open_).alias("move"),
        sqrt(F.abs(log(high / low))).alias("range"),
        asinh("quote_volume").alias("volume"),
        asinh("trade_count").alias("trades"),
    )


def anomaly_scores(archive: DataFrame) -> DataFrame:
    """Score each candle by its Mahalanobis distance from the mean of its symbol.

    The distance accounts for correlation between features, so a wide range on low volume can be
    anomalous even if neither is alone. Mean and covariance are estimated in two passes; the second
    excludes the outliers of the first, which would otherwise mask smaller anomalies.
    ``main_feature`` is the feature with the largest absolute z-score.
    """
    candles = MINUTES.blocks(candle_features(archive))
    is_anomaly = col("score") > ANOMALY_THRESHOLD
    first_pass = _with_scores(candles, lit(True)).select(
        *candles.columns, is_anomaly.alias("stands_out")
    )
    scored = _with_scores(first_pass, ~col("stands_out"))
    return scored.select(
        *MINUTE_KEY, "score", is_anomaly.alias("is_anomaly"), "main_feature"
    )


def _covariance_name(left: str, right: str) -> str:
    return f"covariance_{left}_{right}"


def _deviation_name(name: str) -> str:
    return f"deviation_{name}"


def _squared_z_score(name: str) -> Column:
    variance = greatest(_covariance_name(name, name), lit(VARIANCE_FLOOR))
    return col(_deviation_name(name)) * col(_deviation_name(name)) / variance


def _with_scores(candles: DataFrame, is_inlier: Column) -> DataFrame:
    """Add ``score`` and ``main_feature``, using per-symbol statistics of ``is_inlier`` candles."""
    inliers = {name: when(is_inlier, col(name)) for name in FEATURES}
    moments = {f"mean_{name}": avg(value) for name, value in inliers.items()}
    for left, right in combinations_with_replacement(FEATURES, 2):
        floor = VARIANCE_FLOOR if left == right else 0.0
        moments[_covariance_name(left, right)] = (
            covar_pop(inliers[left], inliers[right]) + floor
        )

    feature_scores = (
        struct(_squared_z_score(n).alias("size"), lit(n).alias("name"))
        for n in FEATURES
    )
    centred = (
        MINUTES.with_totals(candles, **moments)
        .withColumns(
            {
                _deviation_name(name): col(name) - col(f"mean_{name}")
                for name in FEATURES
            }
        )
        .withColumn("main_feature", greatest(*feature_scores)["name"])
    )
    return _decorrelate(centred).withColumn(
        "score", sqrt(sum(map(_squared_z_score, FEATURES)))
    )


def _decorrelate(df: DataFrame) -> DataFrame:
    """Regress each feature out of the remaining deviations and update their covariances."""
    for next_index, pivot in enumerate(FEATURES[:-1], start=1):
        remaining, variance_col = FEATURES[next_index:], _covariance_name(pivot, pivot)
        slopes = {
            name: try_divide(_covariance_name(pivot, name), variance_col)
            for name in remaining
        }
        explained = {
            _deviation_name(name): slopes[name] * col(_deviation_name(pivot))
            for name in remaining
        }
        for left, right in combinations_with_replacement(remaining, 2):
            explained[_covariance_name(left, right)] = slopes[left] * col(
                _covariance_name(pivot, right)
            )
        df = df.withColumns(
            {name: col(name) - component for name, component in explained.items()}
        )
    return df
