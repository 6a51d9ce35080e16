"""Per-symbol HAR-style model that forecasts the next absolute return, based on Corsi (2009)."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    lag,
    max_by,
    row_number,
    sqrt,
    try_divide,
    when,
)

from candlelake.operators.returns import minute_returns
from candlelake.operators.series import BLOCK, MINUTES
from candlelake.schema import MINUTE_KEY, START

# Each feature is the rolling mean of this many preceding absolute returns.
FEATURE_WINDOWS = {"short": 5, "long": 30}
MIN_EXAMPLES = 20

# Relative tolerances below which a variance or determinant is treated as floating-point noise.
_VARIANCE_TOLERANCE = 1e-24
_COLLINEARITY_TOLERANCE = 1e-12


def fit_volatility_model(archive: DataFrame) -> DataFrame:
    """Regress each absolute minute return on the means of the previous 5 and the previous 30.

    With two features, least squares needs only means and covariances, so a single aggregation fits
    all symbols. The fit is null where the solution is not unique.
    """

    def weighted_sum(suffix: str) -> Column:
        return sum(
            col(f"{name}_weight") * col(f"{name}_{suffix}") for name in FEATURE_WINDOWS
        )

    intercept = col("target_mean") - weighted_sum("mean")
    weights = _solve_coefficients()
    return (
        _compute_moments(_build_examples(archive))
        .where(col("example_count") >= MIN_EXAMPLES)
        .withColumns(weights)
        .select(
            "symbol",
            "example_count",
            intercept.alias("intercept"),
            *weights,
            sqrt(F.abs(col("target_target") - weighted_sum("target"))).alias("rmse"),
            (intercept + weighted_sum("now")).alias("next_size"),
        )
    )


def _build_examples(archive: DataFrame) -> DataFrame:
    """Compute rolling means per return and, given enough history, a target and lagged features."""
    window = MINUTES.window
    lookback = max(FEATURE_WINDOWS.values())
    abs_returns_df = minute_returns(archive).select(
        *MINUTE_KEY, BLOCK, F.abs("log_return").alias("size")
    )
    rolling_means = {
        f"{name}_now": avg("size").over(window.rowsBetween(1 - window_size, 0))
        for name, window_size in FEATURE_WINDOWS.items()
    }
    has_history = row_number().over(window) > lookback
    features = {
        name: when(has_history, lag(f"{name}_now").over(window))
        for name in FEATURE_WINDOWS
    }
    return (
        MINUTES.gather(abs_returns_df, earlier=lookback)
        .withColumns(rolling_means)
        .withColumns({"target": when(has_history, col("size")), **features})
        .where(MINUTES.is_own)
    )


def _compute_moments(examples_df: DataFrame) -> DataFrame:
    """Compute per-symbol means (``x_mean``), covariances (``x_y``) and latest inputs (``x_now``)."""
    variables = (*FEATURE_WINDOWS, "target")
    pairs = combinations_with_replacement(variables, 2)
    return examples_df.groupBy("symbol").agg(
        count("target").alias("example_count"),
        *(avg(name).alias(f"{name}_mean") for name in variables),
        *(covar_pop(left, right).alias(f"{left}_{right}") for left, right in pairs),
        *(
            max_by(f"{name}_now", START).alias(f"{name}_now")
            for name in FEATURE_WINDOWS
        ),
    )


def _solve_coefficients() -> dict[str, Column]:
    """Solve the normal equations by Cramer's rule, giving nulls if the solution is not unique."""
    short_var = col("short_short")
    long_var = col("long_long")
    feature_cov = col("short_long")
    short_target_cov = col("short_target")
    long_target_cov = col("long_target")
    determinant = short_var * long_var - feature_cov * feature_cov
    has_unique_solution = (
        (determinant > _COLLINEARITY_TOLERANCE * short_var * long_var)
        & (short_var > _VARIANCE_TOLERANCE * col("short_mean") ** 2)
        & (long_var > _VARIANCE_TOLERANCE * col("long_mean") ** 2)
    )
    divisor = when(has_unique_solution, determinant)
    return {
        "short_weight": try_divide(
            long_var * short_target_cov - feature_cov * long_target_cov, divisor
        ),
        "long_weight": try_divide(
            short_var * long_target_cov - feature_cov * short_target_cov, divisor
        ),
    }
