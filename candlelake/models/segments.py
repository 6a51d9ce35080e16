"""K-means clustering of trading hours."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    log,
    log1p,
    max_by,
    min_by,
    stddev_pop,
    timestamp_millis,
    when,
)

from candlelake.functions.clock import HOUR_MS, floor_to
from candlelake.functions.conditions import all_positive
from candlelake.functions.prices import to_price_units
from candlelake.operators.series import BLOCK, MINUTES
from candlelake.schema import MINUTE_KEY, PRICES, START
from candlelake.session import materialize

FEATURES = ("price_range", "activity", "drift")

# K-means can converge to a poor local optimum. Retry with a new seed while the fraction of
# unexplained variance exceeds this threshold, and keep the best model.
MAX_UNEXPLAINED_VARIANCE = 0.55
MAX_FIT_ATTEMPTS = 6


def hour_features(archive: DataFrame) -> DataFrame:
    """Compute the price range, trading activity and drift per symbol and hour."""
    candles = archive.where(all_positive(*PRICES) & (col("trade_count") >= 0)).select(
        *MINUTE_KEY,
        *(to_price_units(col(name)).alias(name) for name in PRICES),
        "trade_count",
    )
    return (
        MINUTES.blocks(candles)
        .groupBy(
            "symbol",
            BLOCK,
            timestamp_millis(floor_to(START, HOUR_MS)).alias("hour_start"),
        )
        .agg(
            log(F.max("high_price") / F.min("low_price")).alias("price_range"),
            log1p(avg("trade_count")).alias("activity"),
            log(max_by("close_price", START) / min_by("open_price", START)).alias(
                "drift"
            ),
        )
        .drop(BLOCK)
    )


def segment_hours(archive: DataFrame, num_segments: int = 4) -> DataFrame:
    """Return ``hour_features`` with a ``segment`` label from clustering standardized features."""
    hourly_df = materialize(hour_features(archive))
    stats = hourly_df.agg(
        count("*").alias("hours"),
        *(
            when(F.min(name) < F.max(name), array(avg(name), stddev_pop(name))).alias(
                name
            )
            for name in FEATURES
        ),
    ).first()
    z_scores = [
        (col(n) - stats[n][0]) / stats[n][1] for n in FEATURES if stats[n] is not None
    ]
    if not z_scores:
        return hourly_df.withColumn("segment", lit(0))

    features_df = hourly_df.withColumn("features", array_to_vector(array(*z_scores)))
    models = []
    for seed in range(MAX_FIT_ATTEMPTS):
        kmeans = KMeans(
            k=num_segments, predictionCol="segment", seed=seed, maxIter=300, tol=2e-3
        )
        models.append(kmeans.fit(features_df))
        if models[
            -1
        ].summary.trainingCost <= MAX_UNEXPLAINED_VARIANCE * stats.hours * len(
            z_scores
        ):
            break
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")
