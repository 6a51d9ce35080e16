"""Tests for models against reference implementations, held-out data and synthetic patterns."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from candlelake.models import (
    anomalies,
    factors,
    forecasts,
    regimes,
    segments,
    volatility,
)
from candlelake.plans import learning
from candlelake.plans.shared_sql import (
    BUCKET_RETURNS_SQL,
    CLOSES_SQL,
    MINUTE_RETURNS_SQL,
    PRICED_CANDLES_SQL,
)
from candlelake.schema import ARCHIVE, MINUTE_KEY, PRICES, START, VOLUME, VOLUMES
from candlelake.sources.datasets import load
from tests.compare import assert_same_rows, run_sql
from tests.rows import candle, make_df, ms, values

KEY_COLUMNS = list(MINUTE_KEY)


def _load_candles(data_dir: str, sql: str) -> pd.DataFrame:
    candles = (
        run_sql(data_dir, sql).to_pandas().sort_values(KEY_COLUMNS, ignore_index=True)
    )
    return candles.astype(dict.fromkeys((*PRICES, *VOLUMES), float))


def _is_held_out(candles: pd.DataFrame) -> pd.Series:
    elapsed = candles[START] - candles[START].min()
    return (10 * elapsed >= 7 * elapsed.max()) & (
        candles.groupby("symbol")[START].diff() == 60_000
    )


def _make_random_walk(spark, stddevs: dict[str, np.ndarray]):
    """Generate a random walk per symbol with the given per-step log-return standard deviations."""
    rng = np.random.default_rng(0)
    closes = {
        s: 100 * np.exp(np.cumsum(rng.normal(0, scale))) for s, scale in stddevs.items()
    }
    rows = (
        candle(n, round(c, 6), s)
        for s in closes
        for n, c in enumerate(closes[s].tolist())
    )
    return make_df(spark, ARCHIVE, rows)


def test_turnover_forecast_beats_naive_baseline_on_held_out_data(spark, any_dir):
    candles = _load_candles(any_dir, f"{CLOSES_SQL} AND quote_volume >= 0")
    target = np.log1p(candles.quote_volume)
    held_out = _is_held_out(candles)
    result = (
        learning.volume_forecast(spark, any_dir).toPandas().sort_values(KEY_COLUMNS)
    )
    assert (
        result[KEY_COLUMNS].values.tolist()
        == candles[held_out][KEY_COLUMNS].values.tolist()
    )
    np.testing.assert_allclose(result.actual, target[held_out])
    np.testing.assert_allclose(result.baseline, target.shift()[held_out])
    model_error, baseline_error = (
        np.linalg.norm(result[n] - result.actual) for n in ("predicted", "baseline")
    )
    assert model_error <= 0.95 * baseline_error


def test_direction_classifier_scores_every_held_out_price_move(spark, any_dir):
    candles = _load_candles(any_dir, PRICED_CANDLES_SQL).eval(
        "went_up = close_price > open_price"
    )
    moves = candles[_is_held_out(candles) & (candles.close_price != candles.open_price)]
    result = (
        learning.direction_classifier(spark, any_dir)
        .toPandas()
        .sort_values(KEY_COLUMNS)
    )
    assert (
        result[[*KEY_COLUMNS, "went_up"]].values.tolist()
        == moves[[*KEY_COLUMNS, "went_up"]].values.tolist()
    )
    assert result.probability.between(0, 1).all()


def test_direction_classifier_works_after_session_uses_observation(spark):
    observation = Observation()
    spark.range(3).observe(observation, F.count("*").alias("rows")).collect()
    assert observation.get == {"rows": 3}
    alternating_candles = [candle(n, 9 + n % 2 * 2, open_price=10) for n in range(101)]
    result = forecasts.classify_direction(
        make_df(spark, ARCHIVE, alternating_candles)
    ).collect()
    assert len(result) == 31
    assert all(abs(row.probability - row.went_up) < 0.1 for row in result)


@pytest.mark.dataset
def test_direction_classifier_auc_beats_chance_on_held_out_data(spark, data_dir):
    result = learning.direction_classifier(spark, data_dir).toPandas()
    positives = result.went_up.sum()
    negatives = (~result.went_up).sum()
    u_statistic = (
        result.probability.rank()[result.went_up].sum()
        - positives * (positives + 1) / 2
    )
    assert u_statistic / (positives * negatives) >= 0.53


@pytest.mark.parametrize(
    ("model", "output"),
    [
        (forecasts.forecast_turnover, "predicted"),
        (forecasts.classify_direction, "probability"),
    ],
)
def test_forecast_has_no_leakage_from_current_or_future_candles(
    spark, odd_dir, model, output
):
    archive = load(spark, odd_dir, "candle_archive")
    cutoff_ms = archive.agg(F.max(START)).first()[0] - 40 * 60_000
    multiplier = when(col(START) >= cutoff_ms, 3).otherwise(1)
    columns = ("quote_volume", "taker_buy_base_volume")
    perturbed = archive.withColumns(
        {name: (col(name) * multiplier).cast(VOLUME) for name in columns}
    )
    before, after = (
        model(df).where(col(START) <= cutoff_ms) for df in (archive, perturbed)
    )
    assert_same_rows(
        after.select(*KEY_COLUMNS, output), before.select(*KEY_COLUMNS, output)
    )


def test_volatility_model_matches_numpy_least_squares(spark, any_dir):
    expected = {}
    for symbol, returns in (
        _load_candles(any_dir, MINUTE_RETURNS_SQL).groupby("symbol").log_return
    ):
        abs_returns = returns.abs()
        means = (abs_returns.rolling(window).mean() for window in (5, 30))
        features = np.column_stack([np.ones(len(abs_returns)), *means])
        targets = abs_returns.to_numpy()[30:]
        if len(targets) >= 20:
            weights, _, rank, _ = np.linalg.lstsq(features[29:-1], targets)
            rmse = np.sqrt(np.mean((features[29:-1] @ weights - targets) ** 2))
            fit = pytest.approx([*weights, rmse, features[-1] @ weights], rel=1e-7)
            expected[symbol] = (len(targets), fit if rank == 3 else [None] * 5)
    rows = learning.volatility_model(spark, any_dir).collect()
    assert {symbol: (count, fit) for symbol, count, *fit in rows} == expected


def test_volatility_fit_is_null_for_constant_absolute_returns(spark):
    alternating_candles = make_df(
        spark, ARCHIVE, [candle(n, 3 + n % 2 * 4) for n in range(-30, 40)]
    )
    assert values(
        volatility.fit_volatility_model(alternating_candles), "example_count", "rmse"
    ) == [(39, None)]


def test_segments_are_compact_and_assigned_by_nearest_centroid(spark, any_dir):
    candles = _load_candles(any_dir, PRICED_CANDLES_SQL)
    hourly_groups = candles.groupby(["symbol", candles[START] // 3_600_000])
    features = np.column_stack(
        [
            np.log(hourly_groups.high_price.max() / hourly_groups.low_price.min()),
            np.log1p(hourly_groups.trade_count.mean()),
            np.log(hourly_groups.close_price.last() / hourly_groups.open_price.first()),
        ]
    )
    result = learning.trading_hour_segments(spark, any_dir).toPandas()
    result = result.sort_values(["symbol", "hour_start"])
    np.testing.assert_allclose(result[list(segments.FEATURES)], features, atol=1e-12)

    points = (features - features.mean(0)) / features.std(0)
    labels = result.segment.to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.stack([points[labels == label].mean(0) for label in range(4)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.98
    assert ((points - centroids[labels]) ** 2).sum() <= 0.65 * (points**2).sum()


def test_identical_hours_form_single_segment(spark):
    archive = make_df(spark, ARCHIVE, [candle(60 * n) for n in range(5)])
    assert values(segments.segment_hours(archive), "segment") == [0] * 5


def _assert_principal_components(result, returns: pd.DataFrame) -> None:
    covariance = returns.sort_index(axis=1).fillna(0).cov().to_numpy()
    eigenvalues = np.linalg.eigvalsh(covariance)[::-1][:3]
    components = result.toPandas()
    loadings = components.pivot(
        index="symbol", columns="factor_no", values="loading"
    ).to_numpy()
    explained_variance_ratios = components.groupby("factor_no").explained_share.first()
    np.testing.assert_allclose(
        explained_variance_ratios, eigenvalues / covariance.trace(), rtol=1e-6
    )
    np.testing.assert_allclose(loadings.T @ loadings, np.eye(3), atol=1e-3)
    residual_norms = np.linalg.norm(
        covariance @ loadings - loadings * eigenvalues, axis=0
    )
    assert (residual_norms <= 1e-3 * eigenvalues).all()


def test_factors_match_leading_eigenvectors(spark, any_dir):
    returns = run_sql(any_dir, BUCKET_RETURNS_SQL).to_pandas()
    matrix = returns.pivot(index="bucket", columns="symbol", values="log_return")
    _assert_principal_components(learning.return_factors(spark, any_dir), matrix)


def test_factors_converge_when_symbols_span_multiple_tiles(spark):
    rng = np.random.default_rng(1)
    signal = rng.normal(size=(90, 3)) @ rng.normal(size=(3, 200))
    log_returns = (signal + rng.normal(size=signal.shape)) / 1000
    closes = pd.DataFrame(100 * np.exp(log_returns.cumsum(0))).round(6).add_prefix("S")
    rows = (
        candle(5 * n, close, symbol) for (n, symbol), close in closes.stack().items()
    )
    result = factors.compute_return_factors(
        make_df(spark, ARCHIVE, rows), tile_symbols=50
    )
    _assert_principal_components(result, np.log(closes).diff().dropna())


def test_perfectly_correlated_symbols_yield_single_factor(spark):
    rows = [
        candle(5 * n, close, symbol)
        for symbol in "AB"
        for n, close in enumerate([1, 2, 3, 2])
    ]
    result = factors.compute_return_factors(make_df(spark, ARCHIVE, rows))
    actual = values(result, "factor_no", "explained_share", "loading")
    assert actual == [pytest.approx((1, 1, 0.5**0.5))] * 2


def test_anomaly_scores_match_numpy_reference(spark, any_dir):
    def compute_mahalanobis(features: np.ndarray, reference: np.ndarray) -> np.ndarray:
        covariance = np.cov(reference.T, bias=True) + anomalies.VARIANCE_FLOOR * np.eye(
            4
        )
        deviations = features - reference.mean(0)
        return np.sqrt(
            (deviations * np.linalg.solve(covariance, deviations.T).T).sum(1)
        )

    expected = []
    for _, rows in _load_candles(any_dir, PRICED_CANDLES_SQL).groupby("symbol"):
        close_open_ratio = rows.close_price / rows.open_price
        high_low_ratio = rows.high_price / rows.low_price
        activity = np.arcsinh(rows[["quote_volume", "trade_count"]])
        features = np.column_stack(
            [np.log(close_open_ratio), np.sqrt(abs(np.log(high_low_ratio))), activity]
        )
        is_inlier = (
            compute_mahalanobis(features, features) <= anomalies.ANOMALY_THRESHOLD
        )
        expected.extend(compute_mahalanobis(features, features[is_inlier]))
    result = (
        learning.candle_anomaly_scores(spark, any_dir)
        .toPandas()
        .sort_values(KEY_COLUMNS)
    )
    np.testing.assert_allclose(result.score, expected, rtol=1e-6, atol=1e-6)


def test_detects_injected_high_volatility_period_across_block_boundaries(spark):
    stddevs = np.repeat([0.001, 0.005, 0.001], [1000, 600, 800])
    periods = regimes.volatility_regimes(
        _make_random_walk(spark, {"A": stddevs, "B": 10 * stddevs})
    )
    for symbol in "AB":
        symbol_periods = values(
            periods.where(periods.symbol == symbol), "period_start_ms", "regime"
        )
        assert [regime for _, regime in symbol_periods] == ["calm", "turbulent", "calm"]
        starts = [start for start, _ in symbol_periods]
        assert starts == pytest.approx(
            [ms(1), ms(1000), ms(1600)], rel=0, abs=10 * 60_000
        )


def test_sparse_symbol_regimes_match_full_series_viterbi_decoding(spark):
    rng = np.random.default_rng(2)
    returns = rng.normal(0, np.repeat([0.001, 0.003, 0.001, 0.003], 30))
    returns[10] = 0.05
    # Space the returns hours apart so that each falls in a separate block.
    closes = np.round(100 * np.exp(returns), 8)
    rows = [candle(500 * n, 100) for n in range(len(closes))]
    rows += [candle(500 * n + 1, close) for n, close in enumerate(closes)]
    model = regimes.RegimeModel(
        np.array([0.2, 2.0]), np.array([[0.97, 0.03], [0.04, 0.96]])
    )
    abs_returns = np.abs(np.log(closes / 100))

    paths = [(0.0, []), (0.0, [])]
    for step_scores in model.steps(abs_returns / abs_returns.mean()):
        paths = [
            max(
                (score + step_scores[prev, curr], [*path, curr])
                for prev, (score, path) in enumerate(paths)
            )
            for curr in (0, 1)
        ]
    expected = [regimes.REGIMES[state] for state in max(paths)[1]]
    result = regimes.volatility_regimes(make_df(spark, ARCHIVE, rows), model)
    periods = values(result, "period_no", "regime", "return_count")
    assert [regime for _, regime, count in periods for _ in range(count)] == expected
    assert len(periods) == 4


def test_regime_fit_logs_non_convergence(spark, monkeypatch, caplog):
    monkeypatch.setattr(regimes, "MAX_PASSES", 1)
    regimes.volatility_regimes(_make_random_walk(spark, {"A": np.full(50, 0.001)}))
    assert "has not converged" in caplog.text


def test_regimes_alternate_and_cover_each_return_exactly_once(spark, any_dir):
    returns = _load_candles(any_dir, MINUTE_RETURNS_SQL).groupby("symbol")
    result = (
        learning.volatility_regimes(spark, any_dir).toPandas().sort_values("period_no")
    )
    assert (
        result.groupby("symbol").return_count.sum().to_dict()
        == returns.size().to_dict()
    )
    for symbol, periods in result.groupby("symbol"):
        assert (periods.regime != periods.regime.shift()).all()
        symbol_returns = returns.get_group(symbol)
        for period in periods.itertuples():
            in_period = symbol_returns[START].between(
                period.period_start_ms, period.period_end_ms, "left"
            )
            assert in_period.sum() == period.return_count
            assert period.volatility == pytest.approx(
                np.sqrt(np.mean(symbol_returns.log_return[in_period] ** 2))
            )
