"""Detect calm and turbulent volatility regimes with a two-state hidden Markov model.

Returns are normalized by their symbol's mean absolute return, so one model fits all symbols.
Emissions follow Student's t distribution, whose heavy tails keep a single outlier from being
classified as its own period.

Each series is split into blocks of a few hours. A block is summarized by a 2x2 transfer matrix: its
log-likelihood for each pair of entry and exit states. Only these matrices are chained per symbol,
so training (Baum-Welch) and decoding (Viterbi) give the same result as on the unsplit series.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    get,
    lit,
    sort_array,
    sqrt,
    struct,
    try_divide,
    zeroifnull,
)

from candlelake.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS
from candlelake.operators.returns import minute_returns
from candlelake.operators.series import BLOCK, MINUTES, AssociativeAggregate, Series
from candlelake.schema import MINUTE_KEY, START
from candlelake.session import materialize

log = logging.getLogger(__name__)

REGIMES = ("calm", "turbulent")

DEGREES_OF_FREEDOM = 5
VARIANCE_FLOOR = 0.05
# Training stops when an iteration improves the log-likelihood per return by less than this.
TOLERANCE = 2e-4
MAX_PASSES = 100

_STRETCHES = Series(("symbol",), START, 6 * HOUR_MS)
_RUNS = Series(("symbol",), "period_start_ms", DAY_MS)

# Maximum number of blocks per batch, which keeps a task's matrices under 100 MB.
_BLOCKS_AT_ONCE = 1024

_COUNTS = ("likelihood", "w0", "w1", "s0", "s1", "t00", "t01", "t10", "t11")
_BLOCK_KEY = f"symbol string, {BLOCK} bigint"
_RUN_SCHEMA = (
    "symbol string, period_start_ms bigint, period_end_ms bigint, state int,"
    " return_count bigint, squares double"
)

# Combines the log-probabilities of two alternative paths: log-sum-exp to train, max to decode.
CombineFn = Callable[[np.ndarray, np.ndarray], np.ndarray]
_NO_STEP = np.array([[0.0, -np.inf], [-np.inf, 0.0]])


@dataclass(frozen=True)
class RegimeModel:
    """HMM parameters: the squared scale of returns per state and the transition probabilities."""

    variances: np.ndarray
    transitions: np.ndarray

    def steps(self, abs_returns: np.ndarray) -> np.ndarray:
        """Return the joint transition and emission log-probabilities for each observation.

        NaN padding maps to the log-space identity matrix.
        """
        log_kernel = np.log1p(
            abs_returns[..., None] ** 2 / (DEGREES_OF_FREEDOM * self.variances)
        )
        log_emissions = -0.5 * (
            (DEGREES_OF_FREEDOM + 1) * log_kernel + np.log(self.variances)
        )
        log_probs = np.log(self.transitions) + log_emissions[..., None, :]
        return np.where(np.isnan(log_probs), _NO_STEP, log_probs)

    def expected_counts(self, blocks: pd.DataFrame) -> np.ndarray:
        """Run forward-backward on blocks with boundary messages to get the ``_COUNTS`` values."""
        abs_returns = _to_padded_matrix(blocks["size"])
        steps = self.steps(abs_returns)
        is_observed = ~np.isnan(abs_returns)
        forward, backward = _forward_backward(
            steps, *_stack_boundary_messages(blocks), np.logaddexp
        )
        log_joint = (forward[:-1, ..., None] + steps + backward[1:, :, None, :])[
            is_observed
        ]
        pair_probs = np.exp(log_joint - log_joint.max(axis=(1, 2), keepdims=True))
        pair_probs /= pair_probs.sum(axis=(1, 2), keepdims=True)
        state_probs = pair_probs.sum(axis=1)
        squares = abs_returns[is_observed][:, None] ** 2
        t_weights = (DEGREES_OF_FREEDOM + 1) / (
            DEGREES_OF_FREEDOM + squares / self.variances
        )
        weighted_squares = t_weights * squares
        sums = (
            stat.sum(axis=0).ravel()
            for stat in (state_probs, state_probs * weighted_squares, pair_probs)
        )
        return np.concatenate([[np.logaddexp(*forward[-1].T).sum()], *sums])

    def likeliest_states(self, blocks: pd.DataFrame) -> np.ndarray:
        """Return the state on the full series' Viterbi path for each step and block."""
        steps = self.steps(_to_padded_matrix(blocks["size"]))
        forward, backward = _forward_backward(
            steps, *_stack_boundary_messages(blocks), np.maximum
        )
        return (forward + backward)[1:].argmax(axis=2).astype(np.int32)


def volatility_regimes(
    archive: DataFrame, model: RegimeModel | None = None
) -> DataFrame:
    """Segment each symbol's minute returns into alternating calm and turbulent periods.

    ``volatility`` is the root mean square of a period's returns, and the period end is exclusive.
    If no ``model`` is given, one is fitted on the archive.
    """
    blocks_df = materialize(_build_return_blocks(archive))
    model = model or fit_regime_model(blocks_df)

    def decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (_decode_state_runs(batch, model) for batch in _iter_slices(batches))

    with_messages_df = _with_boundary_messages(blocks_df, model, np.maximum)
    decoded_df = materialize(with_messages_df.mapInPandas(decode_batches, _RUN_SCHEMA))
    runs_df = _RUNS.with_previous(_RUNS.blocks(decoded_df))
    is_new_period = ~col("state").eqNullSafe(col("previous.state"))
    return (
        _RUNS.running(
            runs_df, period_no=AssociativeAggregate.sum(is_new_period.cast("long"))
        )
        .groupBy(
            "symbol", "period_no", get(lit(list(REGIMES)), "state").alias("regime")
        )
        .agg(
            F.min("period_start_ms").alias("period_start_ms"),
            F.max("period_end_ms").alias("period_end_ms"),
            F.sum("return_count").alias("return_count"),
            sqrt(F.sum("squares") / F.sum("return_count")).alias("volatility"),
        )
    )


def fit_regime_model(blocks_df: DataFrame) -> RegimeModel:
    """Fit the model with Baum-Welch, initialized so that each state lasts about 50 minutes."""
    model = RegimeModel(np.array([0.7, 3.0]), np.array([[0.98, 0.02], [0.02, 0.98]]))
    prev_mean_log_likelihood = -np.inf
    for _ in range(MAX_PASSES):
        log_likelihood, *sums = _sum_expected_counts(blocks_df, model)
        if log_likelihood is None:
            break
        # Pseudocounts of one return and one transition per state keep an unused state well-defined.
        state_counts, squares, *transition_counts = np.reshape(sums, (4, 2))
        variances = np.maximum(
            (squares + model.variances) / (state_counts + 1), VARIANCE_FLOOR
        )
        transition_counts = np.array(transition_counts) + model.transitions
        order = np.argsort(variances)
        transitions = transition_counts / transition_counts.sum(axis=1, keepdims=True)
        model = RegimeModel(variances[order], transitions[np.ix_(order, order)])
        mean_log_likelihood = log_likelihood / state_counts.sum()
        if mean_log_likelihood - prev_mean_log_likelihood < TOLERANCE:
            break
        prev_mean_log_likelihood = mean_log_likelihood
    else:
        log.warning("The regime model has not converged in %d passes", MAX_PASSES)
    return model


def _sum_expected_counts(blocks_df: DataFrame, model: RegimeModel) -> tuple:
    def compute_batch_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _iter_slices(batches):
            yield pd.DataFrame([model.expected_counts(batch)], columns=_COUNTS)

    with_messages_df = _with_boundary_messages(
        blocks_df.select("symbol", BLOCK, "size"), model, np.logaddexp
    )
    counts_df = with_messages_df.mapInPandas(
        compute_batch_counts, ", ".join(f"{name} double" for name in _COUNTS)
    )
    return counts_df.agg(*map(F.sum, _COUNTS)).first()


def _build_return_blocks(archive: DataFrame) -> DataFrame:
    """Collect returns into time-ordered arrays, with one row per symbol and block."""
    abs_return = F.abs("log_return")
    fields = (START, "log_return", "size")
    scaled_df = MINUTES.with_totals(
        minute_returns(archive), mean_size=avg(abs_return)
    ).select(
        *MINUTE_KEY,
        "log_return",
        zeroifnull(try_divide(abs_return, "mean_size")).alias("size"),
    )
    return (
        _STRETCHES.split(scaled_df)
        .groupBy("symbol", BLOCK)
        .agg(sort_array(collect_list(struct(*fields))).alias("steps"))
        .select("symbol", BLOCK, *(f"steps.{name}" for name in fields))
    )


def _with_boundary_messages(
    blocks_df: DataFrame, model: RegimeModel, combine: CombineFn
) -> DataFrame:
    """Add each block's incoming forward (``before``) and backward (``after``) messages."""

    def compute_transfer_matrices(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in _iter_slices(batches):
            transfer = _NO_STEP
            for step in model.steps(_to_padded_matrix(batch["size"])):
                transfer = _forward_step(transfer, step[:, None], combine)
            yield batch[["symbol", BLOCK]].assign(summary=list(transfer.reshape(-1, 4)))

    def propagate_messages(symbol_blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = symbol_blocks.sort_values(BLOCK)
        uniform = np.zeros(2)
        messages = _forward_backward(
            np.stack(blocks["summary"]).reshape(-1, 2, 2), uniform, uniform, combine
        )
        forward, backward = (
            message - combine(*message.T)[:, None] for message in messages
        )
        return blocks[["symbol", BLOCK]].assign(
            before=list(forward[:-1]), after=list(backward[1:])
        )

    abs_returns_df = blocks_df.select("symbol", BLOCK, "size")
    by_symbol = abs_returns_df.mapInPandas(
        compute_transfer_matrices, f"{_BLOCK_KEY}, summary array<double>"
    ).groupBy("symbol")
    schema = f"{_BLOCK_KEY}, before array<double>, after array<double>"
    messages_df = by_symbol.applyInPandas(propagate_messages, schema)
    return blocks_df.join(messages_df, ["symbol", BLOCK])


def _stack_boundary_messages(blocks: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return np.stack(blocks["before"]), np.stack(blocks["after"])


def _forward_step(
    log_probs: np.ndarray, step: np.ndarray, combine: CombineFn
) -> np.ndarray:
    """Advance the log-probabilities of the two states by one step."""
    return combine(
        log_probs[..., :1] + step[..., 0, :], log_probs[..., 1:] + step[..., 1, :]
    )


def _forward_backward(
    steps: np.ndarray, first: np.ndarray, last: np.ndarray, combine: CombineFn
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward and backward messages at every step boundary."""
    forward, backward = [first], [last]
    for step, reverse_step in zip(steps, steps.swapaxes(-1, -2)[::-1]):
        forward.append(_forward_step(forward[-1], step, combine))
        backward.append(_forward_step(backward[-1], reverse_step, combine))
    return np.stack(forward), np.stack(backward[::-1])


def _iter_slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for offset in range(0, len(batch), _BLOCKS_AT_ONCE):
            yield batch.iloc[offset : offset + _BLOCKS_AT_ONCE]


def _to_padded_matrix(arrays: pd.Series) -> np.ndarray:
    """Stack the arrays as the columns of a NaN-padded matrix."""
    matrix = np.full((arrays.map(len).max(), len(arrays)), np.nan)
    for column, values in enumerate(arrays):
        matrix[: len(values), column] = values
    return matrix


def _decode_state_runs(blocks: pd.DataFrame, model: RegimeModel) -> pd.DataFrame:
    """Decode each block and return one row per run of consecutive identical states."""
    is_observed = ~np.isnan(_to_padded_matrix(blocks["size"]).T)
    block_indices = is_observed.nonzero()[0]
    states = model.likeliest_states(blocks).T[is_observed]
    start_times = _to_padded_matrix(blocks[START]).T[is_observed].astype(np.int64)
    run_offsets = np.flatnonzero(np.diff(2 * block_indices + states, prepend=-1))
    run_lengths = np.diff(run_offsets, append=len(states))
    return pd.DataFrame(
        {
            "symbol": blocks["symbol"].to_numpy()[block_indices[run_offsets]],
            "period_start_ms": start_times[run_offsets],
            "period_end_ms": start_times[run_offsets + run_lengths - 1] + MINUTE_MS,
            "state": states[run_offsets],
            "return_count": run_lengths,
            "squares": np.add.reduceat(
                _to_padded_matrix(blocks["log_return"]).T[is_observed] ** 2, run_offsets
            ),
        }
    )
