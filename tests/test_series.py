"""Block-partitioned operations must match a sequential computation over each full series."""

from __future__ import annotations

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from candlelake.operators.graph import connected_components
from candlelake.operators.selection import STEPS_PER_CHUNK, expand
from candlelake.operators.series import AssociativeAggregate, Series
from candlelake.operators.timers import with_deadline
from candlelake.schema import LONG, STRING, build_schema
from tests.rows import make_df, values

POINT_SCHEMA = build_schema(key=STRING, time=LONG, value=LONG)
SERIES = Series(("key",), "time", width=10)

_rng = random.Random(3)
TIMES = {
    "dense": sorted(_rng.sample(range(-300, 300), 400)),
    "single": [0],
    "sparse": sorted(_rng.sample(range(-300, 300), 25)),
}
VALUES = {key: [_rng.randint(-50, 50) for _ in times] for key, times in TIMES.items()}


@pytest.fixture(scope="module")
def points(spark):
    rows = ((key, *point) for key in TIMES for point in zip(TIMES[key], VALUES[key]))
    return make_df(
        spark, POINT_SCHEMA, [dict(zip(POINT_SCHEMA.names, row)) for row in rows]
    )


@pytest.fixture(scope="module")
def blocks(points):
    return SERIES.blocks(points.union(points))


def _collect_ordered(df, column) -> list:
    return [
        row[-1]
        for row in values(df.withColumn("found", column), "key", "time", "found")
    ]


def test_with_previous_finds_row_across_empty_blocks(blocks):
    expected = [time for times in TIMES.values() for time in [None, *times[:-1]]]
    assert (
        _collect_ordered(SERIES.with_previous(blocks), col("previous.time")) == expected
    )


def test_running_aggregates_accumulate_across_blocks(blocks):
    sum_df = SERIES.running(blocks, total=AssociativeAggregate.sum(col("value")))
    assert _collect_ordered(sum_df, sum_df.total) == [
        n for series in VALUES.values() for n in accumulate(series)
    ]
    max_df = SERIES.running(
        blocks, inclusive=False, peak=AssociativeAggregate.max(col("value"))
    )
    expected = [
        n for series in VALUES.values() for n in [None, *accumulate(series[:-1], max)]
    ]
    assert _collect_ordered(max_df, max_df.peak) == expected


def test_recurrence_propagates_state_across_all_blocks(blocks):
    result = SERIES.recurrences(blocks, state=(0.95, col("value")))
    expected_states = (
        accumulate(series, lambda state, value: 0.95 * state + value)
        for series in VALUES.values()
    )
    assert _collect_ordered(result, result.state) == pytest.approx(
        [n for states in expected_states for n in states]
    )


def test_row_overlap_covers_window_frame_longer_than_block(points):
    rolling_sum = F.sum("value").over(SERIES.window.rowsBetween(-14, 0))
    result = (
        SERIES.blocks(points, earlier=14)
        .withColumn("total", rolling_sum)
        .where(SERIES.is_own)
    )
    expected = [
        sum(series[: n + 1][-15:])
        for series in VALUES.values()
        for n in range(len(series))
    ]
    assert _collect_ordered(result, result.total) == expected


def test_time_overlap_covers_both_sides_of_range_frame(points):
    rolling_count = count("*").over(SERIES.window.rangeBetween(-25, 3))
    result = (
        SERIES.blocks(points, before=25, after=3)
        .withColumn("near", rolling_count)
        .where(SERIES.is_own)
    )
    expected = [
        sum(-25 <= t - time <= 3 for t in times)
        for times in TIMES.values()
        for time in times
    ]
    assert _collect_ordered(result, result.near) == expected


def test_as_of_lookup_returns_latest_value_with_unbounded_lookback(spark, points):
    probes = [
        (key, time) for key in (*TIMES, "unknown") for time in range(-400, 900, 50)
    ]

    def get_value_as_of(key: str, time: int) -> int | None:
        history = zip(TIMES.get(key, ()), VALUES.get(key, ()))
        return max(
            (point for point in history if point[0] <= time), default=(None, None)
        )[1]

    probes_df = make_df(
        spark, POINT_SCHEMA, [{"key": key, "time": time} for key, time in probes * 2]
    )
    result = SERIES.latest_at(probes_df, points)
    assert _collect_ordered(result, result.value) == [
        get_value_as_of(*probe) for probe in probes
    ]


@pytest.mark.parametrize(("period", "silence"), [(5, None), (5, 3), (7, 20), (100, 30)])
def test_drifting_timer_deadlines_match_sequential_reference(points, period, silence):
    expected = []
    for times in TIMES.values():
        deadline = previous_time = None
        for time in times:
            if silence and previous_time is not None and time - previous_time > silence:
                deadline = None
            expected.append(deadline)
            if deadline is None or time >= deadline:
                deadline = time + period
            previous_time = time
    result = with_deadline(points, ["key"], period, silence)
    assert _collect_ordered(result, col("deadline")) == expected


def test_expand_has_no_gaps_or_duplicates_at_chunk_boundaries(spark):
    range_end = 6 * STEPS_PER_CHUNK + 1
    ranges_df = make_df(
        spark, POINT_SCHEMA, [{"time": 0, "value": range_end}, {"time": 5, "value": 4}]
    )
    steps_df = expand(ranges_df, "step", col("time"), col("value"), 3)
    assert values(steps_df, "step") == list(range(0, range_end + 1, 3))


def test_connected_components_handles_long_chain_and_star_graphs(spark):
    chain = random.Random(5).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((199, n) for n in range(100, 120)),
        (100, 101),
        (300, 300),
    ]
    edges_df = make_df(
        spark, build_schema(a=LONG, b=LONG), [{"a": a, "b": b} for a, b in edges]
    )
    expected = [
        *((n, 0) for n in range(1, 40)),
        *((n, 100) for n in (*range(101, 120), 199)),
    ]
    assert values(connected_components(edges_df), "node", "root") == expected
