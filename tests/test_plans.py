"""Tests for the physical plan properties that queries need to scale to large inputs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id, when, xxhash64

from candlelake import session
from candlelake.jobs.revisions import starts_on
from candlelake.operators.bronze import to_valid_bronze, rejected, to_bronze, with_lag
from candlelake.operators.silver import UPDATE_RANK, drop_superseded_updates
from candlelake.plans.catalog import all_queries
from candlelake.schema import START
from candlelake.sources.datasets import load
from candlelake.sources.raw_zone import with_partition_columns
from tests.rows import MINUTES_PER_DAY, ms

QUERIES = all_queries()

PER_CANDLE_QUERIES = (
    "rolling_ticker",
    "moving_average_bands",
    "session_vwap_flow",
    "ema_macd",
    "rsi_atr",
    "max_drawdown",
    "price_spikes",
    "realized_volatility",
    "return_tail_quantiles",
    "gap_filled_candles",
    "volatility_model",
    "candle_anomaly_scores",
    "candle_gaps",
    "update_increments",
    "trade_id_continuity",
)


@pytest.fixture
def plan(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_conversion_parses_once_without_shuffle_or_python(spark, odd_dir, plan):
    raw_df = with_partition_columns(load(spark, odd_dir, "raw_lines"))
    for df in (
        to_bronze(raw_df),
        to_valid_bronze(raw_df).where("close_price > 0"),
        rejected(raw_df),
    ):
        plan_text = plan(df)
        assert plan_text.count("from_json(") == 1
        assert "Exchange" not in plan_text and "Python" not in plan_text


def test_codegen_methods_stay_below_jit_size_limit(spark, odd_dir, plan):
    """The JVM does not JIT-compile methods over 8,000 bytes, which slows per-row processing."""
    raw_df = with_partition_columns(load(spark, odd_dir, "raw_lines"))
    for df in (
        to_valid_bronze(raw_df).where("symbol = 'AAA'"),
        rejected(raw_df),
        with_lag(raw_df),
    ):
        method_sizes = [
            int(n)
            for n in re.findall(r"maxMethodCodeSize:(-?\d+)", plan(df, "codegen"))
        ]
        assert method_sizes and all(0 < size < 8000 for size in method_sizes)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_dir, plan):
    plan_text = plan(QUERIES["candle_gaps"](spark, odd_dir), "formatted")
    assert "EqualTo(is_closed,true)" in plan_text
    assert not any(
        "price" in columns for columns in re.findall("ReadSchema: (.*)", plan_text)
    )


@pytest.mark.parametrize("name", ["volume_forecast", "direction_classifier"])
def test_forecasts_scan_only_recent_history(spark, odd_dir, plan, name):
    pushed_filters = re.findall(
        "PushedFilters: (.*)", plan(QUERIES[name](spark, odd_dir), "formatted")
    )
    assert pushed_filters and all(
        f"GreaterThanOrEqual({START}," in filters for filters in pushed_filters
    )


def test_refresh_date_filter_is_pushed_down(spark, odd_dir, plan):
    days = [("2025-04-01",), ("2025-04-11",), ("2025-04-12",)]
    plan_text = plan(
        load(spark, odd_dir, "candle_archive").where(starts_on(days)), "formatted"
    )
    bounds = re.findall(r"\d{13}", re.search("PushedFilters: (.*)", plan_text)[1])
    assert list(map(int, bounds)) == [
        ms(0),
        ms(MINUTES_PER_DAY) - 1,
        ms(10 * MINUTES_PER_DAY),
        ms(12 * MINUTES_PER_DAY) - 1,
    ]


def test_duplicate_report_shuffles_twice_without_price_columns(spark, odd_dir, plan):
    plan_text = plan(QUERIES["duplicate_delivery_report"](spark, odd_dir), "formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", plan_text)
    assert len(shuffle_inputs) == 2 and not any(
        "price" in columns for columns in shuffle_inputs
    )


def test_time_travel_scan_count_does_not_grow_with_versions(spark, odd_dir, plan):
    result = QUERIES["candle_time_travel"](spark, odd_dir)
    assert (
        plan(result).count("FileScan")
        == 3
        < result.select("version").distinct().count()
    )


@pytest.mark.parametrize("name", PER_CANDLE_QUERIES)
def test_per_candle_queries_scan_once_without_full_series_sort(
    spark, odd_dir, plan, name
):
    result = QUERIES[name](spark, odd_dir)
    result.collect()
    executed_plan = plan(result).split("== Initial Plan ==")[0]
    assert executed_plan.count("FileScan") == 1
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", executed_plan)
    # Windows are either partitioned by time block or run over one summary row per block.
    for window_spec in re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe", executed_plan
    ):
        assert "block#" in window_spec or "offset#" in window_spec


def test_skew_join_splits_hot_candle_key(spark, plan):
    skew_session = spark.newSession()
    skew_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    skew_session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skew_session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    skew_session.conf.set("spark.sql.shuffle.partitions", 32)
    row_id = col("id")
    updates_df = skew_session.range(0, 90_000, numPartitions=4).select(
        lit("AAA").alias("symbol"),
        lit("1m").alias("interval"),
        when(row_id % 3 == 0, 0).otherwise(row_id).alias(START),
        (row_id % 2 == 0).alias("is_closed"),
        *(xxhash64(row_id, lit(name)).alias(name) for name in UPDATE_RANK),
    )
    retained_df = drop_superseded_updates(updates_df, cutoff_ms=90_000)
    assert len(retained_df.toArrow()) == 60_001
    assert "skew=true" in plan(retained_df)


def test_ranking_applies_group_limit_before_shuffle(spark, odd_dir, plan):
    assert re.search(
        "WindowGroupLimit.*Partial", plan(QUERIES["top_movers"](spark, odd_dir))
    )


def test_lookup_is_broadcast_only_within_row_limit(spark, plan):
    lookup_df = spark.range(10)
    assert "broadcast" in plan(
        session.broadcast_if_small(lookup_df, max_rows=10), "extended"
    )
    assert "broadcast" not in plan(
        session.broadcast_if_small(lookup_df, max_rows=9), "extended"
    )


def test_repartitions_only_when_input_has_too_few_partitions(spark):
    multi_partition_df = spark.range(100, numPartitions=8)
    single_partition_df = spark.range(100, numPartitions=1)
    assert session.repartition_if_small(multi_partition_df) is multi_partition_df
    assert (
        session.repartition_if_small(single_partition_df)
        .select(spark_partition_id())
        .distinct()
        .count()
        == 4
    )


def test_load_preserves_session_tuning_settings(spark, odd_dir):
    new_session = spark.newSession()
    original_conf = {key: new_session.conf.get(key) for key in session.TUNING_SETTINGS}
    load(new_session, odd_dir, "fx_rates")
    assert (
        {key: new_session.conf.get(key) for key in original_conf}
        == original_conf
        != session.TUNING_SETTINGS
    )


def test_scratch_path_is_under_configured_checkpoint_dir(spark, tmp_path):
    session.get_checkpoint_dir(spark)
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    new_session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert session.new_scratch_path(new_session).startswith(f"{tmp_path}/")
