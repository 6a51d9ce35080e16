"""Data quality checks for candles: row validation, reconciliation and exchange listing checks."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    collect_list,
    count_if,
    explode,
    get,
    grouping_id,
    inline,
    isnull,
    lit,
    max_by,
    min_by,
    sequence,
    size,
    sort_array,
    struct,
    try_add,
    when,
    xxhash64,
    zeroifnull,
)

from candlelake.functions.barriers import once
from candlelake.functions.clock import MINUTE_MS, interval_ms, is_aligned, steps
from candlelake.functions.conditions import (
    all_of,
    any_of,
    first_matching_name,
    all_positive,
    all_not_null,
)
from candlelake.functions.prices import violates_tick_size
from candlelake.operators.series import MINUTES
from candlelake.operators.silver import (
    final_candles,
    filter_one_minute,
    latest_backfill_candles,
    with_origin,
)
from candlelake.schema import (
    CANDLE_KEY,
    MEASURES,
    MINUTE_KEY,
    PRICES,
    START,
    TOTAL,
    VOLUME,
    VOLUMES,
)


def quality_rules() -> dict[str, Column]:
    """Return the violation condition for each rule. A null result is not a violation."""
    return {
        "null_key": ~all_not_null(*CANDLE_KEY),
        "null_price": ~all_not_null(*PRICES),
        "outside_range": any_of(
            ~col(name).between(col("low_price"), col("high_price"))
            for name in ("open_price", "close_price")
        ),
        "non_positive_price": ~all_positive(*PRICES),
        "negative_volume": any_of(col(name) < 0 for name in VOLUMES),
        "taker_above_total": any_of(
            col(f"taker_buy_{name}") > col(name)
            for name in ("base_volume", "quote_volume")
        ),
        "start_off_grid": ~is_aligned(START, interval_ms()),
        "wrong_close_time": col("kline_close_time_ms")
        != try_add(START, interval_ms() - 1),
    }


def rule_violations(updates: DataFrame) -> DataFrame:
    """Count the updates that violate each quality rule, in a single pass."""
    rules = quality_rules()
    counts = updates.agg(
        F.count("*").alias("checked_count"),
        *(count_if(is_violated).alias(rule) for rule, is_violated in rules.items()),
    )
    counts_by_rule = counts.unpivot(
        "checked_count", list(rules), "rule", "violation_count"
    )
    return counts_by_rule.select("rule", "violation_count", "checked_count")


def candle_reject_reason() -> Column:
    """Return the reason a candle is rejected from silver, or null if it is valid."""
    rules = quality_rules()
    volume_cols = ("base_volume", "quote_volume")
    return first_matching_name(
        {
            **{
                name: rules[name]
                for name in ("null_price", "non_positive_price", "outside_range")
            },
            "bad_volume": ~all_not_null(*volume_cols)
            | any_of(col(name) < 0 for name in volume_cols),
        }
    )


def screen(live_candles: DataFrame, backfill: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split final candles into valid or repaired rows and quarantine records for invalid ones."""
    join_keys = list(CANDLE_KEY)
    invalid_candles = live_candles.select(
        *join_keys,
        candle_reject_reason().alias("fault"),
        col("close_price").alias("live_close"),
    ).where(all_not_null("fault"))
    valid_backfill = backfill.where(candle_reject_reason().isNull())
    valid_candles = with_origin(
        live_candles.where(candle_reject_reason().isNull()), "live"
    ).unionByName(
        with_origin(
            valid_backfill.join(invalid_candles, join_keys, "left_semi"), "repair"
        )
    )
    quarantined = invalid_candles.join(valid_backfill, join_keys, "left").select(
        *invalid_candles.columns,
        all_not_null("fetch_id").alias("is_repaired"),
        "fetch_id",
        col("close_price").alias("repaired_close"),
    )
    return valid_candles, quarantined


def duplicate_deliveries(updates: DataFrame) -> DataFrame:
    """Count exact duplicates, redeliveries and candles with conflicting closes per stream.

    Deliveries, payloads and candles are counted in one shuffle, with payloads reduced to a hash.
    """
    payload_cols = [name for name in updates.columns if name != "ingestion_time"]
    hashed_updates = updates.where(all_not_null("stream")).select(
        "stream",
        *CANDLE_KEY,
        _hash_columns(payload_cols).alias("content"),
        "ingestion_time",
        when(col("is_closed"), _hash_columns(MEASURES)["high"]).alias("close"),
    )
    delivery_key = ["stream", *CANDLE_KEY, "content", "ingestion_time"]
    groups = hashed_updates.groupingSets(
        [delivery_key, delivery_key[:-1], delivery_key[:-2]], *delivery_key
    ).agg(
        bit_count(grouping_id()).alias("depth"),
        F.count("*").alias("rows"),
        (F.min("close") != F.max("close")).alias("has_conflict"),
    )
    is_delivery, is_payload, is_candle = (col("depth") == depth for depth in range(3))
    is_candle &= all_not_null(*CANDLE_KEY)
    row_count = F.sum(when(is_delivery, col("rows")))
    return groups.groupBy("stream").agg(
        row_count.alias("row_count"),
        (row_count - count_if(is_delivery)).alias("copy_count"),
        (count_if(is_delivery) - count_if(is_payload)).alias("redelivery_count"),
        count_if(is_candle).alias("candle_count"),
        count_if(is_candle & col("has_conflict")).alias("conflict_count"),
    )


def _hash_columns(columns: Sequence[str]) -> Column:
    """Return a 128-bit hash. Null flags are included because Spark's hash functions skip nulls."""
    hash_inputs = [*columns, *map(isnull, columns)]
    return struct(
        *(xxhash64(lit(half), *hash_inputs).alias(half) for half in ("high", "low"))
    )


def trade_id_breaks(updates: DataFrame) -> DataFrame:
    """Find gaps and overlaps in trade IDs between successive one-minute candles with trades."""
    id_cols = ("first_trade_id", "last_trade_id")
    candles = final_candles(filter_one_minute(updates), (*id_cols, "trade_count"))
    traded = candles.where(all_positive("trade_count") & all_not_null(*id_cols)).select(
        *MINUTE_KEY, *id_cols
    )
    id_gap = col("first_trade_id") - col("previous.last_trade_id") - 1
    return (
        MINUTES.with_previous(MINUTES.split(traded))
        .where(id_gap != 0)
        .select(
            *MINUTE_KEY,
            col(f"previous.{START}").alias("previous_start_ms"),
            id_gap.alias("id_difference"),
            when(id_gap > 0, "missing_trades").otherwise("overlap").alias("kind"),
        )
    )


def reconcile_backfill(updates: DataFrame, backfill: DataFrame) -> DataFrame:
    """Return one row per measure that differs between a final candle and its backfill candle."""

    def pack_measures(candles: DataFrame, alias: str) -> DataFrame:
        return candles.select(*CANDLE_KEY, struct(*MEASURES).alias(alias))

    def build_comparison(measure: str) -> Column:
        return struct(
            lit(measure).alias("measure"),
            col("live")[measure].try_cast(VOLUME).alias("live_value"),
            col("supplied")[measure].try_cast(VOLUME).alias("supplied_value"),
        )

    return (
        pack_measures(final_candles(updates, MEASURES), "live")
        .join(
            pack_measures(latest_backfill_candles(backfill), "supplied"),
            list(CANDLE_KEY),
        )
        .where(col("live") != col("supplied"))
        .select(*CANDLE_KEY, inline(array(*map(build_comparison, MEASURES))))
        .where(~col("live_value").eqNullSafe(col("supplied_value")))
    )


def five_minute_check(updates: DataFrame) -> DataFrame:
    """Reconcile each final five-minute candle with the rollup of its one-minute candles."""
    value_cols = (*PRICES, "base_volume", "trade_count")
    minute_starts = sequence(col(START), col(START) + 4 * MINUTE_MS, lit(MINUTE_MS))
    candles_5m = final_candles(
        updates.where(col("interval") == "5m"), value_cols
    ).select(*MINUTE_KEY, *value_cols, explode(minute_starts).alias("minute"))
    candles_1m = (
        final_candles(filter_one_minute(updates), value_cols)
        .where(all_not_null(*value_cols))
        .select("symbol", col(START).alias("minute"), struct(*value_cols).alias("part"))
    )
    matched_minute = when(all_not_null("part"), col("minute"))
    rollup_exprs = {
        "open_price": min_by("part.open_price", matched_minute),
        "high_price": F.max("part.high_price"),
        "low_price": F.min("part.low_price"),
        "close_price": max_by("part.close_price", matched_minute),
        "base_volume": F.sum("part.base_volume"),
        "trade_count": F.sum("part.trade_count"),
    }
    status = (
        when(F.count("part") < 5, "incomplete")
        .when(
            all_of(col(name) == value for name, value in rollup_exprs.items()), "match"
        )
        .otherwise("mismatch")
    )
    # Narrow the type first: subtraction at maximum decimal precision would lose a digit of scale.
    rollup_volume = zeroifnull(rollup_exprs["base_volume"]).cast("decimal(30,8)")
    return (
        candles_5m.join(candles_1m, ["symbol", "minute"], "left")
        .groupBy(*MINUTE_KEY, *value_cols)
        .agg(
            F.count("part").cast("int").alias("minute_count"),
            status.alias("status"),
            (col("base_volume") - rollup_volume).cast(TOTAL).alias("volume_difference"),
        )
        .drop(*value_cols)
    )


def check_listings(updates: DataFrame, instruments: DataFrame) -> DataFrame:
    """Report whether each symbol is listed and how many of its updates violate the tick size."""
    tick_size = when(all_positive("tick_size"), col("tick_size"))
    is_off_tick = any_of(violates_tick_size(col(name), tick_size) for name in PRICES)
    listings = instruments.select("symbol", "tick_size", lit(True).alias("is_listed"))
    return (
        updates.where(all_not_null("symbol"))
        .join(listings, "symbol", "left")
        .withColumn("is_off", is_off_tick)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("row_count"),
            (F.count("is_listed") > 0).alias("is_listed"),
            when(F.count(tick_size) > 0, count_if("is_off")).alias("off_tick_count"),
            F.min(when(col("is_off"), col("event_time_ms"))).alias("first_off_tick_ms"),
        )
    )


def price_spikes(
    archive: DataFrame,
    radius_minutes: int = 10,
    min_neighbours: int = 5,
    tolerance: Decimal = Decimal("0.01"),
) -> DataFrame:
    """Find likely bad prints: closes that deviate from the centred rolling median."""
    radius_ms = radius_minutes * MINUTE_MS
    closes = archive.where(all_positive("close_price")).select(
        *MINUTE_KEY, "close_price"
    )
    window_closes = collect_list("close_price").over(
        MINUTES.window.rangeBetween(-radius_ms, radius_ms)
    )
    count = size("closes")
    lower, upper = (get("closes", steps(n, 2).cast("int")) for n in (count - 1, count))
    # Use twice the median so that the value stays an exact decimal.
    medians = (
        MINUTES.blocks(closes, before=radius_ms, after=radius_ms)
        .withColumn("closes", window_closes)
        .where(MINUTES.is_own & (count >= min_neighbours))
        .withColumn("closes", sort_array("closes"))
        .withColumn("neighbour_count", count)
        .withColumn("twice_median", once(lower + upper))
    )
    twice_median = col("twice_median")
    twice_deviation = col("close_price") * 2 - twice_median
    return medians.where(F.abs(twice_deviation) > twice_median * tolerance).select(
        *MINUTE_KEY,
        "close_price",
        "neighbour_count",
        (twice_median.cast("double") / 2).alias("median_close"),
        (twice_deviation.cast("double") / twice_median.cast("double")).alias(
            "deviation"
        ),
    )
