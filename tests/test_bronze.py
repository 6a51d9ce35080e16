"""Tests for parsing raw lines into typed bronze rows. All malformed lines are synthetic."""

from __future__ import annotations

import json
from decimal import Decimal

from candlelake.operators.bronze import (
    to_valid_bronze,
    to_envelope_table,
    rejected,
    to_bronze,
)
from candlelake.schema import BRONZE, INT, RAW_LINE, STRING, build_schema
from tests.rows import at, envelope, make_df, ms, payload, values

# Each case is (kline key, raw JSON value, bronze column, expected value).
CONVERSION_CASES = [
    ("c", "11.25", "close_price", Decimal("11.25")),
    ("c", '"1.000000005"', "close_price", Decimal("1.00000001")),
    ("c", "1.000000005", "close_price", Decimal("1.00000001")),
    ("c", '"-1.000000005"', "close_price", Decimal("-1.00000001")),
    ("c", "0.00000001", "close_price", Decimal("0.00000001")),
    ("c", "1.5e3", "close_price", 1500),
    ("c", "999999999999.99999999", "close_price", Decimal("999999999999.99999999")),
    ("c", '"999999999999.999999995"', "close_price", None),
    ("c", '"1000000000000"', "close_price", None),
    ("c", '"n/a"', "close_price", None),
    ("c", '""', "close_price", None),
    ("c", "true", "close_price", None),
    ("c", "[1]", "close_price", None),
    ("c", "null", "close_price", None),
    (
        "v",
        "12345678901234567890.12345678",
        "base_volume",
        Decimal("12345678901234567890.12345678"),
    ),
    ("n", '"42"', "trade_count", 42),
    ("n", "42.0", "trade_count", 42),
    ("n", "0.0", "trade_count", 0),
    ("n", "-1.5e12", "trade_count", -1_500_000_000_000),
    ("n", "42.5", "trade_count", None),
    ("L", "9223372036854775807", "last_trade_id", 2**63 - 1),
    ("L", "9223372036854775808", "last_trade_id", None),
    ("x", "false", "is_closed", False),
    ("x", '"n/a"', "is_closed", None),
    ("i", '" 1M "', "interval", " 1M "),
]


def _convert(spark, lines: list[str]) -> list[dict]:
    rows = ({"place": index, "line": line} for index, line in enumerate(lines))
    bronze_df = to_bronze(
        make_df(spark, build_schema(place=INT, line=STRING), rows), "place"
    )
    return bronze_df.toArrow().sort_by("place").drop_columns("place").to_pylist()


def test_maps_each_json_key_to_its_column(spark):
    line = envelope({**payload(419, sent=60.012), "unknown": 1}, at(420, 0.123456))
    assert _convert(spark, [line]) == [
        {
            "ingestion_time": at(420, 0.123456),
            "source_system": "exchange",
            "stream": "feed",
            "event_type": "kline",
            "event_time_ms": ms(420) + 12,
            "event_time": at(420),
            "kline_start_time_ms": ms(419),
            "kline_start_time": at(419),
            "kline_close_time_ms": ms(420) - 1,
            "kline_close_time": at(419, 59),
            "interval": "1m",
            "open_price": Decimal("10.5"),
            "high_price": Decimal("12.25"),
            "low_price": Decimal("9.75"),
            "close_price": Decimal("11"),
            "base_volume": Decimal("4"),
            "quote_volume": Decimal("43.5"),
            "trade_count": 5,
            "is_closed": True,
            "first_trade_id": 100,
            "last_trade_id": 104,
            "taker_buy_base_volume": Decimal("1.5"),
            "taker_buy_quote_volume": Decimal("16.5"),
            "symbol": "AAA",
            "date": "2025-04-01",
            "hour": "06",
        }
    ]


def test_edge_case_value_affects_only_its_column(spark):
    lines = [
        envelope(payload(0, **{k: "?"})).replace('"?"', text)
        for k, text, *_ in CONVERSION_CASES
    ]
    baseline, *rows = _convert(spark, [envelope(payload(0)), *lines])
    assert rows == [
        {**baseline, column: value} for *_, column, value in CONVERSION_CASES
    ]


def test_malformed_line_yields_all_null_row(spark):
    valid_line = envelope(payload(0))
    malformed_lines = [
        valid_line[:-1],
        valid_line[:80],
        valid_line + valid_line,
        valid_line + "x",
    ]
    assert _convert(spark, malformed_lines) == [dict.fromkeys(BRONZE.names)] * len(
        malformed_lines
    )


def test_preserves_envelope_fields_for_non_object_payload(spark):
    rows = _convert(
        spark, [envelope(message) for message in ("pong", [payload(0)], None, 3)]
    )
    envelope_fields = {
        "ingestion_time": at(),
        "source_system": "exchange",
        "stream": "feed",
    }
    assert rows == [{**dict.fromkeys(BRONZE.names), **envelope_fields}] * 4


def test_each_line_is_accepted_or_rejected_with_its_raw_partition(spark):
    expected_reasons = {
        "{torn": "invalid_json",
        envelope(payload(0, "")): "no_symbol",
        envelope(payload(0, t=None)): "no_start",
        envelope(payload(0, t=2**62)): "no_start",
        envelope(payload(0, "X" * 249)): "long_symbol",
        envelope(payload(0, "/" * 83)): "long_symbol",
    }
    partition = {"symbol": "OTHER", "date": "2025-05-05", "hour": "05"}
    rows = [
        {"line": line, **partition}
        for line in (envelope(payload(0)), *expected_reasons)
    ]
    raw_df = make_df(spark, RAW_LINE, rows)
    assert values(to_valid_bronze(raw_df), *partition) == [("AAA", "2025-04-01", "00")]
    assert dict(values(rejected(raw_df), "line", "reason")) == expected_reasons
    assert set(values(rejected(raw_df), *partition)) == {tuple(partition.values())}


def test_preserves_decimal_precision_regardless_of_whitespace(spark):
    paddings = [" " * count for count in (0, 16, 17, 5000)]
    lines = [
        f'{{"payload":{{"k":{{"v"{pad}:{pad}123456789012.12345678}}}}}}'
        for pad in paddings
    ]
    volumes = {row["base_volume"] for row in _convert(spark, lines)}
    assert volumes == {Decimal("123456789012.12345678")}


def test_envelope_table_preserves_payload_numeric_precision(spark):
    def parse_exact(text: str) -> object:
        return json.loads(text, parse_float=Decimal)

    mixed_payload = f'{{"a": [ 1e400, -{"123" * 15}, 0.{"7" * 50} ], "b\\"":"x:1e5, \\"2e3", "c": 5}}'
    valid_payloads = ["1E-400", mixed_payload, json.dumps([1.5e300] * 20_000)]
    payloads = [
        *valid_payloads,
        "[1e400, 01]",
        "[1e400, {2:3}]",
        "[1e400 2]",
        "[1e400, 1.]",
    ]
    rows = [
        {"hour": str(index), "line": f'{{"stream":7,"payload":{text}}}'}
        for index, text in enumerate(payloads)
    ]
    results = (
        to_envelope_table(make_df(spark, RAW_LINE, rows)).orderBy("hour").collect()
    )
    assert [row.is_corrupt for row in results] == [
        text not in valid_payloads for text in payloads
    ]
    assert [parse_exact(row.payload) for row in results[:3]] == list(
        map(parse_exact, valid_payloads)
    )
    assert {row.stream for row in results[:3]} == {"7"}
