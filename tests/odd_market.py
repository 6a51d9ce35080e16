"""A small synthetic market dataset covering edge cases and data quality issues.

The series cross day and week boundaries and contain multi-day gaps, to exercise any state that
operators carry between time blocks.
"""

from __future__ import annotations

import json
import random
from decimal import Decimal
from itertools import count

from candlelake.schema import BRONZE, MEASURES, PRICES, START
from tests.rows import (
    MINUTES_PER_DAY,
    at,
    candle,
    envelope,
    ms,
    payload,
    make_raw_file,
    update,
)

LEAD = "VEXAQUNO"
SPECIAL_CHARS_SYMBOL = "a/b c=%é"
PAIRS = {
    LEAD: ("VEXA", "QUNO"),
    "AAAQUNO": ("AAA", "QUNO"),
    "AAAQUNO2": ("AAA", "QUNO"),
    "AAAVEXA": ("AAA", "VEXA"),
    "BBBAAA": ("BBB", "AAA"),
    "CCCBBB": ("CCC", "BBB"),
    "XXXYYY": ("XXX", "YYY"),
    "YYYXXX": ("YYY", "XXX"),
    "QUNOAAA": ("QUNO", "AAA"),
}
STREAMED_SYMBOLS = (LEAD, "AAAQUNO", "aaaquno", SPECIAL_CHARS_SYMBOL)

# Synthetic bad input: malformed JSON, and valid JSON that is not a candle update.
MALFORMED_JSON = (
    "",
    " ",
    '{"e":"kli',
    "<html>502</html>",
    '{"s":"AAA"} {}',
    "1,2",
    "{'s':'AAA'}",
)
NON_CANDLE_PAYLOADS = (
    [1, "two"],
    "pong",
    7,
    {"id": 1, "result": None},
    {"s": "", "k": {"t": 1}},
    {"S": "AAA", "s": 5},
    {"s": "AAA", "k": "none", "note": "café   \n"},
    {"s": "AAA", "k": {"T": 1}},
)
EDGE_CASE_VALUES = (
    {"c": "n/a"},
    {"c": None},
    {"o": ""},
    {"h": "1000000000000"},
    {"l": "1.000000005"},
    {"v": 2.5},
    {"n": "12"},
    {"x": "maybe"},
    {"B": [0]},
)


def tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    archive = _make_archive(rng)
    updates = _make_updates(rng)
    return {
        "instruments": _make_instruments(),
        "fx_rates": _make_rates(),
        "run_requests": _make_requests(),
        "candle_archive": archive,
        "candle_revisions": _make_revisions(rng, archive),
        "kline_updates": updates,
        "backfill_candles": _make_backfill(rng),
        "feed_messages": _make_messages(rng),
        "raw_lines": _lines(rng),
    }


def _make_instruments() -> list[dict]:
    listed_pairs = {**PAIRS, "FLATQUNO": ("FLAT", "QUNO"), "IDLEQUNO": ("IDLE", "QUNO")}
    tick_sizes = {"XXXYYY": 0, "AAAQUNO": "0.05"}
    return [
        {
            "symbol": s,
            "base_asset": base,
            "quote_asset": quote,
            "tick_size": tick_sizes.get(s, "0.01"),
        }
        for s, (base, quote) in listed_pairs.items()
    ]


def _make_rates() -> list[dict]:
    quotes = [
        ("QUNOZELM", "2025-03-24", 1.5),
        ("QUNOZELM", "2025-03-24", 1.5),
        ("QUNOZELM", "2025-03-24", 2.25),
        ("QUNOZELM", "2025-03-25", None),
        ("QUNOZELM", "2025-02-30", 9.0),
        ("QUNOZELM", "2025-03-27", 3.0),
        ("qunozelm", "2025-03-20", 7.0),
        ("VOIDZELM", "2025-03-20", None),
    ]
    return [
        dict(zip(("currency_pair", "rate_date", "rate"), quote)) for quote in quotes
    ]


def _make_requests() -> list[dict]:
    ranges = [
        ("2025-03-31", "21", "2025-04-01", "3"),
        ("2025-03-31", "23", "2025-04-01", "00"),
        ("2020-01-01", "0", "2030-01-01", "07"),
        ("2024-01-01", "0", "2024-01-02", "0"),
        ("2025-04-01", "1", "2025-04-01", "01"),
        ("2025-04-01", "2", "2025-03-31", "2"),
        ("2025-02-30", "1", "2025-04-01", "2"),
        ("2025-3-31", "1", "2025-04-01", "2"),
        ("2025-03-31", "24", "2025-04-01", "2"),
        ("2025-03-31", " 7", "2025-04-01", "2"),
        ("2025-03-31", "007", "2025-04-01", "2"),
        ("2025-03-31", "", "never", "2"),
        (None, "1", "2025-04-01", "2"),
    ]
    columns = (
        "request_id",
        "symbol",
        "start_date",
        "start_hour",
        "end_date",
        "end_hour",
    )
    ids = count()
    return [
        dict(zip(columns, (next(ids), s, *span)))
        for s in (LEAD, "NONE")
        for span in ranges
    ]


def _make_measures(rng: random.Random, open_cents: int, close_cents: int) -> dict:
    high = max(open_cents, close_cents) + rng.randint(0, 9)
    low = min(open_cents, close_cents) - rng.randint(0, 9)
    prices = (Decimal(cents) / 100 for cents in (open_cents, high, low, close_cents))
    volume = Decimal(rng.choice([0, *range(1, 400, 7)])) / 10
    return {
        **dict(zip(PRICES, prices)),
        "base_volume": volume,
        "quote_volume": volume * close_cents / 100,
        "taker_buy_base_volume": rng.choice([None, volume / 4, volume / 2, volume]),
        "taker_buy_quote_volume": rng.choice([None, volume]),
        "trade_count": int(volume),
    }


def _make_archive(rng: random.Random) -> list[dict]:
    """Generate candles that are dense around Monday and Thursday 00:00 and sparse in between."""
    monday = -8 * MINUTES_PER_DAY
    thursday = -5 * MINUTES_PER_DAY
    minutes = [
        *range(monday - 100, monday + 90),
        *range(monday + 400, thursday - 200, 500),
        *range(thursday - 8, thursday + 80),
    ]
    market_moves = {minute: rng.gauss(0, 12) for minute in minutes}
    rows = [
        candle(monday + 1, 5, "SINGLE"),
        *(candle(n, "0.1", "FLATQUNO") for n in minutes),
    ]
    for index, symbol in enumerate([*PAIRS, SPECIAL_CHARS_SYMBOL]):
        cents = 10_000
        for minute in minutes[index * 9 : len(minutes) - index * 5]:
            move = market_moves[minute] * (index % 3 - 1) + rng.gauss(0, 6)
            open_cents, cents = cents, cents + int(move)
            spike = 400 if rng.random() < 0.01 else 0
            row = candle(
                minute, symbol=symbol, **_make_measures(rng, open_cents, cents + spike)
            )
            if rng.random() < 0.02:
                row.update(dict.fromkeys(MEASURES, 0))
            rows += [row] * rng.choices([0, 1, 2, 9], [4, 90, 5, 1])[0]
    rng.shuffle(rows)
    return rows


def _make_revisions(rng: random.Random, archive: list[dict]) -> list[dict]:
    only_candle_in_hour = next(row for row in archive if row["symbol"] == "SINGLE")
    targets = [
        *archive[:12],
        only_candle_in_hour,
        candle(-20 * MINUTES_PER_DAY),
        candle(-8 * MINUTES_PER_DAY, 1, "NEW"),
    ]
    rows = []
    for revision_id in range(70):
        target = rng.choice(targets)
        kind = rng.choice(["withdraw", "repeat", "change"])
        row = {**target, "revision_id": revision_id, "is_withdrawn": kind == "withdraw"}
        row.update(batch_no=rng.choice([1, 2, 5]), issued_at=at(rng.randint(0, 6)))
        if kind != "repeat":
            row.update(
                dict.fromkeys(MEASURES)
                if kind == "withdraw"
                else _make_measures(rng, 90, 95)
            )
        rows.append(row)
    return rows


def _get_streamed_minutes() -> list[int]:
    midnight = -2 * MINUTES_PER_DAY
    active_minutes = [
        *range(-4 * MINUTES_PER_DAY - 5, -4 * MINUTES_PER_DAY),
        *range(midnight - 20, midnight + 75),
    ]
    return [
        minute for minute in active_minutes if not midnight - 2 <= minute < midnight + 3
    ]


def _make_updates(rng: random.Random) -> list[dict]:
    faults = [
        *({name: None} for name in BRONZE.names),
        {"close_price": 0},
        {"low_price": 999},
        {"base_volume": -1},
        {"open_price": "100.001"},
        {"taker_buy_quote_volume": 99_999},
        {"kline_close_time_ms": 1},
        {"interval": "3m"},
        {"symbol": ""},
    ]
    rows, arrival_counter = [{}, {}], count()
    for symbol in STREAMED_SYMBOLS:
        next_id = 0
        for minute in _get_streamed_minutes():
            trade_ids = {"first_trade_id": next_id, "last_trade_id": next_id + 4}
            next_id += rng.choice([5, 5, 5, 5, 3, 8])
            for sent in rng.choice(
                [(), (20,), (60,), (20, 60), (20, 60, 60), (60, 5000)]
            ):
                measures = _make_measures(rng, 10_000, rng.randint(9_970, 10_030))
                row = update(minute, symbol=symbol, sent=sent, **measures, **trade_ids)
                delay = rng.choices([0.5, -1, 90, 9000], [90, 3, 3, 4])[0]
                row["ingestion_time"] = at(
                    minute, sent + delay + next(arrival_counter) / 1e6
                )
                if rng.random() < 0.15:
                    row.update(rng.choice([*faults, {START: ms(minute, 1)}]))
                rows += [row] * rng.choice([1, 1, 1, 1, 3])
                if minute % 5 == 0:
                    rows.append({**row, "interval": "5m"})
    rng.shuffle(rows)
    return rows


def _make_backfill(rng: random.Random) -> list[dict]:
    rows = []
    for fetch_id in range(250):
        minute = rng.randint(-2 * MINUTES_PER_DAY - 25, -2 * MINUTES_PER_DAY + 80)
        symbol = rng.choice(STREAMED_SYMBOLS)
        row = update(minute, symbol=symbol, **_make_measures(rng, 10_000, 10_010))
        row.update(
            fetch_id=fetch_id, fetched_at=at(minute, rng.choice([30, 600, 600, 900]))
        )
        rows.append(
            {**row, **rng.choice([{}, {}, {}, {"low_price": None}, {"symbol": "NEW"}])}
        )
    return rows


def _make_payload(rng: random.Random, minute: int, symbol: str) -> object:
    if rng.random() < 0.15:
        return rng.choice(NON_CANDLE_PAYLOADS)
    overrides = rng.choice(EDGE_CASE_VALUES) if rng.random() < 0.3 else {}
    return payload(minute, symbol, rng.choice([20, 60]), **overrides)


def _make_messages(rng: random.Random) -> list[dict]:
    rows = []
    for symbol in STREAMED_SYMBOLS:
        second = -3000.0
        for _ in range(120):
            second += rng.choices(
                [0, 10, 50, 90, 90.000001, 4000], [8, 40, 40, 8, 3, 1]
            )[0]
            message = _make_payload(rng, int(second // 60), symbol)
            text = json.dumps(message, indent=rng.choice([None, None, 1]))
            text = rng.choice(MALFORMED_JSON) if rng.random() < 0.08 else text
            row = {"stream": symbol, "received_at": at(0, second), "message": text}
            rows.append({"message_id": len(rows), **row})
    rows.append(
        {"message_id": -1, "stream": "only junk", "received_at": at(), "message": "?"}
    )
    rng.shuffle(rows)
    return rows


def _lines(rng: random.Random) -> list[dict]:
    rows = []
    for partition_symbol in (LEAD, SPECIAL_CHARS_SYMBOL, "UNKNOWN"):
        for flush_minute in rng.sample(range(-178, 250, 30), 9):
            lines = []
            for index, symbol in enumerate(rng.choices([partition_symbol, LEAD], k=8)):
                message = _make_payload(
                    rng, flush_minute - rng.choice([1, 3, 4, 4, 200, -70]), symbol
                )
                lines.append(
                    envelope(message, at(flush_minute - 1, (len(rows) + index) / 1e6))
                )
            lines += [lines[0], lines[1][:40]]
            rows += make_raw_file(flush_minute, lines, partition_symbol)
        rows += make_raw_file(flush_minute + 1, lines, partition_symbol)
    return rows
