"""Tests for feed message validation and envelopes. Malformed messages are synthetic test data."""

from __future__ import annotations

import json
import random
from decimal import Decimal

from pyspark.sql.types import BinaryType

from candlelake.functions.jsontext import mask_scalar_values
from candlelake.operators.bronze import to_envelope_table
from candlelake.operators.messages import quotes, with_reject_reason, wrap_in_envelopes
from candlelake.schema import INT, LONG, STRING, TIMESTAMP, build_schema
from candlelake.sources.feed import from_kafka_records
from tests.rows import at, feed, make_df, payload, values

REJECTION_REASONS = {
    "": "invalid_json",
    " \n": "invalid_json",
    '{"s":"A","k":{"t":1}': "invalid_json",
    '{"s":"A","k":{"t":1}} trailing': "invalid_json",
    '{"s":"A","k":{"t":1}}{"s":"A","k":{"t":1}}': "invalid_json",
    '{"s":"A","k":{"t":1}},{"__seal__":0}': "invalid_json",
    '{"s":"A","k":{"t":1}}]}': "invalid_json",
    '{"s":"A","k":{"t":1},}': "invalid_json",
    '{"s":"A","k":{"t":01}}': "invalid_json",
    '{"s":"A","k":{"t":NaN}}': "invalid_json",
    '{"s":"A\nB","k":{"t":1}}': "invalid_json",
    "{'s':'A','k':{'t':1}}": "invalid_json",
    "null": "not_object",
    "true": "not_object",
    '""': "not_object",
    "[]": "not_object",
    '[{"s":"A","k":{"t":1}}]': "not_object",
    "{}": "no_symbol",
    '{"S":"A","k":{"t":1}}': "no_symbol",
    '{"s":"","k":{"t":1}}': "no_symbol",
    '{"s":5,"k":{"t":1}}': "no_symbol",
    '{"s":12345678901234567890,"k":{"t":1}}': "no_symbol",
    '{"s":["A"],"k":{"t":1}}': "no_symbol",
    '{"s":"A"}': "no_candle",
    '{"s":"A","k":null}': "no_candle",
    '{"k":"","s":"A"}': "no_candle",
    '{"k":[{"t":1}],"s":"A"}': "no_candle",
    '{"s":"A","k":{}}': "no_start",
    '{"s":"A","k":{"T":1}}': "no_start",
    '{"s":"A","k":{"t":1.5}}': "no_start",
    '{"s":"A","k":{"t":true}}': "no_start",
    '{"s":"A","k":{"t":{"t":1}}}': "no_start",
    '{"s":"A","k":{"t":9223372036854775808}}': "no_start",
    '{"s":"A","k":{"t":"1","c":"n/a"}}': None,
    '\t{ "k" : { "t" : 1 } ,\r\n "s" : "A" }\n': None,
}


def _parse_strict_json(text: str) -> object:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    return json.loads(text, parse_constant=reject_constant, parse_float=Decimal)


def _is_json(text: str) -> bool:
    try:
        _parse_strict_json(text)
    except ValueError:
        return False
    return True


def test_reports_first_matching_rejection_reason(spark):
    validated = with_reject_reason(feed(spark, list(REJECTION_REASONS)))
    assert dict(values(validated, "message", "reason")) == REJECTION_REASONS


def test_json_validation_matches_strict_parser_on_fuzzed_messages(spark):
    rng = random.Random(1)
    original = json.dumps(
        {**payload(0, c=1.2345678901234567), "extra": [1.5, {"a": 'q"\\'}, None]}
    )
    texts = []
    for _ in range(3000):
        position = rng.randrange(len(original) + 1)
        replacement = "".join(rng.choices('{}[],:"\\ 0e.-', k=rng.randint(0, 2)))
        texts.append(
            original[:position] + replacement + original[position + rng.randint(0, 2) :]
        )
    valid_texts = sorted(filter(_is_json, texts))
    messages = feed(spark, texts)
    assert (
        values(wrap_in_envelopes(messages).where("line IS NOT NULL"), "message")
        == valid_texts
    )
    validated = with_reject_reason(messages)
    assert (
        values(validated.where("reason IS DISTINCT FROM 'invalid_json'"), "message")
        == valid_texts
    )
    masked_rows = values(
        messages.withColumn("shape", mask_scalar_values(messages.message)),
        "message",
        "shape",
    )
    assert [
        text for text, masked_text in masked_rows if _is_json(masked_text)
    ] == valid_texts


def test_envelope_is_single_line_minified_json_and_preserves_payload(spark):
    text = '{ "s": "A B",\n "z": 1.50, "Z": "a \\" } b" }'
    assert values(wrap_in_envelopes(feed(spark, [text], [0.25])), "line") == [
        '{"ingestion_time":"2025-04-01T00:00:00.250000+00:00","source_system":"exchange",'
        '"stream":"feed","payload":{"s":"A B","z":1.50,"Z":"a \\" } b"}}'
    ]


def test_any_json_value_round_trips_through_envelope(spark):
    texts = [
        text for text, reason in REJECTION_REASONS.items() if reason != "invalid_json"
    ]
    texts += [
        '"\\ud83d\\ude00   é"',
        "0.123456789012345678901234567",
        '{"a":1,"A":2,"a":3}',
    ]
    unwrapped = values(
        to_envelope_table(wrap_in_envelopes(feed(spark, texts))),
        "ingestion_time",
        "payload",
    )
    assert [_parse_strict_json(text) for _, text in unwrapped] == list(
        map(_parse_strict_json, texts)
    )


def test_messages_are_partitioned_by_symbol_and_next_flush_time(spark):
    texts = ['{"s":"A"}', '{"s":"a"}', '{"s":""}', '{"s":7}', "[]"]
    envelopes = wrap_in_envelopes(feed(spark, texts, [-300.000001, -300, -1, 0, 3300]))
    assert values(envelopes, "message_id", "symbol", "date", "hour") == [
        (0, "A", "2025-03-31", "23"),
        (1, "a", "2025-04-01", "00"),
        (2, "UNKNOWN", "2025-04-01", "00"),
        (3, "UNKNOWN", "2025-04-01", "00"),
        (4, "UNKNOWN", "2025-04-01", "01"),
    ]


def test_quotes_require_symbol_event_time_and_positive_close(spark):
    messages = [
        payload(0),
        payload(0, c="0"),
        payload(0, ""),
        {**payload(0), "E": "n/a"},
    ]
    result = quotes(feed(spark, [json.dumps(message) for message in messages]))
    assert values(result, "message_id", "close_price") == [(0, 11)]


def test_kafka_message_ids_are_unique_across_partitions(spark):
    binary = BinaryType()
    schema = build_schema(
        key=binary,
        value=binary,
        topic=STRING,
        partition=INT,
        offset=LONG,
        timestamp=TIMESTAMP,
    )
    common_fields = {"topic": "candles", "offset": 5, "timestamp": at()}
    records = [{"partition": 0, "key": b"aaa", "value": b"{}"}, {"partition": 1}]
    messages = from_kafka_records(
        make_df(spark, schema, [common_fields | record for record in records])
    )
    assert values(messages, "stream", "message") == [("aaa", "{}"), ("candles", "")]
    assert len(set(values(messages, "message_id"))) == 2
