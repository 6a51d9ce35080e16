"""Strict, case-sensitive JSON parsing and casting of parsed values to Spark types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    substring_index,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from candlelake.functions.barriers import once
from candlelake.schema import LONG, STRING, build_schema

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_STRING_OR_WHITESPACE_PATTERN = rf"({_STRING_PATTERN})|[ \t\r\n]++"
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?"


def _schema_with_sentinel(value_schema: StructType) -> StructType:
    return build_schema(
        items=ArrayType(build_schema(*value_schema, __seal__=LONG)), misfit=STRING
    )


def with_parsed_json(
    df: DataFrame,
    text: Column,
    output_col: str,
    source_schema: StructType,
    target_schema: StructType | None = None,
) -> DataFrame:
    """Parse ``text`` in one pass, adding an ``is_json`` flag and the struct column ``output_col``.

    ``is_json`` is true if the text is exactly one JSON value. The struct is null unless that value
    is an object. ``source_schema`` declares its keys, which may differ only by case;
    ``target_schema`` is the same schema with field names that are unambiguous to Spark.

    Spark's parsers stop after the first value and ignore trailing content. To detect it, the text
    is wrapped in an array and followed by a sentinel holding its hash. The sentinel is parsed as
    the second element only if there is no trailing content.
    """
    sentinel = xxhash64("json_text")
    wrapped_json = concat(
        lit('{"items":['),
        "json_text",
        lit(',{"__seal__":'),
        sentinel.cast("string"),
        lit("}]}"),
    )
    parsed = from_json(
        wrapped_json, _schema_with_sentinel(source_schema), _STRICT_JSON_OPTIONS
    )
    parsed = parsed.cast(_schema_with_sentinel(target_schema or source_schema))
    # A corrupt record is malformed JSON or a schema mismatch. Only these few rows are reparsed.
    parsed_sentinel = when(
        col("json.misfit").isNull(), get("json.items", 1)["__seal__"]
    )
    parsed_sentinel = parsed_sentinel.otherwise(
        try_variant_get(try_parse_json(wrapped_json), "$.items[1].__seal__", "long")
    )
    return (
        df.withColumn("json_text", text)
        .withColumn("json", once(parsed))
        .withColumn("is_json", once(parsed_sentinel.eqNullSafe(sentinel)))
        .withColumn(output_col, when(col("is_json"), get("json.items", 0)))
        .drop("json_text", "json")
    )


def quote_long_numbers(text: Column, key_suffixes: str) -> Column:
    """Quote numbers that exceed double precision so that parsing preserves every digit.

    Applies only to values whose key ends in one of the characters in ``key_suffixes``.
    """
    pattern = rf'([{key_suffixes}]"\s*+:\s*+)(?=[-0-9.]{{17}})({_NUMBER_PATTERN})'
    quoted = regexp_replace(text, pattern, '$1"$2"')
    return when(text.rlike(r":\s*+[-0-9.]{17}"), quoted).otherwise(text)


def escape_numbers(text: Column, prefix: str) -> Column:
    """Encode JSON numbers as strings starting with ``prefix`` if a variant would lose precision.

    A variant stores a number exactly only if it has no exponent and at most 38 digits.
    """
    pattern = (
        rf'\G((?:{_STRING_PATTERN}|[^"0-9-]++)*+)({_NUMBER_PATTERN})(?=\s*+[,\]}}])'
    )
    escaped = regexp_replace(text, pattern, f'$1"{prefix}$2"')
    return when(
        text.rlike(r"[:,\[]\s*+-?(?:[0-9.]{38}|[0-9.]++[eE])"), escaped
    ).otherwise(text)


def unescape_numbers(text: Column, prefix: str) -> Column:
    """Reverse ``escape_numbers`` in a JSON document or a single extracted value."""
    unescaped = regexp_replace(text, f'"?{prefix}([^"]*+)"?', "$1")
    return when(text.contains(prefix), unescaped).otherwise(text)


def compact(text: Column) -> Column:
    """Minify valid JSON by removing only the whitespace between tokens."""
    has_whitespace = (
        text.contains(" ")
        | text.contains("\n")
        | text.contains("\r")
        | text.contains("\t")
    )
    return when(
        has_whitespace, regexp_replace(text, _STRING_OR_WHITESPACE_PATTERN, "$1")
    ).otherwise(text)


def mask_scalar_values(text: Column) -> Column:
    """Mask simple scalar values, preserving the keys, value types and validity of the JSON."""
    masked = regexp_replace(text, r'":"(?<=[a-zA-Z]":")[-+.:@\w]++"', '":""')
    return regexp_replace(masked, r'":(?<=[a-zA-Z]":)[1-9][0-9]*+', '":1')


def json_type(variant: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, object or array."""
    variant_type = schema_of_variant(variant)
    return (
        when(variant_type == "STRING", "string")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type == "VOID", "null")
        .when(variant_type.startswith("OBJECT"), "object")
        .when(variant_type.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def string_value(variant: Column) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(variant) == "STRING", variant.cast("string"))


def convert(text: Column, data_type: DataType) -> Column:
    """Cast a JSON scalar's text to ``data_type``, returning null on invalid input or overflow."""
    if data_type != LONG:
        return text.try_cast(data_type)
    # Integers may also be written with a zero fractional part or in scientific notation.
    decimal_text = text.try_cast("decimal(38,18)").try_cast(STRING)
    digits = substring_index(decimal_text, "." + "0" * 18, 1)
    return coalesce(text.try_cast(data_type), digits.try_cast(data_type))
