"""Compare Spark and DuckDB results by column names, types and rows, ignoring row order."""

from __future__ import annotations

import importlib
import importlib.util
import json
import math
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 1e-12

# These columns are small differences of large values, so tolerance scales with the mapped column.
TOLERANCE_SCALE_COLUMNS = {"macd": "ema_12", "macd_signal": "ema_12"}


def get_reference_sql(query) -> str | None:
    """Return the reference SQL for a query, or None if it has none."""
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(
        importlib.import_module(module_name), f"{query.__name__.upper()}_SQL", None
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET timezone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return conn.sql(sql).to_arrow_table()


def _normalize_rows(table: pa.Table) -> list[dict]:
    rows = table.to_pylist()
    if "payload" in table.column_names:
        for row in rows:
            if row["payload"] is not None:
                value = json.loads(
                    row["payload"], parse_float=Decimal, parse_int=Decimal
                )
                row["payload"] = json.dumps(
                    value, sort_keys=True, default=Decimal.as_integer_ratio
                )
    sort_cols = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    return sorted(
        rows, key=lambda row: [(row[name] is not None, row[name]) for name in sort_cols]
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    def dtypes(table: pa.Table) -> list[tuple[str, str]]:
        return [(field.name, str(field.type)) for field in table.schema]

    assert dtypes(actual) == dtypes(expected), f"{dtypes(actual)} != {dtypes(expected)}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(_normalize_rows(actual), _normalize_rows(expected)):
        for name, value in expected_row.items():
            if isinstance(value, float) and row[name] is not None:
                atol = ABSOLUTE_TOLERANCE * expected_row.get(
                    TOLERANCE_SCALE_COLUMNS.get(name), 1
                )
                is_match = math.isclose(
                    row[name], value, rel_tol=RELATIVE_TOLERANCE, abs_tol=atol
                )
            else:
                is_match = row[name] == value
            assert is_match, f"{name} differs:\n{row}\n{expected_row}"


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    assert_same_table(result.toArrow(), run_sql(data_dir, sql))


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())
