"""Tests comparing appends to a table partitioned by symbol and hour with Spark's native writer."""

from __future__ import annotations

from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql.functions import col, count, count_distinct, floor

from candlelake.schema import BRONZE, PARTITION_COLUMNS
from candlelake.sources.parquet_files import append_files
from candlelake.sources.table import Table
from tests.rows import list_data_files, make_df, update, values


def test_append_writes_one_file_per_partition_and_matches_spark_writer(spark, tmp_path):
    symbols = [
        "007",
        "a",
        "A",
        " a ",
        "a/b",
        "a=b%20",
        "{a}",
        "[a]*?",
        "a:b",
        "é",
        "",
        None,
    ]
    timestamps = (
        datetime(year, 1, 2, 3, 4, 5, 6, timezone.utc) for year in (1, 1500, 1969, 9999)
    )
    rows = [{**update(0), "symbol": symbol} for symbol in symbols] * 2 + [{}]
    rows += [
        update(60, "-999999999999.99999999", ingestion_time=timestamp)
        for timestamp in timestamps
    ]
    updates = make_df(spark, BRONZE, rows)
    table, reference = (
        Table(spark, f"{tmp_path}/{name}", BRONZE, PARTITION_COLUMNS)
        for name in ("a b%20", "c")
    )
    table.append(updates)
    updates.write.partitionBy(*PARTITION_COLUMNS).parquet(reference.path)
    assert values(table.read(), *BRONZE.names) == values(
        reference.read(), *BRONZE.names
    )
    partition_dirs = list(Path(table.path).glob("symbol=*/*/*"))
    assert [len(list(partition_dir.iterdir())) for partition_dir in partition_dirs] == [
        1
    ] * 13


def _make_flaky_df(spark, failures: int):
    def fail_after_last_batch(batches):
        yield from batches
        task_context = TaskContext.get()
        if task_context.partitionId() == 1 and task_context.attemptNumber() < failures:
            raise RuntimeError("lost")

    df = spark.range(300_000, numPartitions=2)
    df = df.withColumn("part", floor(col("id") / 100_000).cast("string"))
    return df.mapInArrow(fail_after_last_batch, df.schema)


def test_task_retry_does_not_duplicate_rows(spark, tmp_path):
    root = f"{tmp_path}/table"
    append_files(
        _make_flaky_df(spark, failures=1), root, f"{tmp_path}/stage", ["part"], "part"
    )
    counts = spark.read.parquet(root).agg(count("*"), count_distinct("id"))
    assert counts.first() == (300_000, 300_000) and len(list_data_files(root)) == 4


def test_failed_job_commits_no_files(spark, tmp_path):
    root = f"{tmp_path}/table"
    with pytest.raises(PythonException):
        append_files(
            _make_flaky_df(spark, failures=9),
            root,
            f"{tmp_path}/stage",
            ["part"],
            "part",
        )
    assert not Path(root).exists()
