"""Tests for table storage: which data each write modifies, and crash recovery."""

from __future__ import annotations

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, md5, when

from candlelake.schema import PARTITION_COLUMNS, LONG, STRING, build_schema
from candlelake.sources.storage import Storage
from candlelake.sources.table import Table
from candlelake.sources.versioned import VersionedTable
from tests.rows import list_data_files, make_df, ms, values

COUNTER_SCHEMA = build_schema(name=STRING, time_ms=LONG, total=LONG)
PARTITIONED_SCHEMA = build_schema(total=LONG, symbol=STRING, date=STRING, hour=STRING)
FIRST_HOUR = ("2025-04-01", "00")
SECOND_HOUR = ("2025-04-01", "01")


class SimulatedCrash(Exception):
    pass


def _simulate_crash(*_arguments) -> None:
    raise SimulatedCrash


def _make_counts_df(spark, *rows: tuple[str, int, int]) -> DataFrame:
    return make_df(
        spark,
        COUNTER_SCHEMA,
        [{"name": n, "time_ms": ms(m), "total": t} for n, m, t in rows],
    )


def _sum_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("name", "time_ms").agg(F.sum("total").alias("total"))


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(
        spark,
        str(tmp_path / "counts"),
        COUNTER_SCHEMA,
        ("date", "hour"),
        "time_ms",
        ("name",),
    )


@pytest.fixture
def versions(spark, tmp_path) -> VersionedTable:
    return VersionedTable(spark, str(tmp_path / "versions"), COUNTER_SCHEMA)


def test_table_is_empty_before_first_write(table):
    assert table.read().columns == COUNTER_SCHEMA.names
    assert table.read().isEmpty() and table.read([FIRST_HOUR]).isEmpty()


def test_replace_partitions_preserves_other_partitions(spark, table):
    table.replace_partitions(
        _make_counts_df(spark, ("a", 0, 1), ("b", 60, 1), ("c", 60, 1))
    )
    original_files = list_data_files(table.path)
    table.replace_partitions(_make_counts_df(spark, ("d", 61, 2)))
    assert values(table.read(), "name") == ["a", "d"]
    assert list_data_files(table.path) & original_files == {
        path for path in original_files if "hour=00" in path
    }


def test_replace_partitions_clears_covered_partitions_without_new_rows(spark, table):
    table.replace_partitions(
        _make_counts_df(spark, ("a", 0, 1), ("b", 60, 1), ("c", 120, 1))
    )
    table.replace_partitions(
        _make_counts_df(spark, ("d", 0, 1)), covering=[FIRST_HOUR, SECOND_HOUR]
    )
    assert values(table.read(), "name") == ["c", "d"]


def test_read_by_date_includes_all_hour_partitions(spark, table):
    table.replace_partitions(
        _make_counts_df(spark, ("a", -1, 1), ("b", 0, 1), ("c", 60, 1))
    )
    assert values(table.read([("2025-04-01",), ("2025-04-02",)]), "name") == ["b", "c"]


def test_partition_values_with_special_characters_round_trip(spark, tmp_path):
    symbols = [
        "007",
        "a",
        "A",
        " a ",
        "a/b",
        "a=b%20",
        "a,b",
        "{a}",
        "[a]*?",
        "a\\b",
        "a:b",
        "é",
    ]
    table = Table(spark, str(tmp_path / "filed"), PARTITIONED_SCHEMA, PARTITION_COLUMNS)
    rows = [dict(zip(PARTITION_COLUMNS, (symbol, *FIRST_HOUR))) for symbol in symbols]
    table.replace_partitions(make_df(spark, PARTITIONED_SCHEMA, rows))
    assert values(table.read([FIRST_HOUR]), *PARTITION_COLUMNS) == [
        (s, *FIRST_HOUR) for s in sorted(symbols)
    ]
    for selected_symbols in (symbols[::2], symbols[1::2], ["{a}"]):
        assert values(table.read([FIRST_HOUR], selected_symbols), "symbol") == sorted(
            selected_symbols
        )


def test_append_retry_with_same_batch_id_completes_partial_write(spark, table):
    table.append(_make_counts_df(spark, ("a", 0, 1)), "batch-1")
    table.append(_make_counts_df(spark, ("a", 0, 1)), "batch-10")
    full_batch_df = _make_counts_df(spark, ("a", 0, 1), ("a", 0, 1), ("b", 60, 1))
    for _ in range(2):
        table.append(full_batch_df, "batch-1")
    assert values(table.read(), "name") == ["a", "a", "a", "b"]


def test_task_retry_does_not_duplicate_rows(spark, table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")

    df = _make_counts_df(spark, *((str(n), n * 20, n) for n in range(9)))
    table.replace_partitions(
        df.mapInArrow(fail_first_attempt, COUNTER_SCHEMA), rebalance=False
    )
    assert values(table.read(), "total") == list(range(9))


def test_upsert_is_idempotent_per_batch_id(spark, table):
    for batch_id in ("first", "second", "second", "first"):
        table.upsert(_make_counts_df(spark, ("a", 0, 1)), _sum_totals, batch_id)
    assert values(table.read(), "total") == [2]


@pytest.mark.parametrize("step", ["_publish", "set_marker"])
def test_upsert_retry_after_crash_applies_changes_exactly_once(
    spark, table, monkeypatch, step
):
    table.replace_partitions(_make_counts_df(spark, ("a", 0, 1), ("kept", 0, 7)))
    changes = _make_counts_df(spark, ("a", 0, 1), ("b", 60, 1))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, step, _simulate_crash)
        table.upsert(changes, _sum_totals, "batch")
    table.upsert(changes, _sum_totals, "batch")
    assert values(table.read(), "name", "total") == [("a", 2), ("b", 1), ("kept", 7)]


def test_recover_restores_partition_lost_during_overwrite(spark, table, monkeypatch):
    table.replace_partitions(_make_counts_df(spark, ("kept", 0, 7)))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, "_publish", _simulate_crash)
        table.upsert(_make_counts_df(spark, ("a", 0, 1)), _sum_totals)
    _make_counts_df(spark).write.parquet(
        f"{table.path}/date=2025-04-01/hour=00", mode="overwrite"
    )
    table.recover()
    assert values(table.read(), "name") == ["a", "kept"]


def _merge_totals(stored: DataFrame, changes: DataFrame) -> DataFrame:
    return _sum_totals(stored.unionByName(changes))


def test_amend_merges_only_rows_with_matching_keys(spark, table):
    table.replace_partitions(
        _make_counts_df(spark, ("a", 0, 1), ("kept", 0, 7), ("also", 60, 8))
    )
    matched_names = []

    def record_and_merge(stored: DataFrame, changes: DataFrame) -> DataFrame:
        matched_names.append(values(stored, "name"))
        return _merge_totals(stored, changes)

    table.amend(_make_counts_df(spark, ("a", 0, 1), ("b", 60, 1)), record_and_merge)
    table.amend(_make_counts_df(spark, ("c", 120, 1)), record_and_merge)
    assert matched_names == [["a"], []]
    stored = dict(values(table.read(), "name", "total"))
    assert stored == {"a": 2, "b": 1, "c": 1, "kept": 7, "also": 8}


@pytest.mark.parametrize(
    ("step", "target", "total"),
    [("write_text", "_replaced", 1), ("move", "hour=01", 2), ("move", "_done", 2)],
)
def test_recover_rolls_back_or_completes_crashed_amend(
    spark, table, monkeypatch, step, target, total
):
    table.replace_partitions(
        _make_counts_df(spark, ("a", 0, 1), ("kept", 0, 7), ("also", 60, 8))
    )
    original_method = getattr(Storage, step)

    def crash_at_target(storage: Storage, *args: str) -> None:
        if any(f"/{target}" in arg for arg in args):
            raise SimulatedCrash
        original_method(storage, *args)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Storage, step, crash_at_target)
        table.amend(_make_counts_df(spark, ("a", 0, 1), ("b", 60, 1)), _merge_totals)
    table.recover()
    inserted_rows = [("b", 1)] * (total - 1)
    assert values(table.read(), "name", "total") == [
        ("a", total),
        ("also", 8),
        *inserted_rows,
        ("kept", 7),
    ]


def test_skewed_partition_is_written_by_multiple_tasks(spark, table):
    skew_session = spark.newSession()
    skew_session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")
    skewed_df = skew_session.range(0, 90_000, numPartitions=8).select(
        md5(col("id").cast("string")).alias("name"),
        when(col("id") % 1000 == 0, ms(60)).otherwise(ms(0)).alias("time_ms"),
        col("id").alias("total"),
    )
    table.replace_partitions(skewed_df)
    file_counts = dict(values(table.files().groupBy("hour").count(), "hour", "count"))
    assert file_counts["00"] > 3 and file_counts["01"] == 1
    assert table.read().count() == 90_000


def test_commits_preserve_earlier_versions(spark, versions):
    assert versions.commit(_make_counts_df(spark, ("a", 0, 1)), "first") == 0
    assert versions.commit(_make_counts_df(spark, ("b", 0, 2)), "second") == 1
    reopened_table = VersionedTable(spark, versions.path, COUNTER_SCHEMA)
    assert reopened_table.commit(_make_counts_df(spark, ("c", 0, 3)), "first") == 0
    assert values(reopened_table.read(0), "name") == ["a"]
    assert values(reopened_table.read(), "name", "version") == [("a", 0), ("b", 1)]
    assert values(reopened_table.read(since=1), "name", "version") == [("b", 1)]
    with pytest.raises(LookupError):
        reopened_table.read(2)


def test_incomplete_commit_is_not_visible_to_readers(spark, versions, monkeypatch):
    versions.commit(_make_counts_df(spark, ("a", 0, 1)), "first")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Storage, "move", _simulate_crash)
        versions.commit(_make_counts_df(spark, ("lost", 0, 1)), "second")
    assert values(versions.read(), "name") == ["a"]
    assert versions.commit(_make_counts_df(spark, ("b", 0, 1)), "second") == 1
    assert values(versions.read(), "name") == ["a", "b"]


def test_partition_discovery_limits_tasks_and_preserves_session_conf(spark, tmp_path):
    for i in range(40):
        file = tmp_path / f"symbol=S{i}/date=2025-04-01/hour=00/lines.jsonl"
        file.parent.mkdir(parents=True)
        file.write_text("{}")
    new_session = spark.newSession()
    tracker = spark.sparkContext.statusTracker()
    table = Table(
        new_session,
        str(tmp_path),
        build_schema(*PARTITIONED_SCHEMA[1:], line=STRING),
        PARTITION_COLUMNS,
        file_format="text",
    )
    original_conf = new_session.conf.getAll
    for read_fn in (table.read, table.files):
        previous_job_ids = set(tracker.getJobIdsForGroup())
        df = read_fn([FIRST_HOUR])
        assert df.count() == 40
        jobs = map(
            tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids
        )
        stages = (
            tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
        )
        assert max(stage.numTasks for stage in stages if stage) <= 4
    assert new_session.conf.getAll == original_conf


def test_replaced_partition_is_single_file_with_embedded_checksum(spark, tmp_path):
    table = Table(spark, str(tmp_path), PARTITIONED_SCHEMA, PARTITION_COLUMNS)
    total = 0x1122334455667788
    row = dict(zip(PARTITIONED_SCHEMA.names, (total, "AAA", *FIRST_HOUR)))
    table.replace_partitions(make_df(spark, PARTITIONED_SCHEMA, [row]))
    (file,) = (tmp_path / "symbol=AAA/date=2025-04-01/hour=00").iterdir()
    assert values(table.read(), "total") == [total]
    # Simulate file corruption by zeroing the stored value.
    file.write_bytes(
        file.read_bytes().replace(total.to_bytes(8, "little"), bytes(8), 1)
    )
    with pytest.raises(Exception, match="CRC checksum"):
        table.read().collect()
