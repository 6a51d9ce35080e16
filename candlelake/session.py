"""Spark session configuration and the shared checkpoint directory for intermediate results."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

import candlelake

Result = TypeVar("Result")

# Required for correct results, so these are always set.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # JSON allows duplicate keys; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Performance-only defaults for sessions that the library starts. They never override a value
# already set on the session.
TUNING_SETTINGS = {
    # One symbol can dominate a table, so splitting a skewed join is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Per-file overhead dominates for low-volume symbols, so keep even small writes parallel.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # Raw files are small and slow to parse, so the cost of opening one is relatively low.
    "spark.sql.files.openCostInBytes": "512k",
    # With isolation, each streaming query start gets a new class loader and recompiles its code.
    "spark.sql.artifact.isolation.enabled": "false",
}

# Static settings that can only be set at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column costs more than planning most queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

MAX_BROADCAST_ROWS = 500_000
BATCH_BYTES_PER_TASK = 128 * 2**20

_settings_lock = threading.Lock()

# Pickle the few NumPy kernels by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(candlelake)


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and storage access come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    # Tables have a directory per symbol and hour: list with a task per core, not per directory.
    listing_settings = {LISTING_PARALLELISM_KEY: str(target_parallelism(spark))}
    for key, value in {**TUNING_SETTINGS, **listing_settings}.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return configure_session(spark)


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the settings required for correct results to a running session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def target_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to fully utilize the cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def rate_limit_options(spark: SparkSession) -> dict[str, int]:
    """Return file stream options that split a backlog into micro-batches sized for the cluster."""
    return {"maxBytesPerTrigger": target_parallelism(spark) * BATCH_BYTES_PER_TASK}


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work.

    Its rows may all be in one row group. A scan with more partitions than cores is not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() > num_cores else df.repartition(num_cores)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="candlelake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/candlelake-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def broadcast_if_small(
    lookup_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize a narrow lookup table and add a broadcast hint if it has at most ``max_rows``.

    Larger tables use a shuffle join, where adaptive query execution handles skewed keys.
    """
    materialized_df = materialize(lookup_df)
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= max_rows
        else materialized_df
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions within the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def shuffle_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Temporarily set the shuffle partition count.

    A streaming query started within the block keeps this count for its state store.
    """
    key = "spark.sql.shuffle.partitions"
    with _settings_lock:
        previous_count = spark.conf.get(key)
        spark.conf.set(key, count)
        try:
            yield
        finally:
            spark.conf.set(key, previous_count)


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit partition discovery to one task per core, unless already configured.

    By default Spark starts one task per directory, up to 10,000, which costs far more than the
    listing itself.
    """
    if spark.conf.get(LISTING_PARALLELISM_KEY, None) is not None:
        yield
        return
    spark.conf.set(LISTING_PARALLELISM_KEY, target_parallelism(spark))
    try:
        yield
    finally:
        spark.conf.unset(LISTING_PARALLELISM_KEY)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result], at_once: int | None = None
) -> list[Result]:
    """Run independent Spark actions concurrently, waiting for all before returning or raising."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
