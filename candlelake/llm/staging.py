"""Stage intermediate tables in the cluster's shared storage so they survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from candlelake.session import get_checkpoint_dir
from candlelake.sources.storage import Storage

Stage = Callable[[DataFrame], DataFrame]


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function that writes a DataFrame to Parquet and reads it back.

    Unlike a checkpoint, a staged table is compressed and supports column pruning. Staged tables are
    deleted when the context exits, so results that depend on them must be materialized first.
    """
    checkpoint_dir = get_checkpoint_dir(spark)
    with Storage(spark, checkpoint_dir).scratch_folder(checkpoint_dir) as staging_dir:

        def stage(df: DataFrame) -> DataFrame:
            path = f"{staging_dir}/{uuid.uuid4().hex}"
            df.write.parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        yield stage
