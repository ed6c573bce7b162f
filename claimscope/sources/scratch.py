"""Intermediate results on the cluster's shared storage, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from claimscope.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Directories created by ``materialize`` inside the innermost ``short_lived`` block.
_scoped_temp_paths: ContextVar[list[str] | None] = ContextVar(
    "short_lived", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="claimscope-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(
    spark: SparkSession, prefix: str, within: str | None = None
) -> str:
    """Return a unique path, by default under the checkpoint directory."""
    parent_dir = within or f"{get_checkpoint_dir(spark)}/claimscope"
    return f"{parent_dir}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame for iterative algorithms, preserving its partitioning and row order."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Compute a DataFrame once and store it as temporary Parquet that is deleted on application exit.

    Besides truncating lineage, this gives Spark the DataFrame's actual size. A join broadcasts it only if that is
    below ``spark.sql.autoBroadcastJoinThreshold``; otherwise it shuffles and splits skewed partitions. Spark
    cannot split them if a join input comes directly from an aggregation on the join key, or if the output feeds
    one, so joins on a skewed key materialize those. The result is bound to the ``reader`` session, if given.
    """
    spark = reader or df.sparkSession
    temp_path = new_scratch_path(spark, "scratch")
    df.write.parquet(temp_path)
    if (temp_paths := _scoped_temp_paths.get()) is None:
        files.remove_scratch_folder(spark, temp_path, at_exit=True)
    else:
        temp_paths.append(temp_path)
    return spark.read.schema(df.schema).parquet(temp_path)


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized inside the block when the block exits, for long-running applications."""
    temp_paths = []
    token = _scoped_temp_paths.set(temp_paths)
    try:
        yield
    finally:
        _scoped_temp_paths.reset(token)
        for temp_path in temp_paths:
            files.remove_scratch_folder(spark, temp_path)
