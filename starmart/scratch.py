"""Working folders under ``spark.checkpoint.dir``, the storage that all executors share."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import Context, ContextVar

from pyspark.sql import DataFrame, SparkSession

from starmart.folders import TemporaryFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"
# Compresses ids and amounts much better than Spark's default codec.
COMPRESSION = "zstd"

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder that is removed when its ``scratch_scope``, if any, or the application ends."""
    folder = TemporaryFolder(spark, _get_shared_root(spark), f"starmart-{purpose}")
    _scoped_folders.get([]).append(folder)
    return folder.path


def create_application_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder that is removed when the application ends, ignoring any ``scratch_scope``."""
    return Context().run(scratch_folder, spark, purpose)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the scratch folders created inside the block on exit.

    Jobs that run repeatedly in one application use this to avoid filling up shared storage.
    """
    created_folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back.

    This truncates the lineage, freezes non-deterministic values, survives executor loss, and gives
    downstream joins accurate size statistics.
    """
    spark = df.sparkSession
    path = f"{scratch_folder(spark, 'step')}/rows"
    df.write.parquet(path, compression=COMPRESSION)
    return spark.read.schema(df.schema).parquet(path)


def _get_shared_root(spark: SparkSession) -> str:
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    # In local mode every task runs on this machine, so the local temp directory is sufficient.
    return f"file:{tempfile.gettempdir()}"
