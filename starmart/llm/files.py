"""Direct file I/O from tasks, for formats that Spark does not support.

Each task attempt writes to unique file names and returns one row per file. Spark stores those rows
as the folder's manifest and commits one attempt per task, so the manifest lists exactly the
complete files. Orphaned files from a lost executor are never listed, and so never read.
"""

import uuid

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.folders import Folder

MANIFEST = "manifest"


def folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the URI that tasks use to access a folder."""
    return Folder(spark, folder).uri


def unique_file_name(suffix: str) -> str:
    """Generate a file name that is unique across tasks and task attempts."""
    return f"{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}{suffix}"


def create_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    if isinstance(filesystem, LocalFileSystem):
        filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(path, compression=None, buffer_size=2**20)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def commit_manifest(manifest_df: DataFrame, folder: str) -> DataFrame:
    """Run the file-writing tasks and save their rows as the manifest. Fails if one exists."""
    manifest_df.write.parquet(f"{folder}/{MANIFEST}")
    return read_manifest(manifest_df.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per committed file, with a ``uri`` based on the folder's current location."""
    uri = F.concat(F.lit(f"{folder_uri(spark, folder)}/"), "file")
    return spark.read.parquet(f"{folder}/{MANIFEST}").withColumn("uri", uri)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
