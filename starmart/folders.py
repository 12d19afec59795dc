"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. File names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._location = self._hadoop_path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers that do not share Spark's default file system."""
        return self._files.makeQualified(self._location).toUri().toASCIIString()

    def names(self, pattern: str) -> list[str]:
        """List the names that match a glob pattern, in alphabetical order."""
        return [self._relative(status, pattern) for status in self._glob(pattern)]

    def sizes(self, pattern: str) -> list[int]:
        """Return the size in bytes of each file that matches a glob pattern."""
        return [status.getLen() for status in self._glob(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the alphabetically last name that matches a glob pattern, or None."""
        statuses = self._glob(pattern)
        return (
            self._relative(statuses[len(statuses) - 1], pattern) if statuses else None
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write bytes to a new file. Fails if the file already exists."""
        stream = self._files.create(self._child(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a text file. Fails if the file already exists.

        Conflicts between concurrent writers are reliably detected only on file systems where
        rename is atomic and does not overwrite, such as HDFS.
        """
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        self.write_bytes(temp_name, text.encode())
        temp_path = self._child(temp_name)
        target_path = self._child(name)
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def _glob(self, pattern: str):
        return self._files.globStatus(self._child(pattern)) or []

    @staticmethod
    def _relative(status, pattern: str) -> str:
        depth = pattern.count("/") + 1
        return "/".join(status.getPath().toString().split("/")[-depth:])


class TemporaryFolder(Folder):
    """A new, randomly named directory, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)

    def remove(self) -> None:
        self._files.delete(self._location, True)
        self._files.cancelDeleteOnExit(self._location)
