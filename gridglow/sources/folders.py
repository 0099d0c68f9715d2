"""File and directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A path on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._location).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self.exists() and self._files.getFileStatus(self._location).isFile()

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the directory recursively. Only call this on directories the caller just wrote."""
        self._files.delete(self._location, True)

    def read_text(self) -> str:
        with closing(self._files.open(self._location)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        with closing(self._files.create(self._location)) as stream:
            stream.write(text.encode())

    def numbered(self, partition_col: str) -> list[int]:
        """Return the sorted integer values of the children named ``<partition_col>=<value>``."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )
        prefix = f"{partition_col}="
        return sorted(
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        )
