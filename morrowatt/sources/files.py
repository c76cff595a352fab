"""File operations missing from the DataFrame API, for any Hadoop file system the session can access."""

from __future__ import annotations

from pyspark.sql import SparkSession


class FilePath:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the total size of the file or directory in bytes, or 0 if it does not exist."""
        return (
            self._system.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def remove_folder(self) -> None:
        self._system.delete(self._path, True)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._system.create(self._path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
