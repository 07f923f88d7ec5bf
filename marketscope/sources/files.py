"""File utilities that work on any file system Spark is configured to access."""

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def url_to_escaped_path(url: str) -> str:
    """Decode a file URL as listed by Spark and escape its glob characters."""
    return escape_glob(unquote(url))


class HadoopFiles:
    """Access file metadata and small text files through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsc.hadoopConfiguration()

    def _resolve(self, location: str):
        path = self._new_path(location)
        return path.getFileSystem(self._settings), path

    def absolute(self, location: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, path = self._resolve(location)
        return fs.makeQualified(path).toString()

    def exists(self, location: str) -> bool:
        """Check whether a file or directory exists."""
        fs, path = self._resolve(location)
        return fs.exists(path)

    def size(self, location: str) -> int:
        """Return the size of a file or directory in bytes, or 0 if it does not exist."""
        fs, path = self._resolve(location)
        return fs.getContentSummary(path).getLength() if fs.exists(path) else 0

    def size_of(self, df: DataFrame) -> int:
        """Return the total size in bytes of the directories that contain a DataFrame's input files."""
        return sum(
            self.size(unquote(folder))
            for folder in {file.rpartition("/")[0] for file in df.inputFiles()}
        )

    def matches(self, pattern: str, last: int | None = None) -> list[str]:
        """Return the paths that match a glob, sorted by name and optionally limited to the final ``last`` entries."""
        fs, path = self._resolve(pattern)
        statuses = fs.globStatus(path) or []
        return [
            statuses[index].getPath().toString()
            for index in range(len(statuses))[-last if last else 0 :]
        ]

    def remove(self, location: str) -> None:
        """Recursively delete a directory. Use only on directories that the caller has just created."""
        fs, path = self._resolve(location)
        fs.delete(path, True)

    def read_text(self, location: str) -> str:
        """Read a small text file."""
        fs, path = self._resolve(location)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, location: str, text: str) -> None:
        """Write a small text file, overwriting any existing content."""
        fs, path = self._resolve(location)
        stream = fs.create(path)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def create_text(self, location: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` rather than overwrite an existing file."""
        fs, path = self._resolve(location)
        temp_path = f"{location}.{uuid.uuid4().hex}.draft"
        self.write_text(temp_path, text)
        if fs.exists(path) or not fs.rename(self._new_path(temp_path), path):
            raise FileExistsError(f"another job has written {location}")
