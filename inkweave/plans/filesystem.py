"""Basic file operations on any file system that Spark can resolve."""

from __future__ import annotations

import re
import uuid

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a `Location.uri` to an Arrow file system and path, for use inside tasks.

    The URI is not percent-encoded.
    """
    root, path = re.fullmatch(r"([^:/]+:(?://[^/]*)?)(.*)", uri, re.DOTALL).groups()
    file_system, base_path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", root) + "/")
    return file_system, base_path.rstrip("/") + path


class Location:
    """A path or URI, resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, uri: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(uri)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def matches(self) -> list[str]:
        """Return the fully qualified paths matching this glob pattern, sorted by name."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._path) or ()
        ]

    def last_match(self) -> str | None:
        """Return the last path by name matching this glob pattern, or None if nothing matches."""
        statuses = self._fs.globStatus(self._path)
        return statuses[len(statuses) - 1].getPath().toString() if statuses else None

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Write `text` atomically by renaming a temporary file; the target must not exist yet."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(self._path) or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(
                f"another writer has published {self._path.toString()}"
            )

    def remove(self) -> None:
        """Delete this path recursively."""
        self._fs.delete(self._path, True)
