"""File operations missing from the Spark API, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, replace, substr, url_decode


class Folder:
    """A folder on a Hadoop-compatible file system, accessed with the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        root = self._path_type(str(path))
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri = self._fs.makeQualified(root).toString()

    def path(self, name: str) -> str:
        return f"{self.uri}/{name}"

    def names(self, subfolder: str = ".") -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        path = self._path_type(self.path(subfolder))
        if not self._fs.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(path)
        )

    def file_sizes(self, name: str, is_folder: bool) -> Iterator[tuple[str, int]]:
        """Yield (relative path, size) for a file, or recursively for a subfolder, if it exists."""
        root = self._path_type(self.path(name))
        stack = (
            [root]
            if (self._fs.isDirectory if is_folder else self._fs.isFile)(root)
            else []
        )
        while stack:
            for status in self._fs.listStatus(stack.pop()):
                if status.isDirectory():
                    stack.append(status.getPath())
                else:
                    yield status.getPath().toString()[
                        len(self.uri) + 1 :
                    ], status.getLen()

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._path_type(self.path(name)))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path_type(self.path(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise FileExistsError if it already exists."""
        if self.holds(name):
            raise FileExistsError(self.path(name))
        temp_path = self._path_type(self.path(f"{name}.{uuid.uuid4().hex}.draft"))
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._path_type(self.path(name))):
            raise FileExistsError(self.path(name))

    def remove(self) -> None:
        """Delete the folder recursively. Use only on scratch folders created by this process."""
        self._fs.delete(self._path_type(self.uri), True)

    def relative_path(self) -> Column:
        """Return each row's source file path, relative to this folder, when scanning it."""
        # Spark returns a URI in which "+" is literal, so escape it before URL decoding.
        path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
        return substr(path, lit(len(self.uri) + 2))
