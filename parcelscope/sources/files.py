"""File utilities built on the Hadoop FileSystem API, supporting local, HDFS and object store paths."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system that Spark can read. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._root = self._hadoop.Path(str(location))
        self._fs = self._root.getFileSystem(self._conf)
        self.location = str(location)

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def exists(self, name: str = ".") -> bool:
        return self._fs.exists(self._child(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching a glob pattern such as ``*/part-*``."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus(self._child(pattern)) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Fails if the path already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name, replace=False)

    def move(self, source: str, target: str, replace: bool) -> None:
        """Rename a path, atomically where supported. ``replace`` can overwrite a file but not a non-empty folder."""
        rename_enum = getattr(self._hadoop, "Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE if replace else rename_enum.NONE
        file_context = self._hadoop.FileContext.getFileContext(
            self._fs.getUri(), self._conf
        )
        file_context.rename(self._child(source), self._child(target), options)

    def new_subfolder(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._child(name))
        self._fs.deleteOnExit(self._child(name))
        return name

    def discard(self, name: str) -> None:
        """Recursively delete a subfolder. Use only on uniquely named subfolders that the caller created."""
        self._fs.delete(self._child(name), True)

    def _child(self, name: str):
        return self._fs.makeQualified(self._hadoop.Path(self._root, name))
