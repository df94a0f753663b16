"""Helpers for accessing small files on any file system available to the Spark session."""

import json
from typing import Any
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API with the session's configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        raw_path = self._hadoop_path(str(path))
        self._files = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        # Qualify the path, since the catalog resolves relative paths against its own directory.
        self.path = self._files.makeQualified(raw_path).toString()

    def _at(self, name: str) -> JavaObject:
        return self._hadoop_path(self.path_of(name))

    def path_of(self, name: str) -> str:
        """Return the fully qualified path of a file or subdirectory."""
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the file or subdirectory `name` exists."""
        return self._files.exists(self._at(name))

    def is_file(self, name: str = "") -> bool:
        """Return whether `name` exists and is a file."""
        return self._files.isFile(self._at(name))

    def subfolders(self, name: str = "") -> list[str]:
        """Return the sorted names of the immediate subdirectories, or [] if `name` is missing."""
        entries = self._files.listStatus(self._at(name)) if self.exists(name) else []
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file."""
        return json.loads(self.read_text(name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Atomically create a small JSON file. See `create_bytes`."""
        self.create_text(name, json.dumps(content))

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file. See `create_bytes`."""
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a file, raising `FileExistsError` if it already exists."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, src: str, dst: str) -> None:
        """Rename a file or directory, raising `FileExistsError` if `dst` already exists."""
        renamed = not self.exists(dst) and self._files.rename(
            self._at(src), self._at(dst)
        )
        # If a directory named `dst` was created concurrently, Hadoop moves `src` into it.
        if not renamed or self.exists(f"{dst}/{src.rpartition('/')[2]}"):
            raise FileExistsError(self.path_of(dst))

    def create_temporary(self, prefix: str) -> str:
        """Create a subdirectory that is deleted on application exit and return its path."""
        name = f"{prefix}-{uuid4().hex}"
        temp_dir = self._at(name)
        self._files.mkdirs(temp_dir)
        self._files.deleteOnExit(temp_dir)
        return self.path_of(name)
