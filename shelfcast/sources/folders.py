"""Minimal file operations for any Hadoop-compatible file system."""

import json
import re
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A path on the session's Hadoop file system. Handles only paths and small metadata files, never table data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def absolute(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._location).toString()

    def base_depth(self) -> int:
        """Return the directory's depth or, for a file or glob, the depth of its nearest ancestor without wildcards."""
        full_path = (
            self._files.makeQualified(self._location).toUri().getPath().rstrip("/")
        )
        literal_prefix = re.split(r"(?<!\\)[*?[{]", full_path)[0]
        return literal_prefix.count("/") - (
            literal_prefix != full_path or self._files.isFile(self._location)
        )

    def sibling(self, name: str) -> "Folder":
        return (
            Folder(
                self.spark,
                self._files.makeQualified(self._location).getParent().toString(),
            )
            / name
        )

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def numbers(self, partition_column: str) -> list[int]:
        """Return the integer values of the ``<partition_column>=<value>`` subdirectories in ascending order."""
        statuses = self._files.listStatus(self._location) if self.exists() else []
        name_parts = (status.getPath().getName().partition("=") for status in statuses)
        return sorted(
            int(value) for prefix, _, value in name_parts if prefix == partition_column
        )

    def fingerprint(self) -> list[list]:
        """Return the path, size, file count and modification time of each entry matching this path or glob."""
        entries = []
        for status in self._files.globStatus(self._location) or []:
            summary = self._files.getContentSummary(status.getPath())
            path = status.getPath().toString()
            entries.append(
                [
                    path,
                    summary.getLength(),
                    summary.getFileCount(),
                    status.getModificationTime(),
                ]
            )
        return entries

    def read_note(self, name: str) -> dict[str, Any]:
        stream = self._files.open((self / name)._location)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_note(self, name: str, metadata: dict[str, Any]) -> None:
        stream = self._files.create((self / name)._location, False)
        try:
            stream.write(json.dumps(metadata).encode())
        finally:
            stream.close()

    def rename_to(self, target: "Folder") -> None:
        """Rename this directory to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(
                f"{target.path} already exists and is never overwritten."
            )
        if not self._files.rename(self._location, target._location):
            raise OSError(f"Could not rename {self.path} to {target.path}.")
