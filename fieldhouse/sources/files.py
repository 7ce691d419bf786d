"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import re
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def escaped(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


class Folder:
    """A directory identified by a path or URI. Its ``uri`` is fully qualified."""

    def __init__(self, spark: SparkSession, path: str):
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._make_path(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        if self._fs.getUri().getScheme() == "file":
            # Skip checksum sidecar files, which cannot be renamed atomically with their data file.
            self._fs = self._fs.getRawFileSystem()
        self._spark, self._path = spark, self._fs.makeQualified(hadoop_path)
        self.uri = self._path.toString()

    def exists(self) -> bool:
        return self._fs.isDirectory(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        path_exists = self._fs.exists(self._path)
        return self._fs.getContentSummary(self._path).getLength() if path_exists else 0

    def names(self) -> list[str]:
        """List the names of the files and subdirectories, non-recursively."""
        return [entry.getPath().getName() for entry in self._fs.listStatus(self._path)]

    def find(self, pattern: str) -> list[str]:
        """Return the URIs of the files and directories that match a relative glob pattern."""
        matches = self._fs.globStatus(self._make_path(f"{escaped(self.uri)}/{pattern}"))
        return [entry.getPath().toString() for entry in matches]

    def contains(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a text file atomically: readers see either the old or the new content in full."""
        temp_path = self._child(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._child(name)):
            # Distributed file systems need FileContext with OVERWRITE to replace an existing file.
            rename_enum = getattr(
                self._spark._jvm, "org.apache.hadoop.fs.Options$Rename"
            )
            options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            file_context_cls = getattr(
                self._spark._jvm, "org.apache.hadoop.fs.FileContext"
            )
            file_context = file_context_cls.getFileContext(
                self._path.toUri(), self._fs.getConf()
            )
            file_context.rename(temp_path, self._child(name), options)

    def _child(self, name: str) -> JavaObject:
        return self._make_path(self._path, name)
