"""Helpers for folders, marker files and small JSON files on Hadoop-compatible file systems."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"


class HadoopPath:
    """A file or folder on a Hadoop-compatible file system, with a ``pathlib``-like interface."""

    def __init__(self, spark: SparkSession, path: object) -> None:
        self._spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self._text}/{name}")

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob; empty if this folder does not exist."""
        return sorted(entry.getPath().getName() for entry in self._matches(pattern))

    def numbered(self, key: str) -> list[int]:
        """Return the partition values of the ``<key>=<number>`` subfolders, sorted numerically."""
        values = (name.removeprefix(f"{key}=") for name in self.names(f"{key}=*"))
        return sorted(int(value) for value in values if value.isdecimal())

    def qualified(self) -> str:
        """Return the fully qualified URI, which does not depend on the working directory."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def touch(self) -> None:
        self._write(b"")

    def replace_table(
        self, rows: DataFrame, file_format: str = "parquet", **options: str
    ) -> None:
        """Overwrite the table at this path and write its success marker.

        Raises ``FileExistsError`` if the path holds anything other than Spark table output, so
        that a mistyped path cannot delete unrelated files.
        """
        file_system, path = self._resolve()
        if file_system.isFile(path) or len(self._matches("[!_.]*")) > len(
            self._matches("part-*")
        ):
            raise FileExistsError(f"{self} holds something other than a table")
        rows.write.save(self._text, file_format, "overwrite", **options)
        self.mark_finished()

    def is_finished(self) -> bool:
        """Return whether this folder has a success marker, meaning that its write completed."""
        return (self / SUCCESS_MARKER).exists()

    def mark_finished(self) -> None:
        """Write the success marker if it is missing, as not all output committers create one."""
        if not self.is_finished():
            (self / SUCCESS_MARKER).touch()

    def write_json(self, document: Any) -> None:
        self._write(json.dumps(document, indent=2).encode())

    def read_json(self) -> Any | None:
        """Return the parsed JSON, or None if the file is missing or only partially written."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return None
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()

    def _matches(self, pattern: str) -> Any:
        file_system, path = (self / pattern)._resolve()
        return file_system.globStatus(path) or ()

    def _write(self, content: bytes) -> None:
        file_system, path = self._resolve()
        stream = file_system.create(path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def _resolve(self) -> tuple[Any, Any]:
        path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        hadoop_conf = self._spark.sparkContext._jsc.hadoopConfiguration()
        return path.getFileSystem(hadoop_conf), path


class TemporaryFolder(HadoopPath):
    """A temporary folder, deleted when its ``with`` block ends or else on application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(
            spark, HadoopPath(spark, parent) / f"{prefix}-{uuid.uuid4().hex}"
        )
        file_system, path = self._resolve()
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)

    def __enter__(self) -> TemporaryFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

    def remove(self) -> None:
        file_system, path = self._resolve()
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)
