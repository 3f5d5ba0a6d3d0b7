"""Lightweight metadata operations on the Hadoop file systems that Spark reads and writes."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import islice

from pyspark.sql import SparkSession


def generate_unique_name() -> str:
    """Return a name that is unique across runs and sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%d%H%M%S%f}_{uuid.uuid4().hex[:12]}"


class Folder:
    """A folder on any Hadoop file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._jvm = spark, spark._jvm
        self._to_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._to_path(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def __iter__(self) -> Iterator[str]:
        """Lazily yield the names of the folder's entries, in no particular order."""
        if self._files.exists(self._path):
            entries = self._files.listStatusIterator(self._path)
            while entries.hasNext():
                yield entries.next().getPath().getName()

    def names(self) -> list[str]:
        return sorted(self)

    def is_empty(self) -> bool:
        return not any(self)

    def holds(self, name: str) -> bool:
        return self._files.exists(self._to_path(self._path, name))

    def size_in_bytes(self, name: str = ".") -> int:
        return self._files.getContentSummary(
            self._to_path(self._path, name)
        ).getLength()

    def move(self, name: str, target: Folder, new_name: str) -> None:
        """Move a file to a folder on the same file system. Raise if the destination file exists."""
        if target.holds(new_name):
            raise FileExistsError(f"{target.uri}/{new_name}")
        paths = self._to_path(self._path, name), self._to_path(target._path, new_name)
        if not self._files.rename(*paths):
            raise OSError(f"could not create {target.uri}/{new_name}")

    def move_parts(
        self,
        target: str,
        prefix: str = "",
        sparing: str | tuple[()] = (),
        below: int | None = None,
    ) -> None:
        """Move the Parquet part files to ``target``, prepending ``prefix`` to their names.

        Files whose names start with ``sparing`` are skipped. If ``below`` is set, only files
        smaller than that many bytes are moved.
        """
        parts = [
            n for n in self if n.endswith(".parquet") and not n.startswith(sparing)
        ]
        parts = [
            name for name in parts if below is None or self.size_in_bytes(name) < below
        ]
        if parts:
            target_folder = Folder(self._spark, target)
            target_folder.create()
            for name in parts:
                self.move(name, target_folder, f"{prefix}-{name}" if prefix else name)

    def rows_of_only_file(self) -> int | None:
        """Return the footer row count if the folder has exactly one Parquet file, else None."""
        names = list(islice((name for name in self if name.endswith(".parquet")), 2))
        if len(names) != 1:
            return None
        input_file_cls = getattr(
            self._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
        )
        file = input_file_cls.fromPath(
            self._to_path(self._path, names[0]), self._files.getConf()
        )
        reader = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
            file
        )
        try:
            return reader.getRecordCount()
        finally:
            reader.close()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._to_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small file atomically. Raise if it already exists."""
        temp_name = f".{generate_unique_name()}.tmp"
        self.write_text(temp_name, text)
        self.move(temp_name, self, name)

    def write_text(self, name: str, text: str) -> None:
        """Write or overwrite a small file in place. An interrupted write may leave it truncated."""
        stream = self._files.create(self._to_path(self._path, name), True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()


class ManagedFolder(Folder):
    """A new folder owned by this run. These are the only folders this package ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str) -> None:
        self.name = f"{purpose}_{generate_unique_name()}"
        super().__init__(spark, f"{parent}/{self.name}")
        self.create()

    def remove(self) -> None:
        self._files.delete(self._path, True)
