"""Table metadata stored alongside the data, used to restore tables in non-persistent catalogs."""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class TableMetadata:
    """Metadata needed to re-register a table. ``partitions`` maps each label to its location."""

    columns: str
    file_format: str
    location: str
    partition_by: str | None = None
    partitions: dict[str, str] = field(default_factory=dict)


class Storage:
    """Small-file I/O and directory listing on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def names(self, folder: str) -> list[str]:
        """Return a folder's sorted, non-hidden entry names, or an empty list if it is missing."""
        path = self._path(folder)
        entries = self._files.listStatus(path) if self._files.exists(path) else ()
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def exists(self, path: str) -> bool:
        """Return whether the file exists."""
        return self._files.exists(self._path(path))

    def read(self, path: str) -> bytes:
        """Read a file's contents."""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, path: str, content: bytes) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_path = self._path(self._path(path).getParent(), f"_{uuid.uuid4().hex}")
        stream = self._files.create(temp_path)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path(path)):
            raise OSError(f"Could not create {path}.")


class TableMetadataLog:
    """A metadata log with one versioned file per table change. The highest version is current."""

    def __init__(self, storage: Storage, folder: str):
        self._storage, self._folder = storage, folder

    def tables(self) -> list[str]:
        """List the tables that have at least one metadata version."""
        return [
            table for table in self._storage.names(self._folder) if self._count(table)
        ]

    def latest(self, table: str) -> TableMetadata | None:
        """Return the table's latest metadata, or ``None`` if there is none."""
        if version := self._count(table):
            return TableMetadata(
                **json.loads(self._storage.read(self._file(table, version)))
            )
        return None

    def add(self, table: str, metadata: TableMetadata) -> None:
        """Write ``metadata`` as the table's next version."""
        path = self._file(table, self._count(table) + 1)
        self._storage.create(path, json.dumps(asdict(metadata)).encode())

    def _file(self, table: str, version: int) -> str:
        return f"{self._folder}/{table}/{version}.json"

    def _count(self, table: str) -> int:
        """Find the latest version, or 0 if there is none.

        Versions are contiguous, so an exponential search avoids listing an ever-growing folder.
        """
        version, step = 0, 1
        while step:
            if self._storage.exists(self._file(table, version + step)):
                version, step = version + step, 2 * step
            else:
                step //= 2
        return version
