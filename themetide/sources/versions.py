"""Atomic commits using versioned manifests.

Spark's overwrite mode deletes old files before writing new ones, so a job that fails midway loses the data. Instead,
jobs write to a new directory and then commit a numbered manifest listing the active directories. Readers use the
latest manifest, so they always see a complete snapshot. No files are deleted.
"""

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from themetide.errors import ConcurrentWriteError


class Folder:
    """A directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI. Paths without a scheme use Spark's default file system, which may not be local."""
        return self._files.makeQualified(self._at("")).toUri().toASCIIString()

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def names_in(self, name: str) -> list[str]:
        if not self.exists(name):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._at(name))
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> bool:
        """Create a text file atomically by renaming a temp file. Return False if it already exists."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.exists(name) and self._files.rename(temp_path, self._at(name))


@dataclass(frozen=True)
class Version:
    """A snapshot's data directories, relative to the dataset root. Version 0 means nothing has been committed."""

    number: int
    parts: tuple[str, ...]


class VersionedFolder(Folder):
    """The root directory of a versioned dataset. Assumes a single writer at a time."""

    @staticmethod
    def _listing(number: int) -> str:
        return f"_versions/{number:010d}.json"

    def _version(self, number: int) -> Version:
        return Version(
            number,
            tuple(json.loads(self.read_text(self._listing(number)))) if number else (),
        )

    def current(self) -> Version:
        """Return the latest version. Numbers are contiguous, so binary search avoids listing every manifest."""
        low, high = 0, 1
        while self.exists(self._listing(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self.exists(self._listing(mid)) else (low, mid)
        return self._version(low)

    @staticmethod
    def new_part() -> str:
        return f"data/{uuid.uuid4().hex}"

    def publish(self, base_version: Version, parts: Iterable[str]) -> None:
        if not self.add_text(
            self._listing(base_version.number + 1), json.dumps(list(parts), indent=1)
        ):
            raise ConcurrentWriteError(
                f"{self.path} was saved by another job in the meantime; run this one again."
            )

    def replace_with(self, write: Callable[[str], None]) -> None:
        """Call ``write`` with a new directory and, on success, commit it as the entire dataset."""
        base_version = self.current()
        part = self.new_part()
        write(f"{self.path}/{part}")
        self.publish(base_version, [part])

    def clear(self) -> None:
        """Commit an empty version unless the current one has no parts."""
        if (base_version := self.current()).parts:
            self.publish(base_version, [])

    def current_paths(self) -> list[str]:
        return [f"{self.path}/{part}" for part in self.current().parts]

    def superseded_paths(self) -> list[str]:
        """List directories used only by older versions, for a retention job to delete once no reader needs them."""
        latest = self.current()
        old_parts = {
            part
            for number in range(1, latest.number)
            for part in self._version(number).parts
        }
        return [f"{self.path}/{part}" for part in sorted(old_parts - set(latest.parts))]
