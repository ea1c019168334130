"""Directory listing and small-file I/O on any Hadoop file system configured in Spark."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from typing import Any
from urllib.parse import quote

from pyspark.sql import SparkSession

_VISIBLE_FILE_GLOB = "[!_.]*"


class ConcurrentWriteError(RuntimeError):
    """Raised when multiple jobs have written to a single-writer location."""


class Folder:
    """A Hadoop file system path that supports listing, reading and adding files, not deletion."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def size(self) -> int:
        """Return the total size in bytes of the files at or below this path."""
        return self._files.getContentSummary(self._root).getLength()

    def file_version(self) -> tuple[int, int] | None:
        """Return the size and modification time if the path is a file, otherwise None."""
        status = self._files.getFileStatus(self._root)
        return (
            (status.getLen(), status.getModificationTime()) if status.isFile() else None
        )

    def exists(self) -> bool:
        return self._files.exists(self._root)

    def move_to(self, path: str) -> None:
        """Move this directory to ``path`` on the same file system. The target must not exist."""
        target = self._hadoop_path(path)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(self._root, target):
            raise FileExistsError(path)

    def names(self, pattern: str = _VISIBLE_FILE_GLOB) -> list[str]:
        """Return sorted names matching a glob, or an empty list if the directory is missing."""
        return sorted(entry.getPath().getName() for entry in self._list(pattern))

    def count(self) -> int:
        return len(self._list(_VISIBLE_FILE_GLOB))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._hadoop_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_file(self, name: str, content: bytes) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        target = self._hadoop_path(self._root, name)
        temp_path = self._hadoop_path(self._root, f"_{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            raise FileExistsError(f"{self.path}/{name}")

    def _list(self, pattern: str) -> Sequence:
        if not self.exists():
            return []
        return self._files.listStatus(self._root, self._glob_filter(pattern))


def unfenced() -> None:
    """No-op fencing check for a directory that is private to one job."""


class Journal:
    """An append-only log of consecutively numbered JSON files, with lookup by tag.

    ``fence`` is called before each append and raises if this job is no longer allowed to write.
    """

    def __init__(
        self, spark: SparkSession, path: str, fence: Callable[[], None] = unfenced
    ) -> None:
        self._folder = Folder(spark, path)
        self._fence = fence

    def size(self) -> int:
        return self._folder.count()

    def add(self, tag: str, entry: object, after: int) -> None:
        """Append an entry using optimistic concurrency; ``after`` is the expected current size."""
        self._fence()
        if self.size() != after:
            raise ConcurrentWriteError(
                f"another writer has added to {self._folder.path}"
            )
        name = f"{after + 1:08d}.{quote(tag, safe='')}.json"
        self._folder.add_file(name, json.dumps(entry, indent=1).encode())

    def find(self, tag: str) -> Any:
        """Return the latest entry with this tag, or None if there is no match."""
        names = self._folder.names(f"????????.{quote(tag, safe='')}.json")
        return json.loads(self._folder.read_text(names[-1])) if names else None

    def last(self) -> Any:
        """Return the latest entry, or None if the journal is empty."""
        size = self.size()
        if size == 0:
            return None
        names = self._folder.names(f"{size:08d}.*")
        if len(names) != 1:
            raise ConcurrentWriteError(
                f"entries of {self._folder.path} are doubled or missing"
            )
        return json.loads(self._folder.read_text(names[0]))
