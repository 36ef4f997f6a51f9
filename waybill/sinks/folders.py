"""Folder operations for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import SparkSession

# File name prefix of every table data file written by the current process.
OWN_FILES = f"part-{uuid.uuid4().hex[:16]}"
SUCCESS_MARKER = "_SUCCESS"


def generate_unique_name() -> str:
    """Return a unique name that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class Folder:
    """A folder that may or may not exist. `folder / "name"` returns a child path."""

    spark: SparkSession
    path: str
    # Cached JVM Path class and FileSystem, shared with child paths because lookups are slow.
    _handles: list = field(default_factory=list, compare=False, repr=False)

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}", self._handles)

    def exists(self) -> bool:
        fs, path = self._hadoop()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        fs, path = self._hadoop()
        if not fs.exists(path):
            return []
        return sorted(entry.getPath().getName() for entry in fs.listStatus(path))

    def names_starting(self, prefix: str) -> list[str]:
        """Return child names starting with `prefix`, filtered in the JVM to avoid extra calls."""
        fs, path = self._hadoop()
        if not fs.exists(path):
            return []
        glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            f"{prefix}*"
        )
        return sorted(
            entry.getPath().getName() for entry in fs.listStatus(path, glob_filter)
        )

    def any_visible(self) -> str | None:
        """Return any child name visible to Spark (not starting with `_` or `.`), or None."""
        fs, path = self._hadoop()
        if not fs.exists(path):
            return None
        entries = fs.listStatusIterator(path)
        while entries.hasNext():
            name = entries.next().getPath().getName()
            if not name.startswith(("_", ".")):
                return name
        return None

    def has_data(self) -> bool:
        return self.any_visible() is not None

    def size(self) -> int:
        """Return the total size in bytes of all files, including those in subfolders."""
        return sum(file.getLen() for file in self._files())

    def is_own(self) -> bool:
        """Return whether the folder has data files and the current process wrote all of them."""
        found = False
        for file in self._files():
            name = file.getPath().getName()
            if name.startswith(OWN_FILES):
                found = True
            elif name != SUCCESS_MARKER:
                return False
        return found

    def read_text(self) -> str:
        fs, path = self._hadoop()
        with closing(fs.open(path)) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, text: str) -> None:
        """Write `text` to a new file at this path. Fails if the path already exists."""
        fs, path = self._hadoop()
        with closing(fs.create(path, False)) as stream:
            stream.write(text.encode())

    def mark(self, name: str) -> None:
        """Create an empty marker file in this folder, creating parent folders as needed."""
        fs, path = (self / name)._hadoop()
        fs.create(path).close()

    def move_to(self, target: Folder) -> None:
        """Move this folder or file to `target`, which must not exist."""
        fs, path = self._hadoop()
        destination = target._hadoop()[1]
        fs.mkdirs(destination.getParent())
        if fs.exists(destination) or not fs.rename(path, destination):
            raise OSError(f"cannot move {self.path} to {target.path}")

    @contextmanager
    def draft(self, prefix: str) -> Iterator[Folder]:
        """Yield a uniquely named staging subfolder, deleted on success and kept on failure."""
        staging_dir = self / f"{prefix}{generate_unique_name()}"
        yield staging_dir
        staging_dir.discard()

    def discard(self) -> None:
        """Delete the folder recursively. Use only on folders this run created and populated."""
        self.remover()()

    def remover(self) -> Callable[[], object]:
        """Return a callback equivalent to `discard` that works after the Spark session stops."""
        fs, path = self._hadoop()
        return partial(fs.delete, path, True)

    def _files(self) -> Iterator:
        fs, path = self._hadoop()
        stack = [path]
        while stack:
            for entry in fs.listStatus(stack.pop()):
                if entry.isDirectory():
                    stack.append(entry.getPath())
                else:
                    yield entry

    def _hadoop(self):
        if not self._handles:
            path_class = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")
            hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
            self._handles[:] = path_class, path_class(self.path).getFileSystem(
                hadoop_conf
            )
        path_class, fs = self._handles
        return fs, path_class(self.path)
