"""Folder operations on any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path and the SparkSession used to access it. `folder / "name"` returns a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self._hadoop_path.getName()

    def absolute(self) -> Folder:
        """Return this folder with a fully qualified path, including the file system scheme."""
        return Folder(
            self.spark, self._file_system.makeQualified(self._hadoop_path).toString()
        )

    @property
    def depth(self) -> int:
        """The number of components in the absolute path, including scheme and host."""
        return sum(map(bool, self.absolute().path.split("/")))

    def is_folder(self) -> bool:
        return self._file_system.getFileStatus(self._hadoop_path).isDirectory()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        return sorted(entry.getPath().getName() for entry in self._entries())

    def subfolders(self) -> list[Folder]:
        names = (
            entry.getPath().getName()
            for entry in self._entries()
            if entry.isDirectory()
        )
        return [self / name for name in sorted(names)]

    def data_file_sizes(self) -> list[int]:
        """Return the size in bytes of each file directly in this folder that Spark would read."""
        files = (entry for entry in self._entries() if entry.isFile())
        return [
            file.getLen() for file in files if file.getPath().getName()[0] not in "_."
        ]

    def create(self) -> Folder:
        """Create the folder and its parents if they do not exist."""
        self._file_system.mkdirs(self._hadoop_path)
        return self

    def create_temporary(self) -> Folder:
        """Create the folder, which must not exist, and delete it when the application exits."""
        if self.exists():
            raise FileExistsError(self.path)
        self.create()
        self._file_system.deleteOnExit(self._hadoop_path)
        return self

    @contextmanager
    def created_for_block(self) -> Iterator[Folder]:
        """Create the folder, which must not exist, and delete it when the `with` block exits."""
        self.create_temporary()
        try:
            yield self
        finally:
            self.release_temporary()

    def release_temporary(self) -> None:
        """Delete the folder now, but only if this application made it with `create_temporary`."""
        if self._file_system.cancelDeleteOnExit(self._hadoop_path):
            self._file_system.delete(self._hadoop_path, True)

    def create_marker(self, name: str) -> None:
        """Create an empty marker file, which appears atomically on every file system."""
        if not self._file_system.createNewFile((self / name)._hadoop_path):
            raise FileExistsError((self / name).path)

    def write_file(self, name: str, content: bytes) -> None:
        """Write a small file to this folder. The file must not already exist."""
        stream = self._file_system.create((self / name)._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: Folder) -> None:
        """Rename the folder to `target`, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def _entries(self):
        return self._file_system.listStatus(self._hadoop_path) if self.exists() else []

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
