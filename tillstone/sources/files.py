"""Small-file operations on any file system that Spark can access."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. Method arguments are relative paths."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_class(self.location)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def qualified(self, name: str) -> str:
        """Return an entry's fully qualified URI, which resolves the same way in any application."""
        return self._files.makeQualified(self._resolve(name)).toString()

    def _resolve(self, name: str):
        return self._path_class(self.path(name))

    def exists(self, name: str) -> bool:
        return self._files.exists(self._resolve(name))

    def names(self, folder: str) -> list[str]:
        """List the entry names of a subfolder in sorted order."""
        entries = self._files.listStatus(self._resolve(folder))
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self, folder: str) -> int:
        """Return the total size of a subfolder in bytes."""
        return self._files.getContentSummary(self._resolve(folder)).getLength()

    def move_files(self, staging_dir: str, target_dir: str) -> None:
        """Move data files from a staging folder to the target folder, each one atomically.

        If the target does not exist, the whole staging folder is renamed in one operation.
        """
        moves = [(staging_dir, target_dir)]
        if self.exists(target_dir):
            part_files = (
                name for name in self.names(staging_dir) if name.startswith("part-")
            )
            moves = [
                (f"{staging_dir}/{name}", f"{target_dir}/{name}") for name in part_files
            ]
        self._files.mkdirs(self._resolve(target_dir).getParent())
        for src, dst in moves:
            if not self._files.rename(self._resolve(src), self._resolve(dst)):
                raise OSError(f"could not create {self.path(dst)}")

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_folder(self, name: str) -> None:
        """Create a subfolder if it does not exist."""
        self._files.mkdirs(self._resolve(name))

    def create_text(self, name: str, text: str) -> None:
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically, raising ``FileExistsError`` if it already exists.

        The existence check and the rename are separate steps on local disks and object stores, so
        only one application at a time may create a given path.
        """
        temp_path = self._resolve(f"_drafts/{uuid.uuid4().hex}")
        target = self._resolve(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            error_class = FileExistsError if self._files.exists(target) else OSError
            raise error_class(f"could not create {self.path(name)}")

    def create_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self.create_folder(name)
        self._files.deleteOnExit(self._resolve(name))
        return self.path(name)

    @contextmanager
    def borrow(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder that is deleted when the context exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self.create_folder(name)
        try:
            yield self.path(name)
        finally:
            self._files.delete(self._resolve(name), True)
