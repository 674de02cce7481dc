"""File operations for jobs, on any file system that Spark is configured for."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import accumulate
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import SparkSession


def enclosing(path: str) -> list[str]:
    """Return the ancestors of ``path``, outermost first, followed by the path itself."""
    return list(accumulate(path.split("/"), lambda folder, name: f"{folder}/{name}"))


class FileSystem:
    """Wrapper for the Hadoop file system (local, HDFS, object store) that contains ``location``.

    It never deletes anything outside the directories that this instance has allocated.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._location = location
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())
        self._claimed: set[str] = set()

    def qualified(self, path: str) -> str:
        """Return the fully qualified ``path``, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def arrow_uri(self, path: str) -> str:
        """Convert ``path`` to a URI that lets pyarrow open the same file system inside a task."""
        return quote(self.qualified(path), safe=":/@").replace("s3a://", "s3://", 1)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the entry names in ``folder``, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return [
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(folder))
        ]

    def make_folder(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a new file; an existing one is never overwritten."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not already exist."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def folder_until_exit(self, label: str) -> str:
        """Create a temporary directory under ``location``, deleted when the application exits."""
        temp_dir = self._new_folder(label)
        self._fs.deleteOnExit(self._path(temp_dir))
        return temp_dir

    @contextmanager
    def folder_for_block(self, label: str) -> Iterator[str]:
        """Yield a temporary directory under ``location``, deleted when the ``with`` block exits."""
        temp_dir = self._new_folder(label)
        try:
            yield temp_dir
        finally:
            self._fs.delete(self._path(temp_dir), True)

    def claim(self, parent: str, label: str) -> str:
        """Reserve a unique directory name in ``parent``, which :meth:`release` may later delete."""
        name = f"{label}-{uuid4().hex}"
        self._claimed.add(f"{parent}/{name}")
        return name

    def release(self, retained_paths: set[str]) -> None:
        """Delete the reserved directories, preserving any ``retained_paths`` within them."""
        protected_paths = {
            ancestor for path in retained_paths for ancestor in enclosing(path)
        }

        def prune(path: str) -> None:
            if path not in protected_paths:
                self._fs.delete(self._path(path), True)
            elif path not in retained_paths:
                for name in self.names(path):
                    prune(f"{path}/{name}")

        for folder in self._claimed:
            prune(folder)
        self._claimed &= protected_paths

    def _new_folder(self, label: str) -> str:
        folder = f"{self._location}/starmart-{label}-{uuid4().hex}"
        self.make_folder(folder)
        return folder
