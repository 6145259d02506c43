"""Directory operations on any file system Spark can access, using the Hadoop FileSystem API."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """File operations that the DataFrame API lacks: listing, moving, and reading or writing small text files."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """List file and subdirectory names non-recursively. Return an empty list if the directory does not exist."""
        if not self._fs.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def holds(self, name: str) -> bool:
        """Return whether the directory contains a file or subdirectory with this name."""
        return self._fs.exists(self._path.suffix(f"/{name}"))

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._fs.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        return self._fs.getContentSummary(self._path).getLength()

    def modified(self) -> int:
        """Return the path's last modification time in epoch milliseconds."""
        return self._fs.getFileStatus(self._path).getModificationTime()

    def move(self, name: str, new_name: str) -> None:
        """Move a file to another path within this directory."""
        target = self._path.suffix(f"/{new_name}")
        self._fs.mkdirs(target.getParent())
        if self.holds(new_name) or not self._fs.rename(
            self._path.suffix(f"/{name}"), target
        ):
            raise FileExistsError(f"{self.path}/{new_name} was written by another job")

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._fs.open(self._path.suffix(f"/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a new text file by writing a temporary file and renaming it."""
        temp_name = f".{name}.{uuid.uuid4().hex}"
        stream = self._fs.create(self._path.suffix(f"/{temp_name}"), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)


class TemporaryFolder(Folder):
    """A new, uniquely named directory that is deleted on release or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(
            spark, f"{parent.rstrip('/')}/stayrank-{label}-{uuid.uuid4().hex}"
        )
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def release(self) -> None:
        """Delete the directory immediately."""
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)
