"""Paths on any file system the session can access: HDFS, an object store or local disk."""

from __future__ import annotations

from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


class Location:
    """A file or folder, accessed through the Hadoop FileSystem API with the session's storage settings.

    Only for path operations and small metadata files. Data is always read and written by Spark.
    """

    def __init__(
        self, file_system: JavaObject, path: JavaObject, path_class: JavaClass
    ):
        self._file_system = file_system
        self._path = path
        self._path_class = path_class

    @classmethod
    def of(cls, spark: SparkSession, uri: str) -> Location:
        path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = path_class(str(uri))
        file_system = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        return cls(file_system, file_system.makeQualified(path), path_class)

    def __truediv__(self, child: str) -> Location:
        return Location(
            self._file_system, self._path_class(self._path, child), self._path_class
        )

    def __str__(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries in this folder that match a glob pattern."""
        statuses = self._file_system.globStatus((self / pattern)._path) or []
        return sorted(status.getPath().getName() for status in statuses)

    def size(self) -> int:
        """Return the size of this file or folder in bytes, or 0 if it does not exist."""
        return (
            self._file_system.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def file_count(self) -> int:
        return self._file_system.getContentSummary(self._path).getFileCount()

    def modified(self) -> int:
        """Return the modification time in epoch milliseconds."""
        return self._file_system.getFileStatus(self._path).getModificationTime()

    def stamp(self) -> str:
        """Return a fingerprint of size and modification time, which changes when a file is redelivered."""
        return f"{self.size()} bytes at {self.modified()}"

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create this file atomically, failing if it already exists."""
        temp_file = self / f"../{uuid4().hex}.draft"
        stream = self._file_system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename to a path that must not exist yet."""
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise (
                FileExistsError(str(target))
                if target.exists()
                else OSError(f"{self} cannot be moved to {target}")
            )


class WorkFolder(Location):
    """A uniquely named temporary folder owned by this run.

    It is removed when its ``with`` block ends, or otherwise on application exit.
    Nothing else in the library deletes files.
    """

    def __init__(self, parent: Location):
        folder = parent / f"work-{uuid4().hex}"
        super().__init__(folder._file_system, folder._path, folder._path_class)
        self.make_folder()
        self._file_system.deleteOnExit(self._path)

    def __enter__(self) -> WorkFolder:
        return self

    def __exit__(self, *_) -> None:
        self.remove()

    def remove(self) -> None:
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)
