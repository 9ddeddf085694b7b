"""Directory operations for any file system accessible to Spark."""

import copy
from functools import cached_property

from pyspark.sql import SparkSession


class Folder:
    """Path wrapper exposing Hadoop FileSystem operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return self._at(f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location for every reader."""
        return self._files.makeQualified(self._path).toString()

    @property
    def parent(self) -> "Folder":
        return self._at(self.path.rpartition("/")[0])

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def mark(self, name: str, text: str = "") -> None:
        """Write a marker file, creating the folder if needed."""
        stream = self._files.create((self / name)._path)
        stream.write(text.encode())
        stream.close()

    def read_mark(self, name: str) -> str:
        stream = self._files.open((self / name)._path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def expire_with_application(self) -> None:
        """Register a scratch folder created by this application for deletion on exit."""
        self._files.deleteOnExit(self._path)

    def move_to(self, target: "Folder") -> None:
        """Move this file or folder to ``target``, whose parent must exist.

        If the target folder already exists, recursively move only the files missing from it. This
        also resumes an interrupted move on an object store, where renames copy file by file and
        are not atomic.
        """
        if not target.exists():
            if not self._files.rename(self._path, target._path):
                raise OSError(f"could not move {self.path} to {target.path}")
        elif self._files.getFileStatus(self._path).isDirectory():
            for name in self.names():
                (self / name).move_to(target / name)

    @cached_property
    def _path(self):
        return self._new_path(self.path)

    def _at(self, path: str) -> "Folder":
        folder = copy.copy(self)
        folder.path = path
        vars(folder).pop("_path", None)
        return folder
