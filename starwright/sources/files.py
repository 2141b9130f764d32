"""Minimal file operations for publishing tables on any file system that Spark supports."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. Entries are never overwritten or deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_class(path)
        self._file_system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self._file_system.exists(self._path):
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def has(self, name: str) -> bool:
        """Return whether an entry with this name exists, even if it is hidden."""
        return self._file_system.exists(self._path_class(self._path, name))

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._file_system.open(self._path_class(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a UTF-8 text file; see ``create``."""
        return self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> bool:
        """Create a small file atomically by renaming a hidden temp file; return False if it already exists."""
        temp_name = f"_{uuid.uuid4().hex}"
        stream = self._file_system.create(
            self._path_class(self._path, temp_name), False
        )
        try:
            stream.write(content)
        finally:
            stream.close()
        return self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> bool:
        """Rename an entry; return False if ``new_name`` already exists."""
        old_path, new_path = (
            self._path_class(self._path, entry) for entry in (name, new_name)
        )
        return not self.has(new_name) and self._file_system.rename(old_path, new_path)
