"""Hadoop file system operations that the DataFrame API does not provide."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system, which is resolved from the path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path_class(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _at(self, name: str):
        return self._path_class(self / name)

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same directory in any process."""
        return self._files.makeQualified(self._path_class(self.path)).toString()

    def create(self) -> None:
        """Create the directory. Raises ``FileExistsError`` if it exists and is not empty."""
        if self.matches("*"):
            raise FileExistsError(self.path)
        self._files.mkdirs(self._path_class(self.path))

    def has(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def has_file(self, name: str) -> bool:
        return self._files.getFileStatus(self._at(name)).isFile()

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def matches(self, pattern: str) -> list[str]:
        """Return the base names of the paths that match a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._at(pattern)) or []
        ]

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last file name that matches a glob pattern, if any."""
        matches = self._files.globStatus(self._at(pattern))
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. Raises ``FileExistsError`` if it exists."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._at(name)):
            raise FileExistsError(self / name)


class ScratchFolder(Folder):
    """A uniquely named temporary directory. The library never deletes any other kind of directory."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(
            spark, f"{parent.rstrip('/')}/starloom-scratch-{uuid.uuid4().hex}"
        )

    def remove(self) -> None:
        self._files.delete(self._path_class(self.path), True)
