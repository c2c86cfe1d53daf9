"""Access small files and directories through the Hadoop FileSystem API, using Spark's configuration."""

from __future__ import annotations

from pyspark.sql import SparkSession


class SharedPath:
    """A path on HDFS, an object store or the local disk, resolved the same way as in Spark's readers."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def children(self) -> list[str]:
        """List the names of the files and subdirectories in this directory."""
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def read_text(self) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write UTF-8 text to a small file, overwriting it if it exists."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write bytes to a small file, overwriting it if it exists."""
        stream = self._files.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def make_temporary_folder(self) -> None:
        """Create a directory that is deleted on application exit. The path must not already exist."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self.make_folder()
        self._files.deleteOnExit(self._path)
