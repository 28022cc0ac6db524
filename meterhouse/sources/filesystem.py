"""Basic file operations for any file system that Spark can read."""

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system for ``location``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        return [entry.getPath().getName() for entry in self._entries(folder)]

    def last_name(self, folder: str) -> str | None:
        """Return the last entry name in sort order, if any, without fetching the other names."""
        entries = self._entries(folder)
        return entries[len(entries) - 1].getPath().getName() if entries else None

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. Fails if the target already exists."""
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"cannot move {source} to {target}")

    def read_text(self, path: str) -> str:
        return self.read_bytes(path).decode()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def read_bytes(self, path: str) -> bytes:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a file. Fails if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def _entries(self, folder: str):
        return self._fs.globStatus(self._path(f"{folder}/*")) or []
