"""Access to small metadata files on any file system that Spark supports."""

import uuid

from pyspark.sql import SparkSession


class HadoopFolder:
    """A local, HDFS or object-store folder, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        self._folder = self._new_path(path)
        self._files = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())

    def create(self) -> None:
        """Create the folder and its parents if they are missing."""
        self._files.mkdirs(self._folder)

    def has(self, name: str) -> bool:
        """Return whether the folder has an entry with this name."""
        return self._files.exists(self._child(name))

    def has_match(self, pattern: str) -> bool:
        """Return whether any entry matches a glob pattern."""
        return bool(self._files.globStatus(self._child(pattern)))

    def names(self, pattern: str = "*") -> list[str]:
        """List the entry names that match a glob pattern; empty if the folder is missing."""
        entries = self._files.globStatus(self._child(pattern)) or []
        return [entry.getPath().getName() for entry in entries]

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subfolder."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically, without overwriting an existing one."""
        temp_path = self._child(f".{name}.{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was written by someone else")

    def discard(self) -> None:
        """Recursively delete a scratch folder created by this application."""
        self._files.delete(self._folder, True)

    def discard_at_exit(self) -> None:
        """Mark a scratch folder that this application just created for deletion on exit."""
        self._files.deleteOnExit(self._folder)

    def _child(self, name: str):
        return self._new_path(self._folder, name)
