"""Directory listing and JSON metadata files on any file system that Spark can write to."""

import json
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. This class never deletes files."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._to_path(self.path)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._system.makeQualified(self._root).toString()

    def uri(self) -> str:
        """Return the absolute URI, which readers other than Spark can also resolve."""
        return self._system.makeQualified(self._root).toUri().toASCIIString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder doesn't exist."""
        if not self._system.exists(self._root):
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._root)
        )

    def holds(self, name: str) -> bool:
        """Return whether the named entry exists."""
        return self._system.exists(self._child(name))

    def size_of(self, name: str) -> int:
        """Return the total size of a file or subfolder in bytes."""
        return self._system.getContentSummary(self._child(name)).getLength()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, raising ``FileExistsError`` if the target exists or the rename fails."""
        if self.holds(new_name) or not self._system.rename(
            self._child(name), self._child(new_name)
        ):
            raise FileExistsError(f"{self.path}/{new_name}")

    def write_note(self, name: str, metadata: dict | list) -> None:
        """Atomically create a small JSON metadata file."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._child(temp_name), False)
        try:
            stream.write(
                json.dumps(metadata, ensure_ascii=False, indent=1, default=str).encode()
            )
        finally:
            stream.close()
        self.rename(temp_name, name)

    def read_note(self, name: str) -> dict | list:
        """Read a JSON metadata file written by ``write_note``."""
        stream = self._system.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()
