"""File operations that the DataFrame API lacks, implemented on the cluster's Hadoop FileSystem."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(self._path).toString()

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory with the given name exists."""
        return self._fs.exists(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """List the names of the files and subdirectories that match a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._fs.globStatus(self._child(pattern)) or []
        ]

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raise `FileExistsError` if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a fully written file or directory to its final name. Raise `FileExistsError` if that name exists."""
        self._fs.mkdirs(self._child(name).getParent())
        if self.has(name) or not self._fs.rename(
            self._child(temp_name), self._child(name)
        ):
            raise FileExistsError(f"{self.uri}/{name}")

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[str]:
        """Yield the URI of a new, uniquely named subdirectory and delete it when the context exits."""
        name = self._make_child(prefix)
        try:
            yield f"{self.uri}/{name}"
        finally:
            self._fs.delete(self._child(name), True)

    def child_until_exit(self, prefix: str) -> str:
        """Return the URI of a new, uniquely named subdirectory that is deleted when the application exits."""
        name = self._make_child(prefix)
        self._fs.deleteOnExit(self._child(name))
        return f"{self.uri}/{name}"

    def _make_child(self, prefix: str) -> str:
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._child(name))
        return name

    def _child(self, name: str) -> JavaObject:
        return self._path.suffix(f"/{name}")
