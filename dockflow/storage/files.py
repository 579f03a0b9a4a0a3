"""Hadoop file system helpers for listing, renaming, and reading or writing small metadata files."""

import json
import uuid

from pyspark.sql import SparkSession


def _hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.{name}")


class Folder:
    """A folder on local disk, HDFS or an object store. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = _hadoop_class(spark, "fs.Path")
        self._fs = self._at().getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, as required by readers outside Spark."""
        return self._fs.makeQualified(self._at()).toUri().toASCIIString()

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries."""
        if not self._fs.exists(self._at()):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._at())
        )

    def data_files(self, prefix: str = "") -> list[str]:
        """Recursively list the relative paths of non-empty, non-hidden files."""
        paths = []
        for entry in (
            self._fs.listStatus(self._at(prefix)) if self.holds(prefix) else []
        ):
            name = entry.getPath().getName()
            if name.startswith(("_", ".")):
                continue
            if entry.isDirectory():
                paths += self.data_files(f"{prefix}{name}/")
            elif entry.getLen():
                paths.append(prefix + name)
        return sorted(paths)

    def holds(self, name: str) -> bool:
        """Return whether the named entry exists."""
        return self._fs.exists(self._at(name))

    def contains(self, path: str) -> bool:
        """Return whether ``path`` is this folder or a descendant, comparing qualified paths."""
        other = self._hadoop_path(str(path))
        qualified = (
            other.getFileSystem(self._fs.getConf()).makeQualified(other).toString()
        )
        return f"{qualified}/".startswith(
            f"{self._fs.makeQualified(self._at()).toString()}/"
        )

    def rename(self, name: str, new_name: str) -> None:
        """Move a file to another relative path, raising if the destination exists."""
        destination = self._at(new_name)
        self._fs.mkdirs(destination.getParent())
        if self._fs.exists(destination) or not self._fs.rename(
            self._at(name), destination
        ):
            raise FileExistsError(f"{self.path}/{new_name} was written by another job")

    def read_json(self, name: str) -> dict:
        """Read and parse a JSON file."""
        stream = self._fs.open(self._at(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically, raising if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def create_json(self, name: str, content: dict) -> None:
        """Write a JSON file atomically using :meth:`create`."""
        self.create(name, json.dumps(content, default=str, indent=1).encode())


class ManagedFiles(Folder):
    """A caller-owned folder in which only files published by this instance can be deleted."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._placed: set[str] = set()

    def place(self, staged_name: str, name: str) -> None:
        """Publish a file written by this run under its final name."""
        self.rename(staged_name, name)
        self._placed.add(name)

    def withdraw(self, name: str) -> bool:
        """Delete a file if this instance published it, and return whether it was deleted."""
        if name not in self._placed:
            return False
        self._placed.remove(name)
        return self._fs.delete(self._at(name), False)


class ManagedFolder(Folder):
    """A folder with a generated unique name, making it the only kind that is safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._fs.delete(self._at(), True)
        self._fs.cancelDeleteOnExit(self._at())


class TemporaryFolder(ManagedFolder):
    """A new folder that is deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, parent, prefix)
        self._fs.mkdirs(self._at())
        self._fs.deleteOnExit(self._at())


def read_file_head(spark: SparkSession, path: str, max_bytes: int) -> tuple[bytes, int]:
    """Return up to the first ``max_bytes`` decompressed bytes of a file, and its size on disk."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    file_path = _hadoop_class(spark, "fs.Path")(path)
    fs = file_path.getFileSystem(hadoop_conf)
    codec = _hadoop_class(spark, "io.compress.CompressionCodecFactory")(
        hadoop_conf
    ).getCodec(file_path)
    stream = (
        codec.createInputStream(fs.open(file_path)) if codec else fs.open(file_path)
    )
    try:
        return bytes(stream.readNBytes(max_bytes)), fs.getFileStatus(file_path).getLen()
    finally:
        stream.close()
