"""Path operations on any Hadoop-compatible file system accessible to Spark."""

import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import SparkSession


class Location:
    """A file or folder, resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self.exists() and self._files.getFileStatus(self._hadoop_path).isFile()

    def size_and_time(self) -> list[int]:
        """Return the file's size in bytes and its modification time."""
        status = self._files.getFileStatus(self._hadoop_path)
        return [status.getLen(), status.getModificationTime()]

    def names(self) -> list[str]:
        """Return the sorted names of this folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._hadoop_path)
        )

    def read_text(self) -> str:
        stream = self._files.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small text file atomically."""
        staging = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(staging._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        staging.move_to(self)

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._files.mkdirs(target._hadoop_path.getParent())
        if not self._files.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def publish(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Write to a staging folder with ``write_fn``, rename it to the subfolder ``name`` and return the final path.

        An existing target folder stays in place until the write completes and is then archived under ``earlier``.
        """
        suffix = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        staging = self / f"_{name}-{suffix}"
        target = self / name
        write_fn(staging.path)
        if target.exists():
            target.move_to(self / f"earlier/{name}-{suffix}")
        staging.move_to(target)
        return target.path

    def new_temporary_folder(self, prefix: str) -> "Location":
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(folder._hadoop_path)
        self._files.deleteOnExit(folder._hadoop_path)
        return folder
