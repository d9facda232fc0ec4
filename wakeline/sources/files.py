"""File utilities for any Hadoop-compatible file system."""

import os
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        location = self._hadoop_path(str(path))
        self._fs = location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._fs.makeQualified(location).toString()
        self._reserved: set[str] = set()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._hadoop_path(self / name))

    def glob(self, pattern: str) -> list[str]:
        statuses = self._fs.globStatus(self._hadoop_path(self / pattern)) or []
        return sorted(
            status.getPath().toString().removeprefix(f"{self.path}/")
            for status in statuses
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return False if it already exists."""
        self._fs.mkdirs(self._hadoop_path(self / name).getParent())
        temp_name = self.reserve(".draft")
        stream = self._fs.create(self._hadoop_path(self / temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        try:
            return self._claim(temp_name, name)
        finally:
            self.discard(temp_name)
            self._reserved.discard(temp_name)

    def publish_folder(self, temp_name: str, name: str) -> None:
        """Rename a fully written folder reserved by this instance to its final name, which must not exist yet."""
        if self.exists(name) or not self._fs.rename(
            self._own_path(temp_name), self._hadoop_path(self / name)
        ):
            raise OSError(f"Cannot publish {self / name}")
        self._reserved.discard(temp_name)

    def _claim(self, temp_name: str, name: str) -> bool:
        """Publish a file if absent. Try a hard link on local and mounted disks, where, unlike HDFS, rename overwrites."""
        if self.path.startswith("file:"):
            try:
                os.link(
                    (self / temp_name).removeprefix("file:"),
                    (self / name).removeprefix("file:"),
                )
                return True
            except FileExistsError:
                return False
            except OSError:
                pass
        return not self.exists(name) and self._fs.rename(
            self._own_path(temp_name), self._hadoop_path(self / name)
        )

    def move(self, name: str, target: str) -> None:
        """Move a file or folder. Both source and target must be within paths reserved by this instance."""
        self._fs.mkdirs(self._own_path(target).getParent())
        if not self._fs.rename(self._own_path(name), self._own_path(target)):
            raise OSError(f"Cannot move {self / name} to {self / target}")

    def reserve(self, prefix: str) -> str:
        """Reserve and return a unique name. Only reserved paths can be deleted, and only through this instance."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._reserved.add(name)
        return name

    def is_own(self, name: str) -> bool:
        return name.split("/")[0] in self._reserved

    def discard(self, name: str) -> None:
        """Recursively delete a path reserved by this instance, or one of its subpaths."""
        self._fs.delete(self._own_path(name), True)

    def create_until_exit(self, name: str) -> None:
        """Create a reserved folder that is deleted when the application exits."""
        self._fs.mkdirs(self._own_path(name))
        self._fs.deleteOnExit(self._own_path(name))

    def _own_path(self, name: str):
        if not self.is_own(name):
            raise PermissionError(f"{self / name} was not made by this run")
        return self._hadoop_path(self / name)
