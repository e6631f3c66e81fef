"""Directory operations on any Hadoop-compatible file system."""

import re

from pyspark.sql import SparkSession


class Folder:
    """A path on HDFS, an object store or a shared disk, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path_type(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._path = self._system.makeQualified(self._path_type(path))

    @property
    def path(self) -> str:
        """The fully qualified path, as reported by Spark's file sources."""
        return self._path.toString()

    @property
    def uri(self) -> str:
        return self._path.toUri().toString()

    @property
    def arrow_uri(self) -> str:
        """The URI for accessing the directory with a pyarrow file system inside a task."""
        return re.sub("^s3[an]:", "s3:", self.uri)

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._system.getFileStatus(self._path).isFile()

    def create(self) -> None:
        self._system.mkdirs(self._path)

    def children(self) -> list[str]:
        return (
            [entry.getPath().getName() for entry in self._system.listStatus(self._path)]
            if self.exists()
            else []
        )

    def rename_child(self, old_name: str, new_name: str) -> None:
        target = self._child(new_name)
        if self._system.exists(target) or not self._system.rename(
            self._child(old_name), target
        ):
            raise OSError(f"Could not rename {old_name} to {new_name} in {self.path}")

    def merge_into(self, target: "Folder") -> None:
        """Move the contents into ``target``, preserving relative paths and skipping underscore-prefixed names."""
        pending = [(self._path, target._path)]
        while pending:
            source, destination = pending.pop()
            for entry in self._system.listStatus(source):
                old_path = entry.getPath()
                new_path = self._path_type(destination, old_path.getName())
                if old_path.getName().startswith("_"):
                    continue
                if entry.isDirectory() and self._system.exists(new_path):
                    pending.append((old_path, new_path))
                elif not self._system.rename(old_path, new_path):
                    raise OSError(
                        f"Could not move {old_path.toString()} to {target.path}"
                    )

    def remove_child(self, name: str) -> None:
        self._system.delete(self._child(name), True)

    def _child(self, name: str):
        return self._path_type(self._path, name)
