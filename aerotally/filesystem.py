"""Lightweight metadata operations on any file system that Spark can read."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper for the Hadoop file system at ``location``: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path(location).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._files.isFile(self._path(path))

    def absolute(self, path: str) -> str:
        return self._files.makeQualified(self._path(path)).toString()

    def names(self, folder: str) -> list[str]:
        """Return the sorted names directly under ``folder``; empty if it does not exist."""
        if not self.exists(folder):
            return []
        entries = self._files.listStatus(self._path(folder))
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self, path: str) -> None:
        self._files.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        with closing(self._files.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, path: str, text: str, staging_path: str) -> None:
        """Write to ``staging_path``, then rename to ``path`` so readers see no partial file."""
        with closing(self._files.create(self._path(staging_path), False)) as stream:
            stream.write(text.encode())
        self.publish(staging_path, path)

    def publish(self, staging_path: str, path: str) -> None:
        """Rename a staged file or folder to its final path, which must not already exist."""
        if self.exists(path) or not self._files.rename(
            self._path(staging_path), self._path(path)
        ):
            raise FileExistsError(path)

    def remove(self, path: str) -> None:
        self._files.delete(self._path(path), True)
