"""File utilities for the cluster's configured Hadoop file system."""

import posixpath
import re
from uuid import uuid4

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark and Hadoop treat the path literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


class HadoopDirectory:
    """A directory on HDFS, an object store or local disk. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._jvm.org.apache.hadoop.fs
        self._path_class = self._hadoop.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._root = self._path_class(path)
        self._files = self._root.getFileSystem(self._settings)

    def depth(self) -> int:
        """Return the number of components in the directory's absolute path."""
        return self._files.makeQualified(self._root).depth()

    def is_on_local_disk(self) -> bool:
        """Return whether the directory uses the local file system (the ``file`` scheme)."""
        return self._files.getUri().getScheme() == "file"

    def has(self, name: str) -> bool:
        """Return whether the named file or directory exists."""
        return self._files.exists(self._path(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted basenames of all paths matching a glob."""
        statuses = self._files.globStatus(self._path(pattern))
        if not statuses:
            return []
        # Fetch the paths from the JVM as one string to avoid several Py4J calls per path.
        paths = self._jvm.scala.Predef.genericWrapArray(
            self._hadoop.FileUtil.stat2Paths(statuses)
        )
        return sorted(map(posixpath.basename, paths.mkString("\0").split("\0")))

    def read(self, name: str) -> str:
        """Read a small text file into memory."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str, replace: bool = False) -> None:
        """Write a small text file atomically by renaming a temporary file."""
        temp_name = posixpath.join(posixpath.dirname(name), f"_draft-{uuid4().hex}")
        stream = self._files.create(self._path(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_name, name, replace)

    def move(self, source: str, target: str, replace: bool = False) -> None:
        """Rename a file, atomically if possible. Without ``replace``, the target must not exist."""
        rename_enum = getattr(self._hadoop, "Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE if replace else rename_enum.NONE
        context = self._hadoop.FileContext.getFileContext(
            self._files.getUri(), self._settings
        )
        context.rename(self._path(source), self._path(target), options)

    def discard(self, name: str) -> None:
        """Recursively delete a randomly named temporary directory that the caller just created."""
        self._files.delete(self._path(name), True)

    def _path(self, name: str):
        return self._path_class(self._root, name)
