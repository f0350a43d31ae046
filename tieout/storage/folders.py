"""Utilities for accessing small files on any file system that Spark is configured for."""

from __future__ import annotations

import os
import threading
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

# File systems with atomic file creation: if several processes create the same file, exactly one succeeds.
_ATOMIC_SCHEMES = ("file", "hdfs", "viewfs", "webhdfs", "swebhdfs")
# File and directory names that Spark's readers skip.
_HIDDEN_NAME_GLOB = "{[_.]*,*._COPYING_}"

_rename_lock = threading.Lock()


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._make_path(location)
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(path)
        self.uri: str = self._path.toString()

    @property
    def creates_atomically(self) -> bool:
        """Whether `create_once` is atomic across processes, not just across threads in this process."""
        return self.uri.partition(":")[0] in _ATOMIC_SCHEMES

    def unused_path(self, prefix: str) -> str:
        """Generate a unique path in this directory that will not collide with other writers."""
        return f"{self.uri}/{prefix}-{uuid.uuid4().hex}"

    def create(self) -> None:
        """Create this directory if it does not exist."""
        self._fs.mkdirs(self._path)

    def new_folder(self, prefix: str) -> Folder:
        """Create an empty, uniquely named subdirectory."""
        folder = Folder(self._spark, self.unused_path(prefix))
        folder.create()
        return folder

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._make_path(self._path, name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._make_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_once(self, name: str, text: str) -> bool:
        """Atomically create a file if it does not exist. Return True for exactly one of any concurrent writers."""
        temp_path = self._make_path(self.unused_path("_draft"))
        target_path = self._make_path(self._path, name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            if self._fs.getScheme() != "file":
                with _rename_lock:
                    return not self._fs.exists(target_path) and self._fs.rename(
                        temp_path, target_path
                    )
            # A POSIX rename would overwrite an existing target, whereas creating a hard link fails.
            os.link(temp_path.toUri().getPath(), target_path.toUri().getPath())
            return True
        except FileExistsError:
            return False
        finally:
            self._fs.delete(temp_path, False)


class TemporaryFolder(Folder):
    """A randomly named temporary directory. It is deleted when Spark exits, or earlier by calling `remove`."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent._spark, parent.unused_path(prefix))
        self.create()
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


def list_input_paths(rows: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of a DataFrame. Unlike a scan, this includes empty files.

    The paths stay in the JVM, which already holds them for the reader.
    """
    spark = rows.sparkSession
    jvm = rows.sparkSession._jvm
    input_files = jvm.scala.runtime.ScalaRunTime.genericWrapArray(
        rows._jdf.inputFiles()
    )
    return DataFrame(
        spark._jsparkSession.createDataset(input_files, jvm.Encoders.STRING()).toDF(),
        spark,
    ).toDF("uri")


def iter_hidden_paths(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield the paths at or below a directory or glob that Spark treats as hidden, except ``_SUCCESS`` markers."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    file_system = hadoop.Path(pattern).getFileSystem(spark._jsc.hadoopConfiguration())
    while file_system.globStatus(hadoop.Path(pattern)):
        for status in (
            file_system.globStatus(
                hadoop.Path(pattern), hadoop.GlobFilter(_HIDDEN_NAME_GLOB)
            )
            or ()
        ):
            if status.getPath().getName() != "_SUCCESS":
                yield status.getPath().toString()
        pattern += "/*"
