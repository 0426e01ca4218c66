"""Directory operations on any Hadoop-compatible file system."""

import re
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_SUCCESS_MARKER = "_SUCCESS"


class Folder:
    """A directory on HDFS, an object store or local disk, identified by its path or URI."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._file_system.exists(self._hadoop_path)

    def require_absent(self) -> None:
        """Raise ``FileExistsError`` if the path exists, to protect existing data."""
        if self.exists():
            raise FileExistsError(f"output folder {self.path} already exists")

    def create(self) -> None:
        """Create the directory and any missing parents."""
        self._file_system.mkdirs(self._hadoop_path)

    def is_complete(self) -> bool:
        """Return whether the directory has a ``_SUCCESS`` marker, indicating a committed write."""
        return (self / _SUCCESS_MARKER).exists()

    def complete_below(self, pattern: str) -> list[str]:
        """Return the sorted relative paths of committed subdirectories that match a glob pattern."""
        markers = (
            self._file_system.globStatus(
                (self / f"{pattern}/{_SUCCESS_MARKER}")._hadoop_path
            )
            or []
        )
        depth = len(pattern.split("/"))
        return sorted(
            "/".join(marker.getPath().toString().split("/")[-depth - 1 : -1])
            for marker in markers
        )

    def numbers_below(self, name: str) -> list[int]:
        """Return the sorted partition values of the ``name=NUMBER`` subdirectories, using a single listing."""
        if not self.exists():
            return []
        jvm = self.spark._jvm
        statuses = self._file_system.listStatus(self._hadoop_path)
        listing = jvm.org.apache.commons.lang3.ArrayUtils.toString(
            jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        )
        return sorted(
            {int(number) for number in re.findall(rf"/{name}=(-?\d+)[,}}]", listing)}
        )

    def write_note(self, name: str, text: str) -> None:
        """Write a small metadata file, prefixed with an underscore so that Spark readers skip it."""
        stream = self._file_system.create((self / f"_{name}")._hadoop_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_note(self, name: str) -> str | None:
        """Read a metadata file written by :meth:`write_note`, or return None if it does not exist."""
        if not (metadata_file := self / f"_{name}").exists():
            return None
        stream = self._file_system.open(metadata_file._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_once(self, write_fn: Callable[["Folder"], None]) -> "Folder":
        """Return the subdirectory of the committed attempt, calling ``write_fn`` first if there is none.

        Each attempt uses a new subdirectory, so partial output from interrupted runs is neither read nor deleted.
        """
        if committed := self.complete_below("attempt=*"):
            return self / committed[0]
        attempt_dir = self / f"attempt={uuid4()}"
        write_fn(attempt_dir)
        return attempt_dir

    def move_to(self, target: "Folder") -> None:
        """Rename the directory to ``target``, which must not exist."""
        target.require_absent()
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")


class ManagedFolder(Folder):
    """A new directory owned by the current run. Only managed directories can be deleted."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.require_absent()

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._file_system.delete(self._hadoop_path, True)


def create_marker_writer(df: DataFrame, completes: bool = True) -> DataFrameWriter:
    """Return a writer that emits a ``_SUCCESS`` marker only if ``completes``, overriding the cluster default."""
    return df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", completes
    )
