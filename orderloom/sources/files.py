"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

import uuid
from collections.abc import Iterable

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_OWNERSHIP_MARKER_FILE = "_ORDERLOOM"


def join(base_dir: str, *parts: str) -> str:
    """Join path components onto a directory path or URI."""
    return "/".join([str(base_dir).rstrip("/"), *parts])


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def get_file_sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Return the size in bytes of each path that matches a glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return {
        status.getPath().toString(): status.getLen()
        for status in fs.globStatus(hadoop_path) or ()
    }


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def reserve_paths(spark: SparkSession, base_dir: str, names: Iterable[str]) -> None:
    """Reserve ``names`` in ``base_dir`` for this library, whose jobs overwrite them on every run.

    Raises if any of them exists without the ownership marker, so a mistyped path destroys no data.
    """
    marker = join(base_dir, _OWNERSHIP_MARKER_FILE)
    if exists(spark, marker):
        return
    conflicts = [name for name in names if exists(spark, join(base_dir, name))]
    if conflicts and not exists(spark, marker):
        raise FileExistsError(
            f"{join(base_dir, conflicts[0])} exists and was not written by orderloom."
        )
    write_text_file(spark, marker, "")


class TemporaryFolder:
    """A temporary directory in ``parent_dir``, deleted on request or when the application exits."""

    def __init__(self, spark: SparkSession, parent_dir: str):
        self.path = join(parent_dir, f"orderloom-{uuid.uuid4().hex}")
        self._system, self._created = _resolve(spark, self.path)
        self._system.mkdirs(self._created)
        self._system.deleteOnExit(self._created)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._system.delete(self._created, True)
        self._system.cancelDeleteOnExit(self._created)
