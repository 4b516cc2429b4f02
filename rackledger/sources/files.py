"""File utilities built on the Hadoop FileSystem API, so they work with any path that Spark can read."""

import uuid
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import SparkSession


class PathSummary(NamedTuple):
    """Recursive file count and size in bytes of a path, and the path's own modification time."""

    files: int
    size: int
    modified: int


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def join(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def canonical(spark: SparkSession, path: str) -> str:
    """Return the canonical path: absolute, scheme-qualified and with local symlinks resolved."""
    fs, hadoop_path = _resolve(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri().normalize()
    if uri.getScheme() == "file":
        return "file:" + spark._jvm.java.io.File(uri.getPath()).getCanonicalPath()
    return uri.toString().rstrip("/")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_path_summary(spark: SparkSession, path: str) -> PathSummary:
    fs, hadoop_path = _resolve(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return PathSummary(
        summary.getFileCount(),
        summary.getLength(),
        fs.getFileStatus(hadoop_path).getModificationTime(),
    )


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small file, or None if it doesn't exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(bytearray(content))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def create_atomically(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Create a file atomically by renaming a temporary file. Raise ``FileExistsError`` if it already exists."""
    temp_path = join(folder, f".{name}-{uuid.uuid4().hex}")
    write_text(spark, temp_path, text)
    fs, target = _resolve(spark, join(folder, name))
    if fs.exists(target) or not fs.rename(_resolve(spark, temp_path)[1], target):
        raise FileExistsError(f"{join(folder, name)} was written by another run")


def set_mtimes_in_name_order(spark: SparkSession, folder: str) -> None:
    """Set the modification times of a folder's files one second apart, ascending in name order."""
    fs, hadoop_path = _resolve(spark, folder)
    latest_mtime = fs.getFileStatus(hadoop_path).getModificationTime()
    for age_seconds, name in enumerate(reversed(list_names(spark, folder))):
        fs.setTimes(
            _resolve(spark, join(folder, name))[1],
            latest_mtime - 1000 * age_seconds,
            -1,
        )


class TemporaryFolder:
    """A new, randomly named folder under ``parent``, deleted on application exit or by ``discard``."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = join(parent, f"scratch-{uuid.uuid4().hex}")
        self._system, self._location = _resolve(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def discard(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
