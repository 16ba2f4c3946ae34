"""Utilities for file metadata and small marker files on any Hadoop-compatible file system."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = ("_", ".")


class MissingInputError(FileNotFoundError):
    """Raised when a job's input is missing, empty or partially written."""


def join(folder: str, *names: str) -> str:
    """Join path segments onto a directory path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def get_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, so it resolves the same way on every node."""
    file_system, path = get_fs_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, path = get_fs_and_path(spark, location)
    return file_system.exists(path)


def require_exists(spark: SparkSession, location: str, hint: str) -> str:
    """Return the location if it exists; otherwise raise ``MissingInputError`` with ``hint``."""
    if not exists(spark, location):
        raise MissingInputError(f"{location} is missing. {hint}")
    return location


def list_children(spark: SparkSession, location: str) -> list[str]:
    """Return the sorted URIs of a directory's non-hidden entries, or a file's own URI.

    As in Spark's readers, names that start with an underscore or a dot are hidden. Returns an
    empty list if the location does not exist.
    """
    file_system, path = get_fs_and_path(spark, location)
    if not file_system.exists(path):
        return []
    entries = (status.getPath().toString() for status in file_system.listStatus(path))
    return sorted(
        entry for entry in entries if not basename(entry).startswith(_HIDDEN_PREFIXES)
    )


def basename(location: str) -> str:
    """Return the last component of a path."""
    return location.rstrip("/").rpartition("/")[2]


def file_sizes(spark: SparkSession, location: str) -> list[int]:
    """Return the size in bytes of a file, or of each non-hidden file under a directory.

    Files left in hidden directories by incomplete writes are excluded.
    """
    file_system, path = get_fs_and_path(spark, location)

    def list_sizes(status: JavaObject) -> list[int]:
        if status.isFile():
            return [status.getLen()]
        entries = file_system.listStatus(status.getPath())
        visible = (
            entry
            for entry in entries
            if not entry.getPath().getName().startswith(_HIDDEN_PREFIXES)
        )
        return [size for entry in visible for size in list_sizes(entry)]

    return list_sizes(file_system.getFileStatus(path))


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the sum of :func:`file_sizes` for a location."""
    return sum(file_sizes(spark, location))


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write or overwrite a small UTF-8 file."""
    file_system, path = get_fs_and_path(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def read_text(spark: SparkSession, location: str) -> str | None:
    """Return the contents of a small UTF-8 file, or None if it does not exist."""
    file_system, path = get_fs_and_path(spark, location)
    if not file_system.exists(path):
        return None
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()
