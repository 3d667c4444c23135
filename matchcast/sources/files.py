"""File utilities for any Hadoop-compatible file system (HDFS, object stores, local)."""

import re

from pyspark.sql import SparkSession

COMMIT_MARKER = "_SUCCESS"

_GLOB_CHARS = re.compile(r"[*?\[\]{}]")


def join_path(folder: str, *names: str) -> str:
    """Join `names` onto `folder`, which may be a path or a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def resolve_path(spark: SparkSession, location: str):
    """Return the Hadoop FileSystem and Path for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the location as a fully qualified URI that resolves identically on every node."""
    file_system, path = resolve_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    file_system, path = resolve_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a single file."""
    file_system, path = resolve_path(spark, location)
    return file_system.isFile(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    return sorted(path.getName() for path in _glob(spark, folder, "*"))


def list_committed_names(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> list[str]:
    """Return the sorted names of subfolders that contain a commit marker."""
    markers = _glob(spark, folder, f"{pattern}/{COMMIT_MARKER}")
    return sorted(marker.getParent().getName() for marker in markers)


def list_nested_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the entries matching `pattern` in any subfolder, as sorted `subfolder/name` paths."""
    paths = _glob(spark, folder, f"*/{pattern}")
    return sorted("/".join(path.toString().split("/")[-2:]) for path in paths)


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small text file."""
    write_bytes(spark, location, text.encode())


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Atomically create a small file by writing to a temporary path and renaming it."""
    file_system, path = resolve_path(spark, location)
    temp_path = path.suffix(".unfinished")
    stream = file_system.create(temp_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not file_system.rename(temp_path, path):
        raise OSError(f"could not create {location}")


def read_text(spark: SparkSession, location: str) -> str:
    """Read the entire contents of a small text file."""
    return spark.read.text(location, wholetext=True).first().value


def _glob(spark: SparkSession, folder: str, pattern: str) -> list:
    file_system, path = resolve_path(
        spark, join_path(_GLOB_CHARS.sub(r"\\\g<0>", str(folder)), pattern)
    )
    return [status.getPath() for status in file_system.globStatus(path) or []]
