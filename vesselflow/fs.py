"""File-system checks on any path Spark can read (local, HDFS, object stores).

They go through Hadoop's FileSystem API in the session's JVM, the same layer
Spark's own readers and writers use.
"""

from __future__ import annotations

import os

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on whatever file system it names."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def uri_path(spark: SparkSession, path: str) -> str:
    """The absolute path in the percent-encoded form in which Spark reports files."""
    fs, p = _fs(spark, path)
    return str(fs.makeQualified(p).toUri().getRawPath())


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether a path exists and is a folder."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def remove_tree(spark: SparkSession, path: str) -> None:
    """Remove a folder with all it holds. For folders that the caller made itself."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return [str(s.getPath().getName()) for s in fs.listStatus(p)]


def _fs(spark: SparkSession, path: str):
    # Hadoop's FileSystem API, through the session's JVM, so HDFS, object stores
    # and local paths are handled alike.
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def list_files(spark: SparkSession, root: str) -> list[tuple[str, int, int]]:
    """(path relative to root, length, modification time in ms) of every file under
    root, recursively, including zero-byte, hidden and marker files. This is file
    metadata from the file system's listing, as Spark's own file index reads it."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    base = str(fs.makeQualified(p).toUri().getPath()).rstrip("/") + "/"
    out = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        status = it.next()
        full = str(status.getPath().toUri().getPath())
        rel = full[len(base):] if full.startswith(base) else full
        out.append((rel, int(status.getLen()), int(status.getModificationTime())))
    return out


def read_text(spark: SparkSession, path: str) -> str | None:
    """A small UTF-8 text file's content, or None when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def create_marker(spark: SparkSession, path: str) -> bool:
    """Create an empty file, in one step; False if it exists already."""
    fs, p = _fs(spark, path)
    if str(fs.getUri().getScheme()) == "file":  # where Hadoop looks first and creates then
        local = str(fs.makeQualified(p).toUri().getPath())
        os.makedirs(os.path.dirname(local), exist_ok=True)
        try:
            os.close(os.open(local, os.O_CREAT | os.O_EXCL | os.O_WRONLY))
        except FileExistsError:
            return False
        return True
    try:
        return bool(fs.createNewFile(p))
    except Py4JJavaError as err:
        if "FileAlreadyExistsException" in str(err.java_exception):
            return False
        raise


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 text file (fails if it already exists)."""
    fs, p = _fs(spark, path)
    stream = fs.create(p, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
