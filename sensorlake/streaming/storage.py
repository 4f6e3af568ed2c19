"""Small file-system operations on any Hadoop-supported store (local, HDFS, object stores).

Used for markers, listings and retention of folders the jobs themselves
write. Goes through the session's Hadoop configuration, so credentials and
schemes configured for Spark apply here too.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists."""
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty if it does not exist."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [status.getPath().getName() for status in fs.listStatus(p)]


def write_text(spark: SparkSession, path: str, text: str, overwrite: bool = False) -> None:
    """Write ``text`` as UTF-8 to the file ``path``; fails if it exists unless ``overwrite``."""
    fs, p = _fs_and_path(spark, path)
    stream = fs.create(p, overwrite)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The UTF-8 text of the file ``path``."""
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def delete(spark: SparkSession, path: str) -> None:
    """Remove ``path`` and what it holds; callers pass only folders they wrote themselves."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)


def is_dir(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and is a folder."""
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` fully qualified with scheme and authority, without a trailing slash."""
    fs, p = _fs_and_path(spark, path.rstrip("/") or "/")
    return str(fs.makeQualified(p).toString())


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Make the file ``path`` with ``text`` appear in one step; fails if it exists.

    The text is written under another name first, so readers find the whole
    file or none.
    """
    fs, p = _fs_and_path(spark, path)
    draft = f"{p.getParent().toString()}/.{uuid.uuid4().hex}"
    write_text(spark, draft, text)
    if fs.exists(p) or not fs.rename(_fs_and_path(spark, draft)[1], p):
        delete(spark, draft)
        raise FileExistsError(path)
