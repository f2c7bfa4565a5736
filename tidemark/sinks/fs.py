"""Small file-system queries through the session's Hadoop configuration (works for any store
Spark can read: local disk, HDFS, object stores)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


def same_place(spark: SparkSession, path: str, other: str) -> bool:
    """True when both paths name one folder, with or without the store's scheme."""
    (a, fs_a), (b, fs_b) = _fs(spark, path), _fs(spark, other)
    return fs_a.makeQualified(a).toString() == fs_b.makeQualified(b).toString()


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when the folder holds at least one file that is not hidden (``_``/``.`` prefixes)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return False
    it = fs.listFiles(p, True)
    while it.hasNext():
        name = it.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this library created earlier in the same run (never a caller's path)."""
    p, fs = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in ``path`` (empty when it does not exist)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile())


def file_sizes(spark: SparkSession, path: str) -> list[int]:
    """Bytes of each file in ``path`` that is not hidden."""
    p, fs = _fs(spark, path)
    return [s.getLen() for s in fs.listStatus(p) if s.isFile() and not s.getPath().getName().startswith(("_", "."))]


def read_text(spark: SparkSession, path: str) -> str:
    p, fs = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_whole(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file that readers see whole or not at all."""
    p, fs = _fs(spark, path)
    if fs.exists(p):
        raise FileExistsError(path)
    part = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{uuid.uuid4().hex}")
    stream = fs.create(part, False)
    stream.write(text.encode())
    stream.close()
    if not fs.rename(part, p):
        raise FileExistsError(path)
