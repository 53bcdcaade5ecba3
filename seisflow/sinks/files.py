"""Small file-system steps through Hadoop's FileSystem, so they work on any store
Spark can write to (local, HDFS, object stores)."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs_path(spark, path)
    if not fs.mkdirs(p):
        raise OSError(f"could not create {path}")


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs_path(spark, src)
    _, d = _fs_path(spark, dst)
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file holding ``text``; False when it already exists.

    Files are never replaced: creating an existing marker is a no-op. Of several that
    create the same file at once one succeeds, where the store creates files atomically
    (HDFS and object stores with conditional writes do).
    """
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        return False
    try:
        out = fs.create(p, False)
    except Py4JJavaError as error:
        if fs.exists(p):
            return False
        raise OSError(f"could not create {path}") from error
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return True


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs_path(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [str(st.getPath().getName()) for st in fs.listStatus(p)]
