"""Small file-system helpers on Spark's Hadoop client.

They work on any Hadoop-compatible path (local, HDFS, object stores), so
stage bookkeeping behaves the same on a laptop and on a cluster.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
# Written last, when all other files of a folder are in place.
SEAL = "_COMPLETE"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed Spark output (its success marker)."""
    return exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def _contents(spark: SparkSession, path: str) -> tuple[int, int]:
    """Files and bytes below ``path``."""
    fs, jpath = _fs_and_path(spark, path)
    summary = fs.getContentSummary(jpath)
    return summary.getFileCount(), summary.getLength()


def seal(spark: SparkSession, path: str, kind: str) -> None:
    """Declare the folder ``path`` complete, noting its size and what it holds.

    Object stores rename and copy folders file by file, so Spark's own success
    marker may arrive before the data.  The seal counts what must be there.
    """
    files, size = _contents(spark, path)
    fs, jpath = _fs_and_path(spark, f"{path.rstrip('/')}/{SEAL}")
    out = fs.create(jpath, False)
    try:
        out.write(bytearray(f"{files} {size} {kind}\n".encode()))
    finally:
        out.close()


def is_sealed(spark: SparkSession, path: str, kind: str) -> bool:
    """Whether ``path`` holds everything that was there when it was sealed as ``kind``."""
    fs, jpath = _fs_and_path(spark, f"{path.rstrip('/')}/{SEAL}")
    if not fs.exists(jpath):
        return False
    source = fs.open(jpath)
    try:
        note = source.readLine()
    finally:
        source.close()
    files, size = _contents(spark, path)
    return note == f"{files - 1} {size - fs.getFileStatus(jpath).getLen()} {kind}"


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, jsrc = _fs_and_path(spark, src)
    _, jdst = _fs_and_path(spark, dst)
    if not fs.rename(jsrc, jdst):
        raise OSError(f"could not rename {src} to {dst}")


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run (staging only)."""
    fs, jpath = _fs_and_path(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty if it is absent)."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))
