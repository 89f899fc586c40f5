"""Landed CSV files as ``(file_name, byte_offset, line)`` rows.

Batch reads use Spark's text source split by LF only (a CR before it stays
part of the line), so large files are split across tasks.  The source
gives no byte offsets; they are rebuilt from the split each line came
from: the bytes of each split are summed, those sums are accumulated per
file in split order, and within a split the line lengths are accumulated
in reading order.  The source also drops a byte-order mark without a trace;
a file that is longer than its lines must have begun with one.  Everything
stays in the JVM.

Streams read whole files with the ``binaryFile`` source and split them
with a vectorised pandas function (a stream cannot use the windows above);
there one file must fit in a task (the binary source's limit is 2 GB).

``file_name`` is the path relative to the landing root, so the same
landing gives the same keys wherever it is mounted.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The fixed schema of Spark's binaryFile source (streams must state it).
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modificationTime", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), True),
])

BYTE_ORDER_MARK = "\ufeff"
MARK_BYTES = len(BYTE_ORDER_MARK.encode())

LINE_TYPE = T.ArrayType(T.StructType([
    T.StructField("byte_offset", T.LongType()),
    T.StructField("line", T.StringType()),
]))


def _split_one(data: bytes) -> list[dict]:
    parts = data.split(b"\n")
    if parts and parts[-1] == b"":
        parts.pop()
    offsets = np.cumsum([0] + [len(p) + 1 for p in parts[:-1]]) if parts else []
    return [{"byte_offset": int(o), "line": p.decode("utf-8", errors="replace")}
            for o, p in zip(offsets, parts)]


@F.pandas_udf(LINE_TYPE)
def split_lines(contents: pd.Series) -> pd.Series:
    """Each file's bytes as an array of (byte_offset, line) without the LF."""
    return pd.Series([_split_one(bytes(c)) for c in contents])


def _relative(path: str | Column, root: str) -> Column:
    prefix = root.rstrip("/") + "/"
    return F.regexp_replace(path, r"^.*?" + _literal(prefix), "")


def lines_of_files(files: DataFrame, root: str) -> DataFrame:
    """Explode ``binaryFile`` rows into line rows keyed by relative path."""
    return (files.select(_relative("path", root).alias("file_name"),
                         F.explode(split_lines("content")).alias("l"))
            .select("file_name", F.col("l.byte_offset").alias("byte_offset"),
                    F.col("l.line").alias("line")))


def _decoded(path: Column) -> Column:
    """A file's path as it is, from its spelling in a URI."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def _literal(text: str) -> str:
    """Regex matching ``text`` literally (scheme prefixes such as file: may
    precede it in Spark's path column)."""
    return "\\Q" + text.removeprefix("file:") + "\\E"


def read_landed_files(spark: SparkSession, root: str, pattern: str = "*.csv") -> DataFrame:
    """Every landed file below ``root`` matching ``pattern``, as lines with
    their byte offsets; files of any size are split across tasks."""
    raw = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
           .option("pathGlobFilter", pattern).text(root)
           .select(F.col("_metadata.file_path").alias("_path"),
                   F.col("_metadata.file_size").alias("_file_size"),
                   F.col("_metadata.file_block_start").alias("_split"),
                   F.monotonically_increasing_id().alias("_seq"),
                   F.col("value").alias("line")))
    size = F.octet_length("line").cast("long") + 1
    split_bytes = raw.groupBy("_path", "_file_size", "_split").agg(F.sum(size).alias("_bytes"))
    whole_file = Window.partitionBy("_path")
    earlier_splits = whole_file.orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    # Without a mark, a file has as many bytes as its lines, or one less where
    # the last line feed is missing.
    mark = F.when(F.col("_file_size") - F.sum("_bytes").over(whole_file) >= MARK_BYTES - 1, MARK_BYTES).otherwise(0)
    split_start = split_bytes.select(
        "_path", "_split", mark.alias("_mark"),
        F.coalesce(F.sum("_bytes").over(earlier_splits), F.lit(0)).alias("_start"),
        # Named here, once for each split instead of each line.
        _relative(_decoded(F.col("_path")), root).alias("file_name"))
    earlier_lines = (Window.partitionBy("_path", "_split").orderBy("_seq")
                     .rowsBetween(Window.unboundedPreceding, -1))
    placed = (raw.withColumn("_within", F.coalesce(F.sum(size).over(earlier_lines), F.lit(0)))
              .join(split_start, ["_path", "_split"])
              .withColumn("_offset", F.col("_start") + F.col("_within")))
    marked = (F.col("_offset") == 0) & (F.col("_mark") > 0)
    return placed.select(
        "file_name",
        F.when(F.col("_offset") == 0, 0).otherwise(F.col("_offset") + F.col("_mark")).cast("long").alias("byte_offset"),
        F.when(marked, F.concat(F.lit(BYTE_ORDER_MARK), "line")).otherwise(F.col("line")).alias("line"))


def stream_landed_files(spark: SparkSession, root: str, pattern: str = "*.csv",
                        files_per_batch: int | None = None) -> DataFrame:
    """Landed files below ``root`` as a stream of lines; each micro-batch
    takes whole files, and the source's log in the checkpoint remembers
    which files were processed."""
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("pathGlobFilter", pattern)
              .option("recursiveFileLookup", "true"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return lines_of_files(reader.load(root), root)


def read_ratings_csv(spark: SparkSession, root: str, strict: bool = True) -> DataFrame:
    """Typed ratings (user_id, movie_id, rating) from rating CSV files below
    ``root``: each file's first line is dropped, blank lines are skipped,
    fields past the third are ignored.  ``strict`` fails the query on a
    malformed line; otherwise such lines are left out (see
    :func:`cinerank.operators.landing.classify_rating_lines` to keep them).
    """
    from cinerank.operators.landing import accepted_ratings, classify_rating_lines
    from cinerank.operators.landing import strict_rating_rows
    lines = read_landed_files(spark, root)
    if strict:
        return strict_rating_rows(lines)
    return accepted_ratings(classify_rating_lines(lines)).select("user_id", "movie_id", "rating")


def read_movies_csv(spark: SparkSession, root: str, keep_quotes: bool = False,
                    strict: bool = True) -> DataFrame:
    """Catalogue rows (movie_id, title) from catalogue CSV files below
    ``root``; quoted titles are decoded unless ``keep_quotes``.  ``strict``
    fails the query on a malformed line; otherwise such lines are left out."""
    from cinerank.operators.landing import accepted_movies, classify_movie_lines
    from cinerank.operators.landing import strict_movie_rows
    lines = read_landed_files(spark, root)
    if strict:
        return strict_movie_rows(lines, keep_quotes)
    return accepted_movies(classify_movie_lines(lines, keep_quotes)).select("movie_id", "title")
