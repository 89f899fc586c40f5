"""Reading the text tables and saving intermediate results."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.session import new_run_dir
from cinerank.sources.fs import delete_own
from cinerank.sources.tables import table_path


def read_text_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def save_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps then start from files that every executor can read again, so
    a lost executor costs only the tasks that it ran.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing_table(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like ``save_table``, for a table that is only read inside the ``with`` block and deleted after it."""
    path = new_run_dir(df.sparkSession, name)
    try:
        df.write.parquet(path)
        yield df.sparkSession.read.schema(df.schema).parquet(path)
    finally:
        delete_own(df.sparkSession, path)


# Keys that are sent to every task instead of moving the table they select
# from: at most some 30 MB in memory.
MOST_BROADCAST_KEYS = 500_000


def small_or_shuffled(keys: DataFrame) -> DataFrame:
    """``keys`` (a saved table of numbers), to be broadcast in a join if there are few."""
    return F.broadcast(keys) if keys.count() <= MOST_BROADCAST_KEYS else keys


def id_remainder(id_col: str, divisor: int) -> Column:
    """CRC-32 of an id's decimal text modulo ``divisor``: a stable data split."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % divisor
