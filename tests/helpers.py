"""Builders for small test inputs."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from cinerank.sources.tables import LINES_SCHEMA, MOVIES_SCHEMA, RATINGS_SCHEMA

T0 = datetime.datetime(2018, 1, 1, 12, 0, 0)


def ratings_df(spark: SparkSession, rows) -> DataFrame:
    """Rows of (user_id, movie_id, rating[, rated_at[, received_at]])."""
    full = []
    for i, r in enumerate(rows):
        r = tuple(r)
        rated = r[3] if len(r) > 3 else T0 + datetime.timedelta(minutes=i)
        received = r[4] if len(r) > 4 else rated + datetime.timedelta(seconds=30)
        full.append((r[0], r[1], r[2], rated, received))
    return spark.createDataFrame(full, RATINGS_SCHEMA)


def movies_df(spark: SparkSession, rows) -> DataFrame:
    """Rows of (movie_id, title[, genres])."""
    full = [(r[0], r[1], r[2] if len(r) > 2 else None) for r in rows]
    return spark.createDataFrame(full, MOVIES_SCHEMA)


def lines_df(spark: SparkSession, files: dict[str, list[str]]) -> DataFrame:
    """Landed lines for files given as lists of line texts (LF-terminated)."""
    rows = []
    for name, lines in files.items():
        offset = 0
        for line in lines:
            rows.append((name, offset, line))
            offset += len(line.encode("utf-8")) + 1
    return spark.createDataFrame(rows, LINES_SCHEMA)
