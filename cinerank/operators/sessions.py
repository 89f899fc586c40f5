"""Sessionisation of each user's ratings by an idle-gap rule.

A session is a maximal run of a user's rows (ordered by time) in which each
row is at most ``gap`` after the previous one.  Sorting a user's rows in one
task would put a user with a third of all rows into a single task, so the
rows are first summarised per (user, time bucket) with the bucket as wide as
the gap: two rows in one bucket are always less than a gap apart, so a
bucket never splits, and a new session starts exactly where the first row
of a bucket is more than a gap after the last row of the previous non-empty
bucket.  The window that finds those starts runs over buckets, whose number
per user is bounded by the time span, not by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(rows: DataFrame, user: str = "user_id", ts: str = "rated_at",
               item: str = "movie_id", gap_minutes: int = 30) -> DataFrame:
    """One row per session: user, session_start, session_end, row_count and
    movie_count (distinct ``item``)."""
    gap_us = gap_minutes * 60 * 1_000_000
    micros = F.unix_micros(F.col(ts))
    keyed = rows.select(user, item, F.col(ts).alias("_ts"),
                        F.floor(micros / F.lit(gap_us)).alias("_bucket"))
    buckets = (keyed.groupBy(user, "_bucket")
               .agg(F.min("_ts").alias("_first"), F.max("_ts").alias("_last"),
                    F.count(F.lit(1)).alias("_rows")))
    by_time = Window.partitionBy(user).orderBy("_bucket")
    starts = (buckets
              .withColumn("_prev_last", F.lag("_last").over(by_time))
              .withColumn("_new", F.when(
                  F.col("_prev_last").isNull()
                  | ((F.unix_micros("_first") - F.unix_micros("_prev_last")) > gap_us), 1)
                  .otherwise(0))
              .withColumn("_session", F.sum("_new").over(
                  by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    sessions = (starts.groupBy(user, "_session")
                .agg(F.min("_first").alias("session_start"),
                     F.max("_last").alias("session_end"),
                     F.sum("_rows").alias("row_count")))
    bucket_session = starts.select(user, "_bucket", "_session")
    movies = (keyed.select(user, "_bucket", item)
              .join(bucket_session, [user, "_bucket"])
              .groupBy(user, "_session")
              .agg(F.count_distinct(item).alias("movie_count")))
    return (sessions.join(movies, [user, "_session"])
            .select(user, "session_start", "session_end",
                    F.col("row_count").cast("long").alias("row_count"), "movie_count"))
