"""Days on which unusually many users rated a movie, a sign of organised voting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.functions.ratings import is_eligible, utc_date
from cinerank.sources.tables import read_ratings

# A burst has this many users and this many times the daily average of the days before.
LEAST_USERS, TIMES_USUAL, DAYS_BEFORE = 5, 3, 28


def daily_bursts(ratings: DataFrame) -> DataFrame:
    """One row per movie and burst day, with the movie's mean rating with and without its bursts.

    Ratings are first summed per movie and day, so a window holds one row for
    each day, however popular the movie is.  A movie's first 28 days are never
    bursts, since they have nothing to compare with.
    """
    days = (ratings.where(is_eligible("rating"))
            .groupBy("movie_id", utc_date("rated_at").alias("burst_date"))
            .agg(F.count_distinct("user_id").alias("user_count"),
                 F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
            .withColumn("day", F.unix_date("burst_date")))
    movie = Window.partitionBy("movie_id")
    before = movie.orderBy("day").rangeBetween(-DAYS_BEFORE, -1)
    judged = (days.withColumn("earlier", F.coalesce(F.sum("user_count").over(before), F.lit(0)))
              .withColumn("burst", F.coalesce(
                  (F.col("user_count") >= LEAST_USERS)
                  & (F.col("user_count") * DAYS_BEFORE >= F.col("earlier") * TIMES_USUAL)
                  & (F.col("day") - F.min("day").over(movie) >= DAYS_BEFORE), F.lit(False))))

    def mean(where: Column) -> Column:
        return F.sum(F.when(where, F.col("total"))).over(movie) / F.sum(F.when(where, F.col("n"))).over(movie)

    return (judged.select("movie_id", "burst_date", "user_count", "burst",
                          (F.col("earlier") / DAYS_BEFORE).alias("usual_count"),
                          (F.col("total") / F.col("n")).alias("burst_rating"),
                          mean(F.lit(True)).alias("movie_rating"),
                          mean(~F.col("burst")).alias("rating_without_bursts"))
            .where("burst").drop("burst"))


def rating_burst_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Burst days of all movies."""
    return daily_bursts(read_ratings(spark, tables_dir))


RATING_BURST_REPORT_SQL = """
WITH r AS (
  SELECT *, CAST(rated_at AT TIME ZONE 'UTC' AS DATE) AS day
  FROM ratings WHERE rating > 0 AND NOT isnan(rating)
), d AS (
  SELECT movie_id, day, count(DISTINCT user_id) AS users, avg(rating) AS mean FROM r GROUP BY ALL
), b AS (
  SELECT d.movie_id, d.day, d.users, d.mean, coalesce(sum(e.users), 0) AS earlier
  FROM d LEFT JOIN d e ON e.movie_id = d.movie_id AND e.day BETWEEN d.day - 28 AND d.day - 1
  GROUP BY ALL
), bursts AS (
  SELECT * FROM b WHERE users >= 5 AND users * 28 >= earlier * 3
    AND day - 28 >= (SELECT min(f.day) FROM d f WHERE f.movie_id = b.movie_id)
)
SELECT movie_id, day AS burst_date, users AS user_count, earlier / 28.0 AS usual_count, mean AS burst_rating,
       (SELECT avg(rating) FROM r WHERE r.movie_id = bursts.movie_id) AS movie_rating,
       (SELECT avg(rating) FROM r WHERE r.movie_id = bursts.movie_id AND NOT EXISTS (
          SELECT 1 FROM bursts o WHERE o.movie_id = r.movie_id AND o.day = r.day)) AS rating_without_bursts
FROM bursts
"""
