"""How users' favourites and activity develop over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.functions.ratings import utc_date
from cinerank.operators.favourites import NO_FAVOURITE, favourite_state
from cinerank.sources.tables import read_ratings

HOUR_SECONDS = 3600


def favourite_periods(ratings: DataFrame) -> DataFrame:
    """(user_id, valid_from, valid_to, movie_id): each unbroken period with one favourite.

    A user's favourite at a moment is judged on the ratings received by then.
    Ratings are compared with the best of all earlier hours, and within their own
    hour, so that one user's ratings spread over many tasks.  Only the ratings
    that beat all before them meet in one task to be joined into periods.
    """
    moments = (favourite_state(ratings, by=("user_id", "received_at"))
               .withColumn("hour", F.floor(F.unix_seconds("received_at") / HOUR_SECONDS)))
    hours = moments.groupBy("user_id", "hour").agg(F.min("best").alias("best"), F.min("received_at").alias("begin"))
    by_hour = Window.partitionBy("user_id").orderBy("hour")
    earlier = hours.select("user_id", "hour", F.first("begin").over(by_hour).alias("begin"),
                           F.min("best").over(by_hour.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"))
    within = (Window.partitionBy("user_id", "hour").orderBy("received_at")
              .rowsBetween(Window.unboundedPreceding, -1))
    known = F.least("earlier", F.min("best").over(within))
    records = (moments.join(earlier, ["user_id", "hour"]).withColumn("known", known)
               .where((F.col("received_at") == F.col("begin")) | (F.col("best") < F.col("known"))
                      | (F.col("best").isNotNull() & F.col("known").isNull())))
    by_time = Window.partitionBy("user_id").orderBy("valid_from")
    favourites = records.select("user_id", F.col("received_at").alias("valid_from"),
                                F.coalesce("best.movie_id", F.lit(NO_FAVOURITE).cast("long")).alias("movie_id"))
    # A higher rating of the same movie starts no period.
    starts = (favourites.withColumn("before", F.lag("movie_id").over(by_time))
              .where("before IS NULL OR before <> movie_id"))
    return starts.select("user_id", "valid_from", F.lead("valid_from").over(by_time).alias("valid_to"), "movie_id")


def favourite_history_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's favourites from their first rating on; the current one has no end."""
    return favourite_periods(read_ratings(spark, tables_dir)).orderBy("user_id", "valid_from")


def user_retention_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users who began in a month still rate in each later month, and their share.

    Every user is reduced to a set of active months, at most as many as the
    calendar has, before the months are counted.
    """
    date = utc_date("rated_at")
    months = (read_ratings(spark, tables_dir)
              .groupBy("user_id", (F.year(date) * 12 + F.month(date) - 1).alias("month")).agg(F.lit(1))
              .groupBy("user_id").agg(F.collect_set("month").alias("months")))
    active = months.select(F.array_min("months").alias("joined"), F.explode("months").alias("month"))
    counts = (active.groupBy("joined", (F.col("month") - F.col("joined")).cast("int").alias("months_later"))
              .agg(F.count(F.lit(1)).alias("user_count")))
    cohort = Window.partitionBy("joined").orderBy("months_later")
    first_day = F.make_date(F.floor(F.col("joined") / 12).cast("int"), (F.col("joined") % 12 + 1).cast("int"), F.lit(1))
    return counts.select(first_day.alias("cohort_month"), "months_later", "user_count",
                         (F.col("user_count") / F.first("user_count").over(cohort)).alias("share")
                         ).orderBy("cohort_month", "months_later")


# DuckDB reference SQL over views named after the tables.
FAVOURITE_HISTORY_PER_USER_SQL = """
WITH moments AS (SELECT DISTINCT user_id, received_at FROM ratings),
judged AS (
  SELECT m.user_id, m.received_at, COALESCE((
    SELECT r.movie_id FROM ratings r
    WHERE r.user_id = m.user_id AND r.received_at <= m.received_at AND r.rating > 0 AND NOT isnan(r.rating)
    ORDER BY r.rating DESC, r.movie_id LIMIT 1), 0) AS movie_id
  FROM moments m),
starts AS (
  SELECT * FROM (SELECT *, lag(movie_id) OVER (PARTITION BY user_id ORDER BY received_at) AS before FROM judged)
  WHERE before IS DISTINCT FROM movie_id)
SELECT user_id, received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY user_id ORDER BY received_at) AS valid_to, movie_id
FROM starts
"""

USER_RETENTION_BY_COHORT_SQL = """
WITH active AS (SELECT DISTINCT user_id, date_trunc('month', rated_at)::DATE AS month FROM ratings),
cohorts AS (SELECT user_id, min(month) AS cohort_month FROM active GROUP BY user_id),
sizes AS (SELECT cohort_month, count(*) AS users FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, datediff('month', cohort_month, month)::INT AS months_later, count(*) AS user_count,
       count(*) / any_value(users) AS share
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month
"""
