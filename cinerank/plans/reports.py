"""Activity, popularity and input-quality reports over the rating tables.

Each report is one declarative plan: a filter and projection that Catalyst
pushes into the Parquet scan, then grouped aggregates with partial
aggregation before the shuffle.  Distinct counts are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.functions.ratings import eligible_rating, hours_between, is_eligible, utc_date
from cinerank.operators.current import dedupe_rows, latest_per_pair
from cinerank.operators.favourites import favourite_movies
from cinerank.session import new_run_dir
from cinerank.sources.tables import read_movies, read_ratings

LATE_AFTER_HOURS = 24.0


def _eligible(ratings: DataFrame) -> DataFrame:
    return ratings.where(is_eligible("rating"))


def movie_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per movie, over eligible rows (repeats counted): how many ratings and
    raters, and the mean, least and greatest rating."""
    return (_eligible(read_ratings(spark, tables_dir))
            .groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("rating_count"),
                 F.count_distinct("user_id").alias("user_count"),
                 F.avg("rating").alias("avg_rating"),
                 F.min("rating").alias("min_rating"),
                 F.max("rating").alias("max_rating")))


def user_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: rows, eligible rows, mean eligible rating, distinct movies
    and the first and last rating time."""
    return (read_ratings(spark, tables_dir)
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count(eligible_rating("rating")).alias("eligible_count"),
                 F.avg(eligible_rating("rating")).alias("avg_rating"),
                 F.count_distinct("movie_id").alias("movie_count"),
                 F.min("rated_at").alias("first_rated_at"),
                 F.max("rated_at").alias("last_rated_at")))


def daily_rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct users and distinct movies per UTC date of rating."""
    return (read_ratings(spark, tables_dir)
            .groupBy(utc_date("rated_at").alias("rated_date"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("user_id").alias("user_count"),
                 F.count_distinct("movie_id").alias("movie_count"))
            .orderBy("rated_date"))


def monthly_movie_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct users per movie and UTC calendar month."""
    month = F.trunc(utc_date("rated_at"), "month")
    return (read_ratings(spark, tables_dir)
            .groupBy("movie_id", month.alias("month"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("user_id").alias("user_count")))


def late_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC date of arrival: rows, rows more than a day late, and the
    largest delay in hours."""
    delay = hours_between("received_at", "rated_at")
    return (read_ratings(spark, tables_dir)
            .groupBy(utc_date("received_at").alias("received_date"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count(F.when(delay > LATE_AFTER_HOURS, 1)).alias("late_count"),
                 F.max(delay).alias("max_delay_hours"))
            .orderBy("received_date"))


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per distinct rating value; NULL and NaN each form one row."""
    return (read_ratings(spark, tables_dir).groupBy("rating")
            .agg(F.count(F.lit(1)).alias("row_count")))


def dangling_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rated movie ids missing from the catalogue, with their rows and
    distinct raters.

    The dangling ids are found on distinct rated ids (a small set), and only
    the ratings of those ids are then aggregated; Spark broadcasts the id
    set when its measured size allows.
    """
    ratings = read_ratings(spark, tables_dir)
    catalogue_ids = read_movies(spark, tables_dir).select("movie_id")
    dangling = (ratings.select("movie_id").distinct()
                .join(catalogue_ids, "movie_id", "left_anti"))
    return (ratings.select("movie_id", "user_id")
            .join(dangling, "movie_id", "left_semi")
            .groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("user_id").alias("user_count")))


def users_without_favourite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users dropped from the favourite-title result, and why."""
    catalogue_ids = read_movies(spark, tables_dir).select("movie_id")
    return (favourite_movies(read_ratings(spark, tables_dir))
            .join(catalogue_ids, "movie_id", "left_anti")
            .select("user_id", "movie_id",
                    F.when(F.col("movie_id") == 0, F.lit("no_eligible_rating"))
                    .otherwise(F.lit("unknown_movie")).alias("reason")))


def dedupe_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings without resent copies, saved as a new table."""
    out = new_run_dir(spark, "dedupe-ratings")
    dedupe_rows(read_ratings(spark, tables_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def latest_rating_per_user_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's latest row for each movie, the current rating state."""
    return latest_per_pair(read_ratings(spark, tables_dir))


def favourite_current_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Favourite movie per user judged on each pair's latest rating only."""
    return favourite_movies(latest_per_pair(read_ratings(spark, tables_dir)))


def rating_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking each basic expectation, one row per check.

    Three aggregations: one pass of row-level checks, row counts per movie
    anti-joined with the catalogue, and a pass over distinct rows (with their copy counts)
    grouped by pair, which counts resent copies and pairs re-rated with
    different values.  Their one-row results are stacked into rows.
    """
    ratings = read_ratings(spark, tables_dir)
    r = F.col("rating")
    number = r.isNotNull() & ~F.isnan(r)
    delay = hours_between("received_at", "rated_at")
    row_checks = ratings.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(r.isNull(), 1)).alias("null_rating"),
        F.count(F.when(F.isnan(r), 1)).alias("nan_rating"),
        F.count(F.when(number & (r <= 0), 1)).alias("non_positive_rating"),
        F.count(F.when(number & (r > 5), 1)).alias("above_five_rating"),
        F.count(F.when(delay > LATE_AFTER_HOURS, 1)).alias("late_row"),
        F.count(F.when(F.col("received_at") < F.col("rated_at"), 1))
        .alias("received_before_rated"))
    rows_per_movie = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    unknown = (rows_per_movie
               .join(read_movies(spark, tables_dir).select("movie_id"), "movie_id", "left_anti")
               .agg(F.sum("n").alias("unknown_movie")))
    copies = ratings.groupBy(*ratings.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_pair = (copies.groupBy("user_id", "movie_id")
                .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions")))
    pairs = per_pair.agg(
        F.sum(F.col("rows") - F.col("versions")).alias("repeated_row"),
        F.count(F.when(F.col("versions") >= 2, 1)).alias("re_rated_pair"))

    def stacked(df: DataFrame, names: list[str]) -> DataFrame:
        pairs_sql = ", ".join(f"'{n}', CAST(coalesce({n}, 0) AS BIGINT)" for n in names)
        return df.selectExpr(f"stack({len(names)}, {pairs_sql}) AS (check_name, row_count)")

    return (stacked(row_checks, ["rows", "null_rating", "nan_rating", "non_positive_rating",
                                 "above_five_rating", "late_row", "received_before_rated"])
            .unionByName(stacked(unknown, ["unknown_movie"]))
            .unionByName(stacked(pairs, ["repeated_row", "re_rated_pair"])))


_ELIGIBLE = "rating > 0 AND NOT isnan(rating)"

MOVIE_RATING_STATS_SQL = f"""
SELECT movie_id, count(*) AS rating_count, count(DISTINCT user_id) AS user_count,
       avg(rating) AS avg_rating, min(rating) AS min_rating, max(rating) AS max_rating
FROM ratings WHERE {_ELIGIBLE} GROUP BY movie_id
"""

USER_RATING_STATS_SQL = f"""
SELECT user_id, count(*) AS row_count,
       count(*) FILTER (WHERE {_ELIGIBLE}) AS eligible_count,
       avg(rating) FILTER (WHERE {_ELIGIBLE}) AS avg_rating,
       count(DISTINCT movie_id) AS movie_count,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM ratings GROUP BY user_id
"""

DAILY_RATING_COUNTS_SQL = """
SELECT CAST(rated_at AT TIME ZONE 'UTC' AS DATE) AS rated_date, count(*) AS row_count,
       count(DISTINCT user_id) AS user_count, count(DISTINCT movie_id) AS movie_count
FROM ratings GROUP BY 1
"""

MONTHLY_MOVIE_POPULARITY_SQL = """
SELECT movie_id, CAST(date_trunc('month', rated_at AT TIME ZONE 'UTC') AS DATE) AS month,
       count(*) AS row_count, count(DISTINCT user_id) AS user_count
FROM ratings GROUP BY 1, 2
"""

LATE_RATINGS_SQL = """
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS received_date, count(*) AS row_count,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(rated_at) > 24 * 3600e6) AS late_count,
       max((epoch_us(received_at) - epoch_us(rated_at)) / 3600e6) AS max_delay_hours
FROM ratings GROUP BY 1
"""

RATING_HISTOGRAM_SQL = "SELECT rating, count(*) AS row_count FROM ratings GROUP BY rating"

DANGLING_RATINGS_SQL = """
SELECT movie_id, count(*) AS row_count, count(DISTINCT user_id) AS user_count
FROM ratings WHERE movie_id NOT IN (SELECT movie_id FROM movies) GROUP BY movie_id
"""

DEDUPE_RATINGS_SQL = "SELECT DISTINCT user_id, movie_id, rating, rated_at, received_at FROM ratings"

LATEST_RATING_PER_USER_MOVIE_SQL = """
SELECT user_id, movie_id, rating, rated_at, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
      ORDER BY received_at DESC, rated_at DESC, rating DESC NULLS LAST) AS n
  FROM ratings) WHERE n = 1
"""

RATING_QUALITY_REPORT_SQL = """
WITH d AS (SELECT DISTINCT user_id, movie_id, rating, rated_at, received_at FROM ratings)
SELECT * FROM (VALUES
  ('rows', (SELECT count(*) FROM ratings)),
  ('null_rating', (SELECT count(*) FROM ratings WHERE rating IS NULL)),
  ('nan_rating', (SELECT count(*) FILTER (WHERE isnan(rating)) FROM ratings)),
  ('non_positive_rating', (SELECT count(*) FROM ratings WHERE NOT isnan(rating) AND rating <= 0)),
  ('above_five_rating', (SELECT count(*) FROM ratings WHERE NOT isnan(rating) AND rating > 5)),
  ('unknown_movie', (SELECT count(*) FROM ratings WHERE movie_id NOT IN (SELECT movie_id FROM movies))),
  ('repeated_row', (SELECT count(*) FROM ratings) - (SELECT count(*) FROM d)),
  ('re_rated_pair', (SELECT count(*) FROM (SELECT user_id, movie_id FROM d GROUP BY 1, 2 HAVING count(*) >= 2))),
  ('late_row', (SELECT count(*) FROM ratings WHERE epoch_us(received_at) - epoch_us(rated_at) > 24 * 3600e6)),
  ('received_before_rated', (SELECT count(*) FROM ratings WHERE received_at < rated_at))
) AS t(check_name, row_count)
"""

USERS_WITHOUT_FAVOURITE_SQL = """
WITH best AS (
  SELECT user_id, movie_id FROM (
    SELECT user_id, movie_id,
           row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id) AS n
    FROM ratings WHERE rating > 0 AND NOT isnan(rating)) WHERE n = 1
), fav AS (
  SELECT u.user_id, COALESCE(b.movie_id, 0) AS movie_id
  FROM (SELECT DISTINCT user_id FROM ratings) u LEFT JOIN best b USING (user_id)
)
SELECT user_id, movie_id,
       CASE WHEN movie_id = 0 THEN 'no_eligible_rating' ELSE 'unknown_movie' END AS reason
FROM fav WHERE movie_id NOT IN (SELECT movie_id FROM movies)
"""

FAVOURITE_CURRENT_RATINGS_SQL = """
WITH cur AS (
  SELECT user_id, movie_id, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
        ORDER BY received_at DESC, rated_at DESC, rating DESC NULLS LAST) AS n
    FROM ratings) WHERE n = 1
), best AS (
  SELECT user_id, movie_id FROM (
    SELECT user_id, movie_id,
           row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id) AS n
    FROM cur WHERE rating > 0 AND NOT isnan(rating)) WHERE n = 1
)
SELECT u.user_id, COALESCE(b.movie_id, 0) AS movie_id
FROM (SELECT DISTINCT user_id FROM ratings) u LEFT JOIN best b USING (user_id)
"""
