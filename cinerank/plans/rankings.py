"""Rankings and favourite breakdowns: per-user top-k, yearly favourites,
best-rated movies, most-favoured titles and popular unseen movies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.functions.ratings import is_eligible, utc_date
from cinerank.functions.titles import title_key
from cinerank.operators.favourites import (attach_titles, catalogue_titles, count_by_title,
                                           favourite_movies)
from cinerank.operators.ranking import global_row_number, top_k_per_group
from cinerank.plans.catalogue import CATALOGUE_TITLES_SQL, ELIGIBLE_SQL, MOVIE_GENRES_SQL
from cinerank.plans.favourites import FAVOURITES_CTE
from cinerank.sources.tables import read_movies, read_ratings

TOP_MOVIES_PER_USER = 3
MIN_VOTES = 50
TOP_RATED_MOVIES = 20
TOP_FAVOURITE_TITLES = 10
UNSEEN_PER_USER = 5


def _title_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalogue = catalogue_titles(read_movies(spark, tables_dir))
    return count_by_title(attach_titles(favourite_movies(read_ratings(spark, tables_dir)),
                                        catalogue))


def top_n_movies_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's three best-scored movies, a movie's score being the
    user's highest eligible rating of it; ties to the smaller movie id."""
    scores = (read_ratings(spark, tables_dir).where(is_eligible("rating"))
              .groupBy("user_id", "movie_id").agg(F.max("rating").alias("rating")))
    return (top_k_per_group(scores, ["user_id"],
                            [F.col("rating").desc(), F.col("movie_id").asc()],
                            TOP_MOVIES_PER_USER)
            .select("user_id", F.col("rank").cast("int").alias("rank"), "movie_id", "rating"))


def favourite_per_user_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's favourite movie within each UTC calendar year rated."""
    ratings = read_ratings(spark, tables_dir).withColumn("year", F.year(utc_date("rated_at")))
    return favourite_movies(ratings, by=("user_id", "year"))


def top_rated_movies_min_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best mean-rated movies among those with at least 50 distinct
    eligible raters, with their kept title (NULL without a catalogue row)."""
    stats = (read_ratings(spark, tables_dir).where(is_eligible("rating"))
             .groupBy("movie_id")
             .agg(F.avg("rating").alias("avg_rating"),
                  F.count_distinct("user_id").alias("user_count"))
             .where(F.col("user_count") >= MIN_VOTES))
    # A global top-k: each task keeps its best k rows, then one merge.
    top = (stats.orderBy(F.col("avg_rating").desc(), F.col("movie_id").asc())
           .limit(TOP_RATED_MOVIES))
    # Numbering the (at most 20) surviving rows needs no partitioning.
    order = Window.orderBy(F.col("avg_rating").desc(), F.col("movie_id").asc())
    ranked = top.withColumn("rank", F.row_number().over(order).cast("int"))
    titled = ranked.join(catalogue_titles(read_movies(spark, tables_dir)), "movie_id", "left")
    return titled.select("rank", "movie_id", "title", "avg_rating", "user_count").orderBy("rank")


def top_k_favourite_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten titles most users have as their favourite."""
    top = (_title_counts(spark, tables_dir)
           .orderBy(F.col("user_count").desc(), F.col("title").asc())
           .limit(TOP_FAVOURITE_TITLES))
    order = Window.orderBy(F.col("user_count").desc(), F.col("title").asc())
    return (top.select(F.row_number().over(order).cast("int").alias("rank"),
                       "title", "user_count").orderBy("rank"))


def favourite_counts_by_movie_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per favourite movie id (0 included), ids never merged by title."""
    return (favourite_movies(read_ratings(spark, tables_dir))
            .groupBy("movie_id").agg(F.count(F.lit(1)).alias("user_count")))


def favourite_count_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many favourite titles share each user count."""
    return (_title_counts(spark, tables_dir)
            .groupBy("user_count").agg(F.count(F.lit(1)).alias("title_count"))
            .orderBy("user_count"))


def normalized_title_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Favourite counts per spelling-insensitive title key.

    Exact titles are counted first, so the key (NFC form, folded white
    space, lower case; a vectorised pandas function because Spark has no
    Unicode normalisation) is computed once per distinct favourite title.
    """
    return (_title_counts(spark, tables_dir)
            .select(title_key("title").alias("title_key"), "user_count")
            .groupBy("title_key").agg(F.sum("user_count").cast("long").alias("user_count")))


def popular_unseen_movies_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every user, the five most popular catalogue movies they have not
    rated, popularity being the number of distinct eligible raters.

    Exact without pairing users with the whole catalogue: candidates get a
    global popularity rank 1..M; a user who rated r of them finds all five
    answers among ranks 1..min(M, r + 5).  Those ranks are generated in
    chunks (so a very active user is spread over many tasks), the rated
    ones are removed with an anti-join, and the five smallest remain.  The
    work is linear in the number of distinct (user, movie) pairs.
    """
    ratings = read_ratings(spark, tables_dir)
    catalogue_ids = read_movies(spark, tables_dir).select("movie_id").distinct()
    popularity = (ratings.where(is_eligible("rating"))
                  .groupBy("movie_id").agg(F.count_distinct("user_id").alias("popularity"))
                  .join(catalogue_ids, "movie_id", "left_semi"))
    ranked = global_row_number(popularity, [F.col("popularity").desc(), F.col("movie_id").asc()],
                               col="cand_rank")
    candidates = ranked.agg(F.max("cand_rank")).first()[0] or 0
    rated = (ratings.select("user_id", "movie_id").distinct()
             .join(ranked.select("movie_id", "cand_rank"), "movie_id")
             .select("user_id", "cand_rank"))
    users = ratings.select("user_id").distinct()
    per_user = (users.join(rated.groupBy("user_id").agg(F.count(F.lit(1)).alias("r")),
                           "user_id", "left")
                .select("user_id",
                        F.least(F.lit(candidates).cast("long"),
                                F.coalesce("r", F.lit(0)) + UNSEEN_PER_USER).alias("limit")))
    chunk = 4096
    chunks = per_user.select(
        "user_id", "limit",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("limit") - 1) / chunk).cast("long")))
        .alias("chunk")).where(F.col("limit") > 0)
    ranks = chunks.repartition("user_id", "chunk").select(
        "user_id",
        F.explode(F.sequence(F.col("chunk") * chunk + 1,
                             F.least(F.col("limit"), (F.col("chunk") + 1) * chunk)))
        .alias("cand_rank"))
    unseen = ranks.join(rated, ["user_id", "cand_rank"], "left_anti")
    best = top_k_per_group(unseen, ["user_id"], [F.col("cand_rank").asc()], UNSEEN_PER_USER)
    return (best.join(ranked.select("cand_rank", "movie_id", "popularity"), "cand_rank")
            .select("user_id", F.col("rank").cast("int").alias("rank"), "movie_id",
                    "popularity"))


TOP_N_MOVIES_PER_USER_SQL = f"""
SELECT user_id, CAST(rank AS INTEGER) AS rank, movie_id, rating FROM (
  SELECT user_id, movie_id, rating,
         row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id) AS rank
  FROM (SELECT user_id, movie_id, max(rating) AS rating FROM ratings
        WHERE {ELIGIBLE_SQL} GROUP BY 1, 2)) WHERE rank <= 3
"""

FAVOURITE_PER_USER_PER_YEAR_SQL = f"""
WITH r AS (SELECT *, CAST(year(rated_at AT TIME ZONE 'UTC') AS INTEGER) AS year FROM ratings),
best AS (
  SELECT user_id, year, movie_id FROM (
    SELECT user_id, year, movie_id,
           row_number() OVER (PARTITION BY user_id, year ORDER BY rating DESC, movie_id) AS n
    FROM r WHERE {ELIGIBLE_SQL}) WHERE n = 1)
SELECT u.user_id, u.year, COALESCE(b.movie_id, 0) AS movie_id
FROM (SELECT DISTINCT user_id, year FROM r) u LEFT JOIN best b USING (user_id, year)
"""

TOP_RATED_MOVIES_MIN_VOTES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, movie_id) AS INTEGER) AS rank,
       movie_id, c.title, avg_rating, user_count
FROM (SELECT movie_id, avg(rating) AS avg_rating, count(DISTINCT user_id) AS user_count
      FROM ratings WHERE {ELIGIBLE_SQL} GROUP BY movie_id HAVING count(DISTINCT user_id) >= 50) s
LEFT JOIN ({CATALOGUE_TITLES_SQL}) c USING (movie_id)
ORDER BY avg_rating DESC, movie_id LIMIT 20
"""

TOP_K_FAVOURITE_TITLES_SQL = FAVOURITES_CTE + """
SELECT CAST(row_number() OVER (ORDER BY user_count DESC, title) AS INTEGER) AS rank,
       title, user_count
FROM title_counts ORDER BY user_count DESC, title LIMIT 10
"""

FAVOURITE_COUNTS_BY_MOVIE_ID_SQL = FAVOURITES_CTE + """
SELECT movie_id, count(*) AS user_count FROM top_movie GROUP BY movie_id
"""

FAVOURITE_COUNT_HISTOGRAM_SQL = FAVOURITES_CTE + """
SELECT user_count, count(*) AS title_count FROM title_counts GROUP BY user_count
"""

NORMALIZED_TITLE_COUNTS_SQL = FAVOURITES_CTE + """
SELECT lower(trim(regexp_replace(nfc_normalize(title), '[ \\t\\r\\n\\xa0]+', ' ', 'g'), ' '))
         AS title_key,
       sum(user_count)::BIGINT AS user_count
FROM title_counts GROUP BY 1
"""

FAVOURITE_COUNT_BY_GENRE_SQL = FAVOURITES_CTE + f"""
SELECT genre, count(DISTINCT user_id) AS user_count
FROM top_movie JOIN ({MOVIE_GENRES_SQL}) USING (movie_id) GROUP BY genre
"""

POPULAR_UNSEEN_MOVIES_PER_USER_SQL = f"""
WITH cand AS (
  SELECT movie_id, count(DISTINCT user_id) AS popularity FROM ratings
  WHERE {ELIGIBLE_SQL} AND movie_id IN (SELECT movie_id FROM movies) GROUP BY movie_id
), users AS (SELECT DISTINCT user_id FROM ratings),
seen AS (SELECT DISTINCT user_id, movie_id FROM ratings)
SELECT user_id, CAST(rank AS INTEGER) AS rank, movie_id, popularity FROM (
  SELECT u.user_id, c.movie_id, c.popularity,
         row_number() OVER (PARTITION BY u.user_id ORDER BY c.popularity DESC, c.movie_id) AS rank
  FROM users u CROSS JOIN cand c
  WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.user_id = u.user_id AND s.movie_id = c.movie_id))
WHERE rank <= 5
"""


def favourite_ties_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose highest eligible rating is shared by several movies.

    The favourite rule breaks such ties by the smallest movie id, so these
    are the users whose favourite (and whose title count) depends on that
    rule.  Columns: user_id, top_rating, tied_movies (distinct movies at
    the top rating) and movie_id (the favourite chosen).  Scores per
    (user, movie) are aggregated first; the per-user maximum is joined
    back, and AQE splits the partitions of a very active user.
    """
    scores = (read_ratings(spark, tables_dir).where(is_eligible("rating"))
              .groupBy("user_id", "movie_id").agg(F.max("rating").alias("score")))
    top = scores.groupBy("user_id").agg(F.max("score").alias("top_rating"))
    return (scores.join(top, "user_id")
            .where(F.col("score") == F.col("top_rating"))
            .groupBy("user_id", "top_rating")
            .agg(F.count(F.lit(1)).alias("tied_movies"), F.min("movie_id").alias("movie_id"))
            .where(F.col("tied_movies") >= 2))


FAVOURITE_TIES_PER_USER_SQL = f"""
WITH s AS (SELECT user_id, movie_id, max(rating) AS score FROM ratings
           WHERE {ELIGIBLE_SQL} GROUP BY 1, 2),
t AS (SELECT user_id, max(score) AS top_rating FROM s GROUP BY 1)
SELECT s.user_id, t.top_rating, count(*) AS tied_movies, min(s.movie_id) AS movie_id
FROM s JOIN t ON s.user_id = t.user_id AND s.score = t.top_rating
GROUP BY 1, 2 HAVING count(*) >= 2
"""
