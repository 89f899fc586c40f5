"""Catalogue ids that may be one movie under slightly different spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.functions.titles import title_key
from cinerank.operators.catalogue import titles_with_year
from cinerank.sources.tables import read_movies, read_ratings

# In shorter names one letter makes another movie.
LEAST_LENGTH = 10


def spelling_key(name: Column) -> Column:
    """The folded name with its article in front, without spaces and punctuation."""
    article_first = F.regexp_replace(title_key(name), r"(?s)^(.*), (the|an|a)\z", "$2 $1")
    return F.regexp_replace(article_first, r"[^\p{L}\p{M}\p{Nd}]", "")


def search_parts(key: Column) -> Column:
    """What two keys have in common if they are equal or one character apart.

    One edit leaves either the first or the last half of the longer key as it
    is.  A key may be the longer one of a pair, or one character shorter.
    """
    length = F.length(key)

    def part(kind: str, longer: Column, text: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), longer.alias("longer"), text.alias("text"))

    halves = [part(kind, longer, text) for longer in (length, length + 1) for kind, text in (
        ("first", F.substring(key, F.lit(1), F.floor(longer / 2).cast("int"))),
        ("last", F.right(key, longer - F.floor(longer / 2).cast("int"))))]
    whole = part("whole", length, key)
    return F.when(length >= LEAST_LENGTH, F.array(whole, *halves)).otherwise(F.array(whole))


def one_letter_apart(left: Column, right: Column) -> Column:
    """Whether one edit, which touches no digit, turns one key into the other."""
    def digits(key: Column) -> Column:
        return F.regexp_replace(key, r"\P{Nd}", "")

    return (F.levenshtein(left, right, 1) == 1) & (digits(left) == digits(right))


def similar_titles(movies: DataFrame) -> DataFrame:
    """Pairs of ids of one release year whose names are equal or one letter apart."""
    keyed = (titles_with_year(movies).where("year IS NOT NULL")
             .select("movie_id", "title", "year", spelling_key(F.col("name")).alias("key")).where("key <> ''"))
    left = keyed.select("*", F.explode(search_parts(F.col("key"))).alias("part"))
    right = left.select("year", "part", F.col("movie_id").alias("other_movie_id"),
                        F.col("title").alias("other_title"), F.col("key").alias("other_key"))
    return (left.join(right, ["year", "part"]).where("movie_id < other_movie_id")
            .where((F.col("key") == F.col("other_key")) | one_letter_apart(F.col("key"), F.col("other_key")))
            .select("movie_id", "other_movie_id", "title", "other_title").distinct())


def possible_duplicate_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Similar titles with the number of users who rated both movies.

    Few common users speak for one movie listed twice, since hardly anyone
    rates the same movie under two ids.
    """
    pairs = similar_titles(read_movies(spark, tables_dir))
    listed = pairs.select(F.explode(F.array("movie_id", "other_movie_id")).alias("movie_id")).distinct()
    raters = read_ratings(spark, tables_dir).select("user_id", "movie_id").join(listed, "movie_id").distinct()
    others = raters.withColumnRenamed("movie_id", "other_movie_id")
    common = (pairs.select("movie_id", "other_movie_id").join(raters, "movie_id")
              .join(others, ["other_movie_id", "user_id"])
              .groupBy("movie_id", "other_movie_id").agg(F.count(F.lit(1)).alias("common_users")))
    return (pairs.join(common, ["movie_id", "other_movie_id"], "left")
            .withColumn("common_users", F.coalesce("common_users", F.lit(0).cast("long"))))
