"""Sketch-based estimates and development samples.

Spark's sketches keep a fixed-size buffer per group and merge buffers
across tasks, so memory per movie stays constant however many rows it has.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.functions.ratings import is_eligible
from cinerank.operators.favourites import attach_titles, catalogue_titles, favourite_movies
from cinerank.operators.sampling import sample_per_user
from cinerank.sources.tables import read_movies, read_ratings

# HyperLogLog++ relative standard deviation: about 3 KB of registers per
# movie; small counts are exact by the sketch's sparse/linear-counting path.
DISTINCT_RSD = 0.02
# Rank error of the quantile sketch is about n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
HEAVY_SHARE = 0.001
SAMPLE_FRACTION = 0.1


def approx_distinct_raters_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct raters per movie (HyperLogLog++), any rating."""
    return (read_ratings(spark, tables_dir).groupBy("movie_id")
            .agg(F.approx_count_distinct("user_id", rsd=DISTINCT_RSD)
                 .cast("long").alias("est_user_count")))


def approx_rating_quantiles_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact eligible-row count with sketched median and 90th percentile."""
    q = F.percentile_approx("rating", [0.5, 0.9], QUANTILE_ACCURACY)
    return (read_ratings(spark, tables_dir).where(is_eligible("rating"))
            .groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("rating_count"), q.alias("q"))
            .select("movie_id", "rating_count", F.col("q")[0].alias("median_rating"),
                    F.col("q")[1].alias("p90_rating")))


def heavy_values(df: DataFrame, col: str, share: float) -> DataFrame:
    """(value, est_count) of the values that make up at least ``share`` of the rows.

    Every task keeps a frequent-items sketch of fixed size, and the sketches are
    merged, so memory does not grow with the number of different values.  Counts
    are at most a quarter of ``share * rows`` off.  Every value that reaches
    ``share`` is found; one with less than half of it never is.  NULL is no value.
    """
    # A sketch that tracks m values is at most 3.5 / m of all rows off.
    tracked = math.ceil(14 / share)
    most = math.ceil(2 / share)
    sketch = F.call_function("approx_top_k", F.col(col), F.lit(most), F.lit(tracked))
    found = df.where(F.col(col).isNotNull()).agg(F.count(F.lit(1)).alias("total"), sketch.alias("top"))
    return (found.select("total", F.explode("top").alias("t"))
            .where(F.col("t.count") >= 0.75 * share * F.col("total"))
            .select(F.col("t.item").alias("value"), F.col("t.count").alias("est_count")))


def approx_heavy_favourite_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles favoured by at least one in a thousand titled users, with estimated counts."""
    titled = attach_titles(favourite_movies(read_ratings(spark, tables_dir)),
                           catalogue_titles(read_movies(spark, tables_dir)))
    return heavy_values(titled, "title", HEAVY_SHARE).toDF("title", "est_user_count")


def sample_ratings_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About a tenth of the rating rows, every user kept, shares preserved."""
    return sample_per_user(read_ratings(spark, tables_dir), fraction=SAMPLE_FRACTION)
