"""Keeping the published favourite analysis up to date with landed files.

A publication holds each user's best rating (``favourite_state``), the
``catalogue`` with one title per movie, ``favourites``, ``title_counts`` and the
liked-count listing ``titles_by_count``.  A refresh folds newly landed lines into
the first two and derives the others, so its cost follows the new lines and the
number of users, not the rating history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators.favourites import (attach_titles, catalogue_titles, count_by_title, favourite_from_state,
                                           favourite_state, list_titles_by_count, merge_favourite_states)
from cinerank.operators.landing import merge_catalogue
from cinerank.plans.landing import land_movie_lines, land_rating_lines
from cinerank.session import new_run_dir
from cinerank.sources.tables import read_movie_lines, read_movies, read_rating_lines, read_ratings
from cinerank.sources.versions import NewVersion, latest_version


def _publish(version: NewVersion, state: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Save all tables of a version, publish it and return its title counts."""
    state, catalogue = version.save("favourite_state", state), version.save("catalogue", catalogue)
    favourites = version.save("favourites", favourite_from_state(state))
    counts = version.save("title_counts", count_by_title(attach_titles(favourites, catalogue)))
    version.save("titles_by_count", list_titles_by_count(counts))
    version.publish()
    return counts


def publish_favourites(ratings: DataFrame, movies: DataFrame, root: str) -> DataFrame:
    """Publish the analysis of whole tables as a new version; returns its title counts."""
    version = NewVersion(ratings.sparkSession, root)
    return _publish(version, favourite_state(ratings), catalogue_titles(movies))


def refresh_favourites(rating_lines: DataFrame, movie_lines: DataFrame, root: str) -> DataFrame:
    """Publish a version that takes in landed lines; returns the changed title counts.

    Accepted ratings add to the earlier ones.  An accepted catalogue line replaces
    its movie's title; of several, the last by file and offset does.  Malformed
    lines are kept aside in the version's ``landed_ratings`` and ``landed_movies``.
    Taking in the same lines again changes nothing.
    """
    spark = rating_lines.sparkSession
    before = latest_version(spark, root)
    version = NewVersion(spark, root)
    ratings, _ = land_rating_lines(rating_lines, f"{version.path}/landed_ratings")
    movies, _ = land_movie_lines(movie_lines, f"{version.path}/landed_movies")
    state = merge_favourite_states([spark.read.parquet(f"{before}/favourite_state"), favourite_state(ratings)])
    catalogue = merge_catalogue(spark.read.parquet(f"{before}/catalogue"), movies).drop("from_landed")
    return changed_counts(spark.read.parquet(f"{before}/title_counts"), _publish(version, state, catalogue))


def changed_counts(old: DataFrame, new: DataFrame) -> DataFrame:
    """(title, old_user_count, new_user_count) where they differ; 0 for a title that is missing."""
    old, new = (counts.select("title", F.col("user_count").alias(f"{age}_user_count"))
                for counts, age in ((old, "old"), (new, "new")))
    both = old.join(new, "title", "full").na.fill(0, ["old_user_count", "new_user_count"])
    return both.where("old_user_count <> new_user_count")


def favourites_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles whose favourite count changes when the landed lines are taken in."""
    root = new_run_dir(spark, "favourites-refresh")
    publish_favourites(read_ratings(spark, tables_dir), read_movies(spark, tables_dir), root)
    changes = refresh_favourites(read_rating_lines(spark, tables_dir), read_movie_lines(spark, tables_dir), root)
    return changes.orderBy("title")
