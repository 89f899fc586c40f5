"""The favourite-title analysis as jobs over the rating tables.

Three questions, asked in sequence: which movie each user rated highest,
what that movie's title is, and how many users favour each title (with the
titles grouped by that count).  Each job reads the tables from a folder,
saves its stages as tab-separated text below the session's work folder,
and returns its result as a DataFrame.

The stages are, in order:

``top_movie``        user_id, favourite movie_id (0 if none), by user_id
``joined``           user_id, title, ordered by movie id then user id
``top_title``        user_id, title, by user_id
``title_counts``     title, user_count, by title bytes
``titles_by_count``  user_count, titles joined by " | ", by user_count

Each stage is computed from the saved previous stage, so lineage is cut at
every stage and an interrupted run resumes from the last complete one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.functions.titles import csv_field
from cinerank.operators.favourites import (attach_titles, catalogue_titles,
                                           count_by_title, favourite_movies,
                                           list_titles_by_count)
from cinerank.session import new_run_dir
from cinerank.sources import fs
from cinerank.sources.tables import read_movies, read_ratings
from cinerank.sources.tsv import is_complete_stage, read_tsv, write_tsv

STAGES = ("top_movie", "joined", "top_title", "title_counts", "titles_by_count")

STAGE_SCHEMAS = {
    "top_movie": T.StructType([T.StructField("user_id", T.LongType()),
                               T.StructField("movie_id", T.LongType())]),
    "joined": T.StructType([T.StructField("user_id", T.LongType()),
                            T.StructField("title", T.StringType())]),
    "top_title": T.StructType([T.StructField("user_id", T.LongType()),
                               T.StructField("title", T.StringType())]),
    "title_counts": T.StructType([T.StructField("title", T.StringType()),
                                  T.StructField("user_count", T.LongType())]),
    "titles_by_count": T.StructType([T.StructField("user_count", T.LongType()),
                                     T.StructField("titles", T.StringType())]),
}

STAGE_ORDER = {
    "top_movie": ["user_id"],
    "joined": ["user_id"],
    "top_title": ["user_id"],
    "title_counts": ["title"],
    "titles_by_count": ["user_count"],
}


def _stage_path(out_dir: str, stage: str) -> str:
    return f"{out_dir.rstrip('/')}/{stage}"


def _stage_plans(ratings: DataFrame, movies: DataFrame
                 ) -> dict[str, Callable[[dict[str, DataFrame]], DataFrame]]:
    """How each stage is computed from the saved earlier stages."""
    def top_movie(_):
        return favourite_movies(ratings).orderBy("user_id")

    def joined(saved):
        catalogue = catalogue_titles(movies)
        return (attach_titles(saved["top_movie"], catalogue)
                .orderBy("movie_id", "user_id").select("user_id", "title"))

    def top_title(saved):
        return saved["joined"].orderBy("user_id")

    def title_counts(saved):
        return count_by_title(saved["top_title"]).orderBy("title")

    def titles_by_count(saved):
        return list_titles_by_count(saved["title_counts"]).orderBy("user_count")

    return {"top_movie": top_movie, "joined": joined, "top_title": top_title,
            "title_counts": title_counts, "titles_by_count": titles_by_count}


def run_favourite_stages(ratings: DataFrame, movies: DataFrame, out_dir: str,
                         until: str = "titles_by_count", resume: bool = False,
                         on_special: str = "escape") -> dict[str, DataFrame]:
    """Compute and save the stages up to ``until`` below ``out_dir``.

    Without ``resume`` the folder must not exist yet.  With ``resume``, each
    stage already complete (sealed after its last file) is read back
    as it is; an incomplete stage folder left by a stopped run is moved
    aside, never read, and the stage is written once.  Titles holding tabs
    or line breaks are escaped (``on_special="escape"``) or refused
    (``"fail"``).  Returns every stage up to ``until`` as read back.
    """
    spark = ratings.sparkSession
    if not resume and fs.exists(spark, out_dir):
        raise FileExistsError(f"output location already exists: {out_dir}")
    plans = _stage_plans(ratings, movies)
    saved: dict[str, DataFrame] = {}
    for stage in STAGES[: STAGES.index(until) + 1]:
        path = _stage_path(out_dir, stage)
        if not is_complete_stage(spark, path, STAGE_SCHEMAS[stage]):
            if fs.exists(spark, path):
                fs.rename(spark, path, f"{path}.incomplete-{uuid.uuid4().hex[:12]}")
            write_tsv(plans[stage](saved), path, on_special=on_special)
        saved[stage] = read_tsv(spark, path, STAGE_SCHEMAS[stage], on_special=on_special)
    return saved


def complete_stages(spark: SparkSession, out_dir: str) -> list[str]:
    """Names of the stages of ``out_dir`` that hold a committed result."""
    return [s for s in STAGES if is_complete_stage(spark, _stage_path(out_dir, s), STAGE_SCHEMAS[s])]


def _ordered(df: DataFrame, stage: str) -> DataFrame:
    return df.orderBy(*STAGE_ORDER[stage])


def favourite_movie_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's highest-rated movie id (0 without an eligible rating),
    saved as the ``top_movie`` stage and returned ordered by user."""
    out = new_run_dir(spark, "favourite-movie")
    saved = run_favourite_stages(read_ratings(spark, tables_dir),
                                 read_movies(spark, tables_dir), out, until="top_movie")
    return _ordered(saved["top_movie"], "top_movie")


def favourite_title_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title of each user's favourite, users without a titled favourite
    dropped; saves the join and sorted stages, returns rows by user."""
    out = new_run_dir(spark, "favourite-title")
    saved = run_favourite_stages(read_ratings(spark, tables_dir),
                                 read_movies(spark, tables_dir), out, until="top_title")
    return _ordered(saved["top_title"], "top_title")


def favourite_title_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per favourite title text, saved and returned by title bytes."""
    out = new_run_dir(spark, "favourite-title-counts")
    saved = run_favourite_stages(read_ratings(spark, tables_dir),
                                 read_movies(spark, tables_dir), out, until="title_counts")
    return _ordered(saved["title_counts"], "title_counts")


def titles_by_favourite_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles grouped by how many users favour them, least liked first."""
    out = new_run_dir(spark, "titles-by-favourite-count")
    saved = run_favourite_stages(read_ratings(spark, tables_dir),
                                 read_movies(spark, tables_dir), out)
    return _ordered(saved["titles_by_count"], "titles_by_count")


def titles_by_count_from(ratings: DataFrame, movies: DataFrame,
                         spell_as_csv: bool = False) -> DataFrame:
    """The liked-count listing as one plan, without saving stages.

    ``spell_as_csv`` uses each title's CSV spelling (quoted when it holds a
    comma or quote), as the catalogue file writes it.
    """
    catalogue = catalogue_titles(movies, csv_field("title") if spell_as_csv else None)
    top_title = attach_titles(favourite_movies(ratings), catalogue)
    return list_titles_by_count(count_by_title(top_title)).orderBy("user_count")


def titles_by_favourite_count_quoted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The liked-count listing with titles spelled as CSV fields."""
    return titles_by_count_from(read_ratings(spark, tables_dir),
                                read_movies(spark, tables_dir), spell_as_csv=True)


def favourite_title_or_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's favourite id with its title, NULL when the catalogue has
    no row for it (always so for id 0)."""
    ratings = read_ratings(spark, tables_dir)
    catalogue = catalogue_titles(read_movies(spark, tables_dir))
    return (attach_titles(favourite_movies(ratings), catalogue, how="left")
            .select("user_id", "movie_id", "title").orderBy("user_id"))


# DuckDB reference SQL over views named after the tables.
FAVOURITES_CTE = """
WITH best AS (
  SELECT user_id, movie_id FROM (
    SELECT user_id, movie_id,
           row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id) AS n
    FROM ratings WHERE rating > 0 AND NOT isnan(rating)) WHERE n = 1
), top_movie AS (
  SELECT u.user_id, COALESCE(b.movie_id, 0) AS movie_id
  FROM (SELECT DISTINCT user_id FROM ratings) u LEFT JOIN best b USING (user_id)
), catalog AS (
  SELECT movie_id, min(COALESCE(title, '')) AS title FROM movies GROUP BY movie_id
), top_title AS (
  SELECT user_id, title FROM top_movie JOIN catalog USING (movie_id)
), title_counts AS (
  SELECT title, count(*) AS user_count FROM top_title GROUP BY title
), titles_by_count AS (
  SELECT user_count, string_agg(title, ' | ' ORDER BY title) AS titles
  FROM title_counts GROUP BY user_count
)
"""

FAVOURITE_MOVIE_PER_USER_SQL = FAVOURITES_CTE + "SELECT user_id, movie_id FROM top_movie"
FAVOURITE_TITLE_PER_USER_SQL = FAVOURITES_CTE + "SELECT user_id, title FROM top_title"
FAVOURITE_TITLE_COUNTS_SQL = FAVOURITES_CTE + "SELECT title, user_count FROM title_counts"
TITLES_BY_FAVOURITE_COUNT_SQL = FAVOURITES_CTE + "SELECT user_count, titles FROM titles_by_count"
FAVOURITE_TITLE_OR_MISSING_SQL = FAVOURITES_CTE + """
SELECT t.user_id, t.movie_id, c.title FROM top_movie t LEFT JOIN catalog c USING (movie_id)
"""
TITLES_BY_FAVOURITE_COUNT_QUOTED_SQL = FAVOURITES_CTE.replace(
    "min(COALESCE(title, ''))",
    """min(CASE WHEN COALESCE(title, '') LIKE '%,%' OR COALESCE(title, '') LIKE '%"%'
            THEN '"' || replace(title, '"', '""') || '"' ELSE COALESCE(title, '') END)"""
) + "SELECT user_count, titles FROM titles_by_count"
