"""TSV renderings of favourite stages, for tools that read text.

Tabs, line breaks and backslashes inside a title are escaped, so that no title
can break a line or fail the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank.operators.favourites import (attach_titles, catalogue_titles, count_by_title,
                                           favourite_movies)
from cinerank.plans.favourites import STAGE_SCHEMAS
from cinerank.session import new_run_dir
from cinerank.sources.tables import read_movies, read_ratings
from cinerank.sources.tsv import read_tsv, write_tsv


def _top_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalogue = catalogue_titles(read_movies(spark, tables_dir))
    return (attach_titles(favourite_movies(read_ratings(spark, tables_dir)), catalogue)
            .select("user_id", "title"))


def stage_tsv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The title-count stage written as headerless 'title<TAB>count' lines,
    ordered by title bytes, and returned as the written lines."""
    out = new_run_dir(spark, "title-counts-tsv")
    counts = count_by_title(_top_title(spark, tables_dir)).orderBy("title")
    write_tsv(counts, out, on_special="escape")
    return spark.read.text(out).withColumnRenamed("value", "line")


def stage_tsv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The favourite-title stage saved as 'user_id<TAB>title' lines and read
    back from every part file of the folder."""
    out = new_run_dir(spark, "top-title-tsv")
    write_tsv(_top_title(spark, tables_dir).orderBy("user_id"), out, on_special="escape")
    return read_tsv(spark, out, STAGE_SCHEMAS["top_title"], on_special="escape").orderBy("user_id")
