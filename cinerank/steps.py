"""The favourite analysis on CSV folders, as three separately started commands.

    python -m cinerank.steps favourite-ids RATINGS OUTPUT
    python -m cinerank.steps favourite-titles MOVIES FAVOURITE_IDS OUTPUT
    python -m cinerank.steps liked-counts FAVOURITE_TITLES OUTPUT

The first takes a folder of rating files (userId,movieId,rating,timestamp), the
second a folder of catalogue files (movieId,title,genres), all with a header
line.  FAVOURITE_IDS and FAVOURITE_TITLES are the outputs of the command before.

Each command saves its OUTPUT as tab-separated text with a seal that is written
last.  A command stops if the output that it continues from is missing, holds
something else or is incomplete, if a line of its input is malformed, or if
OUTPUT exists.  So the steps can run on different days and clusters, and a
stopped one is started again with another OUTPUT.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from cinerank.operators.favourites import (attach_titles, catalogue_titles, count_by_title,
                                           favourite_movies, list_titles_by_count)
from cinerank.plans.favourites import STAGE_SCHEMAS
from cinerank.session import build_session
from cinerank.sources.landed import read_movies_csv, read_ratings_csv
from cinerank.sources.tsv import is_complete_stage, read_tsv, write_tsv


class IncompleteStepError(RuntimeError):
    """The output of the step before is missing, incomplete or of another kind."""


def read_step(spark: SparkSession, path: str, stage: str) -> DataFrame:
    """The saved output of an earlier command."""
    schema = STAGE_SCHEMAS[stage]
    if not is_complete_stage(spark, path, schema):
        raise IncompleteStepError(f"{path} does not hold a complete output of columns {schema.names}")
    return read_tsv(spark, path, schema, on_special="escape")


def save_step(result: DataFrame, output: str) -> None:
    write_tsv(result, output, on_special="escape")


def favourite_ids(spark: SparkSession, ratings: str, output: str) -> None:
    """Save each user's highest-rated movie id, 0 without an eligible rating."""
    save_step(favourite_movies(read_ratings_csv(spark, ratings)).orderBy("user_id"), output)


def favourite_titles(spark: SparkSession, movies: str, favourite_ids: str, output: str) -> None:
    """Save the title of each user's favourite; users without a titled one drop out."""
    favourites = read_step(spark, favourite_ids, "top_movie")
    titled = attach_titles(favourites, catalogue_titles(read_movies_csv(spark, movies)))
    save_step(titled.select("user_id", "title").orderBy("user_id"), output)


def liked_counts(spark: SparkSession, favourite_titles: str, output: str) -> None:
    """Save the titles of each number of users whose favourite they are."""
    counts = count_by_title(read_step(spark, favourite_titles, "top_title"))
    save_step(list_titles_by_count(counts).orderBy("user_count"), output)


COMMANDS = {"favourite-ids": (favourite_ids, ["ratings", "output"]),
            "favourite-titles": (favourite_titles, ["movies", "favourite_ids", "output"]),
            "liked-counts": (liked_counts, ["favourite_titles", "output"])}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m cinerank.steps", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    commands = parser.add_subparsers(dest="command", required=True)
    for name, (step, folders) in COMMANDS.items():
        command = commands.add_parser(name, help=step.__doc__)
        for folder in folders:
            command.add_argument(folder)
    args = parser.parse_args(argv)
    step, folders = COMMANDS[args.command]
    step(build_session(app_name=f"cinerank {args.command}"), *[getattr(args, folder) for folder in folders])


if __name__ == "__main__":
    main()
