"""Similar catalogue titles, on a made-up catalogue and against a comparison of all pairs."""

import random

from pyspark.sql import functions as F

from cinerank.plans.duplicates import one_letter_apart, similar_titles


def catalogue(spark, titles):
    return spark.createDataFrame([(i, t, "Drama") for i, t in enumerate(titles)],
                                 "movie_id long, title string, genres string")


def test_articles_case_and_single_letters_but_no_sequels(spark):
    titles = ["Harbor, The (1990)", "the HARBOR (1990)", "The Harbor (1991)",
              "Midnight Garden (2000)", "Midnight Gardens (2000)", "Midnite Gardens (2000)",
              "Space Pirates 2 (2001)", "Space Pirates 3 (2001)", "Space Pirates (2001)",
              "Moon (2002)", "Mood (2002)", "... (2003)", "!!! (2003)", None, "No Year"]
    got = {(r["movie_id"], r["other_movie_id"]) for r in similar_titles(catalogue(spark, titles)).collect()}
    assert got == {(0, 1), (3, 4)}


def test_halves_find_every_single_edit(spark):
    draw = random.Random(5)
    keys = []
    for _ in range(40):
        key = "".join(draw.choices("ab\U00010400é", k=draw.randint(9, 13)))
        at = draw.randrange(len(key))
        keys += [key, key[:at] + key[at + 1:], key[:at] + "x" + key[at:], key[:at] + "x" + key[at + 1:]]
    movies = catalogue(spark, [f"{k} (1999)" for k in keys])
    got = {(r["movie_id"], r["other_movie_id"]) for r in similar_titles(movies).collect()}
    rows = spark.createDataFrame(list(enumerate(k.lower() for k in keys)), "i long, k string")
    every = rows.crossJoin(rows.select(F.col("i").alias("j"), F.col("k").alias("m"))).where("i < j").where(
        (F.col("k") == F.col("m")) | (one_letter_apart(F.col("k"), F.col("m"))
                                      & (F.least(F.length("k"), F.length("m")) >= 10)))
    assert got == {(r["i"], r["j"]) for r in every.collect()}
