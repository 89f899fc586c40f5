"""The favourite analysis on a hand-built fixture with every tricky case."""

import pytest

from cinerank.operators.favourites import (LISTING_CHUNK_BITS,
                                            list_titles_by_count,
                                           title_chunks)

# Made-up ratings and catalogue lines for the test, one case per rule.
RATINGS = [
    (1, 10, 4.0), (1, 20, 5.0),
    (2, 30, 5.0), (2, 20, 5.0),                  # tie: smaller id wins
    (3, 30, 4.5), (3, 30, 1.0), (3, 10, 3.0),    # repeated pair, no averaging
    (4, 40, 0.5), (5, 41, 3.5),                  # two ids, one title
    (6, 99, 5.0), (6, 10, 4.0),                  # favourite not in the catalogue
    (7, 10, 0.0), (7, 20, -1.0),                 # nothing eligible
    (8, 10, float("nan")), (8, 50, 2.0),         # NaN never wins
    (9, 60, 4.0), (10, 20, 3.0),
    (11, 70, None), (11, 71, float("inf")),      # NULL skipped, infinity wins
]

MOVIE_LINES = {
    "movies.csv": [
        "movieId,title,genres",
        "10,Never Top (1990),Drama",
        '20,"Harbor, The (1995)",Drama|Romance',
        '30,"Say ""Hi"" (2001)",Comedy',
        "40,Twin (2000),Action",
        "41,Twin (2000),Horror",
        "50,$5 Ticket (2008),Comedy",
        "60,Été bis (1999),Drama",
        "60,Été (1999),Drama",
        "71,,Drama",
    ]
}


def test_listing_orders_by_bytes(spark):
    titles = ["ab", "abcd", "abcde", "abd", "Z", "", "é", "e", "ABCDZ", "abcdz"]
    counts = spark.createDataFrame([(t, 1) for t in titles], "title string, user_count long")
    (row,) = list_titles_by_count(counts).collect()
    assert row["titles"] == " | ".join(sorted(titles, key=lambda t: t.encode("utf-8")))


def test_titles_that_start_alike_are_joined_in_many_chunks(spark):
    counts = spark.range(40_000).selectExpr("concat('The ', lpad(id, 6, '0')) AS title", "1L AS user_count")
    chunks = [r["text"].count(" | ") + 1 for r in title_chunks(counts).collect()]
    assert sum(chunks) == 40_000 and max(chunks) <= 2 ** LISTING_CHUNK_BITS
    (row,) = list_titles_by_count(counts.repartition(5)).collect()
    assert row["titles"] == " | ".join(f"The {i:06}" for i in range(40_000))


def java_double(value):
    """A rating as the landed files spell it."""
    return str(value).replace("nan", "NaN").replace("inf", "Infinity")


def test_csv_files_read_with_and_without_quotes(spark, tmp_path):
    from cinerank.sources.landed import read_movies_csv, read_ratings_csv
    (tmp_path / "m").mkdir()
    (tmp_path / "r").mkdir()
    (tmp_path / "m" / "movies.csv").write_text("\n".join(MOVIE_LINES["movies.csv"]) + "\n")
    (tmp_path / "r" / "ratings.csv").write_text(
        "userId,movieId,rating,timestamp\n" + "\n".join(
            f"{u},{m},{java_double(r)},1" for u, m, r in RATINGS if r is not None) + "\n")
    decoded = dict(read_movies_csv(spark, str(tmp_path / "m")).collect())
    quoted = dict(read_movies_csv(spark, str(tmp_path / "m"), keep_quotes=True).collect())
    assert decoded[30] == 'Say "Hi" (2001)' and quoted[30] == '"Say ""Hi"" (2001)"'
    assert decoded[20] == "Harbor, The (1995)" and quoted[20] == '"Harbor, The (1995)"'
    assert quoted[10] == decoded[10] == "Never Top (1990)"
    ratings = read_ratings_csv(spark, str(tmp_path / "r"))
    assert ratings.count() == len([r for r in RATINGS if r[2] is not None])


def test_one_title_per_user_keeps_the_greatest(spark):
    from cinerank.operators.favourites import one_title_per_user
    df = spark.createDataFrame([(1, "b"), (1, "a"), (2, "x"), (1, "B")], "user_id long, title string")
    assert sorted(one_title_per_user(df).collect()) == [(1, "b"), (2, "x")]
