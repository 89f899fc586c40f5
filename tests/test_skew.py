"""Results stay exact when one user holds a third of the rows and a few
movies take most ratings (the shapes that skew shuffles)."""

import datetime
import math
import random

import pytest
from pyspark.sql import functions as F
from cinerank.operators.favourites import favourite_movies
from cinerank.operators.ranking import top_k_per_group
from cinerank.operators.sampling import sample_per_user
from cinerank.operators.sessions import sessionize
from helpers import ratings_df

HOT_USER = 7
T0 = datetime.datetime(2019, 1, 1)


@pytest.fixture(scope="module")
def skewed():
    # Made-up ratings: user 7 holds a third of the rows; movies 1-3 are hot.
    rnd = random.Random(11)
    values = [0.5 * k for k in range(1, 11)] + [None, float("nan"), 0.0, -1.0, 10.0]
    rows = []
    for i in range(3000):
        user = HOT_USER if i % 3 == 0 else rnd.randint(100, 160)
        movie = rnd.choice([1, 2, 3]) if rnd.random() < 0.5 else rnd.randint(4, 400)
        when = T0 + datetime.timedelta(minutes=rnd.choice([1, 5, 20, 31, 45, 200]) * i)
        rows.append((user, movie, rnd.choice(values), when,
                     when + datetime.timedelta(minutes=rnd.randint(0, 3000))))
    rows += rows[:40]                                   # resent copies
    return rows


def _ok(r):
    return r is not None and not math.isnan(r) and r > 0


def test_favourites_under_skew(spark, skewed):
    got = dict(favourite_movies(ratings_df(spark, skewed).repartition(6)).collect())
    best = {}
    for u, m, r, _, _ in skewed:
        best.setdefault(u, None)
        if _ok(r) and (best[u] is None or (-r, m) < best[u]):
            best[u] = (-r, m)
    assert got == {u: (0 if b is None else b[1]) for u, b in best.items()}


def test_sessions_under_skew(spark, skewed):
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in sessionize(ratings_df(spark, skewed)).collect()}
    by_user = {}
    for u, m, _, t, _ in skewed:
        by_user.setdefault(u, []).append((t, m))
    expected = {}
    for u, items in by_user.items():
        items.sort()
        start, last, movies, n = items[0][0], items[0][0], {items[0][1]}, 1
        for t, m in items[1:]:
            if t - last > datetime.timedelta(minutes=30):
                expected[(u, start)] = (last, n, len(movies))
                start, movies, n = t, set(), 0
            last = t
            movies.add(m)
            n += 1
        expected[(u, start)] = (last, n, len(movies))
    assert got == expected


def test_top_k_and_sample_under_skew(spark, skewed):
    df = ratings_df(spark, skewed)
    top = top_k_per_group(df.where(F.col("rating") > 0), ["user_id"],
                          [F.col("rated_at").desc()], 3).collect()
    assert sum(1 for r in top if r["user_id"] == HOT_USER) == 3
    counts = {}
    for u, *_ in skewed:
        counts[u] = counts.get(u, 0) + 1
    kept = {}
    for r in sample_per_user(df).collect():
        kept[r["user_id"]] = kept.get(r["user_id"], 0) + 1
    assert kept == {u: math.ceil(n / 10) for u, n in counts.items()}
