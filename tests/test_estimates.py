"""Sketch estimates within their stated error, and the per-user sample."""

import math
import os

import duckdb

from cinerank.operators.sampling import sample_per_user
from cinerank.plans import estimates
from helpers import T0, ratings_df


def test_distinct_rater_estimates_within_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = dict(duckdb.sql(f"SELECT movie_id, count(DISTINCT user_id) FROM "
                            f"'{folder}/ratings.parquet' GROUP BY 1").fetchall())
    got = dict(estimates.approx_distinct_raters_per_movie(spark, folder).collect())
    assert set(got) == set(exact)
    big = []
    for movie, n in exact.items():
        assert abs(got[movie] - n) <= max(2, 0.15 * n)
        if n >= 100:
            big.append(abs(got[movie] - n) / n)
    assert not big or sum(big) / len(big) <= 0.05


def test_quantiles_within_rank_bounds(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = duckdb.sql(f"SELECT movie_id, list(rating ORDER BY rating) FROM "
                      f"'{folder}/ratings.parquet' WHERE rating > 0 AND NOT isnan(rating) "
                      "GROUP BY 1").fetchall()
    got = {r[0]: r for r in estimates.approx_rating_quantiles_per_movie(spark, folder).collect()}
    assert set(got) == {m for m, _ in rows}
    for movie, values in rows:
        n = len(values)
        _, count, median, p90 = got[movie]
        assert count == n
        for q, v in ((0.5, median), (0.9, p90)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1


def test_sample_keeps_every_user_and_share(spark):
    rows = [(u, m, 3.0) for u in range(1, 30) for m in range(u * 7)]
    rows += [(5000, m, 4.0) for m in range(3000)]
    rows += [(7, 1, 3.0)] * 5                        # repeated rows
    rows += [(6000 + u, 1, 2.0) for u in range(20) for _ in range(60)]  # users of equal rows
    df = ratings_df(spark, [(*r, T0) for r in rows])
    for buckets in (1, 7, 1024):
        got = sample_per_user(df, fraction=0.1, buckets=buckets).collect()
        per_user = {}
        for r in got:
            per_user[r["user_id"]] = per_user.get(r["user_id"], 0) + 1
        totals = {}
        for r in rows:
            totals[r[0]] = totals.get(r[0], 0) + 1
        assert set(per_user) == set(totals)
        for user, n in totals.items():
            assert per_user[user] == math.ceil(n / 10)


def test_heavy_titles_cover_the_threshold(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = dict(estimates.approx_heavy_favourite_titles(spark, folder).collect())
    from cinerank.plans.favourites import FAVOURITE_TITLE_COUNTS_SQL
    con = duckdb.connect()
    for t in ("ratings", "movies"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    exact = dict(con.sql(FAVOURITE_TITLE_COUNTS_SQL).fetchall())
    total = sum(exact.values())
    for title, c in exact.items():
        if c >= 0.001 * total:
            assert title in got
    for title, est in got.items():
        assert exact[title] >= 0.0005 * total
        assert abs(est - exact[title]) <= 0.0005 * total


def test_heavy_values_of_many_rare_ones(spark):
    # 300,000 values seen once, and value k of 40 seen 100 * k times, over several tasks.
    rows = (spark.range(300_000, numPartitions=7).selectExpr("concat('rare ', id) AS v")
            .union(spark.range(1, 41).selectExpr("explode(array_repeat(concat('k', id), int(100 * id))) AS v")
                   .repartition(5)).union(spark.sql("SELECT CAST(NULL AS string)")))
    total, share = 300_000 + 100 * 820, 0.004
    got = dict(estimates.heavy_values(rows, "v", share).collect())
    exact = {f"k{k}": 100 * k for k in range(1, 41)}
    assert {v for v, n in exact.items() if n >= share * total} <= set(got)
    assert all(exact.get(v, 1) >= share * total / 2 for v in got)
    assert all(abs(n - exact[v]) <= share * total / 4 for v, n in got.items())
    assert estimates.heavy_values(rows.limit(0), "v", share).collect() == []
