"""Published favourites after a refresh, a stopped refresh and a repeated one."""

import pytest

from cinerank.plans import refresh
from cinerank.session import new_run_dir
from cinerank.sources.versions import latest_version
from compare import rows_of
from helpers import lines_df, movies_df, ratings_df


def test_refresh_moves_counts_and_repeats_change_nothing(spark):
    root = new_run_dir(spark, "refresh-test")
    ratings = ratings_df(spark, [(1, 10, 4.0), (2, 10, 5.0), (3, 20, 3.0)])
    refresh.publish_favourites(ratings, movies_df(spark, [(10, "Ten"), (20, "Twenty"), (30, "Thirty")]), root)
    landed = (lines_df(spark, {"r.csv": ["userId,movieId,rating,timestamp", "1,30,5.0,1", "3,30,2.0,1", "bad", "4,20,1,1"]}),
              lines_df(spark, {"m.csv": ["movieId,title,genres", "10,New Ten,", "10,Newer Ten,", "x,Bad,"]}))
    changes = refresh.refresh_favourites(*landed, root)
    assert rows_of(changes) == [("Newer Ten", 0, 1), ("Ten", 2, 0), ("Thirty", 0, 1), ("Twenty", 1, 2)]
    assert refresh.refresh_favourites(*landed, root).collect() == []


def test_a_stopped_refresh_leaves_the_published_results(spark, monkeypatch):
    root = new_run_dir(spark, "refresh-test")
    refresh.publish_favourites(ratings_df(spark, [(1, 10, 4.0)]), movies_df(spark, [(10, "Ten")]), root)
    before = latest_version(spark, root)
    lines = (lines_df(spark, {"r.csv": ["header", "1,20,5.0,1"]}), lines_df(spark, {"m.csv": ["header", "20,Twenty,"]}))

    def stop(counts):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped"):
        patched.setattr(refresh, "list_titles_by_count", stop)
        refresh.refresh_favourites(*lines, root)
    assert latest_version(spark, root) == before
    assert rows_of(refresh.refresh_favourites(*lines, root)) == [("Ten", 1, 0), ("Twenty", 0, 1)]
