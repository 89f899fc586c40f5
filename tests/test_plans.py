"""Physical-plan properties that matter at scale."""

import inspect

import pytest

from cinerank.operators.favourites import favourite_movies
from cinerank.plans import rankings
from helpers import ratings_df


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_favourite_aggregates_before_the_shuffle(spark):
    df = favourite_movies(ratings_df(spark, [(1, 2, 3.0), (1, 3, 4.0)]))
    plan = _plan(df)
    assert "partial_min" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_ratings_scan_prunes_columns_and_pushes_filters(spark, tiny_dir):
    plan = _plan(rankings.top_n_movies_per_user(spark, tiny_dir))
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:double>" in plan
    assert "PushedFilters: [IsNotNull(rating), GreaterThan(rating,0.0)]" in plan


# Queries whose only single-partition step handles a bounded number of rows:
# numbering the top 20 or top 10 after a distributed top-k, and global
# totals, which receive one partial row per task.
SMALL_FINAL_STEP = {"top_rated_movies_min_votes", "top_k_favourite_titles",
                    "rating_quality_report"}


def test_per_user_top_k_limits_rows_before_the_shuffle(spark, tiny_dir):
    plan = _plan(rankings.top_n_movies_per_user(spark, tiny_dir))
    assert "WindowGroupLimit" in plan
    exchange = plan.index("Exchange hashpartitioning(user_id")
    assert plan.rfind("WindowGroupLimit") > exchange   # a partial limit below the exchange
