"""Each query with reference SQL equals that SQL run by DuckDB on the same
tables, on the smallest tables and on the odd ones (nulls, NaN, repeats)."""

import importlib
import inspect

import pytest

from compare import duck_rows, rows_of

PLAN_MODULES = ["favourites", "reports", "catalogue", "rankings", "sessions", "history", "bursts"]


def _pairs():
    for short in PLAN_MODULES:
        mod = importlib.import_module(f"cinerank.plans.{short}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__:
                continue
            sql = getattr(mod, f"{name.upper()}_SQL", None)
            if sql is not None and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]:
                yield pytest.param(fn, sql, id=name)


@pytest.mark.parametrize("query,sql", list(_pairs()))
@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_query_equals_reference_sql(spark, data_root, query, sql, tables):
    folder = f"{data_root}/{tables}"
    assert rows_of(query(spark, folder)) == duck_rows(sql, folder)


@pytest.mark.parametrize("name", ["daily_rating_counts", "late_ratings", "monthly_movie_popularity"])
def test_calendar_results_do_not_depend_on_the_session_zone(spark, data_root, name):
    from cinerank.plans import reports
    folder = f"{data_root}/sf0.001"
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = rows_of(getattr(reports, name)(spark, folder))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == duck_rows(getattr(reports, f"{name.upper()}_SQL"), folder)
