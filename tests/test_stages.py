"""Text stages of whole queries."""

import pytest

from cinerank.plans.stages import stage_tsv_lines, stage_tsv_round_trip
from helpers import movies_df, ratings_df

# Made-up titles with every character that could break a line.
TITLES = {1: "a\tb", 2: "back\\slash", 3: "line\nbreak\r", 4: "", 5: "plain"}


@pytest.fixture
def tables(spark, tmp_path):
    ratings_df(spark, [(10 + m, m, 4.0) for m in TITLES]).write.parquet(str(tmp_path / "ratings.parquet"))
    movies_df(spark, TITLES.items()).write.parquet(str(tmp_path / "movies.parquet"))
    return str(tmp_path)


def test_titles_are_escaped_in_lines(spark, tables):
    got = [r["line"] for r in stage_tsv_lines(spark, tables).collect()]
    assert sorted(got) == sorted(["\t1", "a\\tb\t1", "back\\\\slash\t1", "line\\nbreak\\r\t1", "plain\t1"])


def test_titles_come_back_unchanged(spark, tables):
    got = [tuple(r) for r in stage_tsv_round_trip(spark, tables).collect()]
    assert got == [(10 + m, title) for m, title in TITLES.items()]
