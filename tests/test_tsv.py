"""Tab-separated stage files: strict and escaped forms."""

import pytest
from pyspark.sql import types as T

from cinerank.session import new_run_dir
from cinerank.sources import fs
from cinerank.sources.tsv import read_tsv, write_tsv

SCHEMA = T.StructType([T.StructField("user_id", T.LongType()),
                       T.StructField("title", T.StringType())])


def test_round_trip_keeps_text_exactly(spark):
    rows = [(1, 'Say "Hi", there'), (2, ""), (3, "$5 ünïcode 風"), (4, "back\\slash")]
    out = new_run_dir(spark, "tsv")
    write_tsv(spark.createDataFrame(rows, SCHEMA).orderBy("user_id"), out)
    assert fs.is_complete(spark, out)
    assert sorted(read_tsv(spark, out, SCHEMA).collect()) == rows


def test_strict_mode_refuses_tab_and_writes_nothing(spark):
    out = new_run_dir(spark, "tsv-bad")
    df = spark.createDataFrame([(1, "fine"), (2, "tab\there")], SCHEMA)
    with pytest.raises(Exception, match="tab or line break"):
        write_tsv(df, out)
    assert not fs.exists(spark, out)


def test_escaped_mode_round_trips_breaks_and_backslashes(spark):
    # Made-up titles holding every character the escaping has to handle.
    rows = [(1, "a\tb"), (2, "line\nbreak\r"), (3, "\\t is not a tab"), (4, "\\\\\t\\")]
    out = new_run_dir(spark, "tsv-escaped")
    write_tsv(spark.createDataFrame(rows, SCHEMA), out, on_special="escape")
    lines = [r[0] for r in spark.read.text(out).collect()]
    assert all("\n" not in x and x.count("\t") == 1 for x in lines)
    assert sorted(read_tsv(spark, out, SCHEMA, on_special="escape").collect()) == rows


def test_existing_output_is_refused(spark):
    out = new_run_dir(spark, "tsv-exists")
    df = spark.createDataFrame([(1, "x")], SCHEMA)
    write_tsv(df, out)
    with pytest.raises(FileExistsError):
        write_tsv(df, out)


def test_null_value_is_refused(spark):
    out = new_run_dir(spark, "tsv-null")
    with pytest.raises(Exception, match="NULL value"):
        write_tsv(spark.createDataFrame([(1, None)], SCHEMA), out)


def test_escaped_round_trip_on_generated_text(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    text = st.text(alphabet=st.sampled_from(list("ab\\\t\n\rtnr é\"|,")), max_size=12)

    @settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(text, min_size=1, max_size=20))
    def round_trip(values):
        rows = [(i, v) for i, v in enumerate(values)]
        out = new_run_dir(spark, "tsv-generated")
        write_tsv(spark.createDataFrame(rows, SCHEMA), out, on_special="escape")
        assert sorted(read_tsv(spark, out, SCHEMA, on_special="escape").collect()) == rows

    round_trip()
