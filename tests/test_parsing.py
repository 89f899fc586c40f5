"""Landed-line parsing against a plain-Python statement of the rules."""

import math
import os

import duckdb
import pytest
from cinerank.sources.landed import lines_of_files, read_landed_files
from line_rules import is_data_line

# Made-up landed lines covering each malformation the parser must judge.
RATING_LINES = {
    "a.csv": ["\ufeffuserId,movieId,rating,timestamp", "1,2,3.5,9", "1,2,3.5", "1,2,3.5,9,9",
              "1,2, 3.5 ,9", "1,2,4.5f,9", "1,2,Infinity,9", "1,2,-Infinity,1", "1,2,NaN,1",
              '" 7",2,1.0,1', '"7",2,1.0,1', " 8 , 9 ,2.0\r", "", "  \t\r",
              "1,2", "1,2,,9", "1,x,3,9", "1.0,2,3,9", "x12,1,1,1", "12.0,1,1,1",
              "userId,movieId,rating,timestamp", "9223372036854775807,1,1e3,1",
              "9223372036854775808,1,1,1", "+5,-6,.5,1", "5,6,5.,1", "5,6,1e,1", "5,6,0x1p3,1"],
    "b.csv": ["2,3,4.0,1", "2,3,4.0,1"],
}

MOVIE_LINES = {
    "m.csv": ["movieId,title,genres", '1,"Harbor, The (1995)",Drama', '2,"Say ""Hi"" (2001)",X',
              '3,"Say "Quarry" (1968),Crime', "4", "5,,Drama", " 6 ,  Padded  ,Drama",
              "m7,Title,Drama", '8,"unclosed', '9,""', '10,"a""",x', '11,Say "Hi" (2001),X',
              "12,Tab\tinside,Drama", "", '13,"x"y,z', '14,"x"', "15,Plain"],
}


def _n(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


def _expected(files, rule):
    good, bad = set(), set()
    for name, lines in files.items():
        offset = 0
        for line in lines:
            if is_data_line(offset, line):
                parsed = rule(line)
                if parsed is None:
                    bad.add((name, offset, line))
                else:
                    good.add((name, offset) + tuple(_n(x) for x in parsed))
            offset += len(line.encode("utf-8")) + 1
    return good, bad


def test_files_with_a_byte_order_mark_or_odd_names_have_right_keys(spark, tmp_path):
    texts = {"a b.csv": "\ufeffid,x\n1,é\n2,y\n", "c+d%20.csv": "\ufeffid\n1", "e.csv": "id\n1", "f.csv": "id\n1\n",
             "g.csv": "\ufeffonly"}
    want = []
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
        offset = 0
        for line in text.removesuffix("\n").split("\n"):
            want.append((name, offset, line))
            offset += len(line.encode()) + 1
    assert sorted(map(tuple, read_landed_files(spark, str(tmp_path)).collect())) == sorted(want)
    files = spark.read.format("binaryFile").load(str(tmp_path))
    assert sorted(map(tuple, lines_of_files(files, str(tmp_path)).collect())) == sorted(want)
