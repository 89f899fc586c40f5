"""Row comparison helpers shared by the tests."""

import datetime
import math
import os

import duckdb


def norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(sql: str, tables_dir: str, tables=("ratings", "movies", "rating_lines", "movie_lines")):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in tables:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    rel = con.sql(sql)
    return sorted((tuple(norm(x) for x in r) for r in rel.fetchall()), key=repr)
