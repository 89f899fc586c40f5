"""Headerless tab-separated stage files.

A stage is a folder of text part files, one ``key<TAB>value`` line per row,
written through a staging folder and renamed into place only after Spark
commits it.  A seal that counts the files is written last, so a folder that a
stopped rename or copy left half filled is never taken for a complete stage,
and a failed write leaves the target untouched.

Two ways of handling a value that holds a tab or a line break:

* ``"fail"``: the job fails rather than write a corrupt line (plain TSV).
* ``"escape"``: backslash, tab, CR and LF are written as ``\\\\``, ``\\t``,
  ``\\r`` and ``\\n`` (the text convention of Hive and PostgreSQL), so every
  value round-trips exactly.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.sources import fs

_LINE_BREAKING = r"[\t\r\n]"


def _escape(c: Column) -> Column:
    c = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    c = F.replace(c, F.lit("\t"), F.lit("\\t"))
    c = F.replace(c, F.lit("\r"), F.lit("\\r"))
    return F.replace(c, F.lit("\n"), F.lit("\\n"))


def _unescape(c: Column) -> Column:
    # Escaped text is a sequence of two-character escapes and plain
    # characters.  Splitting on escaped backslashes (leftmost first) leaves
    # pieces in which every backslash starts a \t, \r or \n escape.
    pieces = F.split(c, r"\\\\", -1)

    def unescape_piece(p: Column) -> Column:
        p = F.replace(p, F.lit("\\t"), F.lit("\t"))
        p = F.replace(p, F.lit("\\r"), F.lit("\r"))
        return F.replace(p, F.lit("\\n"), F.lit("\n"))

    return F.array_join(F.transform(pieces, unescape_piece), "\\")


def render_lines(df: DataFrame, on_special: str = "fail") -> DataFrame:
    """One ``line`` column: the row's values, as text, joined by tabs.

    NULL values are refused (they have no TSV spelling).  With
    ``on_special="fail"`` a tab, CR or LF inside a value fails the job.
    """
    if on_special not in ("fail", "escape"):
        raise ValueError("on_special must be 'fail' or 'escape'")
    fields = []
    for name in df.columns:
        text = F.col(name).cast("string")
        checked = F.when(text.isNull(),
                         F.raise_error(F.lit(f"NULL value in column {name} has no TSV form")))
        if on_special == "fail":
            checked = checked.when(
                text.rlike(_LINE_BREAKING),
                F.raise_error(F.concat(F.lit(f"tab or line break in column {name}: "),
                                       F.substring(text, 1, 200))))
            fields.append(checked.otherwise(text))
        else:
            fields.append(checked.otherwise(_escape(text)))
    return df.select(F.concat_ws("\t", *fields).alias("line"))


def write_tsv(df: DataFrame, path: str, on_special: str = "fail",
              single_file: bool = False) -> str:
    """Write ``df`` as headerless TSV lines into the new folder ``path``.

    Fails if ``path`` exists.  Row order is kept: a sorted DataFrame yields
    part files whose name order is the row order.  ``single_file`` funnels
    the output through one task; leave it off for large results.
    """
    spark = df.sparkSession
    if fs.exists(spark, path):
        raise FileExistsError(f"output location already exists: {path}")
    lines = render_lines(df, on_special)
    if single_file:
        lines = lines.coalesce(1)
    staging = f"{path.rstrip('/')}.writing-{uuid.uuid4().hex[:12]}"
    try:
        lines.write.mode("errorifexists").text(staging)
        fs.rename(spark, staging, path)
    except BaseException:
        fs.delete_own(spark, staging)
        raise
    fs.seal(spark, path, stage_kind(df.columns))
    return path


def stage_kind(columns: list[str]) -> str:
    """What a stage's seal says that it holds."""
    return f"tsv {' '.join(columns)}"


def is_complete_stage(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """Whether ``path`` is a whole stage of these columns."""
    return fs.is_sealed(spark, path, stage_kind(schema.names))


def read_tsv(spark: SparkSession, path: str, schema: T.StructType,
             on_special: str = "fail") -> DataFrame:
    """Read a two-column stage folder (every part file) with ``schema``.

    The first tab separates the key from the value; an empty value comes
    back as '' (not NULL).  ``on_special="escape"`` undoes the escaping of
    :func:`write_tsv`.  A numeric field that does not parse fails the query.
    """
    key_field, value_field = schema.fields
    raw = spark.read.text(path)
    parts = F.split(F.col("value"), "\t", 2)
    out, checks = [], F.lit(True)
    for i, field in enumerate((key_field, value_field)):
        text = F.coalesce(parts[i], F.lit("")) if i == 1 else parts[i]
        if on_special == "escape":
            text = _unescape(text)
        if isinstance(field.dataType, T.StringType):
            out.append(text.alias(field.name))
        else:
            typed = text.try_cast(field.dataType)
            failure = F.raise_error(F.concat(F.lit(f"malformed {field.name}: "), text))
            checks &= F.when(typed.isNull(), failure.cast("boolean")).otherwise(F.lit(True))
            out.append(typed.alias(field.name))
    # A filter, so that the check runs whichever columns are read.
    return raw.where(checks).select(*out)
