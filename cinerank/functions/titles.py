"""Column expressions on catalogue titles and genres."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Separator placed between titles of one liked-count bucket.
TITLE_LIST_SEPARATOR = " | "

# Genre marker meaning "no genre", as written in the catalogue.
NO_GENRE = "(none listed)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_or_empty(title: str | Column = "title") -> Column:
    """A missing title reads as the empty string; the text is otherwise kept."""
    return F.coalesce(_col(title), F.lit(""))


def csv_field(title: str | Column = "title") -> Column:
    """The title spelled as a CSV field: quoted (inner quotes doubled) when it
    holds a comma or a double quote, unchanged otherwise; NULL reads as ''."""
    t = title_or_empty(title)
    needs_quotes = t.contains(",") | t.contains('"')
    return F.when(needs_quotes,
                  F.concat(F.lit('"'), F.replace(t, F.lit('"'), F.lit('""')), F.lit('"'))
                  ).otherwise(t)


# A title ending in " (YYYY)" after trailing white space is removed.
_YEAR_SUFFIX = r"(?s)^(.*) \((\d{4})\)$"
_TRAILING_WS = r"[ \t\r\n]+$"


def title_without_trailing_space(title: str | Column = "title") -> Column:
    return F.regexp_replace(_col(title), _TRAILING_WS, "")


def title_name(title: str | Column = "title") -> Column:
    """Title without its release-year suffix (and without trailing space)."""
    t = title_without_trailing_space(title)
    return F.when(t.rlike(_YEAR_SUFFIX), F.regexp_extract(t, _YEAR_SUFFIX, 1)).otherwise(t)


def title_year(title: str | Column = "title") -> Column:
    """Release year from a title ending in ' (YYYY)', else NULL."""
    t = title_without_trailing_space(title)
    return F.when(t.rlike(_YEAR_SUFFIX), F.regexp_extract(t, _YEAR_SUFFIX, 2).cast("int"))


def genre_names(genres: str | Column = "genres") -> Column:
    """Array of the genre names in a pipe-separated genre list, ignoring
    empty names and the no-genre marker; NULL gives an empty array."""
    parts = F.split(F.coalesce(_col(genres), F.lit("")), r"\|")
    return F.filter(parts, lambda g: (g != F.lit("")) & (g != F.lit(NO_GENRE)))


# White space folded by the title key: space, tab, CR, LF, no-break space.
_KEY_SPACE = re.compile("[ \t\r\n\u00a0]+")


def title_key_series(titles: pd.Series) -> pd.Series:
    """Spelling-insensitive key: NFC form, white-space runs folded to one
    space, ends trimmed, then Unicode default lower-casing."""
    nfc = titles.str.normalize("NFC")
    folded = nfc.str.replace(_KEY_SPACE, " ", regex=True).str.strip(" ")
    return folded.str.lower()


@F.pandas_udf(T.StringType())
def title_key(titles: pd.Series) -> pd.Series:
    """Arrow-batched form of :func:`title_key_series` (Spark has no NFC)."""
    return title_key_series(titles)
