"""Column expressions on words and shingles, made of built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def words(text: Column) -> Column:
    """Lower-cased words between white space; none for null or blank text."""
    trimmed = F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(WHITE_SPACE))
    return F.filter(F.split(trimmed, r"[ \t-\r]+"), lambda w: w != "")


def shingle_hashes(text: Column, size: int) -> Column:
    """Hashes of every run of ``size`` words, with repeats.

    A text with fewer words is one shingle; one without words has none.
    """
    def runs(hashes: Column) -> Column:
        n = F.size(hashes)
        return (F.when(n > size, F.transform(F.sequence(F.lit(1), n - (size - 1)),
                                             lambda i: F.xxhash64(F.slice(hashes, i, size))))
                .when(n > 0, F.array(F.xxhash64(hashes)))
                .otherwise(F.array().cast("array<bigint>")))

    return bind(F.transform(words(text), lambda w: F.xxhash64(w)), runs)
