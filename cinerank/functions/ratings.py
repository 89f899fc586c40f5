"""Column expressions about rating values and rating recency."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_eligible(rating: str | Column = "rating") -> Column:
    """True for a rating that can make a favourite: not NULL, not NaN, above 0.

    Spark orders NaN above every number, so ``NaN > 0`` is true; the
    explicit NaN test keeps NaN from ever winning.  NULL yields false.  The
    NULL test and the comparison are pushed into the Parquet scan.
    """
    r = F.col(rating) if isinstance(rating, str) else rating
    return r.isNotNull() & (r > 0) & ~F.isnan(r)


def eligible_rating(rating: str | Column = "rating") -> Column:
    """The rating when eligible, else NULL (so aggregates skip it)."""
    r = F.col(rating) if isinstance(rating, str) else rating
    return F.when(is_eligible(r), r)


def recency_key(received_at: str = "received_at", rated_at: str = "rated_at",
                rating: str = "rating") -> Column:
    """Struct whose maximum is the latest version of a (user, movie) rating.

    Later ``received_at`` wins, then later ``rated_at``, then the greater
    rating.  Struct ordering puts NULL lowest and Spark orders NaN highest,
    which is exactly the tie rule for ratings.
    """
    return F.struct(F.col(received_at).alias("received_at"),
                    F.col(rated_at).alias("rated_at"),
                    F.col(rating).alias("rating"))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    """Fractional hours from ``earlier`` to ``later``."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(a) - F.unix_micros(b)) / F.lit(3_600_000_000.0)
