"""Rating sessions: runs of a user's ratings without a long idle gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank.operators.sessions import sessionize
from cinerank.sources.tables import read_ratings

SESSION_GAP_MINUTES = 30


def rating_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's rows split where more than 30 minutes pass between
    consecutive ratings; one row per session."""
    return sessionize(read_ratings(spark, tables_dir), gap_minutes=SESSION_GAP_MINUTES)


RATING_SESSIONS_SQL = """
WITH o AS (
  SELECT user_id, movie_id, rated_at,
         CASE WHEN lag(rated_at) OVER w IS NULL
                OR epoch_us(rated_at) - epoch_us(lag(rated_at) OVER w) > 30 * 60 * 1000000
              THEN 1 ELSE 0 END AS new_session
  FROM ratings WINDOW w AS (PARTITION BY user_id ORDER BY rated_at)
), s AS (
  SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY rated_at, new_session DESC
                                   ROWS UNBOUNDED PRECEDING) AS session FROM o
)
SELECT user_id, min(rated_at) AS session_start, max(rated_at) AS session_end,
       count(*) AS row_count, count(DISTINCT movie_id) AS movie_count
FROM s GROUP BY user_id, session
"""
