"""Per-user stratified sampling of rating rows.

A user's rows are numbered in a seeded random order and every tenth one is
kept, starting with the first, so a user with n rows keeps ceil(n/10).  Equal
rows are counted together first, and the numbering runs through buckets of a
user's rows, so neither a much repeated row nor a very active user gathers in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Parts that one user's distinct rows are dealt into.
USER_BUCKETS = 1024


def sample_per_user(rows: DataFrame, fraction: float = 0.1, seed: int = 7,
                    user: str = "user_id", buckets: int = USER_BUCKETS) -> DataFrame:
    """A sub-bag of ``rows`` keeping every user and ``fraction`` of each
    user's rows, rounded up."""
    step = round(1 / fraction)
    cols = rows.columns
    # A seeded hash of the row, not rand(): a recomputed partition after a
    # lost executor draws exactly the same values.
    distinct = (rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
                .withColumn("_draw", F.xxhash64(F.lit(seed), *cols))
                .withColumn("_bucket", F.pmod("_draw", F.lit(buckets))))
    sizes = distinct.groupBy(user, "_bucket").agg(F.sum("_copies").alias("_size"))
    earlier = Window.partitionBy(user).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col(user).alias("_user"), F.col("_bucket").alias("_of"),
                          F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    inside = (Window.partitionBy(user, "_bucket").orderBy("_draw", *cols)
              .rowsBetween(Window.unboundedPreceding, 0))
    ends = distinct.withColumn("_end", F.sum("_copies").over(inside)).join(
        starts, F.col(user).eqNullSafe(F.col("_user")) & (F.col("_bucket") == F.col("_of")))
    # Copies are numbered first..last; the kept ones are the multiples of step.
    last = F.col("_start") + F.col("_end") - 1
    first = last - F.col("_copies") + 1
    kept = F.floor(last / step) - F.floor((first - 1) / step)
    return (ends.withColumn("_kept", kept).where("_kept > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_kept"))).select(*cols))
