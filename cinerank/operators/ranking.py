"""Ranking operators: per-group top-k and a distributed global row number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, by: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order`` with their rank.

    Spark plans ``row_number() <= k`` with a partial window group limit
    before the shuffle, so a group holding a third of all rows ships at most
    ``k`` rows per map task.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k))


def global_row_number(df: DataFrame, order: list[Column], col: str = "row_number",
                      num_partitions: int | None = None) -> DataFrame:
    """Number all rows 1..n in ``order`` without moving them into one task.

    The rows are range-partitioned and sorted, then saved with a reliable
    checkpoint so the partitioning is fixed.  Per-partition counts (one
    number per partition) give each partition's starting offset, and a row's
    number is that offset plus its position inside the partition.
    """
    spark = df.sparkSession
    ordered = df.orderBy(*order)
    if num_partitions:
        ordered = ordered.repartitionByRange(num_partitions, *order).sortWithinPartitions(*order)
    # The id holds the partition index in its upper bits and the position
    # inside the partition in its lower 33 bits.
    saved = ordered.withColumn("_pos", F.monotonically_increasing_id()).checkpoint(eager=True)
    with_pid = saved.withColumn("_pid", F.shiftright("_pos", 33).cast("int"))
    counts = with_pid.groupBy("_pid").count().collect()
    offsets, running = [], 0
    for row in sorted(counts, key=lambda r: r["_pid"]):
        offsets.append((row["_pid"], running))
        running += row["count"]
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _offset long")
    first_pos = F.shiftleft(F.col("_pid").cast("long"), 33)
    return (with_pid.join(F.broadcast(offset_df), "_pid")
            .withColumn(col, F.col("_offset") + (F.col("_pos") - first_pos) + 1)
            .drop("_pid", "_pos", "_offset"))


def numbered_ids(df: DataFrame, col: str) -> DataFrame:
    """(col, number): the distinct ids of ``col`` numbered from 1 in their order.

    For libraries that take 32-bit ids only; up to 2^31 ids of any size fit.
    """
    return (global_row_number(df.select(col).where(F.col(col).isNotNull()).distinct(), [F.col(col)], "number")
            .withColumn("number", F.col("number").cast("int")))
