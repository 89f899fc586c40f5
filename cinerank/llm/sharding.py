"""Sharding a corpus in random order by a two-pass external shuffle.

The first pass scatters rows by seeded hashes into buckets small enough for a
task's memory.  The second shuffles each bucket (Spark's ``shuffle`` function
is a Fisher-Yates shuffle) and writes it.  A shard is a run of buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.llm.tables import read_text_table, save_table, small_or_shuffled

BUCKET_BYTES = 16 * 1024 * 1024


def record_bytes(text: Column) -> Column:
    """Size of a record: the text's UTF-8 bytes (none for null) and 8 for its id."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long")


def shard_of(key: Column, shards: int, seed: int) -> Column:
    """The shard whose seeded hash of the key is highest.

    With one more shard, a key either stays or moves to the new one.
    """
    ballots = [F.struct(F.xxhash64(F.lit(seed), F.lit(s), key).alias("hash"), F.lit(s).alias("shard"))
               for s in range(shards)]
    return F.greatest(*ballots)["shard"] if shards > 1 else F.lit(0)


def shuffle_into_shards(docs: DataFrame, shards: int, key_col: str = "doc_id", text_col: str = "text",
                        seed: int = 1, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write all rows in random order and return them with their place.

    Returns (key, text, shard, slot); slots count from 0 in each shard without
    gaps.  The files written by the second pass hold the rows in that order.
    Rows with a null key share a shard; repeated rows are all kept, and repeats
    of one key spread over their shard's buckets.  ``docs`` must give its rows
    in the same order when read again, as files do.
    """
    rows = docs.select(F.col(key_col).alias("key"), F.col(text_col).alias("text"))
    total = rows.agg(F.sum(record_bytes(F.col("text")))).first()[0] or 0
    per_shard = max(1, -(-total // (shards * bucket_bytes)))
    spot = F.pmod(F.xxhash64(F.lit(seed), "key", F.monotonically_increasing_id()), F.lit(per_shard))
    scattered = rows.select(shard_of(F.col("key"), shards, seed).alias("shard"), spot.alias("bucket"),
                            "key", "text")
    # One partition per bucket, so no task holds many of them at once.
    buckets = (scattered.repartition(shards * per_shard, "shard", "bucket").groupBy("shard", "bucket")
               .agg(F.shuffle(F.collect_list(F.struct("key", "text")), seed).alias("rows")))
    written = save_table(buckets.select("shard", "bucket", F.posexplode("rows").alias("place", "row"))
                         .select("shard", "bucket", "place", "row.key", "row.text"), "shards")
    sizes = written.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return written.join(small_or_shuffled(save_table(starts, "starts")), ["shard", "bucket"]).select(
        "key", "text", "shard", (F.col("start") + F.col("place")).alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 24 shards, and its shard if there were 25."""
    shards, seed = 24, 1
    docs = read_text_table(spark, tables_dir, "documents")
    placed = shuffle_into_shards(docs, shards, seed=seed)
    return placed.select(
        F.col("key").alias("doc_id"), record_bytes(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot",
        shard_of(F.col("key"), shards + 1, seed).alias("grown_shard"))
