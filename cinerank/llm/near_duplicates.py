"""Near-duplicate documents by MinHash bands and odd sketches.

Documents that agree on a band of MinHash values become candidates.  Each
document's MinHash values are also folded into a parity bitmap: every value
flips one bit.  Values that two documents share cancel out in the XOR of their
bitmaps, so its population count tells how many differ, which estimates high
similarities closely.  Candidates that pass are confirmed on whole shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from cinerank.llm.links import linked_groups
from cinerank.llm.shingles import mix, shingle_set
from cinerank.llm.tables import read_text_table, save_table, small_or_shuffled

SAMPLES, SKETCH_BITS = 256, 512
# Closer sketches, for documents that the first comparison leaves in doubt.
FINE_SAMPLES, FINE_BITS = 2048, 4096
# 24 bands of 5 values miss a pair of similarity 0.8 less than once in 10,000.
BANDS, BAND_VALUES = 24, 5

_random = np.random.default_rng(10)
_FACTORS = _random.integers(0, 2**32, (FINE_SAMPLES, 1), np.uint32) | np.uint32(1)
_OFFSETS = _random.integers(0, 2**32, (FINE_SAMPLES, 1), np.uint32)


def min_hashes(shingles: np.ndarray, samples: int = SAMPLES) -> np.ndarray:
    """The least value of the shingles under each of ``samples`` hash functions."""
    least = np.full(samples, 2**32 - 1, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    step = 262_144 // samples
    for i in range(0, len(short), step):
        values = _FACTORS[:samples] * short[i:i + step] + _OFFSETS[:samples]
        least = np.minimum(least, values.min(axis=1))
    return least


def band_keys(values: np.ndarray) -> np.ndarray:
    bands = values[:BANDS * BAND_VALUES].astype(np.uint64).reshape(BANDS, BAND_VALUES)
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in bands.T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def odd_sketch(values: np.ndarray, bits: int = SKETCH_BITS) -> np.ndarray:
    """Parity bitmap of the samples, as 64-bit integers."""
    flips = mix(values.astype(np.uint64) + (np.arange(len(values), dtype=np.uint64) << np.uint64(32)))
    odd = np.bincount((flips % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def sketches_alike(similarity: float, samples: int = SAMPLES,
                   bits: int = SKETCH_BITS) -> Callable[[Column, Column], Column]:
    """Whether two odd sketches may belong to documents at least this similar.

    Allows five standard deviations, so one in millions of such pairs is lost.
    """
    differing = 2 * samples * (1 - similarity)
    spread = 2 * math.sqrt(samples * similarity * (1 - similarity)) + differing / math.sqrt(bits)
    most = math.ceil(bits / 2 * (1 - math.exp(-2 * (differing + 5 * spread) / bits)))
    if bits <= 512:
        return lambda a, b: sum(F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(bits // 64)) <= most
    # Written out, a long sketch makes a method too large for the JVM to compile.
    return lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                                    F.lit(0), lambda n, x: n + x) <= most


@F.pandas_udf(ArrayType(LongType()))
def fine_sketch(texts: pd.Series, shingle_words: pd.Series) -> pd.Series:
    return pd.Series([odd_sketch(min_hashes(shingle_set(t, n), FINE_SAMPLES), FINE_BITS)
                      for t, n in zip(texts, shingle_words, strict=True)], dtype=object)


def signatures(text: Column, shingle_words: int) -> Column:
    """A struct of ``n_shingles``, ``bands`` and ``sketch``; no bands without words."""
    @F.pandas_udf("n_shingles long, bands array<long>, sketch array<long>")
    def sign(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for text in batch:
                shingles = shingle_set(text, shingle_words)
                values = min_hashes(shingles) if len(shingles) else None
                rows.append((len(shingles), [], []) if values is None
                            else (len(shingles), band_keys(values), odd_sketch(values)))
            yield pd.DataFrame(rows, columns=["n_shingles", "bands", "sketch"])

    return sign(text)


def similar(left: Column, right: Column, shingle_words: int, similarity: float) -> Column:
    """Whether two texts' shingle sets have at least this Jaccard similarity."""
    least = Fraction(str(similarity))

    @F.pandas_udf("boolean")
    def compare(pairs: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        sets = lru_cache(64)(lambda text: shingle_set(text, shingle_words))
        for lefts, rights in pairs:
            same = []
            for a, b in zip(map(sets, lefts), map(sets, rights), strict=True):
                both = len(np.intersect1d(a, b, assume_unique=True))
                same.append(both * least.denominator >= least.numerator * (len(a) + len(b) - both))
            yield pd.Series(same, dtype=bool)

    return compare(left, right)


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """(id, n_shingles, component_id, kept) for every row.

    Documents whose shingle sets have at least ``similarity`` are linked, and
    ``component_id`` is the least id that links lead to.  ``kept`` marks the
    document of that id.  Documents without words are linked with nothing, nor
    are rows with a null id, which are kept.  Rows that repeat an id with the
    same text share one result.  Equal texts are compared once, by a 64-bit hash.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = rows.withColumn("node", F.xxhash64("text"))
    signed = save_table(rows.select("id", "node", signatures(F.col("text"), shingle_words).alias("s"))
                        .select("id", "node", "s.*"), "signatures")
    nodes = signed.where("id IS NOT NULL AND n_shingles > 0").dropDuplicates(["node"])

    def texts_of(ids: DataFrame) -> DataFrame:
        wanted = small_or_shuffled(save_table(ids.withColumnRenamed("id", "node"), "wanted"))
        return (rows.join(wanted, "node", "left_semi")
                .select("node", "text").dropDuplicates(["node"]))

    def refine(ids: DataFrame) -> DataFrame:
        return texts_of(ids).select(
            F.col("node").alias("id"), fine_sketch("text", F.lit(shingle_words)).alias("fine"))

    def confirm(pairs: DataFrame) -> DataFrame:
        pairs = save_table(pairs, "pairs")
        texts = save_table(texts_of(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()), "texts")
        left, right = (texts.select(F.col("node").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
        return (pairs.join(left, "a").join(right, "b")
                .where(similar(F.col("text_a"), F.col("text_b"), shingle_words, similarity)).select("a", "b"))

    items = nodes.select(F.col("node").alias("id"), F.col("bands").alias("keys"), "sketch")
    groups = linked_groups(
        items, sketches_alike(similarity), confirm, refine,
        sketches_alike(similarity, FINE_SAMPLES, FINE_BITS)).withColumnRenamed("id", "node")
    placed = signed.join(groups, "node", "left").select(
        "id", "n_shingles", F.when(F.col("id").isNotNull() & (F.col("n_shingles") > 0),
                                   F.coalesce("component", "node")).alias("component"))
    least = placed.where("component IS NOT NULL").groupBy("component").agg(F.min("id").alias("least"))
    return placed.join(least, "component", "left").select(
        "id", "n_shingles", F.coalesce("least", "id").alias("component_id"),
        F.coalesce(F.coalesce("least", "id") == F.col("id"), F.lit(True)).alias("kept"))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, similarity 0.85."""
    docs = read_text_table(spark, tables_dir, "documents")
    return (near_duplicate_groups(docs, shingle_words=3, similarity=0.85)
            .withColumnRenamed("id", "doc_id"))
