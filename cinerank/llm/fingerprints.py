"""Document fingerprints: bottom-k sketches of word shingles.

A fingerprint is the sorted array of the ``SKETCH_SIZE`` smallest distinct
shingle hashes of a text.  Fingerprints of the parts of a text merge into that
of the whole, and two of them estimate how much their texts share.  A text
with no more shingles than that is described exactly.  Null text and text
without words have an empty fingerprint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.llm.columns import bind, shingle_hashes
from cinerank.operators.ranking import top_k_per_group

SHINGLE_WORDS = 5
SKETCH_SIZE = 256


def smallest(hashes: Column, size: int = SKETCH_SIZE) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def fingerprint(text: Column, size: int = SKETCH_SIZE) -> Column:
    return smallest(shingle_hashes(text, SHINGLE_WORDS), size)


def merge(left: Column, right: Column, size: int = SKETCH_SIZE) -> Column:
    """The fingerprint of two parts together."""
    return smallest(F.concat(left, right), size)


def merge_by(df: DataFrame, by: list[str], sketch: str, size: int = SKETCH_SIZE) -> DataFrame:
    """One fingerprint per group.  Each task keeps only its ``size`` smallest
    hashes of a group before the shuffle, so group sizes do not matter."""
    hashes = df.select(*by, F.explode(sketch).alias("_hash"))
    ranked = top_k_per_group(hashes.groupBy(*by, "_hash").agg(F.lit(1).alias("_one")),
                             by, [F.col("_hash")], size, "_rank")
    merged = ranked.groupBy(*by).agg(F.sort_array(F.collect_list("_hash")).alias(sketch))
    return merged


def resemblance(left: Column, right: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated Jaccard similarity: the share of the union's smallest hashes
    that both texts have.  Two empty fingerprints resemble each other fully."""
    return bind(merge(left, right, size), lambda union: F.when(F.size(union) == 0, 1.0).otherwise(
        F.size(F.array_intersect(F.array_intersect(left, right), union)) / F.size(union)))


def distinct_shingles(sketch: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``.

    The k-th smallest hash of n spread evenly over the 64-bit range lies near
    k/n of the way through it.
    """
    reached = (F.element_at(sketch, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(sketch) < size, F.size(sketch).cast("double")).otherwise((size - 1) / reached)


def containment(part: Column, whole: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of ``part``'s shingles that ``whole`` has; 1 for an empty part."""
    both = resemblance(part, whole, size) * distinct_shingles(merge(part, whole, size), size)
    return F.when(F.size(part) == 0, 1.0).otherwise(
        F.least(F.lit(1.0), both / distinct_shingles(part, size)))


def as_text(sketch: Column) -> Column:
    """The hashes as decimal numbers between commas."""
    return F.array_join(sketch.cast("array<string>"), ",")
