"""Finding benchmark items inside long documents by size-partitioned MinHash.

MinHash compares sets of like size, but a test item is far smaller than a
document.  So items are partitioned by size, and documents are cut into
overlapping windows of twice the upper size of a partition.  An item that a
document contains lies whole in some window and shares a large part of it, so
one of the window's MinHash values equals the item's.  Items of very few
shingles share too little of any window and are looked up by each shingle.  All
candidates are verified by exact containment of the item's shingles in the
whole document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.shingles import shingle_set, shingles_in_order, word_hashes
from cinerank.llm.tables import read_text_table

SHINGLE_WORDS = 5
# Items of up to this many shingles are looked up by each of them.  A larger one
# shares at least 0.19 of its window, so 48 values miss it once in 25,000.
FEW_SHINGLES = 3
SAMPLES = 48
SMALLEST_WINDOW = 8
FILTER_BITS = 20
# Items searched for in one pass over the documents; bounds what is broadcast.
ITEMS_AT_ONCE = 20_000

_random = np.random.default_rng(9)
_FACTORS = _random.integers(0, 2**32, (SAMPLES, 1), np.uint32) | np.uint32(1)
_OFFSETS = _random.integers(0, 2**32, (SAMPLES, 1), np.uint32)
_SAMPLE_BITS = np.arange(SAMPLES, dtype=np.uint64)[:, None] << np.uint64(32)


def block_minima(shingles: np.ndarray, width: int) -> np.ndarray:
    """MinHash values of consecutive blocks of ``width`` shingles, one column each."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    short = np.append(short, np.full(-len(short) % width, short[-1]))
    parts = []
    for i in range(0, len(short), 128 * width):
        values = _FACTORS * short[i:i + 128 * width] + _OFFSETS
        parts.append(values.reshape(SAMPLES, -1, width).min(axis=2))
    return np.concatenate(parts, axis=1)


def joined(minima: np.ndarray) -> np.ndarray:
    """Values of every two neighbouring blocks together."""
    return np.minimum(minima[:, :-1], minima[:, 1:]) if minima.shape[1] > 1 else minima


@dataclass
class SizePartition:
    """Items of one size class: sorted (sample, value) keys and the item of each."""

    keys: np.ndarray
    items: np.ndarray
    filter: np.ndarray

    @classmethod
    def build(cls, numbers: list[int], shingles: list[np.ndarray]) -> SizePartition:
        values = np.concatenate([block_minima(s, len(s)) for s in shingles], axis=1)
        keys = (values.astype(np.uint64) | _SAMPLE_BITS).ravel()
        order = np.argsort(keys)
        seen = np.zeros(1 << FILTER_BITS, bool)
        seen[values >> np.uint32(32 - FILTER_BITS)] = True
        return cls(keys[order], np.tile(numbers, SAMPLES)[order], seen)

    def candidates(self, windows: np.ndarray) -> set[int]:
        hits = self.filter[windows >> np.uint32(32 - FILTER_BITS)]
        if not hits.any():
            return set()
        keys = np.unique((windows.astype(np.uint64) | _SAMPLE_BITS)[hits])
        low, high = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, "right")
        return {int(i) for a, b in zip(low, high, strict=True) for i in self.items[a:b]}


class ItemIndex:
    """Searches documents for a block of items, given as (id, text)."""

    def __init__(self, items: list[tuple[int, str]], containment: float):
        self.ids, self.containment = [i for i, _ in items], containment
        self.sets = [shingle_set(text, SHINGLE_WORDS) for _, text in items]
        # An item of fewer words than a shingle is one run of just those words.
        self.widths = [min(SHINGLE_WORDS, len(word_hashes(text))) for _, text in items]
        self.few: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        classes = defaultdict(list)
        for number, found in enumerate(self.sets):
            if len(found) <= FEW_SHINGLES:
                for shingle in found.tolist():
                    self.few[self.widths[number]][shingle].append(number)
            else:
                classes[max(0, (len(found) - 1).bit_length() - 3)].append(number)
        self.classes = {c: SizePartition.build(of, [self.sets[i] for i in of])
                        for c, of in sorted(classes.items())}
        self.few = {width: (np.array(list(of), np.uint64), list(of.values())) for width, of in self.few.items()}

    def search(self, text: str | None) -> tuple[list[int], list[float]]:
        """Ids of the items that the text contains, and the share of each."""
        shingles = shingles_in_order(text, SHINGLE_WORDS)
        if not len(shingles):
            return [], []
        runs = {n: shingles_in_order(text, n) for n in self.few} | {SHINGLE_WORDS: shingles}
        found = {number for n, (keys, numbers) in self.few.items()
                 for i in np.flatnonzero(np.isin(keys, runs[n])) for number in numbers[i]}
        minima = block_minima(shingles, SMALLEST_WINDOW)
        for c in range(max(self.classes, default=-1) + 1):
            if c in self.classes:
                found |= self.classes[c].candidates(joined(minima))
            # Two blocks of this size class make one of the next.
            minima = np.minimum(minima[:, ::2], np.append(minima, minima[:, -1:], axis=1)[:, 1::2])
        shares = {n: np.isin(self.sets[n], runs[self.widths[n]]).mean() for n in sorted(found)}
        kept = [n for n, share in shares.items() if share >= self.containment]
        return [self.ids[n] for n in kept], [float(shares[n]) for n in kept]


def item_indexes(items: DataFrame, id_col: str = "item_id", text_col: str = "text",
                 containment: float = 0.8) -> Iterator[ItemIndex]:
    """Search indexes over all items, each of at most ``ITEMS_AT_ONCE``."""
    block: list[tuple[int, str]] = []
    for row in items.select(id_col, text_col).toLocalIterator():
        block.append(tuple(row))
        if len(block) == ITEMS_AT_ONCE:
            yield ItemIndex(block, containment)
            block = []
    if block:
        yield ItemIndex(block, containment)


def contained_items(spark: SparkSession, index: ItemIndex, text: Column) -> Column:
    """A struct of arrays: ``items`` that the text contains and their ``shares``.

    Items and texts without words contain nothing and are contained nowhere.
    An item of fewer words than a shingle is contained where they stand in a row.
    """
    shared = spark.sparkContext.broadcast(index)

    @F.pandas_udf("items array<long>, shares array<double>")
    def search(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([shared.value.search(t) for t in batch], columns=["items", "shares"])

    return search(text)


def without_items(docs: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that contain no item, with all their columns."""
    for index in item_indexes(items):
        docs = docs.where(F.size(contained_items(docs.sparkSession, index, F.col(text_col))["items"]) == 0)
    return docs


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and its share."""
    docs = read_text_table(spark, tables_dir, "documents")
    leaks = spark.createDataFrame([], "doc_id long, item_id long, containment double")
    for index in item_indexes(read_text_table(spark, tables_dir, "benchmark")):
        found = docs.select("doc_id", contained_items(spark, index, F.col("text")).alias("f"))
        found = found.select("doc_id", F.explode(F.arrays_zip("f.items", "f.shares")).alias("m"))
        leaks = leaks.unionByName(found.select(
            "doc_id", F.col("m.items").alias("item_id"), F.col("m.shares").alias("containment")))
    return leaks
