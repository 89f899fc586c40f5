"""Joining texts whose sets of word n-grams are alike, by rare-first prefix filtering.

The n-grams of every text are put in one order for the whole corpus, rare ones
first.  Two sets that are alike must then share an n-gram in the short prefixes
of both, so texts are joined on their prefix n-grams alone.  Lengths, the places
of the shared n-gram and the spread of all n-grams rule out most pairs that meet
by chance.  The rest are verified on their whole sets, once for each pair.

Texts of equal sets count as one.  Each text is first compared with one that is
central to those around it.  Only texts that this leaves in different groups are
then compared with each other, so no group is spelled
out in pairs and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.links import components, joined_groups
from cinerank.llm.shingles import shingle_set
from cinerank.llm.tables import read_text_table, save_table, small_or_shuffled

# How common an n-gram is, is counted in 2^20 counters (8 MB in every task) that
# n-grams share by their hash.  Any fixed order gives the same result; a common
# n-gram that is taken for a rare one, or the reverse, only costs time.
COUNTER_BITS = 20
# Ranges of hash values over which the spread of a set is compared.
RANGE_BITS = 4


def described(text: Column, words: int) -> Column:
    """A struct of ``n`` n-grams, ``node`` (a hash of the set) and ``ranges``."""
    @F.pandas_udf("n long, node long, ranges array<int>")
    def describe(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            grams = shingle_set(text, words)
            ranges = np.bincount((grams >> np.uint64(64 - RANGE_BITS)).astype(np.int64), minlength=2**RANGE_BITS)
            rows.append((len(grams), xxhash.xxh3_64_intdigest(grams.tobytes()) - 2**63, ranges))
        return pd.DataFrame(rows, columns=["n", "node", "ranges"])

    return describe(text)


def corpus_counts(texts: DataFrame, words: int) -> np.ndarray:
    """How many n-grams of all texts fall on each counter."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2**COUNTER_BITS, np.int64)
        for batch in batches:
            for text in batch[0]:
                np.add.at(counts, shingle_set(text.as_py(), words) >> np.uint64(64 - COUNTER_BITS), 1)
        used = np.flatnonzero(counts)
        for start in range(0, len(used), 100_000):
            some = used[start:start + 100_000]
            yield pa.record_batch([pa.array(some), pa.array(counts[some])], ["c", "n"])

    found = texts.select("text").mapInArrow(count, "c long, n long").groupBy("c").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(2**COUNTER_BITS, np.int64)
    counts[found["c"].to_numpy()] = found["n"].to_numpy()
    return counts


def rare_prefix(spark: SparkSession, text: Column, words: int, similarity: Fraction, counts: np.ndarray) -> Column:
    """The n-grams, rare ones first, of which an alike set must share at least one."""
    shared = spark.sparkContext.broadcast(counts)

    @F.pandas_udf("array<long>")
    def prefix(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            found = []
            for text in batch:
                grams = shingle_set(text, words)
                order = np.lexsort((grams, shared.value[grams >> np.uint64(64 - COUNTER_BITS)]))
                length = int(len(grams) * (1 - similarity)) + 1
                found.append(grams[order[:length]].view(np.int64))
            yield pd.Series(found, dtype=object)

    return prefix(text)


def enough_shared(shared: Column, left: Column, right: Column, similarity: Fraction) -> Column:
    """Whether two sets of these sizes are alike if they share this many n-grams."""
    p, q = similarity.numerator, similarity.denominator
    return shared * (p + q) >= (left + right) * p


def alike(left: Column, right: Column, words: int, similarity: Fraction) -> Column:
    """Whether the n-gram sets of two texts have at least this Jaccard similarity."""
    p, q = similarity.numerator, similarity.denominator

    @F.pandas_udf("boolean")
    def verify(pairs: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        sets = lru_cache(32)(lambda text: shingle_set(text, words))
        for lefts, rights in pairs:
            shared = [(len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b))
                      for a, b in zip(map(sets, lefts), map(sets, rights), strict=True)]
            yield pd.Series([both * (p + q) >= total * p for both, total in shared], dtype=bool)

    return verify(left, right)


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                  similarity: float = 0.8) -> DataFrame:
    """(id, n_shingles, component_id) for every row.

    ``n_shingles`` is the number of distinct runs of ``words`` words (a shorter
    text is one run).  Texts whose sets have at least this Jaccard similarity
    are linked, and ``component_id`` is the least id that links lead to.

    Texts without words and rows with a null id are linked with nothing.  Rows
    that repeat an id are each judged by their own text.
    """
    least = Fraction(str(similarity))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = rows.withColumn("doc", F.xxhash64("text"))
    described_rows = save_table(rows.select("id", "doc", described(F.col("text"), words).alias("s"))
                                .select("id", "doc", "s.*"), "described")
    counts = corpus_counts(rows, words)
    linkable = described_rows.where("id IS NOT NULL AND n > 0")
    # One text stands for all of the same set.
    nodes = save_table(linkable.groupBy("node").agg(F.min(F.struct("id", "doc", "n", "ranges")).alias("s"))
                       .select("node", "s.*"), "nodes")

    grams = rare_prefix(docs.sparkSession, F.col("text"), words, least, counts)
    # Joined after the texts have shrunk to prefixes, which move more cheaply.
    prefixes = rows.select("id", "doc", grams.alias("grams")).join(
        nodes.select("id", "doc", "node", "n"), ["id", "doc"])
    prefixes = save_table(prefixes.select("node", "n", F.posexplode("grams").alias("place", "gram")), "prefixes")
    sizes = prefixes.groupBy("gram").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    meeting = save_table(prefixes.join(sizes, "gram"), "meeting")

    def may_link(other: str) -> Column:
        """What two sets can share from an n-gram on, if it is the first that they share."""
        rest = F.least(F.col("n") - F.col("place"), F.col(f"{other}n") - F.col(f"{other}place"))
        return enough_shared(rest, F.col("n"), F.col(f"{other}n"), least)

    def verified(pairs: DataFrame) -> DataFrame:
        """The true links among pairs (a, b)."""
        for end in "ab":
            pairs = pairs.join(nodes.select(F.col("node").alias(end), F.col("n").alias(f"n_{end}"),
                                            F.col("ranges").alias(f"ranges_{end}")), end)
        most = F.aggregate(F.zip_with("ranges_a", "ranges_b", lambda a, b: F.least(a, b)), F.lit(0), lambda total, x: total + x)
        pairs = save_table(pairs.where(enough_shared(most, F.col("n_a"), F.col("n_b"), least)).select("a", "b"), "pairs")
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        wanted = small_or_shuffled(save_table(nodes.join(wanted, "node").select("id", "doc", "node"), "wanted"))
        texts = save_table(rows.join(wanted, ["id", "doc"]).select("node", "text").dropDuplicates(["node"]), "texts")
        for end in "ab":
            pairs = pairs.join(texts.select(F.col("node").alias(end), F.col("text").alias(f"text_{end}")), end)
        return pairs.where(alike(F.col("text_a"), F.col("text_b"), words, least)).select("a", "b")

    # A text that others are copied from has few n-grams of its own, so those that
    # it shares stand early.  Each text is compared with the one that is central
    # to most of its n-grams.
    central = (meeting.groupBy("gram").agg(F.min(F.struct("place", "node", "n")).alias("c"))
               .select("gram", *[F.col(f"c.{c}").alias(f"c_{c}") for c in ("node", "n", "place")]))
    first = (meeting.join(central, "gram").where((F.col("node") != F.col("c_node")) & may_link("c_"))
             .groupBy("node", "c_node").agg(F.count(F.lit(1)).alias("common"))
             .groupBy("node").agg(F.max_by("c_node", F.struct("common", "c_node")).alias("c_node")))
    links = save_table(verified(first.select(F.least("node", "c_node").alias("a"),
                                             F.greatest("node", "c_node").alias("b")).distinct()), "found")
    groups = components(links)

    placed = meeting.join(groups.withColumnRenamed("id", "node"), "node", "left").select(
        "gram", "node", "n", "place", F.coalesce("component", "node").alias("component"))
    split = (placed.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("gram"))
    apart = save_table(placed.join(split, "gram"), "apart")
    other = apart.select("gram", *[F.col(c).alias(f"other_{c}") for c in ("node", "n", "place", "component")])
    across = apart.join(other.hint("merge"), "gram").where((F.col("component") < F.col("other_component"))
                                                          & may_link("other_"))
    more = save_table(verified(across.select(F.least("node", "other_node").alias("a"),
                                             F.greatest("node", "other_node").alias("b")).distinct()), "found")
    if not more.isEmpty():
        groups = joined_groups(groups, more)

    own = described_rows.join(groups.withColumnRenamed("id", "node"), "node", "left").select(
        "id", "n", F.when(F.col("id").isNotNull() & (F.col("n") > 0), F.coalesce("component", "node")).alias("component"))
    firsts = own.where("component IS NOT NULL").groupBy("component").agg(F.min("id").alias("first"))
    return own.join(firsts, "component", "left").select(
        "id", F.col("n").alias("n_shingles"), F.coalesce("first", "id").alias("component_id"))


def document_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of linked documents: runs of 4 words, similarity 0.85."""
    docs = read_text_table(spark, tables_dir, "documents")
    return similar_texts(docs, words=4, similarity=0.85).withColumnRenamed("id", "doc_id")
