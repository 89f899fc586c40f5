"""Hard negatives for contrastive training, by Fagin's threshold algorithm.

An anchor's positives are its nearest rows of the same label.  The hard
negatives of a positive are the rows of other labels that score nearly as high.
Scores are inner products of integers, so they are exact and ties are real.

Rows and anchors are dealt into blocks, and every block of anchors meets every
block of rows.  Within a block the rows are listed in the order of each
dimension.  An anchor reads all lists at once from the end that its own sign
favours and scores what it meets.  What the lists hold at that depth bounds the
score of everything unmet, so reading stops once nothing unmet can matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.llm.tables import save_table

# A block of rows has about this many components, and one of anchors this many rows.
BLOCK_VALUES, BLOCK_ANCHORS = 1 << 19, 512
# Larger integers could make scores overflow 64 bits.
MOST_COMPONENT = 1 << 24
# List entries read at first; every further reading is twice as deep.
FIRST_DEPTH = 32


class SortedLists:
    """Rows (integer vectors) listed in ascending order of each dimension."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.order = np.argsort(vectors.T, axis=1, kind="stable")

    def scan(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Newly met rows, their scores, and the most that any unmet row can score."""
        n, unmet = len(self.vectors), np.ones(len(self.vectors), bool)
        up, down = np.flatnonzero(anchor < 0), np.flatnonzero(anchor > 0)
        depth, stop = 0, FIRST_DEPTH if len(up) + len(down) else n
        while depth < n:
            stop = min(stop, n)
            if stop == n:
                rows, most = np.flatnonzero(unmet), -np.inf
            else:
                met = np.concatenate([self.order[up, depth:stop].ravel(),
                                      self.order[down, n - stop:n - depth].ravel()])
                fresh = np.zeros(n, bool)
                fresh[met] = True
                rows = np.flatnonzero(fresh & unmet)
                most = (anchor[up] @ self.vectors[self.order[up, stop - 1], up]
                        + anchor[down] @ self.vectors[self.order[down, n - stop], down])
            unmet[rows] = False
            yield rows, self.vectors[rows] @ anchor, most
            depth, stop = stop, 3 * stop


class BestRows:
    """The first ``k`` of the rows shown so far: high scores, then small ids, first."""

    def __init__(self, k: int):
        self.k, self.ids, self.scores = k, np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.append(self.ids, ids), np.append(self.scores, scores)
        first = np.lexsort((ids, -scores))[:self.k]
        self.ids, self.scores = ids[first], scores[first]

    def settled(self, most: float) -> bool:
        """Whether no unmet row can enter; one that ties with the last row could."""
        return len(self.ids) == self.k and most < self.scores[-1]


def stacked(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of one array, short ones with zeros at their end."""
    rows = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(rows, vectors, strict=True):
        row[:len(vector)] = vector
    return rows


def in_blocks(rows: DataFrame, anchors: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """Both tables, copied so that each pair of blocks (row_block, anchor_block) meets."""
    row_blocks = -(-rows.count() * max(width, 1) // BLOCK_VALUES) or 1
    anchor_blocks = -(-anchors.count() // BLOCK_ANCHORS) or 1

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    def block(blocks: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")

    sides = (rows.select("*", block(row_blocks).alias("row_block"), every(anchor_blocks).alias("anchor_block")),
             # New names, since the anchors are some of the rows.
             anchors.select(*[F.col(c).alias(f"anchor_{c}") for c in anchors.columns],
                            every(row_blocks).alias("row_block"), block(anchor_blocks).alias("anchor_block")))
    # A fixed number of partitions, since few bytes can mean much work here.
    return tuple(side.repartition(row_blocks * anchor_blocks, "row_block", "anchor_block") for side in sides)


def meet(rows: DataFrame, anchors: DataFrame, search, schema: str) -> DataFrame:
    """``search(rows, anchors)`` on every pair of blocks."""
    left, right = (side.groupBy("row_block", "anchor_block") for side in (rows, anchors))
    return left.cogroup(right).applyInPandas(search, schema)


def first_of_each(found: DataFrame, keys: list[str], k: int, id_col: str, score_col: str) -> DataFrame:
    """The first ``k`` rows of each group by descending score, then id, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score_col), id_col)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str,
                    scale: int) -> DataFrame:
    """(id, label, vector) of the rows that take part, one for each id."""
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < MOST_COMPONENT, F.lit(False)))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                          F.when(usable, whole).alias("vector"))
    return (rows.where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
            .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"))


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label", positives: int = 5,
                   negatives: int = 5, least_percent: int = 80, scale: int = 256) -> DataFrame:
    """Up to ``negatives`` hard negatives of each anchor and positive.

    ``is_anchor`` tells the anchors by the column ``id``.  Components become
    ``floor(scale * x)``.  Returns (anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score).  A negative has another label than the
    anchor and between ``least_percent`` of the positive's score and all of it;
    a positive of negative score therefore has none.

    Rows with a null id, label, vector or component take no part, nor do those
    with a component that is not finite or from 2^24 on after scaling.  Of rows
    that repeat an id, the least by label and vector counts.  Short vectors
    count as ending in zeros.
    """
    rows = save_table(integer_vectors(vectors, id_col, vector_col, label_col, scale), "vectors")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    row_side, anchor_side = in_blocks(rows, rows.where(is_anchor), width)

    def nearest(block: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        lists, found = SortedLists(stacked(block["vector"], width)), []
        ids, labels = block["id"].to_numpy(), block["label"].to_numpy()
        for anchor, label, vector in zip(anchors["anchor_id"], anchors["anchor_label"],
                                         stacked(anchors["anchor_vector"], width), strict=True):
            best = BestRows(positives)
            for met, scores, most in lists.scan(vector):
                own = (labels[met] == label) & (ids[met] != anchor)
                best.add(ids[met[own]], scores[own])
                if best.settled(most):
                    break
            found.append(pd.DataFrame({"anchor_id": anchor, "positive_id": best.ids, "positive_score": best.scores}))
        return pd.concat(found) if found else pd.DataFrame(columns=["anchor_id", "positive_id", "positive_score"])

    near = meet(row_side, anchor_side, nearest, "anchor_id long, positive_id long, positive_score long")
    near = save_table(first_of_each(near, ["anchor_id"], positives, "positive_id", "positive_score"), "positives")

    def just_below(block: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        lists, found = SortedLists(stacked(block["vector"], width)), []
        ids, labels = block["id"].to_numpy(), block["label"].to_numpy()
        for anchor, label, vector, tops in zip(anchors["anchor_id"], anchors["anchor_label"],
                                               stacked(anchors["anchor_vector"], width), anchors["anchor_tops"],
                                               strict=True):
            windows = {top: BestRows(negatives) for top in set(tops)}
            for met, scores, most in lists.scan(vector):
                other = labels[met] != label
                met_ids, scores = ids[met[other]], scores[other]
                for top, best in windows.items():
                    fits = (100 * scores >= least_percent * top) & (scores <= top)
                    best.add(met_ids[fits], scores[fits])
                if all(best.settled(most) or 100 * most < least_percent * top for top, best in windows.items()):
                    break
            found += [pd.DataFrame({"anchor_id": anchor, "positive_score": top, "negative_id": best.ids,
                                    "negative_score": best.scores}) for top, best in windows.items()]
        return pd.concat(found) if found else pd.DataFrame(
            columns=["anchor_id", "positive_score", "negative_id", "negative_score"])

    tops = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("tops"))
    row_side, anchor_side = in_blocks(rows, rows.join(tops, "id"), width)
    hard = meet(row_side, anchor_side, just_below,
                "anchor_id long, positive_score long, negative_id long, negative_score long")
    hard = first_of_each(hard, ["anchor_id", "positive_score"], negatives, "negative_id", "negative_score")
    return near.drop("rank").join(hard, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
