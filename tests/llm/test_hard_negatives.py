"""Hard negatives against brute force, on made-up vectors."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinerank.llm import hard_negatives as module
from cinerank.llm.hard_negatives import hard_negatives

VECTORS = "vec_id long, embedding array<double>, label long, id string"


def brute_force(rows, anchors, scale=256):
    """Expected rows, from (id, whole vector, label) without unusable ones."""
    whole = {i: ([int(x * scale // 1) for x in v], label) for i, v, label in rows}
    found = []
    for a in anchors:
        vector, label = whole[a]
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i) for i, (v, _) in whole.items() if i != a)
        own = [(i, -s) for s, i in scores if whole[i][1] == label][:5]
        for p, top in own:
            hard = [(i, -s) for s, i in scores if whole[i][1] != label and 80 * top <= -100 * s <= 100 * top][:5]
            found += [(a, p, rank, i, top, s) for rank, (i, s) in enumerate(hard, 1)]
    return sorted(found)


def test_scan_bounds_the_scores_of_unmet_rows(monkeypatch):
    monkeypatch.setattr(module, "FIRST_DEPTH", 1)
    draw = np.random.default_rng(2)
    vectors = draw.integers(-5, 6, (200, 3))
    for anchor in (*draw.integers(-5, 6, (10, 3)), np.zeros(3, np.int64)):
        scores, seen, depths = vectors @ anchor, set(), 0
        for rows, found, most in module.SortedLists(vectors).scan(anchor):
            assert not seen & set(rows) and (found == scores[rows]).all()
            seen |= set(rows)
            assert all(scores[i] <= most for i in range(200) if i not in seen)
            depths += 1
        assert len(seen) == 200 and (depths > 2 or not anchor.any())


@pytest.mark.parametrize("block_values", [1 << 19, 400])
def test_equals_brute_force(spark, monkeypatch, block_values):
    monkeypatch.setattr(module, "BLOCK_VALUES", block_values)
    draw = random.Random(5)
    centres = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = []
    for i in range(300):
        label = draw.randrange(4)
        # Rounded, so that many scores tie.
        vector = [round(x + draw.gauss(0, 0.8), 1) for x in centres[label]]
        rows.append((i, vector, (label + (i % 7 == 0)) % 4))
    rows += [(1000 + i, rows[i][1], rows[i][2]) for i in range(20)]
    table = spark.createDataFrame([(*row, "other") for row in rows], VECTORS)
    got = hard_negatives(table, F.col("id") % 20 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    want = brute_force(rows, [i for i, *_ in rows if i % 20 == 0])
    assert len(want) > 100
    assert sorted(map(tuple, got.collect())) == want


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 1.0], 1), (1, [1.0, 0.5], 1), (2, [1.0], 2), (2, [1.0, 9.0], 3), (3, [0.9, 0.5], 2)]
    unusable = [(4, [1.0, 0.5], None), (5, None, 2), (6, [1.0, None], 2), (7, [nan, 1.0], 2), (8, [inf, 1.0], 2),
                (None, [1.0, 0.5], 2), (9, [1e300, 1.0], 2)]
    table = spark.createDataFrame([(*row, None) for row in rows + unusable], VECTORS)
    got = hard_negatives(table, F.col("id") == 0).collect()
    # Of the rows with id 2, the one of label 2 counts; its score of 65536 is too low.
    assert [tuple(r) for r in got] == [(0, 1, 1, 3, 98304, 65536 * 230 // 256 + 32768)]


def test_no_rows_and_anchors_without_partners(spark):
    none = spark.createDataFrame([], VECTORS)
    assert hard_negatives(none, F.col("id") == 0).collect() == []
    zeros = spark.createDataFrame([(0, [0.0], 1, ""), (1, [0.0], 1, ""), (2, [5.0], 2, ""), (3, [], 3, "")], VECTORS)
    assert sorted(map(tuple, hard_negatives(zeros, F.col("id") == 0).collect())) == [
        (0, 1, 1, 2, 0, 0), (0, 1, 2, 3, 0, 0)]
    assert hard_negatives(zeros, F.col("id") == 2).collect() == []
