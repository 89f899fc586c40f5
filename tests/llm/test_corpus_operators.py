"""Operators that compare documents with each other, against brute force.

All texts are made up for the tests.
"""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cinerank.llm import decontamination
from cinerank.llm.links import joined_groups
from cinerank.llm.near_duplicates import near_duplicate_groups
from cinerank.llm.shingles import shingle_set

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, first=0):
    rows = [(i, t, "en", "a", len(t or "")) for i, t in enumerate(texts, first)]
    return spark.createDataFrame(rows, DOCS)


def prose(draw, n):
    return " ".join(draw.choices([f"{a}{b}" for a in "bcdfg" for b in ("a", "e", "ist", "orn", "um", "y")], k=n))


def brute_components(sets, similarity):
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(np.intersect1d(a, sets[j]))
            if both and both >= similarity * (len(a) + len(sets[j]) - both):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


def test_near_duplicates_match_brute_force(spark):
    draw = random.Random(3)
    texts = [None, "", " \n", "a", "A", "one two"]
    for _ in range(12):
        words = prose(draw, draw.choice([8, 60, 300])).split()
        for _ in range(draw.choice([1, 5, 12])):
            copy = list(words)
            for _ in range(draw.randrange(1 + len(copy) // 25)):
                copy[draw.randrange(len(copy))] = "new"
            texts.append(" ".join(copy))
    got = near_duplicate_groups(documents(spark, texts), shingle_words=3, similarity=0.85).collect()
    want = brute_components([shingle_set(t, 3) for t in texts], 0.85)
    assert {r["id"]: r["component_id"] for r in got} == dict(enumerate(want))
    assert all(r["kept"] == (r["id"] == r["component_id"]) for r in got)


def test_near_duplicates_of_odd_rows(spark):
    rows = [(5, "a b c d e f", "en", "a", 1)] * 3 + [(None, "a b c d e f", None, None, None), (4, "A b  c d e f", "", "", 0)]
    got = near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r["id"] or -1, r["component_id"] or -1, r["kept"]) for r in got) == [
        (-1, -1, True), (4, 4, True)] + [(5, 4, False)] * 3
    assert near_duplicate_groups(spark.createDataFrame([], DOCS)).count() == 0


def test_items_are_found_wherever_a_document_holds_them(spark):
    draw = random.Random(5)
    items = [prose(draw, n) for n in (6, 12, 25, 50, 120)] + ["", "two words", None]
    texts = [None, "", "two words", prose(draw, 40)]
    for item in items[:5]:
        words = prose(draw, 3000).split()
        at = draw.randrange(len(words))
        texts.append(" ".join([*words[:at], item, *words[at:]]))
        texts.append(" ".join([*words[:at], *item.split()[:len(item.split()) // 2], *words[at:]]))
    index = decontamination.ItemIndex(list(enumerate(items)), 0.8)
    sets = [shingle_set(t, 5) for t in items]
    for text in texts:
        inside = shingle_set(text, 5)
        want = [i for i, s in enumerate(sets) if len(s) and np.isin(s, inside).mean() >= 0.8]
        assert index.search(text)[0] == want
    kept = decontamination.without_items(
        documents(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert kept.count() == sum(not index.search(t)[0] for t in texts)


def test_short_items_are_found_inside_longer_texts():
    draw = random.Random(6)
    items = [prose(draw, n) for n in range(1, 11) for _ in range(30)] + ["same same same same same same"]
    texts = [f"{prose(draw, draw.randrange(80))} {item} {prose(draw, draw.randrange(80))}" for item in items]
    texts += [" ".join(item.split()[:-1]) for item in items] + [f"x{item}y" for item in items]
    index = decontamination.ItemIndex(list(enumerate(items)), 1.0)
    for text in texts:
        words = text.split()
        runs = {tuple(words[i:i + n]) for n in range(1, 6) for i in range(len(words) - n + 1)}

        def inside(item, runs=runs):
            n = min(5, len(item))
            return all(tuple(item[i:i + n]) in runs for i in range(len(item) - n + 1))

        assert index.search(text)[0] == [i for i, item in enumerate(items) if inside(item.split())]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_later_links_join_whole_groups(spark):
    groups = spark.createDataFrame([(1, 1), (5, 1), (7, 7), (9, 7), (20, 20), (21, 20)], "id long, component long")
    links = spark.createDataFrame([(5, 9), (3, 30), (9, 30)], "a long, b long")
    got = {(r["id"], r["component"]) for r in joined_groups(groups, links).collect()}
    assert got == {(i, 1) for i in (1, 3, 5, 7, 9, 30)} | {(20, 20), (21, 20)}


@pytest.mark.parametrize("rows", [0, 30])
def test_stages_keep_the_columns_of_documents(spark, tmp_path, rows):
    draw = random.Random(1)
    texts = [f"{prose(draw, 60)}\n{prose(draw, 30)}" for _ in range(rows)]
    item = prose(draw, 30)
    if rows:
        texts += [None, "123", texts[0], f"{prose(draw, 40)} {item} {prose(draw, 40)}"]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted(r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()) == list(range(rows))


def test_documents_without_language_labels_stay(spark):
    docs = documents(spark, ["some words", None, "12 !", "", "漢字"]).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 4]
