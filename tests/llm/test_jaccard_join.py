"""The n-gram join against brute force, on made-up texts."""

import random
import re

import pytest

from cinerank.llm import jaccard_join as module
from cinerank.llm.jaccard_join import similar_texts

DOCS = "doc_id long, text string, node long, n string"


def gram_set(text, words):
    plain = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(plain[i:i + words]) for i in range(max(1, len(plain) - words + 1))} if plain else set()


def brute_force(texts, words, percent):
    sets = [gram_set(t, words) for t in texts]
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a & b and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return [(i, len(s), c) for i, (s, c) in enumerate(zip(sets, label))]


def made_up_texts(seed):
    """Chains and groups of changed copies, some around a shared passage."""
    draw = random.Random(seed)
    vocabulary = [f"{a}{b}" for a in "bcdfghklm" for b in ("a", "e", "ist", "orn", "um", "y", "É", "O")]
    passage = draw.choices(vocabulary, k=40)
    texts = [None, "", " \n", "a", "A", "one two", "Two  one", "a b c d", "a b c d e"]
    for _ in range(25):
        words = draw.choices(vocabulary, k=draw.choice([3, 12, 40, 150])) + draw.choice([[], passage])
        for _ in range(draw.choice([1, 2, 15])):
            texts.append(draw.choice([" ", "\n"]).join(words))
            words = list(words)
            for _ in range(draw.randrange(1 + len(words) // 30)):
                words[draw.randrange(len(words))] = draw.choice(vocabulary)
    return texts


@pytest.mark.parametrize("words,similarity,counter_bits", [(4, 0.85, 20), (2, 0.6, 3)])
def test_equals_brute_force(spark, monkeypatch, words, similarity, counter_bits):
    monkeypatch.setattr(module, "COUNTER_BITS", counter_bits)
    texts = made_up_texts(words)
    docs = spark.createDataFrame([(i, t, 7, "other") for i, t in enumerate(texts)], DOCS)
    got = sorted(map(tuple, similar_texts(docs, words=words, similarity=similarity).collect()))
    assert got == brute_force(texts, words, round(100 * similarity))


def test_odd_rows(spark):
    rows = [(5, "a b c d e f g"), (5, "a b c d e f g"), (5, "something else"), (None, "a b c d e f g"), (None, None),
            (3, "A B c  d e f g"), (9, "x " * 50_000)]
    docs = spark.createDataFrame([(*row, None, None) for row in rows], DOCS)
    got = sorted(((r["id"] or 0, r["n_shingles"], r["component_id"] or 0) for r in similar_texts(docs).collect()))
    assert got == [(0, 0, 0), (0, 3, 0), (3, 3, 3), (5, 1, 5), (5, 3, 3), (5, 3, 3), (9, 1, 9)]
    assert similar_texts(docs.limit(0)).collect() == []
