"""Collocations against brute force, on made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from cinerank.llm import collocations as module
from cinerank.llm.collocations import collocations

DOCS = "doc_id long, text string, lang string, f long, phrase string"


def brute_force(rows, top, least=10):
    found = []
    for lang in {row[2] or "und" for row in rows}:
        counts = Counter()
        for _, text, spoken in rows:
            if text is None or (spoken or "und") != lang:
                continue
            plain = re.sub("[A-Z]", lambda m: m[0].lower(), text)
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", plain):
                words = re.findall(r"[^\x20\x09]+", piece)
                counts.update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
        n = sum(f for p, f in counts.items() if len(p) == 1)
        frequent = {p: f for p, f in counts.items() if len(p) > 1 and f >= least}
        scored = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * f >= 50 * a for q, f in frequent.items()):
                continue
            cuts = [(1000000 * a * a // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        found += [(lang, rank, text.decode(), -a, left, right, n, -score)
                  for rank, (score, a, text, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def made_up_rows(count):
    draw = random.Random(7)
    common = ["New York", "of the", "état d' urgence", "x x x", "in New York", " nbsp", "Ärger", "a", "b c", "d"]
    rows = []
    for i in range(count):
        words = draw.choices(common, k=draw.randrange(30))
        text = "".join(w + draw.choice([" ", "  ", "\t", " ", " ", ", ", ".\n", "\r"]) for w in words)
        rows.append((i, text, draw.choice(["en", "fr", None])))
    return [*rows, *rows[:20], (None, None, "en"), (1, "", "de"), (2, " \t.,", "es")]


@pytest.mark.parametrize("limits", [{}, {"MOST_ENTRIES": 40, "WORDS_AT_ONCE": 7, "MOST_WORDS": 12}])
def test_equals_brute_force(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(module, name, value)
    rows = made_up_rows(150)
    docs = spark.createDataFrame([(*row, 1, "other") for row in rows], DOCS)
    for top in (5, 2000):
        got = collocations(docs, top)
        assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(map(tuple, got.collect())) == brute_force(rows, top)


def test_burst_containers_keep_all_counts(monkeypatch):
    monkeypatch.setattr(module, "BURST_ENTRIES", 3)
    draw = random.Random(1)
    container, want, entries = module.Container(), Counter(), 0
    for _ in range(20):
        keys = [(draw.randrange(4) << 32) + draw.randrange(6) for _ in range(9)]
        want.update(keys)
        entries += container.add(np.array(keys))
    assert container.children is not None and entries == len(want)
    keys, counts = container.entries()
    assert list(zip(keys.tolist(), counts.tolist(), strict=True)) == sorted(want.items())


def test_counts_beyond_64_bits(spark):
    much = 4_000_000_000
    phrases = spark.createDataFrame([("en", "a", None, None, much + 1), ("en", "b", None, None, much),
                                     ("en", "a", "b", None, much - 1)],
                                    "lang string, first string, second string, third string, f long")
    row = module.weakest_cuts(phrases).first()
    assert row["score"] == 1000000 * (much - 1) ** 2 // (much * (much + 1))


def test_no_rows(spark):
    assert collocations(spark.createDataFrame([], DOCS), 10).collect() == []
