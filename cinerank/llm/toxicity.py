"""Toxicity scores from a learned lexicon, misspellings and context.

The lexicon holds words that labelled toxic documents use in varied contexts
and clean ones hardly do.  A Levenshtein automaton walks a trie of the lexicon
to find words within one edit of a term.  A window around each hit tells
quotation from abuse: quotation marks and verbs of saying lower its weight.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.tables import id_remainder, read_text_table, save_table

TOKEN = re.compile(r"[^\W_]+|[\"“”„«»‹›]")
WORD = re.compile(r"[^\W_]+")
MARKS = set("\"“”„«»‹›")
# Words of saying in the languages of the corpus; they introduce quotations.
SAYING = {"said", "says", "called", "quote", "quoted", "wrote", "word", "sagte", "schrieb", "nannte",
          "wort", "dit", "écrit", "appelé", "mot", "dijo", "escribió", "llamó", "palabra"}
WINDOW = 6
# Shorter terms have too many innocent neighbours to be matched with an edit.
FUZZY_LENGTH = 5
REMEMBERED_WORDS = 1_000_000
END = ""


class Lexicon:
    """A trie of terms, searched with at most one edit."""

    def __init__(self, terms: list[str]):
        self.terms, self.trie = set(terms), {}
        self.heads, self.tails = set(), set()
        for term in terms:
            if len(term) >= FUZZY_LENGTH:
                node = self.trie
                for letter in term:
                    node = node.setdefault(letter, {})
                node[END] = {}
                self.heads.add(term[:len(term) // 2])
                self.tails.add(term[len(term) // 2:])
        self.head_sizes, self.tail_sizes = ({*map(len, x)} for x in (self.heads, self.tails))

    def near(self, word: str) -> bool:
        """Whether a term lies within one edit of ``word``.

        An automaton state is a row of the edit-distance table between the
        trie path so far and every prefix of the word.
        """
        # One edit leaves the first half of a term in place, or its second half.
        if not (any([word[:n] in self.heads for n in self.head_sizes])
                or any([word[-n:] in self.tails for n in self.tail_sizes])):
            return False
        states = [(self.trie, list(range(len(word) + 1)))]
        while states:
            node, row = states.pop()
            for letter, child in node.items():
                if letter == END:
                    if row[-1] <= 1:
                        return True
                    continue
                following = [row[0] + 1]
                for i, other in enumerate(word):
                    following.append(min(row[i] + (letter != other), row[i + 1] + 1, following[i] + 1))
                if min(following) <= 1:
                    states.append((child, following))
        return False


class ToxicityModel:
    """Weights of exact, misspelled and quoted hits."""

    def __init__(self, terms: list[str], weights: np.ndarray | None = None):
        self.lexicon, self.weights = Lexicon(terms), weights
        self.known: dict[str, int] = {}  # 2: a term, 1: near a term, 0: neither

    def kind(self, word: str) -> int:
        if (kind := self.known.get(word)) is None:
            kind = 2 if word in self.lexicon.terms else int(self.lexicon.near(word))
            self.known[word] = kind
        return kind

    def features(self, text: str | None) -> list[float]:
        """Logarithmic sums of exact, misspelled and quoted hits."""
        lowered = (text or "").lower()
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        if not any([self.kind(w) for w in set(WORD.findall(lowered))]):
            return [0.0, 0.0, 0.0]
        tokens, sums = TOKEN.findall(lowered), [0.0, 0.0, 0.0]
        for i, token in enumerate(tokens):
            if token not in MARKS and (kind := self.kind(token)):
                before, after = tokens[max(0, i - WINDOW):i], tokens[i + 1:i + 1 + WINDOW]
                quoted = 0.6 * (not MARKS.isdisjoint(before) and not MARKS.isdisjoint(after))
                quoted += 0.4 * (not SAYING.isdisjoint(before))
                sums[2 - kind] += 1 - quoted
                sums[2] += quoted
        return [math.log1p(x) for x in sums]

    def score(self, text: str | None) -> float:
        return float(1 / (1 + math.exp(-np.dot(self.weights, [1.0, *self.features(text)]))))


def learn_terms(labelled: DataFrame, max_terms: int) -> list[str]:
    """Words seen in five or more contexts, most of them in toxic documents.

    A context is the word before.  Copies of a document repeat its contexts,
    so they add nothing.
    """
    pairs = labelled.select("toxic", F.split(F.lower("text"), r"[^\p{L}\p{N}]+").alias("w"))
    pairs = pairs.select("toxic", F.explode(F.arrays_zip(
        F.col("w").alias("word"), F.concat(F.array(F.lit("")), "w").alias("before"))).alias("p"))
    contexts = pairs.where("p.word <> ''").groupBy("p.word", "p.before").agg(F.max("toxic").alias("toxic"))
    words = contexts.groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("bad"))
    found = words.where("bad >= 5 AND bad >= 0.9 * n").orderBy(F.desc("bad"), "word").limit(max_terms)
    return [r["word"] for r in found.collect()]


def fit_weights(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, with a small ridge.

    One clean text without hits is always assumed, so that texts score low
    where there is nothing to learn from.
    """
    features, labels = np.vstack([features, np.zeros(features.shape[1])]), np.append(labels, 0)
    x = np.column_stack([np.ones(len(features)), features])
    weights, ridge = np.zeros(x.shape[1]), np.diag([1e-3] + [0.1] * features.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge,
                               x.T @ (labels - p) - ridge @ weights)
        weights += np.clip(step, -3, 3)
        if abs(step).max() < 1e-6:
            break
    return weights


def fit_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic",
                 max_terms: int = 2_000) -> ToxicityModel:
    """Learn from labelled rows, which the caller bounds; see ``labelled_sample``.

    Without any toxic row, or without any row, every text scores close to 0.
    """
    rows = save_table(labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("toxic"))
                      .dropna(), "labelled")
    model = ToxicityModel(learn_terms(rows, max_terms))
    shared = rows.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.features)

    seen = rows.select("toxic", features("text").alias("features")).collect()
    x = np.array([r["features"] for r in seen], float).reshape(-1, 3)
    model.weights = fit_weights(x, np.array([r["toxic"] for r in seen], float))
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000) -> DataFrame:
    """Text and label of at most about ``max_rows`` random labelled documents."""
    labels = labels.select("doc_id", "toxic").dropna()
    total = labels.count()
    chosen = labels.sample(min(1.0, max_rows / total), seed=5) if total else labels
    # Bounded by max_rows, at 12 bytes each.
    return docs.join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def toxicity(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """Probability that a text is toxic; null counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(shared.value.score)

    return score(text)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document.

    A quarter of the documents, chosen by id, is held out of training.
    """
    docs = read_text_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(id_remainder("doc_id", 4) == 2, F.lit(False))
    labels = read_text_table(spark, tables_dir, "labels").where(~held_out)
    model = fit_toxicity(labelled_sample(docs, labels))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
