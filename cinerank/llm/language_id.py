"""Language identification by word frequencies with character n-gram backoff.

A word that the model knows is scored by its log frequency in each language.
A word that it has never seen is scored by its character n-grams instead: the
longest size of which any n-gram is known decides, down to single letters.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.tables import id_remainder, read_text_table, save_table
from cinerank.operators.ranking import top_k_per_group

UNDETERMINED = "und"
LONGEST_GRAM = 4
LETTERS = regex.compile(r"\p{L}+")
# A worker forgets the words it has scored when it remembers this many.  It
# only scores them again; results do not change.
REMEMBERED_WORDS = 1_000_000


@dataclass
class LanguageModel:
    """``terms[0]`` maps known words, ``terms[n]`` n-grams, to rows of ``scores``,
    which holds one log frequency per language.  The last row is neutral."""

    languages: list[str]
    terms: list[dict[str, int]]
    scores: np.ndarray

    def rows(self, word: str) -> list[int]:
        """The rows whose mean scores a word: its own or those of its n-grams."""
        if (row := self.terms[0].get(word)) is not None:
            return [row]
        padded = f"<{word}>"
        for n in range(LONGEST_GRAM, 0, -1):
            known = self.terms[n]
            if rows := [known[g] for i in range(len(padded) - n + 1) if (g := padded[i:i + n]) in known]:
                return rows
        return [-1]


class TextScorer:
    """Scores texts one at a time, remembering the words it has met."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.matrix = np.empty((1024, len(self.model.languages)))

    def learn(self, words: list[str]) -> None:
        """Score new words together."""
        found = [self.model.rows(w) for w in words]
        sizes = np.fromiter(map(len, found), int, len(found))
        rows = np.fromiter(chain.from_iterable(found), int)
        first = len(self.known)
        while first + len(words) > len(self.matrix):
            self.matrix = np.concatenate([self.matrix, np.empty_like(self.matrix)])
        sums = np.add.reduceat(self.model.scores[rows], np.cumsum(sizes) - sizes)
        self.matrix[first:first + len(words)] = sums / sizes[:, None]
        self.known.update(zip(words, range(first, first + len(words)), strict=True))

    def identify(self, text: str | None) -> tuple[str, float]:
        counts = Counter(LETTERS.findall(text.lower())) if text else None
        if not counts or not self.model.languages:
            return UNDETERMINED, 0.0
        if len(self.known) > REMEMBERED_WORDS:
            self.forget()
        if new := [w for w in counts if w not in self.known]:
            self.learn(new)
        rows = list(map(self.known.__getitem__, counts))
        total = np.fromiter(counts.values(), float, len(counts)) @ self.matrix[rows]
        best = int(total.argmax())
        return self.model.languages[best], float(1 / np.exp(total - total[best]).sum())


def fit_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                       max_documents: int = 4_000, max_terms: int = 20_000) -> LanguageModel:
    """Count words and n-grams per language.

    Learns from a random sample of about ``max_documents`` labelled rows and
    keeps the ``max_terms`` most frequent words, and n-grams of each size, of
    each language, so the model's size does not depend on the corpus.  Rows
    without text or language teach nothing.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    total = rows.count()
    sample = rows.sample(min(1.0, max_documents / total), seed=7) if total else rows
    words = save_table(
        sample.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("term"))
        .where("term <> ''").groupBy("lang", "term").agg(F.count(F.lit(1)).alias("n")), "words")
    padded = F.concat(F.lit("<"), F.col("term"), F.lit(">"))
    sizes = F.sequence(F.lit(1), F.lit(LONGEST_GRAM))
    starts = F.sequence(F.lit(1), F.length(padded))
    grams = words.select("lang", "n", F.explode(F.flatten(F.transform(
        sizes, lambda n: F.transform(starts, lambda i: F.struct(
            n.alias("size"), F.substring(padded, i, n).alias("term")))))).alias("g"))
    grams = grams.where(F.length("g.term") == F.col("g.size")).select("lang", "g.size", "g.term", "n")
    terms = save_table(
        words.select("lang", F.lit(0).alias("size"), "term", "n").unionByName(grams)
        .groupBy("lang", "size", "term").agg(F.sum("n").alias("n")), "terms")
    totals = {(r["lang"], r["size"]): r["n"]
              for r in terms.groupBy("lang", "size").agg(F.sum("n").alias("n")).collect()}
    kept = top_k_per_group(terms, ["lang", "size"], [F.col("n").desc(), F.col("term")], max_terms)

    languages = sorted({lang for lang, _ in totals})
    known: list[dict[str, int]] = [{} for _ in range(LONGEST_GRAM + 1)]
    counts: dict[int, dict[int, int]] = defaultdict(dict)
    for r in kept.select("lang", "size", "term", "n").toLocalIterator():
        row = known[r["size"]].setdefault(r["term"], len(counts))
        counts[row][languages.index(r["lang"])] = r["n"]
    scores = np.full((len(counts), len(languages)), 0.5)
    for row, of in counts.items():
        for lang, n in of.items():
            scores[row, lang] += n
    for size, rows_of in enumerate(known):
        rows_here = list(rows_of.values())
        whole = [totals.get((lang, size), 0) + 1 for lang in languages]
        scores[rows_here] = np.log(scores[rows_here] / whole)
    return LanguageModel(languages, known, np.vstack([scores, np.zeros(len(languages))]))


def identify_language(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """A struct of ``lang`` and ``score``, the probability the model gives it.

    Null text and text without a letter are undetermined ("und", score 0).
    """
    shared = spark.sparkContext.broadcast(TextScorer(model))

    @F.pandas_udf("lang string, score double")
    def identify(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([shared.value.identify(t) for t in batch], columns=["lang", "score"])

    return identify(text)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document.

    A third of the documents, chosen by id, is held out of training so that
    accuracy can be measured on them.
    """
    docs = read_text_table(spark, tables_dir, "documents")
    held_out = F.coalesce(id_remainder("doc_id", 3) == 1, F.lit(False))
    model = fit_language_model(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"),
                        identify_language(spark, model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"),
                        F.col("found.score").alias("score"))
