"""Collocations: phrases whose words meet more often than their own counts suggest.

Phrases are counted in a HAT-trie.  Its shallow upper part branches on word
ids; below hang hash containers that count what follows.  A container that
grows too large bursts into one container for each next word.  When a task's
trie is full, its largest subtrees leave as sorted runs.  The runs of all tasks
are merged in partitions by prefix.

Most phrases are rare, and the trie never sees them: a pass before it counts
words and pairs by their hashes and marks the frequent ones in a bitmap, and
another does the same for runs of three that consist of marked pairs.  Only
marked phrases are counted exactly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.llm.shingles import mix
from cinerank.llm.tables import read_text_table, save_table

# Pieces of text that no phrase crosses end at these characters.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_PIECES = bytes.maketrans(PIECE_ENDS, b"\n" * len(PIECE_ENDS))
# Entries at which a container bursts, and at which a task's trie sheds subtrees.
BURST_ENTRIES, MOST_ENTRIES = 4096, 600_000
# Words counted at a time, and distinct words after which a task starts anew.
WORDS_AT_ONCE, MOST_WORDS = 300_000, 200_000
# The bitmap has 2^26 bits (8 MB in every task).  What shares a bit with a
# frequent word or pair is counted for nothing, which costs time but changes no result.
MARK_BITS = 26
NO_LANGUAGE = "und"
RUN = pa.schema([("lang", pa.string()), ("first", pa.string()), ("second", pa.string()),
                 ("third", pa.string()), ("count", pa.int64())])


class Container:
    """Counts what follows a word: keys hold the next two word ids, 0 where there is none."""

    def __init__(self):
        self.counts: Counter[int] = Counter()
        self.children: dict[int, Counter[int]] | None = None

    def add(self, keys: np.ndarray) -> int:
        """Count the keys; returns by how many entries the container grew."""
        if self.children is not None:
            return self.add_below(np.sort(keys), None)
        before = len(self.counts)
        self.counts.update(keys.tolist())
        grown = len(self.counts) - before
        if len(self.counts) > BURST_ENTRIES:
            keys, times = self.entries()
            self.counts, self.children = Counter(), {}
            self.add_below(keys, times)
        return grown

    def add_below(self, keys: np.ndarray, times: np.ndarray | None) -> int:
        """Count sorted keys in the container of each next word."""
        grown, heads = 0, keys >> 32
        cuts = np.append(np.flatnonzero(np.diff(heads, prepend=-1)), len(keys)).tolist()
        thirds = (keys & 0xFFFFFFFF).tolist()
        for start, end in zip(cuts, cuts[1:]):
            child = self.children.setdefault(int(heads[start]), Counter())
            before = len(child)
            child.update(thirds[start:end] if times is None else dict(zip(thirds[start:end], times[start:end].tolist())))
            grown += len(child) - before
        return grown

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """All keys in order, with their counts."""
        parts = [(0, self.counts)] if self.children is None else list(self.children.items())
        keys = np.fromiter(chain.from_iterable(part for _, part in parts), np.int64)
        keys += np.repeat(np.array([head << 32 for head, _ in parts]), [len(part) for _, part in parts])
        times = np.fromiter(chain.from_iterable(part.values() for _, part in parts), np.int64)
        order = np.argsort(keys)
        return keys[order], times[order]


def is_marked(marked: np.ndarray, codes):
    """Whether the bitmap marks these hashes; ``codes`` may be one or an array of them."""
    at = codes >> np.uint64(64 - MARK_BITS)
    return marked[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1) > 0


class WordIds(dict):
    """Ids of the words of one language in a task, from 1; 0 for a word that is not marked."""

    def __init__(self, lang: str, marked: np.ndarray | None):
        super().__init__()
        self.seed, self.marked, self.hashes = xxhash.xxh3_64_intdigest(lang), marked, [0]

    def __missing__(self, word: bytes) -> int:
        code = xxhash.xxh3_64_intdigest(word, self.seed)
        if self.marked is not None and not is_marked(self.marked, np.uint64(code)):
            return 0
        self[word] = len(self.hashes)
        self.hashes.append(code)
        return self[word]


class WordQueue:
    """Texts of one language that wait to be counted, as word ids.

    0 ends a piece.  It also stands for words that are not marked, since they are
    in no frequent phrase.
    """

    def __init__(self, lang: str, marked: np.ndarray | None = None):
        self.lang, self.ids, self.words = lang, WordIds(lang, marked), 0
        self.waiting: list[int] = []

    def add(self, text: str) -> None:
        number = self.ids.__getitem__
        for piece in text.encode("utf-8", "replace").lower().translate(_PIECES).split(b"\n"):
            # Only blanks and tabs are left to part words at.
            if words := piece.split():
                self.words += len(words)
                self.waiting += map(number, words)
                self.waiting.append(0)

    def taken(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The waiting words in blocks of ids, and of hashes.

        Each block ends with the first two words of the next.
        """
        ids, hashes = np.array([*self.waiting, 0, 0], np.int64), np.array(self.ids.hashes, np.uint64)
        self.waiting = []
        for start in range(0, len(ids) - 2, WORDS_AT_ONCE):
            block = ids[start:start + WORDS_AT_ONCE + 2]
            yield block, hashes[block]


def run_codes(codes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """64-bit hashes of runs of words, from those of the runs without their last words."""
    return mix(codes * np.uint64(0x9E3779B97F4A7C15) + hashes)


def marked_runs(ids: np.ndarray, hashes: np.ndarray, marked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where marked pairs begin, where runs of two such pairs begin, and the codes of these runs."""
    codes = run_codes(hashes[:-1], hashes[1:])
    pairs = (ids[:-1] > 0) & (ids[1:] > 0) & is_marked(marked, codes)
    triples = pairs[:-1] & pairs[1:]
    return pairs[:-1], triples, run_codes(codes[:-1][triples], hashes[2:][triples])


class PhraseTrie(WordQueue):
    """Counts runs of one to ``longest`` (2 or 3) words that are marked."""

    def __init__(self, lang: str, longest: int, marked: np.ndarray):
        super().__init__(lang, marked)
        self.longest, self.marked, self.size = longest, marked, 0
        self.heads: dict[int, Container] = {}

    def count(self, ids: np.ndarray, hashes: np.ndarray) -> None:
        """Count the phrases that begin before the last two of these words."""
        first, second, third = ids[:-2], ids[1:-1], ids[2:]
        pairs, triples, codes = marked_runs(ids, hashes, self.marked)
        heads = [first[first > 0], first[pairs]]
        keys = [np.zeros(len(heads[0]), np.int64), second[pairs] << 32]
        if self.longest > 2:
            triples[triples] = is_marked(self.marked, codes)
            heads.append(first[triples])
            keys.append((second[triples] << 32) + third[triples])
        head, key = np.concatenate(heads), np.concatenate(keys)
        order = np.argsort(head, kind="stable")
        head, key = head[order], key[order]
        cuts = np.append(np.flatnonzero(np.diff(head, prepend=0)), len(head)).tolist()
        for start, end in zip(cuts, cuts[1:]):
            self.size += self.heads.setdefault(int(head[start]), Container()).add(key[start:end])

    def shed(self, most: int) -> Iterator[pa.RecordBatch]:
        """Give up whole subtrees, the largest first, until at most ``most`` entries stay."""
        names = pa.array([None, *(word.decode() for word in self.ids)], pa.string())
        sizes = {head: len(c.counts) if c.children is None else sum(map(len, c.children.values()))
                 for head, c in self.heads.items()}
        going, left = [], self.size
        for head in sorted(sizes, key=sizes.get, reverse=True):
            if left <= most:
                break
            going.append(head)
            left -= sizes[head]
        self.size = left
        runs = [(head, *self.heads.pop(head).entries()) for head in sorted(going)]
        while runs:
            block, entries = [], 0
            while runs and entries < 100_000:
                block.append(runs.pop())
                entries += len(block[-1][1])
            head = np.repeat([h for h, _, _ in block], [len(k) for _, k, _ in block])
            keys, times = (np.concatenate([run[i] for run in block]) for i in (1, 2))
            yield pa.record_batch([pa.repeat(self.lang, len(keys)), *(names.take(pa.array(ids)) for ids in (
                head, keys >> 32, keys & 0xFFFFFFFF)), pa.array(times)], schema=RUN)


def rows_of(batch: pa.RecordBatch) -> Iterator[tuple[str, str]]:
    """Rows one at a time, so that not all texts are copied at once."""
    return ((lang.as_py(), text.as_py()) for lang, text in zip(*batch.columns, strict=True))


def code_counts(marked: Broadcast | None = None):
    """A function for ``mapInArrow`` from (lang, text) to (code, count), not yet merged.

    It counts words and pairs, or, given a bitmap of these, runs of two marked pairs.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = marked.value if marked else None
        languages: dict[str, WordQueue] = {}

        def settle(queue: WordQueue) -> Iterator[pa.RecordBatch]:
            for ids, hashes in queue.taken():
                if marked:
                    codes = marked_runs(ids, hashes, marks)[2]
                else:
                    words = ids[:-2] > 0
                    pairs = words & (ids[1:-1] > 0)
                    codes = np.append(hashes[:-2][words], run_codes(hashes[:-2][pairs], hashes[1:-1][pairs]))
                codes, counts = np.unique(codes, return_counts=True)
                yield pa.record_batch([pa.array(codes.view(np.int64)), pa.array(counts)], ["code", "count"])
            if sum(len(q.ids) for q in languages.values()) > MOST_WORDS:
                del languages[queue.lang]

        for batch in batches:
            for lang, text in rows_of(batch):
                if lang not in languages:
                    languages[lang] = WordQueue(lang, marks)
                languages[lang].add(text)
                if len(languages[lang].waiting) > WORDS_AT_ONCE:
                    yield from settle(languages[lang])
        for queue in list(languages.values()):
            yield from settle(queue)

    return count


def frequent_codes(counts: DataFrame, least: int) -> np.ndarray:
    """A bitmap that marks every code which counts add up to ``least`` for."""
    often = counts.groupBy("code").agg(F.sum("count").alias("f")).where(F.col("f") >= least)
    place = F.shiftrightunsigned("code", 64 - MARK_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int"))
    words = often.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    marked = np.zeros(2**(MARK_BITS - 6), np.uint64)
    marked[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return marked


def frequent_marks(texts: DataFrame, longest: int, least: int) -> Broadcast:
    """The bitmap of all phrases that occur ``least`` times, sent to every task."""
    context, schema = texts.sparkSession.sparkContext, "code long, count long"
    marked = frequent_codes(texts.mapInArrow(code_counts(), schema), least)
    if longest > 2:
        pairs = context.broadcast(marked)
        marked = marked | frequent_codes(texts.mapInArrow(code_counts(pairs), schema), least)
    return context.broadcast(marked)


def phrase_runs(longest: int, marked: Broadcast):
    """A function for ``mapInArrow`` from (lang, text) to counted phrases, not yet merged.

    A row without words counts all words of the language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[str, PhraseTrie] = {}
        totals: Counter[str] = Counter()

        def settle(trie: PhraseTrie) -> Iterator[pa.RecordBatch]:
            for ids, hashes in trie.taken():
                trie.count(ids, hashes)
                if sum(t.size for t in tries.values()) > MOST_ENTRIES:
                    largest = max(tries.values(), key=lambda t: t.size)
                    yield from largest.shed(largest.size // 2)
            totals[trie.lang] += trie.words
            trie.words = 0
            if sum(len(t.ids) for t in tries.values()) > MOST_WORDS:
                yield from trie.shed(0)
                del tries[trie.lang]

        for batch in batches:
            for lang, text in rows_of(batch):
                if lang not in tries:
                    tries[lang] = PhraseTrie(lang, longest, marked.value)
                tries[lang].add(text)
                if len(tries[lang].waiting) > WORDS_AT_ONCE:
                    yield from settle(tries[lang])
        for trie in list(tries.values()):
            yield from settle(trie)
            if trie.size:
                yield from trie.shed(0)
        none = pa.nulls(len(totals), pa.string())
        yield pa.record_batch([pa.array(totals, pa.string()), none, none, none, pa.array(totals.values(), pa.int64())],
                              schema=RUN)

    return count


def frequent_phrases(texts: DataFrame, longest: int, least: int) -> DataFrame:
    """(lang, first, second, third, f): every phrase of (lang, text) that occurs ``least`` times.

    The row of a language that has no words counts all its words.
    """
    marked = frequent_marks(texts, longest, least)
    runs = texts.mapInArrow(phrase_runs(longest, marked), "lang string, first string, second string, third string, count long")
    merged = (runs.repartition("lang", "first", "second").groupBy("lang", "first", "second", "third")
              .agg(F.sum("count").alias("f")))
    return merged.where((F.col("f") >= least) | F.col("first").isNull())


def weakest_cuts(phrases: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, score) of every phrase of several words, at its lowest-scoring cut."""
    def part(*words: str) -> Column:
        return F.concat_ws(" ", *words)

    def cut(after: int, left: Column, right: Column) -> Column:
        return F.struct(F.lit(after).alias("after"), left.alias("left"), right.alias("right"))

    cuts = (F.when(F.col("third").isNull(), F.array(cut(1, part("first"), part("second"))))
            .otherwise(F.array(cut(1, part("first"), part("second", "third")),
                               cut(2, part("first", "second"), part("third")))))
    known = phrases.select("lang", part("first", "second", "third").alias("phrase"), "f")
    left, right = (known.select("lang", F.col("phrase").alias(side), F.col("f").alias(side[0]))
                   for side in ("left", "right"))
    several = phrases.where("second IS NOT NULL").select(
        "lang", part("first", "second", "third").alias("phrase"), F.col("f").alias("a"), F.inline(cuts))
    # Decimals hold the products, which may pass 64 bits.
    big = {c: f"CAST({c} AS DECIMAL(19,0))" for c in "alr"}
    score = F.expr(f"({big['a']} * {big['a']} * 1000000) div ({big['l']} * {big['r']})")
    return (several.join(left, ["lang", "left"]).join(right, ["lang", "right"])
            .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "after", "l", "r")).alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))


def collocations(docs: DataFrame, top: int, lang_col: str = "lang", text_col: str = "text", longest: int = 3,
                 least: int = 10, inside_percent: int = 50) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` (2 or 3) words in each language.

    Returns (lang, rank, phrase, a, l, r, n, score): the phrase's count (at least
    ``least``), those of its two parts, all words of the language, and
    floor(10^6 * a^2 / (l * r)) for the cut where that is lowest, the earliest
    of equal ones.  Ranks go by score and count, both descending, then phrase.

    A phrase is left out if a longer one that contains it occurs at least
    ``inside_percent`` as often.  A to Z are lower-cased.  Null languages count
    as 'und'; null and empty texts have no words.  Repeated rows count each time.
    """
    texts = docs.where(F.col(text_col).isNotNull()).select(
        F.coalesce(lang_col, F.lit(NO_LANGUAGE)).alias("lang"), F.col(text_col).alias("text"))
    found = save_table(frequent_phrases(texts, longest, least), "phrases")
    phrases, totals = found.where("first IS NOT NULL"), found.where("first IS NULL").select("lang", F.col("f").alias("n"))
    inner = F.array(F.concat_ws(" ", "first", "second"), F.concat_ws(" ", "second", "third"))
    wider = (phrases.where("third IS NOT NULL").select("lang", F.explode(inner).alias("phrase"), "f")
             .groupBy("lang", "phrase").agg(F.max("f").alias("wider")))
    kept = (weakest_cuts(phrases).join(wider, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("wider") < inside_percent * F.col("a"), F.lit(True))))
    # The first of each lane are ranked again, so no task sorts a whole language.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    lanes = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    firsts = kept.withColumn("rank", F.row_number().over(lanes)).where(F.col("rank") <= top)
    ranked = firsts.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return (ranked.where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two and three words in each language."""
    return collocations(read_text_table(spark, tables_dir, "documents"), 2000)
