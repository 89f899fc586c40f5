"""Byte-level BPE encoding and decoding with a published vocabulary.

Text is cut into pre-tokens.  A pre-token that is itself in the vocabulary is
found through a minimal perfect hash.  Any other is built up from its bytes:
neighbours on a linked list merge in rank order, taken from a heap.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import re
from array import array
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.tables import read_text_table

# The published split pattern of this vocabulary.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
RANK_FILE = "byte_bpe_50k.tiktoken"
SPACE_RUN = regex.compile(r"\s | \s| $")
SPACED = re.compile(r" ?[^ ]+")
# Pieces cut at a time, so a very long text needs no list of them all.
PIECES_AT_ONCE = 200_000
# A worker forgets the pieces it has encoded when it remembers this many.  It
# only encodes them again; results do not change.
REMEMBERED_PIECES = 400_000
# Texts whose ids leave a task together.  Spark hands over thousands at a time,
# and the ids of so many would fill its memory.
TEXTS_AT_ONCE = 500


class PerfectHash:
    """Minimal perfect hash: ``n`` keys on ``n`` slots, one probe per lookup.

    Keys are put into small buckets.  Each bucket, largest first, gets the
    first displacement that sends all its keys to free slots; a bucket of one
    key names its slot outright, as a negative number.
    """

    def __init__(self, keys: list[bytes]):
        self.size, self.buckets = len(keys), len(keys) // 3 + 1
        members: list[list[int]] = [[] for _ in range(self.buckets)]
        hashes = [xxhash.xxh3_64_intdigest(k) for k in keys]
        for i, h in enumerate(hashes):
            members[h % self.buckets].append(i)
        self.shift, self.slots = [0] * self.buckets, [-1] * self.size
        order = sorted(range(self.buckets), key=lambda b: -len(members[b]))
        free = 0
        for b in order:
            if len(members[b]) > 1:
                d = 1
                while True:
                    to = {self.slot(hashes[i], d) for i in members[b]}
                    if len(to) == len(members[b]) and all(self.slots[s] < 0 for s in to):
                        break
                    d += 1
                self.shift[b] = d
                for i in members[b]:
                    self.slots[self.slot(hashes[i], d)] = i
            elif members[b]:
                while self.slots[free] >= 0:
                    free += 1
                self.slots[free], self.shift[b] = members[b][0], -free - 1
        self.keys = keys

    def slot(self, h: int, d: int) -> int:
        return ((h ^ d * 0x9E3779B97F4A7C15) * 0xBF58476D1CE4E5B9 >> 24 & 0xFFFFFFFFFF) % self.size

    def find(self, key: bytes) -> int:
        """Position of ``key`` in the key list, or -1."""
        if not self.size:
            return -1
        h = xxhash.xxh3_64_intdigest(key)
        d = self.shift[h % self.buckets]
        i = self.slots[self.slot(h, d) if d >= 0 else -d - 1]
        return i if self.keys[i] == key else -1


class BytePairCodec:
    """Encodes and decodes text by ``ranks``, a map from token bytes to id."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.pattern = ranks, regex.compile(pattern)
        self.tokens = dict(zip(ranks.values(), ranks, strict=True))
        self.whole, self.ids = PerfectHash(list(ranks)), list(ranks.values())
        self.remembered: dict[str, bytes] = {}  # ids as 32-bit integers

    def merge(self, piece: bytes) -> list[int]:
        """Ids of a pre-token outside the vocabulary."""
        rank, end = self.ranks.get, len(piece)
        pop, push = heapq.heappop, heapq.heappush
        # Part i starts at byte i and ends where the next part starts.
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(r, i, i + 2) for i in range(end - 1) if (r := rank(piece[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = pop(heap)
            middle = after[i]
            if middle < 0 or middle == end or after[middle] != stop:
                continue  # one of the two parts has merged since
            after[i], after[middle] = stop, -1
            if stop < end:
                before[stop] = i
                if (r := rank(piece[i:after[stop]])) is not None:
                    push(heap, (r, i, after[stop]))
            if (left := before[i]) >= 0 and (r := rank(piece[left:stop])) is not None:
                push(heap, (r, left, stop))
        found, i = [], 0
        while i < end:
            found.append(rank(piece[i:after[i]]))
            i = after[i]
        return found

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of a piece of text that no pre-token crosses the ends of."""
        ids = []
        for token in self.pattern.findall(piece):
            data = token.encode("utf-8", "replace")
            at = self.whole.find(data)
            if at >= 0:
                ids.append(self.ids[at])
            else:
                ids += self.merge(data)
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids; none for null or empty text.

        A single space always begins a pre-token, so text in which no space
        touches other white space is cut at its spaces, and each piece is
        encoded once for all its occurrences.
        """
        blocks, known = [], self.remembered
        for piece in self.pieces(text or ""):
            if len(known) > REMEMBERED_PIECES:
                known.clear()
            ids = list(map(known.get, piece))
            for i, p in enumerate(piece) if None in ids else ():
                if ids[i] is None:
                    ids[i] = known.get(p) or array("i", self.encode_piece(p)).tobytes()
                    if len(p) < 50:
                        known[p] = ids[i]
            blocks.append(np.frombuffer(b"".join(ids), np.int32))
        return np.concatenate(blocks) if blocks else np.empty(0, np.int32)

    def pieces(self, text: str) -> Iterator[list[str]]:
        """Consecutive pieces of the text, in lists of limited length."""
        cuts = self.pattern if SPACE_RUN.search(text) else SPACED
        if len(text) < 1_000_000:
            yield cuts.findall(text)
            return
        found = (m[0] for m in cuts.finditer(text))
        while block := list(islice(found, PIECES_AT_ONCE)):
            yield block

    def decode(self, ids) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: one base64 token and its id per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}


def encoded_batches(codec: BytePairCodec, texts: pa.Array) -> Iterator[pa.Array]:
    """Token ids of the texts, in order, a limited number of texts at a time."""
    for start in range(0, len(texts), TEXTS_AT_ONCE):
        yield pa.array([codec.encode(t) for t in texts.slice(start, TEXTS_AT_ONCE).to_pylist()],
                       pa.list_(pa.int32()))


def encode_text(spark: SparkSession, codec: BytePairCodec, text: Column) -> Column:
    """Token ids of a text column as an array; empty for null and empty text."""
    shared = spark.sparkContext.broadcast(codec)

    @F.arrow_udf("array<int>")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield from encoded_batches(shared.value, batch)

    return encode(text)


def decode_ids(spark: SparkSession, codec: BytePairCodec, ids: Column) -> Column:
    """The bytes that an array of token ids stands for; null stays null."""
    shared = spark.sparkContext.broadcast(codec)

    @F.pandas_udf("binary")
    def decode(arrays: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in arrays:
            yield pd.Series([None if x is None else shared.value.decode(x.tolist()) for x in batch],
                            dtype=object)

    return decode(ids)


def round_trip(spark: SparkSession, codec: BytePairCodec, text: Column) -> Column:
    """A struct of ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

    The text is encoded and its ids decoded in one step, so that neither ids nor
    bytes leave the task's memory.  The first digest is of the ids as
    little-endian unsigned 32-bit integers.
    """
    shared = spark.sparkContext.broadcast(codec)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for ids in map(shared.value.encode, batch):
                rows.append((len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(),
                             hashlib.sha256(shared.value.decode(ids.tolist())).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(text)


def load_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """The codec of the rank file in ``tokenizer_dir``, by default $TOKENIZER_DIR."""
    return BytePairCodec(read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"],
                                                 RANK_FILE)))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode the ids, and digest both for comparison."""
    codec = load_codec()
    docs = read_text_table(spark, tables_dir, "documents")
    return docs.select("doc_id", round_trip(spark, codec, F.col("text")).alias("trip")).select("doc_id", "trip.*")
