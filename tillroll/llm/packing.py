"""Harmonic packing of tokenised documents into sequences of fixed capacity.

A piece belongs to the class ``k`` whose bins hold exactly ``k`` pieces of up to
``capacity // k`` tokens.  Pieces are only counted, never compared: the ``i``-th piece of
class ``k`` lies in that class's bin ``i // k``, so workers fill bins independently.
Documents may be cut, so a length that fits its class badly is first cut to the next full
size.  What is left over is less than one bin for each class, and is packed first-fit.

A null text is an empty document, which still has its end token.  Repeated rows are packed
as separate documents; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import materialize

CAPACITY = 2048
END_ID = 1
CLASSES = (*range(1, 17), 20, 24, 32, 48, 64, 96, 128, 256, 512)
#: A piece may leave this share of its place empty before it is cut instead.
SLACK = 1 / 32
#: Pieces of up to this many tokens are never cut.
SHORT = 32
REMEMBERED_WORDS = 500_000
_SIGNS = ".,;:!?&*#$%|"
#: Up to here letters never merge with their neighbours when texts are normalised.
_LAST_LATIN = "\u024f"


class WordIds(dict):
    """Token ids of words, as little-endian 32-bit bytes, worked out once per word.

    White space separates words in the tokenizer, so a text's ids are those of its words in
    turn.  If the tokenizer also ignores case and parts words from the signs after them, such
    variants share one entry, and words of Latin letters go straight to its vocabulary model.
    Emptied when full, so that memory stays bounded.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.letters: dict[str, str | None] = {}
        self.folds = self._ids("Word,&") == self._ids("word") + self._ids(",&")
        self.spells = self.folds and self._spelled_ids("Éclair") == self._ids("Éclair")

    def _ids(self, word: str) -> bytes:
        return _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def _letter(self, letter: str) -> str | None:
        """How the vocabulary model spells a letter; None if the tokenizer takes it apart."""
        if letter not in self.letters:
            plain = self.tokenizer.normalizer.normalize_str(letter) if self.tokenizer.normalizer else letter
            parts = self.tokenizer.pre_tokenizer.pre_tokenize_str(plain) if self.tokenizer.pre_tokenizer else [(plain,)]
            self.letters[letter] = parts[0][0] if len(parts) == 1 else None
        return self.letters[letter]

    def _spelled_ids(self, word: str) -> bytes | None:
        spelled = [self._letter(letter) for letter in word]
        return None if None in spelled else _packed([t.id for t in self.tokenizer.model.tokenize("".join(spelled))])

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        stem = text.rstrip(_SIGNS) if self.folds else text
        ids = None
        if len(stem) < len(text) and stem[-1:].isalpha() and self._letter(stem[-1]):
            end = len(word) - (len(text) - len(stem))
            ids = self[word[:end]] + self[word[end:]]
        elif self.spells and text.isalpha() and max(text) <= _LAST_LATIN:
            ids = self._spelled_ids(text)
        if ids is None:
            ids = self._ids(text)
        if len(word) <= 64:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        words = (text.lower() if self.folds else text).split()
        if b"<|" in text:
            # The tokenizer looks for its special tokens before it ignores case.
            words = [raw if b"<|" in raw else word for raw, word in zip(text.split(), words, strict=True)]
        return b"".join(map(self.__getitem__, words))


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The words met so far, kept for the next task of the same worker process."""
    return WordIds(path)


def bin_class(length: int, capacity: int = CAPACITY) -> int:
    """The class with the smallest places that hold ``length`` tokens."""
    return max(k for k in CLASSES if capacity // k >= length)


def cut(tokens: int, capacity: int = CAPACITY) -> list[tuple[int, int, int]]:
    """(start, length, class) of the pieces of a document with ``tokens`` ids."""
    pieces = [(start, capacity, 1) for start in range(0, tokens - capacity + 1, capacity)]
    start = len(pieces) * capacity
    while start < tokens:
        length = tokens - start
        k = bin_class(length, capacity)
        if length > SHORT and capacity // k - length > SLACK * (capacity // k):
            k = min(c for c in CLASSES if capacity // c <= length)
            length = capacity // k
        pieces.append((start, length, k))
        start += length
    return pieces


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise whole texts and cut them.  ``worker`` and ``nth`` number each class's pieces per task."""

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, worker, seen = word_ids(tokenizer), TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            rows = []
            for doc_id, data in zip(batch["doc_id"], batch["data"], strict=True):
                ids = words.encode(data) + END_ID.to_bytes(4, "little")
                for start, length, k in cut(len(ids) // 4, capacity):
                    crc = zlib.crc32(ids[4 * start : 4 * (start + length)])
                    rows.append((doc_id, start, length, crc, len(ids) // 4, k, worker, seen[k]))
                    seen[k] += 1
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "class", "worker", "nth"]
            yield pd.DataFrame(rows, columns=names)

    # Ids pass as text: pandas would round long ones that stand beside a missing one.
    schema = "doc_id string, start long, length long, ids_crc32 long, doc_tokens long, class int, worker int, nth long"
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("data")
    found = docs.select(F.col("doc_id").cast("long").cast("string"), data).mapInPandas(pieces, schema)
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def first_fit(lengths: list[int], capacity: int = CAPACITY) -> list[int]:
    """The bin of each piece, longest pieces first."""
    room: list[int] = []
    placed = [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        at = next((b for b, free in enumerate(room) if free >= lengths[i]), len(room))
        if at == len(room):
            room.append(capacity)
        room[at] -= lengths[i]
        placed[i] = at
    return placed


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Every piece with its sequence and its offset there.

    ``tokenizer`` is the path of a tokenizer file that every worker can read.
    """
    spark = docs.sparkSession
    pieces = materialize(cut_documents(docs, tokenizer, capacity), "pack-pieces")
    counts = pieces.groupBy("worker", "class").agg(F.count(F.lit(1)).alias("pieces"))
    before = Window.partitionBy("class").orderBy("worker").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("worker", "class", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("first"))
    numbered = pieces.join(firsts, ["worker", "class"]).withColumn("number", F.col("first") + F.col("nth"))

    # One row for each class: where its bins begin and how many of its pieces fill whole bins.
    totals = {r["class"]: r["pieces"] for r in counts.groupBy("class").agg(F.sum("pieces").alias("pieces")).collect()}
    plan, bins = [], 0
    for k in CLASSES:
        plan.append((k, bins, totals.get(k, 0) // k * k))
        bins += totals.get(k, 0) // k
    classes = spark.createDataFrame(plan, "class int, first_bin long, in_full_bins long")
    numbered = numbered.join(F.broadcast(classes), "class")

    # Fewer than k pieces of each class k are left, whatever the input's size.
    rest = numbered.where(F.col("number") >= F.col("in_full_bins")).select("class", "number", "length")
    left = sorted(tuple(r) for r in rest.collect())
    at = [(k, n, bins + b) for (k, n, _), b in zip(left, first_fit([r[2] for r in left], capacity), strict=True)]
    filled = spark.createDataFrame(at, "class int, number long, rest_bin long")
    binned = numbered.join(F.broadcast(filled), ["class", "number"], "left").withColumn(
        "sequence_id",
        F.coalesce("rest_bin", F.col("first_bin") + F.floor(F.col("number") / F.col("class"))).cast("long"),
    )
    earlier = (
        Window.partitionBy("sequence_id").orderBy("class", "number").rowsBetween(Window.unboundedPreceding, -1)
    )
    return binned.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        F.coalesce(F.sum("length").over(earlier), F.lit(0)).cast("long").alias("offset"),
    )
