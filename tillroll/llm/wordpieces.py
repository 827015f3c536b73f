"""Token counts by greedy longest match, without building the pieces.

The vocabulary becomes a trie of bytes.  When the next byte leaves the trie, the matched
text breaks into longest pieces; how many pieces that takes, and the node that stands for
the rest, depend only on the node and are worked out in advance.  A word is therefore
counted in time linear in its length, whatever the vocabulary.

A null or empty text has no tokens.  A word that the vocabulary cannot cover counts as one
unknown token.  Repeated rows count alike; an empty table gives an empty result.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_START = b" "
REMEMBERED_WORDS = 500_000


class PieceCounter:
    """Counts the longest-match pieces of words.  Size is in proportion to the vocabulary."""

    def __init__(self, vocabulary: Iterable[bytes]):
        self.step: dict[int, int] = {}
        whole, edges = [False], [[]]
        for piece in vocabulary:
            node = 0
            for byte in piece:
                key = node << 8 | byte
                if key not in self.step:
                    self.step[key] = len(whole)
                    edges[node].append((byte, len(whole)))
                    whole.append(False)
                    edges.append([])
                node = self.step[key]
            whole[node] = node != 0
        self.rest = [-1] * len(whole)
        self.popped = [0] * len(whole)
        self.ending = [0] * len(whole)
        level = [0]
        while level:
            below = []
            for parent in level:
                for byte, node in edges[parent]:
                    below.append(node)
                    self._link(parent, byte, node, whole[node])
            level = below

    def _link(self, parent: int, byte: int, node: int, is_piece: bool) -> None:
        """Set where ``node`` goes on a mismatch and the pieces that leave the text then."""
        if is_piece:
            self.rest[node], self.popped[node] = 0, 1
        else:
            at, pieces = self.rest[parent], self.popped[parent]
            while at >= 0 and (at << 8 | byte) not in self.step:
                pieces += self.popped[at]
                at = self.rest[at]
            if at >= 0:
                self.rest[node], self.popped[node] = self.step[at << 8 | byte], pieces
        behind = self.ending[self.rest[node]] if self.rest[node] >= 0 else -1
        self.ending[node] = -1 if behind < 0 else self.popped[node] + behind

    def count(self, word: bytes) -> int:
        """Pieces of one word; 1 if the vocabulary cannot cover it."""
        node = pieces = 0
        for byte in word:
            while (after := self.step.get(node << 8 | byte)) is None:
                pieces += self.popped[node]
                node = self.rest[node]
                if node < 0:
                    return 1
            node = after
        return pieces + self.ending[node] if self.ending[node] >= 0 else 1


class _Remembered(dict):
    """Piece counts of words met before.  Emptied when full, so that memory stays bounded."""

    def __init__(self, counter: PieceCounter):
        self.counter = counter

    def __missing__(self, word: bytes) -> int:
        pieces = self.counter.count(WORD_START + word)
        if len(word) <= 64:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = pieces
        return pieces


def byte_level_vocabulary(path: str) -> list[bytes]:
    """The pieces of a byte-level tokenizer file as bytes.

    Such files write each byte as one printable character: printable Latin-1 bytes stand for
    themselves and the others follow, in order, from code point 256.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    with open(path, encoding="utf-8") as file:
        pieces = json.load(file)["model"]["vocab"]
    return [bytes(byte_of[c] for c in piece) for piece in pieces if all(c in byte_of for c in piece)]


def count_tokens(docs: DataFrame, vocabulary: Iterable[bytes]) -> DataFrame:
    """doc_id, n_words and n_tokens of every whole text.

    A word is a run without ASCII white space and is matched with a space before it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceCounter(vocabulary))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = _Remembered(shared.value)
        for batch in batches:
            words = [data.split() for data in batch["data"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": [len(w) for w in words],
                    "n_tokens": [sum(map(pieces.__getitem__, w)) for w in words],
                }
            )

    data = F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("data")
    # Ids go as text, because pandas would round long ones next to a missing one.
    counts = docs.select(F.col("doc_id").cast("long").cast("string"), data).mapInPandas(
        counted, "doc_id string, n_words long, n_tokens long"
    )
    return counts.withColumn("doc_id", F.col("doc_id").cast("long"))
