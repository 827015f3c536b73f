"""Quality scores by nearest-neighbour voting over latent-semantic vectors.

A text's terms are its words, hashed into a fixed number of places, the shapes of its
characters in threes (letters, capitals, digits, kinds of punctuation) and how often a word
echoes the one before.  They are weighted by how rare they are and projected on the main
directions of a labelled sample.  Every document is compared with every labelled vector, in
blocks, and its nearest neighbours vote with their cosine as weight.

The labelled sample has at most ``SAMPLE_ROWS`` rows, picked by a hash of their id, so the
model's size is fixed; every document is scored on its whole text.  A null or empty text
has no terms and gets the share of good labels as its score.  Without any labels every
score is 0.5.  Of neighbours that tie for the last vote, any may cast it, but always the same.
Repeated rows score alike; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 3000
DIRECTIONS = 64
NEIGHBOURS = 15
BLOCK = 256

#: Shape classes of bytes; a byte in none of them is in class 0.  Bytes above 127 are letters.
_SHAPES = (" \t\r\x0b\x0c", "\n", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789",
           ".,;:", "!?", "|", "*#$%&<>~^", "'\"()[]{}-_/")
_CLASSES = len(_SHAPES) + 2
_CLASS_OF = np.zeros(256, np.int64)
_CLASS_OF[128:] = _CLASSES - 1
for _number, _shape in enumerate(_SHAPES):
    _CLASS_OF[list(_shape.encode())] = _number + 1
_ECHO_STEPS = 8
_N_SHAPES = _CLASSES**3 + _ECHO_STEPS
WORD_PLACES = 4096
N_TERMS = _N_SHAPES + WORD_PLACES
#: Small letters for capitals, and a space for every sign that belongs to no word.
_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(data: bytes) -> np.ndarray:
    """Term weights of one text: logarithms of counts per 1,000 characters.

    Words together weigh as much as shapes, before rarity is known.
    """
    out = np.zeros(N_TERMS, np.float32)
    if not data.strip():
        return out
    shape = _CLASS_OF[np.frombuffer(data, np.uint8)]
    threes = (shape[:-2] * _CLASSES + shape[1:-1]) * _CLASSES + shape[2:]
    out[: _CLASSES**3] = np.log1p(np.bincount(threes, minlength=_CLASSES**3) * (1000 / len(data)))
    words = data.split()
    echoes = sum(map(eq, words, words[1:])) / len(words)
    out[_CLASSES**3 + int(echoes * _ECHO_STEPS)] = np.log1p(1000.0)
    places = np.fromiter(map(crc32, data.translate(_PLAIN).split()), np.int64) % WORD_PLACES
    if len(places):
        counts = np.log1p(np.bincount(places, minlength=WORD_PLACES) * (1000 / len(data)))
        out[_N_SHAPES:] = counts * (np.linalg.norm(out[:_N_SHAPES]) / np.linalg.norm(counts))
    return out


@dataclass
class SampleTerms:
    """The term weights of the sample, of which only those above zero are held."""

    places: list[np.ndarray]
    weights: list[np.ndarray]

    def __len__(self) -> int:
        return len(self.places)

    def rarity(self) -> np.ndarray:
        """How rare each term is among the texts, at least 1."""
        uses = np.bincount(np.concatenate(self.places), minlength=N_TERMS)
        return np.log((1 + len(self)) / (1 + uses)).astype(np.float32) + 1

    def blocks(self, scale: np.ndarray) -> Iterator[np.ndarray]:
        """Scaled rows of unit length, a block at a time."""
        for start in range(0, len(self), BLOCK):
            rows = np.zeros((min(BLOCK, len(self) - start), N_TERMS), np.float32)
            for row, places, weights in zip(rows, self.places[start:], self.weights[start:], strict=False):
                row[places] = weights
            yield _unit(rows * scale)


def main_directions(sample: SampleTerms, scale: np.ndarray, count: int = DIRECTIONS) -> np.ndarray:
    """Up to ``count`` orthogonal directions, as columns, that hold most of the rows' squared length.

    Found by repeated multiplication, as a matrix of all pairs of terms would be too large.
    """
    found = np.random.default_rng(0).standard_normal((N_TERMS, 2 * count), np.float32)
    for _ in range(8):
        found = np.linalg.qr(sum(rows.T @ (rows @ found) for rows in sample.blocks(scale)))[0]
    held = np.concatenate([rows @ found for rows in sample.blocks(scale)]).astype(np.float64)
    lengths, turned = np.linalg.eigh(held.T @ held)
    kept = np.flatnonzero(lengths > 1e-6 * lengths[-1])[::-1][:count]
    return found @ turned[:, kept].astype(np.float32)


@dataclass
class NeighbourVote:
    """A fitted model: term weights with directions, and the labelled unit vectors."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, sample: SampleTerms, labels: np.ndarray) -> NeighbourVote:
        if not len(sample):
            return cls(np.zeros((N_TERMS, 1), np.float32), np.zeros((0, 1), np.float32), labels)
        rarity = sample.rarity()
        directions = main_directions(sample, rarity)
        vectors = np.concatenate([rows @ directions for rows in sample.blocks(rarity)])
        return cls(rarity[:, None] * directions, _unit(vectors), labels.astype(np.float32))

    def score(self, texts: pd.Series) -> np.ndarray:
        """Similarity-weighted share of good labels among each text's nearest neighbours."""
        usual = float(self.labels.mean()) if len(self.labels) else 0.5
        scores = np.full(len(texts), usual)
        near = min(NEIGHBOURS, len(self.labels))
        for start in range(0, len(texts) if near else 0, BLOCK):
            rows = np.stack([terms(data) for data in texts.iloc[start : start + BLOCK]])
            cosines = _unit(rows @ self.projection) @ self.vectors.T
            nearest = np.argpartition(-cosines, near - 1, axis=1)[:, :near]
            weights = np.maximum(np.take_along_axis(cosines, nearest, 1), 0).astype(np.float64)
            total = weights.sum(1)
            votes = (weights * self.labels[nearest]).sum(1)
            scores[start : start + BLOCK] = np.where(total > 0, votes / np.where(total > 0, total, 1), usual)
        return np.clip(scores, 0, 1)


def _unit(rows: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(length > 0, length, 1)


def _data(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """The third of the documents whose labels are kept for testing."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id) % 3 == 1


def fit_quality(docs: DataFrame, labels: DataFrame) -> NeighbourVote:
    """Fit on a sample of labelled documents that are not held out.  ``labels`` has doc_id and quality.

    Of an id that occurs several times, one text and one label count: the least of each.
    """
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).dropna().where(~held_out())
    single = known.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    picked = single.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)

    def weighed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [terms(data) for data in batch["data"]]
            places = [np.flatnonzero(row) for row in rows]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "quality": batch["quality"],
                "places": [p.astype(np.uint16).tobytes() for p in places],
                "weights": [row[p].tobytes() for row, p in zip(rows, places, strict=True)],
            })

    texts = docs.select("doc_id", _data().alias("data")).join(F.broadcast(picked), "doc_id")
    weights = texts.select(F.col("doc_id").cast("long"), "quality", "data").mapInPandas(
        weighed, "doc_id long, quality int, places binary, weights binary"
    )
    rows = weights.groupBy("doc_id").agg(F.min(F.struct("places", "weights", "quality")).alias("row")).select("doc_id", "row.*")
    chosen = sorted(rows.collect())
    sample = SampleTerms(
        [np.frombuffer(row.places, np.uint16) for row in chosen], [np.frombuffer(row.weights, np.float32) for row in chosen]
    )
    return NeighbourVote.fit(sample, np.array([row.quality for row in chosen]))


def quality_score(docs: DataFrame, model: NeighbourVote) -> Column:
    """The score of each text in ``docs``, from 0 to 1, as a column expression."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(texts))

    return scored(_data())
