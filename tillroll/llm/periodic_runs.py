"""Stretches of text that repeat with a fixed period, such as a phrase said over and over.

A run of period q is a maximal stretch of words in which each word equals the one q before it,
with no smaller period, at least ``TIMES`` periods and at least ``LEAST`` words long.

The words are compared along diagonals: a diagonal is a lag, and its match length grows as
long as word after word has an earlier occurrence at that lag.  To keep the diagonals few, a
word counts together with those that follow it, first one, then two, four and so on, and only
its latest earlier occurrence opens or extends a diagonal, for lags between half that width
and the width.  Inside a run of period q no context of q words or more recurs sooner than
after q words, so every run lies on one such diagonal, and its end gives the run at once.  Places
whose context occurs only once drop out before the width doubles, which leaves little of
ordinary prose.  Work grows with n log n at most, whatever repeats.

Texts are taken whole.  A null text has no words.  Repeated rows give the same runs; an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST = 6
TIMES = 4


def find_runs(words: np.ndarray) -> np.ndarray:
    """Rows of start, length and period, by start and period.  Equal words are equal integers."""
    size, width = len(words), 1
    places, contexts = np.arange(size), words
    found = [np.zeros((0, 3), np.int64)]
    while len(places) and max(LEAST, TIMES * (width // 2 + 1)) <= size:
        order = np.argsort(contexts, kind="stable")
        sorted_places, again = places[order], np.zeros(len(order) + 1, bool)
        again[1:-1] = contexts[order][1:] == contexts[order][:-1]
        lag = np.zeros(size + 1, np.int64)
        later = np.flatnonzero(again[:-1])
        lag[sorted_places[later]] = sorted_places[later] - sorted_places[later - 1]
        lag[(lag > width) | (2 * lag <= width)] = 0
        # A diagonal ends where the lag changes; the words of its last context belong to it.
        edges = np.flatnonzero(np.diff(lag, prepend=0))
        if len(edges):
            starts, stops = edges[:-1][lag[edges[:-1]] > 0], edges[1:][lag[edges[:-1]] > 0]
            period = lag[starts]
            length = stops - starts + width - 1 + period
            long = length >= np.maximum(LEAST, TIMES * period)
            found.append(np.stack([starts - period, length, period], 1)[long])
        # Number the contexts that occur again, and join each with the one that follows it.
        ranks = np.full(size + width, -1)
        recurs = again[:-1] | again[1:]
        ranks[sorted_places[recurs]] = np.cumsum(~again[:-1])[recurs]
        places = np.flatnonzero((ranks[:size] >= 0) & (ranks[width:] >= 0))
        contexts = ranks[places] * (size + 1) + ranks[places + width]
        width *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def kept_words(size: int, runs: np.ndarray) -> np.ndarray:
    """Which words stay when every run keeps its first period only."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) == 0


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
    for batch in batches:
        all_runs, collapsed = [], []
        for data in batch.column("data").to_pylist():
            words, numbers = data.split(), {}
            runs = find_runs(np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64))
            if len(runs):
                words = [words[i] for i in np.flatnonzero(kept_words(len(words), runs))]
            all_runs.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in runs.tolist()])
            collapsed.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(all_runs, kind), pa.array(collapsed, pa.string())], ["doc_id", "runs", "collapsed"]
        )


def collapse_runs(docs: DataFrame) -> DataFrame:
    """doc_id, the runs of each text (start, length and period in words) and the text without their repeats."""
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("data"))
    return texts.mapInArrow(
        _scanned, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the longest run, and digests of all runs and of the text without repeats."""
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    length, start, period = longest["length"], -longest["col2"], -longest["col3"]
    return collapse_runs(docs).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(F.concat_ws("", listed), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
