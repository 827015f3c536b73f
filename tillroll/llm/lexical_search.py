"""Ranked lexical search: the best documents for each of a set of queries, exactly.

A document's score for a query sums what each shared term adds: the more, the rarer the term,
the more often the document has it and the shorter the document is.

Documents are searched some thousand at a time.  Their posting lists, one per term, are cut
into blocks of documents that resemble each other (they lie on the same sides of random
planes).  A block's summary holds the most that any of its documents gets from each term.  If
the summary's sum for a query stays below the worst of its best documents so far, the block is
skipped; all others are scored in full.  Lists of a query's commonest terms are left out as
long as these terms together cannot reach that score.  So nothing is lost.  Each task keeps
only its best documents per query.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A to Z are
lower-cased.  A null or empty text has none, and very long texts count in full.  Equal scores
rank by document id.  Documents without an id count for the statistics but are not returned.
A query row given twice is answered once; queries without a term, or an empty table, have no result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import floor, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import materialize

#: Queries are answered in groups of about this many different terms, whatever their number.
TERMS_AT_ONCE = 5000
#: Documents whose vectors a task holds at once.
CHUNK = 2048
BLOCK = 32
PLANES = 8
#: Letters in lower case, digits and bytes beyond ASCII as they are, and a space for the rest.
_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(data: bytes) -> list[bytes]:
    return data.translate(_PLAIN).split()


class Queries(NamedTuple):
    """Some queries: their ids, the numbers of each one's terms, and the number of every term."""

    ids: list[int]
    terms: list[np.ndarray]
    numbers: dict[bytes, int]


def query_groups(items: DataFrame) -> Iterator[Queries]:
    """The queries in groups that fit in memory, whatever the number of queries."""
    rows = items.select(F.col("item_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("data"))
    ids, terms, numbers = [], [], {}
    for row in rows.distinct().orderBy("item_id", "data").toLocalIterator():
        own = sorted(set(terms_of(bytes(row["data"]))))
        if ids and len(numbers) + len(own) > TERMS_AT_ONCE:
            yield Queries(ids, terms, numbers)
            ids, terms, numbers = [], [], {}
        ids.append(row["item_id"])
        terms.append(np.array([numbers.setdefault(term, len(numbers)) for term in own], np.int64))
    if ids:
        yield Queries(ids, terms, numbers)


def _postings(shared):
    """The number of terms in each document, and which query terms it has how often."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.numbers.get
        for batch in batches:
            sizes, offsets, terms, times = [], [0], [], []
            for data in batch.column("data").to_pylist():
                words = terms_of(data)
                counts = Counter(map(number, words))
                counts.pop(None, None)
                sizes.append(len(words))
                terms += counts.keys()
                times += counts.values()
                offsets.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(x, pa.int32())) for x in (terms, times)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "times"]
            )

    return found


def weight(documents: int, holding: int) -> int:
    """The weight of a term that ``holding`` of all ``documents`` have."""
    return floor(1000 * log((2 * documents + 2) / (2 * holding + 1)))


def gains(weights: np.ndarray, times: np.ndarray, length: np.ndarray, documents: int, words: int) -> np.ndarray:
    """What terms of the given weights add to the score of documents with ``length`` terms."""
    size = 50 + 50 * length * documents // words
    return weights * (1_000_000_000 * times // (1000 * times + 20 * size))


class Ranking:
    """The best documents so far for each query, and the score that a further one must reach."""

    def __init__(self, queries: Queries, top: int):
        self.queries, self.top = queries, top
        self.members = np.zeros((len(queries.numbers), len(queries.ids)))
        for query, terms in enumerate(queries.terms):
            self.members[terms, query] = 1
        self.least = np.ones(len(queries.ids))
        self.scores = [np.zeros(0)] * len(queries.ids)
        self.documents = [np.zeros(0, np.int64)] * len(queries.ids)
        self.planes = np.random.default_rng(0).standard_normal((len(queries.numbers), PLANES))

    def _leading(self, vectors: np.ndarray) -> np.ndarray:
        """Which terms of each query can lead to a document that is good enough.

        One is missed by all of them only if it has none but the query's weakest terms, and
        those add too little even where each adds its most.
        """
        most = vectors.max(0)
        leading = np.zeros(self.members.shape, bool)
        for query, terms in enumerate(self.queries.terms):
            weakest = terms[np.argsort(most[terms])]
            leading[weakest[np.cumsum(most[weakest]) >= self.least[query]], query] = True
        return leading & (most > 0)[:, None]

    def add(self, doc_ids: np.ndarray, vectors: np.ndarray) -> None:
        """Search documents; ``vectors`` holds what each query term adds to each one's score."""
        sides = vectors @ self.planes
        alike = np.argsort((sides > np.median(sides, 0)) @ (1 << np.arange(PLANES)), kind="stable")
        doc_ids, vectors = doc_ids[alike], vectors[alike]
        leading = self._leading(vectors)
        wanted = np.zeros((len(doc_ids), len(self.queries.ids)), bool)
        for term in np.flatnonzero(leading.any(1)):
            queries = np.flatnonzero(leading[term])
            listed = np.flatnonzero(vectors[:, term])
            used = np.flatnonzero(self.members[:, queries].any(1))
            summaries = np.maximum.reduceat(vectors[np.ix_(listed, used)], np.arange(0, len(listed), BLOCK))
            reached = summaries @ self.members[np.ix_(used, queries)] >= self.least[queries]
            wanted[np.ix_(listed, queries)] |= np.repeat(reached, BLOCK, 0)[: len(listed)]
        for query in np.flatnonzero(wanted.any(0)):
            rows = np.flatnonzero(wanted[:, query])
            scores = vectors[np.ix_(rows, self.queries.terms[query])].sum(1)
            good = scores >= self.least[query]
            scores = np.concatenate([self.scores[query], scores[good]])
            documents = np.concatenate([self.documents[query], doc_ids[rows[good]]])
            best = np.lexsort((documents, -scores))[: self.top]
            self.scores[query], self.documents[query] = scores[best], documents[best]
            if len(best) == self.top:
                self.least[query] = scores[best[-1]]


def _searched(shared, weights: np.ndarray, documents: int, words: int, top: int):
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        ranking = Ranking(queries, top)
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                part = batch.slice(at, CHUNK)
                terms, times = (part.column(name).flatten().to_numpy().astype(np.int64) for name in ("terms", "times"))
                row = np.repeat(np.arange(part.num_rows), part.column("terms").value_lengths().to_numpy())
                vectors = np.zeros((part.num_rows, len(queries.numbers)))
                vectors[row, terms] = gains(weights[terms], times, part.column("n").to_numpy()[row], documents, words)
                ranking.add(part.column("doc_id").to_numpy(), vectors)
        number = np.repeat(np.arange(len(queries.ids)), [len(x) for x in ranking.scores])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(number), pa.array([queries.ids[i] for i in number], pa.int64()),
                pa.array(np.concatenate(ranking.documents)), pa.array(np.concatenate(ranking.scores).astype(np.int64)),
            ],
            ["query", "item_id", "doc_id", "score"],
        )

    return searched


def search(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """item_id, rank, doc_id and score of the ``top`` best documents for the text of each item."""
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("data"))
    results = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for queries in query_groups(items):
        shared = spark.sparkContext.broadcast(queries)
        found = texts.mapInArrow(_postings(shared), "doc_id long, n long, terms array<int>, times array<int>")
        postings = materialize(found.where("n > 0"), "postings")
        documents, words = postings.agg(F.count(F.lit(1)), F.sum("n")).first()
        if not documents:
            continue
        holding = np.zeros(len(queries.numbers), np.int64)
        for term, count in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[term] = count
        weights = np.array([weight(documents, int(count)) for count in holding], np.int64)
        best = postings.where("doc_id is not null").mapInArrow(
            _searched(shared, weights, documents, words, top), "query long, item_id long, doc_id long, score long"
        )
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
        ranked = materialize(best, "best-of-tasks").withColumn("rank", place).where(F.col("rank") <= top)
        results = results.unionByName(ranked.select("item_id", "rank", "doc_id", "score"))
    return results
