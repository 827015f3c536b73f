"""The search equals scoring every document for every query."""

import math
import re
from collections import Counter

import numpy as np

from tillroll.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(docs, items, top):
    counts = {i: Counter(_terms(text)) for i, text in docs}
    counts = {i: c for i, c in counts.items() if c}
    n_docs, words = len(counts), sum(c.total() for c in counts.values())
    holding = Counter(term for c in counts.values() for term in c)
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counts.items():
            m = 50 + 50 * c.total() * n_docs // words
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                for t in set(_terms(text)) if c[t]
            )
            if score > 0:
                scores.append((-score, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(found)


def test_search_equals_scoring_everything(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "CHUNK", 64)  # many chunks, so that blocks are skipped
    monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", 60)  # several groups of queries
    draw = np.random.default_rng(2)
    words = np.array([f"w{i}" for i in range(120)] + ["Été", "A1", "x y"])
    chance = 1 / np.arange(1, len(words) + 1)
    text = lambda size: " ".join(draw.choice(words, size, p=chance / chance.sum()))
    docs = [(i, text(draw.integers(1, 60))) for i in range(900)]
    docs += [(900 + i, docs[7][1]) for i in range(20)] + [(990, None), (991, ""), (992, "--\n"), (993, "w5, W5;" * 5000)]
    items = [(i, text(12)) for i in range(25)] + [(30, None), (31, "W5 (w5) nowhere")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    asked = spark.createDataFrame(items + items[:1], "item_id long, text string")
    rows = lexical_search.search(frame, asked, 7).collect()
    assert sorted(map(tuple, rows)) == _expected(docs, items, 7)


def test_blocks_are_skipped_once_good_documents_are_known():
    queries = lexical_search.Queries([0], [np.array([0, 1])], {b"a": 0, b"b": 1})
    ranking = lexical_search.Ranking(queries, 2)
    ranking.add(np.arange(4), np.array([[9.0, 9], [8, 8], [1, 0], [0, 1]]))
    assert ranking.least[0] == 16 and ranking.documents[0].tolist() == [0, 1]
    assert not ranking._leading(np.array([[3.0, 4], [5, 5]])).any()


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([], f"{name} long, text string") for name in ("doc_id", "item_id"))
    some = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(docs, some).count() == lexical_search.search(some.toDF("doc_id", "text"), items).count() == 0
    unnamed = spark.createDataFrame([(None, "a"), (2, "a b"), (3, "c")], "doc_id long, text string")
    assert [r.doc_id for r in lexical_search.search(unnamed, some).collect()] == [2]
