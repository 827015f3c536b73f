"""Runs equal those found by trying every period at every place."""

import numpy as np

from tillroll.llm import periodic_runs


def _plain(words):
    size, found = len(words), []
    for q in range(1, size // 4 + 1):
        i = q
        while i < size:
            end = i
            while end < size and words[end] == words[end - q]:
                end += 1
            start, length = i - q, end - i + q
            whole = words[start:end]
            smaller = any(all(a == b for a, b in zip(whole, whole[d:])) for d in range(1, q))
            if end > i and length >= max(6, 4 * q) and not smaller:
                found.append((start, length, q))
            i = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_those_of_every_period():
    draw = np.random.default_rng(4)
    most = 0
    for _ in range(3000):
        words = draw.integers(0, draw.integers(1, 4), draw.integers(0, 40))
        for _ in range(draw.integers(0, 3)):
            words = np.concatenate([words, np.tile(draw.integers(0, 5, draw.integers(1, 9)), draw.integers(1, 8)), words[:3]])
        found = [tuple(run) for run in periodic_runs.find_runs(words).tolist()]
        assert found == _plain(words.tolist()), words.tolist()
        most = max(most, len(found))
    assert most > 2


def test_long_texts_of_one_phrase_are_one_run():
    words = np.tile(np.arange(1000), 300)
    assert periodic_runs.find_runs(words).tolist() == [[0, 300_000, 1000]]
    assert periodic_runs.find_runs(np.zeros(200_000, np.int64)).tolist() == [[0, 200_000, 1]]


def test_repeats_go_and_the_rest_stays(spark):
    texts = [None, "", " one\ttwo ", "so a b a b a b a b é", "x y " * 9, "a b a b a b a b c c c c c c"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in periodic_runs.collapse_runs(docs).collect()}
    assert [rows[i].collapsed for i in range(6)] == ["", "", "one two", "so a b é", "x y", "a b c"]
    assert [tuple(r) for r in rows[5].runs] == [(0, 8, 2), (8, 6, 1)]
    digests = {r.doc_id: r for r in periodic_runs.run_digests(docs).collect()}
    assert tuple(digests[3])[:6] == (3, 1, 1, 8, 2, 4000) and tuple(digests[2])[:6] == (2, 0, None, None, None, None)
    assert tuple(digests[5])[1:6] == (2, 0, 8, 2, 4000)
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0
