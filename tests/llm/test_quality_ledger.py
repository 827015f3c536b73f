"""Measurements and verdicts of the quality ledger against plain loops over random texts."""

import re
from collections import defaultdict

import numpy as np

from tillroll.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _plain(text):
    words = WORD.findall(text or "")
    windows = defaultdict(list)
    for i in range(len(words) - 7):
        windows[tuple(words[i : i + 8])].append(i)
    repeated = {i + j for places in windows.values() if len(places) > 1 for i in places for j in range(8)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_ledger_equals_plain_loops(spark, scratch):
    draw = np.random.default_rng(8)
    pieces = ["a", "b", "é#", "c|", " ", " ", "\n", "\t", "a b c d e f g h i ", "one two\n", "\x85"]
    texts = ["".join(draw.choice(pieces, draw.integers(0, 60))) for _ in range(250)] + [None, "", "x " * 3000]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = jobs.quality_ledger(spark, scratch).collect()
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows}
    assert found == {i: _plain(text) for i, text in enumerate(texts)}
    assert all(not (r.base_failed and r.kept) for r in rows)
