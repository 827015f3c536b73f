"""Stages of the corpus pipeline on rows whose ids are missing or repeat."""

from collections import Counter

import corpus_pipeline
from tillroll.llm import mixing

DOCS = "doc_id long, text string, source string, n_chars int"


def test_one_of_each_group_stays_whatever_the_ids(spark):
    one, other = (" ".join(f"{start}{i}" for i in range(40)) for start in "ab")
    rows = [(1, one, "s", 0)] * 3 + [(None, one, "s", 0), (None, other, "s", 0), (None, other, "s", 0), (1, "c d", "s", 0)]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, DOCS), "").collect()
    assert sorted(r.text for r in kept) == sorted([one, other, "c d"])


def test_rows_without_id_are_mixed_by_their_own_source(spark):
    rows = [(None, f"w{i} " * (1 + i % 9), "abc"[i % 3], 0) for i in range(600)]
    docs = spark.createDataFrame(rows, DOCS)
    wanted = Counter({r.source: r.n for r in mixing.mix_sources(docs).groupBy("source").agg({"repeats": "sum"}).toDF("source", "n").collect()})
    mixed = corpus_pipeline.mix_by_source(spark, docs, "")
    assert mixed.columns == docs.columns
    assert Counter(r.source for r in mixed.collect()) == wanted
