"""Entry points: each applies one operator, with its production parameters, to a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    lexical_search,
    mixing,
    near_dedup,
    packing,
    pii,
    quality_classifier,
    quality_rules,
    repeated_passages,
    secrets,
    sharding,
    vector_dedup,
    wordpieces,
)
from tillroll.session import materialize
from tillroll.sources.tables import read_table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and word-piece tokens of every document."""
    vocabulary = wordpieces.byte_level_vocabulary(tokenizer_file("byte_bpe_50k.json"))
    return wordpieces.count_tokens(read_table(spark, tables_dir, "documents"), vocabulary)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.93 or more and the same label."""
    return vector_dedup.near_vectors(read_table(spark, tables_dir, "embeddings"), 0.93)


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once 100-byte passages that occur earlier are removed."""
    cleaned = repeated_passages.remove_repeats(read_table(spark, tables_dir, "documents"), 100)
    return cleaned.select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their five-word shingles."""
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents"), 85)


def quality_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failure bits and the current policy's verdict on every document.

    The ledger is stored, so that later policies need no text, and beside it a table of what
    each rule of the current policy rejects.
    """
    stored = materialize(quality_rules.ledger(read_table(spark, tables_dir, "documents")), "quality-ledger")
    materialize(quality_rules.ablation(stored, "v1"), "rule-ablation")
    entries = quality_rules.apply_policy(stored, "v1")
    base = F.col("failed").bitwiseAND(F.lit(quality_rules.mask("base"))) != 0
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), "kept", "failed",
    )


def document_shards(spark: SparkSession, tables_dir: str, maps: str | None = None) -> DataFrame:
    """Sixteen shards of nearly equal bytes, with each document's place in its shard.

    Name the table of slot maps in ``maps`` to move few documents when the corpus has grown.
    """
    placed = sharding.shard_documents(read_table(spark, tables_dir, "documents"), 16, maps=maps)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix by source weight takes."""
    mixed = mixing.mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "repeats")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = quality_classifier.fit_quality(docs, read_table(spark, tables_dir, "labels"))
    scored = docs.select(
        "doc_id",
        F.coalesce(quality_classifier.held_out(), F.lit(False)).alias("held_out"),
        quality_classifier.quality_score(docs, model).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens, packed into sequences of up to 2,048."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = pii.scan_documents(read_table(spark, tables_dir, "documents"))
    always = F.filter("spans", lambda s: s["kind"].isin(*pii.ALWAYS))
    return found.select(
        "doc_id", *[_counted("spans", kind) for kind in pii.ALWAYS], F.sha2(_listed(always), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of secrets in every document."""
    found = secrets.scan_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    always = F.filter("finds", lambda f: f["kind"].isin(*secrets.ALWAYS))
    return found.select(
        "doc_id", *[_counted("finds", kind) for kind in secrets.ALWAYS], F.sha2(_listed(always), 256).alias("base_sha256"),
        _listed(F.col("finds")).alias("spans"),
    )


def _counted(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best, to find text leaked from it."""
    return lexical_search.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), 50)
