"""From raw documents to packed training sequences, in five stages.

Each stage is a function of ``(spark, docs, tables_dir)``.  ``run`` applies them in turn to
the ``documents`` table and writes what each returns as Parquet for the next one.

Ids may be missing or repeat, so the first stage gives each row a number, which is stored with
its result.  Later stages decide by that number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import mixing, near_dedup, packing, pii, quality_classifier
from tillroll.llm.jobs import tokenizer_file
from tillroll.session import materialize
from tillroll.sources.tables import read_table

ROW = "__row"


def numbered(docs: DataFrame) -> DataFrame:
    """The rows with their stored numbers; rows that have none yet are numbered and stored."""
    if ROW in docs.columns:
        return docs
    return materialize(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality_classifier.fit_quality(docs, read_table(spark, tables_dir, "labels"))
    good = docs.where(quality_classifier.quality_score(docs, model) >= 0.5)
    return good.withColumn(ROW, F.monotonically_increasing_id())


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    docs = numbered(docs)
    groups = near_dedup.near_duplicates(docs.withColumn("doc_id", F.col(ROW)), 80)
    dropped = groups.where(~F.col("kept")).select(F.col("doc_id").alias(ROW))
    return docs.join(dropped, ROW, "left_anti").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and count the characters again."""
    hidden = pii.redact_documents(docs)
    return hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each document as often as the mix asks for; repeats become repeated rows."""
    docs = numbered(docs)
    wanted = mixing.mix_sources(docs, carried=[ROW]).select(ROW, F.col("repeats").alias("__repeats"))
    times = F.explode(F.array_repeat(F.lit(0), F.col("__repeats")))
    return docs.join(wanted, ROW).withColumn("__time", times).select([c for c in docs.columns if c != ROW])


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the tokens into sequences."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", keep_one_of_each_group),
    ("personal data", hide_personal_data),
    ("source mix", mix_by_source),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
