"""Quality rules kept as a ledger of failure bits.

Every rule is measured and judged once per document; the ledger stores the measurements
and one bit per failed rule.  A policy is a named set of rules, so a new policy version
or a what-if question reads the small ledger and never the texts.

A null text counts as empty.  Texts of any length are measured whole.  Repeated rows are
judged alike, an empty table gives an empty ledger, and other columns are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text import let, text_of, without_space, words_of

WINDOW = 8
SYMBOLS = "#*$%&|<>"

#: Each rule's bit and the condition on the measurements under which a document fails it.
RULES: dict[str, tuple[int, str]] = {
    "few_words": (1, "n_words < 20"),
    "repeated_words": (2, "100 * n_repeat_words > 30 * n_words"),
    "symbols": (4, "10 * n_symbols > n_words"),
    "repeated_lines": (8, "n_dup_lines > 2 and 10 * n_dup_lines > 3 * n_lines"),
    "shouting": (16, "2 * n_capitals > word_chars"),
    "exclamations": (32, "10 * n_exclamations > n_words"),
    "long_words": (64, "word_chars > 15 * n_words"),
    "same_words": (128, "10 * n_echo_words > 3 * n_words"),
}

#: The rules that reject a document, by policy version.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(RULES),
}


def mask(policy: str) -> int:
    return sum(RULES[name][0] for name in POLICIES[policy])


def _removed(text: Column, characters: str) -> Column:
    """How many of ``characters`` the text holds."""
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _repeated_word_count(words: Column) -> Column:
    """Words inside windows of eight words that occur twice or more in the text.

    Texts whose windows all differ stop at the distinct count.  In the others, sorting
    (hash, start) brings equal windows together; the starts found, back in text order,
    cover eight words each, less where the next one begins earlier.
    """

    def starts(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def twice(entries: Column) -> Column:
            last = F.size(entries) - 1
            return F.filter(
                entries,
                lambda x, i: F.when(i > 0, entries[i - 1]["h"] == x["h"]).otherwise(False)
                | F.when(i < last, entries[i + 1]["h"] == x["h"]).otherwise(False),
            )

        return F.array_sort(F.transform(let(placed, twice), lambda x: x["i"]))

    def covered(found: Column) -> Column:
        last = F.size(found) - 1
        widths = F.transform(
            found, lambda at, i: F.when(i < last, F.least(F.lit(WINDOW), found[i + 1] - at)).otherwise(WINDOW)
        )
        return F.aggregate(widths, F.lit(0), lambda total, width: total + width)

    def hashed(listed: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.size(listed) - WINDOW + 1), lambda i: F.xxhash64(F.slice(listed, i, WINDOW))
        )

    def counted(windows: Column) -> Column:
        unique = F.size(F.array_distinct(windows)) == F.size(windows)
        return F.when(unique, 0).otherwise(let(starts(windows), covered))

    return F.when(F.size(words) <= WINDOW, 0).otherwise(let(hashed(words), counted))


def _echoed_words(words: Column) -> Column:
    """Words equal to the word before them."""
    return F.size(F.filter(words, lambda w, i: F.when(i > 0, words[i - 1] == w).otherwise(False)))


def measure(docs: DataFrame) -> DataFrame:
    """One row of measurements per document."""
    text = text_of()
    by_words = let(
        words_of(text),
        lambda words: F.struct(
            F.size(words).alias("n_words"),
            _repeated_word_count(words).alias("n_repeat_words"),
            _echoed_words(words).alias("n_echo_words"),
        ),
    )
    lines = F.filter(F.split(text, "\n"), lambda line: without_space(line) != "")
    by_lines = let(
        lines,
        lambda kept: F.struct(
            F.size(kept).alias("n_lines"), (F.size(kept) - F.size(F.array_distinct(kept))).alias("n_dup_lines")
        ),
    )
    measured = docs.select(
        "doc_id",
        by_words.alias("by_words"),
        by_lines.alias("by_lines"),
        F.length(without_space(text)).alias("word_chars"),
        _removed(text, SYMBOLS).alias("n_symbols"),
        _removed(text, "!").alias("n_exclamations"),
        _removed(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_capitals"),
    )
    flat = measured.select("doc_id", "by_words.*", "by_lines.*", "word_chars", "n_symbols", "n_exclamations", "n_capitals")
    return flat.select("doc_id", *[F.col(c).cast("long").alias(c) for c in flat.columns if c != "doc_id"])


def ledger(docs: DataFrame) -> DataFrame:
    """The measurements and ``failed``, which has the bit of every rule that the document fails."""
    bits = [F.when(F.expr(condition), bit).otherwise(0) for bit, condition in RULES.values()]
    return measure(docs).withColumn("failed", reduce(lambda a, b: a.bitwiseOR(b), bits))


def apply_policy(entries: DataFrame, policy: str) -> DataFrame:
    """``kept``: whether the document passes every rule of the policy."""
    return entries.withColumn("kept", F.col("failed").bitwiseAND(F.lit(mask(policy))) == 0)


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only this rule rejects."""
    failed = F.col("failed").bitwiseAND(F.lit(mask(policy)))
    patterns = entries.groupBy(failed.alias("failed")).agg(F.count(F.lit(1)).alias("documents"))
    rules = F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(RULES[n][0]).alias("bit")) for n in POLICIES[policy]]))
    each = patterns.withColumn("of", rules)
    bit = F.col("of.bit")
    return each.groupBy("of.rule").agg(
        F.sum(F.when(F.col("failed").bitwiseAND(bit) != 0, F.col("documents")).otherwise(0)).alias("fail"),
        F.sum(F.when(F.col("failed") == bit, F.col("documents")).otherwise(0)).alias("fail_only_this"),
    )
