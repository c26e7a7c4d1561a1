"""Quality rules as a short-circuit cascade of column expressions.

Each rule rejects a document.  Its cost and its share of rejections are measured
on a sample, and the rules then run in the order of rejections per cost, so most
bad documents never reach the dear rules.  The order changes the time taken,
never the verdict: a document is kept if no rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.tables import documents, let, saved

BLANK = r"[\x20\x09-\x0D]"
NOT_BLANK = r"[^\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 8

#: Rows of the sample on which rules are timed; the verdict doesn't depend on it.
SAMPLE_ROWS = 2000
SAMPLE_PARTS = 8


def words(text: Column) -> Column:
    """Words between blanks; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), BLANK + "+"), lambda w: w != "")


def duplicate_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n", -1), lambda line: line.rlike(NOT_BLANK))
    return let(F.transform(lines, lambda line: F.xxhash64(line)), lambda h: F.size(h) - F.size(F.array_distinct(h))).cast("long")


def repeated_words(word_list: Column, window: int = WINDOW) -> Column:
    """Number of words inside windows of ``window`` words that occur at least twice in the text."""

    def covered(hashes: Column) -> Column:
        """Words covered by the windows whose hash another window has as well."""
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(
            ordered,
            lambda o: let(
                F.sort_array(
                    F.transform(
                        F.filter(o, lambda x, k: F.get(o, k - 1)["h"].eqNullSafe(x["h"]) | F.get(o, k + 1)["h"].eqNullSafe(x["h"])),
                        lambda x: x["i"],
                    )
                ),
                lambda at: F.aggregate(
                    F.transform(at, lambda p, k: F.least(F.lit(window), F.coalesce(F.get(at, k + 1) - p, F.lit(window)))),
                    F.lit(0),
                    lambda total, n: total + n,
                ),
            ),
        )

    def windows(hashes: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.size(hashes) - window + 1), lambda i: F.xxhash64(F.slice(hashes, i, window))
        )

    def count(hashes: Column) -> Column:
        return F.when(F.size(hashes) <= window, F.lit(0)).otherwise(
            let(windows(hashes), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
        )

    return let(F.transform(word_list, lambda w: F.xxhash64(w)), count).cast("long")


def with_metrics(docs: DataFrame) -> DataFrame:
    """The documents with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    All rows stay, repeated ones included; columns that already have these names are replaced.
    """
    found = docs.select(F.struct("*").alias("doc"), words(docs["text"]).alias("words"))
    text = F.coalesce("doc.text", F.lit(""))
    return found.select(
        *[F.col("doc").getField(c).alias(c) for c in docs.columns if c not in METRICS],
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        duplicate_lines(text).alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
    )


METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def shouting(text: Column) -> Column:
    """Whether most words are in capitals: at least 20 of them, and over 70 % of all."""
    capital = F.regexp_count(text, F.lit(r"(?<![^\x20\x09-\x0D])\p{Lu}{2,}+(?![\p{Ll}])"))
    return (capital >= 20) & (capital * 10 > F.size(words(text)) * 7)


#: Reject a document for which the expression holds.  Each takes the text column.
RULES: dict[str, Callable[[Column], Column]] = {
    "few words": lambda text: F.size(words(text)) < 20,
    "repeats itself": lambda text: let(words(text), lambda w: repeated_words(w) * 100 > F.size(w) * 30),
    "symbols": lambda text: F.regexp_count(text, F.lit(SYMBOLS)) * 10 > F.size(words(text)) * 4,
    "shouting": shouting,
    "long words": lambda text: F.char_length(text) > F.size(words(text)) * 40,
}


def cascade_order(docs: DataFrame, rules: Mapping[str, Callable[[Column], Column]] = RULES, rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of the rules by rejections per second on a sample of about ``rows`` rows, highest first."""
    total = docs.count()
    sample = docs.select("text").sample(min(1.0, rows / max(total, 1)), seed=1)
    sample = saved(sample.repartition(SAMPLE_PARTS), "quality-sample")
    text = F.coalesce(F.col("text"), F.lit(""))
    worth = {}
    for name, rule in {"": lambda _: F.lit(False), **rules}.items():
        began = time.perf_counter()
        share = sample.agg(F.avg(rule(text).cast("int"))).first()[0] or 0.0
        worth[name] = (share, time.perf_counter() - began)
    _, idle = worth.pop("")
    return sorted(rules, key=lambda name: -worth[name][0] / max(worth[name][1] - idle, 0.001))


def passes(text: Column, order: list[str], rules: Mapping[str, Callable[[Column], Column]] = RULES) -> Column:
    """True if no rule rejects the text; later rules run only on what earlier ones let through."""
    text, verdict = F.coalesce(text, F.lit("")), None
    for name in order:
        verdict = F.when(rules[name](text), False) if verdict is None else verdict.when(rules[name](text), False)
    return F.lit(True) if verdict is None else verdict.otherwise(True)


def keep_good(docs: DataFrame, rules: Mapping[str, Callable[[Column], Column]] = RULES) -> DataFrame:
    """The documents that no rule rejects, unchanged.  A null text counts as empty and is rejected."""
    return docs.where(passes(F.col("text"), cascade_order(docs, rules), rules))


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Metrics and verdict of every document.

    ``base_failed`` marks fewer than 20 words, or over 30 % of the words in repeated
    windows; ``kept`` is the verdict of the whole cascade.
    """
    docs = documents(spark, source_dir).select("doc_id", "text")
    measured = with_metrics(docs)
    failed = (F.col("n_words") < 20) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 30)
    # Both base rules are decided by the metrics already at hand; only the others need the text.
    order = [name for name in cascade_order(docs) if name not in ("few words", "repeats itself")]
    return measured.select(
        "doc_id", *METRICS, failed.alias("base_failed"), F.when(failed, False).otherwise(passes(F.col("text"), order)).alias("kept")
    )
