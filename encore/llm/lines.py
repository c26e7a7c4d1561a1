"""Remove lines that repeat an earlier line of the collection, also with one character changed.

Two lines one edit apart share their first or their second half.  So each line is
cut in two segments for its own length and for a length shorter by one, and lines
meet under the hash of a segment.  The few that meet are compared by edit distance
with a band of one.  Where very many lines share a half (a template with a changing
part), they are not paired: each is looked up with one character left out, which
finds the same neighbours in time proportional to their number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.tables import documents, let, saved

#: Shorter lines only go where they repeat exactly: one edit can make another word of them.
LEAST_CHARS = 20
#: Lines under one segment that are still compared pair by pair.
PAIRED = 32

NOT_BLANK = r"[^\x20\x09-\x0D]"


def _row_key() -> list[Column]:
    """The key of a document: doc_id (null comes last) and a hash of the text."""
    last = F.lit((1 << 63) - 1)
    return [F.coalesce(F.col("doc_id").cast("long"), last).alias("_id"), F.xxhash64("text").alias("_digest")]


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line that has a word: its place (_id, _digest, pos), text and hash."""
    rows = docs.select(*_row_key(), F.posexplode(F.split("text", "\n", -1)).alias("pos", "line"))
    return rows.where(F.col("line").rlike(NOT_BLANK)).withColumn("h", F.xxhash64("line"))


def _segments(line: Column) -> Column:
    """Segment keys of a line: halves of its own length (own), and of a line one character shorter."""
    n, keys = F.char_length(line), []
    for own, length in ((True, n), (False, n - 1)):
        half = F.floor(length / 2).cast("int")
        for side, part in enumerate((F.substring(line, F.lit(1), half), F.substring(line, n - length + half + 1, length - half))):
            keys.append(F.struct(F.xxhash64(length, F.lit(side), part).alias("key"), F.lit(own).alias("own")))
    return F.array(*keys)


def _paired(met: DataFrame) -> DataFrame:
    """Pairs of hashes (h, near) of lines under one segment that are one edit apart."""
    a, b = met.where("own").select("key", "h", "line"), met.select("key", F.col("h").alias("near"), F.col("line").alias("other"))
    pairs = a.join(b, "key").where("h != near").where(F.levenshtein("line", "other", 1) >= 0).select("h", "near")
    return pairs.unionByName(pairs.select(F.col("near").alias("h"), F.col("h").alias("near")))


def _neighbours(lines: DataFrame) -> DataFrame:
    """The same pairs for lines (h, line, first), but for each line only its neighbour of least ``first``.

    Leaving out one character at the same place makes two lines equal if they differ
    there; leaving out one of the longer line's makes it equal to the shorter.
    """
    n = F.char_length("line")
    without = lines.select("h", "first", "line", F.explode(F.sequence(F.lit(1), n)).alias("i")).select(
        "h", "first", "i", F.char_length("line").alias("n"),
        F.xxhash64(F.concat(F.substring("line", F.lit(1), F.col("i") - 1), F.substring("line", F.col("i") + 1, F.char_length("line")))).alias("rest"),
    )
    changed = without.select("h", "first", F.xxhash64("rest", "i", "n").alias("key"), F.lit(0).alias("role"))
    longer = without.select("h", "first", F.xxhash64("rest", F.lit("one less")).alias("key"), F.lit(1).alias("role"))
    shorter = lines.select("h", "first", F.xxhash64("h", F.lit("one less")).alias("key"), F.lit(2).alias("role"))
    rows = changed.unionByName(longer).unionByName(shorter)
    best = rows.groupBy("key", "role").agg(F.min(F.struct("first", F.col("h").alias("near"))).alias("best"))
    best = best.select("key", F.when(F.col("role") == 0, 0).otherwise(3 - F.col("role")).alias("role"), "best.near")
    return rows.join(best, ["key", "role"]).where("h != near").select("h", "near").distinct()


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Places (_id, _digest, pos) of lines that an earlier line equals, up to one edit if both have LEAST_CHARS characters.

    Earlier means a smaller doc_id, or the same document and further up.
    """
    lines = _lines(docs)
    first = saved(lines.groupBy("h").agg(F.min(F.struct("_id", "_digest", "pos")).alias("first")), "first-lines")
    keyed = lines.where(F.char_length("line") >= LEAST_CHARS).select("h", "line", F.inline(_segments(F.col("line"))))
    crowd = keyed.groupBy("key").agg(F.min("h").alias("low"), F.max("h").alias("high"), F.max("own").alias("any"))
    crowd = saved(crowd.where("low < high AND any").select("key"), "shared-segments")
    met = saved(keyed.join(crowd, "key", "left_semi").groupBy("key", "h").agg(F.max("own").alias("own"), F.first("line").alias("line")), "meeting-lines")
    sizes = met.groupBy("key").agg(F.count("*").alias("size"))
    few = met.join(sizes.where(F.col("size") <= PAIRED), "key", "left_semi")
    many = met.join(sizes.where(F.col("size") > PAIRED), "key", "left_semi").groupBy("h").agg(F.first("line").alias("line"))
    near = _paired(few).unionByName(_neighbours(many.join(first, "h"))).distinct()
    ordered = near.join(first, "h").join(first.select(F.col("h").alias("near"), F.col("first").alias("other")), "near")
    repeats = ordered.where("other < first").select("h").distinct().withColumn("near", F.lit(True))
    judged = first.join(repeats, "h", "left")
    return (
        lines.select("_id", "_digest", "pos", "h").join(judged, "h")
        .where(F.col("near").isNotNull() | (F.struct("_id", "_digest", "pos") != F.col("first")))
        .select("_id", "_digest", "pos")
    )


def _with_repeats(docs: DataFrame) -> DataFrame:
    """Each document as a struct ``doc``, with ``gone``: sorted positions of its repeated lines, null if there are none."""
    gone = repeated_lines(docs).groupBy("_id", "_digest").agg(F.sort_array(F.collect_set("pos")).alias("gone"))
    return docs.select(*_row_key(), F.struct("*").alias("doc")).join(gone, ["_id", "_digest"], "left").select("doc", "gone")


def _without(lines: Column, gone: Column) -> Column:
    """The lines whose positions aren't in ``gone``: sorted together, a line to drop stands behind its position."""
    none = F.lit(None).cast("string").alias("line")
    marks = F.transform(gone, lambda i: F.struct(i.alias("i"), F.lit(0).alias("is_line"), none))
    places = F.transform(lines, lambda line, i: F.struct(i.alias("i"), F.lit(1).alias("is_line"), line.alias("line")))

    def kept(rows: Column) -> Column:
        stays = F.filter(rows, lambda row, k: (row["is_line"] == 1) & ~F.get(rows, k - 1)["i"].eqNullSafe(row["i"]))
        return F.transform(stays, lambda row: row["line"])

    return let(F.sort_array(F.concat(marks, places)), kept)


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents without repeated lines; those left without a word are dropped.

    Documents without repeated lines stay as they are, null and empty texts
    included.  ``n_chars``, if there is such a column, follows the new text; all
    other columns stay, whatever their names.  Rows with the same doc_id and text
    count as one document: each keeps the lines that this document keeps.
    """
    text = F.array_join(_without(F.split("doc.text", "\n", -1), F.col("gone")), "\n")
    changed = F.col("gone").isNotNull()
    found = _with_repeats(docs).select("doc", "gone", F.when(changed, text).otherwise(F.col("doc.text")).alias("text"))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        new["n_chars"] = F.when(changed, length).otherwise(F.col("doc.n_chars"))
    return found.where(~changed | F.col("text").rlike(NOT_BLANK)).select(
        *[new.get(c, F.col("doc").getField(c)).alias(c) for c in docs.columns]
    )


def repeated_line_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its lines (none for a null text), how many of them repeat an earlier one, and their positions."""
    text = F.col("doc.text")
    lines = F.when(text.isNull(), 0).otherwise(F.size(F.split(text, "\n", -1))).cast("long")
    gone = F.coalesce("gone", F.array().cast("array<int>"))
    return _with_repeats(documents(spark, source_dir).select("doc_id", "text")).select(
        "doc.doc_id", lines.alias("n_lines"), F.size(gone).cast("long").alias("n_removed"), gone.alias("removed_lines")
    )
