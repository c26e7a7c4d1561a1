"""Group spelling variants: words that differ by one letter, with the commoner one as form.

All words of a vocabulary stand in a trie, kept as a table of edges.  From every node on a
word's own path, states take one edit (another letter, or one letter less) and walk on,
one branching node per join; whichever ends at a word has found a neighbour.

A word and its neighbour are equal in their first or in their last half.  So the trie holds
each word forwards and backwards, edits begin only in the second half of either, and few
states branch out near the root, where most words would pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.tables import python_ready, saved
from encore.llm.words import LOWER, Words, ragged, slices, text_bytes

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123), 0xC3]] = True


def letter_runs(texts: pa.Array) -> Words:
    """Longest runs of A-Z, a-z and U+00C0 to U+00FF in each text; these last take the byte C3 and one more."""
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _LETTERS[data]
    inside[2:-1] |= data[:-1] == 0xC3
    begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts], stops[cuts - 1] = inside[1:-1][cuts], inside[1:-1][cuts - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    first = np.searchsorted(starts, offsets)
    return Words(data, offsets, starts, ends, np.repeat(np.arange(len(texts)), np.diff(first)), first)


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs in all texts (word, n), with A-Z in lower case; null texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            runs = letter_runs(batch.column("text"))
            runs.data = LOWER[runs.data]
            _, first, n = np.unique(runs.hashes(), return_index=True, return_counts=True)
            starts, sizes = runs.starts[first], (runs.ends - runs.starts)[first]
            bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            letters = runs.data[ragged(starts, sizes)]
            words = pa.StringArray.from_buffers(len(first), pa.py_buffer(bounds.tobytes()), pa.py_buffer(letters.tobytes()))
            yield pa.RecordBatch.from_arrays([words, pa.array(n, pa.int64())], ["word", "n"])

    return python_ready(docs).select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _node(spelling: Column, depth: Column, backwards: Column) -> Column:
    return F.xxhash64(F.substring(spelling, F.lit(1), depth), backwards)


def _letter(spelling: Column, depth: Column) -> Column:
    """The letter after the first ``depth``; empty at the end."""
    return F.substring(spelling, depth + 1, F.lit(1))


def _without(spelling: Column, depth: Column, instead: Column) -> Column:
    """The word with ``instead`` in place of the letter after the first ``depth``."""
    return F.concat(F.substring(spelling, F.lit(1), depth), instead, F.substring(spelling, depth + 2, F.length(spelling)))


def _common(a: Column, b: Column) -> Column:
    """Number of letters at the start that two different words share."""
    same = F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: x.eqNullSafe(y))
    return (F.array_position(same, F.lit(False)) - 1).cast("int")


def _walked(states: DataFrame) -> DataFrame:
    """States (word, path, edge, backwards) moved to the far end of their edge.

    An edge leads to the next node where words part, or to the end of its only word.  There
    ``found`` holds the word; other states keep a node and depth.  States that spell
    something else than their edge are gone.
    """
    depth = F.when(F.col("edge.low") != F.col("edge.high"), _common(F.col("edge.low"), F.col("edge.high")))
    moved = states.withColumn("depth", depth).where(
        F.when(F.col("depth").isNull(), F.col("path") == F.col("edge.low")).otherwise(
            F.substring("path", F.lit(1), F.col("depth")) == F.substring("edge.low", F.lit(1), F.col("depth"))
        )
    )
    node = F.when(F.col("depth").isNotNull(), _node(F.col("path"), F.col("depth"), F.col("backwards")))
    return moved.select("word", "path", "backwards", "depth", node.alias("node"))


def neighbours(words: DataFrame) -> DataFrame:
    """All pairs (a, b) of words, in both directions, that differ by one letter more, less or replaced.

    ``words`` holds distinct words.  Work and rows grow with the square of a word's length,
    and with the letters that can follow a node, but not with how many words share a node.
    """
    spellings = words.select(F.col("word").alias("spelling"), F.lit(False).alias("backwards"))
    spellings = spellings.unionByName(words.select(F.reverse("word").alias("spelling"), F.lit(True).alias("backwards")))
    length = F.length("spelling")
    places = spellings.withColumn("depth", F.explode(F.sequence(F.floor(length / 2).cast("int"), length)))
    places = places.select("*", _node(F.col("spelling"), F.col("depth"), F.col("backwards")).alias("node"))
    edges = places.groupBy("node", _letter(F.col("spelling"), F.col("depth")).alias("letter")).agg(F.min("spelling").alias("low"), F.max("spelling").alias("high"))
    nodes = edges.groupBy("node").agg(F.collect_list(F.struct("letter", "low", "high")).alias("edges")).where(F.size("edges") > 1)
    nodes = saved(nodes, "trie-nodes")

    # One edit at each node of a word's own path where other words branch off.  Of two words
    # that differ by a replaced letter, the one with the smaller letter looks for the other.
    own, after = _letter(F.col("spelling"), F.col("depth")), _letter(F.col("spelling"), F.col("depth") + 1)
    replaced = F.transform(
        F.filter("edges", lambda e: (e["letter"] > F.col("own")) & (F.col("own") != "")),
        lambda e: F.struct(e.alias("edge"), _without(F.col("spelling"), F.col("depth"), e["letter"]).alias("path")),
    )
    shorter = F.transform(
        F.filter("edges", lambda e: (e["letter"] == F.col("after")) & (F.col("own") != "") & (F.col("own") != F.col("after"))),
        lambda e: F.struct(e.alias("edge"), _without(F.col("spelling"), F.col("depth"), F.lit("")).alias("path")),
    )
    edited = places.join(nodes, "node").withColumns({"own": own, "after": after})
    edited = edited.select(F.col("spelling").alias("word"), "backwards", F.explode(F.concat(replaced, shorter)).alias("s")).select("word", "backwards", "s.*")
    levels = [saved(_walked(edited), "trie-states")]
    while not (open_states := levels[-1].where("node IS NOT NULL")).isEmpty():
        on = open_states.withColumn("letter", _letter(F.col("path"), F.col("depth"))).join(nodes, "node")
        on = on.select("word", "path", "backwards", F.explode(F.filter("edges", lambda e: e["letter"] == F.col("letter"))).alias("edge"))
        levels.append(saved(_walked(on), "trie-states"))

    found = levels[0]
    for level in levels[1:]:
        found = found.unionByName(level)
    ways = [F.when(F.col("backwards"), F.reverse(c)).otherwise(F.col(c)) for c in ("word", "path")]
    pairs = found.where("node IS NULL").select(ways[0].alias("a"), ways[1].alias("b")).distinct()
    return pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _roots(forms: DataFrame) -> DataFrame:
    """Per word with a form: the last word that its forms lead to, found by doubling the steps taken."""
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = saved(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        reached = step.select("word", "root")
        if step.where("moved").isEmpty():
            return reached


def spelling_variants(docs: DataFrame, min_letters: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """Per word of all texts: word, n, n_near (its neighbours), form, form_n and root.

    Words are runs of Latin letters with A-Z in lower case, of at least ``min_letters``
    letters and ``min_count`` occurrences.  A word's form is its commonest neighbour (ties:
    the smallest), if that occurs at least ``ratio`` times as often; else it is null.  Its
    root is where forms of forms lead, the word itself without a form.  Null and empty texts
    hold no words; repeated rows count as often as they stand; other columns are ignored.
    """
    words = saved(word_counts(docs).where((F.length("word") >= min_letters) & (F.col("n") >= min_count)), "vocabulary")
    near = neighbours(words).join(words.select(F.col("word").alias("b"), F.col("n").alias("n_b")), "b")
    best = near.groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n_b")).alias("less"), "b")).alias("best"))
    common = -F.col("best.less") >= ratio * F.col("n")
    known = saved(
        words.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(common, F.col("best.b")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n"),
        ),
        "spelling-forms",
    )
    roots = _roots(known.where("form IS NOT NULL"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
