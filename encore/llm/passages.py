"""Remove passages of twenty or more words that occurred earlier in the collection.

Searching every document in an index of all others would grow with the square of
the collection.  So windows of twenty words are dealt to shards by their content:
each goes with the smallest hash of a six-word run in it, its anchor.  Equal windows
have equal anchors, and neighbouring windows mostly share theirs, so a document falls
into stretches of some 27 words.

Stretches whose anchor occurs once hold nothing that repeats.  Of equal stretches all
but the first are repeats.  What is left, different stretches with a common anchor, is
put into a compressed full-text index per shard, and backward search finds each
window's earliest place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.fm_index import PassageIndex
from encore.llm.tables import documents, python_ready, saved
from encore.llm.words import Words, mix, ragged, slices, split_words, stretch_hashes

WINDOW = 20
ANCHOR = 6
#: Words in one index; more are split over several, an anchor's stretches staying together.
INDEX_WORDS = 500_000
#: Stretches under one anchor beyond which its windows are dealt out one by one.
CROWDED = 5_000

STRETCH = "anchor long, content long, id long, start int, length int, again boolean"


def stretches(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first word and number of words of each run of windows around one anchor, the first where hashes tie."""
    n = len(hashes) - WINDOW + 1
    if n < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    place = np.arange(len(hashes) - ANCHOR + 1)
    runs = least = stretch_hashes(hashes, place, place + ANCHOR)
    width, wanted = 1, WINDOW - ANCHOR + 1
    while width < wanted:
        step = min(width, wanted - width)
        left = least[:-step] <= least[step:]
        place, width = np.where(left, place[:-step], place[step:]), width + step
        least = runs[place]
    window = np.flatnonzero(words.doc[:n] == words.doc[WINDOW - 1 :])
    if not len(window):
        return np.zeros(0, np.uint64), window, window
    # The place tells an anchor from its own repetition in the same text.
    place = place[window]
    new = np.r_[True, (place[1:] != place[:-1]) | (words.doc[window[1:]] != words.doc[window[:-1]])]
    first = np.flatnonzero(new)
    return least[window[first]], window[first], np.diff(np.append(first, len(window))) + WINDOW - 1


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of all texts; of equal ones in a slice, all but the first are marked as seen again."""
    for batch in slices(batches):
        words = split_words(batch.column("text"))
        hashes = words.hashes()
        anchor, begin, length = stretches(words, hashes)
        content = stretch_hashes(hashes, begin, begin + length).view(np.int64)
        doc = words.doc[begin]
        ids, start = batch.column("id").to_numpy()[doc], begin - words.first[doc]
        order = np.lexsort((start, ids, content))
        again = np.zeros(len(order), bool)
        again[order[1:]] = content[order[1:]] == content[order[:-1]]
        # Those need no comparing, so any key will do that spreads them.
        key = np.where(again, mix(ids.astype(np.uint64)), anchor).view(np.int64)
        columns = [key, content, ids, start.astype(np.int32), length.astype(np.int32), again]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [f.split()[0] for f in STRETCH.split(", ")])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From stretches ordered by anchor, content and place: those that repeat an earlier one (with a null anchor), and
    the first of each content where an anchor has several."""
    anchor_, content_, opener_ = None, None, (0, 0)  # where the last batch ended
    alone = None  # the only content of the last anchor so far
    for batch in batches:
        again = batch.column("again").to_numpy(zero_copy_only=False)
        rows = batch.filter(pa.array(~again))
        anchor, content, ids, start, length = (rows.column(k).to_numpy() for k in range(5))
        out = [(None, *(batch.column(k).filter(pa.array(again)) for k in (2, 3, 4)))]
        if len(anchor):
            group = np.r_[anchor[0] != anchor_, anchor[1:] != anchor[:-1]]
            class_ = group | np.r_[content[0] != content_, content[1:] != content[:-1]]
            opener = np.maximum.accumulate(np.where(class_, np.arange(len(class_)), -1))
            inside = opener >= 0
            later = (ids != np.where(inside, ids[opener], opener_[0])) | (start != np.where(inside, start[opener], opener_[1]))
            number = np.cumsum(group)
            several = np.bincount(number, weights=class_ & ~group) > 0
            if alone is not None and several[0]:
                out.append((np.array([anchor_]), *(np.array([x]) for x in alone)))
            searched = class_ & (~group | several[number])
            out += [(None, ids[later], start[later], length[later]), (anchor[searched], ids[searched], start[searched], length[searched])]
            if group.any():
                k = int(np.flatnonzero(group)[-1])
                alone = None if several[number[-1]] else (ids[k], start[k], length[k])
            elif several[0]:
                alone = None
            anchor_, content_ = anchor[-1], content[-1]
            opener_ = (ids[opener[-1]], start[opener[-1]]) if opener[-1] >= 0 else opener_
        for key, *place in out:
            if len(place[0]):
                place = [pa.array(c, kind) for c, kind in zip(place, (pa.int64(), pa.int32(), pa.int32()), strict=True)]
                key = pa.nulls(len(place[0]), pa.int64()) if key is None else pa.array(key, pa.int64())
                yield pa.RecordBatch.from_arrays([key, *place], ["anchor", "id", "start", "length"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of the stretches to be searched, as 32-bit hashes.  A crowded anchor's windows go out one by one."""
    for batch in slices(batches):
        words = split_words(batch.column("text"))
        hashes = words.hashes()
        wanted = batch.column("wanted")
        doc = np.repeat(np.arange(batch.num_rows), wanted.value_lengths().to_numpy())
        start, length, anchor, crowded = (c.to_numpy(zero_copy_only=False) for c in wanted.flatten().flatten())
        windows = np.where(crowded, length - WINDOW + 1, 1)
        at = ragged(start.astype(np.int64), windows)
        doc, anchor, crowded = (np.repeat(c, windows) for c in (doc, anchor, crowded))
        size = np.where(crowded, WINDOW, np.repeat(length, windows))
        begin = words.first[doc] + at
        whole = begin + size <= words.first[doc + 1]  # fails only where rows with one doc_id differ
        doc, anchor, crowded, size, begin, at = (c[whole] for c in (doc, anchor, crowded, size, begin, at))
        key = np.where(crowded, stretch_hashes(hashes, begin, begin + size).view(np.int64), anchor)
        short = hashes.astype("<u4").tobytes()
        cut = pa.array([short[4 * a : 4 * b] for a, b in zip(begin.tolist(), (begin + size).tolist(), strict=True)], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(key), batch.column("id").take(pa.array(doc)), pa.array(at.astype(np.int32)), cut], ["anchor", "id", "start", "words"])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index the stretches of some anchors at a time and report windows that have an earlier place."""

    def indexed(rows: pa.Table) -> pa.RecordBatch:
        size = pa.compute.binary_length(rows["words"]).to_numpy().astype(np.int64) // 4
        first = np.cumsum(size + 1) - size - 1
        text = np.full(int((size + 1).sum()), 1 << 32, np.int64)  # a mark after each stretch
        text[ragged(first, size)] = np.frombuffer(b"".join(rows["words"].to_pylist()), "<u4")
        row = np.repeat(np.arange(len(size)), size - WINDOW + 1)
        window = ragged(first, size - WINDOW + 1)
        earliest = PassageIndex(text, WINDOW).earliest(window, WINDOW)
        ids, start = rows["id"].to_numpy(), rows["start"].to_numpy()
        there = np.searchsorted(first, earliest, "right") - 1
        place = start[row] + window - first[row]
        repeats = (ids[there] != ids[row]) | (start[there] + earliest - first[there] != place)
        ids, place = ids[row][repeats], place[repeats]
        new = np.r_[True, (ids[1:] != ids[:-1]) | (place[1:] != place[:-1] + 1)][: len(ids)]
        begin = np.flatnonzero(new)
        length = np.diff(np.append(begin, len(ids))) + WINDOW - 1
        return pa.RecordBatch.from_arrays([pa.array(ids[begin]), pa.array(place[begin], pa.int32()), pa.array(length, pa.int32())], ["id", "start", "length"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.column("words").nbytes for b in held) > 4 * INDEX_WORDS:
            rows = pa.Table.from_batches(held)
            anchor = rows["anchor"].to_numpy()
            ready = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on
            if ready:
                yield indexed(rows.slice(0, ready))
            held = rows.slice(ready).combine_chunks().to_batches()
    if held and sum(b.num_rows for b in held):
        yield indexed(pa.Table.from_batches(held))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Parts (id, start, length, in words) of documents (id, text) whose every window of twenty words occurred earlier."""
    cut = docs.mapInArrow(_cut, STRETCH).repartition("anchor").sortWithinPartitions("anchor", "content", "id", "start")
    compared = saved(cut.mapInArrow(_compare, "anchor long, id long, start int, length int"), "compared-stretches")
    searched = compared.where("anchor IS NOT NULL")
    crowded = searched.groupBy("anchor").count().where(F.col("count") > CROWDED).select("anchor", F.lit(True).alias("crowded"))
    wanted = searched.join(crowded, "anchor", "left").groupBy("id").agg(
        F.collect_list(F.struct("start", "length", "anchor", F.coalesce("crowded", F.lit(False)).alias("crowded"))).alias("wanted")
    )
    parts = docs.join(wanted, "id").select("id", "text", "wanted").mapInArrow(_extract, "anchor long, id long, start int, words binary")
    parts = parts.repartition("anchor").sortWithinPartitions("anchor", "id", "start")
    found = parts.mapInArrow(_search, "id long, start int, length int")
    return compared.where("anchor IS NULL").drop("anchor").unionByName(found)


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the given parts, their words joined by one space."""
    for batch in slices(batches):
        words = split_words(batch.column("text"))
        parts = batch.column("parts")
        doc = np.repeat(np.arange(batch.num_rows), pa.compute.fill_null(parts.value_lengths(), 0).to_numpy())
        start, length = (c.to_numpy(zero_copy_only=False) for c in parts.flatten().flatten())
        begin = np.minimum(words.first[doc] + start, words.first[doc + 1])
        change = np.bincount(begin, minlength=len(words.doc) + 1) - np.bincount(
            np.minimum(begin + length, words.first[doc + 1]), minlength=len(words.doc) + 1
        )
        stays = np.cumsum(change)[: len(words.doc)] == 0
        size = (words.ends - words.starts)[stays] + 1
        text = np.append(words.data, np.uint8(32))[ragged(words.starts[stays], size)]
        text[np.cumsum(size) - 1] = 32
        left = np.searchsorted(np.flatnonzero(stays), words.first)
        at, raw = np.concatenate([[0], np.cumsum(size)])[left], text.tobytes()
        texts = [raw[a : max(a, b - 1)] for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
        n = words.counts()
        columns = [batch.column("doc_id"), pa.array(n), pa.array(n - np.diff(left)), pa.array(texts, pa.binary()).cast(pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "text"])


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, n_removed, and text, the words left joined by one space.

    A word goes if some window of twenty consecutive words around it also starts
    earlier: in a document of smaller doc_id, or further up in the same one.  Windows
    are judged on the texts as given.  Null texts count as empty.  Rows without a
    doc_id lose nothing; rows that share one are taken for copies of one document.
    """
    texts = python_ready(docs).select(F.col("doc_id").cast("long").alias("id"), "text")
    parts = repeated_passages(texts.where("id IS NOT NULL"))
    parts = parts.groupBy("id").agg(F.collect_list(F.struct("start", "length")).alias("parts"))
    return texts.join(parts, "id", "left").select(F.col("id").alias("doc_id"), "text", "parts").mapInArrow(
        _without, "doc_id long, n_words long, n_removed long, text string"
    )


def repeated_passage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: words, words removed as repeats, and a digest of the words left."""
    return drop_repeated_passages(documents(spark, source_dir)).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
