"""Groups of near-duplicate documents by HyperMinHash sketches.

A document is the set of its runs of ``shingle`` words.  Its sketch has 256 registers,
each with the leading zeros and ten mantissa bits of the smallest hash in one bucket.
Bands of six registers bring similar documents together; the share of equal
registers, corrected for chance, estimates their similarity, and whatever could
reach the threshold is confirmed on the full sets.

In a band's bucket each document meets one representative instead of all others.
Where a bucket still holds several groups after that, other representatives are
drawn, as long as a round links many.  What then remains apart in a bucket is
compared pair by pair, a block of documents against another at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.graph import components
from encore.llm.tables import documents, python_ready, saved
from encore.llm.words import Words, mix, slices, split_words, stretch_hashes

REGISTERS = 256
MANTISSA_BITS = 10
BAND_ROWS = 6
BANDS = REGISTERS // BAND_ROWS
#: Estimates this far below the threshold still go to the full check: six standard errors.
MARGIN = 0.15
#: Members of all sets in a block of documents, where each document counts for some more.
BLOCK, PER_DOCUMENT = 1 << 18, 2048


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``size`` words, joined, and where each text's begin.

    A text with fewer words has one run, the whole of it; a text without words has none.
    """
    n, hashes = words.counts(), words.hashes()
    runs = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    doc = np.repeat(np.arange(len(n)), runs)
    before = np.cumsum(runs) - runs
    starts = words.first[doc] + np.arange(len(doc)) - before[doc]
    found = stretch_hashes(hashes, starts, np.minimum(starts + size, words.first[doc + 1]))
    order = np.argsort(found)
    order = order[np.argsort(doc[order].astype(np.uint16), kind="stable")]  # slices hold fewer texts than that
    found, doc = found[order], doc[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (doc[1:] != doc[:-1])
    return found[new], np.searchsorted(doc[new], np.arange(len(n) + 1))


def sketches(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of registers per set; sets without members keep zeros."""
    n = np.diff(first)
    doc = np.repeat(np.arange(len(n)), n)
    bucket = (hashes >> np.uint64(56)).astype(np.int64)
    slot = doc * REGISTERS + bucket
    lowest = np.flatnonzero(np.r_[True, slot[1:] != slot[:-1]]) if len(slot) else slot
    rest = ((hashes[lowest] << np.uint64(8)) >> np.uint64(11)).astype(np.float64)
    mantissa, exponent = np.frexp(rest)
    value = (53 - exponent) * (1 << MANTISSA_BITS) + ((2 * mantissa - 1).clip(0) * (1 << MANTISSA_BITS)).astype(np.int64) + 1
    registers = np.zeros(len(n) * REGISTERS, np.uint16)
    registers[slot[lowest]] = value
    registers = registers.reshape(len(n), REGISTERS)
    # Empty registers take over a filled one each, by the same draws for all documents.
    filled, draws = registers.copy(), np.random.default_rng(7)
    row, column = np.nonzero((registers == 0) & (n > 0)[:, None])
    while len(row):
        value = filled[row, draws.integers(0, REGISTERS, REGISTERS)[column]]
        registers[row, column] = value
        row, column = row[value == 0], column[value == 0]
    return registers


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One key per band of six registers."""
    parts = registers[:, : BANDS * BAND_ROWS].reshape(len(registers), BANDS, BAND_ROWS).astype(np.uint64)
    keys = np.zeros(parts.shape[:2], np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for k in range(BAND_ROWS):
        keys = mix(keys + parts[:, :, k] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1))
    return keys.view(np.int64)


def estimate(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from two sketches per row, less the registers that agree by chance."""
    equal = (a == b).mean(axis=1)
    chance = 0.6796 / (1 << MANTISSA_BITS) * n_a * n_b / (n_a + n_b) ** 2.0
    return (equal - chance) / (1 - chance)


def _binary(rows: list[np.ndarray]) -> pa.Array:
    return pa.array([row.tobytes() for row in rows], pa.binary())


def _sketched(docs: DataFrame, size: int) -> DataFrame:
    """Per row: id, n (size of its set), whole (two hashes of the set), bands."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, first = shingle_sets(split_words(batch.column("text"), lower=True), size)
            n = np.diff(first)
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(h, dtype=np.uint64)]) for h in (mix(hashes), mix(hashes ^ np.uint64(0x5555)))]
            a, b = ((s[first[1:]] - s[first[:-1]]).view(np.int64) for s in sums)
            keys = band_keys(sketches(hashes, first))
            bands = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), pa.array(keys.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(n), pa.array(a), pa.array(b), bands], ["id", "n", "a", "b", "bands"])

    return docs.mapInArrow(sketch, "id long, n long, a long, b long, bands array<long>")


def _sets(docs: DataFrame, size: int) -> DataFrame:
    """Per row: id, registers and the full set, both as bytes."""

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, first = shingle_sets(split_words(batch.column("text"), lower=True), size)
            whole = [hashes[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), _binary(list(sketches(hashes, first))), _binary(whole)], ["id", "registers", "members"])

    return docs.mapInArrow(full, "id long, registers binary, members binary")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets have a similarity of at least ``percent`` / 100."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            x, y = ([np.frombuffer(v, "<u8") for v in batch.column(c).to_pylist()] for c in ("members_a", "members_b"))
            sketch = [np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in ("registers_a", "registers_b")]
            n_a, n_b = np.fromiter(map(len, x), float, len(x)), np.fromiter(map(len, y), float, len(y))
            near = estimate(*sketch, n_a, n_b) >= percent / 100 - MARGIN
            for i in np.flatnonzero(near & (100 * np.minimum(n_a, n_b) >= percent * np.maximum(n_a, n_b))):
                both = np.sort(np.concatenate([x[i], y[i]]), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep[i] = 100 * common >= percent * (len(both) - common)
            yield pa.RecordBatch.from_arrays([batch.column(c).filter(pa.array(keep)) for c in ("a", "b")], ["a", "b"])

    def side(name: str) -> DataFrame:
        return sets.select(F.col("id").alias(name), F.col("registers").alias(f"registers_{name}"), F.col("members").alias(f"members_{name}"))

    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(check, "a long, b long")


def _meetings(members: DataFrame, order: Column) -> DataFrame:
    """Each member of a bucket with the bucket's first one by ``order``, where their groups differ."""
    first = members.groupBy("key").agg(
        F.min_by(F.struct("id", "component"), order).alias("first"), F.min("component").alias("low"), F.max("component").alias("high")
    )
    first = first.where("low < high").select("key", F.col("first.id").alias("b"), F.col("first.component").alias("other"))
    return members.join(first, "key").where("component != other").select(F.col("id").alias("a"), "b").distinct()


def _found(links: DataFrame) -> DataFrame:
    """Per document linked to a smaller one: id and found, the smallest of its group."""
    return components(links).where("id != component").select("id", F.col("component").alias("found"))


def _grouped(members: DataFrame, found: DataFrame) -> DataFrame:
    """The members of buckets with their group: the one found (id, found), or their own id."""
    return members.join(found, "id", "left").select("key", "id", F.coalesce("found", "id").alias("component"))


def _tagged(sets: DataFrame) -> DataFrame:
    """Per row: id, n (size of its set) and tags, the last two bytes of each member."""

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tags = [np.frombuffer(v, "<u8").astype("<u2") for v in batch.column("members").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(map(len, tags), pa.int64()), _binary(tags)], ["id", "n", "tags"])

    return sets.select("id", "members").mapInArrow(tag, "id long, n long, tags binary")


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one cell at a time; in the input they stand together, but may span batches."""
    parts, current = [], None
    for batch in batches:
        cell = batch.column("cell").to_numpy()
        cuts = [0, *(np.flatnonzero(cell[1:] != cell[:-1]) + 1).tolist(), len(cell)]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            if start < end:
                if parts and cell[start] != current:
                    yield pa.Table.from_batches(parts)
                    parts = []
                parts.append(batch.slice(start, end - start))
                current = cell[start]
    if parts:
        yield pa.Table.from_batches(parts)


def _apart(grouped: DataFrame, tagged: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) of a bucket's members in different groups that can reach the threshold.

    The largest group of a bucket only meets the others, and it does so once for all
    buckets in which it is the largest.  Members are dealt to blocks, and each two blocks
    that have to meet make a cell.  Equal members have equal tags, so common tags are never
    fewer than common members.
    """
    members = grouped.join(tagged.select("id", (F.col("n") + PER_DOCUMENT).alias("weight")), "id")
    groups = members.groupBy("key", "component").agg(F.sum("weight").alias("weight"))
    largest = groups.groupBy("key").agg(F.max_by("component", F.struct("weight", "component")).alias("main"), F.count("*").alias("groups")).where("groups > 1")
    others = members.join(largest, "key").where("component != main")

    def blocks(rows: DataFrame, by: str, name: str) -> DataFrame:
        return rows.groupBy(by).agg(F.ceil(F.sum("weight") / BLOCK).alias(name))

    among = others.where("groups > 2").join(blocks(others, "key", "blocks"), "key").selectExpr(
        "key", "id", "component", "pmod(xxhash64(id), blocks) AS own", "explode(sequence(0L, blocks - 1)) AS met"
    ).selectExpr("xxhash64(key, least(own, met), greatest(own, met)) AS cell", "id", "component", "own <= met AS left", "own >= met AS right")

    others = others.select("main", "id", "component", "weight").distinct()
    mains = members.select(F.col("component").alias("main"), "id", "component", "weight").distinct().join(others.select("main").distinct(), "main", "left_semi")
    sizes = blocks(others, "main", "theirs").join(blocks(mains, "main", "ours"), "main")
    across = others.withColumn("left", F.lit(True)).unionByName(mains.withColumn("left", F.lit(False))).join(sizes, "main").selectExpr(
        "main", "id", "component", "left", "pmod(xxhash64(id), IF(left, theirs, ours)) AS own", "explode(sequence(0L, IF(left, ours, theirs) - 1)) AS met"
    ).selectExpr("xxhash64(main, IF(left, own, met), IF(left, met, own), 'main') AS cell", "id", "component", "left", "NOT left AS right")
    cells = among.unionByName(across)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _cells(batches):
            ids, component, left, right = (cell.column(c).to_numpy() for c in ("id", "component", "left", "right"))
            tags = [np.frombuffer(v, "<u2") for v in cell.column("tags").to_pylist()]
            n = np.fromiter(map(len, tags), np.int64, len(tags))
            used, column = np.unique(np.concatenate(tags), return_inverse=True)
            counts = np.zeros((len(ids), len(used)), np.float32)
            np.add.at(counts, (np.repeat(np.arange(len(ids)), n), column), np.float32(1))
            common = counts[left] @ (counts[right] > 0).astype(np.float32).T
            near = (100 + percent) * common.astype(np.float64) >= percent * (n[left][:, None] + n[right])
            x, y = np.nonzero(near & (component[left][:, None] != component[right]))
            a, b = ids[left][x], ids[right][y]
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    rows = cells.join(tagged.select("id", "tags"), "id").repartition("cell").sortWithinPartitions("cell")
    return rows.mapInArrow(compare, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (smallest doc_id of its group) and kept.

    Documents are linked if their sets of word runs share at least ``percent`` per cent,
    and groups are what links connect.  Texts without words, null ones included, have
    an empty set and no links.  Rows that repeat a doc_id count as copies of one
    document if their texts agree.  Rows without a doc_id are left out.
    """
    texts = python_ready(docs).where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("id"), "text")
    sketched = saved(_sketched(texts, shingle), "sketches")
    # Equal sets first: one document stands for all of them.
    whole = ["n", "a", "b"]
    classes = sketched.where("n > 0").groupBy(*whole).agg(F.min("id").alias("class"), F.min_by("bands", "id").alias("bands"))
    classes = saved(classes, "classes")
    # Smaller sets can reach the threshold only by being equal.
    least = -(-percent // (100 - percent)) if percent < 100 else 1 << 62
    keys = classes.where(F.col("n") >= least).select(F.col("class").alias("id"), F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1").select("key")
    members = saved(keys.join(shared, "key", "left_semi"), "bucket-members")
    sets = saved(_sets(texts.join(members.select("id").distinct(), "id", "left_semi"), shingle), "word-run-sets")

    # The first of each bucket meets all others.
    links = saved(_confirmed(_meetings(members.withColumn("component", F.col("id")), F.col("id")), sets, percent), "links")
    found = _found(links)
    # Few buckets hold several groups besides their first; only their documents' sets are needed from here on.
    first = members.groupBy("key").agg(F.min("id").alias("first"))
    rest = members.join(first, "key").where("id != first").select("key", "id")
    several = _grouped(rest, found).groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    members = saved(rest.join(several, "key", "left_semi"), "open-bucket-members")
    sets = saved(sets.join(members.select("id").distinct(), "id", "left_semi"), "open-word-run-sets")
    size, turn = sets.count(), 1
    linked = size
    while linked > size / 10:
        new = saved(_confirmed(_meetings(_grouped(members, found), F.xxhash64("id", "key", F.lit(turn))), sets, percent), "links")
        linked, turn = new.count(), turn + 1
        if linked:
            links = links.unionByName(new)
            found = _found(links)
    if size:
        last = saved(_confirmed(_apart(_grouped(members, found), saved(_tagged(sets), "word-run-tags"), percent), sets, percent), "last-links")
        if not last.isEmpty():
            found = _found(links.unionByName(last))

    labelled = sketched.join(classes.select(*whole, "class"), whole, "left").withColumn("class", F.coalesce("class", "id"))
    labelled = labelled.join(found.select(F.col("id").alias("class"), "found"), "class", "left")
    labelled = labelled.withColumn("class", F.coalesce("found", "class"))
    return labelled.select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("class").alias("component_id"), (F.col("id") == F.col("class")).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without those that a smaller doc_id of their group stands for; rows without doc_id stay."""
    dropped = near_duplicate_groups(docs).where("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their two-word runs."""
    return near_duplicate_groups(documents(spark, source_dir), shingle=2)
