"""Find benchmark items inside training documents.

The items are the index and every passage of every document is a query.  BM25
weights of an item's words give each item a score that no passage holding it can
miss.  As in block-max WAND, only passages with one of an item's weighty words are
looked at, and only where the best weights in a block of items could reach the
score are the items in it scored.  Hits are confirmed on shared runs of words, in
the first half of the item (its question) and in the second (its answer).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.tables import documents, python_ready
from encore.llm.words import ragged, slices, split_words, stretch_hashes

SHINGLE = 5
SIMILARITY = 0.8
K1, B = 1.2, 0.75
#: Items in one posting block, and characters of items indexed (and sent to executors) at once.
BLOCK_ITEMS = 16
INDEX_CHARS = 16_000_000

LEAK = "item_id long, overlap double, question_overlap double, answer_overlap double"


@dataclass
class ItemIndex:
    """Items by number; ``terms`` are sorted word hashes with their postings in ``first``, ``item``, ``weight``."""

    terms: np.ndarray
    first: np.ndarray
    item: np.ndarray
    weight: np.ndarray
    weighty: np.ndarray  # whether a posting is one of those an item can't do without
    least: np.ndarray  # score that a passage with the item reaches at least
    size: np.ndarray  # words in a run: five, or all of a shorter item
    shingles: list[np.ndarray]
    passage: int  # words in a passage; passages overlap by half
    names: np.ndarray


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words in order."""
    starts = np.arange(max(0, len(hashes) - size + 1))
    return stretch_hashes(hashes, starts, starts + size)


def build_index(names: np.ndarray, texts: pa.Array) -> ItemIndex | None:
    """Index the items that have words; None if none has."""
    words = split_words(texts)
    n = words.counts()
    names, length = names[n > 0], n[n > 0]
    if not len(names):
        return None
    doc = np.repeat(np.arange(len(names)), length)
    hashes = words.hashes()
    order = np.lexsort((doc, hashes))
    new = np.r_[True, (np.diff(hashes[order]) != 0) | (np.diff(doc[order]) != 0)]
    at = np.flatnonzero(new)
    count, item, term = np.diff(np.append(at, len(order))), doc[order][at], hashes[order][at]
    terms, first, holders = np.unique(term, return_index=True, return_counts=True)
    rarity = np.log(1 + (len(names) - holders + 0.5) / (holders + 0.5))
    weight = np.repeat(rarity, holders) * count * (K1 + 1) / (count + K1 * (1 - B + B * length[item] / length.mean()))
    size = np.minimum(length, SHINGLE)
    own = [shingles(part, n) for part, n in zip(np.split(hashes, np.cumsum(length)[:-1]), size.tolist(), strict=True)]
    least, weighty = np.zeros(len(names)), np.zeros(len(item), bool)
    by_item = np.argsort(item, kind="stable")
    for k, mine in enumerate(np.split(by_item, np.cumsum(np.bincount(item))[:-1])):
        mine = mine[np.argsort(-weight[mine])]
        # A passage short of a fifth of the runs lacks at most as many words.
        absent = int((1 - SIMILARITY) * len(own[k]) + 1e-9)
        least[k] = weight[mine[absent:]].sum() * (1 - 1e-9)
        rest = np.cumsum(weight[mine][::-1])[::-1]  # what this and lighter words can give
        weighty[mine[rest >= least[k]]] = True
    return ItemIndex(terms, np.append(first, len(item)), item, weight, weighty, least, size, own, 2 * int(length.max()), names)


def search(index: ItemIndex, texts: pa.Array) -> list[tuple[int, int, float, float, float]]:
    """(text, item, overlap, question overlap, answer overlap) for each item that a text holds."""
    words = split_words(texts)
    hashes = words.hashes()
    if not len(hashes):
        return []
    term = np.minimum(np.searchsorted(index.terms, hashes), len(index.terms) - 1)
    known = np.flatnonzero(index.terms[term] == hashes)
    term, half = term[known], index.passage // 2
    # Every word lies in two passages of its text, which start half a passage apart.
    doc, within = words.doc[known], (known - words.first[words.doc[known]]) // half
    slots = words.counts() // half + 2
    before = np.cumsum(slots) - slots
    late = before[doc] + within + 1
    passage, term = np.concatenate([late - 1, late]), np.concatenate([term, term])
    pairs = np.unique(passage * len(index.terms) + term)
    passage, term = np.divmod(pairs, len(index.terms))
    # Only passages with a weighty word of some item can reach that item's score.
    heavy = np.add.reduceat(index.weighty, index.first[:-1])[term] > 0
    size = np.diff(index.first)[term[heavy]]
    posting = ragged(index.first[:-1][term[heavy]], size)
    owner = np.repeat(passage[heavy], size)[index.weighty[posting]]
    wanted = np.unique(owner * len(index.names) + index.item[posting[index.weighty[posting]]])
    candidate, item = np.divmod(wanted, len(index.names))
    found, start = [], np.searchsorted(passage, candidate)
    end = np.searchsorted(passage, candidate, "right")
    block_of, best = index.item // BLOCK_ITEMS, _block_best(index)
    ceiling: dict[tuple[int, int], float] = {}
    for p, i, a, b in zip(candidate.tolist(), item.tolist(), start.tolist(), end.tolist(), strict=True):
        block = i // BLOCK_ITEMS
        if (p, block) not in ceiling:
            ceiling[p, block] = sum(best.get((t, block), 0.0) for t in term[a:b].tolist())
        if ceiling[p, block] < index.least[i]:
            continue
        postings = ragged(index.first[term[a:b]], index.first[term[a:b] + 1] - index.first[term[a:b]])
        if index.weight[postings[index.item[postings] == i]].sum() < index.least[i]:
            continue
        d = int(np.searchsorted(before, p, "right")) - 1
        first = words.first[d] + max(0, p - before[d] - 1) * half
        there = shingles(hashes[first : min(words.first[d + 1], words.first[d] + (p - before[d] + 1) * half)], int(index.size[i]))
        held = np.isin(index.shingles[i], there)
        middle = (len(held) + 1) // 2
        if held.mean() >= SIMILARITY:
            found.append((d, i, held.mean(), held[:middle].mean(), held[middle:].mean() if len(held) > 1 else held.mean()))
    top: dict[tuple[int, int], tuple] = {}
    for hit in found:
        top[hit[:2]] = max(hit, top.get(hit[:2], hit))
    return list(top.values())


def _block_best(index: ItemIndex) -> dict[tuple[int, int], float]:
    """The largest weight of each term in each block of items; built once per index."""
    if not hasattr(index, "_best"):
        best: dict[tuple[int, int], float] = {}
        term = np.repeat(np.arange(len(index.terms)), np.diff(index.first))
        for key, weight in zip(zip(term.tolist(), (index.item // BLOCK_ITEMS).tolist(), strict=True), index.weight.tolist(), strict=True):
            best[key] = max(weight, best.get(key, 0.0))
        index._best = best
    return index._best


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item (item_id, text) that it holds, with the shares found.

    A document holds an item if one passage has 80 % of the item's five-word runs,
    whatever their case.  An item of fewer than five
    words must occur whole, one without words matches nothing; null texts
    count as empty.  The benchmark is indexed in blocks of bounded size, and each
    block is searched for in all documents.
    """
    texts = items.where("text IS NOT NULL AND item_id IS NOT NULL").select(F.col("item_id").cast("long"), F.lower("text").alias("text"))
    blocks = max(1, -(-(texts.agg(F.sum(F.char_length("text"))).first()[0] or 0) // INDEX_CHARS))
    key, schema = docs.schema["doc_id"].dataType.simpleString(), [f.split()[0] for f in LEAK.split(", ")]
    found = None
    for block in range(blocks):
        part = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        index = build_index(part["item_id"].to_numpy(), part["text"].combine_chunks()) if part.num_rows else None
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def search_batches(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches) if shared.value else ():
                hits = search(shared.value, batch.column("text"))
                doc, item, *shares = (np.array(c) for c in zip(*hits, strict=True)) if hits else [np.zeros(0, int)] * 5
                columns = [pa.array(shared.value.names[item]), *(pa.array(s.astype(float)) for s in shares)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(doc)), *columns], ["doc_id", *schema])

        hits = python_ready(docs).select("doc_id", F.lower("text").alias("text")).mapInArrow(search_batches, f"doc_id {key}, {LEAK}")
        found = hits if found is None else found.unionByName(hits)
    return found


def leak_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return find_leaks(documents(spark, source_dir), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
