"""Turn documents into fill-in-the-middle training texts, and back.

A text is cut at two random places between its units (words of A-Z letters, or single
other characters) into a prefix, a middle and a suffix, and the middle moves to the end.
The places are drawn as ranks among the units; an indexable skip list over the units
finds the characters at which they lie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.tables import documents, python_ready
from encore.llm.words import mix, slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: One node in so many also stands in the lane above.
FAN_OUT = 8


def unit_widths(text: str) -> np.ndarray:
    """Length in code points of each unit of a text, in order."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    letter = ((codes | 32) - np.uint32(97)) < 26
    starts = ~letter
    starts[1:] |= ~letter[:-1]
    starts[:1] = True
    return np.diff(np.flatnonzero(starts), append=len(codes))


@dataclass
class Lane:
    """One lane: how many units and characters each node spans, and where it stands in the lane below."""

    units: np.ndarray
    chars: np.ndarray
    below: np.ndarray


class SkipList:
    """Units of a text under lanes that pass over ever more of them."""

    def __init__(self, widths: np.ndarray) -> None:
        self.size = len(widths)
        nodes = np.arange(self.size)
        self.lanes = [Lane(np.ones(self.size, np.int64), widths, nodes)]
        while len(nodes) > FAN_OUT:
            raised = mix(nodes.astype(np.uint64) + np.uint64(len(self.lanes) << 40)) % np.uint64(FAN_OUT) == 0
            raised[0] = True
            below = np.flatnonzero(raised)
            nodes = nodes[below]
            self.lanes.append(Lane(np.diff(nodes, append=self.size), np.add.reduceat(self.lanes[-1].chars, below), below))

    def chars_before(self, rank: int) -> int:
        """Characters of the first ``rank`` units."""
        units = chars = node = 0
        for lane in reversed(self.lanes):
            while units < rank and units + lane.units[node] <= rank:
                units += int(lane.units[node])
                chars += int(lane.chars[node])
                node += 1
            if units == rank:
                break
            node = int(lane.below[node])
        return chars


def infill(text: str, doc_id: int, seed: int, plain_percent: int, suffix_first_percent: int) -> tuple[int, str, int | None, int | None, str]:
    """Number of units, form, characters of prefix and middle, and the new text."""
    widths = unit_widths(text)
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    first, second, plain, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or plain % 100 >= 100 - plain_percent:
        return len(widths), "plain", None, None, text
    units = SkipList(widths)
    a, b = (units.chars_before(rank) for rank in sorted((first % (units.size + 1), second % (units.size + 1))))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < suffix_first_percent:
        return units.size, "spm", a, b - a, SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle
    return units.size, "psm", a, b - a, PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Per document: doc_id, n (units), form, prefix_chars, middle_chars and output, the new text.

    ``form`` is "psm" (prefix, suffix, middle), "spm" (suffix first) or "plain" for texts
    left as they are: a share of all, empty texts, and texts that hold one of the marks.
    Draws depend on ``seed`` and doc_id alone, so a rerun gives the same texts.  Null texts
    count as empty.  Repeated rows give repeated results, and a null doc_id draws like any
    other value.  Other columns are left out.
    """

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = batch.column("doc_id").to_pylist()
            texts = batch.column("text").to_pylist()
            done = [infill(t or "", i, seed, plain_percent, suffix_first_percent) for i, t in zip(ids, texts, strict=True)]
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
            columns = [pa.array([row[k] for row in done], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    rows = python_ready(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(rearrange, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text from which ``fill_in_middle`` made ``output``."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (
        F.when(form == "psm", F.concat(F.get(parts, F.lit(1)), F.get(parts, F.lit(3)), F.get(parts, F.lit(2))))
        .when(form == "spm", F.concat(F.get(parts, F.lit(2)), F.get(parts, F.lit(3)), F.get(parts, F.lit(1))))
        .otherwise(output)
    )


def fill_in_middle_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each document was rearranged, with digests of the new text and of the one restored from it."""
    texts = fill_in_middle(documents(spark, source_dir))
    digests = [F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256")]
    return texts.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
