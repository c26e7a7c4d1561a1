"""Pack token ids of documents into training sequences of bounded length.

Each partition keeps a fixed number of open windows.  A document goes where it
leaves the least room; if it fits nowhere, the fullest window is closed and a new
one opened.  What is still open at the end of a partition is merged with other
partitions' leftovers.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.tables import documents, python_ready, saved
from encore.llm.tokenizing import encoder, with_end
from encore.llm.words import slices

LENGTH = 4096
OPEN_WINDOWS = 64
#: A closing window with more room than this part of its length is filled up with the start of the next document.
MOST_PADDING = 1 / 64
#: Partitions whose leftovers are merged in one task: at most so many times OPEN_WINDOWS sequences.
MERGED_PARTITIONS = 64

PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class OpenWindows:
    """Best-fit placement over at most ``limit`` open windows."""

    def __init__(self, length: int, limit: int) -> None:
        self.length, self.limit, self.opened = length, limit, 0
        self.room: list[tuple[int, int]] = []  # (room left, window), least room first

    def place(self, size: int) -> tuple[int, int]:
        """Window and offset of the next ``size`` tokens."""
        k = bisect_left(self.room, (size, -1))
        if k < len(self.room):
            room, window = self.room.pop(k)
        else:
            if len(self.room) == self.limit:
                self.room.pop(0)
            room, window, self.opened = self.length, self.opened, self.opened + 1
        if room > size:
            insort(self.room, (room - size, window))
        return window, self.length - room

    def gap(self, size: int) -> int:
        """Room in the window that would be closed to place ``size`` tokens; 0 if none would."""
        return self.room[0][0] if len(self.room) == self.limit and self.room[-1][0] < size else 0


def pack_sizes(size: int, windows: OpenWindows, most_padding: int) -> Iterator[tuple[int, int, int, int]]:
    """Pieces (start, length, window, offset) of one document."""
    start = 0
    while size - start >= windows.length:
        yield start, windows.length, windows.opened, 0
        windows.opened += 1
        start += windows.length
    gap = windows.gap(size - start)
    if gap > most_padding:
        yield start, gap, *windows.place(gap)
        start += gap
    if start < size:
        yield start, size - start, *windows.place(size - start)


def pack(docs: DataFrame, tokenizer: str, end_id: int, length: int = LENGTH) -> DataFrame:
    """Where each piece of each document lies: its sequence, the offset there, and a checksum of its ids.

    A null text counts as empty and gives one piece with ``end_id`` alone; rows
    with the same or no doc_id are packed one by one like any others.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        partition = TaskContext.get().partitionId()
        windows, encode = OpenWindows(length, OPEN_WINDOWS), encoder(tokenizer).encode
        for batch in slices(batches):
            ids, at = with_end(*encode(batch.column("text")), end_id)
            rows = []
            for k, name in enumerate(batch.column("doc_id").to_pylist()):
                a, size = int(at[k]), int(at[k + 1] - at[k])
                for start, n, window, offset in pack_sizes(size, windows, int(MOST_PADDING * length)):
                    rows.append((name, start, n, zlib.crc32(ids[a + start : a + start + n]), size, window, offset))
            yield _batch(rows, partition << 32, [partition] * len(rows), [False] * len(rows))
        left = [window for _, window in windows.room]
        yield _batch([(None, 0, 0, 0, 0, window, 0) for window in left], partition << 32, [partition] * len(left), [True] * len(left))

    def _batch(rows: list[tuple], first: int, partition: list[int], is_open: list[bool]) -> pa.RecordBatch:
        columns = [pa.array(column, pa.int64()) for column in zip(*rows, strict=True)] or [pa.array([], pa.int64())] * 7
        columns[5] = pa.array(np.asarray(columns[5]) + first)
        names = [field.split()[0] for field in PIECE.split(", ")]
        return pa.RecordBatch.from_arrays([*columns, pa.array(partition, pa.int64()), pa.array(is_open, pa.bool_())], [*names, "partition", "open"])

    def merge(leftovers: pa.Table) -> pa.Table:
        """Place the pieces of open windows anew, longest first."""
        order = np.argsort(-leftovers["length"].to_numpy(), kind="stable")
        leftovers = leftovers.take(pa.array(order))
        windows = OpenWindows(length, len(order) + 1)
        placed = [windows.place(size) for size in leftovers["length"].to_pylist()]
        first = (1 << 62) + (leftovers["group"][0].as_py() << 32)
        sequence, offset = pa.array([first + w for w, _ in placed], pa.int64()), pa.array([o for _, o in placed], pa.int64())
        return leftovers.select(range(5)).append_column("sequence_id", sequence).append_column("offset", offset)

    pieces = saved(python_ready(docs).select("doc_id", "text").mapInArrow(pack_partition, PIECE + ", partition long, open boolean"), "pieces")
    left = pieces.where("open").select("sequence_id")
    closed = pieces.where("NOT open").drop("open")
    group = F.floor(F.col("partition") / MERGED_PARTITIONS).alias("group")
    merged = closed.join(left, "sequence_id", "left_semi").select(*[c for c in closed.columns if c != "partition"], group)
    columns = [field.split()[0] for field in PIECE.split(", ")]
    return (
        closed.join(left, "sequence_id", "left_anti").select(columns)
        .unionByName(merged.groupBy("group").applyInArrow(merge, PIECE))
    )


def packing_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens."""
    import os

    return pack(documents(spark, source_dir), os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json", end_id=2)
