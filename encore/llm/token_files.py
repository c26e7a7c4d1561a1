"""Token ids in files that hold one independent zstandard frame per document.

Layout of a file: the documents' frames, a skippable frame with their ids, and the
trailing seek table of the public seekable format: per frame its compressed size,
its plain size and a checksum (the low half of XXH64 of the plain bytes).  Any
zstandard tool can read the whole file; a reader of some documents fetches the two
tables at the end, then only those documents' bytes.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.tables import documents, python_ready, saved
from encore.llm.tokenizing import encoder, with_end
from encore.llm.words import slices
from encore.session import new_work_dir

SKIPPABLE = 0x184D2A5E
SEEKABLE = 0x8F92EAB1
#: Bytes that a reader fetches at once.
READ_BYTES = 4 << 20


def file_system(uri: str):
    """The store of a folder and the folder's path in it, as any executor sees it."""
    from pyarrow import fs

    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(uri)


def checksum(plain: bytes) -> int:
    import xxhash

    return xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF


def write_frames(out: BinaryIO, docs: Iterable[tuple[int, np.ndarray]]) -> tuple[int, int]:
    """Write (document id, token ids) pairs in the order given; returns how many documents and tokens."""
    from zstandard import ZstdCompressor

    compressor, table, names, tokens = ZstdCompressor(level=1), bytearray(), [], 0
    for name, ids in docs:
        plain = ids.astype("<u4").tobytes()
        frame = compressor.compress(plain)
        out.write(frame)
        table += struct.pack("<III", len(frame), len(plain), checksum(plain))
        names.append(name)
        tokens += len(ids)
    listed = np.array(names, "<i8").tobytes()
    out.write(struct.pack("<II", SKIPPABLE - 1, len(listed)) + listed)
    table += struct.pack("<III", len(listed) + 8, 0, checksum(b""))
    out.write(struct.pack("<II", SKIPPABLE, len(table) + 9) + table + struct.pack("<IBI", len(names) + 1, 0x80, SEEKABLE))
    return len(names), tokens


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, file: BinaryIO, size: int) -> None:
        self.file = file
        file.seek(size - 9)
        frames, _, magic = struct.unpack("<IBI", file.read(9))
        if magic != SEEKABLE:
            raise ValueError("not a seekable zstandard file")
        file.seek(size - 9 - 12 * frames)
        table = np.frombuffer(file.read(12 * frames), "<u4").reshape(-1, 3)
        self.sizes, self.plain, self.sums = (table[:-1, k].astype(np.int64) for k in range(3))
        self.at = np.concatenate([[0], np.cumsum(self.sizes)])
        file.seek(int(self.at[-1]) + 8)
        self.names = np.frombuffer(file.read(8 * (frames - 1)), "<i8")

    def read(self, first: int = 0, end: int | None = None) -> Iterator[np.ndarray]:
        """Token ids of documents first, first + 1, ... in the file; raises on a wrong checksum."""
        from zstandard import ZstdDecompressor

        plain, end = ZstdDecompressor(), len(self.names) if end is None else end
        while first < end:
            to = min(end, max(first + 1, int(np.searchsorted(self.at, self.at[first] + READ_BYTES, "right")) - 1))
            self.file.seek(int(self.at[first]))
            block = memoryview(self.file.read(int(self.at[to] - self.at[first])))
            for k in range(first, to):
                a = int(self.at[k] - self.at[first])
                ids = plain.decompress(block[a : a + int(self.sizes[k])], max_output_size=int(self.plain[k])) if self.plain[k] else b""
                if checksum(ids) != self.sums[k]:
                    raise ValueError(f"document {self.names[k]} is damaged")
                yield np.frombuffer(ids, "<u4")
            first = to


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode every document and write the ids in ascending order of doc_id, one file per partition.

    Each text gets ``end_id`` after its ids; a null text counts as empty and a null
    doc_id is left out, as a file can't name it.  Returns per file: path, size,
    first_id (its lowest doc_id), n_docs, n_tokens.  A task that runs again writes
    a file of another name, and only the files listed in the result count.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, first = encoder(tokenizer).encode, []

        def encoded() -> Iterator[tuple[int, np.ndarray]]:
            for batch in slices(batches):
                ids, at = with_end(*encode(batch.column("text")), end_id)
                names = batch.column("doc_id").to_pylist()
                first.extend(names[: 1 - len(first)])
                for k, name in enumerate(names):
                    yield name, ids[at[k] : at[k + 1]]

        store, top = file_system(folder)
        store.create_dir(top, recursive=True)
        name = f"tokens-{uuid.uuid4().hex}.zst"
        with store.open_output_stream(f"{top}/{name}", compression=None) as out:
            n_docs, n_tokens = write_frames(out, encoded())
            size = out.tell()
        if n_docs:
            yield pa.RecordBatch.from_pydict(
                {"path": [name], "size": [size], "first_id": [first[0]], "n_docs": [n_docs], "n_tokens": [n_tokens]}
            )

    ordered = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return python_ready(ordered).mapInArrow(write, "path string, size long, first_id long, n_docs long, n_tokens long")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Per document of the listed files: doc_id, start (ids in all documents before it), n_tokens, ids_crc32."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = file_system(folder)
        for row in (row for batch in batches for row in batch.to_pylist()):
            with store.open_input_file(f"{top}/{row['path']}") as file:
                found = TokenFile(file, row["size"])
                sums = [zlib.crc32(ids) for ids in found.read()]
                n = found.plain // 4
                starts = row["start"] + np.cumsum(n) - n
                yield pa.RecordBatch.from_pydict({"doc_id": found.names, "start": starts, "n_tokens": n, "ids_crc32": pa.array(sums, pa.int64())})

    # One row per file: the running sum takes one small task.
    before = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    spread = placed.repartition(max(1, files.count()), "path")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents' token ids to files and describe each document from what the files hold."""
    import os

    folder = new_work_dir(spark, "token-files")
    tokenizer = os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json"
    files = saved(write_token_files(documents(spark, source_dir), folder, tokenizer, end_id=2), "token-file-list")
    return read_token_files(files, folder)
