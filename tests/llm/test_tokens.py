"""Token ids, their files and packed sequences against the tokenizers library."""

from __future__ import annotations

import io
import os
import random
import sys
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

sys.path.insert(0, str(Path(__file__).parent))
from texts import documents, frame

from encore.llm.packing import pack
from encore.llm.token_files import TokenFile, read_token_files, write_frames, write_token_files
from encore.llm.tokenizing import PieceEncoder
from encore.session import new_work_dir

FOLDER = os.environ["TOKENIZER_DIR"]


def expected_ids(rows, file):
    tokenizer = Tokenizer.from_file(f"{FOLDER}/{file}")
    return {i: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4") for i, text in rows}


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_same_ids_as_whole_texts(file):
    rng = random.Random(9)
    parts = ["a", "B", "é", " ", "  ", "\n", "\t", "　", "́", "Σ", "'s", "1", "<|endoftext|>", ".", "\x85", "\r\n", "中", "😀", " the", "İ"]
    texts = ["".join(rng.choices(parts, k=rng.choice([0, 1, 5, 40]))) for _ in range(5000)] + [None]
    coder = PieceEncoder(f"{FOLDER}/{file}")
    ids, at = coder.encode(pa.array(texts))
    whole = coder.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:], strict=True)] == [e.ids for e in whole]


def test_files_are_read_by_document_and_damage_is_noticed():
    docs = [(k * 3, np.arange(k * 100, dtype="<u4")) for k in range(20)]
    out = io.BytesIO()
    write_frames(out, docs)
    found = TokenFile(out, out.tell())
    assert found.names.tolist() == [name for name, _ in docs]
    assert [ids.tolist() for ids in found.read(5, 7)] == [docs[5][1].tolist(), docs[6][1].tolist()]
    raw = bytearray(out.getvalue())
    raw[int(found.at[6]) - 2] ^= 1
    with pytest.raises(Exception):
        list(TokenFile(io.BytesIO(raw), len(raw)).read(5, 6))


def test_token_files_hold_all_documents_in_order(spark):
    rows = documents(10)
    folder = new_work_dir(spark, "token-test")
    files = write_token_files(frame(spark, [*rows, (None, "left out")]), folder, f"{FOLDER}/byte_bpe_50k.json", 2).cache()
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in read_token_files(files, folder).collect()}
    ids, start, expected = expected_ids(rows, "byte_bpe_50k.json"), 0, {}
    for i in sorted(ids):
        expected[i] = (start, len(ids[i]), zlib.crc32(ids[i]))
        start += len(ids[i])
    assert found == expected


def test_packed_pieces_cover_every_document_once(spark):
    rows = documents(11)
    ids, by_doc, by_sequence = expected_ids(rows, "word_bpe_49k.json"), defaultdict(list), defaultdict(list)
    for r in pack(frame(spark, rows), f"{FOLDER}/word_bpe_49k.json", 2).collect():
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, own in ids.items():
        at = 0
        for r in sorted(by_doc[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(own), zlib.crc32(own[at : at + r.length]))
            at += r.length
        assert at == len(own)
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 4096
    assert len(by_sequence) <= sum(map(len, ids.values())) // 4096 + 2
    assert pack(frame(spark, []), f"{FOLDER}/word_bpe_49k.json", 2).count() == 0
