"""Reports over whole tables and the corpus pipeline, on small tables that the tests write."""

from __future__ import annotations

import hashlib
import os
import random
import re
import sys
import time
from itertools import accumulate, combinations
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest

sys.path.insert(0, str(Path(__file__).parent))
from test_texts import spans
from texts import frame, words

import corpus_pipeline
from encore.llm import contamination, licenses, lines, near_duplicates, packing, passages, personal_data, quality, token_files

LINE = "a line that stands in several documents of this table"


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(3, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with documents and benchmark items; every address and number in them is made up."""
    rng = random.Random(11)
    item = sentence(rng, 30)
    texts = [sentence(rng, rng.randrange(30, 90)) for _ in range(40)]
    texts += [texts[0], texts[1] + " end", LINE + "\n" + texts[2][::-1], LINE + "\n" + texts[3][::-1]]
    texts += [sentence(rng, 40) + " " + item + " " + sentence(rng, 40), "short text", None, "", "again " * 50]
    texts += [sentence(rng, 30) + " write to a.b@example.org or +49 (30) 1234-5678, host 10.0.0.1, under the MIT license; cc by-nc"]
    rows = list(enumerate(texts))
    folder = str(tmp_path_factory.mktemp("tables"))
    frame(spark, rows).write.parquet(f"{folder}/documents.parquet")
    frame(spark, [(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, rows


def test_quality_report(spark, tables):
    folder, rows = tables
    found = {r.doc_id: r for r in quality.quality_report(spark, folder).collect()}
    assert set(found) == {i for i, _ in rows}
    for i, text in rows:
        failed = len(words(text)) < 20 or text.startswith("again")
        assert found[i].n_words == len(words(text)) and found[i].base_failed == failed
        assert found[i].kept == (not failed)


def test_personal_data_report(spark, tables):
    folder, rows = tables
    for r in personal_data.personal_data_report(spark, folder).collect():
        base = spans(dict(rows)[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(base.encode()).hexdigest() and r.spans == base
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [base.count(k) for k in ("email", "ip", "card", "phone")]


def test_licence_report(spark, tables):
    folder, rows = tables
    found = {r.doc_id: r for r in licenses.license_report(spark, folder).collect()}
    last, text = rows[-1]
    at = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
    assert (found[last].n_words, found[last].n_base) == (len(at), 2)
    assert (found[last].first_word, found[last].last_word) == (at.index("under"), at.index("cc"))
    assert found[last].base_labels == "cc-by-nc,mit" and found[last].score >= 0.5
    assert all(r.n_base == 0 and r.first_word is None and r.labels == "" and r.score == 0 for i, r in found.items() if i != last)


def test_repeated_line_report(spark, tables):
    folder, rows = tables
    found = {r.doc_id: (r.n_lines, r.n_removed, r.removed_lines) for r in lines.repeated_line_report(spark, folder).collect()}
    seen, expected = set(), {}
    for i, text in rows:
        own = [] if text is None else text.split("\n")
        gone = [k for k, line in enumerate(own) if line in seen and words(line)]
        seen.update(own)
        expected[i] = (len(own), len(gone), gone)
    assert found == expected


def test_near_duplicate_report(spark, tables):
    folder, rows = tables
    sets = {}
    for i, text in rows:
        w = [word.translate({c: c + 32 for c in range(65, 91)}) for word in words(text)]
        sets[i] = {tuple(w[k : k + 2]) for k in range(max(1, len(w) - 1))} if w else set()
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicate_report(spark, folder).collect()}
    assert found == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_repeated_passage_report(spark, tables):
    folder, rows = tables
    seen, expected = set(), {}
    for i, text in rows:
        w, gone = words(text), set()
        for k in range(len(w) - 19):
            window = tuple(w[k : k + 20])
            gone |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        left = " ".join(word for k, word in enumerate(w) if k not in gone)
        expected[i] = (len(w), len(gone), hashlib.sha256(left.encode()).hexdigest())
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in passages.repeated_passage_report(spark, folder).collect()} == expected


def test_leak_report_names_the_one_document_with_an_item(spark, tables):
    folder, _ = tables
    assert {r.doc_id for r in contamination.leak_report(spark, folder).collect()} == {44}


def token_ids(rows, name):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("needs TOKENIZER_DIR")
    tokenizer = pytest.importorskip("tokenizers").Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{name}.json")
    return {i: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4") for i, text in rows}


def test_token_file_report(spark, tables):
    folder, rows = tables
    ids = token_ids(rows, "byte_bpe_50k")
    starts = dict(zip(sorted(ids), accumulate([0, *(len(ids[i]) for i in sorted(ids))])))
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.token_file_report(spark, folder).collect()}
    assert found == {i: (starts[i], len(own), crc32(own.tobytes())) for i, own in ids.items()}


def test_packing_report(spark, tables):
    folder, rows = tables
    ids, at, filled = token_ids(rows, "word_bpe_49k"), {}, {}
    for r in sorted(packing.packing_report(spark, folder).collect(), key=lambda r: (r.doc_id, r.start)):
        assert r.start == at.get(r.doc_id, 0) and r.doc_tokens == len(ids[r.doc_id])
        at[r.doc_id] = r.start + r.length
        assert r.ids_crc32 == crc32(ids[r.doc_id][r.start : at[r.doc_id]].tobytes())
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert at == {i: len(own) for i, own in ids.items()}
    for pieces in filled.values():
        ends = list(accumulate(length for _, length in sorted(pieces)))
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 4096


def test_pipeline_packs_what_all_stages_keep(spark, tables):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("needs TOKENIZER_DIR")
    folder, rows = tables
    packed = {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()}
    # Dropped: a copy, a near copy, the document with a benchmark item, and five that are too short or repeat themselves.
    n = len(rows)
    assert packed == set(range(n)) - {40, 41, 44, 45, 46, 47, 48}


def test_columns_with_the_names_that_operators_use_stay(spark):
    extra = ["_id", "_digest", "_gone", "gone", "doc", "_words", "words", "pos", "h"]
    text = "one line that is long enough\nand another line that is long"
    rows = [(1, text, *extra), (1, text, *extra), (2, text + "\nnew words in a line of its own", *extra)]
    docs = frame(spark, rows, "doc_id long, text string, " + ", ".join(f"{c} string" for c in extra))
    left = lines.drop_repeated_lines(docs)
    assert left.columns == docs.columns
    assert sorted(left.collect()) == [(1, text, *extra), (1, text, *extra), (2, "new words in a line of its own", *extra)]
    measured = quality.with_metrics(docs).collect()
    assert len(measured) == 3 and all([r[c] for c in extra] == extra and r.n_words >= 12 for r in measured)
    assert all([r[c] for c in extra] == extra for r in personal_data.find_personal_data(docs).collect())


def test_time_for_many_addresses_in_one_text_grows_in_proportion(spark):
    def seconds(n):
        # Made-up addresses.
        docs = frame(spark, [(1, "".join(f"ip 10.0.{i % 256}.{i // 256 % 256} " for i in range(n)))])
        began = time.perf_counter()
        assert len(personal_data.find_personal_data(docs).first().found) == n
        return time.perf_counter() - began

    seconds(100)
    assert seconds(50_000) < 25 * max(seconds(5_000), 0.5)
