"""Near duplicates, repeated lines and repeated passages against plain Python."""

from __future__ import annotations

import itertools
import random
import sys
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).parent))
from texts import documents, frame, words

from encore.llm import lines, passages
from encore.llm.fm_index import PassageIndex
from encore.llm.graph import components
from encore.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups


def groups(rows, size, percent):
    sets = {}
    for i, text in rows:
        w = words((text or "").lower())
        sets[i] = {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
    parent = {i: i for i in sets}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]):
            low, high = sorted((top(a), top(b)))
            parent[high] = low
    return {i: (len(sets[i]), top(i), top(i) == i) for i in sets}


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicate_groups_equal_an_exact_join(spark, size):
    rows = documents(1)
    found = near_duplicate_groups(frame(spark, rows), shingle=size).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == groups(rows, size, 80)


def test_few_near_copies_in_a_large_family_of_pages_are_found(spark):
    rng = random.Random(6)
    # Made-up pages: one template and half of all optional words each; the last three are near copies of the three before.
    fixed, optional = [f"fixed{i}" for i in range(440)], [f"optional{i}" for i in range(480)]
    pages = [rng.sample(optional, 240) for _ in range(300)]
    pages += [page[70:] + rng.sample(sorted(set(optional) - set(page)), 70) for page in pages[-3:]]
    rows = [(i, " ".join(fixed + page)) for i, page in enumerate(pages)]
    found = near_duplicate_groups(frame(spark, rows), shingle=1).collect()
    assert {r.doc_id: r.component_id for r in found} == {**{i: i for i in range(300)}, 300: 297, 301: 298, 302: 299}


def test_dropping_near_duplicates_keeps_columns_and_rows_without_id(spark):
    rows = [(1, "a b c d e f g", 5), (2, "a b c d e f g", 6), (None, "a b c d e f g", 7), (3, None, 8)]
    left = drop_near_duplicates(frame(spark, rows, "doc_id long, text string, n long"))
    assert left.columns == ["doc_id", "text", "n"]
    assert {r.n for r in left.collect()} == {5, 7, 8}
    assert drop_near_duplicates(frame(spark, [], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (103, 101)]
    found = {r.id: r.component for r in components(frame(spark, chain, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100, 103: 100}


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[i + 1 :] == b[i + 1 :] or a[i + 1 :] == b[i:] or a[i:] == b[i + 1 :]


@pytest.mark.parametrize("paired", [2, 32])
def test_repeated_lines_equal_comparing_all_lines(spark, monkeypatch, paired):
    monkeypatch.setattr(lines, "PAIRED", paired)
    rng = random.Random(2)
    base = ["".join(rng.choices("abcdé ", k=rng.choice([18, 19, 20, 21, 40]))) for _ in range(30)]

    def changed(line):
        line = list(line)
        for _ in range(rng.choice([0, 1, 1, 2])):
            at = rng.randrange(len(line))
            line[at : at + rng.choice([0, 1])] = rng.choice(["", "a", "x"])
        return "".join(line)

    rows = [(i, "\n".join(changed(rng.choice(base)) for _ in range(rng.randrange(5)))) for i in range(250)]
    rows += [(1000 + i, f"line number {i * 7:05d} of a long series") for i in range(100)] + [(2000, None), (2001, "")]
    seen, expected = [], set()
    for i, text in rows:
        for pos, line in enumerate((text or "").split("\n")):
            if words(line):
                long = len(line) >= lines.LEAST_CHARS
                if any(line == other or long and len(other) >= lines.LEAST_CHARS and one_edit(line, other) for other in seen):
                    expected.add((i, pos))
                seen.append(line)
    assert {(r._id, r.pos) for r in lines.repeated_lines(frame(spark, rows)).collect()} == expected


def test_short_lines_go_where_they_repeat_exactly(spark):
    rows = [(1, "Menu\n\nfirst"), (2, "Menu\n\nMenus\n \n \nsecond")]
    assert {(r._id, r.pos) for r in lines.repeated_lines(frame(spark, rows)).collect()} == {(2, 0)}


def test_dropping_lines_updates_length_and_drops_emptied_texts(spark):
    line, own = "a line of some length", "another line of some length"
    rows = [(1, line, 0, "x"), (2, line + "\n" + own, 0, "x"), (3, line, 0, "x"), (4, None, 0, "x"), (5, "", 0, "x")]
    left = lines.drop_repeated_lines(frame(spark, rows, "doc_id long, text string, n_chars long, line string"))
    assert {(r.doc_id, r.text, r.n_chars) for r in left.collect()} == {(1, line, 0), (2, own, len(own)), (4, None, 0), (5, "", 0)}


def test_index_finds_the_first_place_of_every_passage():
    text = np.append(np.random.default_rng(3).integers(0, 4, 3000), 9)
    at = np.arange(len(text) - 6)
    first: dict[bytes, int] = {}
    expected = [first.setdefault(text[i : i + 6].tobytes(), i) for i in at]
    assert PassageIndex(text, 6).earliest(at, 6).tolist() == expected


@pytest.mark.parametrize("crowded, index_words", [(5_000, 500_000), (3, 2_000)])
def test_repeated_passages_equal_comparing_all_windows(spark, monkeypatch, crowded, index_words):
    monkeypatch.setattr(passages, "CROWDED", crowded)
    monkeypatch.setattr(passages, "INDEX_WORDS", index_words)
    rows, seen, expected = documents(4), set(), {}
    for i, text in rows:
        w, gone = words(text), set()
        for k in range(len(w) - 19):
            window = tuple(w[k : k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        expected[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    found = passages.drop_repeated_passages(frame(spark, rows)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found} == expected
    assert passages.drop_repeated_passages(frame(spark, [(None, "a " * 50), (None, "a " * 50)])).agg(F.sum("n_removed")).first()[0] == 0
