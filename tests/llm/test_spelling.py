"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
import re
import sys
from collections import Counter
from pathlib import Path

sys.path.insert(0, str(Path(__file__).parent))
from texts import frame

from encore.llm.spelling import neighbours, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts: list[str | None]) -> set[tuple]:
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts = Counter(run.translate(lower) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    n = {w: c for w, c in counts.items() if len(w) >= 5 and c >= 3}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if n[v] >= 2 * n[w]}

    def root(w):
        while w in form:
            w = form[w]
        return w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def test_variants_equal_comparing_all_words(spark):
    rng = random.Random(5)
    letters = "abAéÿ"
    words = ["".join(rng.choices(letters, k=rng.randrange(3, 9))) for _ in range(150)]
    words += ["aaaaaa", "aaaaa", "aaaaaaa", "Straße", "straßen", "École", "école", "q" * 300, "q" * 299 + "r"]
    texts: list[str | None] = [" ".join(rng.choices(words, weights=[1 + k % 9 for k in range(len(words))], k=200)) for _ in range(12)]
    texts += [None, "", "12 中文 -", "wxyzab " * 3 + "wxyzac " * 6 + "wxyzdc " * 12, "ecolé " * 3, f"{'q' * 300}ā{'q' * 299}r " * 4]
    docs = frame(spark, [(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    found = spelling_variants(docs).select("word", "form", "root", "n", "n_near", "form_n").collect()
    assert len(found) == len({r.word for r in found})
    assert {tuple(r) for r in found} == expected(texts)
    assert any(r.root not in (r.word, r.form) for r in found)


def test_no_words(spark):
    assert spelling_variants(frame(spark, [(1, None), (2, "a b c")])).count() == 0
    assert spelling_variants(frame(spark, [])).count() == 0


def test_neighbours_of_words_with_a_common_beginning(spark):
    words = [f"gemeinsam{a}{b}{c}" for a in "abcdef" for b in "abcdef" for c in "abcdef"]
    pairs = neighbours(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    assert len(pairs) == len(set(pairs)) == 216 * 15
    assert all(one_edit(a, b) for a, b in pairs)
