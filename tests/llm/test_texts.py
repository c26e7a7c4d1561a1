"""Quality, personal data, licences, contamination and toxicity on made-up texts."""

from __future__ import annotations

import os
import random
import re
import sys
from pathlib import Path

sys.path.insert(0, str(Path(__file__).parent))
from texts import WORDS, documents, frame, words

from encore.llm import contamination, licenses, personal_data, quality, toxicity


def test_quality_metrics_equal_plain_python(spark):
    rows, expected = [*documents(5, 100), (900, "a # b\n\n a # b\na # b\n" * 3)], {}
    for i, text in rows:
        w, places, text = words(text), {}, text or ""
        for k in range(len(w) - 7):
            places.setdefault(tuple(w[k : k + 8]), []).append(k)
        covered = {x for at in places.values() if len(at) > 1 for k in at for x in range(k, k + 8)}
        lines = [line for line in text.split("\n") if words(line)]
        expected[i] = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
    found = quality.with_metrics(frame(spark, rows)).collect()
    assert {r.doc_id: tuple(r[m] for m in quality.METRICS) for r in found} == expected


def test_cascade_keeps_good_texts_whatever_the_order(spark):
    good = " ".join(f"{w}{i}" for i, w in enumerate(WORDS))
    rows = [(1, good), (2, "short"), (3, good.upper().replace("É", "E")), (4, " ".join(w + "###" for w in good.split())), (5, None)]
    df = frame(spark, rows)
    assert [r.doc_id for r in quality.keep_good(df).collect()] == [1]
    for order in (list(quality.RULES), list(reversed(quality.RULES))):
        assert [r.doc_id for r in df.where(quality.passes(df["text"], order)).collect()] == [1]


def luhn(number):
    digits = [int(c) * (1 + k % 2) for k, c in enumerate(reversed(number))]
    return sum(d - 9 if d > 9 else d for d in digits) % 10 == 0


def spans(text):
    """Base spans by plain regular expressions."""
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    found = [(m.start(), k, f"{name}:{m.start()}:{m.end()}") for k, (name, p, ok) in enumerate(kinds) for m in re.finditer(p, text or "") if ok(m.group())]
    return ",".join(s for _, _, s in sorted(found))


def test_personal_data_equals_plain_regular_expressions(spark):
    rng = random.Random(6)
    # Random characters, so any number or address in them is made up.
    rows = [(i, "".join(rng.choices("0123456789" * 3 + "..--  ++()@@ab_%é\n", k=rng.choice([5, 80, 200])))) for i in range(1500)]
    rows += [(2000, None), (2001, ""), (2002, "1 " * 50_000), (2003, "a" * 100_000 + "@")]
    found = personal_data.find_personal_data(frame(spark, rows)).select("doc_id", personal_data.as_text(
        personal_data.F.filter("found", lambda s: s["kind"].isin(*personal_data.BASE))).alias("spans"))
    assert {r.doc_id: r.spans for r in found.collect()} == {i: spans(text) for i, text in rows}


def test_account_numbers_need_their_checksum_and_other_numbers_a_hint(spark):
    # Published sample account numbers and a made-up social security number.
    rows = [(1, "IBAN DE89370400440532013000"), (2, "IBAN DE89370400440532013001"), (3, "ssn 123-45-6789"), (4, "part 123-45-6789")]
    found = personal_data.find_personal_data(frame(spark, rows)).collect()
    assert {r.doc_id: [s.kind for s in r.found] for r in found} == {1: ["iban"], 2: [], 3: ["ssn"], 4: []}


def test_licence_phrases_and_templates(spark):
    rows = [
        (1, "Licensed under the Apache License, Version 2.0 (the \"License\")"), (2, "Code UNDER the MIT-License; under the mit license"),
        (3, "Licensed under the Creative Commons CC BY-NC 4.0"), (4, "under the mitt license"), (5, None), (6, "Released under the terms of the MIT License."),
        (7, "Released under the rules of the MIT License."),
    ]
    found = {r.doc_id: ([(p.word, p.label) for p in r.places], {n.label for n in r.notices}) for r in licenses.scan(frame(spark, rows)).collect()}
    assert found == {
        1: ([(3, "apache-2")], {"apache-2"}), 2: ([(1, "mit"), (5, "mit")], set()), 3: ([(5, "cc-by-nc")], {"cc-by-nc"}),
        4: ([], set()), 5: ([], set()), 6: ([], {"mit"}), 7: ([], set()),
    }


def longest_match(template, words):
    """Length of the longest beginning of ``words`` that the template accepts, by a regular expression."""
    pattern = ""
    for part in re.findall(r"\[\[|\]\]|\{\{\d+\}\}|\w+", template.lower()):
        marks = {"[[": "(?:", "]]": ")?"}
        pattern += marks.get(part) or (rf"(?:\S+ ){{0,{part[2:-2]}}}" if part[0] == "{" else part + " ")
    return max((n for n in range(1, len(words) + 1) if re.fullmatch(pattern, "".join(w + " " for w in words[:n]))), default=0)


def test_templates_accept_what_regular_expressions_do(spark):
    rng = random.Random(5)
    templates = [("x", "a b [[c]] {{2}} a"), ("y", "a [[b [[c a]]]] c"), ("z", "b {{1}} [[a a]] b c"), ("w", "a b c a")]
    rows = [(i, " ".join(rng.choices("abc", k=rng.randrange(12)))) for i in range(300)]
    for r in licenses.scan(frame(spark, rows), templates).collect():
        text, expected = dict(rows)[r.doc_id].split(), set()
        for at in range(len(text)):
            lengths = {label: longest_match(template, text[at:]) for label, template in templates}
            expected |= {(at, n, label) for label, n in lengths.items() if n and n == max(lengths.values())}
        assert {(n.word, n.length, n.label) for n in r.notices} == expected


def test_whole_licences_are_told_apart(spark):
    filled = {}
    for k, (label, template) in enumerate(licenses.TEMPLATES):
        # Every optional part stands, and made-up names fill what may be replaced.
        filled[k] = label, re.sub(r"\{\{\d+\}\}", "Example", re.sub(r"\[\[|\]\]", " ", template))
    header = "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"
    filled[100], filled[101] = ("gpl-3", header), ("gpl-2", header.replace("either version 3", "either version 2"))
    found = licenses.scan(frame(spark, [(k, "Copyright Example. " + text) for k, (_, text) in filled.items()])).collect()
    assert {r.doc_id: {n.label for n in r.notices} for r in found} == {k: {label} for k, (label, _) in filled.items()}


def test_leaks_are_found_whole_or_nearly_and_nothing_else(spark):
    rng = random.Random(7)
    vocabulary = [f"term{i}" for i in range(3000)] + ["the", "of"] * 300
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([4, 20, 60])))) for i in range(60)] + [(60, None), (61, "")]
    rows, expected = [], set()
    for i in range(300):
        text = rng.choices(vocabulary, k=rng.randrange(400))
        if i % 3 == 0:
            item, leaked = rng.choice(items[:60])
            part = leaked.upper().split()
            if i % 2 and len(part) > 30:
                part[0] = part[-1] = "other"
            elif i % 5 == 0 and len(part) > 4:
                part = part[: len(part) // 2]
            if len(part) == len(leaked.split()):
                expected.add((i, item))
            at = rng.randrange(len(text) + 1)
            text[at:at] = part
        rows.append((i, " ".join(text)))
    found = contamination.find_leaks(frame(spark, [*rows, (999, None)]), frame(spark, items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected
    assert contamination.find_leaks(frame(spark, rows), frame(spark, [], "item_id long, text string")).count() == 0


def test_toxicity_is_learnt_from_labels(spark):
    rng = random.Random(8)
    ordinary = ["".join(rng.choices("aeioustnrl", k=rng.randrange(2, 9))) for _ in range(400)]
    # Made-up words stand for insults.
    insults = ["grumblefink", "snorkwaddle", "blatherskite", "muckspout"]

    def text(toxic):
        found = rng.choices(ordinary, k=rng.randrange(20, 120))
        for _ in range(3 * toxic):
            found.insert(rng.randrange(len(found)), rng.choice(insults))
        return " ".join(found)

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(1600)]
    df = frame(spark, rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(df.select("doc_id", "text"), df.where("doc_id < 1200"))
    scored = toxicity.score_toxicity(df.where("doc_id >= 1200"), model).collect()
    assert len(scored) == 400
    assert sum((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in scored) >= 370
    odd = toxicity.score_toxicity(frame(spark, [(1, None), (2, ""), (None, "x" * 100_000)]), model).collect()
    assert all(0 <= r.score <= 1 for r in odd) and len(odd) == 3
    assert toxicity.fit(df, df.where("false")).score(toxicity.pa.array(["text"]))[0] == 0.5


def test_toxicity_of_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic IS NOT NULL")
    scored = toxicity.toxicity_report(spark, folder).where("held_out").join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()
    n = {(r.toxic, r.predicted): r["count"] for r in scored}
    assert n[1, 1] / (n[1, 1] + n[1, 0]) >= 0.45
    assert n.get((0, 1), 0) / (n.get((0, 1), 0) + n[0, 0]) <= 0.04
