"""Find licence notices in texts: set phrases, and templates with optional and replaceable parts.

A template is plain wording with markup: ``[[words]]`` may be left out,
``{{n}}`` stands for up to n words of any kind.  It is compiled into an automaton
over words; a text is accepted where all mandatory words follow in order.  Where
several templates accept the words from one place on, the longest match counts, so
a licence isn't taken for a shorter one that begins alike.

Words are runs of digits, letters a-z and characters beyond ASCII, after A-Z are
lower-cased.  A null text counts as empty.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from encore.llm.license_templates import TEMPLATES
from encore.llm.tables import documents, python_ready
from encore.llm.words import NOT_ALPHANUMERIC, Words, slices, split_words

#: Phrases that name a licence wherever their words stand in a row.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

MATCHES = "n_words long, places array<struct<word:long,label:string>>, notices array<struct<word:long,length:long,label:string>>"


def word_hash(word: str) -> int:
    return int(split_words(pa.array([word]), NOT_ALPHANUMERIC, lower=True).hashes()[0])


class Automaton:
    """States are positions in the template; ``skips`` lead over parts that may be absent."""

    def __init__(self, template: str) -> None:
        self.words: list[int | None] = []  # None takes any word
        self.skips: dict[int, set[int]] = {}
        opened: list[int] = []
        for part in re.findall(r"\[\[|\]\]|\{\{\d+\}\}|\w+", template):
            if part == "[[":
                opened.append(len(self.words))
            elif part == "]]":
                self.skips.setdefault(opened.pop(), set()).add(len(self.words))
            elif part.startswith("{"):
                for _ in range(int(part[2:-2])):
                    self.skips.setdefault(len(self.words), set()).add(len(self.words) + 1)
                    self.words.append(None)
            else:
                self.words.append(word_hash(part))
        #: The words before the first part that may be absent or replaced.
        self.lead = self.words[: min([*self.skips, len(self.words)])]
        if not self.lead:
            raise ValueError(f"a template must begin with a word that has to stand: {template!r}")

    def _closure(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for to in self.skips.get(todo.pop(), ()):
                if to not in states:
                    states.add(to)
                    todo.append(to)
        return states

    def match(self, words: np.ndarray) -> int:
        """Length of the longest accepted beginning of ``words``, 0 if there is none."""
        states, best = self._closure({0}), 0
        for k, word in enumerate(words[: len(self.words)].tolist()):
            states = self._closure({s + 1 for s in states if s < len(self.words) and self.words[s] in (None, word)})
            if not states:
                break
            if len(self.words) in states:
                best = k + 1
        return best


def _standing(words: Words, hashes: np.ndarray, phrase: list[int]) -> list[int]:
    """Where the words of ``phrase`` stand in a row within one text."""
    at = np.flatnonzero(hashes == np.uint64(phrase[0]))
    at = at[at + len(phrase) <= words.first[words.doc[at] + 1]]
    for k, word in enumerate(phrase[1:], 1):
        at = at[hashes[at + k] == np.uint64(word)]
    return at.tolist()


def scan(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Per row: doc_id, n_words, places (start and label of each phrase) and notices (start, length and label of each template match)."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = [([word_hash(w) for w in phrase.split()], label) for phrase, label in phrases.items()]
        automata = [(Automaton(template), label) for label, template in templates]
        for batch in slices(batches):
            words = split_words(batch.column("text"), NOT_ALPHANUMERIC, lower=True)
            hashes, first = words.hashes(), words.first
            places: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            notices: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for phrase, label in wanted:
                for i in _standing(words, hashes, phrase):
                    places[words.doc[i]].append({"word": i - int(first[words.doc[i]]), "label": label})
            longest: dict[int, tuple[int, set[str]]] = {}
            for automaton, label in automata:
                for i in _standing(words, hashes, automaton.lead):
                    length = automaton.match(hashes[i : first[words.doc[i] + 1]])
                    best, labels = longest.get(i, (1, set()))
                    if length >= best:
                        longest[i] = length, {label} | (labels if length == best else set())
            for i, (length, labels) in sorted(longest.items()):
                doc = words.doc[i]
                notices[doc] += [{"word": i - int(first[doc]), "length": length, "label": label} for label in sorted(labels)]
            kind = dict(zip(("places", "notices"), (pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())])), pa.list_(pa.struct([("word", pa.int64()), ("length", pa.int64()), ("label", pa.string())]))), strict=True))
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id"), "n_words": words.counts(), "places": pa.array(places, kind["places"]), "notices": pa.array(notices, kind["notices"])}
            )

    return python_ready(docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text")).mapInArrow(scan_batches, "doc_id long, " + MATCHES)


def license_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: set phrases found, all licence labels, and a score.

    The score is 1 where a whole notice was recognised, 0.5 where only a phrase was, else 0.
    """
    return scan(documents(spark, source_dir)).selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(places) AS LONG) AS n_base",
        "array_min(places.word) AS first_word",
        "array_max(places.word) AS last_word",
        "array_join(array_sort(array_distinct(places.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(concat(places.label, notices.label))), ',') AS labels",
        "CASE WHEN size(notices) > 0 THEN 1D WHEN size(places) > 0 THEN 0.5D ELSE 0D END AS score",
    )
