"""Score texts for toxicity by how well two zstandard dictionaries compress them.

One dictionary is trained on passages of ordinary texts, the other on passages of toxic
ones, cut down to the words that set them apart.  A window of text that gets shorter with
both than with the ordinary one alone has toxic wording, or wording that shares long
stretches with it.  A logistic curve
over a document's windows, fitted on texts that trained neither dictionary, turns
the differences into a score.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.tables import documents, python_ready
from encore.llm.words import LOWER, slices, split_words

#: The most labelled texts used to fit a model.
TRAINING_ROWS = 4000
WINDOW = 16
ORDINARY_BYTES, TOXIC_BYTES = 32 << 10, 2 << 10
#: Words are grouped by so many first letters, so that inflected forms count together.
STEM = 5
LEVEL = 6
#: Only matches of so many bytes count: shorter ones are parts that all words share.
LEAST_MATCH = 6


def _words(text: str) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text.lower())


def _telling_stems(toxic: list[list[str]], ordinary: list[list[str]]) -> set[str]:
    """First letters of words that are far commoner in toxic texts.

    A stem counts once for each pair of neighbours, so that copies of one text
    don't make its words look common.
    """

    def places(texts: list[list[str]]) -> dict[str, set]:
        found = defaultdict(set)
        for words in texts:
            for before, word, after in zip(["", *words], words, [*words[1:], ""], strict=False):
                found[word[:STEM]].add(hash((before, after)))
        return found

    bad, good = places(toxic), places(ordinary)
    n_bad, n_good = sum(map(len, bad.values())) or 1, sum(map(len, good.values())) or 1
    return {s for s, p in bad.items() if len(s) >= STEM - 1 and len(p) >= 8 and len(p) / n_bad > 8 * (len(good.get(s, ())) + 2) / n_good}


def _dictionary(texts: list[list[str]], size: int, words: int) -> bytes:
    """A dictionary trained on all passages of so many ``words``; all of the text where it is too little to train on."""
    import zstandard

    passages = [(" " + " ".join(text[i : i + words])).encode() for text in texts for i in range(0, len(text), words)]
    try:
        return zstandard.train_dictionary(size, passages).as_bytes()
    except zstandard.ZstdError:
        return b"".join(passages)[-size:]


@dataclass
class ToxicityModel:
    ordinary: bytes  # dictionary of ordinary text
    toxic: bytes  # dictionary of toxic wording
    weights: np.ndarray = field(default_factory=lambda: np.zeros(5))

    def _compressor(self, content: bytes):
        import zstandard

        options = zstandard.ZstdCompressionParameters.from_level(LEVEL, min_match=LEAST_MATCH, write_content_size=0, write_dict_id=0)
        dictionary = zstandard.ZstdCompressionDict(content.rjust(8, b" "), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=options)
        return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=options)

    def features(self, texts: pa.Array) -> np.ndarray:
        """Per text: the largest saving of a window, savings over 2 bytes by text length, length, and a constant."""
        if not hasattr(self, "_pair"):
            self._pair = self._compressor(self.ordinary).compress, self._compressor(self.ordinary + self.toxic).compress
        ordinary, toxic = self._pair
        words = split_words(texts)
        raw, n = LOWER[words.data].tobytes(), words.counts()
        windows = -(-n // WINDOW)
        bounds = np.concatenate([[0], np.cumsum(windows)])
        doc = np.repeat(np.arange(len(n)), windows)
        first = words.first[doc] + (np.arange(len(doc)) - bounds[doc]) * WINDOW
        last = np.minimum(first + WINDOW, words.first[doc + 1]) - 1
        begins = np.maximum(words.starts[first] - 1, words.offsets[doc])
        saved = np.fromiter(
            (len(ordinary(w)) - len(toxic(w)) for w in (raw[a:b] for a, b in zip(begins.tolist(), words.ends[last].tolist(), strict=True))),
            np.int64, len(doc),
        )
        out = np.zeros((len(n), 5))
        full = windows > 0
        if len(doc):
            out[full, 0] = np.maximum.reduceat(saved, bounds[:-1][full])
            out[full, 1] = np.add.reduceat(np.maximum(saved - 2, 0), bounds[:-1][full]) / np.sqrt(n[full] + 1)
        out[:, 2] = np.minimum(out[:, 1], 0.3)
        out[:, 3], out[:, 4] = np.log1p(n) / 5, 1
        return out

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ self.weights, -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a slightly damped logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - 0.01 * w
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(w)), slope)
    return w


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from the texts (doc_id, text) of at most ``rows`` labels (doc_id, toxic).

    Labels are chosen by a hash of doc_id before any text is read; those that are null, or
    of unknown documents, are left out.  Two thirds of the texts train the dictionaries, the
    others the curve.  With no toxic or no ordinary text to learn from, every score is the
    share of toxic rows.
    """
    chosen = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(rows)
    sample = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    sample = sample.toPandas().sort_values(["doc_id", "text"])
    texts, toxic = sample["text"].tolist(), sample["toxic"].to_numpy(np.int64)
    part = np.array([crc32(f"part {i}".encode()) % 3 > 0 for i in sample["doc_id"]], bool)
    words = [_words(t) if p else [] for t, p in zip(texts, part, strict=True)]
    bad = [w for w, t in zip(words, toxic, strict=True) if t == 1]
    good = [w for w, t in zip(words, toxic, strict=True) if t != 1]
    telling = _telling_stems(bad, good)
    told = [[w for w in text[i : i + WINDOW] if w[:STEM] in telling] for text in bad for i in range(0, len(text), WINDOW)]
    model = ToxicityModel(_dictionary(good, ORDINARY_BYTES, 20), _dictionary([t for t in told if t], TOXIC_BYTES, WINDOW))
    rest = np.flatnonzero(~part)
    if len(rest):
        model.weights = _logistic(model.features(pa.array([texts[i] for i in rest])), toxic[rest])
        del model._pair  # compressors can't be sent to executors
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1) of every row; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast((model.ordinary, model.toxic, model.weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = ToxicityModel(*shared.value)
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(own.score(batch.column("text")))], ["doc_id", "score"])

    return python_ready(docs).select("doc_id", "text").mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def toxicity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document with a model learnt from four fifths of the labelled ones; ``held_out`` marks the last fifth."""
    docs = documents(spark, source_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").where(~held_out).select("doc_id", "toxic")
    model = fit(docs, labels)
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
