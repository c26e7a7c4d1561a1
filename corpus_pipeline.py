"""Turn raw documents into packed training sequences, one stage after another.

Each stage takes the documents that the stage before left, as a table with the same
columns, and the last returns where each piece of each document lies.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from encore.llm.contamination import find_leaks
from encore.llm.lines import drop_repeated_lines
from encore.llm.near_duplicates import drop_near_duplicates
from encore.llm.packing import pack
from encore.llm.quality import keep_good
from encore.llm.tables import documents, saved


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass all quality rules."""
    return keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without lines that occurred earlier."""
    return drop_repeated_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = find_leaks(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def packing(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Places of all documents' tokens in sequences of at most 4096."""
    return pack(docs, os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json", end_id=2)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a source folder; each result is a table that the next stage reads."""
    docs = documents(spark, source_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
