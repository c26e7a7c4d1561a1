"""Readers for landed payloads and stored tables, always with a declared schema.

A *source folder* holds one Parquet dataset per table name
(``play_pages.parquet``, ``stored_plays.parquet``, ...).  The readers only
declare what the jobs read, so Parquet prunes every other nested field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore import schemas


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a landed or prior table of a source folder with its declared schema."""
    return spark.read.schema(schemas.SOURCE_TABLES[name]).parquet(table_path(source_dir, name))


def play_pages(spark: SparkSession, source_dir: str, whole: bool = False) -> DataFrame:
    """Landed pages; ``whole`` reads every field, for jobs that quarantine rejected pages."""
    if whole:
        return spark.read.schema(schemas.WHOLE_PLAY_PAGE).parquet(table_path(source_dir, "play_pages"))
    return read_table(spark, source_dir, "play_pages")


def artist_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "artist_responses")


def feature_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "feature_responses")


def stored_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "stored_plays")


def stored_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "stored_artists")


def stored_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "stored_features")


def stored_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "stored_enriched")


def read_json_pages(spark: SparkSession, path: str) -> DataFrame:
    """Landed pages kept as raw JSON responses (one object per line)."""
    return spark.read.schema(schemas.PLAY_PAGE).option("mode", "FAILFAST").json(path)
