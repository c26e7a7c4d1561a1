"""Requests of listeners about their own data."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.session import new_work_dir, prepare
from encore.sources.landed import table_path

#: Every column as a field, NULL ones too; instants in UTC with microseconds.
_RECORD_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

PACKAGE_SCHEMA = "table_name string, page_id long, played_at timestamp, record string, listener_id long"


def records_held(tables: dict[str, DataFrame], listener_ids: Collection[int] | None = None) -> DataFrame:
    """One row per record that ``tables`` (by name) hold about the listeners, by default about all.

    ``record`` is the whole row as JSON.  ``page_id`` and ``played_at`` are NULL where a table
    has no such column.  Of a table with ``page_id``, exact copies of a row count once.
    """
    held = None
    for name, rows in tables.items():
        asked = F.col("listener_id").isNotNull() if listener_ids is None else F.col("listener_id").isin(*listener_ids)
        found = rows.where(asked).select(
            "listener_id",
            F.lit(name).alias("table_name"),
            (F.col("page_id") if "page_id" in rows.columns else F.lit(None)).cast("long").alias("page_id"),
            (F.col("played_at") if "played_at" in rows.columns else F.lit(None)).cast("timestamp").alias("played_at"),
            F.to_json(F.struct(*rows.columns), _RECORD_OPTIONS).alias("record"),
        )
        if "page_id" in rows.columns:
            found = found.distinct()
        held = found if held is None else held.unionByName(found)
    return held


def write_packages(records: DataFrame, target_dir: str) -> None:
    """Write each listener's records as gzipped JSON lines into a folder of their own, ``listener_id=<id>``.

    A listener's rows are brought together first, so that a package is one file, or several
    if it is large.
    """
    records.hint("rebalance", "listener_id").write.partitionBy("listener_id").options(timestampFormat=_RECORD_OPTIONS["timestampFormat"], compression="gzip").json(target_dir)


def export_listener_data(spark: SparkSession, source_dir: str, listener_ids: Collection[int] | None = None) -> DataFrame:
    """Pack all that pages, raw plays and the wide table hold about each listener; returns the packages' rows.

    The tables are read with all columns that their files have, not only those that jobs use.
    """
    prepare(spark)
    tables = {name: spark.read.parquet(table_path(source_dir, name)) for name in ("play_pages", "stored_plays", "stored_enriched")}
    packages = new_work_dir(spark, "packages")
    write_packages(records_held(tables, listener_ids), packages)
    return spark.read.schema(PACKAGE_SCHEMA).json(packages).select("listener_id", "table_name", "page_id", "played_at", "record")
