"""Small helpers over DataFrames that the operators of this package share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.session import new_work_dir, ship_library


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def python_ready(df: DataFrame) -> DataFrame:
    """The same rows, after making this library importable in Python workers."""
    ship_library(df.sparkSession)
    return df


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Compute ``df`` once into a table of the shared work folder and read it from there.

    Later steps then start from files that survive a lost executor.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` names it inside a lambda."""
    return F.transform(F.array(value), use)[0]
