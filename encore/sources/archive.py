"""CSV archive of each run's three batches.

Every run keeps what it took in as ``<dataset>_<yyyyMMddHHmmss>`` CSV
datasets with a header and a leading ``index`` column.  Values must survive a
round trip byte for byte, so quoting is RFC 4180 style (a quote inside a
value is doubled), white space is never trimmed, fields may span lines, and
NULL is written as an unquoted empty field while an empty string is written
as ``""``.  Genre lists are written as JSON text.  A rerun of the same run
overwrites its datasets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.session import hadoop_path

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "nullValue": "",
    "emptyValue": '""',
}


def dataset_path(archive_dir: str, dataset: str, stamp: str) -> str:
    return f"{archive_dir.rstrip('/')}/{dataset}_{stamp}"


def write_csv(df: DataFrame, archive_dir: str, dataset: str, stamp: str) -> str:
    path = dataset_path(archive_dir, dataset, stamp)
    writer = df.write.mode("overwrite")
    for k, v in _CSV_OPTIONS.items():
        writer = writer.option(k, v)
    writer.csv(path)
    return path


# On read, Spark maps both an unquoted empty field and a quoted "" to the
# null value.  A quoted "" is read as this marker first and then turned back
# into the empty string, so NULL and '' stay distinct.
_EMPTY_MARKER = "\u0000empty\u0000"


def read_csv(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    reader = spark.read.schema(schema).option("multiLine", "true").option("mode", "FAILFAST")
    for k, v in _CSV_OPTIONS.items():
        if k != "emptyValue":
            reader = reader.option(k, v)
    df = reader.option("emptyValue", _EMPTY_MARKER).csv(path)
    strings = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns(
        {c: F.when(F.col(c) == F.lit(_EMPTY_MARKER), F.lit("")).otherwise(F.col(c)) for c in strings}
    )


def read_runs(spark: SparkSession, archive_dir: str, dataset: str, schema: T.StructType) -> DataFrame:
    """One dataset of every archived run, each row with its run's stamp (``run_stamp``).

    Datasets that a stopped run left incomplete are passed over.
    """
    fs, pattern = hadoop_path(spark, dataset_path(archive_dir, dataset, "*") + "/_SUCCESS")
    paths = [entry.getPath().getParent().toString() for entry in fs.globStatus(pattern) or []]
    if not paths:
        return spark.createDataFrame([], schema).withColumn("run_stamp", F.lit(""))
    stamp = F.regexp_extract("_metadata.file_path", r"_([0-9]{14})/[^/]*$", 1)
    return read_csv(spark, paths, schema).select("*", stamp.alias("run_stamp"))
