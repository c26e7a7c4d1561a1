"""The four stored tables on Parquet, as write-once versions.

Layout under a store root (a shared folder)::

    plays_raw/00000012-ingest-20240402000000/play_date=YYYY-MM-DD/...
    plays_enriched/.../play_date=.../       the wide table, also by UTC play date
    artists_raw/.../part=7/...              artists, by a hash of their id
    features_raw/.../part=7/...             tracks, likewise
    listener_day_marks/<plays version>~.../ per listener and day: latest play, counts
    _work/                                  results that one run computes once and reads again

Each write makes a new version, a folder that holds only the parts (dates or hashes) that
changed and is never touched again.  A reader takes each part from the newest version that
has it and whose write completed, as Spark's ``_SUCCESS`` file shows.  A version whose name ends
in ``-more`` only adds rows to its parts; these are read with the versions before it.  So a table
can be read at every moment, also while it is written and after a write that stopped half-way,
and a job may write the table that it reads.

Versions of which nothing is read any more are listed by :meth:`TableStore.superseded`.  The
store deletes none of them: readers may still be using them, so when they go is a matter of
the storage's own retention rules.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.timeparse import utc_date
from encore.operators.merge import existing_keys, merge_together, with_kept_values, without_keys
from encore.schemas import STORED
from encore.session import hadoop_path, prepare

#: Derived from the raw plays, so that cursors and enrichment needn't scan them.
MARKS = "listener_day_marks"
MARKS_SCHEMA = T.StructType(
    [
        T.StructField("listener_id", T.LongType(), True),
        T.StructField("high_water", T.TimestampType(), True),
        T.StructField("plays", T.LongType(), True),
        T.StructField("pending", T.LongType(), True),
    ]
)
COMPRESSION = "zstd"
#: Most tasks, and files, for one part of a table that an upsert rewrites.
SLICES = 4
#: Ends the name of a version that replaces its whole table, and of one that adds rows to its parts.
WHOLE, MORE = "-whole", "-more"
#: Most versions that share a part, before the next write brings it together again.
SHARED = 24
#: Most replaced rows that are sent to all tasks; beyond, stored rows move to where the new ones are.
FEW_ROWS = 100_000
#: Up to so many tasks, rows are written where they were read: a part then gets one file of each at most.
FEW_TASKS = 64


class StopRequested(RuntimeError):
    """Raised by a store that was told to stop at a given write."""


class TableStore:
    """Reads and writes the four stored tables under ``root``.

    ``dimension_parts`` is the number of parts of the artist and feature tables; a store
    keeps the number it was made with.  For recovery drills, ``stop_at`` names a write to
    stop at: ``"during:<table>"`` fails in its tasks, ``"after:<table>"`` once it is complete.
    """

    def __init__(self, spark: SparkSession, root: str, stop_at: str | None = None, dimension_parts: int = 16):
        self.spark = prepare(spark)
        self.root = root.rstrip("/")
        self.stop_at = stop_at
        self.dimension_parts = dimension_parts

    @staticmethod
    def schema(table: str) -> T.StructType:
        return STORED[table][0]

    @staticmethod
    def by_date(table: str) -> bool:
        """Whether a table is kept by play date (else by a hash of its key)."""
        return STORED[table][2]

    def part_name(self, table: str) -> str:
        return "play_date" if self.by_date(table) else "part"

    def part_of(self, table: str) -> Column:
        """The part of ``table`` to which a row belongs."""
        if self.by_date(table):
            return utc_date(F.col("played_at"))
        return F.pmod(F.xxhash64(STORED[table][1][0]), F.lit(self.dimension_parts)).cast("int")

    # -- versions --------------------------------------------------------------
    def _versions(self, table: str) -> dict[str, dict[str, str]]:
        """Complete versions, newest first, each with its parts' folders."""
        fs, pattern = hadoop_path(self.spark, f"{self.root}/{table}/*/*")
        found: dict[str, dict[str, str]] = {}
        complete = set()
        for entry in fs.globStatus(pattern) or []:
            path = entry.getPath()
            version, name = path.getParent().getName(), path.getName()
            if name == "_SUCCESS":
                complete.add(version)
            elif "=" in name:
                found.setdefault(version, {})[name.split("=", 1)[1]] = path.toString()
        return {v: found.get(v, {}) for v in sorted(complete, reverse=True)}

    def _current(self, table: str) -> dict[str, list[tuple[str, str]]]:
        """Per part of a table: the versions that hold its rows now, newest first, and their folders."""
        current: dict[str, list[tuple[str, str]]] = {}
        complete: set[str] = set()
        for version, parts in self._versions(table).items():
            for part in parts.keys() - complete:
                current.setdefault(part, []).append((version, parts[part]))
            if not version.endswith(MORE):
                complete |= parts.keys()
            if version.endswith(WHOLE):
                break
        return current

    def exists(self, table: str) -> bool:
        return bool(self._versions(table))

    def has_version(self, table: str, label: str) -> bool:
        """Whether a write of ``table`` labelled ``label`` completed."""
        return any(v.split("-", 1)[1].removesuffix(WHOLE).removesuffix(MORE) == label for v in self._versions(table))

    def superseded(self, table: str) -> list[str]:
        """Folders of which no reader takes anything any more, oldest first."""
        live = {version for held in self._current(table).values() for version, _ in held}
        versions = self._versions(table)
        # The newest version stays, even without parts: it may say that the table is empty.
        return [f"{self.root}/{table}/{v}" for v in reversed(versions) if v not in live and v != next(iter(versions))]

    # -- reads -------------------------------------------------------------------
    def _load(self, paths: list[str], schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read(self, table: str, parts: Iterable[dt.date | int] | None = None) -> DataFrame:
        """The table, or only the given ``parts`` of it (see :meth:`part_of`)."""
        wanted = None if parts is None else {str(p) for p in parts}
        paths = [path for part, held in sorted(self._current(table).items()) if wanted is None or part in wanted for _, path in held]
        return self._load(paths, self.schema(table))

    # -- writes ------------------------------------------------------------------
    def write(self, table: str, rows: DataFrame, whole: bool = False, label: str = "write", in_place: bool = False) -> None:
        """Make ``rows`` the content of the parts they belong to, or of the ``whole`` table.

        ``label`` becomes part of the version's name, for example the run it belongs to.  Rows that
        were read by part already, as from a table of the store, can be written ``in_place``, by
        the tasks that read them.
        """
        self._save(table, self._by_part(table, rows, in_place), WHOLE if whole else "", label)

    def _by_part(self, table: str, rows: DataFrame, in_place: bool = False) -> DataFrame:
        """The table's columns of ``rows`` and their part; unless ``in_place``, the rows of a part are brought together."""
        name = self.part_name(table)
        rows = rows.select(*self.schema(table).fieldNames()).withColumn(name, self.part_of(table))
        # Few files per part, and several tasks for a large one.
        return rows if in_place else rows.hint("rebalance", name)

    def _save(self, table: str, rows: DataFrame, kind: str, label: str) -> None:
        """Write ``rows``, which hold their part and lie as they are to be written, as a new version."""
        fs, folder = hadoop_path(self.spark, f"{self.root}/{table}")
        taken = [int(f.getPath().getName().split("-")[0]) for f in fs.listStatus(folder)] if fs.exists(folder) else []
        path = f"{self.root}/{table}/{max(taken, default=0) + 1:08d}-{label}{kind}"
        name = self.part_name(table)
        if self.stop_at == f"during:{table}":
            rows = rows.where(F.when(F.crc32(F.col(rows.columns[0]).cast("string")) % 2 == 0, F.raise_error(F.lit("stopped"))).otherwise(F.lit(True)))
            try:
                rows.write.partitionBy(name).parquet(path, compression=COMPRESSION)
            except Exception as error:
                raise StopRequested(self.stop_at) from error
        rows.write.partitionBy(name).parquet(path, compression=COMPRESSION)
        if self.stop_at == f"after:{table}":
            raise StopRequested(self.stop_at)

    def parts(self, table: str, rows: DataFrame) -> list[dt.date | int]:
        """The parts of ``table`` that ``rows`` touch: dates of the calendar, or hashes."""
        found = rows.select(self.part_of(table).alias("part")).distinct().collect()
        return sorted(r["part"] for r in found if r["part"] is not None)

    def merge(self, table: str, batch: DataFrame, merged: Callable[[DataFrame], DataFrame], label: str = "merge") -> list[dt.date | int]:
        """Rewrite the parts that ``batch`` touches as ``merged(their rows)``; returns them."""
        parts = self.parts(table, batch)
        if parts:
            self.write(table, merged(self.read(table, parts)), label=label)
        return parts

    def upsert(
        self, table: str, rows: DataFrame, keep: dict[str, Column] | None = None, label: str = "merge", in_place: bool = False
    ) -> list[dt.date | int]:
        """Insert or replace ``rows`` by key in the parts that they touch; returns these parts.

        Columns in ``keep`` aren't taken from ``rows``: they keep their stored value for an
        existing key and take the given default for a new one.  ``in_place`` is as in :meth:`write`.

        Most new plays have new keys.  They are then added to their parts, and no stored row is
        written again; only keys are compared.  Where few keys exist already, the other stored
        rows are written where they are read.
        """
        keep, key, parts = keep or {}, STORED[table][1], self.parts(table, rows)
        if not parts:
            return parts
        stored = self.read(table, parts)
        if self.by_date(table):
            known, counts = self.counted("replaced", existing_keys(stored, rows, key, list(keep)), rows=F.count(F.lit(1)))
            if counts["rows"] <= FEW_ROWS:
                added = self._by_part(table, with_kept_values(rows, known, keep, key), in_place)
                shared = max((len(held) for part, held in self._current(table).items() if part in set(map(str, parts))), default=0)
                if not counts["rows"] and shared < SHARED:
                    self._save(table, added, MORE, label)
                else:
                    self._save(table, self._by_part(table, without_keys(stored, known, key), in_place=True).unionByName(added), "", label)
                return parts
        place = {self.part_name(table): self.part_of(table), "_slice": F.pmod(F.hash(*key), F.lit(SLICES))}
        merged = merge_together(stored, rows, keep, key, place)
        self._save(table, merged.drop("_slice"), "", label)
        return parts

    def create_tables(self, seed: dict[str, DataFrame] | None = None) -> dict[str, bool]:
        """Create each table where absent (empty, or from ``seed``); existing
        tables and their rows are left untouched.  Returns which were created."""
        created = {table: not self.exists(table) for table in STORED}
        for table in (t for t, absent in created.items() if absent):
            rows = (seed or {}).get(table, self.spark.createDataFrame([], self.schema(table)))
            self.write(table, rows, whole=True, label="create", in_place=rows.rdd.getNumPartitions() <= FEW_TASKS)
        return created

    def once(self, name: str, df: DataFrame, like: str | None = None) -> DataFrame:
        """Compute an intermediate result (e.g. a run's batch) once and read it back: later
        steps then see fixed data even if the tables it came from change.

        With ``like``, rows are kept by the parts of that table, to which they can then be
        written in place.
        """
        path = f"{self.root}/_work/{name}/{uuid.uuid4().hex}"
        if like is None:
            df.write.parquet(path, compression=COMPRESSION)
            return self.spark.read.schema(df.schema).parquet(path)
        part = self.part_name(like)
        df.withColumn(part, self.part_of(like)).hint("rebalance", part).write.partitionBy(part).parquet(path, compression=COMPRESSION)
        return self.spark.read.schema(df.schema).parquet(path).drop(part)

    def counted(self, name: str, df: DataFrame, **counts: Column) -> tuple[DataFrame, dict[str, int]]:
        """As :meth:`once`, with aggregates that Spark observes while it writes the rows."""
        seen = Observation()
        out = self.once(name, df.observe(seen, *[value.alias(key) for key, value in counts.items()]))
        return out, {key: seen.get[key] or 0 for key in counts}

    # -- marks of the raw plays --------------------------------------------------
    def _marked(self) -> dict[str, dict[str, str]]:
        """Versions of the raw plays that have marks, with the folders of these by play date."""
        return {name.split("~")[0]: parts for name, parts in self._versions(MARKS).items()}

    def marks(self) -> DataFrame:
        """Per listener, play date and version: latest play, number of plays and of pending ones.

        Marks are kept per version of the raw plays.  Those of versions that have none yet
        (all others were made by earlier calls) are computed from their plays.
        """
        current = self._current("plays_raw")
        for version in sorted({v for held in current.values() for v, _ in held} - self._marked().keys()):
            dates = [path for held in current.values() for v, path in held if v == version]
            plays = self._load(dates, self.schema("plays_raw")).withColumn("play_date", utc_date(F.col("played_at")))
            marks = plays.groupBy("listener_id", "play_date").agg(
                F.max("played_at").alias("high_water"), F.count("*").alias("plays"), F.count_if(~F.col("transformed")).alias("pending")
            )
            path = f"{self.root}/{MARKS}/{version}~{uuid.uuid4().hex[:8]}"
            marks.hint("rebalance", "play_date").write.partitionBy("play_date").parquet(path, compression=COMPRESSION)
        marked = self._marked()
        paths = [marked[version][part] for part, held in sorted(current.items()) for version, _ in held]
        return self._load(paths, MARKS_SCHEMA)

    def high_water_marks(self) -> DataFrame:
        """Per listener: the latest stored play and the stored play count."""
        return self.marks().groupBy("listener_id").agg(F.max("high_water").alias("high_water"), F.sum("plays").alias("stored_plays"))

    def pending_dates(self) -> list[dt.date]:
        """Play dates with plays that wait for enrichment."""
        waiting = self.marks().where(F.col("pending") > 0)
        return sorted(r[0] for r in waiting.select(utc_date(F.col("high_water"))).distinct().collect())

    def counts(self) -> DataFrame:
        """Row count of each stored table."""
        out = None
        for table in STORED:
            c = self.read(table).agg(F.count("*").alias("row_count")).select(
                F.lit(table).alias("table_name"),
                F.lit(len(self.schema(table).fields)).alias("column_count"),
                "row_count",
            )
            out = c if out is None else out.unionByName(c)
        return out
