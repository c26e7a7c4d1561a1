"""Plays, listening time and listeners precomputed for dashboards."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.analytics.listening import GENRE_LIST_SQL
from encore.functions.genres import normalised_genres
from encore.session import new_work_dir, prepare
from encore.sources import landed

DIMENSIONS = ("month", "artist", "genre")


def _levels(plays: DataFrame, dimensions: tuple[str, ...], always: tuple[str, ...] = ()) -> DataFrame:
    """Counts for every combination of ``dimensions`` that holds all of ``always``.

    Plays are first added up per listener and full combination of dimensions.  Only these sums
    are then copied for each level, and listeners are counted as rows, not as distinct values.
    """
    names = [chosen for n in range(len(dimensions) + 1) for chosen in combinations(dimensions, n) if set(always) <= set(chosen)]
    sums = plays.groupBy("listener_id", *dimensions).agg(F.count("*").alias("plays"), F.sum("listened_ms").alias("listened_ms"))

    def level(chosen: tuple[str, ...]):
        kept = [(F.col(d) if d in chosen else F.lit(None).cast(plays.schema[d].dataType)).alias(d) for d in dimensions]
        return F.struct(F.lit("+".join(chosen) or "total").alias("level"), *kept)

    rows = sums.select("listener_id", "plays", "listened_ms", F.inline(F.array(*map(level, names))))
    key = ["level", *dimensions]
    per_listener = rows.groupBy(*key, "listener_id").agg(F.sum("plays").alias("plays"), F.sum("listened_ms").alias("listened_ms"))
    return per_listener.groupBy(*key).agg(
        F.sum("plays").alias("plays"), F.sum("listened_ms").alias("listened_ms"), F.count("*").alias("listeners")
    )


def cube(enriched: DataFrame) -> DataFrame:
    """Counts for every combination of month, artist and genre, totals included.

    A play counts once under each of its genres, or under NULL without any; where genre isn't
    part of the level, it counts once.
    """
    plays = enriched.select(
        "listener_id", F.to_date(F.date_trunc("month", "played_at")).alias("month"), F.col("artist_id").alias("artist"),
        F.coalesce("duration_ms", F.lit(0)).cast("bigint").alias("listened_ms"), "genres",
    )
    by_genre = plays.withColumn("genre", F.explode_outer(normalised_genres(F.col("genres"))))
    plain = _levels(plays, DIMENSIONS[:2]).withColumn("genre", F.lit(None).cast("string"))
    return plain.unionByName(_levels(by_genre, DIMENSIONS, always=("genre",))).select(
        "level", "month", F.col("artist").alias("artist_id"), "genre", "plays", "listened_ms", "listeners"
    )


def dashboard_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the cube as a table, a folder per level, and return it."""
    prepare(spark)
    found, path = cube(landed.stored_enriched(spark, source_dir)), new_work_dir(spark, "dashboard-cube")
    found.write.partitionBy("level").parquet(path)
    return spark.read.schema(found.schema).parquet(path).select(found.columns)


DASHBOARD_CUBE_SQL = f"""
WITH p AS (
  SELECT listener_id, CAST(date_trunc('month', timezone('UTC', played_at)) AS DATE) AS month, artist_id,
         coalesce(duration_ms, 0) AS ms, {GENRE_LIST_SQL} AS gl
  FROM stored_enriched
), g AS (SELECT * EXCLUDE gl, unnest(CASE WHEN len(gl) > 0 THEN gl ELSE [NULL] END) AS genre FROM p),
c AS (
  SELECT 'all' AS kind, grouping(month) AS no_month, grouping(artist_id) AS no_artist, month, artist_id, NULL AS genre,
         count(*) AS plays, CAST(sum(ms) AS BIGINT) AS listened_ms, count(DISTINCT listener_id) AS listeners
  FROM p GROUP BY CUBE (month, artist_id)
  UNION ALL
  SELECT 'genre', grouping(month), grouping(artist_id), month, artist_id, genre, count(*), CAST(sum(ms) AS BIGINT), count(DISTINCT listener_id)
  FROM g GROUP BY GROUPING SETS ((genre), (month, genre), (artist_id, genre), (month, artist_id, genre))
)
SELECT coalesce(nullif(concat_ws('+', CASE WHEN no_month = 0 THEN 'month' END, CASE WHEN no_artist = 0 THEN 'artist' END,
                                 CASE WHEN kind = 'genre' THEN 'genre' END), ''), 'total') AS level,
       month, artist_id, genre, plays, listened_ms, listeners
FROM c WHERE plays > 0"""
