"""History jobs: artist versions over time and point-in-time enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.genres import genres_to_text
from encore.operators import history as hi
from encore.operators.latest import latest_by
from encore.plans.landing import ARTIST_RECORDS_CTE, FEATURE_RECORDS_CTE
from encore.plans.sql_fragments import MEASURE_LIST, genres_text_sql
from encore.schemas import MEASURES
from encore.session import prepare
from encore.sources import landed


def artist_genre_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every artist's versions with validity intervals, from the landed responses."""
    prepare(spark)
    return hi.artist_versions(landed.artist_responses(spark, source_dir))


_HISTORY_CTE = (
    ARTIST_RECORDS_CTE
    + """,
o AS (
  SELECT *, lag(artist_name) OVER w AS pn, lag(genres) OVER w AS pg,
         row_number() OVER w AS rn
  FROM artist_recs WHERE artist_id IS NOT NULL
  WINDOW w AS (PARTITION BY artist_id ORDER BY fetched_at, response_id, position)
), v AS (
  SELECT *, sum(CASE WHEN rn > 1 AND artist_name IS NOT DISTINCT FROM pn AND genres IS NOT DISTINCT FROM pg
                     THEN 0 ELSE 1 END)
            OVER (PARTITION BY artist_id ORDER BY fetched_at, response_id, position ROWS UNBOUNDED PRECEDING) AS version
  FROM o
), h AS (
  SELECT artist_id, CAST(version AS INTEGER) AS version,
         arg_min_null(artist_name, struct_pack(f := fetched_at, r := response_id, p := position)) AS artist_name,
         arg_min_null(genres, struct_pack(f := fetched_at, r := response_id, p := position)) AS genres,
         min(fetched_at) AS valid_from
  FROM v GROUP BY artist_id, version
), hist AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY artist_id ORDER BY version) AS valid_to,
         lead(version) OVER (PARTITION BY artist_id ORDER BY version) IS NULL AS is_current
  FROM h
)"""
)

ARTIST_GENRE_HISTORY_SQL = (
    "WITH " + _HISTORY_CTE + "\nSELECT artist_id, version, artist_name, genres, valid_from, valid_to, is_current FROM hist"
)


def enrich_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stored play with the genres and features known at the moment of the play."""
    prepare(spark)
    plays = landed.stored_plays(spark, source_dir).select("listener_id", "played_at", "track_id", "artist_id")
    versions = hi.artist_versions(landed.artist_responses(spark, source_dir)).withColumn("genres_text", genres_to_text(F.col("genres")))
    # Of versions that began at one instant, the last.
    versions = latest_by(versions, ["artist_id", "valid_from"], ["version"], ["genres_text"])
    features = hi.feature_records_by_fetch(landed.feature_responses(spark, source_dir))
    with_genres = hi.asof_join(plays, versions, "artist_id", "artist_id", "played_at", "valid_from", ["genres_text"])
    with_features = hi.asof_join(with_genres, features, "track_id", "id", "played_at", "fetched_at", MEASURES)
    return with_features.select(
        "listener_id", "played_at", "track_id", "artist_id", F.col("genres_text").alias("genres"), *MEASURES
    )


_M = [m.strip() for m in MEASURE_LIST.split(",")]

ENRICH_AS_OF_SQL = (
    "WITH "
    + _HISTORY_CTE
    + ","
    + FEATURE_RECORDS_CTE
    + f""",
p AS (SELECT listener_id, timezone('UTC', played_at) AS played_at, track_id, artist_id FROM stored_plays),
pa AS (
  SELECT p.*, (SELECT arg_max_null(hist.genres, hist.valid_from) FROM hist
               WHERE hist.artist_id = p.artist_id AND hist.valid_from <= p.played_at) AS gl,
         (SELECT count(*) FROM hist WHERE hist.artist_id = p.artist_id AND hist.valid_from <= p.played_at) AS nv
  FROM p
), pf AS (
  SELECT pa.*, (SELECT arg_max(struct_pack({', '.join(m + ' := ' + m for m in _M)}),
                               struct_pack(a := fetched_at, b := response_id, c := position))
                FROM feature_recs fr WHERE fr.id = pa.track_id AND fr.fetched_at <= pa.played_at) AS fv
  FROM pa
)
SELECT listener_id, played_at, track_id, artist_id,
       CASE WHEN nv > 0 THEN {genres_text_sql('gl')} END AS genres,
       {', '.join('fv.' + m + ' AS ' + m for m in _M)}
FROM pf"""
)
