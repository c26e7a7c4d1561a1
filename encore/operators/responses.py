"""Landed lookup responses: flattening and the latest record per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.genres import genres_to_text
from encore.operators.latest import latest_by
from encore.schemas import MEASURES


def flatten_artists(responses: DataFrame) -> DataFrame:
    """One row per non-NULL artist record; NULL records keep their slot number."""
    exploded = responses.select(
        "response_id", "fetched_at", F.posexplode(F.coalesce("artists", F.array())).alias("position", "rec")
    )
    return exploded.where(F.col("rec").isNotNull()).select(
        "response_id",
        F.col("position").cast("int").alias("position"),
        "fetched_at",
        F.col("rec.id").alias("artist_id"),
        F.col("rec.name").alias("artist_name"),
        F.col("rec.genres").alias("genres"),
    )


def genres_text_per_record(responses: DataFrame) -> DataFrame:
    """Each returned artist record's genre list as stored array-literal text."""
    return flatten_artists(responses).select(
        "response_id", "position", "artist_id", genres_to_text(F.col("genres")).alias("genres_text")
    )


def project_features(responses: DataFrame) -> DataFrame:
    """One row per non-NULL feature record: the id and the 13 declared measures."""
    exploded = responses.select(
        "response_id", "fetched_at", F.posexplode(F.coalesce("audio_features", F.array())).alias("position", "rec")
    )
    return exploded.where(F.col("rec").isNotNull()).select(
        "response_id",
        F.col("position").cast("int").alias("position"),
        "fetched_at",
        F.col("rec.id").alias("id"),
        *[F.col(f"rec.{m}").alias(m) for m in MEASURES],
    )


RECORD_ORDER = ["fetched_at", "response_id", "position"]


def latest_artist_per_key(responses: DataFrame) -> DataFrame:
    """Current version of every artist: the record with the latest fetched_at,
    then larger response_id, then later position.  ``versions`` counts the
    distinct (name, genres) pairs seen for the id."""
    recs = flatten_artists(responses).where(F.col("artist_id").isNotNull())
    winners = latest_by(recs, ["artist_id"], RECORD_ORDER, ["artist_name", "genres"])
    versions = recs.groupBy("artist_id").agg(
        F.count_distinct(F.struct("artist_name", "genres")).alias("versions")
    )
    return winners.join(versions, "artist_id").select(
        "artist_id", "artist_name", "genres", "fetched_at", "versions"
    )


def latest_feature_per_key(responses: DataFrame) -> DataFrame:
    """Current audio-feature record of every track (same winner rule)."""
    recs = project_features(responses).where(F.col("id").isNotNull())
    winners = latest_by(recs, ["id"], RECORD_ORDER, MEASURES)
    return winners.select("id", *MEASURES, "fetched_at")
