"""Declared schemas of the landed payloads and of the four stored tables.

Every read goes through one of these schemas, so a file with a drifted layout
fails loudly instead of being silently inferred.  Columns bind by name.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 audio measures, in the order the stored tables declare them.
MEASURES = [
    "danceability",
    "energy",
    "key",
    "loudness",
    "mode",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo",
    "duration_ms",
    "time_signature",
]

_MEASURE_TYPES = {
    "key": T.IntegerType(),
    "mode": T.IntegerType(),
    "duration_ms": T.IntegerType(),
    "time_signature": T.IntegerType(),
}


def measure_type(name: str) -> T.DataType:
    return _MEASURE_TYPES.get(name, T.DoubleType())


def _fields(spec):
    return [T.StructField(n, t, True) for n, t in spec]


ARTIST_REF = T.StructType(_fields([("id", T.StringType()), ("name", T.StringType())]))

TRACK = T.StructType(
    _fields(
        [
            ("id", T.StringType()),
            ("name", T.StringType()),
            ("artists", T.ArrayType(ARTIST_REF, True)),
            ("album", T.StructType(_fields([("name", T.StringType())]))),
        ]
    )
)

PLAY_ITEM = T.StructType(_fields([("played_at", T.StringType()), ("track", TRACK)]))

# One landed page of recently played items.  Fields the jobs never read
# (popularity, context, ...) are left out, so the scan prunes them.
PLAY_PAGE = T.StructType(
    _fields(
        [
            ("page_id", T.LongType()),
            ("listener_id", T.LongType()),
            ("fetched_at", T.TimestampType()),
            ("after_ms", T.LongType()),
            ("items", T.ArrayType(PLAY_ITEM, True)),
        ]
    )
)

# The same page with every landed field, for jobs that keep rejected pages whole.
WHOLE_ITEM = T.StructType(
    _fields(
        [
            ("played_at", T.StringType()),
            ("track", T.StructType(TRACK.fields + _fields([("duration_ms", T.IntegerType()), ("popularity", T.IntegerType())]))),
            ("context", T.StructType(_fields([("type", T.StringType()), ("uri", T.StringType())]))),
        ]
    )
)
WHOLE_PLAY_PAGE = T.StructType(PLAY_PAGE.fields[:-1] + _fields([("items", T.ArrayType(WHOLE_ITEM, True))]))

ARTIST_RECORD = T.StructType(
    _fields(
        [
            ("id", T.StringType()),
            ("name", T.StringType()),
            ("genres", T.ArrayType(T.StringType(), True)),
        ]
    )
)

ARTIST_RESPONSE = T.StructType(
    _fields(
        [
            ("response_id", T.LongType()),
            ("fetched_at", T.TimestampType()),
            ("artists", T.ArrayType(ARTIST_RECORD, True)),
        ]
    )
)

FEATURE_RECORD = T.StructType(_fields([("id", T.StringType())] + [(m, measure_type(m)) for m in MEASURES]))

FEATURE_RESPONSE = T.StructType(
    _fields(
        [
            ("response_id", T.LongType()),
            ("fetched_at", T.TimestampType()),
            ("audio_features", T.ArrayType(FEATURE_RECORD, True)),
        ]
    )
)

PLAY_COLUMNS = ["track_id", "track_name", "artist_id", "artist_name", "album_name"]
PLAY_KEY = ["listener_id", "played_at"]

PLAYS_RAW = T.StructType(
    _fields(
        [("listener_id", T.LongType()), ("played_at", T.TimestampType())]
        + [(c, T.StringType()) for c in PLAY_COLUMNS]
        + [("updated_at", T.TimestampType()), ("transformed", T.BooleanType())]
    )
)

ARTISTS_RAW = T.StructType(
    _fields(
        [
            ("artist_id", T.StringType()),
            ("artist_name", T.StringType()),
            ("genres", T.StringType()),
            ("updated_at", T.TimestampType()),
        ]
    )
)

# Four text columns sit between energy and key; the jobs never write them.
FEATURE_UNWRITTEN = ["track_name", "artist_id", "artist_name", "album_name"]

FEATURES_RAW = T.StructType(
    _fields(
        [("id", T.StringType()), ("danceability", T.DoubleType()), ("energy", T.DoubleType())]
        + [(c, T.StringType()) for c in FEATURE_UNWRITTEN]
        + [(m, measure_type(m)) for m in MEASURES[2:]]
        + [("updated_at", T.TimestampType())]
    )
)

PLAYS_ENRICHED = T.StructType(
    _fields(
        [("listener_id", T.LongType()), ("played_at", T.TimestampType())]
        + [(c, T.StringType()) for c in PLAY_COLUMNS]
        + [("genres", T.StringType())]
        + [(m, measure_type(m)) for m in MEASURES]
        + [("updated_at", T.TimestampType())]
    )
)

ENRICHED_COLUMNS = [f.name for f in PLAYS_ENRICHED.fields]

# Stored table name -> (schema, key columns, partitioned by play date)
STORED = {
    "plays_raw": (PLAYS_RAW, PLAY_KEY, True),
    "artists_raw": (ARTISTS_RAW, ["artist_id"], False),
    "features_raw": (FEATURES_RAW, ["id"], False),
    "plays_enriched": (PLAYS_ENRICHED, PLAY_KEY, True),
}

# Names of the landed and prior tables in a source folder.
SOURCE_TABLES = {
    "play_pages": PLAY_PAGE,
    "artist_responses": ARTIST_RESPONSE,
    "feature_responses": FEATURE_RESPONSE,
    "stored_plays": PLAYS_RAW,
    "stored_artists": ARTISTS_RAW,
    "stored_features": FEATURES_RAW,
    "stored_enriched": PLAYS_ENRICHED,
}
