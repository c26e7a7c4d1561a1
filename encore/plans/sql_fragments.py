"""Shared pieces of the DuckDB SQL that states what some jobs return.

Each job that can be stated in plain SQL carries a module-level ``*_SQL``
constant beside its code; the test suite runs it with DuckDB over the same
tables (registered as views under their table names) and compares.  These
fragments keep the common steps identical across those statements.
"""

# Strict ISO-8601 shape of an accepted play time (see encore.functions.timeparse).
ISO_INSTANT_RE = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    r"(\.[0-9]{1,9})?(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])$"
)


def instant_sql(text: str) -> str:
    """DuckDB expression: the UTC instant (plain TIMESTAMP) of play-time text, or NULL."""
    local = f"TRY_CAST(substr({text}, 1, 19) AS TIMESTAMP)"
    frac = (
        f"CAST(rpad(COALESCE(substr(regexp_extract({text}, '\\.([0-9]+)', 1), 1, 6), ''), 6, '0') AS BIGINT)"
    )
    zone = f"regexp_extract({text}, '([+-])([0-9]{{2}}):([0-9]{{2}})$', 0)"
    off_us = (
        f"(CASE WHEN {zone} = '' THEN 0 ELSE "
        f"(CASE WHEN substr({zone}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(CAST(substr({zone}, 2, 2) AS BIGINT) * 3600 + CAST(substr({zone}, 5, 2) AS BIGINT) * 60) * 1000000 END)"
    )
    return (
        f"(CASE WHEN regexp_full_match(COALESCE({text}, ''), '{ISO_INSTANT_RE}') AND {local} IS NOT NULL "
        f"THEN make_timestamp(epoch_us({local}) + {frac} - {off_us}) END)"
    )


# Distinct pages (copies share page_id) with their items unnested and parsed.
ITEMS_CTE = f"""
pages_d AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY page_id) AS _rn FROM play_pages) WHERE _rn = 1
),
items_all AS (
  SELECT page_id, listener_id, timezone('UTC', fetched_at) AS fetched_at, after_ms,
         generate_subscripts(items, 1) - 1 AS position, unnest(items) AS item
  FROM pages_d
),
items_parsed AS (
  SELECT page_id, CAST(position AS INTEGER) AS position, listener_id, fetched_at, after_ms,
         {instant_sql('item.played_at')} AS played_at,
         item.played_at AS played_at_text,
         item.track.id AS track_id, item.track.name AS track_name,
         item.track.artists[1].id AS artist_id, item.track.artists[1].name AS artist_name,
         item.track.album.name AS album_name
  FROM items_all
),
bad_pages AS (
  SELECT DISTINCT page_id FROM items_parsed WHERE played_at IS NULL
),
items_ok AS (
  SELECT * FROM items_parsed WHERE page_id NOT IN (SELECT page_id FROM bad_pages)
)"""

# One row per play key of accepted pages: the last delivered copy.
LATEST_PLAYS_CTE = (
    ITEMS_CTE
    + """,
latest_plays AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY listener_id, played_at
                                 ORDER BY fetched_at DESC, page_id DESC, position DESC) AS _w,
           count(*) OVER (PARTITION BY listener_id, played_at) AS copies
    FROM items_ok) WHERE _w = 1
)"""
)

MEASURE_LIST = (
    "danceability, energy, key, loudness, mode, speechiness, acousticness, "
    "instrumentalness, liveness, valence, tempo, duration_ms, time_signature"
)


def genres_text_sql(arr: str) -> str:
    """DuckDB expression: array-literal text of a genre list (NULL for NULL)."""
    elem = (
        "CASE WHEN g IS NULL THEN 'NULL' "
        "WHEN g = '' OR lower(g) = 'null' OR regexp_matches(g, '[ \\t\\n\\r\\f\\x0B{},\"\\\\]') "
        "THEN '\"' || replace(replace(g, '\\', '\\\\'), '\"', '\\\"') || '\"' ELSE g END"
    )
    return (
        f"(CASE WHEN {arr} IS NULL THEN NULL ELSE "
        f"'{{' || array_to_string(list_transform({arr}, lambda g: {elem}), ',') || '}}' END)"
    )
