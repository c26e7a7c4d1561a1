"""Listening analytics over the enriched play table.

All of these read the wide table (``stored_enriched`` in a source folder) and
are plain grouped aggregations or windows.  Ordered per-listener work goes
through :mod:`encore.operators.sequences`, so no listener's history is ever
gathered into one task.  Dates, weeks, months and hours are UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.genres import normalised_genres
from encore.operators.sequences import running_sum, sessionize, with_previous
from encore.session import prepare
from encore.sources import landed

SESSION_GAP_SECONDS = 30 * 60


def _enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return landed.stored_enriched(spark, source_dir)


def daily_listening_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per listener and day: plays, distinct tracks and artists, minutes listened."""
    e = _enriched(spark, source_dir)
    return e.groupBy("listener_id", F.to_date("played_at").alias("play_date")).agg(
        F.count("*").alias("plays"),
        F.count_distinct("track_id").alias("tracks"),
        F.count_distinct("artist_id").alias("artists"),
        F.coalesce(F.sum("duration_ms"), F.lit(0)).cast("bigint").alias("listened_ms"),
        F.count(F.when(F.col("duration_ms").isNull(), 1)).alias("unknown_features"),
    )


DAILY_LISTENING_SUMMARY_SQL = """
SELECT listener_id, CAST(timezone('UTC', played_at) AS DATE) AS play_date, count(*) AS plays,
       count(DISTINCT track_id) AS tracks, count(DISTINCT artist_id) AS artists,
       CAST(COALESCE(sum(duration_ms), 0) AS BIGINT) AS listened_ms,
       count(*) FILTER (WHERE duration_ms IS NULL) AS unknown_features
FROM stored_enriched GROUP BY 1, 2"""


def top_tracks_per_listener(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Each listener's ``k`` most played tracks (ties by track id)."""
    e = _enriched(spark, source_dir).where(F.col("track_id").isNotNull())
    counts = e.groupBy("listener_id", "track_id").agg(
        F.count("*").alias("plays"), F.max(F.struct("played_at", "track_name")).alias("_latest")
    )
    rank = F.row_number().over(Window.partitionBy("listener_id").orderBy(F.desc("plays"), "track_id"))
    # The rank filter runs as a per-task group limit before the shuffle.
    return (
        counts.withColumn("rank", rank.cast("int"))
        .where(F.col("rank") <= k)
        .select("listener_id", "rank", "track_id", F.col("_latest.track_name").alias("track_name"), "plays")
    )


TOP_TRACKS_PER_LISTENER_SQL = """
SELECT listener_id, CAST(rank AS INTEGER) AS rank, track_id, track_name, plays FROM (
  SELECT listener_id, track_id, count(*) AS plays, arg_max_null(track_name, played_at) AS track_name,
         row_number() OVER (PARTITION BY listener_id ORDER BY count(*) DESC, track_id) AS rank
  FROM stored_enriched WHERE track_id IS NOT NULL GROUP BY listener_id, track_id)
WHERE rank <= 10"""


def top_artists_global(spark: SparkSession, source_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most played artists with distinct listeners and their usual name."""
    e = _enriched(spark, source_dir).where(F.col("artist_id").isNotNull())
    per_artist = e.groupBy("artist_id").agg(F.count("*").alias("plays"), F.count_distinct("listener_id").alias("listeners"))
    top = per_artist.orderBy(F.desc("plays"), "artist_id").limit(k)
    names = (
        e.where(F.col("artist_name").isNotNull())
        .groupBy("artist_id", "artist_name")
        .agg(F.count("*").alias("n"))
        .groupBy("artist_id")
        .agg(F.min(F.struct((-F.col("n")).alias("neg_n"), "artist_name")).alias("_name"))
        .join(top.select("artist_id"), "artist_id", "left_semi")
    )
    ranked = top.join(names, "artist_id", "left").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("plays"), "artist_id")).cast("int")
    )
    return ranked.select("rank", "artist_id", F.col("_name.artist_name").alias("artist_name"), "plays", "listeners")


TOP_ARTISTS_GLOBAL_SQL = """
WITH a AS (
  SELECT artist_id, count(*) AS plays, count(DISTINCT listener_id) AS listeners
  FROM stored_enriched WHERE artist_id IS NOT NULL GROUP BY artist_id
), n AS (
  SELECT artist_id, artist_name, count(*) AS c FROM stored_enriched
  WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL GROUP BY 1, 2
), best AS (
  SELECT artist_id, arg_min(artist_name, struct_pack(x := -c, y := artist_name)) AS artist_name FROM n GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, artist_id) AS INTEGER) AS rank, a.artist_id, best.artist_name,
       plays, listeners
FROM a LEFT JOIN best USING (artist_id)
ORDER BY plays DESC, artist_id LIMIT 100"""


def genre_share_per_listener(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per listener, the share of tagged plays by artists of each genre."""
    e = _enriched(spark, source_dir)
    tagged = e.withColumn("_g", normalised_genres(F.col("genres"))).where(F.size("_g") > 0)
    totals = tagged.groupBy("listener_id").agg(F.count("*").alias("tagged_plays"))
    per_genre = (
        tagged.select("listener_id", F.explode("_g").alias("genre")).groupBy("listener_id", "genre").agg(
            F.count("*").alias("genre_plays")
        )
    )
    return per_genre.join(totals, "listener_id").select(
        "listener_id",
        "genre",
        "genre_plays",
        "tagged_plays",
        (F.col("genre_plays") / F.col("tagged_plays")).alias("share"),
    )


# DuckDB: parse stored genre text and normalise (trim, lower, drop NULL and empty, distinct).
GENRE_LIST_SQL = """list_distinct(list_filter(list_transform(
    regexp_extract_all(regexp_replace(regexp_replace(genres, '^\\{', ''), '\\}$', ''), '"(?:[^"\\\\]|\\\\.)*"|[^,]+'),
    lambda t: CASE WHEN t LIKE '"%' THEN lower(trim(regexp_replace(substr(t, 2, length(t) - 2), '\\\\(.)', '\\1', 'g')))
                   WHEN upper(trim(t)) = 'NULL' THEN NULL ELSE lower(trim(t)) END),
    lambda g: g IS NOT NULL AND g <> ''))"""

_GENRE_PLAYS_CTE = f"""
gp AS (
  SELECT listener_id, played_at, tempo, energy, {GENRE_LIST_SQL} AS gl FROM stored_enriched
), tagged AS (SELECT * FROM gp WHERE len(gl) > 0),
g AS (SELECT listener_id, played_at, tempo, energy, unnest(gl) AS genre FROM tagged)"""

GENRE_SHARE_PER_LISTENER_SQL = f"""
WITH {_GENRE_PLAYS_CTE},
t AS (SELECT listener_id, count(*) AS tagged_plays FROM tagged GROUP BY 1)
SELECT g.listener_id, genre, count(*) AS genre_plays, t.tagged_plays, count(*) / t.tagged_plays AS share
FROM g JOIN t USING (listener_id) GROUP BY g.listener_id, genre, t.tagged_plays"""


def weekly_genre_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plays and listeners per genre and ISO week, with the genre's share of
    the week's tagged plays."""
    e = _enriched(spark, source_dir)
    tagged = e.withColumn("_g", normalised_genres(F.col("genres"))).where(F.size("_g") > 0).withColumn(
        "week", F.to_date(F.date_trunc("week", "played_at"))
    )
    totals = tagged.groupBy("week").agg(F.count("*").alias("_tagged"))
    per = tagged.select("week", "listener_id", F.explode("_g").alias("genre")).groupBy("week", "genre").agg(
        F.count("*").alias("plays"), F.count_distinct("listener_id").alias("listeners")
    )
    return per.join(totals, "week").select(
        "week", "genre", "plays", "listeners", (F.col("plays") / F.col("_tagged")).alias("share")
    )


WEEKLY_GENRE_TREND_SQL = f"""
WITH {_GENRE_PLAYS_CTE},
w AS (SELECT CAST(date_trunc('week', timezone('UTC', played_at)) AS DATE) AS week, count(*) AS tagged
      FROM tagged GROUP BY 1)
SELECT CAST(date_trunc('week', timezone('UTC', played_at)) AS DATE) AS week, genre, count(*) AS plays,
       count(DISTINCT listener_id) AS listeners, count(*) / any_value(w.tagged) AS share
FROM g JOIN w ON CAST(date_trunc('week', timezone('UTC', g.played_at)) AS DATE) = w.week
GROUP BY 1, 2"""


def listening_sessions(spark: SparkSession, source_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions per listener: a silence longer than the gap starts a new one."""
    e = _enriched(spark, source_dir).select("listener_id", "played_at", "track_id")
    s = sessionize(e, gap_minutes * 60)
    return s.groupBy("listener_id", "session_no").agg(
        F.min("played_at").alias("session_start"),
        F.max("played_at").alias("session_end"),
        F.count("*").alias("plays"),
        F.count_distinct("track_id").alias("tracks"),
    ).select(
        "listener_id",
        F.col("session_no").cast("int").alias("session_no"),
        "session_start",
        "session_end",
        "plays",
        "tracks",
    )


_SESSIONS_CTE = """
o AS (
  SELECT listener_id, timezone('UTC', played_at) AS played_at, track_id,
         lag(timezone('UTC', played_at)) OVER (PARTITION BY listener_id ORDER BY played_at) AS prev_at,
         lag(track_id) OVER (PARTITION BY listener_id ORDER BY played_at) AS prev_track
  FROM stored_enriched
), s AS (
  SELECT *, sum(CASE WHEN prev_at IS NULL OR played_at - prev_at > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
            OVER (PARTITION BY listener_id ORDER BY played_at ROWS UNBOUNDED PRECEDING) AS session_no
  FROM o
)"""

LISTENING_SESSIONS_SQL = f"""
WITH {_SESSIONS_CTE}
SELECT listener_id, CAST(session_no AS INTEGER) AS session_no, min(played_at) AS session_start,
       max(played_at) AS session_end, count(*) AS plays, count(DISTINCT track_id) AS tracks
FROM s GROUP BY listener_id, session_no"""


def track_transitions(spark: SparkSession, source_dir: str, gap_minutes: int = 30) -> DataFrame:
    """How often one track directly follows another within a session."""
    e = _enriched(spark, source_dir).select("listener_id", "played_at", "track_id")
    prev = with_previous(e, ["listener_id"], "played_at", ["track_id"])
    gap = F.unix_micros("played_at") - F.unix_micros("prev_played_at")
    same_session = F.col("prev_played_at").isNotNull() & (gap <= F.lit(gap_minutes * 60 * 1_000_000))
    pairs = prev.where(same_session & F.col("track_id").isNotNull() & F.col("prev_track_id").isNotNull())
    return pairs.groupBy(F.col("prev_track_id").alias("from_track"), F.col("track_id").alias("to_track")).agg(
        F.count("*").alias("transitions"), F.count_distinct("listener_id").alias("listeners")
    )


TRACK_TRANSITIONS_SQL = f"""
WITH {_SESSIONS_CTE}
SELECT prev_track AS from_track, track_id AS to_track, count(*) AS transitions,
       count(DISTINCT listener_id) AS listeners
FROM o WHERE prev_at IS NOT NULL AND played_at - prev_at <= INTERVAL 30 MINUTE
  AND track_id IS NOT NULL AND prev_track IS NOT NULL
GROUP BY 1, 2"""


def repeat_listens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tracks a listener plays several times in a row, with the longest run."""
    e = _enriched(spark, source_dir).select("listener_id", "played_at", "track_id")
    prev = with_previous(e, ["listener_id"], "played_at", ["track_id"])
    continues = F.col("track_id").isNotNull() & (F.col("prev_track_id") == F.col("track_id"))
    flagged = prev.withColumn("_starts", F.when(F.coalesce(continues, F.lit(False)), 0).otherwise(1))
    runs = running_sum(flagged, ["listener_id"], "played_at", "_starts", "_run")
    lengths = (
        runs.where(F.col("track_id").isNotNull())
        .groupBy("listener_id", "_run")
        .agg(F.first("track_id").alias("track_id"), F.count("*").alias("_len"))
        .where(F.col("_len") >= 2)
    )
    return lengths.groupBy("listener_id", "track_id").agg(
        F.count("*").alias("repeat_runs"), F.max("_len").alias("longest_run"), F.sum("_len").alias("repeat_plays")
    )


REPEAT_LISTENS_SQL = f"""
WITH {_SESSIONS_CTE},
r AS (
  SELECT *, sum(CASE WHEN track_id IS NOT NULL AND prev_track = track_id THEN 0 ELSE 1 END)
            OVER (PARTITION BY listener_id ORDER BY played_at ROWS UNBOUNDED PRECEDING) AS run_no
  FROM o
), l AS (
  SELECT listener_id, run_no, any_value(track_id) AS track_id, count(*) AS len
  FROM r WHERE track_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
)
SELECT listener_id, track_id, count(*) AS repeat_runs, max(len) AS longest_run, sum(len) AS repeat_plays
FROM l GROUP BY 1, 2"""


def hourly_activity_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per listener, the share of plays in each UTC hour of the day."""
    e = _enriched(spark, source_dir)
    per_hour = e.groupBy("listener_id", F.hour("played_at").alias("hour")).agg(F.count("*").alias("plays"))
    total = F.sum("plays").over(Window.partitionBy("listener_id"))
    return per_hour.select("listener_id", F.col("hour").cast("int"), "plays", (F.col("plays") / total).alias("share"))


HOURLY_ACTIVITY_PROFILE_SQL = """
SELECT listener_id, CAST(hour(timezone('UTC', played_at)) AS INTEGER) AS hour, count(*) AS plays,
       count(*) / sum(count(*)) OVER (PARTITION BY listener_id) AS share
FROM stored_enriched GROUP BY 1, 2"""


_PROFILE = ["danceability", "energy", "valence", "acousticness", "tempo", "loudness"]


def audio_profile_per_listener(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per listener, the average audio character of what they play (per play)."""
    e = _enriched(spark, source_dir)
    return e.groupBy("listener_id").agg(
        F.count("*").alias("plays"),
        F.count("danceability").alias("featured_plays"),
        *[F.avg(m).alias(f"avg_{m}") for m in _PROFILE],
    )


AUDIO_PROFILE_PER_LISTENER_SQL = f"""
SELECT listener_id, count(*) AS plays, count(danceability) AS featured_plays,
       {', '.join(f'avg({m}) AS avg_{m}' for m in _PROFILE)}
FROM stored_enriched GROUP BY 1"""


def artist_discovery_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per listener and month: plays, artists, and artists heard for the first time."""
    e = _enriched(spark, source_dir).withColumn("month", F.to_date(F.date_trunc("month", "played_at")))
    monthly = e.groupBy("listener_id", "month").agg(
        F.count("*").alias("plays"), F.count_distinct("artist_id").alias("artists")
    )
    firsts = (
        e.where(F.col("artist_id").isNotNull())
        .groupBy("listener_id", "artist_id")
        .agg(F.min("played_at").alias("_first"))
        .groupBy("listener_id", F.to_date(F.date_trunc("month", "_first")).alias("month"))
        .agg(F.count("*").alias("new_artists"))
    )
    return monthly.join(firsts, ["listener_id", "month"], "left").select(
        "listener_id", "month", "plays", "artists", F.coalesce("new_artists", F.lit(0)).alias("new_artists")
    )


ARTIST_DISCOVERY_MONTHLY_SQL = """
WITH m AS (
  SELECT listener_id, CAST(date_trunc('month', timezone('UTC', played_at)) AS DATE) AS month,
         count(*) AS plays, count(DISTINCT artist_id) AS artists
  FROM stored_enriched GROUP BY 1, 2
), f AS (
  SELECT listener_id, CAST(date_trunc('month', min(timezone('UTC', played_at))) AS DATE) AS month
  FROM stored_enriched WHERE artist_id IS NOT NULL GROUP BY listener_id, artist_id
), n AS (SELECT listener_id, month, count(*) AS new_artists FROM f GROUP BY 1, 2)
SELECT m.listener_id, m.month, plays, artists, COALESCE(new_artists, 0) AS new_artists
FROM m LEFT JOIN n USING (listener_id, month)"""


def listening_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of consecutive active days per listener (gaps and islands over the
    small per-listener-day table)."""
    e = _enriched(spark, source_dir)
    days = e.groupBy("listener_id", F.to_date("played_at").alias("d")).agg(F.count("*").alias("n"))
    island = F.date_sub(F.col("d"), F.row_number().over(Window.partitionBy("listener_id").orderBy("d")).cast("int"))
    return (
        days.withColumn("_island", island)
        .groupBy("listener_id", "_island")
        .agg(
            F.min("d").alias("streak_start"),
            F.max("d").alias("streak_end"),
            F.count("*").cast("int").alias("days"),
            F.sum("n").alias("plays"),
        )
        .drop("_island")
    )


LISTENING_STREAKS_SQL = """
WITH d AS (
  SELECT listener_id, CAST(timezone('UTC', played_at) AS DATE) AS d, count(*) AS n FROM stored_enriched GROUP BY 1, 2
), i AS (
  SELECT *, d - CAST(row_number() OVER (PARTITION BY listener_id ORDER BY d) AS INTEGER) AS island FROM d
)
SELECT listener_id, min(d) AS streak_start, max(d) AS streak_end, CAST(count(*) AS INTEGER) AS days,
       CAST(sum(n) AS BIGINT) AS plays
FROM i GROUP BY listener_id, island"""


def artist_daily_rank(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Each day's chart of the most played artists; ties share a dense rank."""
    e = _enriched(spark, source_dir).where(F.col("artist_id").isNotNull())
    per_day = e.groupBy(F.to_date("played_at").alias("play_date"), "artist_id").agg(F.count("*").alias("plays"))
    rank = F.dense_rank().over(Window.partitionBy("play_date").orderBy(F.desc("plays")))
    return per_day.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)


ARTIST_DAILY_RANK_SQL = """
SELECT * FROM (
  SELECT CAST(timezone('UTC', played_at) AS DATE) AS play_date, artist_id, count(*) AS plays,
         CAST(dense_rank() OVER (PARTITION BY CAST(timezone('UTC', played_at) AS DATE) ORDER BY count(*) DESC)
              AS INTEGER) AS rank
  FROM stored_enriched WHERE artist_id IS NOT NULL GROUP BY 1, 2)
WHERE rank <= 10"""


def tempo_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Played tempo in 10-BPM buckets: plays, distinct tracks and listeners."""
    e = _enriched(spark, source_dir).where(F.col("tempo").isNotNull())
    bucket = (F.floor(F.col("tempo") / 10) * 10).cast("int")
    return e.groupBy(bucket.alias("bucket_start")).agg(
        F.count("*").alias("plays"),
        F.count_distinct("track_id").alias("tracks"),
        F.count_distinct("listener_id").alias("listeners"),
    )


TEMPO_HISTOGRAM_SQL = """
SELECT CAST(floor(tempo / 10) * 10 AS INTEGER) AS bucket_start, count(*) AS plays,
       count(DISTINCT track_id) AS tracks, count(DISTINCT listener_id) AS listeners
FROM stored_enriched WHERE tempo IS NOT NULL GROUP BY 1"""
