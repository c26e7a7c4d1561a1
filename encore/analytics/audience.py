"""How listeners stay, what a month meant to each of them, what they skip, and which
artists share an audience, from the enriched play table.

Dates, weeks and months are UTC.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.analytics.listening import GENRE_LIST_SQL
from encore.functions.genres import normalised_genres
from encore.operators.sequences import with_previous
from encore.session import prepare, ship_library
from encore.sources import landed


def retention(plays: DataFrame) -> DataFrame:
    """Per cohort (the Monday of a listener's first week) and week since: how many still play.

    Weeks in which nobody of a cohort played are there with 0, up to the last week with any play.
    """
    week = F.to_date(F.date_trunc("week", "played_at"))
    # A listener's weeks fit one short array, whatever they played.
    listeners = plays.groupBy("listener_id").agg(F.collect_set(week).alias("weeks")).withColumn("cohort", F.array_min("weeks"))
    active = listeners.select("cohort", F.explode("weeks").alias("week")).groupBy("cohort", "week").agg(F.count("*").alias("active"))
    last = active.agg(F.max("week").alias("last"))
    cohorts = active.where("week = cohort").select("cohort", F.col("active").alias("cohort_size")).join(F.broadcast(last))
    weeks = cohorts.select("cohort", "cohort_size", F.explode(F.sequence("cohort", "last", F.expr("INTERVAL 7 DAYS"))).alias("week"))
    found = weeks.join(active, ["cohort", "week"], "left").withColumn("active", F.coalesce("active", F.lit(0)))
    return found.select(
        "cohort", (F.date_diff("week", "cohort") / 7).cast("int").alias("week_no"), "cohort_size", "active",
        (F.col("active") / F.col("cohort_size")).alias("retention"),
    )


def monthly_recap(plays: DataFrame) -> DataFrame:
    """Per listener and month: plays, time, favourites, busiest day, and the rank among the
    favourite artist's listeners.

    Ranks come from how many listeners have each number of plays of an artist, so an artist's
    listeners are never sorted in one place.
    """
    key = ["listener_id", "month"]
    month = plays.withColumn("month", F.to_date(F.date_trunc("month", "played_at")))

    def top(rows: DataFrame, value: str, name: str) -> DataFrame:
        """The ``value`` on most rows of each listener and month; of equals, the smallest."""
        counts = rows.where(F.col(value).isNotNull()).groupBy(*key, value).agg(F.count("*").alias("n"))
        best = F.min(F.struct((-F.col("n")).alias("less"), value)).alias("best")
        return counts.groupBy(*key).agg(best).select(*key, F.col(f"best.{value}").alias(name), (-F.col("best.less")).alias(f"{name}_plays"))

    totals = month.groupBy(*key).agg(F.count("*").alias("plays"), F.coalesce(F.sum("duration_ms"), F.lit(0)).cast("bigint").alias("listened_ms"))
    tracks = top(month, "track_id", "top_track_id")
    artists = top(month, "artist_id", "top_artist_id")
    genres = top(month.select(*key, F.explode(normalised_genres(F.col("genres"))).alias("genre")), "genre", "top_genre")
    days = top(month.withColumn("day", F.to_date("played_at")), "day", "busiest_day")

    fans = month.where("artist_id IS NOT NULL").groupBy("listener_id", "month", "artist_id").agg(F.count("*").alias("n"))
    levels = fans.groupBy("month", "artist_id", "n").agg(F.count("*").alias("listeners"))
    artist = Window.partitionBy("month", "artist_id")
    more = artist.orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = levels.select(
        "month", F.col("artist_id").alias("top_artist_id"), F.col("n").alias("top_artist_id_plays"),
        F.sum("listeners").over(artist).alias("artist_listeners"), (F.coalesce(F.sum("listeners").over(more), F.lit(0)) + 1).alias("fan_rank"),
    )
    recap = totals.join(tracks, key, "left").join(artists, key, "left").join(genres, key, "left").join(days, key, "left")
    recap = recap.join(ranks, ["month", "top_artist_id", "top_artist_id_plays"], "left")
    return recap.select(
        *key, "plays", "listened_ms", "top_track_id", "top_artist_id", F.col("top_artist_id_plays").alias("top_artist_plays"),
        "artist_listeners", "fan_rank", "top_genre", "busiest_day",
    )


def skip_rates(plays: DataFrame) -> DataFrame:
    """Per track: plays that another followed, how many of them were cut short, and the time heard."""
    followed = with_previous(plays.select("listener_id", "played_at", "track_id", "duration_ms"), ["listener_id"], "played_at", ["track_id", "duration_ms"])
    judged = followed.where("prev_track_id IS NOT NULL AND prev_duration_ms > 0")
    micros = F.unix_micros("played_at") - F.unix_micros("prev_played_at")
    length = F.col("prev_duration_ms").cast("bigint")
    return judged.groupBy(F.col("prev_track_id").alias("track_id")).agg(
        F.count("*").alias("plays"),
        F.count_if(micros < length * 1000).alias("cut_short"),
        (F.count_if(micros < length * 1000) / F.count("*")).alias("skip_rate"),
        F.sum(F.least(length, F.floor(micros / 1000))).cast("bigint").alias("heard_ms"),
    )


#: Most artists in a block, and about as many rows as a block should have.
BLOCK, ROWS = 100_000, 2_000_000
#: Pairs of artists counted at a time.
PAIRS = 2_000_000


def _closest(cell: tuple[int, int], own: pa.Table, other: pa.Table, widest: list[int], k: int, min_common: int) -> pa.Table:
    """For each artist of a block, its ``k`` closest artists of an ``other`` block (or of its own).

    Both tables have a row (place, listener_id) per artist and listener.  Artists who share
    none but the ``widest`` listeners are not paired, so these must be fewer than ``min_common``.
    """
    block, other_block = (x.as_py() for x in cell)
    place, listener = own["place"].to_numpy(), own["listener_id"].to_numpy()
    other_place, other_listener = other["place"].to_numpy(), other["listener_id"].to_numpy()
    sizes, other_sizes = np.bincount(place), np.bincount(other_place)
    wide = []
    for who in widest:
        plays, other_plays = np.zeros(len(sizes), bool), np.zeros(len(other_sizes), bool)
        plays[place[listener == who]], other_plays[other_place[other_listener == who]] = True, True
        wide.append((plays, other_plays))

    rows, other_rows = np.flatnonzero(~np.isin(listener, widest)), np.flatnonzero(~np.isin(other_listener, widest))
    rows, other_rows = rows[np.argsort(place[rows], kind="stable")], other_rows[np.argsort(other_listener[other_rows], kind="stable")]
    place, listener, other_place, other_listener = place[rows], listener[rows], other_place[other_rows], other_listener[other_rows]
    # Each row meets the other block's artists of the same listener.
    first = np.searchsorted(other_listener, listener)
    met = np.searchsorted(other_listener, listener, side="right") - first
    before = np.concatenate([[0], np.cumsum(met)])
    artists = np.append(np.flatnonzero(np.diff(place, prepend=-1)), len(place))

    found, at = [np.zeros((3, 0), np.int64)], 0
    while at < len(artists) - 1:
        end = max(at + 1, int(np.searchsorted(before[artists], before[artists[at]] + PAIRS, side="right")) - 1)
        part = slice(artists[at], artists[end])
        n, at = met[part], end
        index = np.arange(n.sum()) + np.repeat(first[part] - (before[part] - before[part.start]), n)
        pair, common = np.unique(np.repeat(place[part], n) * len(other_sizes) + other_place[index], return_counts=True)
        x, y = np.divmod(pair, len(other_sizes))
        for plays, other_plays in wide:
            common += plays[x] & other_plays[y]
        enough = (common >= min_common) & ((x != y) | (block != other_block))
        x, y, common = x[enough], y[enough], common[enough]
        order = np.lexsort((y, -common / (sizes[x] + other_sizes[y] - common), x))
        x, y, common = x[order], y[order], common[order]
        best = np.arange(len(x)) - np.searchsorted(x, x) < k
        found.append(np.stack([x[best], y[best], common[best]]))
    x, y, common = np.concatenate(found, axis=1)
    columns = [np.full(len(x), block), x, np.full(len(x), other_block), y, common]
    return pa.table([pa.array(c, pa.int64()) for c in columns], ["block", "place", "other_block", "other_place", "common"])


def related(plays: DataFrame, k: int = 10, min_common: int = 3, size: int = BLOCK) -> DataFrame:
    """Per artist, the ``k`` artists whose listeners overlap most with its own.

    Only artists with at least ``min_common`` listeners in common count.  Pairs of artists
    are never rows: blocks of at most ``size`` artists meet, and only artists with a listener
    in common are counted.  The ``min_common`` - 1 listeners of most artists pair nobody, as
    such artists share another listener too; so someone who plays nearly every artist costs no
    more than their own rows.
    """
    ship_library(plays.sparkSession)
    fans = plays.where("artist_id IS NOT NULL").select("artist_id", "listener_id").distinct()
    artists = fans.groupBy("artist_id").agg(F.count("*").alias("listeners"))
    n, pairs = artists.agg(F.count("*"), F.coalesce(F.sum("listeners"), F.lit(0))).first()
    # Blocks are filled to two thirds on average; a few at least, so that several tasks share the work.
    blocks = max(1, -(-n // (size * 2 // 3)), -(-pairs // ROWS), min(4, n // 1000))
    widest = fans.groupBy("listener_id").count().orderBy(F.desc("count"), "listener_id").limit(max(0, min_common - 1))
    widest = [r["listener_id"] for r in widest.collect()]
    order = Window.partitionBy("bucket").orderBy("artist_id")
    placed = artists.withColumn("bucket", F.pmod(F.xxhash64("artist_id"), F.lit(blocks))).withColumn("n", F.row_number().over(order) - 1)
    # A bucket that is larger than a block goes on in further blocks.
    further = F.floor(F.col("n") / size)
    placed = placed.select("artist_id", "listeners", (F.col("bucket") + further * blocks).alias("block"), (F.col("n") % size).cast("long").alias("place"))
    numbers = placed.select("block").distinct()
    rows = fans.join(placed, "artist_id").join(F.broadcast(numbers.agg(F.collect_list("block").alias("blocks"))))
    rows = rows.select("listener_id", "place", "block", F.explode("blocks").alias("met"))
    own = rows.select(F.col("block").alias("first"), F.col("met").alias("second"), "place", "listener_id")
    met = rows.select(F.col("met").alias("first"), F.col("block").alias("second"), F.col("place").alias("place"), F.col("listener_id").alias("listener_id"))
    best = own.groupBy("first", "second").cogroup(met.groupBy("first", "second")).applyInArrow(
        lambda cell, a, b: _closest(cell, a, b, widest, k, min_common), "block long, place long, other_block long, other_place long, common long"
    )
    other = placed.select(
        F.col("artist_id").alias("related_id"), F.col("listeners").alias("other_listeners"), F.col("block").alias("other_block"), F.col("place").alias("other_place")
    )
    pairs = best.join(placed, ["block", "place"]).join(other, ["other_block", "other_place"])
    pairs = pairs.withColumn("similarity", F.col("common") / (F.col("listeners") + F.col("other_listeners") - F.col("common")))
    rank = F.row_number().over(Window.partitionBy("artist_id").orderBy(F.desc("similarity"), "related_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("artist_id", "rank", "related_id", "common", "similarity")


def _plays(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return landed.stored_enriched(spark, source_dir)


def listener_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each week's new listeners who still play in later weeks."""
    return retention(_plays(spark, source_dir))


def monthly_listener_recap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each listener's month in review."""
    return monthly_recap(_plays(spark, source_dir))


def skip_rate_per_track(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each track is cut short by the next play."""
    return skip_rates(_plays(spark, source_dir))


def related_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each artist, the ten artists with the most similar audience."""
    return related(_plays(spark, source_dir))


_PLAYS = "e AS (SELECT * REPLACE (timezone('UTC', played_at) AS played_at) FROM stored_enriched)"

LISTENER_RETENTION_SQL = f"""
WITH {_PLAYS},
w AS (SELECT DISTINCT listener_id, CAST(date_trunc('week', played_at) AS DATE) AS week FROM e),
c AS (SELECT listener_id, min(week) AS cohort FROM w GROUP BY 1),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY 1),
n AS (SELECT cohort, cohort_size, unnest(range(0, 1 + ((SELECT max(week) FROM w) - cohort) // 7)) AS week_no FROM s),
a AS (SELECT cohort, (week - cohort) // 7 AS week_no, count(*) AS active FROM w JOIN c USING (listener_id) GROUP BY 1, 2)
SELECT cohort, CAST(week_no AS INTEGER) AS week_no, cohort_size, coalesce(active, 0) AS active, coalesce(active, 0) / cohort_size AS retention
FROM n LEFT JOIN a USING (cohort, week_no)"""

MONTHLY_LISTENER_RECAP_SQL = f"""
WITH {_PLAYS},
m AS (SELECT *, CAST(date_trunc('month', played_at) AS DATE) AS month, CAST(played_at AS DATE) AS day, {GENRE_LIST_SQL} AS gl FROM e),
t AS (SELECT listener_id, month, track_id, row_number() OVER (PARTITION BY listener_id, month ORDER BY count(*) DESC, track_id) AS r
      FROM m WHERE track_id IS NOT NULL GROUP BY 1, 2, 3),
f AS (SELECT listener_id, month, artist_id, count(*) AS n FROM m WHERE artist_id IS NOT NULL GROUP BY 1, 2, 3),
a AS (SELECT *, row_number() OVER (PARTITION BY listener_id, month ORDER BY n DESC, artist_id) AS r,
             count(*) OVER (PARTITION BY month, artist_id) AS listeners, rank() OVER (PARTITION BY month, artist_id ORDER BY n DESC) AS fan_rank FROM f),
g AS (SELECT listener_id, month, genre, row_number() OVER (PARTITION BY listener_id, month ORDER BY count(*) DESC, genre) AS r
      FROM (SELECT listener_id, month, unnest(gl) AS genre FROM m) GROUP BY 1, 2, 3),
d AS (SELECT listener_id, month, day, row_number() OVER (PARTITION BY listener_id, month ORDER BY count(*) DESC, day) AS r FROM m GROUP BY 1, 2, 3)
SELECT s.listener_id, s.month, s.plays, s.listened_ms, t.track_id AS top_track_id, a.artist_id AS top_artist_id, a.n AS top_artist_plays,
       a.listeners AS artist_listeners, a.fan_rank, g.genre AS top_genre, d.day AS busiest_day
FROM (SELECT listener_id, month, count(*) AS plays, CAST(coalesce(sum(duration_ms), 0) AS BIGINT) AS listened_ms FROM m GROUP BY 1, 2) s
LEFT JOIN t ON s.listener_id = t.listener_id AND s.month = t.month AND t.r = 1
LEFT JOIN a ON s.listener_id = a.listener_id AND s.month = a.month AND a.r = 1
LEFT JOIN g ON s.listener_id = g.listener_id AND s.month = g.month AND g.r = 1
LEFT JOIN d ON s.listener_id = d.listener_id AND s.month = d.month AND d.r = 1"""

SKIP_RATE_PER_TRACK_SQL = f"""
WITH {_PLAYS},
n AS (SELECT *, epoch_us(lead(played_at) OVER (PARTITION BY listener_id ORDER BY played_at)) - epoch_us(played_at) AS us FROM e),
j AS (SELECT * FROM n WHERE track_id IS NOT NULL AND duration_ms > 0 AND us IS NOT NULL)
SELECT track_id, count(*) AS plays, count(*) FILTER (us < duration_ms * 1000::BIGINT) AS cut_short,
       count(*) FILTER (us < duration_ms * 1000::BIGINT) / count(*) AS skip_rate, CAST(sum(least(duration_ms, us // 1000)) AS BIGINT) AS heard_ms
FROM j GROUP BY 1"""

RELATED_ARTISTS_SQL = """
WITH f AS (SELECT DISTINCT artist_id, listener_id FROM stored_enriched WHERE artist_id IS NOT NULL),
n AS (SELECT artist_id, count(*) AS n FROM f GROUP BY 1),
c AS (SELECT a.artist_id, b.artist_id AS related_id, count(*) AS common FROM f a JOIN f b USING (listener_id)
      WHERE a.artist_id <> b.artist_id GROUP BY 1, 2 HAVING count(*) >= 3),
s AS (SELECT c.*, common / (a.n + b.n - common) AS similarity FROM c JOIN n a USING (artist_id) JOIN n b ON c.related_id = b.artist_id)
SELECT artist_id, CAST(rank AS INTEGER) AS rank, related_id, common, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY similarity DESC, related_id) AS rank FROM s) WHERE rank <= 10"""
