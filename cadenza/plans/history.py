"""Crawl history of artists: current versions, merges, follower changes and validity intervals.

The newest version of an id is the row with the greatest ``(crawled_at, _id)``.
It is found with a ``max`` over a struct led by those two fields, an aggregate
Spark combines map-side, so an id crawled very often never lands whole in one
task, and a late row (older ``crawled_at``) can never replace a newer one.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.columns import first_element

CURRENT_ARTIST_COLUMNS = ("id", "name", "followers", "popularity", "genres", "image_url", "crawled_at")


def artist_versions(artist_docs: DataFrame) -> DataFrame:
    """Raw artist rows with a non-null id, shaped as current-artist rows plus ``_id``."""
    return artist_docs.filter(F.col("id").isNotNull()).select(
        "id",
        "name",
        F.col("followers.total").alias("followers"),
        "popularity",
        "genres",
        first_element("images", "url").alias("image_url"),
        "crawled_at",
        "_id",
    )


def newest_per_id(versions: DataFrame) -> DataFrame:
    """One row per id: the greatest by ``(crawled_at, _id)``; keeps ``_id`` for later merges."""
    payload = [c for c in versions.columns if c not in ("id", "crawled_at", "_id")]
    best = F.max(F.struct("crawled_at", "_id", *payload)).alias("best")
    return versions.groupBy("id").agg(best).select("id", *[f"best.{c}" for c in payload], "best.crawled_at", "best._id")


def latest_artists(artist_docs: DataFrame) -> DataFrame:
    return newest_per_id(artist_versions(artist_docs)).select(*CURRENT_ARTIST_COLUMNS)


def merge_current_artists(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of raw artist rows into a current-artist table (with ``_id``) keyed by id.

    A stored row is replaced only by a row with a greater ``(crawled_at, _id)``;
    merging the same batch again changes nothing.
    """
    incoming = artist_versions(batch)
    if target is not None:
        incoming = incoming.unionByName(target.select(*incoming.columns))
    return newest_per_id(incoming)


def follower_changes(artist_docs: DataFrame) -> DataFrame:
    rows = artist_docs.filter(F.col("id").isNotNull()).select(
        "id", "crawled_at", "_id", F.col("followers.total").alias("followers")
    )
    order = F.struct("crawled_at", "_id", "followers")
    return (
        rows.groupBy("id")
        .agg(
            F.count_distinct("crawled_at").alias("crawls"),
            F.min(order).alias("first"),
            F.max(order).alias("last"),
        )
        .filter(F.col("crawls") >= 2)
        .select(
            "id",
            "crawls",
            F.col("first.followers").alias("first_followers"),
            F.col("last.followers").alias("last_followers"),
            (F.col("last.followers").cast("bigint") - F.col("first.followers").cast("bigint")).alias("change"),
            F.col("first.crawled_at").alias("first_at"),
            F.col("last.crawled_at").alias("last_at"),
        )
    )


def artist_history(artist_docs: DataFrame) -> DataFrame:
    """Validity intervals of each artist's (name, followers, popularity, genres) over crawl time.

    A version starts at an id's first row and wherever those four values
    differ from the previous row's (nulls equal, lists element by element).
    """
    rows = artist_docs.filter(F.col("id").isNotNull()).select(
        "id", "crawled_at", "_id", "name", F.col("followers.total").alias("followers"), "popularity", "genres"
    )
    by_time = Window.partitionBy("id").orderBy("crawled_at", "_id")
    same = F.lit(True)
    for c in ("name", "followers", "popularity", "genres"):
        same = same & F.lag(c).over(by_time).eqNullSafe(F.col(c))
    starts = rows.withColumn("_first", F.row_number().over(by_time) == 1).withColumn("_same", same).filter(
        F.col("_first") | ~F.col("_same")
    )
    next_start = Window.partitionBy("id").orderBy("crawled_at", "_id")
    return starts.select(
        "id",
        "name",
        "followers",
        "popularity",
        "genres",
        F.col("crawled_at").alias("valid_from"),
        F.lead("crawled_at").over(next_start).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def merge_artist_history(stored: DataFrame, stored_docs: DataFrame, new_docs: DataFrame) -> DataFrame:
    """History after new documents arrive.

    Ids the new documents touch are rebuilt from all their raw rows (stored and
    new), since a late row can split or merge earlier intervals; every other
    id keeps its stored intervals unchanged.
    """
    touched = new_docs.filter(F.col("id").isNotNull()).select("id").distinct()
    rows = stored_docs.join(touched, "id", "left_semi").unionByName(new_docs.select(*stored_docs.columns))
    return stored.join(touched, "id", "left_anti").unionByName(artist_history(rows))


def month_starts(docs: DataFrame) -> list[datetime]:
    """00:00 UTC on the first of each month after the earliest crawl and not after the latest."""
    first, last = docs.agg(F.unix_seconds(F.min("crawled_at")), F.unix_micros(F.max("crawled_at"))).first()
    found: list[datetime] = []
    if first is not None:
        month = datetime.fromtimestamp(first, timezone.utc).replace(day=1, hour=0, minute=0, second=0, microsecond=0)
        while (month := (month + timedelta(days=32)).replace(day=1)).timestamp() * 1_000_000 <= last:
            found.append(month)
    return found


def versions_at(docs: DataFrame, moments: Sequence[datetime], *fields: Column) -> DataFrame:
    """``(moment, id, *fields)``: for each moment, by its number, the newest document of every id crawled by then.

    A document first counts at the first moment that is not before its crawl.
    The newest of each id and such moment then holds until the next one, so
    no document is copied to moments at which a newer one is known.
    """
    times = F.array(*(F.lit(round(m.timestamp() * 1_000_000)) for m in moments))
    from_moment = F.size(F.filter(times, lambda m: m < F.unix_micros("crawled_at")))
    rows = docs.filter("id is not null").select("id", from_moment.alias("since"), F.struct("crawled_at", "_id", *fields).alias("row"))
    newest = rows.filter(F.col("since") < len(moments)).groupBy("id", "since").agg(F.max("row").alias("row"))
    until = F.lead("since", 1, len(moments)).over(Window.partitionBy("id").orderBy("since"))
    spans = newest.select("id", "row.*", F.sequence("since", until - 1).alias("moments")).drop("crawled_at", "_id")
    return spans.withColumn("moment", F.explode("moments")).drop("moments")


def catalogue_as_of(tracks: DataFrame, albums: DataFrame, artists: DataFrame, moments: Sequence[datetime] | None = None) -> DataFrame:
    """Every track as it was known at each of ``moments``, with what was then known of its album and artist.

    The tables hold raw documents. By default the moments are the starts of the
    months that the track documents span.
    """
    moments = sorted(set(month_starts(tracks) if moments is None else moments))
    track = versions_at(
        tracks, moments, F.col("name").alias("track_name"), F.col("popularity").alias("track_popularity"), F.col("album_id"), F.col("artist_id")
    )
    album = versions_at(albums, moments, F.col("name").alias("album_name"), F.col("release_date"))
    artist = versions_at(
        artists,
        moments,
        F.col("name").alias("artist_name"),
        F.col("popularity").alias("artist_popularity"),
        F.col("followers.total").alias("followers"),
        F.col("genres"),
    )
    times = F.array(*(F.lit(round(m.timestamp() * 1_000_000)) for m in moments)).cast("array<bigint>")
    return (
        track.withColumnRenamed("id", "track_id")
        .join(album.withColumnRenamed("id", "album_id"), ["moment", "album_id"], "left")
        .join(artist.withColumnRenamed("id", "artist_id"), ["moment", "artist_id"], "left")
        .select(
            F.timestamp_micros(F.get(times, F.col("moment"))).alias("as_of"),
            "track_id",
            "track_name",
            "track_popularity",
            "album_id",
            "album_name",
            "release_date",
            "artist_id",
            "artist_name",
            "artist_popularity",
            "followers",
            "genres",
        )
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _newest_by_moment(table: str) -> str:
    return f"""SELECT m, d.* FROM moments JOIN {table} d ON d.crawled_at <= m WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY m, id ORDER BY crawled_at DESC, _id DESC) = 1"""


CATALOGUE_AS_OF_SQL = f"""
WITH span AS (SELECT min(crawled_at) AS first, max(crawled_at) AS last FROM track_docs),
months AS (SELECT unnest(generate_series(date_trunc('month', first), last, INTERVAL 1 MONTH)) AS m FROM span),
moments AS (SELECT m FROM months, span WHERE m > first),
t AS ({_newest_by_moment("track_docs")}), al AS ({_newest_by_moment("album_docs")}), ar AS ({_newest_by_moment("artist_docs")})
SELECT t.m AS as_of, t.id AS track_id, t.name AS track_name, t.popularity AS track_popularity, t.album_id, al.name AS album_name,
       al.release_date, t.artist_id, ar.name AS artist_name, ar.popularity AS artist_popularity, ar.followers.total AS followers, ar.genres
FROM t LEFT JOIN al ON al.m = t.m AND al.id = t.album_id LEFT JOIN ar ON ar.m = t.m AND ar.id = t.artist_id
"""

LATEST_ARTISTS_SQL = """
SELECT id, name, followers.total AS followers, popularity, genres, images[1].url AS image_url, crawled_at
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY crawled_at DESC, _id DESC) AS rn
      FROM artist_docs WHERE id IS NOT NULL) WHERE rn = 1"""

FOLLOWER_CHANGES_SQL = """
WITH r AS (
  SELECT id, crawled_at, _id, followers.total AS f,
         row_number() OVER (PARTITION BY id ORDER BY crawled_at, _id) AS a,
         row_number() OVER (PARTITION BY id ORDER BY crawled_at DESC, _id DESC) AS z
  FROM artist_docs WHERE id IS NOT NULL
)
SELECT id, count(DISTINCT crawled_at) AS crawls, max(f) FILTER (WHERE a = 1) AS first_followers,
       max(f) FILTER (WHERE z = 1) AS last_followers,
       CAST(max(f) FILTER (WHERE z = 1) AS BIGINT) - CAST(max(f) FILTER (WHERE a = 1) AS BIGINT) AS change,
       max(crawled_at) FILTER (WHERE a = 1) AS first_at, max(crawled_at) FILTER (WHERE z = 1) AS last_at
FROM r GROUP BY id HAVING count(DISTINCT crawled_at) >= 2"""

ARTIST_HISTORY_SQL = """
WITH r AS (
  SELECT id, crawled_at, _id, name, followers.total AS followers, popularity, genres,
         row_number() OVER w AS rn,
         lag(name) OVER w AS p_name, lag(followers.total) OVER w AS p_followers,
         lag(popularity) OVER w AS p_popularity, lag(genres) OVER w AS p_genres
  FROM artist_docs WHERE id IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY crawled_at, _id)
), s AS (
  SELECT * FROM r WHERE rn = 1 OR NOT (name IS NOT DISTINCT FROM p_name AND followers IS NOT DISTINCT FROM p_followers
        AND popularity IS NOT DISTINCT FROM p_popularity AND genres IS NOT DISTINCT FROM p_genres)
)
SELECT id, name, followers, popularity, genres, crawled_at AS valid_from,
       lead(crawled_at) OVER (PARTITION BY id ORDER BY crawled_at, _id) AS valid_to,
       lead(crawled_at) OVER (PARTITION BY id ORDER BY crawled_at, _id) IS NULL AS is_current
FROM s"""
