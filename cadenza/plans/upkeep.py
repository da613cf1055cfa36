"""What to look after in a growing catalogue: drifting genres, ageing documents, tracks no search can find."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.columns import utc_day
from cadenza.operators.numbering import number_in_order
from cadenza.schemas import COLLECTIONS
from cadenza.sources.documents import RawCatalog


#: Binary digits of a sketch's number of counters; 12 give estimates within about 1.6 % (one standard deviation).
SKETCH_BITS = 12


def genre_trends_by_crawl_month(tracks: DataFrame, genres: DataFrame) -> DataFrame:
    """Distinct tracks and their mean popularity for each genre and UTC month of crawl.

    Within a month a track counts once, by its latest raw document. ``genres``
    is the gold bridge of artists and genres.
    """
    month = F.trunc(utc_day("crawled_at"), "month")
    latest = (
        tracks.filter("id is not null")
        .groupBy("id", month.alias("month"))
        .agg(F.max(F.struct("crawled_at", "_id", "popularity", "artist_id")).alias("last"))
        .select("month", F.col("last.popularity").alias("popularity"), F.col("last.artist_id").alias("artist_id"))
    )
    # Tracks of one artist are summed before they meet the artist's genres.
    by_artist = latest.groupBy("artist_id", "month").agg(
        F.count(F.lit(1)).alias("tracks"), F.sum("popularity").alias("total"), F.count("popularity").alias("known")
    )
    known = genres.filter("genre is not null").select("artist_id", "genre").distinct()
    return (
        by_artist.join(known, "artist_id")
        .groupBy("genre", "month")
        .agg(F.sum("tracks").alias("tracks"), F.expr("try_divide(sum(total), sum(known))").cast("double").alias("avg_popularity"))
    )


def stale_documents(raw: RawCatalog, days: int = 30, as_of: datetime | None = None) -> DataFrame:
    """Ids whose newest crawl lies more than ``days`` before ``as_of``, by default the newest crawl of all collections."""
    newest = None
    for collection in COLLECTIONS:
        own = raw.get(collection).groupBy("id").agg(F.max("crawled_at").alias("last_crawled_at"))
        own = own.select(F.lit(collection).alias("collection"), "id", "last_crawled_at")
        newest = own if newest is None else newest.unionByName(own)
    limit = newest.agg(F.max("last_crawled_at")).scalar() if as_of is None else F.lit(as_of)
    return newest.filter(F.col("id").isNotNull() & (F.col("last_crawled_at") < limit - F.make_dt_interval(F.lit(days))))


#: Ids that one request may ask for.
REQUEST_SIZES = {"albums": 20, "tracks": 50, "audio_features": 100}


def recrawl_requests(raw: RawCatalog, path: str, days: int = 30, as_of: datetime | None = None) -> DataFrame:
    """The fewest requests that fetch every missing and every stale album, track and set of audio features.

    Missing are ids that another collection refers to; they come first, then
    stale ones (see :func:`stale_documents`), longest uncrawled first. The ids
    in their order are stored at ``path``.
    """
    tracks, features = raw.tracks.select("id", "album_id"), raw.features.select("id")
    endpoint = F.when(F.col("collection") == "features", "audio_features").otherwise(F.col("collection")).alias("endpoint")
    wanted = stale_documents(raw, days, as_of).filter("collection <> 'artists'").select(endpoint, "last_crawled_at", "id")
    for name, referred, known in (
        ("albums", tracks.select(F.col("album_id").alias("id")), raw.albums),
        ("tracks", features, tracks),
        ("audio_features", tracks.select("id"), features),
    ):
        missing = referred.filter("id is not null").distinct().join(known.select("id"), "id", "left_anti")
        # Without a last crawl, missing ids sort before all stale ones.
        wanted = wanted.unionByName(missing.select(F.lit(name).alias("endpoint"), F.lit(None).cast("timestamp").alias("last_crawled_at"), "id"))
    numbered = number_in_order(wanted, ["last_crawled_at", "id"], path, ["endpoint"])
    size = F.create_map(*(F.lit(v) for item in REQUEST_SIZES.items() for v in item))[F.col("endpoint")]
    request = (F.floor(F.col("number") / size) + 1).alias("request_no")
    ids = F.array_sort(F.collect_list(F.struct("number", "id")))["id"]
    return numbered.groupBy("endpoint", request).agg(F.array_join(ids, ",").alias("request_key"), F.count(F.lit(1)).cast("int").alias("ids"))


def unsearchable_tracks(gold: dict[str, DataFrame], artists: DataFrame) -> DataFrame:
    """Gold tracks that miss an album, a genre or audio features, and so never reach the search table.

    ``artists`` holds the raw artist documents, which tell an artist without
    genres from one never crawled.
    """
    result = gold["tracks"].select("track_id", "album_id", "artist_id").distinct()
    for flag, key, known in (
        ("has_album", "album_id", gold["albums"].select("album_id")),
        ("known_artist", "artist_id", artists.select(F.col("id").alias("artist_id"))),
        ("has_genre", "artist_id", gold["genres"].select("artist_id")),
        ("has_features", "track_id", gold["features"].select("track_id")),
    ):
        there = known.filter(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))
        result = result.join(there, key, "left").fillna(False, [flag])
    return result.filter("not (has_album and has_genre and has_features)").select(
        "track_id", "album_id", "artist_id", "has_album", "known_artist", "has_genre", "has_features"
    )


def lost_documents(delivered: DataFrame, raw: RawCatalog) -> DataFrame:
    """Documents that responses delivered for ingested seeds but that no collection holds.

    ``delivered`` has a row ``(seed_pos, entity, doc_id)`` for each delivery. A
    backfill from ``first_seed_pos`` on brings a lost document back.
    """
    found = delivered.filter("doc_id is not null").groupBy("entity", "doc_id").agg(
        F.min("seed_pos").alias("first_seed_pos"), F.count_distinct("seed_pos").alias("seeds")
    )
    for collection in COLLECTIONS:
        own = raw.get(collection).select(F.lit(collection.removesuffix("s")).alias("entity"), F.col("id").alias("doc_id"))
        found = found.join(own, ["entity", "doc_id"], "left_anti")
    return found


def daily_reach(raw: RawCatalog) -> DataFrame:
    """``(collection, day, ids)``: for each UTC day of crawl a sketch of the ids crawled, from which their number is estimated."""
    days = [
        raw.get(c).filter("id is not null").groupBy(F.lit(c).alias("collection"), utc_day("crawled_at").alias("day")).agg(
            F.hll_sketch_agg("id", F.lit(SKETCH_BITS)).alias("ids")
        )
        for c in COLLECTIONS
    ]
    return reduce(DataFrame.unionByName, days)


def merged_reach(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored daily sketches with those of newly landed documents; late documents count on their own day, repeated ones once."""
    return stored.unionByName(new).groupBy("collection", "day").agg(F.hll_union_agg("ids").alias("ids"))


def month_ranges(reach: DataFrame) -> list[tuple[date, date]]:
    """Every run of whole consecutive months from the first crawl to the last, as first and last days."""
    first, last = reach.agg(F.min("day"), F.max("day")).first()
    if first is None:
        return []
    starts = [first.replace(day=1)]
    while starts[-1] <= last:
        starts.append((starts[-1] + timedelta(days=32)).replace(day=1))
    return [(a, b - timedelta(days=1)) for i, a in enumerate(starts) for b in starts[i + 1 :]]


def reach_between_days(reach: DataFrame, ranges: Sequence[tuple[date, date]]) -> DataFrame:
    """About how many different ids each collection got in each range of days, from the daily sketches alone."""
    wanted = reach.sparkSession.createDataFrame(list(ranges), "first_day date, last_day date").distinct()
    wanted = wanted.withColumn("collection", F.explode(F.array(*map(F.lit, COLLECTIONS))))
    days = wanted.withColumn("day", F.explode(F.sequence("first_day", "last_day"))).join(reach, ["collection", "day"])
    keys = ["first_day", "last_day", "collection"]
    found = days.groupBy(*keys).agg(F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("ids_estimate"))
    return wanted.join(found, keys, "left").fillna(0, ["ids_estimate"])


# ---------------------------------------------------------------- reference SQL (DuckDB)

GENRE_TRENDS_BY_CRAWL_MONTH_SQL = """
WITH latest AS (
  SELECT date_trunc('month', crawled_at)::date AS month, popularity, artist_id FROM track_docs WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, date_trunc('month', crawled_at) ORDER BY crawled_at DESC, _id DESC) = 1
), known AS (SELECT DISTINCT id AS artist_id, g.genre FROM artist_docs, unnest(genres) AS g(genre) WHERE g.genre IS NOT NULL)
SELECT genre, month, count(*) AS tracks, avg(popularity) AS avg_popularity FROM latest JOIN known USING (artist_id) GROUP BY ALL
"""

_ALL_IDS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS collection, id, crawled_at FROM {table}"
    for name, table in (("artists", "artist_docs"), ("albums", "album_docs"), ("tracks", "track_docs"), ("features", "feature_docs"))
)
STALE_DOCUMENTS_SQL = f"""
WITH every AS ({_ALL_IDS_SQL})
SELECT collection, id, max(crawled_at) AS last_crawled_at FROM every WHERE id IS NOT NULL
GROUP BY ALL HAVING max(crawled_at) < (SELECT max(crawled_at) FROM every) - INTERVAL 30 DAY
"""

RECRAWL_REQUESTS_SQL = f"""
WITH stale AS ({STALE_DOCUMENTS_SQL}), wanted AS (
  SELECT CASE collection WHEN 'features' THEN 'audio_features' ELSE collection END AS endpoint, id, last_crawled_at
  FROM stale WHERE collection <> 'artists'
  UNION ALL SELECT DISTINCT 'albums', album_id, NULL FROM track_docs t WHERE NOT EXISTS (SELECT 1 FROM album_docs a WHERE a.id = t.album_id)
  UNION ALL SELECT DISTINCT 'tracks', id, NULL FROM feature_docs f WHERE NOT EXISTS (SELECT 1 FROM track_docs t WHERE t.id = f.id)
  UNION ALL SELECT DISTINCT 'audio_features', id, NULL FROM track_docs t WHERE NOT EXISTS (SELECT 1 FROM feature_docs f WHERE f.id = t.id)
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY endpoint ORDER BY last_crawled_at NULLS FIRST, id) - 1 AS n FROM wanted WHERE id IS NOT NULL
)
SELECT endpoint, n // CASE endpoint WHEN 'albums' THEN 20 WHEN 'tracks' THEN 50 ELSE 100 END + 1 AS request_no,
       string_agg(id, ',' ORDER BY n) AS request_key, count(*)::INTEGER AS ids
FROM numbered GROUP BY ALL
"""

UNSEARCHABLE_TRACKS_SQL = """
WITH bare AS (SELECT DISTINCT id AS track_id, album_id, artist_id FROM track_docs
              WHERE coalesce(disc_number::text, duration_ms::text, explicit::text, id, name, uri, artist_id, album_id) IS NOT NULL),
flags AS (
  SELECT *, album_id IS NOT NULL AND EXISTS (SELECT 1 FROM album_docs a WHERE a.id = album_id) AS has_album,
         artist_id IS NOT NULL AND EXISTS (SELECT 1 FROM artist_docs a WHERE a.id = bare.artist_id) AS known_artist,
         artist_id IS NOT NULL AND EXISTS (SELECT 1 FROM artist_docs a WHERE a.id = bare.artist_id AND len(a.genres) > 0) AS has_genre,
         track_id IS NOT NULL AND EXISTS (SELECT 1 FROM feature_docs f WHERE f.id = track_id) AS has_features
  FROM bare)
SELECT * FROM flags WHERE NOT (has_album AND has_genre AND has_features)
"""
