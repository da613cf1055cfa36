"""Catalogue analytics over the gold tables and the search table.

Aggregations pre-aggregate each side to one row per key before joining, so a
hot artist (a large share of all tracks or albums) only ever meets Spark's
map-side partial aggregation, never a skewed join partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.columns import normalize_text, release_year
from cadenza.plans.layers import CATALOG_CTES_SQL


def _no_nan(c: str) -> Column:
    return F.when(F.isnan(F.col(c)), None).otherwise(F.col(c))


def artist_catalog_summary(artists: DataFrame, albums: DataFrame, tracks: DataFrame) -> DataFrame:
    base = (
        artists.filter(F.col("artist_id").isNotNull())
        .groupBy("artist_id")
        .agg(F.min("artist_name").alias("artist_name"), F.max("followers").alias("followers"))
    )
    album_counts = (
        albums.filter(F.col("artist_id").isNotNull())
        .groupBy("artist_id")
        .agg(F.count_distinct("album_id").alias("albums"))
    )
    track_stats = (
        tracks.filter(F.col("artist_id").isNotNull())
        .groupBy("artist_id")
        .agg(F.count_distinct("track_id").alias("tracks"), F.avg("track_popularity").alias("avg_track_popularity"))
    )
    return (
        base.join(album_counts, "artist_id", "left")
        .join(track_stats, "artist_id", "left")
        .select(
            "artist_id",
            "artist_name",
            "followers",
            F.coalesce("albums", F.lit(0)).alias("albums"),
            F.coalesce("tracks", F.lit(0)).alias("tracks"),
            "avg_track_popularity",
        )
    )


def _artist_peaks(artists: DataFrame) -> DataFrame:
    """Greatest popularity and followers per non-null artist id."""
    return (
        artists.filter(F.col("artist_id").isNotNull())
        .groupBy("artist_id")
        .agg(F.max("artist_popularity").alias("popularity"), F.max("followers").alias("followers"))
    )


def genre_popularity(genres: DataFrame, artists: DataFrame) -> DataFrame:
    carried = genres.filter(F.col("genre").isNotNull()).select("genre", "artist_id").distinct()
    peaks = _artist_peaks(artists).withColumn("known", F.lit(True))
    return (
        carried.join(peaks, "artist_id", "left")
        .groupBy("genre")
        .agg(
            F.count("artist_id").alias("artists"),
            F.count_if(F.col("known") & F.col("artist_id").isNotNull()).alias("known_artists"),
            F.avg("popularity").alias("avg_popularity"),
            F.coalesce(F.sum("followers"), F.lit(0)).cast("bigint").alias("total_followers"),
        )
    )


def release_year_trends(search: DataFrame) -> DataFrame:
    return search.groupBy("track_release_year").agg(
        F.count_distinct("track_id").alias("tracks"),
        F.avg(_no_nan("danceability")).alias("avg_danceability"),
        F.avg(_no_nan("energy")).alias("avg_energy"),
        F.avg(_no_nan("valence")).alias("avg_valence"),
        F.avg(_no_nan("tempo")).alias("avg_tempo"),
        F.avg(_no_nan("loudness")).alias("avg_loudness"),
    )


def label_summary(albums: DataFrame) -> DataFrame:
    return (
        albums.filter(F.col("label").isNotNull())
        .groupBy("label")
        .agg(
            F.count_distinct("album_id").alias("albums"),
            F.count_distinct("artist_id").alias("artists"),
            F.avg("album_popularity").alias("avg_album_popularity"),
        )
    )


def top_tracks_per_artist(tracks: DataFrame, k: int = 10) -> DataFrame:
    """Each artist's ``k`` most popular first-credited tracks.

    Spark applies the per-artist limit before the shuffle as well as after it,
    so even the hottest artist sends at most ``k`` rows per input partition.
    """
    per_track = (
        tracks.filter(F.col("artist_id").isNotNull() & F.col("track_id").isNotNull())
        .groupBy("artist_id", "track_id")
        .agg(F.max("track_popularity").alias("track_popularity"), F.min("track_name").alias("track_name"))
    )
    w = Window.partitionBy("artist_id").orderBy(F.col("track_popularity").desc_nulls_last(), F.col("track_id").asc())
    return (
        per_track.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("artist_id", "rank", "track_id", "track_name", "track_popularity")
    )


def artist_rank_in_genre(genres: DataFrame, artists: DataFrame) -> DataFrame:
    """Competition rank of each artist within each genre by popularity, nulls last.

    A rank is 1 plus the artists of the genre with strictly greater popularity.
    Instead of sorting a whole genre in one task (one genre may hold a third of
    all artists), artists are counted per (genre, popularity), the counts are
    summed from the top within each genre (a short list per genre), and each
    artist picks up the count of its own popularity level.
    """
    members = (
        genres.filter(F.col("genre").isNotNull())
        .select("genre", "artist_id")
        .distinct()
        .join(_artist_peaks(artists).select("artist_id", F.col("popularity").alias("artist_popularity")), "artist_id")
    )
    levels = members.groupBy("genre", "artist_popularity").agg(F.count(F.lit(1)).alias("at_level"))
    above = Window.partitionBy("genre").orderBy(F.col("artist_popularity").desc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = levels.withColumn("rank", (F.coalesce(F.sum("at_level").over(above), F.lit(0)) + 1).cast("int"))
    m, r = members.alias("m"), ranks.alias("r")
    return m.join(
        r, (F.col("m.genre") == F.col("r.genre")) & F.col("m.artist_popularity").eqNullSafe(F.col("r.artist_popularity"))
    ).select("m.genre", "m.artist_id", "m.artist_popularity", "r.rank")


def genre_cooccurrence(genres: DataFrame) -> DataFrame:
    """Artists carrying each pair of different genres, ``genre_a < genre_b``."""
    carried = genres.filter(F.col("artist_id").isNotNull() & F.col("genre").isNotNull()).select("artist_id", "genre").distinct()
    a = carried.select("artist_id", F.col("genre").alias("genre_a"))
    b = carried.select("artist_id", F.col("genre").alias("genre_b"))
    return (
        a.join(b, "artist_id")
        .filter(F.col("genre_a") < F.col("genre_b"))
        .groupBy("genre_a", "genre_b")
        .agg(F.count(F.lit(1)).alias("artists"))
    )


def explicit_share_by_year(tracks: DataFrame, albums: DataFrame) -> DataFrame:
    """Per album release year, the share of distinct tracks with any gold row marked explicit."""
    flags = (
        tracks.filter(F.col("track_id").isNotNull())
        .groupBy("track_id")
        .agg(F.max(F.coalesce(F.col("explicit"), F.lit(False))).alias("any_explicit"))
    )
    years = albums.filter(F.col("album_id").isNotNull()).select("album_id", release_year("release_date").alias("year")).distinct()
    track_years = (
        tracks.filter(F.col("track_id").isNotNull() & F.col("album_id").isNotNull())
        .select("track_id", "album_id")
        .distinct()
        .join(years, "album_id")
        .select("year", "track_id")
        .distinct()
    )
    return (
        track_years.join(flags, "track_id")
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("tracks"), F.count_if("any_explicit").alias("explicit_tracks"))
        .withColumn("share", F.col("explicit_tracks") / F.col("tracks"))
    )


def approx_genre_reach(catalog: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct tracks per genre (a fixed-size sketch per genre)."""
    return (
        catalog.filter(F.col("genre").isNotNull())
        .groupBy("genre")
        .agg(F.approx_count_distinct("track_id", relative_error).alias("tracks_estimate"))
    )


QUANTILE_FEATURES = ("tempo", "energy", "danceability", "loudness")
QUANTILES = (0.1, 0.5, 0.9)


def approx_feature_quantiles(catalog: DataFrame, features: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per genre and feature, approximate 0.1/0.5/0.9 quantiles from mergeable sketches, with exact counts."""
    values = F.explode(
        F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in QUANTILE_FEATURES])
    )
    data = (
        catalog.filter(F.col("genre").isNotNull())
        .select("genre", "track_id")
        .distinct()
        .join(features.select("track_id", *QUANTILE_FEATURES), "track_id")
        .select("genre", "track_id", values.alias("v"))
        .select("genre", "track_id", "v.feature", "v.value")
        .filter(F.col("value").isNotNull() & ~F.isnan("value"))
        .distinct()
    )
    stats = data.groupBy("genre", "feature").agg(
        F.percentile_approx("value", list(QUANTILES), accuracy).alias("qs"), F.count(F.lit(1)).alias("n")
    )
    return stats.select(
        "genre", "feature", F.posexplode("qs").alias("i", "value"), "n"
    ).select(
        "genre",
        "feature",
        F.element_at(F.array(*[F.lit(q) for q in QUANTILES]), F.col("i") + 1).alias("q"),
        "value",
        "n",
    )


def album_completeness(albums: DataFrame, tracks: DataFrame) -> DataFrame:
    declared = albums.filter(F.col("album_id").isNotNull()).groupBy("album_id").agg(F.max("total_tracks").alias("total_tracks"))
    crawled = tracks.filter(F.col("album_id").isNotNull()).groupBy("album_id").agg(F.count_distinct("track_id").alias("crawled_tracks"))
    return (
        declared.join(crawled, "album_id", "left")
        .withColumn("crawled_tracks", F.coalesce("crawled_tracks", F.lit(0)))
        .withColumn("missing", F.col("total_tracks").cast("bigint") - F.col("crawled_tracks"))
    )


def isrc_collisions(track_docs: DataFrame) -> DataFrame:
    codes = (
        track_docs.select(F.col("external_ids.isrc").alias("isrc"), "id")
        .filter(F.col("isrc").isNotNull() & F.col("id").isNotNull())
        .distinct()
    )
    return (
        codes.groupBy("isrc")
        .agg(F.sort_array(F.collect_list("id")).alias("track_ids"), F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= 2)
    )


def name_collisions(artists: DataFrame) -> DataFrame:
    keyed = (
        artists.filter(F.col("artist_id").isNotNull() & F.col("artist_name").isNotNull())
        .select(normalize_text("artist_name").alias("name_key"), "artist_id")
        .distinct()
    )
    return (
        keyed.groupBy("name_key")
        .agg(F.sort_array(F.collect_list("artist_id")).alias("artist_ids"), F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= 2)
    )


def features_coverage(artists: DataFrame, tracks: DataFrame, features: DataFrame) -> DataFrame:
    base = artists.filter(F.col("artist_id").isNotNull()).select("artist_id").distinct()
    with_audio = features.filter(F.col("track_id").isNotNull()).select("track_id").distinct().withColumn("has", F.lit(True))
    per_artist = (
        tracks.filter(F.col("artist_id").isNotNull() & F.col("track_id").isNotNull())
        .select("artist_id", "track_id")
        .distinct()
        .join(with_audio, "track_id", "left")
        .groupBy("artist_id")
        .agg(F.count(F.lit(1)).alias("tracks"), F.count_if(F.coalesce("has", F.lit(False))).alias("with_features"))
    )
    return (
        base.join(per_artist, "artist_id", "left")
        .select(
            "artist_id",
            F.coalesce("tracks", F.lit(0)).alias("tracks"),
            F.coalesce("with_features", F.lit(0)).alias("with_features"),
        )
        .withColumn("share", F.when(F.col("tracks") > 0, F.col("with_features") / F.col("tracks")))
    )


def referential_orphans(tracks: DataFrame, albums: DataFrame, artists: DataFrame, features: DataFrame) -> DataFrame:
    """Track rows whose album or artist is unknown, and feature rows whose track is unknown.

    Anti joins against each referenced table's distinct keys; a null reference
    never matches, so it is reported with a null ``ref_id``.
    """
    album_ids = albums.select("album_id").distinct()
    artist_ids = artists.select("artist_id").distinct()
    track_ids = tracks.select("track_id").distinct()
    no_album = tracks.join(album_ids, "album_id", "left_anti").select(
        F.lit("track_without_album").alias("kind"), F.col("track_id").alias("id"), F.col("album_id").alias("ref_id")
    )
    no_artist = tracks.join(artist_ids, "artist_id", "left_anti").select(
        F.lit("track_without_artist").alias("kind"), F.col("track_id").alias("id"), F.col("artist_id").alias("ref_id")
    )
    no_track = features.join(track_ids, "track_id", "left_anti").select(
        F.lit("feature_without_track").alias("kind"), F.col("track_id").alias("id"), F.col("track_id").alias("ref_id")
    )
    return no_album.unionByName(no_artist).unionByName(no_track).distinct()


# ---------------------------------------------------------------- reference SQL (DuckDB)

ARTIST_CATALOG_SUMMARY_SQL = CATALOG_CTES_SQL + """
, b AS (SELECT artist_id, min(artist_name) AS artist_name, max(followers) AS followers
        FROM gold_artists WHERE artist_id IS NOT NULL GROUP BY artist_id)
SELECT b.artist_id, b.artist_name, b.followers,
       (SELECT count(DISTINCT album_id) FROM gold_albums a WHERE a.artist_id = b.artist_id) AS albums,
       (SELECT count(DISTINCT track_id) FROM gold_tracks t WHERE t.artist_id = b.artist_id) AS tracks,
       (SELECT avg(track_popularity) FROM gold_tracks t WHERE t.artist_id = b.artist_id) AS avg_track_popularity
FROM b"""

GENRE_POPULARITY_SQL = CATALOG_CTES_SQL + """
, p AS (SELECT artist_id, max(artist_popularity) AS pop, max(followers) AS fol
        FROM gold_artists WHERE artist_id IS NOT NULL GROUP BY artist_id),
c AS (SELECT DISTINCT genre, artist_id FROM gold_genres WHERE genre IS NOT NULL)
SELECT c.genre, count(c.artist_id) AS artists, count(p.artist_id) AS known_artists, avg(p.pop) AS avg_popularity,
       coalesce(sum(p.fol), 0) AS total_followers
FROM c LEFT JOIN p ON c.artist_id = p.artist_id GROUP BY c.genre"""

RELEASE_YEAR_TRENDS_SQL = CATALOG_CTES_SQL + """
SELECT track_release_year, count(DISTINCT track_id) AS tracks,
       avg(CASE WHEN isnan(danceability) THEN NULL ELSE danceability END) AS avg_danceability,
       avg(CASE WHEN isnan(energy) THEN NULL ELSE energy END) AS avg_energy,
       avg(CASE WHEN isnan(valence) THEN NULL ELSE valence END) AS avg_valence,
       avg(CASE WHEN isnan(tempo) THEN NULL ELSE tempo END) AS avg_tempo,
       avg(CASE WHEN isnan(loudness) THEN NULL ELSE loudness END) AS avg_loudness
FROM search_table GROUP BY track_release_year"""

LABEL_SUMMARY_SQL = CATALOG_CTES_SQL + """
SELECT label, count(DISTINCT album_id) AS albums, count(DISTINCT artist_id) AS artists,
       avg(album_popularity) AS avg_album_popularity
FROM gold_albums WHERE label IS NOT NULL GROUP BY label"""

TOP_TRACKS_PER_ARTIST_SQL = CATALOG_CTES_SQL + """
, t AS (SELECT artist_id, track_id, max(track_popularity) AS track_popularity, min(track_name) AS track_name
        FROM gold_tracks WHERE artist_id IS NOT NULL AND track_id IS NOT NULL GROUP BY artist_id, track_id)
SELECT artist_id, CAST(rank AS INTEGER) AS rank, track_id, track_name, track_popularity FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY track_popularity DESC NULLS LAST, track_id) AS rank
  FROM t) WHERE rank <= 10"""

ARTIST_RANK_IN_GENRE_SQL = CATALOG_CTES_SQL + """
, p AS (SELECT artist_id, max(artist_popularity) AS artist_popularity FROM gold_artists
        WHERE artist_id IS NOT NULL GROUP BY artist_id),
m AS (SELECT DISTINCT g.genre, g.artist_id FROM gold_genres g WHERE g.genre IS NOT NULL)
SELECT m.genre, m.artist_id, p.artist_popularity,
       CAST(rank() OVER (PARTITION BY m.genre ORDER BY p.artist_popularity DESC NULLS LAST) AS INTEGER) AS rank
FROM m JOIN p ON m.artist_id = p.artist_id"""

GENRE_COOCCURRENCE_SQL = CATALOG_CTES_SQL + """
, c AS (SELECT DISTINCT artist_id, genre FROM gold_genres WHERE artist_id IS NOT NULL AND genre IS NOT NULL)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS artists
FROM c a JOIN c b ON a.artist_id = b.artist_id AND a.genre < b.genre GROUP BY a.genre, b.genre"""

EXPLICIT_SHARE_BY_YEAR_SQL = CATALOG_CTES_SQL + """
, f AS (SELECT track_id, bool_or(coalesce(explicit, false)) AS e FROM gold_tracks
        WHERE track_id IS NOT NULL GROUP BY track_id),
ty AS (SELECT DISTINCT substr(a.release_date, 1, 4) AS year, t.track_id
       FROM gold_tracks t JOIN gold_albums a ON t.album_id = a.album_id WHERE t.track_id IS NOT NULL)
SELECT year, count(*) AS tracks, count(*) FILTER (WHERE f.e) AS explicit_tracks,
       count(*) FILTER (WHERE f.e) / count(*) AS share
FROM ty JOIN f USING (track_id) GROUP BY year"""

ALBUM_COMPLETENESS_SQL = CATALOG_CTES_SQL + """
, d AS (SELECT album_id, max(total_tracks) AS total_tracks FROM gold_albums WHERE album_id IS NOT NULL GROUP BY album_id),
c AS (SELECT album_id, count(DISTINCT track_id) AS n FROM gold_tracks WHERE album_id IS NOT NULL GROUP BY album_id)
SELECT d.album_id, d.total_tracks, coalesce(c.n, 0) AS crawled_tracks,
       CAST(d.total_tracks AS BIGINT) - coalesce(c.n, 0) AS missing
FROM d LEFT JOIN c USING (album_id)"""

ISRC_COLLISIONS_SQL = """
SELECT isrc, list_sort(list(id)) AS track_ids, count(*) AS n FROM (
  SELECT DISTINCT external_ids.isrc AS isrc, id FROM track_docs
  WHERE id IS NOT NULL AND external_ids.isrc IS NOT NULL) GROUP BY isrc HAVING count(*) >= 2"""

FEATURES_COVERAGE_SQL = CATALOG_CTES_SQL + """
, b AS (SELECT DISTINCT artist_id FROM gold_artists WHERE artist_id IS NOT NULL),
t AS (SELECT DISTINCT artist_id, track_id FROM gold_tracks WHERE artist_id IS NOT NULL AND track_id IS NOT NULL),
f AS (SELECT DISTINCT track_id FROM gold_track_features WHERE track_id IS NOT NULL),
s AS (SELECT t.artist_id, count(*) AS tracks, count(f.track_id) AS with_features
      FROM t LEFT JOIN f ON t.track_id = f.track_id GROUP BY t.artist_id)
SELECT b.artist_id, coalesce(s.tracks, 0) AS tracks, coalesce(s.with_features, 0) AS with_features,
       CASE WHEN coalesce(s.tracks, 0) > 0 THEN s.with_features / s.tracks END AS share
FROM b LEFT JOIN s USING (artist_id)"""

REFERENTIAL_ORPHANS_SQL = CATALOG_CTES_SQL + """
SELECT DISTINCT * FROM (
  SELECT 'track_without_album' AS kind, track_id AS id, album_id AS ref_id FROM gold_tracks t
  WHERE album_id IS NULL OR album_id NOT IN (SELECT album_id FROM gold_albums WHERE album_id IS NOT NULL)
  UNION ALL
  SELECT 'track_without_artist', track_id, artist_id FROM gold_tracks
  WHERE artist_id IS NULL OR artist_id NOT IN (SELECT artist_id FROM gold_artists WHERE artist_id IS NOT NULL)
  UNION ALL
  SELECT 'feature_without_track', track_id, track_id FROM gold_track_features
  WHERE track_id IS NULL OR track_id NOT IN (SELECT track_id FROM gold_tracks WHERE track_id IS NOT NULL))"""
