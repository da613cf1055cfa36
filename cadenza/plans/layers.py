"""Silver, gold, search-table and feature-matrix plans.

Silver flattens the nested documents; gold deduplicates whole rows, drops empty
rows and keeps the published columns under their gold names; the search table
joins the five gold tables into one row per track version with its genres; the
feature matrix projects the search table onto thirteen numeric columns.

All functions are pure DataFrame -> DataFrame plans. Deduplication runs before
columns are dropped, so versions that differ only in a dropped column survive
as separate gold rows, and the joins of the search table fan out over them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.columns import first_element, release_year, struct_field
from cadenza.operators.aggregate import joined_sorted
from cadenza.operators.clean import distinct_rows, drop_empty_rows
from cadenza.operators.reshape import explode_lists, flatten_nested, split_table
from cadenza.schemas import MATRIX_COLUMNS

# ---------------------------------------------------------------- silver


def silver_artists_and_genres(bronze_artists: DataFrame, keep_empty: bool = False) -> tuple[DataFrame, DataFrame]:
    """Flatten bronze artists and split off the genre bridge.

    The parent has one row per genre entry (an artist without genres has none
    unless ``keep_empty``); the child is ``(id, genre)``. Neither is deduplicated.
    """
    flat = bronze_artists.select(
        struct_field("external_urls", "web").alias("external_urls"),
        struct_field("followers", "total").alias("followers"),
        "href",
        "id",
        "images",
        "name",
        "popularity",
        "type",
        "uri",
        first_element("images", "url").alias("image_url"),
        "genres",
    )
    parent, child = split_table(explode_lists(flat, ["genres"], drop=True, keep_empty=keep_empty), "genres_item", "id")
    return parent, child.select("id", F.col("genres_item").alias("genre"))


def silver_artists(bronze_artists: DataFrame) -> DataFrame:
    return silver_artists_and_genres(bronze_artists)[0]


def silver_genres(bronze_artists: DataFrame) -> DataFrame:
    """One ``(id, genre)`` row per genre entry; null elements give a null genre."""
    return bronze_artists.select("id", F.explode("genres").alias("genre"))


def silver_albums(bronze_albums: DataFrame) -> DataFrame:
    return flatten_nested(
        bronze_albums,
        {"external_urls": struct_field("external_urls", "web"), "image_url": first_element("images", "url")},
    )


def silver_tracks(bronze_tracks: DataFrame) -> DataFrame:
    return flatten_nested(bronze_tracks, {"external_urls": struct_field("external_urls", "web")})


def silver_track_features(bronze_features: DataFrame) -> DataFrame:
    return bronze_features


# ---------------------------------------------------------------- gold

#: Published columns of each gold table, in order; ``a AS b`` gives silver column a its gold name.
ARTIST_COLUMNS = (
    "external_urls AS artist_external_urls", "followers", "id AS artist_id", "name AS artist_name",
    "popularity AS artist_popularity", "image_url AS artist_image",
)
GENRE_COLUMNS = ("id AS artist_id", "genre")
ALBUM_COLUMNS = (
    "album_type", "external_urls AS album_url", "id AS album_id", "label", "name AS album_name", "popularity AS album_popularity",
    "release_date", "release_date_precision", "total_tracks", "artist_id", "image_url AS album_image",
)
TRACK_COLUMNS = (
    "disc_number", "explicit", "external_urls AS track_url", "id AS track_id", "name AS track_name",
    "popularity AS track_popularity", "preview_url AS track_preview", "track_number", "artist_id", "album_id",
)
FEATURE_COLUMNS = (
    "danceability", "energy", "key", "loudness", "mode", "speechiness", "acousticness", "instrumentalness", "liveness", "valence",
    "tempo", "id AS track_id", "duration_ms", "time_signature",
)


def published(silver: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Distinct, non-empty silver rows as a gold table; rows that differ only in an unpublished column stay apart."""
    return drop_empty_rows(distinct_rows(silver)).selectExpr(*columns)


def gold_artists(silver: DataFrame) -> DataFrame:
    return published(silver, ARTIST_COLUMNS)


def gold_genres(silver: DataFrame) -> DataFrame:
    return published(silver, GENRE_COLUMNS)


def gold_albums(silver: DataFrame) -> DataFrame:
    return published(silver, ALBUM_COLUMNS)


def gold_tracks(silver: DataFrame) -> DataFrame:
    return published(silver, TRACK_COLUMNS)


def gold_track_features(silver: DataFrame) -> DataFrame:
    return published(silver, FEATURE_COLUMNS)


# ---------------------------------------------------------------- search table

FEATURE_MEASURES = (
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
)

SEARCH_GROUP_COLUMNS = (
    "track_id",
    "track_name",
    "track_url",
    "track_popularity",
    "track_preview",
    "artist_name",
    "artist_popularity",
    "artist_image",
    "track_release_year",
    "album_name",
) + FEATURE_MEASURES


def catalog_join(tracks: DataFrame, albums: DataFrame, artists: DataFrame, features: DataFrame, genres: DataFrame) -> DataFrame:
    """Every track row joined to its album, first-credited artist, features and each artist genre.

    Inner equi-joins on the track's keys; the album's own ``artist_id`` is not
    used. One row per matching combination, so repeated gold rows multiply.
    """
    t = tracks.select("track_id", "album_id", "artist_id", "track_name", "track_popularity")
    a = albums.select("album_id", "album_name", "release_date")
    r = artists.select("artist_id", "artist_name")
    f = features.select("track_id")
    g = genres.select("artist_id", "genre")
    return (
        t.join(f, "track_id")
        .join(a, "album_id")
        .join(r, "artist_id")
        .join(g, "artist_id")
        .select(
            "track_id",
            "album_id",
            "artist_id",
            "genre",
            "track_name",
            "album_name",
            "artist_name",
            "release_date",
            "track_popularity",
        )
    )


def artist_genre_lists(genres: DataFrame) -> DataFrame:
    """``(artist_id, genre_list)``: each artist id's gold genres, nulls dropped.

    Every artist id present in gold genres gets a row, even when all its genres
    are null, so an inner join against it keeps exactly the artists that carry
    at least one genre row.
    """
    return genres.groupBy("artist_id").agg(F.collect_list("genre").alias("genre_list"))


def search_rows(
    tracks: DataFrame, albums: DataFrame, artists: DataFrame, features: DataFrame, genres: DataFrame
) -> DataFrame:
    """One row per distinct track version with its comma-joined genres, in no set order.

    Rows are the groups, on the 23 non-genre columns, of the inner join of
    tracks with albums, artists, features and genres (track keys throughout).
    Instead of joining genre rows and then grouping the fan-out, each artist's
    genres are collected once and joined as a list; a group then joins the lists
    of all its joined combinations, which is the same multiset of genres while
    the join never multiplies the track side by the genre count. The join by
    track comes last, as its rows already lie together for the grouping and the
    measures need not move with the other joins.
    """
    artist_side = artists.select("artist_id", "artist_name", "artist_popularity", "artist_image").join(
        artist_genre_lists(genres), "artist_id"
    )
    joined = (
        tracks.select("track_id", "track_name", "track_url", "track_popularity", "track_preview", "album_id", "artist_id")
        .join(albums.select("album_id", "album_name", release_year("release_date").alias("track_release_year")), "album_id")
        .join(artist_side, "artist_id")
        .join(features.select("track_id", *FEATURE_MEASURES), "track_id")
    )
    return joined.groupBy(*SEARCH_GROUP_COLUMNS).agg(
        joined_sorted(F.flatten(F.collect_list("genre_list"))).alias("genres")
    )


def search_table(
    tracks: DataFrame, albums: DataFrame, artists: DataFrame, features: DataFrame, genres: DataFrame
) -> DataFrame:
    """:func:`search_rows` by ascending popularity, the order in which the table is stored.

    Queries that only read the rows should start from ``search_rows``, since
    the sort would stay in their plans.
    """
    rows = search_rows(tracks, albums, artists, features, genres)
    return rows.orderBy(F.col("track_popularity").asc_nulls_last(), F.col("track_id").asc_nulls_last())


def feature_matrix(search: DataFrame) -> DataFrame:
    """Track id plus thirteen unscaled numeric columns as doubles; one row per search row."""
    casts = [
        (F.col(c).try_cast("double") if c == "track_release_year" else F.col(c).cast("double")).alias(c)
        for c in MATRIX_COLUMNS
    ]
    return search.select("track_id", *casts)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Views artist_docs, album_docs, track_docs and feature_docs stand for the raw collections.

_ARTIST_SILVER_COLUMNS = ["external_urls", "followers", "href", "id", "images", "name", "popularity", "type", "uri", "image_url"]
_ALBUM_SILVER_COLUMNS = [
    "album_type", "copyrights", "external_ids", "external_urls", "genres", "href", "id", "images", "label", "name",
    "popularity", "release_date", "release_date_precision", "total_tracks", "type", "uri", "artist_id", "image_url",
]
_TRACK_SILVER_COLUMNS = [
    "disc_number", "duration_ms", "explicit", "external_ids", "external_urls", "href", "id", "is_local", "name",
    "popularity", "preview_url", "track_number", "type", "uri", "artist_id", "album_id",
]
_FEATURE_COLUMNS = [
    "danceability", "energy", "key", "loudness", "mode", "speechiness", "acousticness", "instrumentalness",
    "liveness", "valence", "tempo", "type", "id", "uri", "track_href", "analysis_url", "duration_ms", "time_signature",
]
_DOUBLE_FEATURES = {"danceability", "energy", "loudness", "speechiness", "acousticness", "instrumentalness", "liveness", "valence", "tempo"}


def _not_all_null(columns: list[str], nan_columns: frozenset[str] = frozenset()) -> str:
    parts = [f"({c} IS NULL OR isnan({c}))" if c in nan_columns else f"{c} IS NULL" for c in columns]
    return "NOT (" + " AND ".join(parts) + ")"


CATALOG_CTES_SQL = f"""
WITH
silver_artists AS (
  SELECT external_urls.web AS external_urls, followers.total AS followers, href, id, images, name,
         popularity, type, uri, images[1].url AS image_url
  FROM (SELECT *, unnest(genres) AS genre FROM artist_docs)
),
silver_genres AS (SELECT id, unnest(genres) AS genre FROM artist_docs),
silver_albums AS (
  SELECT album_type, copyrights, external_ids, external_urls.web AS external_urls, genres, href, id, images,
         label, name, popularity, release_date, release_date_precision, total_tracks, type, uri, artist_id,
         images[1].url AS image_url
  FROM album_docs
),
silver_tracks AS (
  SELECT disc_number, duration_ms, explicit, external_ids, external_urls.web AS external_urls, href, id,
         is_local, name, popularity, preview_url, track_number, type, uri, artist_id, album_id
  FROM track_docs
),
silver_features AS (SELECT {", ".join(_FEATURE_COLUMNS)} FROM feature_docs),
gold_artists AS (
  SELECT external_urls AS artist_external_urls, followers, id AS artist_id, name AS artist_name,
         popularity AS artist_popularity, image_url AS artist_image
  FROM (SELECT DISTINCT * FROM silver_artists) WHERE {_not_all_null(_ARTIST_SILVER_COLUMNS)}
),
gold_genres AS (
  SELECT DISTINCT id AS artist_id, genre FROM silver_genres WHERE NOT (id IS NULL AND genre IS NULL)
),
gold_albums AS (
  SELECT album_type, external_urls AS album_url, id AS album_id, label, name AS album_name,
         popularity AS album_popularity, release_date, release_date_precision, total_tracks, artist_id,
         image_url AS album_image
  FROM (SELECT DISTINCT * FROM silver_albums) WHERE {_not_all_null(_ALBUM_SILVER_COLUMNS)}
),
gold_tracks AS (
  SELECT disc_number, explicit, external_urls AS track_url, id AS track_id, name AS track_name,
         popularity AS track_popularity, preview_url AS track_preview, track_number, artist_id, album_id
  FROM (SELECT DISTINCT * FROM silver_tracks) WHERE {_not_all_null(_TRACK_SILVER_COLUMNS)}
),
gold_track_features AS (
  SELECT danceability, energy, key, loudness, mode, speechiness, acousticness, instrumentalness, liveness,
         valence, tempo, id AS track_id, duration_ms, time_signature
  FROM (SELECT DISTINCT * FROM silver_features)
  WHERE {_not_all_null(_FEATURE_COLUMNS, frozenset(_DOUBLE_FEATURES))}
),
catalog_join AS (
  SELECT t.track_id, t.album_id, t.artist_id, g.genre, t.track_name, a.album_name, r.artist_name,
         a.release_date, t.track_popularity,
         t.track_url, t.track_preview, r.artist_popularity, r.artist_image,
         f.danceability, f.energy, f.key, f.loudness, f.mode, f.speechiness, f.acousticness,
         f.instrumentalness, f.liveness, f.valence, f.tempo, f.duration_ms, f.time_signature
  FROM gold_tracks t
  JOIN gold_albums a ON t.album_id = a.album_id
  JOIN gold_artists r ON t.artist_id = r.artist_id
  JOIN gold_track_features f ON t.track_id = f.track_id
  JOIN gold_genres g ON t.artist_id = g.artist_id
),
search_table AS (
  SELECT track_id, track_name, track_url, track_popularity, track_preview, artist_name, artist_popularity,
         artist_image, substr(release_date, 1, 4) AS track_release_year, album_name, danceability, energy,
         key, loudness, mode, speechiness, acousticness, instrumentalness, liveness, valence, tempo,
         duration_ms, time_signature,
         coalesce(string_agg(genre, ',' ORDER BY genre), '') AS genres
  FROM catalog_join
  GROUP BY ALL
),
feature_matrix AS (
  SELECT track_id, CAST(track_popularity AS DOUBLE) AS track_popularity,
         CAST(artist_popularity AS DOUBLE) AS artist_popularity, CAST(energy AS DOUBLE) AS energy,
         CAST(danceability AS DOUBLE) AS danceability, CAST(speechiness AS DOUBLE) AS speechiness,
         CAST(acousticness AS DOUBLE) AS acousticness, CAST(instrumentalness AS DOUBLE) AS instrumentalness,
         CAST(liveness AS DOUBLE) AS liveness, CAST(valence AS DOUBLE) AS valence,
         CAST(tempo AS DOUBLE) AS tempo, CAST(duration_ms AS DOUBLE) AS duration_ms,
         CAST(time_signature AS DOUBLE) AS time_signature,
         TRY_CAST(track_release_year AS DOUBLE) AS track_release_year
  FROM search_table
)
"""

SILVER_ARTISTS_SQL = CATALOG_CTES_SQL + "SELECT * FROM silver_artists"
SILVER_GENRES_SQL = CATALOG_CTES_SQL + "SELECT * FROM silver_genres"
SILVER_ALBUMS_SQL = CATALOG_CTES_SQL + "SELECT * FROM silver_albums"
SILVER_TRACKS_SQL = CATALOG_CTES_SQL + "SELECT * FROM silver_tracks"
SILVER_TRACK_FEATURES_SQL = CATALOG_CTES_SQL + "SELECT * FROM silver_features"
GOLD_ARTISTS_SQL = CATALOG_CTES_SQL + "SELECT * FROM gold_artists"
GOLD_GENRES_SQL = CATALOG_CTES_SQL + "SELECT * FROM gold_genres"
GOLD_ALBUMS_SQL = CATALOG_CTES_SQL + "SELECT * FROM gold_albums"
GOLD_TRACKS_SQL = CATALOG_CTES_SQL + "SELECT * FROM gold_tracks"
GOLD_TRACK_FEATURES_SQL = CATALOG_CTES_SQL + "SELECT * FROM gold_track_features"
CATALOG_JOIN_SQL = CATALOG_CTES_SQL + (
    "SELECT track_id, album_id, artist_id, genre, track_name, album_name, artist_name, release_date, "
    "track_popularity FROM catalog_join"
)
SEARCH_TABLE_SQL = CATALOG_CTES_SQL + "SELECT * FROM search_table"
FEATURE_MATRIX_SQL = CATALOG_CTES_SQL + "SELECT * FROM feature_matrix"
