"""Published SQL views: seven base views and nine analytic views over them.

Each analytic view is one Spark SQL text with ``{placeholders}`` for the views
it reads. Publishing binds the placeholders to view names, so a view reads the
stored table each time it is queried; a job binds them to DataFrames through
``spark.sql(text, name=df)``, so the same text runs over lazy plans.

Two views preserve artists in a left join whose other side is keyed by artist
and can hold one very hot artist. Spark can split a skewed partition only on
the preserved side of an outer join, so those views are written as an inner
join (whose skewed side Spark can split) plus the artists that match nothing,
found against the other side's distinct keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.plans.layers import CATALOG_CTES_SQL
from cadenza.plans.refresh import table_location

# Base view name -> stored table it reads.
BASE_VIEWS = {
    "searchs": "search_table",
    "model": "feature_matrix",
    "artist": "gold_artists",
    "album": "gold_albums",
    "track": "gold_tracks",
    "genre": "gold_genres",
    "track_feat": "gold_features",
}

_TRACK_AUDIO_COLUMNS = """
  tt.track_id AS TrackID, tt.artist_id AS ArtistID, tt.album_id AS AlbumID, tt.track_name AS TrackName,
  tt.track_popularity AS TrackPopularity, tt.track_number AS TrackNumber,
  tf.danceability AS TrackDanceability, tf.energy AS TrackEnergy, tf.loudness AS TrackLoudness,
  tf.mode AS TrackMode, tf.speechiness AS TrackSpeechiness, tf.acousticness AS TrackAcousticness,
  tf.instrumentalness AS TrackInstrumentalness, tf.liveness AS TrackLiveness, tf.valence AS TrackValence,
  tf.tempo AS TrackTempo, tf.duration_ms AS TrackDuration, tf.time_signature AS TrackTime"""

_TRACK_AUDIO_NAMES = (
    "TrackID", "ArtistID", "AlbumID", "TrackName", "TrackPopularity", "TrackNumber", "TrackDanceability",
    "TrackEnergy", "TrackLoudness", "TrackMode", "TrackSpeechiness", "TrackAcousticness", "TrackInstrumentalness",
    "TrackLiveness", "TrackValence", "TrackTempo", "TrackDuration", "TrackTime",
)
_TRACK_AUDIO_TYPES = (
    "string", "string", "string", "string", "int", "int", "double", "double", "double", "int", "double", "double",
    "double", "double", "double", "double", "bigint", "int",
)


def _null_track_audio() -> str:
    return ", ".join(f"CAST(NULL AS {t}) AS {n}" for n, t in zip(_TRACK_AUDIO_NAMES, _TRACK_AUDIO_TYPES))


def _audio_cols(prefix: str, rename: dict[str, str] | None = None) -> str:
    rename = rename or {}
    return ", ".join(f"{prefix}{n} AS {rename.get(n, n)}" for n in _TRACK_AUDIO_NAMES)


ANALYTIC_VIEWS: dict[str, str] = {
    "total_artists": "SELECT count(*) AS TotalArtists FROM {artist}",
    "artists_by_popularity": (
        "SELECT artist_name AS ArtistName, artist_popularity FROM {artist} "
        "ORDER BY artist_popularity ASC NULLS LAST"
    ),
    "artists_by_followers": (
        "SELECT artist_name AS ArtistName, followers FROM {artist} ORDER BY followers ASC NULLS LAST"
    ),
    "artist_reach": (
        "SELECT artist_name AS ArtistName, artist_popularity AS Popularity, followers AS Followers FROM {artist}"
    ),
    "artist_albums": """
SELECT ar.artist_name AS ArtistName, ar.artist_id AS ArtistID, ar.followers AS ArtistFollowers,
       ar.artist_popularity AS ArtistPopularity, ab.album_id AS AlbumID, ab.album_name AS AlbumName,
       ab.album_popularity AS AlbumPopularity, ab.release_date AS AlbumReleaseDate,
       ab.total_tracks AS AlbumTotalTrack, ab.album_type AS AlbumType
FROM {artist} ar JOIN {album} ab ON ar.artist_id = ab.artist_id
UNION ALL
SELECT ar.artist_name, ar.artist_id, ar.followers, ar.artist_popularity, CAST(NULL AS string),
       CAST(NULL AS string), CAST(NULL AS int), CAST(NULL AS string), CAST(NULL AS int), CAST(NULL AS string)
FROM {artist} ar LEFT ANTI JOIN (SELECT DISTINCT artist_id FROM {album}) ab ON ar.artist_id = ab.artist_id
""",
    "artist_genres": """
SELECT ar.artist_name AS ArtistName, ar.followers AS ArtistFollowers, ar.artist_popularity AS ArtistPopularity,
       ge.genre AS ArtistGenre
FROM {artist} ar JOIN {genre} ge ON ar.artist_id = ge.artist_id
""",
    "track_audio": f"""
SELECT {_TRACK_AUDIO_COLUMNS}
FROM {{track}} tt LEFT JOIN {{track_feat}} tf ON tt.track_id = tf.track_id
""",
    "artist_tracks": f"""
SELECT ar.artist_name AS ArtistName, ar.followers AS ArtistFollowers, ar.artist_popularity AS ArtistPopularity,
       {_audio_cols("tt.")}
FROM {{artist}} ar JOIN {{track_audio}} tt ON ar.artist_id = tt.ArtistID
UNION ALL
SELECT ar.artist_name, ar.followers, ar.artist_popularity, {_null_track_audio()}
FROM {{artist}} ar LEFT ANTI JOIN (SELECT DISTINCT ArtistID FROM {{track_audio}}) tt ON ar.artist_id = tt.ArtistID
""",
    "album_tracks": f"""
SELECT al.AlbumName, al.AlbumPopularity, al.AlbumReleaseDate, al.AlbumTotalTrack, al.AlbumType, al.ArtistName,
       al.ArtistID, al.ArtistFollowers, al.ArtistPopularity, {_audio_cols("tt.", {"ArtistID": "TrackArtistID"})}
FROM {{artist_albums}} al LEFT JOIN {{track_audio}} tt ON al.AlbumID = tt.AlbumID
""",
}

# Views whose text reads other analytic views.
_VIEW_INPUTS = {"artist_tracks": ("track_audio",), "album_tracks": ("artist_albums", "track_audio")}
_BASE_NAMES = ("artist", "album", "track", "genre", "track_feat")


def analytic_view(spark: SparkSession, name: str, gold: dict[str, DataFrame]) -> DataFrame:
    """Run analytic view ``name`` over lazy gold plans keyed artist, album, track, genre, track_feat."""
    frames = {k: gold[k] for k in _BASE_NAMES}
    for dependency in _VIEW_INPUTS.get(name, ()):
        frames[dependency] = analytic_view(spark, dependency, gold)
    return spark.sql(ANALYTIC_VIEWS[name], **frames)


def publish_views(spark: SparkSession, root: str) -> DataFrame:
    """Register the 7 base and 9 analytic views over the tables stored under ``root``.

    Returns ``(view_name, rows)``; publishing again replaces every view.
    """
    for view, table in BASE_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS SELECT * FROM parquet.`{table_location(root, table)}`")
    names = {n: n for n in _BASE_NAMES} | {n: n for n in ANALYTIC_VIEWS}
    for view, text in ANALYTIC_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS {text.format(**names)}")
    rows = [(view, spark.table(view).count()) for view in list(BASE_VIEWS) + list(ANALYTIC_VIEWS)]
    return spark.createDataFrame(rows, "view_name string, rows bigint")


def run_sql(spark: SparkSession, text: str, args: dict | None = None) -> DataFrame:
    """Run a user's SQL against the published views, with values bound as parameters."""
    return spark.sql(text, args=args) if args else spark.sql(text)


def read_view(spark: SparkSession, name: str) -> DataFrame:
    """Whole-table read of a published view."""
    return spark.table(name)


def features_with_popularity(features: DataFrame, tracks: DataFrame) -> DataFrame:
    """Each gold feature row with the popularity of every gold track row of its id."""
    return features.join(tracks.select("track_id", "track_popularity"), "track_id").select(
        *features.columns, "track_popularity"
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

_DUCK_TRACK_AUDIO = """
track_audio AS (
  SELECT tt.track_id AS TrackID, tt.artist_id AS ArtistID, tt.album_id AS AlbumID, tt.track_name AS TrackName,
         tt.track_popularity AS TrackPopularity, tt.track_number AS TrackNumber,
         tf.danceability AS TrackDanceability, tf.energy AS TrackEnergy, tf.loudness AS TrackLoudness,
         tf.mode AS TrackMode, tf.speechiness AS TrackSpeechiness, tf.acousticness AS TrackAcousticness,
         tf.instrumentalness AS TrackInstrumentalness, tf.liveness AS TrackLiveness,
         tf.valence AS TrackValence, tf.tempo AS TrackTempo, tf.duration_ms AS TrackDuration,
         tf.time_signature AS TrackTime
  FROM gold_tracks tt LEFT JOIN gold_track_features tf ON tt.track_id = tf.track_id
),
artist_albums AS (
  SELECT ar.artist_name AS ArtistName, ar.artist_id AS ArtistID, ar.followers AS ArtistFollowers,
         ar.artist_popularity AS ArtistPopularity, ab.album_id AS AlbumID, ab.album_name AS AlbumName,
         ab.album_popularity AS AlbumPopularity, ab.release_date AS AlbumReleaseDate,
         ab.total_tracks AS AlbumTotalTrack, ab.album_type AS AlbumType
  FROM gold_artists ar LEFT JOIN gold_albums ab ON ar.artist_id = ab.artist_id
)
"""
_VIEW_CTES = CATALOG_CTES_SQL + "," + _DUCK_TRACK_AUDIO

TOTAL_ARTISTS_SQL = _VIEW_CTES + "SELECT count(*) AS TotalArtists FROM gold_artists"
ARTISTS_BY_POPULARITY_SQL = _VIEW_CTES + "SELECT artist_name AS ArtistName, artist_popularity FROM gold_artists"
ARTISTS_BY_FOLLOWERS_SQL = _VIEW_CTES + "SELECT artist_name AS ArtistName, followers FROM gold_artists"
ARTIST_REACH_SQL = _VIEW_CTES + (
    "SELECT artist_name AS ArtistName, artist_popularity AS Popularity, followers AS Followers FROM gold_artists"
)
ARTIST_ALBUMS_SQL = _VIEW_CTES + "SELECT * FROM artist_albums"
ARTIST_GENRES_SQL = _VIEW_CTES + """
SELECT ar.artist_name AS ArtistName, ar.followers AS ArtistFollowers, ar.artist_popularity AS ArtistPopularity,
       ge.genre AS ArtistGenre
FROM gold_artists ar JOIN gold_genres ge ON ar.artist_id = ge.artist_id"""
TRACK_AUDIO_SQL = _VIEW_CTES + "SELECT * FROM track_audio"
ARTIST_TRACKS_SQL = _VIEW_CTES + """
SELECT ar.artist_name AS ArtistName, ar.followers AS ArtistFollowers, ar.artist_popularity AS ArtistPopularity,
       tt.*
FROM gold_artists ar LEFT JOIN track_audio tt ON ar.artist_id = tt.ArtistID"""
ALBUM_TRACKS_SQL = _VIEW_CTES + """
SELECT al.AlbumName, al.AlbumPopularity, al.AlbumReleaseDate, al.AlbumTotalTrack, al.AlbumType, al.ArtistName,
       al.ArtistID, al.ArtistFollowers, al.ArtistPopularity, tt.TrackID, tt.ArtistID AS TrackArtistID,
       tt.AlbumID, tt.TrackName, tt.TrackPopularity, tt.TrackNumber, tt.TrackDanceability, tt.TrackEnergy,
       tt.TrackLoudness, tt.TrackMode, tt.TrackSpeechiness, tt.TrackAcousticness, tt.TrackInstrumentalness,
       tt.TrackLiveness, tt.TrackValence, tt.TrackTempo, tt.TrackDuration, tt.TrackTime
FROM artist_albums al LEFT JOIN track_audio tt ON al.AlbumID = tt.AlbumID"""
FEATURES_WITH_POPULARITY_SQL = _VIEW_CTES + """
SELECT f.*, t.track_popularity FROM gold_track_features f JOIN gold_tracks t ON f.track_id = t.track_id"""
PUBLISH_VIEWS_SQL = _VIEW_CTES + """
SELECT 'searchs' AS view_name, count(*) AS rows FROM search_table
UNION ALL SELECT 'model', count(*) FROM feature_matrix
UNION ALL SELECT 'artist', count(*) FROM gold_artists
UNION ALL SELECT 'album', count(*) FROM gold_albums
UNION ALL SELECT 'track', count(*) FROM gold_tracks
UNION ALL SELECT 'genre', count(*) FROM gold_genres
UNION ALL SELECT 'track_feat', count(*) FROM gold_track_features
UNION ALL SELECT 'total_artists', 1
UNION ALL SELECT 'artists_by_popularity', count(*) FROM gold_artists
UNION ALL SELECT 'artists_by_followers', count(*) FROM gold_artists
UNION ALL SELECT 'artist_reach', count(*) FROM gold_artists
UNION ALL SELECT 'artist_albums', count(*) FROM artist_albums
UNION ALL SELECT 'artist_genres', count(*) FROM gold_artists ar JOIN gold_genres ge ON ar.artist_id = ge.artist_id
UNION ALL SELECT 'track_audio', count(*) FROM track_audio
UNION ALL SELECT 'artist_tracks', count(*) FROM gold_artists ar LEFT JOIN track_audio tt ON ar.artist_id = tt.ArtistID
UNION ALL SELECT 'album_tracks', count(*) FROM artist_albums al LEFT JOIN track_audio tt ON al.AlbumID = tt.AlbumID"""
