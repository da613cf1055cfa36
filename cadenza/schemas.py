"""Declared schemas of the raw document collections and of the landed API bodies.

A raw collection row is ``_id`` (the store's insert id), the document fields and
``crawled_at`` (when it was fetched). Bronze keeps the document fields only.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LINK = StructType([StructField("web", StringType())])
IMAGE = StructType(
    [
        StructField("height", IntegerType()),
        StructField("url", StringType()),
        StructField("width", IntegerType()),
    ]
)
IMAGES = ArrayType(IMAGE)
STRINGS = ArrayType(StringType())


def _struct(fields: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in fields])


ARTIST_DOCUMENT = _struct(
    [
        ("external_urls", LINK),
        ("followers", _struct([("href", StringType()), ("total", IntegerType())])),
        ("genres", STRINGS),
        ("href", StringType()),
        ("id", StringType()),
        ("images", IMAGES),
        ("name", StringType()),
        ("popularity", IntegerType()),
        ("type", StringType()),
        ("uri", StringType()),
    ]
)

ALBUM_DOCUMENT = _struct(
    [
        ("album_type", StringType()),
        ("copyrights", ArrayType(_struct([("text", StringType()), ("type", StringType())]))),
        ("external_ids", _struct([("upc", StringType())])),
        ("external_urls", LINK),
        ("genres", STRINGS),
        ("href", StringType()),
        ("id", StringType()),
        ("images", IMAGES),
        ("label", StringType()),
        ("name", StringType()),
        ("popularity", IntegerType()),
        ("release_date", StringType()),
        ("release_date_precision", StringType()),
        ("total_tracks", IntegerType()),
        ("type", StringType()),
        ("uri", StringType()),
        ("artist_id", StringType()),
    ]
)

TRACK_DOCUMENT = _struct(
    [
        ("disc_number", IntegerType()),
        ("duration_ms", LongType()),
        ("explicit", BooleanType()),
        ("external_ids", _struct([("isrc", StringType())])),
        ("external_urls", LINK),
        ("href", StringType()),
        ("id", StringType()),
        ("is_local", BooleanType()),
        ("name", StringType()),
        ("popularity", IntegerType()),
        ("preview_url", StringType()),
        ("track_number", IntegerType()),
        ("type", StringType()),
        ("uri", StringType()),
        ("artist_id", StringType()),
        ("album_id", StringType()),
    ]
)

FEATURE_DOCUMENT = _struct(
    [
        ("danceability", DoubleType()),
        ("energy", DoubleType()),
        ("key", IntegerType()),
        ("loudness", DoubleType()),
        ("mode", IntegerType()),
        ("speechiness", DoubleType()),
        ("acousticness", DoubleType()),
        ("instrumentalness", DoubleType()),
        ("liveness", DoubleType()),
        ("valence", DoubleType()),
        ("tempo", DoubleType()),
        ("type", StringType()),
        ("id", StringType()),
        ("uri", StringType()),
        ("track_href", StringType()),
        ("analysis_url", StringType()),
        ("duration_ms", LongType()),
        ("time_signature", IntegerType()),
    ]
)

# Collection name -> document schema, in the order used to pick a schema by name.
DOCUMENT_SCHEMAS: dict[str, StructType] = {
    "artists": ARTIST_DOCUMENT,
    "albums": ALBUM_DOCUMENT,
    "tracks": TRACK_DOCUMENT,
    "features": FEATURE_DOCUMENT,
}

COLLECTIONS = ("artists", "albums", "tracks", "features")

# Stored file name of each raw collection inside a source folder.
RAW_TABLE_NAMES = {
    "artists": "artist_docs",
    "albums": "album_docs",
    "tracks": "track_docs",
    "features": "feature_docs",
}


def collection_for_name(table_name: str) -> str:
    """Pick the collection whose schema applies to a stored table name.

    The first of ``artist``, ``album``, ``feature`` found in the name wins;
    any other name is read as tracks.
    """
    lowered = table_name.lower()
    for marker, collection in (("artist", "artists"), ("album", "albums"), ("feature", "features")):
        if marker in lowered:
            return collection
    return "tracks"


def raw_schema(collection: str) -> StructType:
    """Schema of a stored raw row: ``_id``, the document fields, ``crawled_at``."""
    doc = DOCUMENT_SCHEMAS[collection]
    return StructType(
        [StructField("_id", StringType())] + list(doc.fields) + [StructField("crawled_at", TimestampType())]
    )


# Measures of an audio-feature document that must lie in 0..1.
UNIT_MEASURES = (
    "danceability",
    "energy",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
)

# Columns of the feature matrix after track_id, in order.
MATRIX_COLUMNS = (
    "track_popularity",
    "artist_popularity",
    "energy",
    "danceability",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo",
    "duration_ms",
    "time_signature",
    "track_release_year",
)

# Columns whose pairwise correlation the profile reports, in order.
CORRELATION_COLUMNS = (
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
    "track_popularity",
)
