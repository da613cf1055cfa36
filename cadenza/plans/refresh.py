"""Full refresh: raw collections -> bronze -> silver -> gold -> search table -> feature matrix.

Every layer is written whole and the next layer reads what was written, so a
failure stops the run before any later layer is rebuilt, and each stage's plan
starts from Parquet rather than from the lineage of the stages before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.plans import layers
from cadenza.schemas import COLLECTIONS
from cadenza.sources.documents import RawCatalog
from cadenza.sources.sinks import layer_path, write_and_reload

# Table name -> (layer folder, table folder) of everything a full refresh writes, in write order.
REFRESH_TABLES = {
    "bronze_artists": ("bronze", "artists"),
    "bronze_albums": ("bronze", "albums"),
    "bronze_tracks": ("bronze", "tracks"),
    "bronze_features": ("bronze", "features"),
    "silver_artists": ("silver", "artists"),
    "silver_genres": ("silver", "genres"),
    "silver_albums": ("silver", "albums"),
    "silver_tracks": ("silver", "tracks"),
    "silver_features": ("silver", "features"),
    "gold_artists": ("gold", "artists"),
    "gold_genres": ("gold", "genres"),
    "gold_albums": ("gold", "albums"),
    "gold_tracks": ("gold", "tracks"),
    "gold_features": ("gold", "features"),
    "search_table": ("warehouse", "search_table"),
    "feature_matrix": ("warehouse", "feature_matrix"),
}


def table_location(root: str, table_name: str) -> str:
    layer, table = REFRESH_TABLES[table_name]
    return layer_path(root, layer, table)


class GoldTables:
    """The five gold tables, the search table and the feature matrix stored under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_location(self.root, name))

    @property
    def artists(self) -> DataFrame:
        return self._read("gold_artists")

    @property
    def genres(self) -> DataFrame:
        return self._read("gold_genres")

    @property
    def albums(self) -> DataFrame:
        return self._read("gold_albums")

    @property
    def tracks(self) -> DataFrame:
        return self._read("gold_tracks")

    @property
    def features(self) -> DataFrame:
        return self._read("gold_features")

    @property
    def search(self) -> DataFrame:
        return self._read("search_table")

    @property
    def matrix(self) -> DataFrame:
        return self._read("feature_matrix")


def full_refresh(spark: SparkSession, raw: RawCatalog, root: str) -> DataFrame:
    """Rebuild all sixteen tables under ``root``; returns ``(table_name, rows)`` per table."""
    written: dict[str, DataFrame] = {}

    def write(name: str, df: DataFrame) -> DataFrame:
        written[name] = write_and_reload(spark, df, table_location(root, name))
        return written[name]

    for collection in COLLECTIONS:
        write(f"bronze_{collection}", raw.bronze(collection))

    artists_parent, artists_child = layers.silver_artists_and_genres(written["bronze_artists"])
    write("silver_artists", artists_parent)
    write("silver_genres", artists_child)
    write("silver_albums", layers.silver_albums(written["bronze_albums"]))
    write("silver_tracks", layers.silver_tracks(written["bronze_tracks"]))
    write("silver_features", layers.silver_track_features(written["bronze_features"]))

    write("gold_artists", layers.gold_artists(written["silver_artists"]))
    write("gold_genres", layers.gold_genres(written["silver_genres"]))
    write("gold_albums", layers.gold_albums(written["silver_albums"]))
    write("gold_tracks", layers.gold_tracks(written["silver_tracks"]))
    write("gold_features", layers.gold_track_features(written["silver_features"]))

    search = write(
        "search_table",
        layers.search_table(
            written["gold_tracks"],
            written["gold_albums"],
            written["gold_artists"],
            written["gold_features"],
            written["gold_genres"],
        ),
    )
    write("feature_matrix", layers.feature_matrix(search))

    rows = [(name, written[name].count()) for name in REFRESH_TABLES]
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def _gold_union(frames: list[str]) -> str:
    return "\nUNION ALL ".join(frames)


FULL_REFRESH_SQL = layers.CATALOG_CTES_SQL + _gold_union(
    [
        "SELECT 'bronze_artists' AS table_name, count(*) AS rows FROM artist_docs",
        "SELECT 'bronze_albums', count(*) FROM album_docs",
        "SELECT 'bronze_tracks', count(*) FROM track_docs",
        "SELECT 'bronze_features', count(*) FROM feature_docs",
        "SELECT 'silver_artists', count(*) FROM silver_artists",
        "SELECT 'silver_genres', count(*) FROM silver_genres",
        "SELECT 'silver_albums', count(*) FROM silver_albums",
        "SELECT 'silver_tracks', count(*) FROM silver_tracks",
        "SELECT 'silver_features', count(*) FROM silver_features",
        "SELECT 'gold_artists', count(*) FROM gold_artists",
        "SELECT 'gold_genres', count(*) FROM gold_genres",
        "SELECT 'gold_albums', count(*) FROM gold_albums",
        "SELECT 'gold_tracks', count(*) FROM gold_tracks",
        "SELECT 'gold_features', count(*) FROM gold_track_features",
        "SELECT 'search_table', count(*) FROM search_table",
        "SELECT 'feature_matrix', count(*) FROM feature_matrix",
    ]
)

BRONZE_LOAD_SQL = _gold_union(
    [
        "SELECT 'artists' AS collection, count(*) AS rows FROM artist_docs",
        "SELECT 'albums', count(*) FROM album_docs",
        "SELECT 'tracks', count(*) FROM track_docs",
        "SELECT 'features', count(*) FROM feature_docs",
    ]
)


def bronze_load(spark: SparkSession, raw: RawCatalog, root: str) -> DataFrame:
    """Full-load each collection into its bronze table; returns ``(collection, rows)``."""
    rows = []
    for collection in COLLECTIONS:
        stored = write_and_reload(spark, raw.bronze(collection), table_location(root, f"bronze_{collection}"))
        rows.append((collection, stored.count()))
    return spark.createDataFrame(rows, "collection string, rows bigint")
