"""Reading raw document collections and the other landed crawl tables.

Raw collections are read under their declared schema, so fields outside it are
never read and the scan prunes to the columns a plan uses. Parquet is the
default format; any other Spark source format (JSON exports, a document-store
connector) is passed through with its options.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cadenza.schemas import COLLECTIONS, DOCUMENT_SCHEMAS, RAW_TABLE_NAMES, collection_for_name, raw_schema


def table_path(folder: str, name: str) -> str:
    """Path of a stored table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_collection(
    spark: SparkSession,
    path: str,
    collection: str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read one raw collection (``_id``, document fields, ``crawled_at``) under its declared schema.

    ``collection`` defaults to the one picked from the path's name.
    """
    collection = collection or collection_for_name(path.rstrip("/").rsplit("/", 1)[-1])
    reader = spark.read.format(fmt).schema(raw_schema(collection))
    if options:
        reader = reader.options(**options)
    return reader.load(path)


def to_bronze(raw: DataFrame, collection: str) -> DataFrame:
    """Bronze shape of a raw collection: the declared document fields only, nothing deduplicated."""
    return raw.select(*DOCUMENT_SCHEMAS[collection].fieldNames())


@dataclass(frozen=True)
class RawCatalog:
    """The four raw document collections of one crawl, as DataFrames with ``_id`` and ``crawled_at``."""

    artists: DataFrame
    albums: DataFrame
    tracks: DataFrame
    features: DataFrame

    def get(self, collection: str) -> DataFrame:
        return getattr(self, collection)

    def bronze(self, collection: str) -> DataFrame:
        return to_bronze(self.get(collection), collection)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, fmt: str = "parquet") -> "RawCatalog":
        """Load ``artist_docs``, ``album_docs``, ``track_docs`` and ``feature_docs`` from ``folder``."""
        frames = {
            c: read_collection(spark, table_path(folder, RAW_TABLE_NAMES[c]), c, fmt=fmt) for c in COLLECTIONS
        }
        return cls(**frames)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read another landed table (api_responses, seed_names, ingest_cursor, chart_pages)."""
    return spark.read.parquet(table_path(folder, name))
