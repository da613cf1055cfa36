"""Layer tables against DuckDB statements of the same rules, on clean and on dirty data."""

from __future__ import annotations

from glob import glob

import pyarrow.parquet as pq
import pytest
from conftest import assert_same_rows

from cadenza import jobs
from cadenza.plans import layers, refresh
from cadenza.sources import sinks

LAYER_CASES = [
    ("silver_artists", layers.SILVER_ARTISTS_SQL),
    ("silver_genres", layers.SILVER_GENRES_SQL),
    ("silver_albums", layers.SILVER_ALBUMS_SQL),
    ("silver_tracks", layers.SILVER_TRACKS_SQL),
    ("silver_track_features", layers.SILVER_TRACK_FEATURES_SQL),
    ("gold_artists", layers.GOLD_ARTISTS_SQL),
    ("gold_genres", layers.GOLD_GENRES_SQL),
    ("gold_albums", layers.GOLD_ALBUMS_SQL),
    ("gold_tracks", layers.GOLD_TRACKS_SQL),
    ("gold_track_features", layers.GOLD_TRACK_FEATURES_SQL),
    ("catalog_join", layers.CATALOG_JOIN_SQL),
    ("search_table", layers.SEARCH_TABLE_SQL),
    ("feature_matrix", layers.FEATURE_MATRIX_SQL),
]


@pytest.mark.parametrize("name,sql", LAYER_CASES, ids=[c[0] for c in LAYER_CASES])
def test_layer_matches_oracle_on_odd_rows(spark, odd, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, odd), odd, sql)


def test_full_refresh_counts_and_repeatability(spark, sf001):
    first = jobs.full_refresh(spark, sf001)
    assert_same_rows(first, sf001, refresh.FULL_REFRESH_SQL)
    again = jobs.full_refresh(spark, sf001)
    assert sorted(first.collect()) == sorted(again.collect())


def test_bronze_load_counts(spark, odd):
    assert_same_rows(jobs.bronze_load(spark, odd), odd, refresh.BRONZE_LOAD_SQL)


def test_search_table_schema(spark, odd):
    df = jobs.search_table(spark, odd)
    assert df.columns == list(layers.SEARCH_GROUP_COLUMNS) + ["genres"]
    assert dict(df.dtypes)["genres"] == "string"


def test_stored_tables_are_compressed_well(spark, scratch):
    """Ids are as long as they are under fast codecs, and every layer stores them again."""
    sinks.overwrite_parquet(spark.range(10).selectExpr("sha2(string(id), 256) AS id"), f"{scratch}/t")
    sinks.append_parquet(spark.range(10).selectExpr("sha2(string(id), 256) AS id"), f"{scratch}/t")
    codecs = {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in glob(f"{scratch}/t/*.parquet") if pq.read_metadata(f).num_rows}
    assert codecs == {"ZSTD"} and sinks.stored_rows(spark, f"{scratch}/t") == 20
