"""Incremental refresh: bring every layer up to date from newly landed documents only.

Progress through the landed files is kept by one Structured Streaming
checkpoint per collection (the high-water mark of processed input); each run
appends the new raw rows to a bronze log tagged with the run id. A run then
merges every bronze run not yet recorded in the manifest:

* silver rows are row-wise shapes of bronze, so their deltas are appended;
* a gold table is the distinct non-empty silver rows, so its delta is the
  distinct new silver rows that no earlier silver row equals (nulls equal);
* search rows depend on a track's own rows, its album, its first-credited
  artist with genres and its features, so exactly the track ids reached from
  the gold deltas are rebuilt. The search table and feature matrix are kept in
  parts, each with the track ids it decides on; a part's rows count unless a
  newer part decides on their track.

Run ids are ``r`` plus a nanosecond clock reading, so they sort by time and
stay text when read back from partition folders. The manifest line is written
last: each landed run with the run that merged it. Until then readers keep using
what earlier runs wrote, and the next run merges what was landed under its own
id, so a failed run neither loses rows nor leaves any that count.
"""

from __future__ import annotations

import functools
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.plans import layers
from cadenza.plans.refresh import REFRESH_TABLES
from cadenza.schemas import COLLECTIONS, DOCUMENT_SCHEMAS
from cadenza.sources.sinks import append_parquet, layer_path, overwrite_parquet, parts_of_first, parts_taken_in, read_if_stored, write_and_reload
from cadenza.streaming.crawl import read_collection_stream

GOLD_BUILDERS = {
    "artists": layers.gold_artists,
    "genres": layers.gold_genres,
    "albums": layers.gold_albums,
    "tracks": layers.gold_tracks,
    "features": layers.gold_track_features,
}


def _exists(spark: SparkSession, path: str) -> bool:
    return read_if_stored(spark, path) is not None


def _committed(spark: SparkSession, root: str) -> tuple[list[str], list[str]]:
    """Landed runs that were merged, and the runs that merged them."""
    manifest = read_if_stored(spark, layer_path(root, "state", "manifest"))
    lines = [] if manifest is None else manifest.select("run", "merged_by").distinct().collect()
    return [r.run for r in lines], sorted({r.merged_by for r in lines})


def _runs_of(spark: SparkSession, path: str, runs: list[str]) -> DataFrame | None:
    if not runs or not _exists(spark, path):
        return None
    return spark.read.parquet(path).filter(F.col("run").isin(runs)).drop("run")


def _silver(bronze: dict[str, DataFrame]) -> dict[str, DataFrame]:
    parent, child = layers.silver_artists_and_genres(bronze["artists"])
    return {
        "artists": parent,
        "genres": child,
        "albums": layers.silver_albums(bronze["albums"]),
        "tracks": layers.silver_tracks(bronze["tracks"]),
        "features": layers.silver_track_features(bronze["features"]),
    }


def _new_distinct(delta: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """Distinct rows of ``delta`` that equal no row of ``earlier`` (nulls equal, nested values compared).

    Of the earlier rows only those with an id of the delta are compared.
    """
    fresh = delta.dropDuplicates()
    if earlier is None:
        return fresh
    ids = delta.select(F.col("id").alias("_id")).distinct()
    old = earlier.join(ids, earlier["id"].eqNullSafe(ids["_id"]), "left_semi")
    cond = functools.reduce(lambda a, b: a & b, [fresh[c].eqNullSafe(old[c]) for c in fresh.columns])
    return fresh.join(old, cond, "left_anti")


def incremental_refresh(spark: SparkSession, landings: dict[str, str], root: str) -> DataFrame:
    """One incremental run over ``landings`` (collection -> landing glob) into ``root``; returns row counts."""
    run = f"r{time.time_ns()}"
    for collection in COLLECTIONS:
        query = (
            read_collection_stream(spark, landings[collection], collection)
            .withColumn("run", F.lit(run))
            .writeStream.format("parquet")
            .partitionBy("run")
            .option("checkpointLocation", layer_path(root, "state", f"checkpoint-{collection}"))
            .trigger(availableNow=True)
            .start(layer_path(root, "bronze_log", collection))
        )
        query.awaitTermination()

    landed, merged = _committed(spark, root)
    logged = set()
    for collection in COLLECTIONS:
        path = layer_path(root, "bronze_log", collection)
        if _exists(spark, path):
            logged |= {r.run for r in spark.read.parquet(path).select("run").distinct().collect()}
    pending = sorted(logged - set(landed))
    if pending:
        _merge(spark, root, merged, pending, run)
    return current_counts(spark, root)


def _bronze(spark: SparkSession, root: str, runs: list[str], collection: str) -> DataFrame:
    rows = _runs_of(spark, layer_path(root, "bronze_log", collection), runs)
    if rows is None:
        return spark.createDataFrame([], DOCUMENT_SCHEMAS[collection])
    return rows.select(*DOCUMENT_SCHEMAS[collection].fieldNames())


def _merge(spark: SparkSession, root: str, merged: list[str], pending: list[str], run: str) -> None:
    bronze_delta = {c: _bronze(spark, root, pending, c) for c in COLLECTIONS}
    silver_delta = _silver(bronze_delta)
    for table, df in silver_delta.items():
        overwrite_parquet(df, layer_path(root, "silver", f"{table}/run={run}"))
    gold_delta = {}
    for table, build in GOLD_BUILDERS.items():
        earlier = _runs_of(spark, layer_path(root, "silver", table), merged)
        stored_delta = spark.read.parquet(layer_path(root, "silver", f"{table}/run={run}"))
        fresh = _new_distinct(stored_delta, earlier)
        overwrite_parquet(build(fresh), layer_path(root, "gold", f"{table}/run={run}"))
        gold_delta[table] = spark.read.parquet(layer_path(root, "gold", f"{table}/run={run}"))

    every = merged + [run]
    gold = {t: _runs_of(spark, layer_path(root, "gold", t), every) for t in GOLD_BUILDERS}
    touched_albums = gold_delta["albums"].select("album_id")
    touched_artists = gold_delta["artists"].select("artist_id").unionByName(gold_delta["genres"].select("artist_id"))
    affected = (
        gold_delta["tracks"].select("track_id")
        .unionByName(gold_delta["features"].select("track_id"))
        .unionByName(gold["tracks"].join(touched_albums, "album_id", "left_semi").select("track_id"))
        .unionByName(gold["tracks"].join(touched_artists, "artist_id", "left_semi").select("track_id"))
        .filter(F.col("track_id").isNotNull())
        .distinct()
    )
    affected = write_and_reload(spark, affected, layer_path(root, "state", f"affected/run={run}"))
    rebuilt = layers.search_table(
        gold["tracks"].join(affected, "track_id", "left_semi"),
        gold["albums"],
        gold["artists"],
        gold["features"].join(affected, "track_id", "left_semi"),
        gold["genres"],
    )
    parts = _search_parts(spark, root, merged)
    taken_in = [parts[p - 1] for p in parts_taken_in(len(parts) + 1)]
    decided = affected
    if taken_in:
        rebuilt = write_and_reload(spark, rebuilt, layer_path(root, "state", f"rebuilt/run={run}"))
        earlier = [(_part(spark, root, "search_table", p), _part(spark, root, "search_tracks", p)) for p in taken_in]
        rebuilt = _newest_rows([(rebuilt, affected), *earlier])
        rebuilt = rebuilt.orderBy(F.col("track_popularity").asc_nulls_last(), F.col("track_id").asc_nulls_last())
        decided = functools.reduce(DataFrame.unionByName, (ids for _, ids in earlier), affected).distinct()
    overwrite_parquet(decided, _part_path(root, "search_tracks", run))
    search = write_and_reload(spark, rebuilt, _part_path(root, "search_table", run))
    overwrite_parquet(layers.feature_matrix(search), _part_path(root, "feature_matrix", run))
    manifest = spark.createDataFrame([(r, run) for r in pending], "run string, merged_by string").withColumn("committed_at", F.current_timestamp())
    append_parquet(manifest, layer_path(root, "state", "manifest"))


def _part_path(root: str, table: str, run: str) -> str:
    return layer_path(root, "warehouse", f"{table}/run={run}")


def _part(spark: SparkSession, root: str, table: str, run: str) -> DataFrame:
    return spark.read.parquet(_part_path(root, table, run))


def _search_parts(spark: SparkSession, root: str, merged: list[str]) -> list[str]:
    """Committed runs that wrote a part of the search table, oldest first."""
    path = layer_path(root, "warehouse", "search_table")
    if not merged or not _exists(spark, path):
        return []
    written = {r.run for r in spark.read.parquet(path).select("run").distinct().collect()}
    return sorted(written & set(merged), key=lambda r: int(r[1:]))


def _newest_rows(parts: list[tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Rows of several parts, newest first and each with the tracks it decides on, that no newer part replaces."""
    if len(parts) == 1:
        return parts[0][0]
    rows = functools.reduce(DataFrame.unionByName, (r.withColumn("_age", F.lit(age)) for age, (r, _) in enumerate(parts)))
    tracks = functools.reduce(DataFrame.unionByName, (t.select("track_id", F.lit(age).alias("_age")) for age, (_, t) in enumerate(parts)))
    return rows.join(tracks.groupBy("track_id").agg(F.min("_age").alias("_age")), ["track_id", "_age"]).select(*parts[0][0].columns)


def current_search(spark: SparkSession, root: str, merged: list[str], table: str = "search_table") -> DataFrame | None:
    """The search table (or feature matrix) as of the last committed run."""
    runs = _search_parts(spark, root, merged)
    current = [runs[p - 1] for p in parts_of_first(len(runs))]
    return _newest_rows([(_part(spark, root, table, r), _part(spark, root, "search_tracks", r)) for r in current]) if current else None


def current_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Every table a full refresh writes, as of the last committed run under ``root``."""
    landed, merged = _committed(spark, root)
    out: dict[str, DataFrame] = {}
    for c in COLLECTIONS:
        out[f"bronze_{c}"] = _bronze(spark, root, landed, c)
    for t in GOLD_BUILDERS:
        out[f"silver_{t}"] = _runs_of(spark, layer_path(root, "silver", t), merged)
        out[f"gold_{t}"] = _runs_of(spark, layer_path(root, "gold", t), merged)
    out["search_table"] = current_search(spark, root, merged)
    out["feature_matrix"] = current_search(spark, root, merged, "feature_matrix")
    return out


def current_counts(spark: SparkSession, root: str) -> DataFrame:
    tables = current_tables(spark, root)
    rows = [(name, tables[name].count() if tables.get(name) is not None else 0) for name in REFRESH_TABLES]
    return spark.createDataFrame(rows, "table_name string, rows bigint")
