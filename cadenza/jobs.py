"""Runnable jobs: each takes a session and the folder holding the crawl tables.

A job reads the stored tables it needs from ``source_dir``, runs its plan,
writes what it must write under a fresh folder of the shared checkpoint folder
and returns its result as a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cadenza.plans import analytics, changes, genres, graph, history, incremental, ingest, keywords, layers, matching, profile, quality, refresh, search, similarity, upkeep, views
from cadenza.schemas import COLLECTIONS, RAW_TABLE_NAMES
from cadenza.sources import html
from cadenza.sources.documents import RawCatalog, read_collection, read_table
from cadenza.sources.sinks import append_parquet, layer_path, overwrite_parquet, read_if_stored, write_and_reload
from cadenza.streaming import crawl
from cadenza.workspace import run_folder


def _raw(spark: SparkSession, source_dir: str) -> RawCatalog:
    return RawCatalog.from_folder(spark, source_dir)


def _store(spark: SparkSession, job: str, table: str, df: DataFrame) -> DataFrame:
    return write_and_reload(spark, df, layer_path(run_folder(spark, job), "tables", table))


# ---------------------------------------------------------------- refresh and layers


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh.full_refresh(spark, _raw(spark, source_dir), run_folder(spark, "full_refresh"))


def bronze_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh.bronze_load(spark, _raw(spark, source_dir), run_folder(spark, "bronze_load"))


def silver_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    return _store(spark, "silver_artists", "silver_artists", layers.silver_artists(_raw(spark, source_dir).bronze("artists")))


def silver_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    return _store(spark, "silver_genres", "silver_genres", layers.silver_genres(_raw(spark, source_dir).bronze("artists")))


def silver_albums(spark: SparkSession, source_dir: str) -> DataFrame:
    return _store(spark, "silver_albums", "silver_albums", layers.silver_albums(_raw(spark, source_dir).bronze("albums")))


def silver_tracks(spark: SparkSession, source_dir: str) -> DataFrame:
    return _store(spark, "silver_tracks", "silver_tracks", layers.silver_tracks(_raw(spark, source_dir).bronze("tracks")))


def silver_track_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return _store(
        spark,
        "silver_track_features",
        "silver_features",
        layers.silver_track_features(_raw(spark, source_dir).bronze("features")),
    )


def gold_frames(raw: RawCatalog) -> dict[str, DataFrame]:
    """Lazy plans of the five gold tables straight from the raw collections."""
    artists_bronze = raw.bronze("artists")
    return {
        "artists": layers.gold_artists(layers.silver_artists(artists_bronze)),
        "genres": layers.gold_genres(layers.silver_genres(artists_bronze)),
        "albums": layers.gold_albums(layers.silver_albums(raw.bronze("albums"))),
        "tracks": layers.gold_tracks(layers.silver_tracks(raw.bronze("tracks"))),
        "features": layers.gold_track_features(layers.silver_track_features(raw.bronze("features"))),
    }


def gold_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    return _store(spark, "gold_artists", "gold_artists", gold_frames(_raw(spark, source_dir))["artists"])


def gold_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    return _store(spark, "gold_genres", "gold_genres", gold_frames(_raw(spark, source_dir))["genres"])


def gold_albums(spark: SparkSession, source_dir: str) -> DataFrame:
    return _store(spark, "gold_albums", "gold_albums", gold_frames(_raw(spark, source_dir))["albums"])


def gold_tracks(spark: SparkSession, source_dir: str) -> DataFrame:
    return _store(spark, "gold_tracks", "gold_tracks", gold_frames(_raw(spark, source_dir))["tracks"])


def gold_track_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return _store(spark, "gold_track_features", "gold_features", gold_frames(_raw(spark, source_dir))["features"])


def _search_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The lazy plan of the search table's rows, so that filters on them reach the scans."""
    return _search_rows_of(_raw(spark, source_dir))


def _search_rows_of(raw: RawCatalog) -> DataFrame:
    g = gold_frames(raw)
    return layers.search_rows(g["tracks"], g["albums"], g["artists"], g["features"], g["genres"])


def search_table(spark: SparkSession, source_dir: str) -> DataFrame:
    g = gold_frames(_raw(spark, source_dir))
    ordered = layers.search_table(g["tracks"], g["albums"], g["artists"], g["features"], g["genres"])
    return _store(spark, "search_table", "search_table", ordered)


def feature_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    folder = run_folder(spark, "feature_matrix")
    search = write_and_reload(spark, _search_rows(spark, source_dir), layer_path(folder, "warehouse", "search_table"))
    return write_and_reload(spark, layers.feature_matrix(search), layer_path(folder, "warehouse", "feature_matrix"))


def catalog_join(spark: SparkSession, source_dir: str) -> DataFrame:
    g = gold_frames(_raw(spark, source_dir))
    return layers.catalog_join(g["tracks"], g["albums"], g["artists"], g["features"], g["genres"])


# ---------------------------------------------------------------- views

def _view_frames(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    g = gold_frames(_raw(spark, source_dir))
    return {"artist": g["artists"], "album": g["albums"], "track": g["tracks"], "genre": g["genres"], "track_feat": g["features"]}


def _view_job(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return views.analytic_view(spark, name, _view_frames(spark, source_dir))

    job.__name__ = name
    job.__doc__ = f"The {name} view over gold plans built from the raw collections."
    return job


total_artists = _view_job("total_artists")
def artists_by_popularity(spark: SparkSession, source_dir: str, descending: bool = False) -> DataFrame:
    """Artist names with their popularity, least popular first, or most popular first with ``descending``."""
    listed = views.analytic_view(spark, "artists_by_popularity", _view_frames(spark, source_dir))
    return listed.orderBy(F.desc("artist_popularity")) if descending else listed


artists_by_followers = _view_job("artists_by_followers")
artist_reach = _view_job("artist_reach")
artist_albums = _view_job("artist_albums")
artist_genres = _view_job("artist_genres")
track_audio = _view_job("track_audio")
artist_tracks = _view_job("artist_tracks")
album_tracks = _view_job("album_tracks")


def features_with_popularity(spark: SparkSession, source_dir: str) -> DataFrame:
    g = gold_frames(_raw(spark, source_dir))
    return views.features_with_popularity(g["features"], g["tracks"])


def publish_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh every table, then publish the 16 views over the stored tables."""
    root = run_folder(spark, "publish_views")
    refresh.full_refresh(spark, _raw(spark, source_dir), root)
    return views.publish_views(spark, root)


SQL_OVER_VIEWS_TEXT = """
SELECT ag.ArtistGenre AS genre, count(*) AS artist_rows, sum(ag.ArtistFollowers) AS followers,
       max(ag.ArtistPopularity) AS top_popularity
FROM artist_genres ag GROUP BY ag.ArtistGenre
"""


def sql_over_views(spark: SparkSession, source_dir: str, text: str = SQL_OVER_VIEWS_TEXT, args: dict | list | None = None) -> DataFrame:
    """Publish the views, then run a user's SQL text against them, with ``args`` bound to its parameters."""
    publish_views(spark, source_dir)
    return views.run_sql(spark, text, args)


# ---------------------------------------------------------------- search

def search_tracks(spark: SparkSession, source_dir: str, term: str = search.DEFAULT_TRACK_TERM, literal: bool = False) -> DataFrame:
    return search.search_tracks(_search_rows(spark, source_dir), term, literal)


def search_albums(spark: SparkSession, source_dir: str, term: str = search.DEFAULT_ALBUM_TERM, literal: bool = False) -> DataFrame:
    return search.search_albums(gold_frames(_raw(spark, source_dir))["albums"], term, literal)


def search_artists(spark: SparkSession, source_dir: str, term: str = search.DEFAULT_ARTIST_TERM, literal: bool = False) -> DataFrame:
    g = gold_frames(_raw(spark, source_dir))
    return search.search_artists(g["artists"], g["genres"], term, literal)


def filter_by_genre(spark: SparkSession, source_dir: str, genre: str = search.DEFAULT_GENRE) -> DataFrame:
    return search.filter_by_genre(_search_rows(spark, source_dir), genre)


def batch_search_tracks(spark: SparkSession, source_dir: str, terms=search.DEFAULT_BATCH_TERMS) -> DataFrame:
    return search.batch_search_tracks(_search_rows(spark, source_dir), terms)


def resolve_track_name(spark: SparkSession, source_dir: str, names=None) -> DataFrame:
    """Resolve names to track ids; by default every distinct name of the raw track documents."""
    raw = _raw(spark, source_dir)
    wanted = names if names is not None else raw.tracks.select("name").filter(F.col("name").isNotNull()).distinct()
    return search.resolve_track_name(_search_rows(spark, source_dir), wanted)


def keyword_search(spark: SparkSession, source_dir: str, queries: DataFrame | None = None) -> DataFrame:
    """Store a word index of the search table, then answer ``queries`` ``(pos, name)`` from it; by default the seed names."""
    index, counts = keywords.store_word_index(_search_rows(spark, source_dir), run_folder(spark, "keyword_search"))
    return keywords.keyword_search(index, counts, _seeds(spark, source_dir) if queries is None else queries)


# ---------------------------------------------------------------- similarity

def _stored_vectors(spark: SparkSession, source_dir: str, job: str) -> tuple[DataFrame, DataFrame, str]:
    folder = run_folder(spark, job)
    stored = write_and_reload(spark, _search_rows(spark, source_dir), layer_path(folder, "warehouse", "search_table"))
    vectors = write_and_reload(
        spark, similarity.feature_vectors(layers.feature_matrix(stored)), layer_path(folder, "warehouse", "feature_vectors")
    )
    return stored, vectors, folder


def feature_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_vectors(spark, source_dir, "feature_vectors")[1]


def _stored_zvectors(spark: SparkSession, source_dir: str, job: str) -> DataFrame:
    _, vectors, folder = _stored_vectors(spark, source_dir, job)
    return write_and_reload(spark, similarity.standardized_features(vectors), layer_path(folder, "warehouse", "standardized"))


def standardized_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_zvectors(spark, source_dir, "standardized_features")


def cosine_knn(spark: SparkSession, source_dir: str, seeds=None, k: int = 5) -> DataFrame:
    """Exact neighbours over unscaled vectors; by default every track with a vector is a seed."""
    _, vectors, _ = _stored_vectors(spark, source_dir, "cosine_knn")
    return similarity.cosine_knn(spark, vectors, vectors.select("track_id") if seeds is None else seeds, k)


def standardized_knn(spark: SparkSession, source_dir: str, seeds=None, k: int = 5) -> DataFrame:
    """Exact neighbours over standardised vectors; by default every track with a vector is a seed."""
    z = _stored_zvectors(spark, source_dir, "standardized_knn")
    return similarity.standardized_knn(spark, z, z.select("track_id") if seeds is None else seeds, k)


def all_pairs_similar_tracks(spark: SparkSession, source_dir: str) -> DataFrame:
    return similarity.all_pairs_similar_tracks(_stored_zvectors(spark, source_dir, "all_pairs_similar_tracks"))


def approx_similar_tracks(spark: SparkSession, source_dir: str) -> DataFrame:
    return similarity.approx_similar_tracks(_stored_zvectors(spark, source_dir, "approx_similar_tracks"))


def track_clusters(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """Every track's cluster of similar tracks, as a basis for playlists, and its distance from the cluster's centre."""
    return similarity.track_clusters(_stored_zvectors(spark, source_dir, "track_clusters"), k)


def recommend_tracks(spark: SparkSession, source_dir: str, name: str | None = None, n: int = 5) -> DataFrame:
    """Tracks similar to ``name``; by default the name of the top hit of the default track search."""
    stored, vectors, _ = _stored_vectors(spark, source_dir, "recommend_tracks")
    if name is None:
        top = search.search_tracks(stored, search.DEFAULT_TRACK_TERM).filter("rank = 1").select("track_name").first()
        if top is None:
            return similarity.recommend_tracks(spark, stored.limit(0), vectors, "", n)
        name = top.track_name
    return similarity.recommend_tracks(spark, stored, vectors, name, n)


def search_and_recommend(spark: SparkSession, source_dir: str, term: str = search.DEFAULT_TRACK_TERM) -> DataFrame:
    stored, vectors, _ = _stored_vectors(spark, source_dir, "search_and_recommend")
    return similarity.search_and_recommend(stored, vectors, term)


# ---------------------------------------------------------------- profiles

def suggest_genres(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Up to three genres for each artist without any, from the artists that sound most like them."""
    raw = _raw(spark, source_dir)
    g, folder = gold_frames(raw), run_folder(spark, "suggest_genres")
    return genres.suggest_genres(g["tracks"], g["features"], g["genres"], raw.artists, folder, k)


def null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return profile.null_counts({c: raw.bronze(c) for c in COLLECTIONS})


def duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.duplicate_rows(_raw(spark, source_dir).bronze("tracks"))


def _profiled_tables(spark: SparkSession, source_dir: str, job: str) -> dict[str, DataFrame]:
    """The gold tables and the search table, stored; no other layer is written for a profile."""
    folder = run_folder(spark, job)
    g = {n: write_and_reload(spark, df, layer_path(folder, "gold", n)) for n, df in gold_frames(_raw(spark, source_dir)).items()}
    rows = layers.search_rows(g["tracks"], g["albums"], g["artists"], g["features"], g["genres"])
    return {
        "gold_artists": g["artists"],
        "gold_genres": g["genres"],
        "gold_albums": g["albums"],
        "gold_tracks": g["tracks"],
        "gold_track_features": g["features"],
        "search_table": write_and_reload(spark, rows, layer_path(folder, "warehouse", "search_table")),
    }


def table_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.table_overview(spark, _profiled_tables(spark, source_dir, "table_overview"))


def profile_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.profile_tables(_profiled_tables(spark, source_dir, "profile_tables"))


def correlation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    g = gold_frames(_raw(spark, source_dir))
    return profile.correlation_matrix(views.features_with_popularity(g["features"], g["tracks"]))


def popularity_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    g = gold_frames(_raw(spark, source_dir))
    return profile.popularity_drivers(views.features_with_popularity(g["features"], g["tracks"]))


# ---------------------------------------------------------------- analytics

def artist_catalog_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    g = gold_frames(_raw(spark, source_dir))
    return analytics.artist_catalog_summary(g["artists"], g["albums"], g["tracks"])


def genre_popularity(spark: SparkSession, source_dir: str) -> DataFrame:
    g = gold_frames(_raw(spark, source_dir))
    return analytics.genre_popularity(g["genres"], g["artists"])


def release_year_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.release_year_trends(_search_rows(spark, source_dir))


def label_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.label_summary(gold_frames(_raw(spark, source_dir))["albums"])


def top_tracks_per_artist(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return analytics.top_tracks_per_artist(gold_frames(_raw(spark, source_dir))["tracks"], k)


def artist_rank_in_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    g = gold_frames(_raw(spark, source_dir))
    return analytics.artist_rank_in_genre(g["genres"], g["artists"])


def genre_cooccurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.genre_cooccurrence(gold_frames(_raw(spark, source_dir))["genres"])


def explicit_share_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    g = gold_frames(_raw(spark, source_dir))
    return analytics.explicit_share_by_year(g["tracks"], g["albums"])


def _catalog(g: dict[str, DataFrame]) -> DataFrame:
    return layers.catalog_join(g["tracks"], g["albums"], g["artists"], g["features"], g["genres"])


def approx_genre_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_genre_reach(_catalog(gold_frames(_raw(spark, source_dir))))


def approx_feature_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    g = gold_frames(_raw(spark, source_dir))
    return analytics.approx_feature_quantiles(_catalog(g), g["features"])


def album_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    g = gold_frames(_raw(spark, source_dir))
    return analytics.album_completeness(g["albums"], g["tracks"])


def isrc_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.isrc_collisions(_raw(spark, source_dir).tracks)


def name_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.name_collisions(gold_frames(_raw(spark, source_dir))["artists"])


def features_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    g = gold_frames(_raw(spark, source_dir))
    return analytics.features_coverage(g["artists"], g["tracks"], g["features"])


def referential_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    g = gold_frames(_raw(spark, source_dir))
    return analytics.referential_orphans(g["tracks"], g["albums"], g["artists"], g["features"])


def credit_components(spark: SparkSession, source_dir: str) -> DataFrame:
    g = gold_frames(_raw(spark, source_dir))
    return graph.credit_components(g["tracks"], g["albums"], run_folder(spark, "credit_components"))


def artist_influence(spark: SparkSession, source_dir: str) -> DataFrame:
    g = gold_frames(_raw(spark, source_dir))
    return graph.artist_influence(g["tracks"], g["albums"], run_folder(spark, "artist_influence"))


# ---------------------------------------------------------------- history and quality

def latest_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.latest_artists(_raw(spark, source_dir).artists)


def follower_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.follower_changes(_raw(spark, source_dir).artists)


def artist_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the history table, then merge in the documents of the last crawl day."""
    docs = _raw(spark, source_dir).artists
    folder = run_folder(spark, "artist_history")
    cutoff = docs.agg(F.max("crawled_at")).first()[0]
    if cutoff is None:
        return history.artist_history(docs)
    cutoff_day = F.date_trunc("day", F.lit(cutoff))
    earlier = write_and_reload(spark, docs.filter(F.col("crawled_at") < cutoff_day), layer_path(folder, "history", "docs"))
    stored = write_and_reload(spark, history.artist_history(earlier), layer_path(folder, "history", "intervals"))
    return history.merge_artist_history(stored, earlier, docs.filter(F.col("crawled_at") >= cutoff_day))


def catalogue_as_of(spark: SparkSession, source_dir: str, moments: Sequence[datetime] | None = None) -> DataFrame:
    raw = _raw(spark, source_dir)
    return history.catalogue_as_of(raw.tracks, raw.albums, raw.artists, moments)


def upsert_current_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the artist documents into the current-artist table one crawl month at a time, newest month first."""
    docs = _raw(spark, source_dir).artists
    folder = run_folder(spark, "upsert_current_artists")
    month = F.date_trunc("month", "crawled_at")
    months = [r[0] for r in docs.select(month.alias("m")).distinct().orderBy(F.col("m").desc()).collect()]
    target = None
    for i, m in enumerate(months):
        merged = history.merge_current_artists(target, docs.filter(month == F.lit(m)))
        target = write_and_reload(spark, merged, layer_path(folder, "current_artists", f"v{i}"))
    if target is None:
        return history.latest_artists(docs)
    return target.select(*history.CURRENT_ARTIST_COLUMNS)


def quarantine_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine rule-breaking raw documents into their own table and return it; the others are stored unchanged beside it."""
    raw, folder = _raw(spark, source_dir), run_folder(spark, "quarantine_documents")
    for collection in COLLECTIONS:
        passed, _ = quality.split_by_rules(raw.get(collection), collection)
        overwrite_parquet(passed, layer_path(folder, "passed", RAW_TABLE_NAMES[collection]))
    return write_and_reload(spark, quality.quarantine_documents(raw), layer_path(folder, "tables", "quarantine"))


# ---------------------------------------------------------------- ingest

def _responses(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "api_responses")


def _seeds(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "seed_names")


def decode_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decode the landed responses; rejected ones are set aside in their own table."""
    responses = _responses(spark, source_dir)
    folder = run_folder(spark, "decode_payloads")
    write_and_reload(spark, ingest.quarantine_responses(responses), layer_path(folder, "ingest", "quarantined_responses"))
    return ingest.decode_payloads(responses)


def quarantine_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    return _store(spark, "quarantine_responses", "quarantined_responses", ingest.quarantine_responses(_responses(spark, source_dir)))


def resolve_artist(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.resolve_artist(_seeds(spark, source_dir), _responses(spark, source_dir)).select(
        "pos", "name", "artist_id", "artist_name", "hits"
    )


def unresolved_seeds(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.unresolved_seeds(_seeds(spark, source_dir), _responses(spark, source_dir))


def match_unresolved_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored artist that each unresolved seed most probably means, despite typing errors."""
    unresolved = unresolved_seeds(spark, source_dir)
    return matching.match_names(unresolved, latest_artists(spark, source_dir), run_folder(spark, "match_unresolved_names"))


def artist_album_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.artist_album_ids(_responses(spark, source_dir))


def album_track_ids(spark: SparkSession, source_dir: str, limit: int = 30) -> DataFrame:
    return ingest.album_track_ids(_responses(spark, source_dir), limit)


def shape_albums(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.shape_albums(_responses(spark, source_dir))


def shape_tracks(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.shape_tracks(_responses(spark, source_dir))


def shape_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.shape_features(_responses(spark, source_dir))


def chunk_ids(spark: SparkSession, source_dir: str, size: int = 20) -> DataFrame:
    return ingest.chunk_ids(ingest.artist_album_ids(_responses(spark, source_dir)), size)


def expand_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Walk every seed through the landed responses; unresolved seeds are written to their own table."""
    seeds, responses = _seeds(spark, source_dir), _responses(spark, source_dir)
    folder = run_folder(spark, "expand_catalog")
    walk = ingest.expand_catalog(seeds, responses, folder)
    overwrite_parquet(ingest.without_artist(walk["resolved"]), layer_path(folder, "ingest", "unresolved_seeds"))
    return ingest.catalog_walk_rows(walk)


def _ingest_range(spark: SparkSession, seeds: DataFrame, responses: DataFrame, start: int, stop: int, raw_root: str) -> DataFrame:
    """Append the documents of seeds ``start <= pos < stop`` under one path per range; return the report."""
    batch_seeds = ingest.seed_range(seeds, start, stop)
    walk = ingest.expand_catalog(batch_seeds, responses, run_folder(spark, "ingest_range"))
    _append_documents(walk, start, stop, raw_root, f"{start}-{stop}")
    return ingest.batch_report(spark, batch_seeds, walk)


def _append_documents(walk: dict[str, DataFrame], start: int, stop: int, raw_root: str, batch: str) -> None:
    """Write the raw documents of a walk's seeds ``start <= pos < stop`` under the path of ``batch``, replacing what is there."""
    for collection, docs in ingest.raw_documents(walk).items():
        own = docs.filter((F.col("seed_pos") >= start) & (F.col("seed_pos") < stop)).drop("seed_pos")
        overwrite_parquet(own, layer_path(raw_root, RAW_TABLE_NAMES[collection], f"batch={batch}"))


def backfill_range(spark: SparkSession, source_dir: str, start: int = 0, size: int | None = None, root: str | None = None) -> DataFrame:
    """Ingest seeds in ``[start, min(start + size, n))`` (by default all of them); the cursor is untouched."""
    seeds, responses = _seeds(spark, source_dir), _responses(spark, source_dir)
    n = seeds.count()
    size = n - start if size is None else size
    if start < 0 or size < 0 or start > n:
        raise ValueError(f"range start={start} size={size} is outside 0..{n}")
    folder = root or run_folder(spark, "backfill_range")
    return _ingest_range(spark, seeds, responses, start, min(start + size, n), layer_path(folder, "raw", ""))


def resume_ingest(spark: SparkSession, source_dir: str, size: int = 5, root: str | None = None) -> DataFrame:
    """Ingest the next ``size`` seeds after the stored cursor, then append the new cursor line."""
    folder = root or run_folder(spark, "resume_ingest")
    return ingest_next_batch(spark, _seeds(spark, source_dir), _responses(spark, source_dir), read_table(spark, source_dir, "ingest_cursor"), folder, size)


def ingest_next_batch(spark: SparkSession, seeds: DataFrame, responses: DataFrame, given_log: DataFrame, folder: str, size: int = 5) -> DataFrame:
    """One resumable ingest step under ``folder``: documents first, the cursor line last.

    The cursor log is the given log plus the lines this folder has appended.
    A batch writes to its own path, so replaying a batch whose cursor line was
    never written rewrites the same documents.
    """
    log_path = layer_path(folder, "ingest", "cursor")
    log = given_log.select("next_pos", "committed_at")
    appended = read_if_stored(spark, log_path)
    if appended is not None:
        log = log.unionByName(appended)
    cursor = ingest.current_cursor(log).first()["cursor"]
    n = seeds.count()
    if cursor >= n:
        return spark.createDataFrame([], ingest.BATCH_REPORT)
    stop = min(cursor + size, n)
    report = write_and_reload(
        spark, _ingest_range(spark, seeds, responses, cursor, stop, layer_path(folder, "raw", "")), layer_path(folder, "ingest", f"report-{cursor}-{stop}")
    )
    append_parquet(_cursor_lines(spark, cursor, stop, size), log_path)
    return report


#: Times that a crawl appends documents and cursor lines, however many runs it has.
MOST_COMMITS = 8


def crawl_to_search(spark: SparkSession, source_dir: str, size: int = 5, root: str | None = None) -> DataFrame:
    """The search table of everything the seeds' landed responses hold, from nothing to the last layer.

    Seeds are ingested in runs of ``size``: a run's documents are appended to the
    four raw collections under ``root`` and then its cursor line, so a job that
    was stopped goes on after the last whole run. All seeds still to come are
    walked together first; the runs only write what the walk found for them. Of
    more than :data:`MOST_COMMITS` runs, neighbouring ones are written together.
    Then every layer is rebuilt from the raw collections.
    """
    folder = root or run_folder(spark, "crawl_to_search")
    return ingest_all(spark, _seeds(spark, source_dir), _responses(spark, source_dir), folder, size)


def ingest_all(spark: SparkSession, seeds: DataFrame, responses: DataFrame, folder: str, size: int) -> DataFrame:
    """:func:`crawl_to_search` over given tables."""
    if size < 1:
        raise ValueError("size must be positive")
    log_path, raw_root = layer_path(folder, "ingest", "cursor"), layer_path(folder, "raw", "")
    log, seed_count = read_if_stored(spark, log_path), seeds.count()
    cursor = 0 if log is None else ingest.current_cursor(log).first()["cursor"]
    if log is None or cursor < seed_count:
        walk = ingest.expand_catalog(ingest.seed_range(seeds, cursor, seed_count), responses, run_folder(spark, "crawl_to_search_walk"))
        overwrite_parquet(ingest.without_artist(walk["resolved"]), layer_path(folder, "ingest", f"unresolved_seeds/from={cursor}"))
        # Runs that are written together; a write costs the same for one run as for many.
        seeds_at_once = size * -(-(seed_count - cursor) // (size * MOST_COMMITS)) or size
        for start in range(cursor, max(seed_count, 1), seeds_at_once):
            stop = min(start + seeds_at_once, seed_count)
            # Named by their start alone, runs of any size replace what stopped ones left there.
            _append_documents(walk, start, stop, raw_root, str(start))
            append_parquet(_cursor_lines(spark, start, stop, size), log_path)
    raw = RawCatalog(**{c: read_collection(spark, layer_path(folder, "raw", RAW_TABLE_NAMES[c]), c) for c in COLLECTIONS})
    refresh.full_refresh(spark, raw, folder)
    return refresh.GoldTables(spark, folder).search


def _cursor_lines(spark: SparkSession, start: int, stop: int, size: int) -> DataFrame:
    """A line for each run of ``size`` seeds from ``start`` to ``stop``."""
    runs = spark.range(start, max(stop, start + 1), size, numPartitions=1)
    return runs.select(F.least(F.col("id") + size, F.lit(stop)).cast("bigint").alias("next_pos"), F.current_timestamp().alias("committed_at"))


def ingest_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.ingest_progress(read_table(spark, source_dir, "ingest_cursor"), _seeds(spark, source_dir))


def build_seed_list(spark: SparkSession, source_dir: str, column: str = "Artist", limit: int = 1000, root: str | None = None) -> DataFrame:
    """Extract seed names from the stored chart pages; store them unless a list is already stored."""
    folder = root or run_folder(spark, "build_seed_list")
    return store_seed_list(spark, html.html_table_column(read_table(spark, source_dir, "chart_pages"), column, limit), layer_path(folder, "ingest", "seed_list"))


def extend_seed_list(spark: SparkSession, source_dir: str, column: str = "Artist", root: str | None = None) -> DataFrame:
    """Append the artists of the stored chart pages that the seed list lacks; return the appended names.

    The list stored under ``root`` is extended. Where none is stored yet, it
    starts as the given seed names.
    """
    folder = root or run_folder(spark, "extend_seed_list")
    path = layer_path(folder, "ingest", "seed_list")
    seeds = store_seed_list(spark, _seeds(spark, source_dir).select("pos", F.lit(None).cast("bigint").alias("page_id"), "name"), path)
    names = html.table_values(read_table(spark, source_dir, "chart_pages"), column)
    # The new names are stored before they are appended, as they are no longer new afterwards.
    new = ingest.new_seeds(names, seeds, layer_path(run_folder(spark, "extend_seed_list"), "ingest", "new_names"))
    added = _store(spark, "extend_seed_list", "new_seeds", new)
    append_parquet(added.select(*seeds.columns), path)
    return added


def store_seed_list(spark: SparkSession, seeds: DataFrame, path: str) -> DataFrame:
    """Write ``seeds`` to ``path`` only when nothing is stored there; return the stored list."""
    seeds.write.mode("ignore").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- upkeep


def genre_trends_by_crawl_month(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return upkeep.genre_trends_by_crawl_month(raw.get("tracks"), gold_frames(raw)["genres"])


def stale_documents(spark: SparkSession, source_dir: str, days: int = 30) -> DataFrame:
    return upkeep.stale_documents(_raw(spark, source_dir), days)


def recrawl_requests(spark: SparkSession, source_dir: str, days: int = 30) -> DataFrame:
    """The next crawl's requests: all missing and stale ids, most needed first."""
    return upkeep.recrawl_requests(_raw(spark, source_dir), layer_path(run_folder(spark, "recrawl_requests"), "tables", "wanted_ids"), days)


def search_changes(spark: SparkSession, source_dir: str, since: datetime | None = None) -> DataFrame:
    """Rows added to and removed from the search table by documents crawled after ``since``.

    By default that is 30 days before the last crawl. Only tracks that such a
    document can change are built, once as they were and once as they are.
    """
    raw = _raw(spark, source_dir)
    start = changes.days_before_last_crawl(raw, 30) if since is None else F.lit(since)
    recent = F.col("crawled_at") > start
    touched = changes.only_tracks(raw, _store(spark, "search_changes", "touched_tracks", changes.touched_tracks(raw, recent)))
    return changes.row_changes(_search_rows_of(changes.crawled(touched, ~recent)), _search_rows_of(touched))


def lost_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents of ingested seeds that a failed insert lost, since the cursor moved on all the same."""
    cursor = ingest.current_cursor(read_table(spark, source_dir, "ingest_cursor")).first()["cursor"]
    ingested = ingest.seed_range(_seeds(spark, source_dir), 0, cursor)
    walk = ingest.expand_catalog(ingested, _responses(spark, source_dir), run_folder(spark, "lost_documents"))
    return upkeep.lost_documents(ingest.catalog_walk_rows(walk), _raw(spark, source_dir))


def reach_between_days(spark: SparkSession, source_dir: str, ranges: Sequence[tuple[date, date]] | None = None) -> DataFrame:
    """Store a sketch for each collection and day, then answer every range from the stored sketches."""
    reach = _store(spark, "reach_between_days", "daily_reach", upkeep.daily_reach(_raw(spark, source_dir)))
    return upkeep.reach_between_days(reach, upkeep.month_ranges(reach) if ranges is None else ranges)


def unsearchable_tracks(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return upkeep.unsearchable_tracks(gold_frames(raw), raw.get("artists"))


# ---------------------------------------------------------------- streams

def _landing(source_dir: str, collection: str) -> str:
    """Glob of the landed files of a collection inside ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{RAW_TABLE_NAMES[collection]}*.parquet"


def stream_ingest(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    folder = root or run_folder(spark, "stream_ingest")
    landings = {c: _landing(source_dir, c) for c in COLLECTIONS}
    return crawl.stream_to_bronze(spark, landings, folder, layer_path(folder, "checkpoints", ""))


def keep_ingesting(spark: SparkSession, source_dir: str, root: str, every: str = "10 minutes") -> dict[str, StreamingQuery]:
    """Start :func:`stream_ingest` as streams that look for new files at an interval until they are stopped."""
    landings = {c: _landing(source_dir, c) for c in COLLECTIONS}
    return crawl.start_bronze_streams(spark, landings, root, layer_path(root, "checkpoints", ""), every)


def stream_current_tracks(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    folder = root or run_folder(spark, "stream_current_tracks")
    return crawl.stream_current_tracks(spark, _landing(source_dir, "tracks"), folder, layer_path(folder, "checkpoints", "current_tracks"))


def follower_jumps(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    folder = root or run_folder(spark, "follower_jumps")
    return crawl.stream_follower_jumps(spark, _landing(source_dir, "artists"), folder, layer_path(folder, "checkpoints", "follower_jumps"))


def crawl_windows(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    folder = root or run_folder(spark, "crawl_windows")
    return crawl.stream_crawl_windows(spark, _landing(source_dir, "tracks"), folder, layer_path(folder, "checkpoints", "crawl_windows"))


def incremental_refresh(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Run an incremental refresh over the landed collections, then a second run that finds nothing new."""
    folder = root or run_folder(spark, "incremental_refresh")
    landings = {c: _landing(source_dir, c) for c in COLLECTIONS}
    incremental.incremental_refresh(spark, landings, folder)
    return incremental.incremental_refresh(spark, landings, folder)
