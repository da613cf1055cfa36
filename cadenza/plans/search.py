"""Substring search over the search table, gold albums and gold artists.

A term is lower-cased and stripped of outer white space, then bound into a
LIKE pattern (never pasted into SQL text). ``%`` and ``_`` are wildcards unless
``literal`` is set; a backslash is always a plain character. Results are the
ten least popular matches, nulls last, with a deterministic tie-break; the
plans use Spark's top-k (``TakeOrderedAndProject`` / ``WindowGroupLimit``), so
no full sort of the matches is ever needed.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.columns import contains_pattern, name_contains, normalize_term, search_term
from cadenza.operators.aggregate import joined_sorted
from cadenza.plans.layers import CATALOG_CTES_SQL

TRACK_RESULT_COLUMNS = (
    "track_id",
    "track_name",
    "track_url",
    "track_popularity",
    "track_preview",
    "artist_name",
    "artist_image",
    "track_release_year",
    "album_name",
    "genres",
)


def _asc(names: Iterable[str]) -> list[Column]:
    return [F.col(n).asc_nulls_last() for n in names]


def _ranked_top(df: DataFrame, order: list[Column], k: int, columns: Sequence[str]) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *columns)


def track_order(extra: Sequence[str] = ()) -> list[Column]:
    """Least popular first, then track id, artist name, genres, then every other result column."""
    keys = ["track_popularity", "track_id", "artist_name", "genres"] + [
        c for c in TRACK_RESULT_COLUMNS if c not in ("track_popularity", "track_id", "artist_name", "genres")
    ]
    return _asc(list(keys) + list(extra))


def search_tracks(search: DataFrame, term: str, literal: bool = False, k: int = 10) -> DataFrame:
    """The ``k`` least popular search rows whose track name contains ``term``, ranked 1..k."""
    matches = search.filter(name_contains("track_name", term, literal))
    return _ranked_top(matches, track_order(), k, TRACK_RESULT_COLUMNS)


ALBUM_RESULT_COLUMNS = (
    "album_type",
    "artist_id",
    "album_url",
    "album_name",
    "album_popularity",
    "release_date",
    "total_tracks",
)


def search_albums(albums: DataFrame, term: str, literal: bool = False, k: int = 10) -> DataFrame:
    matches = albums.filter(name_contains("album_name", term, literal))
    order = _asc(["album_popularity", "album_id", "artist_id", "album_url", "album_name", "album_type", "release_date", "total_tracks"])
    return _ranked_top(matches, order, k, ALBUM_RESULT_COLUMNS)


def search_artists(artists: DataFrame, genres: DataFrame, term: str, literal: bool = False, k: int = 10) -> DataFrame:
    """The ``k`` least popular gold artists whose name contains ``term``, with their joined genres.

    Genres are gathered only for the artists that made the top ``k``.
    """
    matches = artists.filter(name_contains("artist_name", term, literal))
    order = _asc(["artist_popularity", "artist_id", "followers", "artist_name", "artist_external_urls", "artist_image"])
    top = matches.orderBy(*order).limit(k)
    ids = top.select("artist_id").distinct()
    genre_text = (
        genres.join(ids, "artist_id", "left_semi")
        .groupBy("artist_id")
        .agg(joined_sorted(F.collect_list("genre")).alias("genres"))
    )
    with_genres = top.join(genre_text, "artist_id", "left").withColumn("genres", F.coalesce("genres", F.lit("")))
    return with_genres.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "artist_external_urls",
        "followers",
        "genres",
        "artist_name",
        "artist_popularity",
    )


def filter_by_genre(search: DataFrame, genre: str) -> DataFrame:
    """Search rows carrying exactly ``genre`` among their comma-joined genres."""
    wanted = normalize_term(genre)
    return search.filter(F.array_contains(F.split("genres", ",", -1), F.lit(wanted))).select(
        "track_id", "track_name", "artist_name", "track_popularity", "genres"
    )


def batch_search_tracks(search: DataFrame, terms: Sequence[tuple[int, str]], k: int = 10) -> DataFrame:
    """Answer many track-name searches in one pass over the search table.

    Each term is one literal LIKE pattern, compiled once; rows that match none
    are dropped first, which Spark can do below the joins of a lazy plan. A row
    goes on once for each term it matches, and a per-term group limit keeps only
    ``k`` candidates per term and partition before the final ranking.
    """
    matched = [F.when(name_contains("track_name", t), F.lit(int(i)).cast("bigint")) for i, t in terms]
    any_term = reduce(or_, (name_contains("track_name", t) for _, t in terms), F.lit(False))
    hits = search.filter(any_term).select("*", F.explode(F.array_compact(F.array(*matched))).alias("term_id"))
    w = Window.partitionBy("term_id").orderBy(*track_order())
    return (
        hits.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("term_id", "rank", "track_id", "track_name", "track_popularity", "artist_name")
    )


def resolve_track_name(search: DataFrame, names: Sequence[str] | DataFrame) -> DataFrame:
    """Each given name that some search row carries exactly: its smallest track id and match count."""
    if isinstance(names, DataFrame):
        wanted = names.select(F.col(names.columns[0]).alias("wanted_name"))
        named = search.join(wanted, F.col("track_name") == F.col("wanted_name"), "left_semi")
    else:
        # A filter on the name can run below the joins of a lazy plan.
        named = search.filter(F.col("track_name").isin(list(names)))
    return named.groupBy(F.col("track_name").alias("name")).agg(
        F.min("track_id").alias("track_id"), F.count(F.lit(1)).alias("matches")
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _duck_like(term: str, literal: bool) -> str:
    pattern = contains_pattern(search_term(term), literal).replace("'", "''")
    return f"translate(lower({{col}}), 'ς', 'σ') LIKE '{pattern}' ESCAPE '\\'"


def search_tracks_sql(term: str, literal: bool = False) -> str:
    cond = _duck_like(term, literal).format(col="track_name")
    order = ", ".join(f"{c} ASC NULLS LAST" for c in ["track_popularity", "track_id", "artist_name", "genres", "track_name", "track_url", "track_preview", "artist_image", "track_release_year", "album_name"])
    return CATALOG_CTES_SQL + f"""
SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS rank, {", ".join(TRACK_RESULT_COLUMNS)}
FROM search_table WHERE {cond} ORDER BY rank LIMIT 10"""


def search_albums_sql(term: str, literal: bool = False) -> str:
    cond = _duck_like(term, literal).format(col="album_name")
    order = "album_popularity ASC NULLS LAST, album_id ASC NULLS LAST, artist_id ASC NULLS LAST, album_url ASC NULLS LAST"
    return CATALOG_CTES_SQL + f"""
SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS rank, {", ".join(ALBUM_RESULT_COLUMNS)}
FROM gold_albums WHERE {cond} ORDER BY rank LIMIT 10"""


def search_artists_sql(term: str, literal: bool = False) -> str:
    cond = _duck_like(term, literal).format(col="artist_name")
    order = "artist_popularity ASC NULLS LAST, artist_id ASC NULLS LAST, followers ASC NULLS LAST"
    return CATALOG_CTES_SQL + f"""
, g AS (SELECT artist_id, string_agg(genre, ',' ORDER BY genre) AS genres FROM gold_genres GROUP BY artist_id)
SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS rank, artist_external_urls, followers,
       coalesce(g.genres, '') AS genres, artist_name, artist_popularity
FROM gold_artists a LEFT JOIN g USING (artist_id) WHERE {cond} ORDER BY rank LIMIT 10"""


def filter_by_genre_sql(genre: str) -> str:
    wanted = normalize_term(genre).replace("'", "''")
    return CATALOG_CTES_SQL + f"""
SELECT track_id, track_name, artist_name, track_popularity, genres FROM search_table
WHERE list_contains(string_split(genres, ','), '{wanted}')"""


def batch_search_tracks_sql(terms: Sequence[tuple[int, str]]) -> str:
    parts = []
    for term_id, term in terms:
        cond = _duck_like(term, False).format(col="track_name")
        order = ", ".join(f"{c} ASC NULLS LAST" for c in ["track_popularity", "track_id", "artist_name", "genres"])
        parts.append(
            f"SELECT * FROM (SELECT CAST({int(term_id)} AS BIGINT) AS term_id, "
            f"CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS rank, track_id, track_name, "
            f"track_popularity, artist_name FROM search_table WHERE {cond}) WHERE rank <= 10"
        )
    return CATALOG_CTES_SQL + "\nUNION ALL\n".join(parts)


def resolve_track_name_sql(names: Sequence[str]) -> str:
    values = ", ".join("('" + n.replace("'", "''") + "')" for n in names)
    return CATALOG_CTES_SQL + f"""
, wanted AS (SELECT DISTINCT name FROM (VALUES {values}) v(name))
SELECT w.name, min(s.track_id) AS track_id, count(*) AS matches
FROM search_table s JOIN wanted w ON s.track_name = w.name GROUP BY w.name"""


# Terms the packaged search jobs answer when none is given.
DEFAULT_TRACK_TERM = "love"
DEFAULT_ALBUM_TERM = "echo"
DEFAULT_ARTIST_TERM = "the"
DEFAULT_GENRE = "pop"
# (term_id, term) pairs of the packaged batch search: plain words, a two-word
# phrase, a wildcard, outer spaces with upper case, a term that matches nothing
# and a repeated term.
DEFAULT_BATCH_TERMS = (
    (1, "love"),
    (2, "red widget"),
    (3, "gold_"),
    (4, "  RAIN "),
    (5, "o%n"),
    (6, "no such track title"),
    (7, "love"),
)

SEARCH_TRACKS_SQL = search_tracks_sql(DEFAULT_TRACK_TERM)
SEARCH_ALBUMS_SQL = search_albums_sql(DEFAULT_ALBUM_TERM)
SEARCH_ARTISTS_SQL = search_artists_sql(DEFAULT_ARTIST_TERM)
FILTER_BY_GENRE_SQL = filter_by_genre_sql(DEFAULT_GENRE)
BATCH_SEARCH_TRACKS_SQL = batch_search_tracks_sql(DEFAULT_BATCH_TERMS)
RESOLVE_TRACK_NAME_SQL = CATALOG_CTES_SQL + """
, wanted AS (SELECT DISTINCT name FROM track_docs WHERE name IS NOT NULL)
SELECT w.name, min(s.track_id) AS track_id, count(*) AS matches
FROM search_table s JOIN wanted w ON s.track_name = w.name GROUP BY w.name"""
