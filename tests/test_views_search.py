"""Views, search and name resolution against DuckDB statements of the same rules."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, rows_of

from cadenza import jobs
from cadenza.plans import search, views

VIEW_CASES = [
    ("total_artists", views.TOTAL_ARTISTS_SQL),
    ("artists_by_popularity", views.ARTISTS_BY_POPULARITY_SQL),
    ("artists_by_followers", views.ARTISTS_BY_FOLLOWERS_SQL),
    ("artist_reach", views.ARTIST_REACH_SQL),
    ("artist_albums", views.ARTIST_ALBUMS_SQL),
    ("artist_genres", views.ARTIST_GENRES_SQL),
    ("track_audio", views.TRACK_AUDIO_SQL),
    ("artist_tracks", views.ARTIST_TRACKS_SQL),
    ("album_tracks", views.ALBUM_TRACKS_SQL),
    ("features_with_popularity", views.FEATURES_WITH_POPULARITY_SQL),
    ("search_tracks", search.SEARCH_TRACKS_SQL),
    ("search_albums", search.SEARCH_ALBUMS_SQL),
    ("search_artists", search.SEARCH_ARTISTS_SQL),
    ("filter_by_genre", search.FILTER_BY_GENRE_SQL),
    ("batch_search_tracks", search.BATCH_SEARCH_TRACKS_SQL),
    ("resolve_track_name", search.RESOLVE_TRACK_NAME_SQL),
]


@pytest.mark.parametrize("name,sql", VIEW_CASES, ids=[c[0] for c in VIEW_CASES])
def test_matches_oracle_on_odd_rows(spark, odd, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, odd), odd, sql)


def test_publish_views_counts_and_replace(spark, sf001):
    first = jobs.publish_views(spark, sf001)
    assert_same_rows(first, sf001, views.PUBLISH_VIEWS_SQL)
    assert spark.table("artist_albums").columns[:2] == ["ArtistName", "ArtistID"]
    again = jobs.publish_views(spark, sf001)
    assert rows_of(first) == rows_of(again)


def test_sorted_views_put_nulls_last(spark, odd):
    pops = [r.artist_popularity for r in jobs.artists_by_popularity(spark, odd).collect()]
    present = [p for p in pops if p is not None]
    assert present == sorted(present)
    assert pops[: len(present)] == present


@pytest.mark.parametrize(
    "term,literal",
    [("  LOVE\t", False), ("%", False), ("%", True), ("_", True), ("a\\b", False), ("", False), ("o'n", False)],
)
def test_search_term_rules(spark, odd, term, literal):
    got = jobs.search_tracks(spark, odd, term=term, literal=literal)
    assert_same_rows(got, odd, search.search_tracks_sql(term, literal))


def test_missing_term_is_an_error(spark, odd):
    with pytest.raises(ValueError):
        jobs.search_tracks(spark, odd, term=None)


def test_genre_filter_needs_whole_element(spark, odd):
    rows = jobs.filter_by_genre(spark, odd, genre=" POP ").collect()
    assert rows and all("pop" in r.genres.split(",") for r in rows)


def test_search_filters_tracks_before_joining(spark, sf001):
    named = jobs.resolve_track_name(spark, sf001, ["love"])
    for found in (jobs.search_tracks(spark, sf001, "love"), jobs.batch_search_tracks(spark, sf001), named):
        plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
        joins = [i for i, line in enumerate(plan) if "Join Inner" in line]
        filtered = [i for i, line in enumerate(plan) if "Filter" in line and "love" in line]
        # Tracks are joined to artists, albums and features, in this order from the top.
        assert len(filtered) == 1 and filtered[0] > joins[2]
        assert not any("Sort " in line for line in plan[joins[0] :])
