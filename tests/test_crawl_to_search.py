"""Ingest from landed responses to the search table: values, restarts and batch sizes."""

from __future__ import annotations

import json

import pytest
from conftest import rows_of
from pyspark.sql import functions as F

from cadenza import jobs
from cadenza.sources.documents import read_table


def response(number, endpoint, key, body, status=200, minute=0):
    return (number, endpoint, key, status, body if isinstance(body, str) else json.dumps(body), f"2026-03-01 00:{minute:02d}:00")


def album(i, **more):
    return {"id": i, "name": f"Album {i}", "release_date": "1999-01-02", "popularity": 5, "tracks": {"items": []}, "artists": [{"id": "other"}], **more}


def track(i, first, album_id):
    return {"id": i, "name": f"Song {i}", "popularity": 7, "artists": [{"id": first}, {"id": "guest"}], "album": {"id": album_id}}


def feature(i):
    return {"id": i, "energy": 0.5, "tempo": 120.0, "duration_ms": 1000, "time_signature": 4}


def artist(i, **more):
    return {"id": i, "name": f"Artist {i}", "genres": ["pop", "rock"], "followers": {"total": 3}, "popularity": 4, "images": [], **more}


#: Made-up seeds and landed responses: a repeated seed, one without hits, one rejected, one never answered.
SEEDS = [(0, "Ada"), (1, "Bo"), (2, "nobody"), (3, "Ada"), (4, "broken"), (5, "silent")]
RESPONSES = [
    response(1, "search", "Ada", {"artists": {"items": [artist("old")]}}),
    response(2, "search", "Ada", {"artists": {"items": [artist("a"), artist("b")]}}, minute=5),
    response(3, "search", "Bo", {"artists": {"items": [artist("b")]}}),
    response(4, "search", "nobody", {"artists": {"items": []}}),
    response(5, "search", "broken", '{"artists": {"items": ['),
    response(6, "artist_albums", "a", {"items": [{"id": "a1"}, {"id": "lost"}, {"id": "a2"}]}),
    response(7, "artist_albums", "b", {"items": [{"id": f"x{i}"} for i in range(20)] + [{"id": "a2"}]}),
    response(8, "artist_albums", "old", {"items": [{"id": "a2"}]}),
    response(9, "albums", "a1,lost,a2", {"albums": [album("a1", name="Before"), None, album("a2")]}),
    response(10, "albums", "a1", {"albums": [album("a1", name="After")]}, minute=9),
    response(11, "albums", "x0", {"albums": [album("x0")]}),
    response(12, "album_tracks", "a1", {"items": [{"id": f"t{i}"} for i in range(31)]}),
    response(13, "album_tracks", "a2", {"items": [{"id": "t1"}, {"id": "solo"}]}),
    response(14, "tracks", ",".join(f"t{i}" for i in range(31)), {"tracks": [track(f"t{i}", "a", "a1") for i in range(31)]}),
    response(15, "tracks", "solo", {"tracks": [track("solo", "b", "a2")]}),
    response(16, "audio_features", "t0,t1,solo", {"audio_features": [feature("t0"), None, feature("solo")]}),
    response(17, "audio_features", "t2", {"error": "down"}, status=500),
]


@pytest.fixture
def landed(spark, scratch):
    spark.createDataFrame(SEEDS, "pos bigint, name string").write.parquet(f"{scratch}/in/seed_names.parquet")
    kind = "response_id bigint, endpoint string, request_key string, status int, body string, fetched_at string"
    rows = spark.createDataFrame(RESPONSES, kind).withColumn("fetched_at", F.to_timestamp("fetched_at"))
    rows.write.parquet(f"{scratch}/in/api_responses.parquet")
    return f"{scratch}/in"


def test_each_step_gives_the_expected_ids(spark, landed):
    assert rows_of(jobs.resolve_artist(spark, landed).select("pos", "artist_id", "hits")) == sorted(
        [(0, "a", 2), (1, "b", 1), (2, None, 0), (3, "a", 2), (4, None, None), (5, None, None)], key=repr
    )
    assert rows_of(jobs.unresolved_seeds(spark, landed)) == [(2, "nobody", "no_hits"), (4, "broken", "rejected"), (5, "silent", "no_response")]
    albums = jobs.artist_album_ids(spark, landed)
    assert rows_of(albums.filter("artist_id = 'a'")) == [("a", 1, "a1"), ("a", 2, "lost"), ("a", 3, "a2")]
    assert albums.filter("artist_id = 'b'").count() == 20
    shaped = {(r.artist_id, r.id): r.name for r in jobs.shape_albums(spark, landed).collect()}
    assert shaped == {("a", "a1"): "After", ("a", "a2"): "Album a2", ("b", "x0"): "Album x0", ("old", "a2"): "Album a2"}
    assert jobs.album_track_ids(spark, landed).filter("album_id = 'a1'").count() == 30
    tracks = {r.id: (r.artist_id, r.album_id) for r in jobs.shape_tracks(spark, landed).collect()}
    assert len(tracks) == 32 and tracks["solo"] == ("b", "a2") and tracks["t30"] == ("a", "a1")
    assert rows_of(jobs.shape_features(spark, landed).select("id", "tempo")) == [("solo", 120.0), ("t0", 120.0)]


def test_the_walk_from_seeds_to_features(spark, landed):
    of_ada = [("artist", "a", None), ("album", "a1", "a"), ("album", "a2", "a"), ("feature", "t0", "t0"), ("feature", "solo", "solo")]
    of_ada += [("track", f"t{i}", "a1") for i in range(30)] + [("track", "t1", "a2"), ("track", "solo", "a2")]
    wanted = [(pos, *row) for pos in (0, 3) for row in of_ada] + [(1, "artist", "b", None), (1, "album", "x0", "b")]
    assert rows_of(jobs.expand_catalog(spark, landed)) == sorted(wanted, key=repr)


def test_search_table_from_nothing(spark, landed, scratch):
    rows = jobs.crawl_to_search(spark, landed, 2, f"{scratch}/root").select("track_id", "artist_name", "album_name", "genres", "tempo").collect()
    assert sorted(map(tuple, rows)) == [("solo", "Artist b", "Album a2", "pop,rock", 120.0), ("t0", "Artist a", "After", "pop,rock", 120.0)]
    raw = spark.read.parquet(f"{scratch}/root/raw/track_docs")
    before = rows_of(raw)
    jobs.crawl_to_search(spark, landed, 3, f"{scratch}/root")
    assert rows_of(spark.read.parquet(f"{scratch}/root/raw/track_docs")) == before
    assert sorted(r.next_pos for r in spark.read.parquet(f"{scratch}/root/ingest/cursor").collect()) == [2, 4, 6]


@pytest.mark.parametrize("writes", [3, 12])
def test_a_stopped_crawl_goes_on_to_the_same_rows(spark, landed, scratch, monkeypatch, writes):
    whole = rows_of(jobs.crawl_to_search(spark, landed, 4))
    done = []

    def failing(write):
        def stopped_after(*args):
            if len(done) == writes:
                raise InterruptedError
            done.append(args)
            return write(*args)

        return stopped_after

    with monkeypatch.context() as stop:
        stop.setattr(jobs, "overwrite_parquet", failing(jobs.overwrite_parquet))
        stop.setattr(jobs, "append_parquet", failing(jobs.append_parquet))
        with pytest.raises(InterruptedError):
            jobs.crawl_to_search(spark, landed, 2, f"{scratch}/root")
    assert rows_of(jobs.crawl_to_search(spark, landed, 1, f"{scratch}/root")) == whole
    stored = spark.read.parquet(f"{scratch}/root/raw/album_docs")
    assert stored.count() == stored.select("_id").distinct().count() == 5


def test_many_runs_are_written_together_with_a_cursor_line_each(spark, landed, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "MOST_COMMITS", 2)
    appended, append = [], jobs.append_parquet
    monkeypatch.setattr(jobs, "append_parquet", lambda *args: appended.append(args) or append(*args))
    jobs.crawl_to_search(spark, landed, 1, f"{scratch}/root")
    assert len(appended) == 2
    assert sorted(r.next_pos for r in spark.read.parquet(f"{scratch}/root/ingest/cursor").collect()) == [1, 2, 3, 4, 5, 6]
    stored = spark.read.parquet(f"{scratch}/root/raw/album_docs")
    assert stored.count() == stored.select("_id").distinct().count() == 5


def test_stored_responses_give_the_same_rows_in_runs_of_any_size(spark, odd):
    small, large = (rows_of(jobs.crawl_to_search(spark, odd, size)) for size in (5, 100))
    assert small == large and len(small) > 0
    assert read_table(spark, odd, "seed_names").count() == 24
