"""What jobs move between tasks, store or send to the driver stays in proportion to their tables."""

from __future__ import annotations

import re

import numpy as np
from cadenza.plans import graph, keywords, layers


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_influence_rounds_broadcast_nothing(spark, scratch, monkeypatch):
    plans, write = {}, graph.write_and_reload
    monkeypatch.setattr(graph, "write_and_reload", lambda s, df, path: plans.update({path.rsplit("/", 1)[-1]: plan_of(df)}) or write(s, df, path))
    tracks = spark.createDataFrame([("t1", "a1", "guest"), ("t2", "a1", "host")], "track_id string, album_id string, artist_id string")
    albums = spark.createDataFrame([("a1", "host")], "album_id string, artist_id string")
    found = {r.artist_id: r.influence for r in graph.artist_influence(tracks, albums, scratch).collect()}
    assert found["guest"] > found["host"] and abs(sum(found.values()) - 1) < 1e-9
    assert "SortMergeJoin" in plans["round-1"] and "BroadcastHashJoin" not in plans["round-1"]


def test_word_index_does_not_repeat_all_words_for_each_word(spark):
    search = spark.createDataFrame([("t1", "Blue Sky", "Ada", "Sky", 5)], "track_id string, track_name string, artist_name string, album_name string, track_popularity int")
    index = keywords.word_index(search)
    assert sorted(r.word for r in index.collect()) == ["ada", "blue", "sky"]
    assert index.columns == ["word", "slot", "track_id", "track_name", "artist_name", "album_name", "track_popularity"]


def test_search_rows_are_grouped_where_the_last_join_left_them(spark):
    strings = {
        "tracks": ["track_id", "track_name", "track_url", "track_popularity", "track_preview", "album_id", "artist_id"],
        "albums": ["album_id", "album_name", "release_date"],
        "artists": ["artist_id", "artist_name", "artist_popularity", "artist_image"],
        "features": ["track_id", *layers.FEATURE_MEASURES],
        "genres": ["artist_id", "genre"],
    }
    given = {name: spark.createDataFrame([tuple("x" for _ in columns)], columns).hint("merge") for name, columns in strings.items()}
    rows = layers.search_rows(**given)
    assert [(r.track_id, r.genres) for r in rows.collect()] == [("x", "x")]
    assert not re.search(r"hashpartitioning\(track_id#\d+, track_name", plan_of(rows))
