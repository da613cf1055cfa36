"""Jobs whose rules SQL states badly, against restatements in Python over the collected tables."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza import jobs
from cadenza.operators import clean
from cadenza.plans import graph
from cadenza.sources.documents import RawCatalog


def cosine_neighbours(vectors: dict[str, list[float]], seed: str, k: int) -> list[tuple[str, float]]:
    ids = sorted(set(vectors) - {seed})
    x, q = np.array([vectors[i] for i in ids]), np.array(vectors[seed])
    norms = np.linalg.norm(x, axis=1) * np.linalg.norm(q)
    distance = np.where(norms > 0, 1 - x @ q / np.where(norms > 0, norms, 1), 1.0)
    return [(ids[i], float(distance[i])) for i in np.lexsort((ids, distance.round(13)))[:k]]


def search_row_of(rows: list) -> dict:
    """Of each track the search row with the smallest artist name and genres."""
    order = lambda r: tuple((v is None, v) for v in (r.artist_name, r.genres, r.track_name, r.track_popularity))
    return {i: min(own, key=order) for i, own in _grouped(rows).items()}


def _grouped(rows: list) -> dict:
    found = defaultdict(list)
    for r in rows:
        found[r.track_id].append(r)
    return found


def test_recommendations_are_the_nearest_tracks(spark, sf001):
    vectors = {r.track_id: r.vector for r in jobs.feature_vectors(spark, sf001).collect()}
    known = search_row_of(jobs.search_table(spark, sf001).collect())
    top = jobs.search_tracks(spark, sf001).filter("rank = 1").first()
    seed = min(i for i, r in _grouped(jobs.search_table(spark, sf001).collect()).items() if any(x.track_name == top.track_name for x in r))
    got = jobs.recommend_tracks(spark, sf001).orderBy("rank").collect()
    wanted = cosine_neighbours(vectors, seed, 5)
    assert [r.distance for r in got] == pytest.approx([d for _, d in wanted], abs=1e-12)
    for r in got:
        own = known[r.track_id]
        assert (r.track_name, r.artist_name, r.genres) == (own.track_name, own.artist_name, own.genres)

    hits = {r["rank"]: r.track_id for r in jobs.search_tracks(spark, sf001).collect()}
    rows = jobs.search_and_recommend(spark, sf001).orderBy("hit_rank", "rank").collect()
    assert {r.hit_rank: r.hit_track_id for r in rows} == {n: i for n, i in hits.items() if i in vectors}
    for n, i in hits.items():
        own = [r.distance for r in rows if r.hit_rank == n]
        assert own == pytest.approx([d for _, d in cosine_neighbours(vectors, i, 5)] if i in vectors else [], abs=1e-12)


def test_standardized_neighbours(spark, odd):
    vectors = {r.track_id: r.zvector for r in jobs.standardized_features(spark, odd).collect()}
    seeds = sorted(vectors)[::40]
    rows = jobs.standardized_knn(spark, odd, seeds, 4).orderBy("seed_track_id", "rank").collect()
    wanted = [d for s in seeds for _, d in cosine_neighbours(vectors, s, 4)]
    assert [r.distance for r in rows] == pytest.approx(wanted, abs=1e-12)


def test_profiles_and_overviews_count_right(spark, odd):
    tables = {f"gold_{n}" if n != "features" else "gold_track_features": df for n, df in jobs.gold_frames(RawCatalog.from_folder(spark, odd)).items()}
    tables["search_table"] = jobs.search_table(spark, odd)
    profiled = {(r.table_name, r.column_name): r for r in jobs.profile_tables(spark, odd).collect()}
    listed = {(r.table_name, r.column_name): r for r in jobs.table_overview(spark, odd).collect()}
    assert len(profiled) == len(listed) == sum(len(df.columns) for df in tables.values())
    for name, df in tables.items():
        rows = Counter(tuple(r) for r in df.collect())
        copies = [n for n in rows.values() if n > 1]
        for i, field in enumerate(df.schema.fields):
            p, o = profiled[name, field.name], listed[name, field.name]
            assert (p.rows, o.rows, o.position) == (rows.total(), rows.total(), i + 1)
            assert p.data_type == o.data_type == field.dataType.simpleString()
            assert p.nulls == sum(n for r, n in rows.items() if r[i] is None)
            assert (p.duplicate_groups, p.duplicate_extra) == (len(copies), sum(copies) - len(copies))


def first_broken_rule(collection: str, r: dict) -> str | None:
    fields = {k: v for k, v in r.items() if k not in ("_id", "crawled_at")}
    shapes = {"year": r"\d{4}", "month": r"\d{4}-\d\d", "day": r"\d{4}-\d\d-\d\d"}
    date, precision = r.get("release_date"), r.get("release_date_precision")
    measures = ("danceability", "energy", "speechiness", "acousticness", "instrumentalness", "liveness", "valence")
    rules = {
        "empty": all(v is None for v in fields.values()),
        "missing_id": r["id"] is None and not r.get("is_local"),
        "bad_popularity": r.get("popularity") is not None and not 0 <= r["popularity"] <= 100,
        "bad_release_date": date is not None and precision is not None and (not re.fullmatch(shapes.get(precision, "x"), date) or date[:4] == "0000"),
        "bad_duration": collection in ("tracks", "features") and r["duration_ms"] is not None and r["duration_ms"] <= 0,
        "bad_measure": collection == "features" and any(r[m] is not None and not 0 <= r[m] <= 1 for m in measures),
    }
    return next((name for name, broken in rules.items() if broken), None)


def test_quarantined_documents_and_their_reasons(spark, odd):
    raw = RawCatalog.from_folder(spark, odd)
    wanted = {
        (c, r["_id"], r["id"], reason)
        for c in ("artists", "albums", "tracks", "features")
        for r in map(lambda x: x.asDict(), raw.get(c).collect())
        if (reason := first_broken_rule(c, r))
    }
    got = [tuple(r) for r in jobs.quarantine_documents(spark, odd).collect()]
    assert len(got) == len(set(got)) and set(got) == wanted != set()


def test_names_of_different_artists_that_collide(spark, odd):
    held = defaultdict(set)
    for r in jobs.gold_artists(spark, odd).collect():
        if r.artist_id is not None and r.artist_name is not None:
            held["".join({"İ": "i", "Σ": "σ"}.get(c, c.lower()) for c in r.artist_name.strip())].add(r.artist_id)
    got = {r.name_key: (r.artist_ids, r.n) for r in jobs.name_collisions(spark, odd).collect()}
    assert got == {k: (sorted(v), len(v)) for k, v in held.items() if len(v) > 1}


def test_sql_over_views_binds_values(spark, odd):
    found = jobs.sql_over_views(spark, odd, "SELECT count(*) AS n FROM artist WHERE artist_popularity >= :least", {"least": 50}).first().n
    assert found == jobs.gold_artists(spark, odd).filter("artist_popularity >= 50").count()


def test_sigmas_match_each_other(spark):
    from cadenza.functions.columns import name_contains

    names = spark.createDataFrame([("ΟΔΟΣ",), ("οδος",), ("οδοσ",), ("other",), (None,)], "name string")
    for term in ("οδος", "ΟΔΟΣ", "οδοσ", "Σ"):
        assert names.filter(name_contains("name", term)).count() == 3


def test_lists_with_unexpected_elements_count(spark):
    from cadenza.plans import ingest

    rows = [(1, "search", "a", 200, '{"artists":{"items":[5,null,"x",{"id":"y"}]}}'), (2, "tracks", "b", 200, '{"tracks":{"id":1}}')]
    landed = spark.createDataFrame(rows, "response_id bigint, endpoint string, request_key string, status int, body string")
    landed = landed.withColumn("fetched_at", F.current_timestamp())
    assert [(r.response_id, r.entries, r.null_entries) for r in ingest.decode_payloads(landed).collect()] == [(1, 4, 1)]
    assert [(r.response_id, r.reason) for r in ingest.quarantine_responses(landed).collect()] == [(2, "shape")]


def test_rows_by_key_and_column_changes(spark):
    df = spark.createDataFrame([(1, "b", 2), (1, "a", 3), (2, None, 1)], "k int, v string, w int")
    assert sorted(map(tuple, clean.distinct_by_key(df, ["k"], [F.col("v")]).collect())) == [(1, "a", 3), (2, None, 1)]
    assert clean.drop_columns(df, ["v", "none"]).columns == ["k", "w"]
    assert clean.rename_columns(df, {"v": "x", "none": "y"}).columns == ["k", "x", "w"]


def test_influence_equals_the_dense_solution(spark, odd, scratch):
    gold = jobs.gold_frames(RawCatalog.from_folder(spark, odd))
    made_up = (
        spark.createDataFrame([(f"t{i}", f"al{h}", f"a{g}") for i, (h, g) in enumerate([(0, 1), (0, 1), (0, 2), (1, 0), (1, 3), (2, 3), (3, 3)])] * 2, "track_id string, album_id string, artist_id string"),
        spark.createDataFrame([(f"al{h}", f"a{h}") for h in range(4)] + [("al0", None)], "album_id string, artist_id string"),
    )
    for name, (tracks, albums) in {"made": made_up, "odd": (gold["tracks"], gold["albums"])}.items():
        links = graph.guest_links(tracks, albums).collect()
        ids = sorted({r.host for r in links} | {r.guest for r in links})
        passed = np.zeros((len(ids), len(ids)))
        for r in links:
            passed[ids.index(r.guest), ids.index(r.host)] = r.weight
        totals = passed.sum(0)
        passed = np.where(totals > 0, passed / np.where(totals > 0, totals, 1), 1 / len(ids))
        wanted = np.linalg.solve(np.eye(len(ids)) - 0.85 * passed, np.full(len(ids), 0.15 / len(ids)))
        got = {r.artist_id: r.influence for r in graph.artist_influence(tracks, albums, f"{scratch}/{name}").collect()}
        assert sorted(got) == ids and [got[i] for i in ids] == pytest.approx(wanted.tolist(), rel=1e-3) and sum(got.values()) == pytest.approx(1)
    assert {(r.host, r.guest): r.weight for r in graph.guest_links(*made_up).collect()}["a0", "a1"] == 2
    assert graph.artist_influence(made_up[0].limit(0), made_up[1], f"{scratch}/none").count() == 0
