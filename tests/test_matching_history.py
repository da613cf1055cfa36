"""Name matching, genre suggestions and the catalogue at past moments, against brute force and SQL."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timezone

import numpy as np
import pytest
from conftest import assert_same_rows, rows_of

from cadenza import jobs
from cadenza.operators import pivot_search
from cadenza.plans import genres, history, matching
from cadenza.sources.documents import RawCatalog


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_names_match_as_by_comparing_all(spark, scratch):
    """The names are made up: random ones and copies with random edits."""
    rng = random.Random(5)
    letters = "aabcdeéσ 東-"
    names = ["".join(rng.choices(letters, k=rng.randint(1, 24))) for _ in range(120)] + ["a" * 40, "Σς", "x"]
    artists = [(f"a{i:03d}", n.upper() if i % 5 == 0 else n, rng.choice((None, 1, 2, 3))) for i, n in enumerate([*names, *names[:30], None, " \t"])]
    seeds = []
    for i in range(200):
        name = list(rng.choice(names))
        for _ in range(rng.randint(0, 4)):
            at = rng.randrange(len(name) + 1)
            name[at : at + rng.randint(0, 1)] = rng.choice(("", rng.choice(letters)))
        seeds.append((i, rng.choice(("", "\t ")) + "".join(name) + rng.choice(("", " "))))
    seeds += [(300, None), (301, " "), (302, "a" * 33)]

    def key(name):
        return "".join("σ" if c in "Σς" else c.lower() for c in (name or "").strip())

    wanted = []
    for pos, name in seeds:
        found = []
        for i, artist, followers in artists:
            a, b = key(name), key(artist)
            if a and b and 5 * abs(len(a) - len(b)) <= max(len(a), len(b)) and 5 * (d := edits(a, b)) <= max(len(a), len(b)):
                found.append((d, followers is None, -(followers or 0), i, artist))
        if found:
            d, *_, i, artist = min(found)
            wanted.append((pos, name, i, artist, d, sum(f[0] == d for f in found)))
    assert len(wanted) > 80 and any(w[4] > 1 for w in wanted)
    got = matching.match_names(
        spark.createDataFrame(seeds, "pos bigint, name string"), spark.createDataFrame(artists, "id string, name string, followers int"), scratch
    )
    assert sorted(map(tuple, got.collect())) == sorted(wanted)


def test_names_of_stored_seeds(spark, data_root):
    rows = jobs.match_unresolved_names(spark, f"{data_root}/sf0.1").collect()
    assert all(5 * r.distance <= max(len(r.name.strip()), len(r.artist_name.strip())) and r.candidates > 0 for r in rows)


@pytest.mark.parametrize("part", [20_000, 50])
def test_nearest_by_pivots_equal_all_distances(spark, scratch, monkeypatch, part):
    monkeypatch.setattr(pivot_search, "POINTS_IN_PART", part)
    monkeypatch.setattr(pivot_search, "QUERIES_IN_PART", part)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(30, 5)) * 8
    x = centres[rng.integers(0, 30, 3000)] + rng.normal(size=(3000, 5))
    x[50:90] = x[50]
    queries, points = x[:300], x[40:]
    frames = [spark.createDataFrame([(f"{i + o:05d}", v.tolist()) for i, v in enumerate(p)], "id string, vector array<double>") for p, o in ((queries, 0), (points, 40))]
    got = defaultdict(list)
    for r in pivot_search.nearest_by_pivots(*frames, 7, scratch).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.id)
    for i, q in enumerate(queries):
        distance = np.sqrt(((points - q) ** 2).sum(1))
        assert got[f"{i:05d}"] == [f"{j + 40:05d}" for j in np.lexsort((np.arange(len(points)), distance))[:7]]
    compared = pivot_search.candidates(*frames, 7, scratch).selectExpr("sum(compared)").first()[0]
    assert compared < 0.25 * len(queries) * len(points)
    few = pivot_search.nearest_by_pivots(frames[0].limit(3), frames[1].limit(2), 7, scratch)
    assert few.count() == 6
    assert pivot_search.nearest_by_pivots(frames[0], frames[1].limit(0), 7, scratch).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_suggested_genres_equal_votes_of_all_artists(spark, request, folder):
    source = request.getfixturevalue(folder)
    raw = RawCatalog.from_folder(spark, source)
    gold = jobs.gold_frames(raw)
    carried = defaultdict(set)
    for r in gold["genres"].collect():
        if r.artist_id is not None and r.genre is not None:
            carried[r.artist_id].add(r.genre)
    known = {r.id for r in raw.artists.select("id").collect()}
    rows = gold["tracks"].select("track_id", "artist_id").join(gold["features"], "track_id").toPandas()
    rows = rows.dropna(subset=["artist_id", *genres.PROFILE_MEASURES])
    means = rows[rows.artist_id.isin(known)].groupby("artist_id")[list(genres.PROFILE_MEASURES)].mean()
    z = ((means - means.mean()) / means.std(ddof=0)).fillna(0.0)
    labelled = z[z.index.isin(carried)]
    wanted = []
    for artist in z.index.difference(labelled.index):
        distance = np.sqrt(((labelled - z.loc[artist]) ** 2).sum(axis=1))
        near = sorted(zip(distance.round(9), labelled.index))[:10]
        votes = Counter(g for _, i in near for g in carried[i])
        wanted += [(artist, n + 1, g, v) for n, (g, v) in enumerate(sorted(votes.items(), key=lambda x: (-x[1], x[0]))[:3])]
    assert rows_of(jobs.suggest_genres(spark, source)) == sorted(wanted, key=repr) and wanted


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_catalogue_at_month_starts(spark, request, folder):
    source = request.getfixturevalue(folder)
    assert_same_rows(jobs.catalogue_as_of(spark, source), source, history.CATALOGUE_AS_OF_SQL)


def test_later_documents_do_not_change_a_moment(spark, odd):
    moment = datetime(2026, 4, 15, 12, tzinfo=timezone.utc)
    raw = RawCatalog.from_folder(spark, odd)
    early = [df.filter("crawled_at <= timestamp'2026-04-15 12:00:00+00:00'") for df in (raw.tracks, raw.albums, raw.artists)]
    then = rows_of(history.catalogue_as_of(*early, [moment]))
    assert rows_of(history.catalogue_as_of(raw.tracks, raw.albums, raw.artists, [moment, moment])) == then != []
    assert history.catalogue_as_of(raw.tracks, raw.albums, raw.artists, []).count() == 0
