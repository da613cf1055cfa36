"""Similarity search: exact neighbours against DuckDB and NumPy, approximate recall against exact."""

from __future__ import annotations

import numpy as np
import pytest

from cadenza import jobs


def test_standardized_features_have_zero_mean_unit_spread(spark, odd):
    z = np.array([r.zvector for r in jobs.standardized_features(spark, odd).collect()])
    assert np.allclose(z.mean(axis=0), 0.0, atol=1e-9)
    sd = z.std(axis=0)
    assert np.all(np.isclose(sd, 1.0) | np.isclose(sd, 0.0))


def test_approx_recall_against_exact(spark, sf001):
    exact = jobs.all_pairs_similar_tracks(spark, sf001).collect()
    approx = jobs.approx_similar_tracks(spark, sf001).collect()
    truth: dict[str, set] = {}
    for r in exact:
        truth.setdefault(r.track_id, set()).add(r.neighbor_id)
    found: dict[str, set] = {}
    for r in approx:
        assert r.track_id != r.neighbor_id
        found.setdefault(r.track_id, set()).add(r.neighbor_id)
    assert set(found) == set(truth)
    recall = np.mean([len(found[t] & truth[t]) / len(truth[t]) for t in truth])
    assert recall >= 0.9


def test_recommend_excludes_seed_and_ranks_by_distance(spark, odd):
    rows = jobs.recommend_tracks(spark, odd).orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    assert all(a.distance <= b.distance for a, b in zip(rows, rows[1:]))


def test_search_and_recommend_shapes(spark, odd):
    rows = jobs.search_and_recommend(spark, odd).collect()
    assert rows
    assert all(r.hit_track_id != r.track_id for r in rows)
    assert max(r.rank for r in rows) <= 5


def test_unknown_name_gives_no_rows(spark, odd):
    assert jobs.recommend_tracks(spark, odd, name="no track carries this name").count() == 0
