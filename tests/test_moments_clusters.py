"""Correlations and regressions against NumPy and pandas; clusters on known groups and by their law."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from cadenza import jobs
from cadenza.operators.clusters import k_means
from cadenza.plans import profile
from cadenza.schemas import CORRELATION_COLUMNS

FEATURES = CORRELATION_COLUMNS[:-1]


def frame(spark, values: np.ndarray):
    rows = [tuple(None if np.isnan(v) and i % 2 else float(v) for v in row) for i, row in enumerate(values)]
    return spark.createDataFrame(rows, ", ".join(f"{c} double" for c in CORRELATION_COLUMNS)).repartition(5)


@pytest.fixture
def values():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(600, 14)) * 10.0 ** rng.integers(-3, 6, 14) + rng.normal(size=14) * 1e4
    x[:, 3] = 0.1  # constant
    x[:, 5] = 2 * x[:, 4] - 3  # follows from another
    x[:, 13] = 40 + 0.001 * x[:, 0] + x[:, 4] / 1e4 + rng.normal(size=600)
    return x


def test_correlations_equal_those_of_pandas(spark, values):
    rng = np.random.default_rng(4)
    values[rng.random(values.shape) < 0.05] = np.nan
    values[10:, 7] = np.where(np.isnan(values[10:, 8]), values[10:, 7], np.nan)  # hardly ever known with column 8
    got = {(r.col_a, r.col_b): r.r for r in profile.correlation_matrix(frame(spark, values)).collect()}
    wanted = pd.DataFrame(values, columns=CORRELATION_COLUMNS).corr()
    assert len(got) == 196
    for (a, b), r in got.items():
        assert (r is None and (np.isnan(wanted.loc[a, b]) or "loudness" in (a, b))) or r == pytest.approx(wanted.loc[a, b], abs=1e-9), (a, b)
    assert got["loudness", "energy"] is None and got["energy", "energy"] == 1.0


def test_drivers_equal_the_smallest_least_squares_solution(spark, values):
    some = values.copy()
    some[::9, 2] = np.nan
    known = some[~np.isnan(some).any(1)]
    x, y = known[:, :-1], known[:, -1]
    spread = np.where(np.ptp(x, axis=0) > 0, x.std(0), np.inf)
    design = np.column_stack(((x - x.mean(0)) / spread, np.ones(len(x))))
    wanted = np.linalg.lstsq(design[:, :-1], y - y.mean(), rcond=1e-9)[0]
    rows = {r.feature: r for r in profile.popularity_drivers(frame(spark, some)).collect()}
    assert list(rows) == list(FEATURES)
    assert np.allclose([rows[f].coefficient for f in FEATURES], wanted, atol=1e-8)
    left = y - y.mean() - design[:, :-1] @ wanted
    assert {r.n for r in rows.values()} == {len(known)}
    assert rows["tempo"].r2 == pytest.approx(1 - left @ left / ((y - y.mean()) ** 2).sum(), abs=1e-9)


def test_drivers_without_rows_and_of_constant_popularity(spark, values):
    none = profile.popularity_drivers(frame(spark, values[:0])).collect()
    assert [(r.coefficient, r.r2, r.n) for r in none] == [(None, None, 0)] * 13
    values[:, 13] = 7.3
    assert {(r.coefficient, r.r2) for r in profile.popularity_drivers(frame(spark, values)).collect()} == {(0.0, None)}


def test_drivers_of_the_stored_catalogue(spark, odd):
    rows = jobs.popularity_drivers(spark, odd).collect()
    pairs = jobs.features_with_popularity(spark, odd).toPandas()[list(CORRELATION_COLUMNS)].astype(float).dropna()
    x = pairs.to_numpy()
    z = (x[:, :-1] - x[:, :-1].mean(0)) / x[:, :-1].std(0)
    wanted = np.linalg.lstsq(z, x[:, -1] - x[:, -1].mean(), rcond=None)[0]
    assert np.allclose([r.coefficient for r in rows], wanted, atol=1e-8) and rows[0].n == len(x)


def check_law(rows, vectors, clusters, share=0.01):
    """Clusters are numbered without gaps, distances are those from the means, and hardly any row lies nearer to another mean."""
    cluster, x = np.array([r.cluster for r in rows]), np.array([vectors[r[0]] for r in rows])
    assert len(rows) == len(vectors) and sorted(set(cluster.tolist())) == list(range(clusters))
    means = np.stack([x[cluster == j].mean(0) for j in range(clusters)])
    distance = np.sqrt(((x[:, None] - means) ** 2).sum(2))
    own = distance[np.arange(len(x)), cluster]
    assert np.allclose([r.distance for r in rows], own, atol=1e-6)
    assert (distance.min(1) < own - 1e-9).mean() <= share


def test_known_groups_are_found(spark, scratch):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 4)) * 100
    group = np.repeat(np.arange(12), [3, 3, 5, 10, 20, 40, 80, 100, 200, 300, 400, 839])
    vectors = {f"t{i}": (centres[g] + rng.normal(size=4) * 0.5).tolist() for i, g in enumerate(group)}
    spark.createDataFrame(list(vectors.items()), "id string, vector array<double>").repartition(6).write.parquet(f"{scratch}/points")
    rows = k_means(spark.read.parquet(f"{scratch}/points"), 12).collect()
    check_law(rows, vectors, 12, 0)
    assert len({(group[int(r.id[1:])], r.cluster) for r in rows}) == 12


def test_fewer_different_vectors_than_clusters(spark):
    vectors = {f"t{i}": [float(i % 3), 0.0] for i in range(50)}
    points = spark.createDataFrame(list(vectors.items()), "id string, vector array<double>")
    check_law(k_means(points, 7).collect(), vectors, 3, 0)
    check_law(k_means(points, 2).collect(), vectors, 2, 0)
    check_law(k_means(points, 1).collect(), vectors, 1, 0)
    assert k_means(points.limit(0), 4).count() == 0


def test_track_clusters_keep_the_law(spark, sf001):
    vectors = {r.track_id: r.zvector for r in jobs.standardized_features(spark, sf001).collect()}
    check_law(jobs.track_clusters(spark, sf001).collect(), vectors, 20)
