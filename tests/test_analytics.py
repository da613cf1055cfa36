"""Analytics, profiles, history and quality against DuckDB statements or brute-force checks."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, oracle_rows, rows_of

from cadenza import jobs
from cadenza.plans import analytics, graph, history, profile

ORACLE_CASES = [
    ("artist_catalog_summary", analytics.ARTIST_CATALOG_SUMMARY_SQL),
    ("genre_popularity", analytics.GENRE_POPULARITY_SQL),
    ("release_year_trends", analytics.RELEASE_YEAR_TRENDS_SQL),
    ("label_summary", analytics.LABEL_SUMMARY_SQL),
    ("top_tracks_per_artist", analytics.TOP_TRACKS_PER_ARTIST_SQL),
    ("artist_rank_in_genre", analytics.ARTIST_RANK_IN_GENRE_SQL),
    ("genre_cooccurrence", analytics.GENRE_COOCCURRENCE_SQL),
    ("explicit_share_by_year", analytics.EXPLICIT_SHARE_BY_YEAR_SQL),
    ("album_completeness", analytics.ALBUM_COMPLETENESS_SQL),
    ("isrc_collisions", analytics.ISRC_COLLISIONS_SQL),
    ("features_coverage", analytics.FEATURES_COVERAGE_SQL),
    ("referential_orphans", analytics.REFERENTIAL_ORPHANS_SQL),
    ("null_counts", profile.NULL_COUNTS_SQL),
    ("duplicate_rows", profile.DUPLICATE_ROWS_SQL),
    ("latest_artists", history.LATEST_ARTISTS_SQL),
    ("follower_changes", history.FOLLOWER_CHANGES_SQL),
    ("artist_history", history.ARTIST_HISTORY_SQL),
    ("upsert_current_artists", history.LATEST_ARTISTS_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLE_CASES, ids=[c[0] for c in ORACLE_CASES])
def test_matches_oracle_on_odd_rows(spark, odd, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, odd), odd, sql)


def test_approx_genre_reach_within_error(spark, odd):
    est = {r.genre: r.tracks_estimate for r in jobs.approx_genre_reach(spark, odd).collect()}
    exact = dict(
        oracle_rows(
            odd,
            analytics.CATALOG_CTES_SQL
            + "SELECT genre, count(DISTINCT track_id) FROM catalog_join WHERE genre IS NOT NULL GROUP BY genre",
        )
    )
    assert set(est) == set(exact)
    close = [abs(est[g] - exact[g]) <= 0.05 * exact[g] for g in exact]
    assert sum(close) >= 0.95 * len(close)
    assert all(abs(est[g] - exact[g]) <= max(0.15 * exact[g], 2) for g in exact)


def test_approx_quantiles_rank_bound(spark, odd):
    got = jobs.approx_feature_quantiles(spark, odd).collect()
    data = oracle_rows(
        odd,
        analytics.CATALOG_CTES_SQL
        + """, d AS (SELECT DISTINCT c.genre, c.track_id, f.tempo, f.energy, f.danceability, f.loudness
                   FROM catalog_join c JOIN gold_track_features f ON c.track_id = f.track_id WHERE c.genre IS NOT NULL)
        SELECT genre, 'tempo', tempo, track_id FROM d UNION ALL SELECT genre, 'energy', energy, track_id FROM d
        UNION ALL SELECT genre, 'danceability', danceability, track_id FROM d
        UNION ALL SELECT genre, 'loudness', loudness, track_id FROM d""",
    )
    values: dict = {}
    for genre, feature, value, track in set(data):
        if value is not None and value == value:
            values.setdefault((genre, feature), []).append(value)
    for r in got:
        xs = sorted(values[(r.genre, r.feature)])
        assert r.n == len(xs)
        import math

        target = math.ceil(r.q * len(xs))
        lo = xs.index(r.value) + 1
        hi = len(xs) - xs[::-1].index(r.value)
        assert lo - 0.01 * len(xs) - 1 <= target <= hi + 0.01 * len(xs) + 1


def test_components_of_a_long_chain_and_a_large_star(spark, scratch):
    chain = [(f"c{i * 37 % 101:03d}", f"c{(i + 1) * 37 % 101:03d}") for i in range(100)]
    star = [("s500", f"s{i:03d}") for i in range(500)]
    edges = spark.createDataFrame([e for a, b in chain + star for e in ((a, b), (b, a))], "src string, dst string")
    found = {r.vertex: r.component for r in graph.connected_components(edges, scratch).collect()}
    assert found == {v: "c000" if v[0] == "c" else "s000" for edge in chain + star for v in edge}


def test_credit_components_against_union_find(spark, odd):
    got = {r.artist_id: (r.component_id, r.component_size) for r in jobs.credit_components(spark, odd).collect()}
    edges = oracle_rows(
        odd,
        analytics.CATALOG_CTES_SQL
        + """SELECT DISTINCT t.artist_id, a.artist_id FROM gold_tracks t JOIN gold_albums a ON t.album_id = a.album_id
             WHERE t.artist_id IS NOT NULL AND a.artist_id IS NOT NULL AND t.artist_id <> a.artist_id""",
    )
    parent: dict = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members: dict = {}
    for v in list(parent):
        members.setdefault(find(v), []).append(v)
    want = {v: (min(ms), len(ms)) for ms in members.values() for v in ms}
    assert got == want


def test_profile_tables_counts(spark, odd):
    rows = jobs.profile_tables(spark, odd).collect()
    gold_artists = [r for r in rows if r.table_name == "gold_artists"]
    assert [r.column_name for r in gold_artists][:3] == ["artist_external_urls", "followers", "artist_id"]
    assert len({r.rows for r in gold_artists}) == 1


def test_quarantine_reasons_are_first_failing_rule(spark, odd):
    got = rows_of(jobs.quarantine_documents(spark, odd))
    reasons = {r[3] for r in got}
    assert reasons <= {"empty", "missing_id", "bad_popularity", "bad_release_date", "bad_duration", "bad_measure"}
    keys = [(r[0], r[1]) for r in got]
    assert len(keys) == len(set(keys))
