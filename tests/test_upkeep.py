"""Upkeep jobs against SQL statements of the same rules."""

from __future__ import annotations

from datetime import date

import pytest
from conftest import assert_same_rows, duck, rows_of

from cadenza import jobs
from cadenza.plans import upkeep
from cadenza.sources.documents import RawCatalog


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.genre_trends_by_crawl_month, upkeep.GENRE_TRENDS_BY_CRAWL_MONTH_SQL),
        (jobs.stale_documents, upkeep.STALE_DOCUMENTS_SQL),
        (jobs.unsearchable_tracks, upkeep.UNSEARCHABLE_TRACKS_SQL),
    ],
)
def test_upkeep_matches_sql(spark, request, folder, job, sql):
    source = request.getfixturevalue(folder)
    assert_same_rows(job(spark, source), source, sql)


def test_months_are_those_of_utc_in_any_session(spark, odd):
    there = rows_of(jobs.genre_trends_by_crawl_month(spark, odd))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert rows_of(jobs.genre_trends_by_crawl_month(spark, odd)) == there
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_lost_documents(spark, odd):
    raw = RawCatalog.from_folder(spark, odd)
    stored = raw.tracks.filter("id is not null").first().id
    rows = [(4, "track", "lost"), (2, "track", "lost"), (2, "track", "lost"), (1, "track", stored), (1, "album", stored), (0, "track", None)]
    delivered = spark.createDataFrame(rows, "seed_pos bigint, entity string, doc_id string")
    assert rows_of(upkeep.lost_documents(delivered, raw)) == [("album", stored, 1, 1), ("track", "lost", 2, 2)]


def test_lost_documents_of_the_stored_cursor(spark, data_root):
    source = f"{data_root}/sf0.1"
    cursor = jobs.ingest_progress(spark, source).first()["cursor"]
    found = jobs.lost_documents(spark, source).collect()
    held = {(e, r.id) for e, t in (("artist", "artist"), ("album", "album"), ("track", "track"), ("feature", "feature"))
            for r in spark.read.parquet(f"{source}/{t}_docs.parquet").select("id").collect()}
    wanted: dict = {}
    for r in jobs.expand_catalog(spark, source).filter(f"seed_pos < {cursor}").collect():
        if r.doc_id is not None and (r.entity, r.doc_id) not in held:
            wanted.setdefault((r.entity, r.doc_id), set()).add(r.seed_pos)
    assert {(r.entity, r.doc_id): (r.first_seed_pos, r.seeds) for r in found} == {k: (min(v), len(v)) for k, v in wanted.items()}


def test_reach_is_close_to_exact_counts(spark, data_root):
    source = f"{data_root}/sf0.1"
    rows = jobs.reach_between_days(spark, source).collect()
    con = duck(source)
    off = []
    for r in rows:
        table = {"artists": "artist_docs", "albums": "album_docs", "tracks": "track_docs", "features": "feature_docs"}[r.collection]
        exact = con.execute(f"SELECT count(DISTINCT id) FROM {table} WHERE crawled_at::date BETWEEN '{r.first_day}' AND '{r.last_day}'").fetchall()[0][0]
        off.append(abs(r.ids_estimate - exact) / max(exact, 1))
        assert abs(r.ids_estimate - exact) <= max(0.15 * exact, 2)
    assert len(rows) in (40, 60) and sum(o <= 0.05 for o in off) >= 0.95 * len(off)


def test_late_and_replayed_documents_in_daily_sketches(spark, odd):
    raw = RawCatalog.from_folder(spark, odd)
    whole = upkeep.daily_reach(raw)
    parts = [RawCatalog(*(raw.get(c).filter(f"xxhash64(_id) % 3 {op} 0") for c in ("artists", "albums", "tracks", "features"))) for op in ("=", "<>")]
    merged = upkeep.merged_reach(upkeep.merged_reach(upkeep.daily_reach(parts[0]), upkeep.daily_reach(parts[1])), whole)
    ranges = [*upkeep.month_ranges(whole), (date(1999, 1, 1), date(1999, 1, 2))]
    got, want = (rows_of(upkeep.reach_between_days(r, ranges)) for r in (merged, whole))
    assert [r[:3] for r in got] == [r[:3] for r in want]
    assert all(abs(a[3] - b[3]) <= 0.02 * b[3] + 1 for a, b in zip(got, want)) and got[0][3] == 0
