"""Ingest rules, resumable batches, seed extraction and stream restarts."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from conftest import assert_same_rows, oracle_rows, rows_of

from cadenza import jobs
from cadenza.plans import ingest, refresh
from cadenza.sources.documents import read_table
from cadenza.sources.html import first_table_column
from cadenza.sources.sinks import parts_of_first, parts_taken_in
from cadenza.streaming import crawl


def test_decode_and_quarantine_partition_the_responses(spark, odd):
    kept = {r.response_id for r in jobs.decode_payloads(spark, odd).collect()}
    bad = {r.response_id: r.reason for r in jobs.quarantine_responses(spark, odd).collect()}
    every = {r.response_id for r in read_table(spark, odd, "api_responses").collect()}
    assert kept.isdisjoint(bad) and kept | set(bad) == every


def test_response_reasons(spark):
    # Made-up landed responses covering each rejection reason.
    rows = [
        (1, "artist_albums", "a", 200, '{"items": [{"id": "x"}, null]}'),
        (2, "artist_albums", "b", 500, '{"error": "boom"}'),
        (3, "artist_albums", "c", 200, '{"items": [{"id": "x"'),
        (4, "artist_albums", "d", 200, '{"next": null}'),
        (5, "albums", "e", 200, None),
        (6, "audio_features", "f", 200, '[1, 2]'),
    ]
    df = spark.createDataFrame(rows, "response_id bigint, endpoint string, request_key string, status int, body string").withColumn(
        "fetched_at", __import__("pyspark.sql.functions", fromlist=["x"]).current_timestamp()
    )
    kept = {r.response_id: (r.entries, r.null_entries) for r in ingest.decode_payloads(df).collect()}
    assert kept == {1: (2, 1)}
    reasons = {r.response_id: r.reason for r in ingest.quarantine_responses(df).collect()}
    assert reasons == {2: "status", 3: "unparsable", 4: "shape", 5: "unparsable", 6: "shape"}


def test_ingest_progress_matches_oracle(spark, odd):
    assert_same_rows(jobs.ingest_progress(spark, odd), odd, ingest.INGEST_PROGRESS_SQL)


def test_chunks_keep_position_order(spark, odd):
    listing = ingest.artist_album_ids(read_table(spark, odd, "api_responses"))
    chunks = ingest.chunk_ids(listing, 2).collect()
    by_artist: dict = {}
    for r in listing.collect():
        by_artist.setdefault(r.artist_id, []).append((r.position, r.album_id))
    for c in chunks:
        ids = [a for p, a in sorted(by_artist[c.artist_id])][c.chunk * 2 : c.chunk * 2 + 2]
        assert c.ids == ",".join(i for i in ids if i is not None)
        assert c.n == len(ids)


def test_backfill_rejects_bad_ranges(spark, odd):
    with pytest.raises(ValueError):
        jobs.backfill_range(spark, odd, start=-1, size=2)
    with pytest.raises(ValueError):
        jobs.backfill_range(spark, odd, start=0, size=-1)
    with pytest.raises(ValueError):
        jobs.backfill_range(spark, odd, start=10_000, size=1)


def test_resume_moves_cursor_and_replay_is_idempotent(spark, data_root):
    src = f"{data_root}/sf0.1"
    seeds, responses = read_table(spark, src, "seed_names"), read_table(spark, src, "api_responses")
    empty_log = spark.createDataFrame([], "next_pos bigint, committed_at timestamp")
    folder = tempfile.mkdtemp(prefix="resume-")
    first = jobs.ingest_next_batch(spark, seeds, responses, empty_log, folder, size=3)
    assert sorted(r.pos for r in first.collect()) == [0, 1, 2]
    second = jobs.ingest_next_batch(spark, seeds, responses, empty_log, folder, size=3)
    assert sorted(r.pos for r in second.collect()) == [3, 4, 5]
    log = spark.read.parquet(f"{folder}/ingest/cursor").collect()
    assert sorted(r.next_pos for r in log) == [3, 6]
    raw = f"{folder}/raw/track_docs"
    before = rows_of(spark.read.parquet(raw))
    jobs._ingest_range(spark, seeds, responses, 3, 6, f"{folder}/raw/")
    assert rows_of(spark.read.parquet(raw)) == before


def test_first_table_column_handles_untidy_markup():
    # A made-up chart page: unclosed cells and rows, a link, an entity, an empty cell and a second table.
    page = (
        "<table><tr><th>#</th><th>Artist</th></tr>"
        "<tr><td>1<td><a href='/x'>Ada &amp; Bo</a></td></tr>"
        "<tr><td>2</td><td>  Cy </td>"
        "<tr><td>3</td><td></td></tr>"
        "<tr><td>4</td></tr>"
        "</table><table><tr><th>Artist</th></tr><tr><td>Other</td></tr></table>"
    )
    assert first_table_column(page, "Artist") == ["Ada & Bo", "Cy", "", None]
    assert first_table_column(page, "Performer") == []
    assert first_table_column("<p>no table</p>", "Artist") == []


def test_seed_list_is_written_once(spark, odd):
    path = tempfile.mkdtemp(prefix="seeds-") + "/list"
    first = jobs.store_seed_list(spark, spark.createDataFrame([(0, 1, "A")], "pos bigint, page_id bigint, name string"), path)
    again = jobs.store_seed_list(spark, spark.createDataFrame([(0, 9, "Z")], "pos bigint, page_id bigint, name string"), path)
    assert rows_of(first) == rows_of(again) == [(0, 1, "A")]


def _split_landing(spark, odd: str, folder: str) -> list[str]:
    docs = spark.read.parquet(f"{odd}/track_docs.parquet")
    months = sorted(r[0] for r in docs.selectExpr("date_format(crawled_at, 'yyyy-MM') AS m").distinct().collect())
    paths = []
    for m in months:
        path = f"{folder}/part-{m}"
        docs.filter(f"date_format(crawled_at, 'yyyy-MM') = '{m}'").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_streams_survive_restart_and_equal_one_shot(spark, odd):
    base = tempfile.mkdtemp(prefix="stream-")
    landing = f"{base}/landing"
    parts = _split_landing(spark, odd, f"{base}/parts")
    os.makedirs(landing)
    glob = f"{landing}/*/*.parquet"
    ckpt = f"{base}/ckpt"
    half = len(parts) // 2
    for p in parts[:half]:
        os.symlink(p, f"{landing}/{os.path.basename(p)}")
    crawl.stream_current_tracks(spark, glob, f"{base}/t", f"{ckpt}/cur", files_per_trigger=1)
    crawl.stream_crawl_windows(spark, glob, f"{base}/t", f"{ckpt}/win", files_per_trigger=1)
    for p in parts[half:]:
        os.symlink(p, f"{landing}/{os.path.basename(p)}")
    current = crawl.stream_current_tracks(spark, glob, f"{base}/t", f"{ckpt}/cur", files_per_trigger=1)
    windows = crawl.stream_crawl_windows(spark, glob, f"{base}/t", f"{ckpt}/win", files_per_trigger=1)
    assert_same_rows(current, odd, crawl.STREAM_CURRENT_TRACKS_SQL)
    assert_same_rows(windows, odd, crawl.CRAWL_WINDOWS_SQL)


def test_parts_hold_every_batch_once():
    held = {}
    for n in range(1, 70):
        held[n] = [n] + [b for p in parts_taken_in(n) for b in held[p]]
        current = parts_of_first(n)
        assert sorted(b for p in current for b in held[p]) == list(range(1, n + 1)) and 2 ** (len(current) - 1) <= n


def test_stream_ingest_counts_equal_bronze_load(spark, odd):
    assert_same_rows(jobs.stream_ingest(spark, odd), odd, refresh.BRONZE_LOAD_SQL)


def test_repeating_streams_take_in_files_that_land_later(spark, odd, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    files = {name: f"{name}_docs.parquet" for name in ("artist", "album", "track", "feature")}
    for name in files.values():
        os.symlink(f"{odd}/{name}", f"{landing}/{name}")
    streams = jobs.keep_ingesting(spark, landing, f"{scratch}/root", every="1 second")
    try:
        for query in streams.values():
            query.processAllAvailable()
        shutil.copy(f"{odd}/track_docs.parquet", f"{landing}/track_docs-later.parquet")
        streams["tracks"].processAllAvailable()
    finally:
        for query in streams.values():
            query.stop()
    rows = {c: n for c, n in oracle_rows(odd, refresh.BRONZE_LOAD_SQL)}
    rows["tracks"] *= 2
    assert {r.collection: r.rows for r in jobs.stream_ingest(spark, landing, f"{scratch}/root").collect()} == rows
