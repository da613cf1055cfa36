"""Keyword search, changes of the search table, the next crawl's requests and new seeds, against SQL and small cases."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from conftest import assert_same_rows, rows_of

from cadenza import jobs
from cadenza.operators.numbering import number_in_order
from cadenza.plans import changes, ingest, keywords, upkeep


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.keyword_search, keywords.KEYWORD_SEARCH_SQL),
        (jobs.search_changes, changes.SEARCH_CHANGES_SQL),
        (jobs.recrawl_requests, upkeep.RECRAWL_REQUESTS_SQL),
    ],
)
def test_job_matches_sql(spark, request, folder, job, sql):
    source = request.getfixturevalue(folder)
    assert_same_rows(job(spark, source), source, sql)


def test_numbers_follow_the_order_across_ranges(spark, scratch):
    rows = [(g, i * 7919 % 5000) for g in ("a", "b") for i in range(5000)] + [("b", None)]
    df = spark.createDataFrame(rows, "g string, v int")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = number_in_order(df, ["v"], f"{scratch}/n", ["g"])
        assert spark.read.parquet(f"{scratch}/n").select("_range").distinct().count() > 4
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(
            [("a", v, v) for v in range(5000)] + [("b", v, v + 1) for v in range(5000)] + [("b", None, 0)], key=repr
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_keywords_in_any_name_order_and_case(spark, scratch):
    names = "track_id string, track_name string, artist_name string, album_name string, track_popularity int"
    search = spark.createDataFrame(
        [("t1", "Red Rain", "ΟΔΟΣ", None, 5), ("t1", "Red Rain", "ΟΔΟΣ", "B", 9), ("t2", "rain", "Red", "x", None), ("t3", "Rainy", "red", "", 7), ("t0", "Red", "Rain", "y", 9)],
        names,
    )
    queries = [(1, "RAIN, red! rain"), (2, "οδος"), (3, " -- "), (4, None), (5, "red unknown"), (6, "red rain"), (7, "rai")]
    found = keywords.keyword_search(*keywords.store_word_index(search, scratch), spark.createDataFrame(queries, "pos bigint, name string"))
    both = [(1, "t0", "Red", "Rain", "y", 9), (2, "t1", "Red Rain", "ΟΔΟΣ", "B", 9), (3, "t2", "rain", "Red", "x", None)]
    assert rows_of(found) == sorted([(p, *r) for p in (1, 6) for r in both] + [(2, 1, "t1", "Red Rain", "ΟΔΟΣ", "B", 9)], key=repr)


def test_no_changes_since_the_last_crawl(spark, odd):
    assert jobs.search_changes(spark, odd, datetime(2100, 1, 1, tzinfo=timezone.utc)).count() == 0
    everything = jobs.search_changes(spark, odd, datetime(2000, 1, 1, tzinfo=timezone.utc))
    assert rows_of(everything.drop("change")) == rows_of(jobs.search_table(spark, odd))


def test_new_seeds_come_after_the_stored_ones(spark, scratch):
    seeds = spark.createDataFrame([(0, "Ana"), (7, " ÉMILE"), (3, "Ana")], "pos bigint, name string")
    names = [(2, 0, "zoe"), (1, 5, "Émile"), (1, 4, "Emile"), (1, 9, "ZOE"), (1, 2, ""), (1, 3, None), (3, 0, "ana"), (3, 1, "Bo"), (3, 2, "bo ")]
    new = ingest.new_seeds(spark.createDataFrame(names, "page_id bigint, row bigint, name string"), seeds, f"{scratch}/a")
    assert rows_of(new) == [(10, "Bo", 3), (8, "Emile", 1), (9, "ZOE", 1)]
    none = ingest.new_seeds(spark.createDataFrame([(1, 0, "x")], "page_id bigint, row bigint, name string"), seeds.limit(0), f"{scratch}/b")
    assert rows_of(none) == [(0, "x", 1)]


def test_a_second_extension_appends_nothing(spark, sf001, scratch):
    added = rows_of(jobs.extend_seed_list(spark, sf001, root=scratch))
    assert jobs.extend_seed_list(spark, sf001, root=scratch).count() == 0
    given = rows_of(spark.read.parquet(f"{sf001}/seed_names.parquet").select("pos", "name"))
    assert rows_of(spark.read.parquet(f"{scratch}/ingest/seed_list").select("pos", "name")) == sorted(given + [r[:2] for r in added], key=repr)
