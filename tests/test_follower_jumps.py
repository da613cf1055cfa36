"""Follower alerts: equal to SQL over the whole stream, whatever the order and the stops."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, rows_of
from pyspark.sql import functions as F

from cadenza import jobs
from cadenza.streaming import crawl


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_alerts_of_the_stored_documents(spark, request, folder):
    source = request.getfixturevalue(folder)
    assert_same_rows(jobs.follower_jumps(spark, source), source, crawl.FOLLOWER_JUMPS_SQL)


def test_alerts_do_not_depend_on_order_and_stops(spark, data_root, scratch):
    docs = spark.read.parquet(f"{data_root}/sf0.1/artist_docs.parquet")
    part = F.pmod(F.xxhash64("_id"), F.lit(5))  # rows of every age in every part
    root = f"{scratch}/root"
    for i in range(5):
        again = docs.filter(part == i).unionByName(docs.filter(part == 0)) if i == 3 else docs.filter(part == i)
        again.coalesce(1).write.parquet(f"{scratch}/landing/part={i}")
        found = crawl.stream_follower_jumps(spark, f"{scratch}/landing/part=*/*.parquet", root, f"{root}/checkpoint", files_per_trigger=1)
    assert rows_of(found)
    assert_same_rows(found, f"{data_root}/sf0.1", crawl.FOLLOWER_JUMPS_SQL)


def test_a_rise_of_exactly_the_limit_is_a_jump(spark):
    days = [(1, 100), (2, 104), (3, 105), (70, 111), (200, 900), (201, 0), (202, 1)]
    rows = [("a", 86_400 * d, n, n) for d, n in days]
    crawls = spark.createDataFrame(rows, "id string, t bigint, lowest int, highest int").withColumn("crawled_at", F.timestamp_seconds("t"))
    found = crawl.follower_jumps(crawls, 5, 60).select(F.unix_seconds("crawled_at") / 86_400, "base_followers", "followers")
    assert rows_of(found) == [(202.0, 0, 1), (3.0, 100, 105)]
