"""Jobs that keep their state between runs, and rules at the edges of the data."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza import jobs
from cadenza.functions.columns import name_contains
from cadenza.plans import ingest
from cadenza.sources.documents import read_table
from cadenza.sources.sinks import read_if_stored


@pytest.fixture
def many_partitions(spark):
    """Without coalescing, small results keep as many partitions as large ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def _vectors(spark, n, width=4):
    rows = np.random.default_rng(1).normal(size=(n, width))
    norms = np.linalg.norm(rows, axis=1)
    df = spark.createDataFrame([(f"t{i:04}", v.tolist(), float(x)) for i, (v, x) in enumerate(zip(rows, norms))], "id string, vector array<double>, norm double")
    distance = 1 - (rows @ rows.T) / np.outer(norms, norms)
    np.fill_diagonal(distance, np.inf)
    return df, np.argsort(distance, axis=1, kind="stable")


def test_ingest_goes_on_where_it_stopped(spark, sf001, tmp_path):
    root = str(tmp_path)
    log = spark.createDataFrame([(0, None)], "next_pos bigint, committed_at timestamp").withColumn("committed_at", F.lit("2026-01-01").cast("timestamp"))
    seeds, responses = read_table(spark, sf001, "seed_names"), read_table(spark, sf001, "api_responses")
    for _ in range(2):
        jobs.ingest_next_batch(spark, seeds, responses, log, root, size=2)
    assert sorted(os.listdir(f"{root}/raw/artist_docs")) == ["batch=0-2", "batch=2-4"]
    assert read_if_stored(spark, f"{root}/ingest/cursor").agg(F.max("next_pos")).first()[0] == 4


def test_stored_seed_list_stays(spark, sf001, tmp_path):
    first = jobs.build_seed_list(spark, sf001, limit=3, root=str(tmp_path)).collect()
    assert jobs.build_seed_list(spark, sf001, limit=9, root=str(tmp_path)).collect() == first


def test_stream_and_refresh_find_nothing_new_on_a_second_run(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.001"
    rows = jobs.stream_current_tracks(spark, source, root=str(tmp_path / "s")).count()
    assert jobs.stream_current_tracks(spark, source, root=str(tmp_path / "s")).count() == rows > 0


def test_only_a_missing_table_counts_as_none(spark, tmp_path):
    assert read_if_stored(spark, str(tmp_path / "none")) is None
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_text("no table")
    with pytest.raises(Exception):
        read_if_stored(spark, str(tmp_path / "broken")).count()


def test_a_body_is_one_json_value(spark):
    """The response bodies are made up for this test."""
    bodies = {
        '{"artists":{"items":[]}}': None,
        '{"artists":{"items":[]},"artists":{"items":[]}}': None,
        '{"artists":{"items":[]}} and more': "unparsable",
        '{"artists":{"items":[]}}] x': "unparsable",
        '{"artists":{"items":[': "unparsable",
        "": "unparsable",
        "[1]": "shape",
        None: "unparsable",
    }
    rows = [(i, "search", "x", 200, b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "response_id bigint, endpoint string, request_key string, status int, body string")
    got = [r["reason"] for r in ingest.classify_responses(df).orderBy("response_id").collect()]
    assert got == list(bodies.values())


def test_lower_case_is_by_character(spark):
    names = spark.createDataFrame([("ΟΔΟΣΑ",), ("οδοσα",), ("İzmir",), (None,)], "name string")
    assert names.filter(name_contains("name", "ΟΔΟΣ")).count() == 2
    assert names.filter(name_contains("name", "izm")).count() == names.filter(name_contains("name", "İZM")).count() == 1


def test_popularity_in_descending_order(spark, sf001):
    got = [r["artist_popularity"] for r in jobs.artists_by_popularity(spark, sf001, descending=True).collect()]
    known = [p for p in got if p is not None]
    assert known == sorted(known, reverse=True) and got[: len(known)] == known
