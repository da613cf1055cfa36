"""Incremental refresh equals a full refresh over the same input, however it is split into runs."""

from __future__ import annotations

import os
import tempfile

import pytest
from conftest import rows_of

from cadenza.plans import incremental, refresh
from cadenza.schemas import COLLECTIONS, RAW_TABLE_NAMES
from cadenza.sources.documents import RawCatalog


def test_runs_over_split_input_equal_full_refresh(spark, odd, monkeypatch):
    base = tempfile.mkdtemp(prefix="incr-")
    landing = f"{base}/landing"
    os.makedirs(landing)
    raw = RawCatalog.from_folder(spark, odd)
    # Split every collection by crawl month, newest month first, so later runs carry late rows.
    months = sorted({r[0] for r in raw.tracks.selectExpr("date_format(crawled_at, 'yyyy-MM')").distinct().collect()}, reverse=True)
    for c in COLLECTIONS:
        df = raw.get(c)
        month = df.crawled_at.cast("string").substr(1, 7)
        df.filter(month.isin(months[:1])).write.parquet(f"{base}/parts/{c}/a")
        df.filter(month.isin(months[1:2])).write.parquet(f"{base}/parts/{c}/b")
        df.filter(~month.isin(months[:2])).write.parquet(f"{base}/parts/{c}/c")
    globs = {c: f"{landing}/{RAW_TABLE_NAMES[c]}-*/*.parquet" for c in COLLECTIONS}
    root = f"{base}/tables"

    def fail(*_):
        raise OSError("stopped before the commit")

    for part in ("a", "b", "c"):
        for c in COLLECTIONS:
            os.symlink(f"{base}/parts/{c}/{part}", f"{landing}/{RAW_TABLE_NAMES[c]}-{part}")
        if part == "b":
            before = rows_of(incremental.current_counts(spark, root))
            with monkeypatch.context() as m, pytest.raises(OSError):
                m.setattr(incremental, "append_parquet", fail)
                incremental.incremental_refresh(spark, globs, root)
            assert rows_of(incremental.current_counts(spark, root)) == before
        incremental.incremental_refresh(spark, globs, root)
    counts = incremental.incremental_refresh(spark, globs, root)
    full_root = f"{base}/full"
    full = refresh.full_refresh(spark, raw, full_root)
    assert rows_of(counts) == rows_of(full)
    tables = incremental.current_tables(spark, root)
    for name in refresh.REFRESH_TABLES:
        want = spark.read.parquet(refresh.table_location(full_root, name))
        assert rows_of(tables[name].select(*want.columns)) == rows_of(want), name
