"""What changed in the search table since a given time, for copies that follow it without reloading it."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.plans.layers import CATALOG_CTES_SQL
from cadenza.schemas import COLLECTIONS, RAW_TABLE_NAMES
from cadenza.sources.documents import RawCatalog


def days_before_last_crawl(raw: RawCatalog, days: int) -> Column:
    """The time ``days`` of 24 hours before the last crawl of all four collections, as a constant; null without documents."""
    crawls = reduce(DataFrame.unionByName, (raw.get(c).select("crawled_at") for c in COLLECTIONS))
    last = crawls.agg(F.unix_micros(F.max("crawled_at"))).first()[0]
    return F.timestamp_micros(F.lit(None if last is None else last - days * 86_400_000_000).cast("bigint"))


def touched_tracks(raw: RawCatalog, recent: Column) -> DataFrame:
    """``track_id`` of every track whose search rows can depend on documents that meet ``recent``."""
    tracks = raw.tracks.select("id", "album_id", "artist_id")
    new = {c: raw.get(c).filter(recent & F.col("id").isNotNull()).select("id").distinct() for c in COLLECTIONS}
    ids = new["tracks"].unionByName(new["features"])
    for key, collection in (("album_id", "albums"), ("artist_id", "artists")):
        ids = ids.unionByName(tracks.join(new[collection].withColumnRenamed("id", key), key, "left_semi").select("id"))
    return ids.filter("id is not null").distinct()


def only_tracks(raw: RawCatalog, ids: DataFrame) -> RawCatalog:
    """The collections with only the given tracks and their features."""
    return RawCatalog(raw.artists, raw.albums, raw.tracks.join(ids, "id", "left_semi"), raw.features.join(ids, "id", "left_semi"))


def crawled(raw: RawCatalog, condition: Column) -> RawCatalog:
    """The collections with only the documents whose crawl meets ``condition``."""
    return RawCatalog(**{c: raw.get(c).filter(condition) for c in COLLECTIONS})


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """``(change, *columns)`` for each row that only one of two tables of distinct rows holds; nulls are equal."""
    both = old.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)))
    sides = both.groupBy(*old.columns).agg(F.min("_new").alias("_first"), F.max("_new").alias("_last"))
    change = F.when(F.col("_first"), "added").otherwise("removed")
    return sides.filter(F.col("_first") == F.col("_last")).select(change.alias("change"), *old.columns)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_OLD_CTES_SQL = re.sub("|".join(RAW_TABLE_NAMES.values()), r"old_\g<0>", CATALOG_CTES_SQL)

SEARCH_CHANGES_SQL = f"""
WITH crawls AS ({" UNION ALL ".join(f"SELECT crawled_at FROM {t}" for t in RAW_TABLE_NAMES.values())}),
start AS (SELECT max(crawled_at) - INTERVAL 720 HOUR AS since FROM crawls),
{", ".join(f"old_{t} AS (SELECT d.* FROM {t} d, start WHERE crawled_at <= since)" for t in RAW_TABLE_NAMES.values())},
old_table AS ({_OLD_CTES_SQL} SELECT * FROM search_table),
new_table AS ({CATALOG_CTES_SQL} SELECT * FROM search_table)
SELECT 'removed' AS change, * FROM (SELECT * FROM old_table EXCEPT SELECT * FROM new_table)
UNION ALL SELECT 'added' AS change, * FROM (SELECT * FROM new_table EXCEPT SELECT * FROM old_table)"""
