"""Keyword search over track, artist and album names, from a stored index of their words.

The index has a row for each word of each track's names and carries the names
along, so an answer needs no other table. A search looks up only its rarest
word and checks the others on the rows found. A word that very many tracks
share is spread over :data:`SLOTS` parts, by track.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.columns import search_text
from cadenza.plans.layers import CATALOG_CTES_SQL
from cadenza.sources.sinks import layer_path, write_and_reload

#: Parts of each word's index rows.
SLOTS = 16

#: Longest runs of letters, combining marks and digits.
WORD = r"[\p{L}\p{M}\p{Nd}]+"

_NAMES = ("track_name", "artist_name", "album_name")


def words_of(text: Column) -> Column:
    """The different words of a text in lower case, sorted; none for null."""
    words = F.regexp_extract_all(search_text(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))
    return F.array_sort(F.array_distinct(words))


def _all_names() -> Column:
    return F.concat_ws(" ", *_NAMES)


def word_index(search: DataFrame) -> DataFrame:
    """``(word, slot, track_id, names, track_popularity)`` for every word of every search row's names."""
    rows = search.select("track_id", *_NAMES, "track_popularity").distinct()
    slot = F.pmod(F.xxhash64("track_id"), F.lit(SLOTS)).cast("int")
    return rows.select(F.explode(words_of(_all_names())).alias("word"), slot.alias("slot"), "*")


def store_word_index(search: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the index, sorted by word, and the number of rows of each word; return both."""
    spark = search.sparkSession
    sorted_index = word_index(search).repartitionByRange("word", "slot").sortWithinPartitions("word", "slot")
    index = write_and_reload(spark, sorted_index, layer_path(folder, "warehouse", "word_index"))
    counts = index.groupBy("word").agg(F.count(F.lit(1)).alias("rows"))
    return index, write_and_reload(spark, counts, layer_path(folder, "warehouse", "word_counts"))


def _nulls_last(name: str, value: Column | None = None) -> list[Column]:
    return [F.col(name).isNull().alias(f"no_{name}"), (F.col(name) if value is None else value).alias(name)]


def keyword_search(index: DataFrame, counts: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most popular tracks whose names together hold every word of a query, for each of ``queries``.

    ``queries`` has rows ``(pos, name)``. Case, punctuation, order and repeats
    of words don't matter; a query without words finds nothing. A track counts
    once, by its most popular matching row. Queries of the same words are
    answered once.
    """
    asked = queries.select("pos", words_of(F.col("name")).alias("asked")).filter(F.size("asked") > 0).distinct()
    rarest = (
        asked.select("asked").distinct()
        .withColumn("word", F.explode("asked"))
        .join(counts, "word")
        .groupBy("asked")
        .agg(F.min(F.struct("rows", "word")).alias("rarest"), F.count(F.lit(1)).alias("known"))
        .filter(F.col("known") == F.size("asked"))
        .select("asked", F.col("rarest.word").alias("word"), F.explode(F.sequence(F.lit(0), F.lit(SLOTS - 1))).alias("slot"))
    )
    found = index.join(rarest, ["word", "slot"]).filter(F.size(F.array_except("asked", words_of(_all_names()))) == 0)
    best = F.min(F.struct(*_nulls_last("track_popularity", -F.col("track_popularity")), *(c for n in _NAMES for c in _nulls_last(n)))).alias("best")
    tracks = found.groupBy("asked", "track_id").agg(best)
    order = Window.partitionBy("asked").orderBy("best.no_track_popularity", "best.track_popularity", "track_id")
    top = tracks.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return asked.join(top, "asked").select(
        "pos", "rank", "track_id", *(f"best.{n}" for n in _NAMES), (-F.col("best.track_popularity")).alias("track_popularity")
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _duck_words(text: str) -> str:
    return f"list_distinct(regexp_extract_all(translate(lower({text}), 'ς', 'σ'), '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+'))"


KEYWORD_SEARCH_SQL = CATALOG_CTES_SQL + f"""
, named AS (SELECT DISTINCT track_id, track_name, artist_name, album_name, track_popularity,
                   {_duck_words("concat_ws(' ', track_name, artist_name, album_name)")} AS words FROM search_table),
asked AS (SELECT pos, {_duck_words("name")} AS asked FROM seed_names),
found AS (
  SELECT * FROM asked JOIN named ON len(asked) > 0 AND list_has_all(words, asked)
  QUALIFY row_number() OVER (PARTITION BY pos, track_id ORDER BY track_popularity DESC NULLS LAST, track_name NULLS LAST,
                             artist_name NULLS LAST, album_name NULLS LAST) = 1)
SELECT pos, CAST(row_number() OVER (PARTITION BY pos ORDER BY track_popularity DESC NULLS LAST, track_id) AS INTEGER) AS rank,
       track_id, track_name, artist_name, album_name, track_popularity
FROM found QUALIFY rank <= 10"""
