"""Matching names despite typing errors.

Two names match when the edits between them are at most a fifth of the longer
one's characters. One edit changes at most two of a name's pairs of neighbouring
characters, so names within ``d`` edits share one of their ``2 d + 1`` rarest
pairs. Only names that meet on such a rare pair are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.columns import search_text, strip_text
from cadenza.sources.sinks import layer_path, write_and_reload

#: Characters of the longer name for each edit that is allowed.
CHARACTERS_PER_EDIT = 5


def rare_pairs(keys: DataFrame) -> DataFrame:
    """``(key, pair, copy)``: the rarest character pairs of each distinct ``key``, enough to meet every match.

    A pair that a key holds twice is two different ones, told apart by ``copy``.
    """
    # A mark before the first character gives names of one character a pair, too.
    marked = F.concat(F.lit("\x02"), "key")
    places = F.explode(F.sequence(F.lit(1), F.length("key"))).alias("at")
    pairs = keys.select("key", marked.alias("marked"), places).select("key", "at", F.substr("marked", "at", F.lit(2)).alias("pair"))
    pairs = pairs.select("key", "pair", F.row_number().over(Window.partitionBy("key", "pair").orderBy("at")).alias("copy"))
    frequency = pairs.groupBy("pair", "copy").agg(F.count(F.lit(1)).alias("n"))
    # The other name may be longer, and then allow one edit more than this one's length says.
    edits = F.floor(F.length("key") / (CHARACTERS_PER_EDIT - 1))
    rarest_first = Window.partitionBy("key").orderBy("n", "pair", "copy")
    ranked = pairs.join(frequency, ["pair", "copy"]).withColumn("rank", F.row_number().over(rarest_first))
    return ranked.filter(F.col("rank") <= 2 * edits + 1).select("key", "pair", "copy")


def close_names(wanted: DataFrame, known: DataFrame, folder: str) -> DataFrame:
    """``(wanted, known, distance)`` for every two of the distinct keys that match; both tables have a column ``key``."""
    sides = wanted.select("key", F.lit(True).alias("is_wanted")).unionByName(known.select("key", F.lit(False).alias("is_wanted")))
    keys = sides.groupBy("key").agg(F.bool_or("is_wanted").alias("is_wanted"), F.bool_or(~F.col("is_wanted")).alias("is_known"))
    keys = write_and_reload(keys.sparkSession, keys, layer_path(folder, "matching", "keys"))
    pairs = rare_pairs(keys.select("key"))
    pairs = write_and_reload(keys.sparkSession, pairs.join(keys, "key"), layer_path(folder, "matching", "rare_pairs"))
    met = (
        pairs.filter("is_wanted")
        .select("pair", "copy", F.col("key").alias("wanted"))
        .join(pairs.filter("is_known").select("pair", "copy", F.col("key").alias("known")), ["pair", "copy"])
    )
    longer = F.greatest(F.length("wanted"), F.length("known"))
    likely = met.filter(CHARACTERS_PER_EDIT * F.abs(F.length("wanted") - F.length("known")) <= longer)
    compared = likely.select("wanted", "known").distinct().withColumn("distance", F.levenshtein("wanted", "known"))
    return compared.filter(CHARACTERS_PER_EDIT * F.col("distance") <= longer)


def match_names(seeds: DataFrame, artists: DataFrame, folder: str) -> DataFrame:
    """For each of ``seeds (pos, name)`` the closest of ``artists (id, name, followers)``, if one matches.

    Case and outer white space do not count. Of equally close artists the one
    with most followers is taken, then the smallest id; ``candidates`` says how
    many there are.
    """
    key = search_text(strip_text(F.col("name")))
    wanted = seeds.select("pos", "name", key.alias("key")).filter("key <> ''")
    known = artists.select("id", F.col("name").alias("artist_name"), "followers", key.alias("key")).filter("key <> ''")
    found = close_names(wanted, known, folder)
    # Most followers first, nulls last.
    rank = F.struct(F.coalesce(-F.col("followers").cast("bigint"), F.lit(1)).alias("order"), F.col("id").alias("artist_id"), "artist_name")
    best = (
        found.join(known, found["known"] == known["key"])
        .groupBy("wanted", "distance")
        .agg(F.min(rank).alias("artist"), F.count(F.lit(1)).alias("candidates"))
        .groupBy("wanted")
        .agg(F.min(F.struct("distance", "artist", "candidates")).alias("best"))
    )
    return wanted.join(best, wanted["key"] == best["wanted"]).select(
        "pos", "name", "best.artist.artist_id", "best.artist.artist_name", "best.distance", "best.candidates"
    )
