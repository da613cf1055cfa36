"""Genre suggestions for artists that carry none, from the artists that sound most like them."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.operators.pivot_search import nearest_by_pivots
from cadenza.sources.sinks import layer_path, write_and_reload

PROFILE_MEASURES = (
    "danceability", "energy", "loudness", "speechiness", "acousticness", "instrumentalness", "liveness", "valence", "tempo",
)


def artist_profiles(tracks: DataFrame, features: DataFrame, artists: DataFrame) -> DataFrame:
    """``(artist_id, m0, m1, ...)``: the means of the measures over each known artist's tracks.

    Rows with an unknown measure are left out, and so are artists of which no
    document is stored.
    """
    known = reduce(and_, (F.col(m).isNotNull() & ~F.isnan(m) for m in PROFILE_MEASURES))
    measured = features.filter(known).select("track_id", *PROFILE_MEASURES)
    means = tracks.select("track_id", "artist_id").join(measured, "track_id").groupBy("artist_id").agg(
        *(F.avg(m).alias(f"m{i}") for i, m in enumerate(PROFILE_MEASURES))
    )
    return means.join(artists.select(F.col("id").alias("artist_id")), "artist_id", "left_semi")


def standardized_profiles(profiles: DataFrame) -> DataFrame:
    """``(id, vector)``: each mean with mean 0 and spread 1 over all profiles, or 0 where all are equal."""
    columns = [f"m{i}" for i in range(len(PROFILE_MEASURES))]
    stats = profiles.agg(
        *(F.avg(c).alias(f"{c}_mean") for c in columns),
        *(F.stddev_pop(c).alias(f"{c}_spread") for c in columns),
        *((F.max(c) > F.min(c)).alias(f"{c}_varies") for c in columns),
    ).first()
    scaled = [(F.col(c) - stats[f"{c}_mean"]) / stats[f"{c}_spread"] if stats[f"{c}_varies"] else F.lit(0.0) for c in columns]
    return profiles.select(F.col("artist_id").alias("id"), F.array(*scaled).alias("vector"))


def suggest_genres(
    tracks: DataFrame, features: DataFrame, genres: DataFrame, artists: DataFrame, folder: str, k: int = 10, suggestions: int = 3
) -> DataFrame:
    """``(artist_id, rank, genre, votes)`` for every artist with a profile but no genre.

    ``tracks``, ``features`` and ``genres`` are gold tables, ``artists`` raw
    documents. The ``k`` nearest artists with genres vote for each they carry.
    """
    carried = genres.filter("artist_id is not null and genre is not null").select("artist_id", "genre").distinct()
    profiles = write_and_reload(tracks.sparkSession, artist_profiles(tracks, features, artists), layer_path(folder, "genres", "profiles"))
    labelled = carried.select(F.col("artist_id").alias("id")).distinct()
    every = standardized_profiles(profiles).join(labelled.withColumn("labelled", F.lit(True)), "id", "left")
    every = write_and_reload(tracks.sparkSession, every, layer_path(folder, "genres", "vectors"))
    neighbours = nearest_by_pivots(
        every.filter("labelled is null").select("id", "vector"), every.filter("labelled").select("id", "vector"), k, folder
    )
    votes = neighbours.join(carried, neighbours["id"] == carried["artist_id"]).groupBy("query_id", "genre").agg(F.count(F.lit(1)).alias("votes"))
    order = Window.partitionBy("query_id").orderBy(F.desc("votes"), "genre")
    ranked = votes.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= suggestions)
    return ranked.select(F.col("query_id").alias("artist_id"), "rank", "genre", "votes")
