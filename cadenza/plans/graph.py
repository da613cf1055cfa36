"""Connected components of the guest-credit graph between artists.

An edge links a track's first-credited artist with its album's artist when
the two differ. Components come from iterative smallest-label propagation: in
each round every artist takes the smallest label among itself and its
neighbours, then jumps to the label of its label, which roughly halves the
remaining distance to the component's smallest id. Each round's labels are
written to the job's folder, so lineage never grows with the number of rounds
and a lost executor only repeats the current round.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.sources.sinks import layer_path, write_and_reload


def credit_edges(tracks: DataFrame, albums: DataFrame) -> DataFrame:
    """Distinct directed edges ``(src, dst)`` in both directions between differing artist ids."""
    pairs = (
        tracks.filter(F.col("artist_id").isNotNull() & F.col("album_id").isNotNull())
        .select("album_id", F.col("artist_id").alias("a"))
        .distinct()
        .join(
            albums.filter(F.col("artist_id").isNotNull() & F.col("album_id").isNotNull())
            .select("album_id", F.col("artist_id").alias("b"))
            .distinct(),
            "album_id",
        )
        .filter(F.col("a") != F.col("b"))
        .select("a", "b")
        .distinct()
    )
    return pairs.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        pairs.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    ).distinct()


#: Parts over which the vertices of one label are spread when they follow it.
LABEL_PARTS = 32


def _follow_labels(labels: DataFrame) -> DataFrame:
    """Every ``vertex`` with the label of its label.

    Each label is looked up once, and only those that lead on go back to their
    vertices, so a component that holds most vertices never meets in one task.
    """
    targets = labels.select(F.col("vertex").alias("label"), F.col("label").alias("further"))
    leading_on = labels.select("label").distinct().join(targets, "label").filter("further < label")
    leading_on = leading_on.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(LABEL_PARTS - 1))))
    part = F.pmod(F.xxhash64("vertex"), F.lit(LABEL_PARTS)).cast("int")
    followed = labels.withColumn("part", part).join(leading_on, ["label", "part"], "left")
    return followed.select("vertex", F.coalesce("further", "label").alias("label"))


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """``(vertex, component)`` with the component named by its smallest vertex id.

    ``edges (src, dst)`` holds each link in both directions. Rounds go on until
    no label changes, which takes about as many rounds as the longest chain's
    length has binary digits.
    """
    spark = edges.sparkSession
    edges = write_and_reload(spark, edges, layer_path(folder, "graph", "edges"))
    labels = edges.groupBy("src").agg(F.least(F.col("src"), F.min("dst")).alias("label")).withColumnRenamed("src", "vertex")
    labels = write_and_reload(spark, labels, layer_path(folder, "graph", "labels-0"))
    for round_no in count(1):
        neighbour_min = (
            edges.join(labels.withColumnRenamed("vertex", "dst"), "dst")
            .groupBy("src")
            .agg(F.min("label").alias("nlabel"))
            .withColumnRenamed("src", "vertex")
        )
        spread = labels.join(neighbour_min, "vertex", "left").select(
            "vertex", F.least("label", F.coalesce("nlabel", "label")).alias("label")
        )
        spread = write_and_reload(spark, spread, layer_path(folder, "graph", f"spread-{round_no}"))
        updated = write_and_reload(spark, _follow_labels(spread), layer_path(folder, "graph", f"labels-{round_no}"))
        changed = updated.alias("n").join(labels.alias("o"), "vertex").filter(F.col("n.label") != F.col("o.label")).count()
        labels = updated
        if changed == 0:
            return labels.select("vertex", F.col("label").alias("component"))


def credit_components(tracks: DataFrame, albums: DataFrame, folder: str) -> DataFrame:
    """``(artist_id, component_id, component_size)`` for every artist in a guest-credit edge."""
    comps = connected_components(credit_edges(tracks, albums), folder)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").select(
        F.col("vertex").alias("artist_id"), F.col("component").alias("component_id"), "component_size"
    )


def guest_links(tracks: DataFrame, albums: DataFrame) -> DataFrame:
    """``(host, guest, weight)``: on how many different tracks of a host's albums another artist is credited first."""
    credited = tracks.filter("track_id is not null and artist_id is not null").select("track_id", "album_id", F.col("artist_id").alias("guest"))
    hosts = albums.filter("artist_id is not null").select("album_id", F.col("artist_id").alias("host")).distinct()
    links = credited.join(hosts, "album_id").filter("host <> guest")
    return links.select("host", "guest", "track_id").distinct().groupBy("host", "guest").agg(F.count(F.lit(1)).alias("weight"))


def artist_influence(tracks: DataFrame, albums: DataFrame, folder: str, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """``(artist_id, influence)``: an artist counts for more when influential artists feature them as a guest.

    Each host passes their influence on to their guests, by the number of
    tracks; artists who host nobody pass it on to all alike. Influences sum to
    1. Rounds end when none changes by more than ``tolerance`` of itself, which
    leaves every value within ``tolerance / (1 - damping)`` of the exact one.
    """
    spark = tracks.sparkSession

    def stored(name: str, df: DataFrame) -> DataFrame:
        return write_and_reload(spark, df, layer_path(folder, "influence", name))

    links = stored("links", guest_links(tracks, albums))
    totals = links.groupBy("host").agg(F.sum("weight").alias("total"))
    shares = stored("shares", links.join(totals, "host").select("host", "guest", (F.col("weight") / F.col("total")).alias("share")))
    everyone = links.select(F.col("host").alias("artist_id")).unionByName(links.select(F.col("guest").alias("artist_id"))).distinct()
    artists = everyone.join(totals.select(F.col("host").alias("artist_id"), F.lit(True).alias("hosts")), "artist_id", "left")
    artists = stored("artists", artists.fillna(False, ["hosts"]))
    n = artists.count()
    ranks = stored("round-0", artists.withColumn("influence", F.lit(1.0 / max(n, 1))))
    for round_no in count(1):
        passed_to_all = ranks.filter("not hosts").agg(F.coalesce(F.sum("influence"), F.lit(0.0))).first()[0]
        # Merged, not broadcast: a broadcast table passes through the driver, here twice a round.
        passed = ranks.join(shares.hint("merge"), ranks["artist_id"] == shares["host"]).groupBy(F.col("guest").alias("artist_id")).agg(
            F.sum(F.col("influence") * F.col("share")).alias("passed")
        )
        base = (1 - damping + damping * passed_to_all) / max(n, 1)
        influence = F.lit(base) + damping * F.coalesce("passed", F.lit(0.0))
        updated = ranks.withColumnRenamed("influence", "before").join(passed.hint("merge"), "artist_id", "left").withColumn("influence", influence)
        ranks = stored(f"round-{round_no}", updated.drop("passed"))
        change = ranks.agg(F.max(F.abs(F.col("influence") - F.col("before")) / F.col("influence"))).first()[0]
        ranks = ranks.drop("before")
        if change is None or change <= tolerance:
            return ranks.select("artist_id", "influence")
