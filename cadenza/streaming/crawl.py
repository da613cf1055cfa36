"""Structured Streaming jobs over the raw document collections.

Every stream reads landed files under the collection's declared schema, takes
a bounded number of files per trigger and keeps its progress in a checkpoint,
so a stopped job resumes where it left off and never repeats or drops a file.
Sinks are either Spark's exactly-once file sink or ``foreachBatch`` writers
whose output path is named by the batch id, which makes a replayed batch
rewrite the same files.

The documents carry no event-time guarantee (late rows are common), so no
watermark is used and nothing is dropped for lateness; state that must cover
the whole history (the newest version per track, the distinct tracks per day)
lives in stored tables rather than in executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cadenza.schemas import DOCUMENT_SCHEMAS, raw_schema
from cadenza.sources.sinks import layer_path, parts_of_first, parts_taken_in, write_and_reload

#: Landed files that one micro-batch takes in at most.
FILES_PER_TRIGGER = 1000


def read_collection_stream(spark: SparkSession, landing: str, collection: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """A stream of raw rows from the Parquet files matching ``landing`` (a directory or glob)."""
    return (
        spark.readStream.schema(raw_schema(collection))
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing)
    )


def start_bronze_streams(
    spark: SparkSession,
    landings: dict[str, str],
    bronze_root: str,
    checkpoint_root: str,
    every: str | None = None,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> dict[str, StreamingQuery]:
    """Start appending each collection's new rows, shaped as bronze, to its bronze table.

    With ``every``, such as "10 minutes", the streams look for new files at that
    interval until they are stopped; without it they end once caught up.
    """
    return {
        collection: read_collection_stream(spark, landing, collection, files_per_trigger)
        .select(*DOCUMENT_SCHEMAS[collection].fieldNames())
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", layer_path(checkpoint_root, "bronze", collection))
        .trigger(**({"availableNow": True} if every is None else {"processingTime": every}))
        .start(layer_path(bronze_root, "bronze", collection))
        for collection, landing in landings.items()
    }


def stream_to_bronze(
    spark: SparkSession, landings: dict[str, str], bronze_root: str, checkpoint_root: str, files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """Append each collection's new rows to its bronze table until caught up.

    Returns ``(collection, rows)``: the rows each bronze table has received
    over the job's whole life (across restarts from the same checkpoints).
    """
    rows = []
    for collection, query in start_bronze_streams(spark, landings, bronze_root, checkpoint_root, None, files_per_trigger).items():
        query.awaitTermination()
        rows.append((collection, spark.read.parquet(layer_path(bronze_root, "bronze", collection)).count()))
    return spark.createDataFrame(rows, "collection string, rows bigint")


CURRENT_TRACK_COLUMNS = ("id", "name", "popularity", "artist_id", "album_id", "crawled_at")


def newest_tracks(rows: DataFrame) -> DataFrame:
    """One row per non-null id: the greatest by ``(crawled_at, _id)``, with ``_id`` kept for merges."""
    best = F.max(F.struct("crawled_at", "_id", "name", "popularity", "artist_id", "album_id")).alias("b")
    return (
        rows.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(best)
        .select("id", "b.name", "b.popularity", "b.artist_id", "b.album_id", "b.crawled_at", "b._id")
    )


def stream_current_tracks(spark: SparkSession, landing: str, table_root: str, checkpoint: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Keep a table of the newest version of every track, upserted per micro-batch.

    The table is stored in parts (see :func:`parts_of_first`), so a micro-batch
    rewrites only the parts it takes in; a replayed one rewrites its own part.
    Returns the newest versions over the current parts.
    """
    folder = layer_path(table_root, "current_tracks", "")

    def stored(session: SparkSession, parts: list[int]) -> DataFrame:
        return session.read.parquet(*(f"{folder}part={p}" for p in parts))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        incoming = batch.select("id", "name", "popularity", "artist_id", "album_id", "crawled_at", "_id")
        earlier = parts_taken_in(batch_id + 1)
        if earlier:
            incoming = incoming.unionByName(stored(batch.sparkSession, earlier))
        newest_tracks(incoming).write.mode("overwrite").parquet(f"{folder}part={batch_id + 1}")

    query = (
        read_collection_stream(spark, landing, "tracks", files_per_trigger)
        .writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    batches = spark.read.parquet(folder).agg(F.max("part")).first()[0]
    return newest_tracks(stored(spark, parts_of_first(batches))).select(*CURRENT_TRACK_COLUMNS)


def stream_crawl_windows(spark: SparkSession, landing: str, table_root: str, checkpoint: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Documents and distinct tracks per UTC crawl day, from the track document stream.

    Each micro-batch stores its per-day document counts and its distinct
    ``(day, id)`` pairs under its batch id; a late row simply lands in its own
    day's files, so earlier windows are updated, never dropped. The result sums
    the counts and counts distinct ids per day over all stored batches.
    """

    def record(batch: DataFrame, batch_id: int) -> None:
        day = F.window("crawled_at", "1 day")
        dated = batch.select(day.alias("w"), "id")
        dated.groupBy("w").agg(F.count(F.lit(1)).alias("docs")).write.mode("overwrite").parquet(
            layer_path(table_root, "crawl_days", f"batch={batch_id}")
        )
        dated.filter(F.col("id").isNotNull()).distinct().write.mode("overwrite").parquet(
            layer_path(table_root, "crawl_day_tracks", f"batch={batch_id}")
        )

    query = (
        read_collection_stream(spark, landing, "tracks", files_per_trigger)
        .writeStream.foreachBatch(record)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    docs = spark.read.parquet(layer_path(table_root, "crawl_days", "")).groupBy("w").agg(F.sum("docs").alias("docs"))
    tracks = (
        spark.read.parquet(layer_path(table_root, "crawl_day_tracks", ""))
        .select("w", "id")
        .distinct()
        .groupBy("w")
        .agg(F.count(F.lit(1)).alias("tracks"))
    )
    return docs.join(tracks, "w", "left").select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        F.col("docs").cast("bigint").alias("docs"),
        F.coalesce("tracks", F.lit(0)).alias("tracks"),
    )


def follower_jumps(crawls: DataFrame, rise_percent: int, window_days: int) -> DataFrame:
    """``(id, crawled_at, base_followers, followers)`` of the crawls at which an artist's followers had jumped.

    ``crawls`` has one row ``(id, crawled_at, lowest, highest)`` for each crawl.
    The base is the lowest number in the window before it.
    """
    micros = F.unix_micros("crawled_at")
    before = Window.partitionBy("id").orderBy(micros).rangeBetween(-window_days * 86_400_000_000, -1)
    based = crawls.select("id", "crawled_at", F.min("lowest").over(before).alias("base_followers"), F.col("highest").alias("followers"))
    now, base = F.col("followers").cast("bigint"), F.col("base_followers").cast("bigint")
    return based.filter((now > base) & (100 * now >= (100 + rise_percent) * base))


def stream_follower_jumps(
    spark: SparkSession, landing: str, table_root: str, checkpoint: str, rise_percent: int = 5, window_days: int = 60, files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """Alerts for artists whose followers jump between crawls, from the artist document stream.

    Each micro-batch stores its crawls under its id and then looks again at the
    crawls that it can change: those of its artists from its first crawl to one
    window after its last. Older state is not read, however long the stream
    runs. Alerts are stored by batch, too, so a replayed batch rewrites its own;
    the newest alert for a crawl counts. Late rows may add an alert or change
    its numbers, never withdraw one.
    """
    crawl_path, alert_path = layer_path(table_root, "follower_crawls", ""), layer_path(table_root, "follower_alerts", "")
    figures = F.min("lowest").alias("lowest"), F.max("highest").alias("highest")

    def look_again(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        total = F.col("followers.total")
        rows = batch.filter(F.col("id").isNotNull() & total.isNotNull()).select("id", "crawled_at", total.alias("lowest"), total.alias("highest"))
        new = write_and_reload(session, rows.groupBy("id", "crawled_at").agg(*figures), f"{crawl_path}batch={batch_id}")
        first, last = new.agg(F.min("crawled_at"), F.max("crawled_at")).first()
        window = F.make_dt_interval(F.lit(window_days))
        # Batches after this one are there only if it is replayed.
        known = session.read.parquet(crawl_path).filter((F.col("batch") <= batch_id) & F.col("crawled_at").between(F.lit(first) - window, F.lit(last) + window))
        own = known.join(new.select("id").distinct(), "id", "left_semi").groupBy("id", "crawled_at").agg(*figures)
        jumps = follower_jumps(own, rise_percent, window_days).filter(F.col("crawled_at") >= F.lit(first))
        jumps.write.mode("overwrite").parquet(f"{alert_path}batch={batch_id}")

    query = (
        read_collection_stream(spark, landing, "artists", files_per_trigger)
        .writeStream.foreachBatch(look_again)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    newest = F.max(F.struct("batch", "base_followers", "followers")).alias("alert")
    alerts = spark.read.parquet(alert_path).groupBy("id", "crawled_at").agg(newest)
    return alerts.select("id", "crawled_at", "alert.base_followers", "alert.followers")


# ---------------------------------------------------------------- reference SQL (DuckDB)

FOLLOWER_JUMPS_SQL = """
WITH crawls AS (SELECT id, crawled_at, min(followers.total) AS lowest, max(followers.total) AS highest FROM artist_docs
                WHERE id IS NOT NULL AND followers.total IS NOT NULL GROUP BY ALL),
based AS (SELECT c.id, c.crawled_at, min(b.lowest) AS base_followers, any_value(c.highest) AS followers
          FROM crawls c JOIN crawls b ON b.id = c.id AND b.crawled_at < c.crawled_at AND b.crawled_at >= c.crawled_at - INTERVAL 60 DAY
          GROUP BY ALL)
SELECT * FROM based WHERE followers > base_followers AND 100 * followers::BIGINT >= 105 * base_followers::BIGINT"""

STREAM_CURRENT_TRACKS_SQL = """
SELECT id, name, popularity, artist_id, album_id, crawled_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY crawled_at DESC, _id DESC) AS rn
  FROM track_docs WHERE id IS NOT NULL) WHERE rn = 1"""

CRAWL_WINDOWS_SQL = """
SELECT CAST(date_trunc('day', crawled_at) AS TIMESTAMP) AS window_start,
       CAST(date_trunc('day', crawled_at) AS TIMESTAMP) + INTERVAL 1 DAY AS window_end,
       count(*) AS docs, count(DISTINCT id) AS tracks
FROM track_docs GROUP BY 1, 2"""
