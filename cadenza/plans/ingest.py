"""Landed web-API responses -> crawl documents, as Spark jobs over tables of responses.

A landed response is ``(response_id, endpoint, request_key, status, body,
fetched_at)``. Decoding keeps status-200 bodies that are JSON objects holding
the list their endpoint expects; everything else is quarantined with a reason.
Shaping unpacks the lists into the raw document schemas, and the catalogue
walk follows seed -> artist -> albums -> tracks -> features with equi-joins on
ids, so a crawl of any size is a handful of shuffles rather than a loop of
requests.

For one request (endpoint, request_key) only the latest landing counts:
greatest ``fetched_at``, then greatest ``response_id``; it is picked with a
``max`` over a struct, which Spark combines map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from cadenza.functions.columns import normalize_text
from cadenza.operators.numbering import number_in_order
from cadenza.schemas import ALBUM_DOCUMENT, ARTIST_DOCUMENT, FEATURE_DOCUMENT, TRACK_DOCUMENT
from cadenza.sources.sinks import layer_path, write_and_reload

ID_ITEM = StructType([StructField("id", StringType())])


def _without(schema: StructType, *names: str) -> list[StructField]:
    return [f for f in schema.fields if f.name not in names]


RESPONSE_ALBUM = StructType(_without(ALBUM_DOCUMENT, "artist_id"))
RESPONSE_TRACK = StructType(
    _without(TRACK_DOCUMENT, "artist_id", "album_id")
    + [StructField("artists", ArrayType(ID_ITEM)), StructField("album", ID_ITEM)]
)

# Endpoint -> (path of the list its body must hold, schema of the list's documents).
BODY_LISTS: dict[str, tuple[str, StructType]] = {
    "search": ("artists.items", ARTIST_DOCUMENT),
    "artist_albums": ("items", ID_ITEM),
    "album_tracks": ("items", ID_ITEM),
    "albums": ("albums", RESPONSE_ALBUM),
    "tracks": ("tracks", RESPONSE_TRACK),
    "audio_features": ("audio_features", FEATURE_DOCUMENT),
}


def _expected_list() -> Column:
    """The texts of the elements of the list that the row's endpoint expects; null if the body lacks it."""
    found = F.lit(None).cast("array<string>")
    for endpoint, (path, _) in BODY_LISTS.items():
        schema = "array<string>"
        for name in reversed(path.split(".")):
            schema = f"struct<{name}:{schema}>"
        listed = F.from_json("body", schema)
        for name in path.split("."):
            listed = listed.getField(name)
        found = F.when(F.col("endpoint") == endpoint, listed).otherwise(found)
    return found


def _document(text: Column, endpoint: str) -> Column:
    """A list element as a document; null for elements that are no JSON objects."""
    return F.when(text.startswith("{"), F.from_json(text, BODY_LISTS[endpoint][1]))


def _is_json(body: Column) -> Column:
    """Whether ``body`` is one JSON value and nothing else; repeated keys are allowed.

    The parsing functions ignore what follows a value. As the only element of
    a list and of an object, text after the value breaks at least one of them.
    """
    in_list = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    in_object = F.size(F.json_object_keys(F.concat(F.lit('{"v":'), body, F.lit("}")))) == 1
    return F.coalesce(in_list & in_object, F.lit(False))


def classify_responses(responses: DataFrame) -> DataFrame:
    """Each response with ``reason`` (null when usable), ``listed``, ``entries`` and ``null_entries``.

    ``listed`` holds the texts of the list's elements, whatever they are, so
    that a body is read once and later steps go on from its elements.
    """
    valid, is_object = _is_json(F.col("body")), F.col("body").rlike(r"^\s*\{")
    responses, listed = responses.withColumn("listed", _expected_list()), F.col("listed")
    reason = (
        F.when(F.col("status") != 200, F.lit("status"))
        .when(F.col("body").isNull() | ~valid, F.lit("unparsable"))
        .when(~is_object | listed.isNull(), F.lit("shape"))
    )
    return responses.withColumns(
        {
            "reason": reason,
            "entries": F.size(listed),
            "null_entries": F.size(F.filter(listed, lambda x: x.isNull())),
        }
    )


def decode_payloads(responses: DataFrame) -> DataFrame:
    kept = classify_responses(responses).filter(F.col("reason").isNull())
    return kept.select("response_id", "endpoint", "request_key", "fetched_at", "entries", "null_entries")


def quarantine_responses(responses: DataFrame) -> DataFrame:
    rejected = classify_responses(responses).filter(F.col("reason").isNotNull())
    return rejected.select("response_id", "endpoint", "request_key", "status", "reason")


def usable_responses(responses: DataFrame, endpoint: str) -> DataFrame:
    """Kept responses of ``endpoint`` with a ``usable`` flag (every landing, kept or not)."""
    return (
        classify_responses(responses.filter(F.col("endpoint") == endpoint))
        .withColumn("usable", F.col("reason").isNull())
        .select("response_id", "request_key", "fetched_at", "listed", "usable")
    )


def latest_per_request(responses: DataFrame, endpoint: str, among_kept: bool = False) -> DataFrame:
    """One landing per request key of ``endpoint``: the latest, kept only if usable.

    With ``among_kept`` the latest usable landing is taken instead.
    """
    rows = usable_responses(responses, endpoint)
    if among_kept:
        rows = rows.filter("usable")
    latest = rows.groupBy("request_key").agg(
        F.max(F.struct("fetched_at", "response_id", "usable", "listed")).alias("r")
    )
    return latest.filter("r.usable").select("request_key", "r.fetched_at", "r.response_id", "r.listed")


def resolve_artist(seeds: DataFrame, responses: DataFrame) -> DataFrame:
    """Each seed row with the first artist hit of its latest usable search response."""
    landed = usable_responses(responses, "search").groupBy("request_key").agg(
        F.max(F.struct("fetched_at", "response_id", "usable", "listed")).alias("r")
    )
    first = _document(F.get("r.listed", 0), "search")
    resolved = landed.select(
        F.col("request_key").alias("name"),
        F.col("r.usable").alias("usable"),
        F.when(F.col("r.usable"), first.getField("id")).alias("artist_id"),
        F.when(F.col("r.usable"), first.getField("name")).alias("artist_name"),
        F.when(F.col("r.usable"), F.size("r.listed")).alias("hits"),
        F.when(F.col("r.usable"), first).alias("artist_doc"),
        F.col("r.fetched_at").alias("fetched_at"),
        F.lit(True).alias("answered"),
    )
    return seeds.select("pos", "name").join(resolved, "name", "left")


def unresolved_seeds(seeds: DataFrame, responses: DataFrame) -> DataFrame:
    return without_artist(resolve_artist(seeds, responses))


def without_artist(resolved: DataFrame) -> DataFrame:
    """``(pos, name, reason)`` of the seeds that resolve to no artist."""
    r = resolved.filter(F.col("artist_id").isNull())
    reason = (
        F.when(F.col("answered").isNull(), F.lit("no_response"))
        .when(~F.col("usable"), F.lit("rejected"))
        .otherwise(F.lit("no_hits"))
    )
    return r.select("pos", "name", reason.alias("reason"))


def _listing(responses: DataFrame, endpoint: str, key: str, item: str, limit: int) -> DataFrame:
    listed = latest_per_request(responses, endpoint).select(
        F.col("request_key").alias(key), F.posexplode(F.slice("listed", 1, limit)).alias("p", "item")
    )
    return listed.select(key, (F.col("p") + 1).cast("int").alias("position"), _document(F.col("item"), endpoint).getField("id").alias(item))


def artist_album_ids(responses: DataFrame, limit: int = 20) -> DataFrame:
    return _listing(responses, "artist_albums", "artist_id", "album_id", limit)


def album_track_ids(responses: DataFrame, limit: int = 30) -> DataFrame:
    return _listing(responses, "album_tracks", "album_id", "track_id", limit)


def chunk_ids(listing: DataFrame, size: int = 20, key: str = "artist_id", item: str = "album_id") -> DataFrame:
    """Consecutive groups of ``size`` listed ids per key, joined with ',' in position order."""
    if size <= 0:
        raise ValueError("size must be positive")
    chunk = F.floor((F.col("position") - 1) / size).cast("int")
    return (
        listing.withColumn("chunk", chunk)
        .groupBy(key, "chunk")
        .agg(
            F.array_join(
                F.transform(F.sort_array(F.collect_list(F.struct("position", item))), lambda s: s.getField(item)), ","
            ).alias("ids"),
            F.count(F.lit(1)).cast("int").alias("n"),
        )
        .select(key, "chunk", "ids", "n")
    )


def _documents(responses: DataFrame, endpoint: str, among_kept: bool, latest_only: bool = True) -> DataFrame:
    """Elements of each usable ``endpoint`` response's list, with the landing's time and id."""
    if latest_only:
        landed = latest_per_request(responses, endpoint, among_kept=among_kept)
    else:
        landed = usable_responses(responses, endpoint).filter("usable").select("request_key", "fetched_at", "response_id", "listed")
    elements = landed.select("request_key", "fetched_at", "response_id", F.posexplode("listed").alias("slot", "text"))
    found = elements.select("request_key", "fetched_at", "response_id", "slot", _document(F.col("text"), endpoint).alias("doc"))
    return found.filter(F.col("doc").isNotNull())


def album_documents(responses: DataFrame) -> DataFrame:
    """One album document per id: the copy from its latest usable albums response."""
    docs = _documents(responses, "albums", among_kept=True, latest_only=False)
    best = docs.groupBy(F.col("doc.id").alias("album_id")).agg(
        F.max(F.struct("fetched_at", "response_id", "slot", "doc")).alias("b")
    )
    return best.filter(F.col("album_id").isNotNull()).select("album_id", F.col("b.doc").alias("doc"), F.col("b.fetched_at").alias("fetched_at"))


def shape_albums(responses: DataFrame, listing: DataFrame | None = None) -> DataFrame:
    listing = artist_album_ids(responses) if listing is None else listing
    docs = album_documents(responses)
    return listing.join(docs, "album_id").select(
        "artist_id",
        F.col("doc.id").alias("id"),
        F.col("doc.name").alias("name"),
        F.col("doc.album_type").alias("album_type"),
        F.col("doc.label").alias("label"),
        F.col("doc.popularity").alias("popularity"),
        F.col("doc.release_date").alias("release_date"),
        F.col("doc.release_date_precision").alias("release_date_precision"),
        F.col("doc.total_tracks").alias("total_tracks"),
    )


def track_documents(responses: DataFrame) -> DataFrame:
    docs = _documents(responses, "tracks", among_kept=True)
    return docs.select(
        "doc",
        "fetched_at",
        F.get(F.col("doc.artists"), 0).getField("id").alias("artist_id"),
        F.col("doc.album.id").alias("album_id"),
    )


def shape_tracks(responses: DataFrame) -> DataFrame:
    return track_documents(responses).select(
        F.col("doc.id").alias("id"),
        F.col("doc.name").alias("name"),
        F.col("doc.popularity").alias("popularity"),
        F.col("doc.duration_ms").alias("duration_ms"),
        F.col("doc.explicit").alias("explicit"),
        F.col("doc.track_number").alias("track_number"),
        "artist_id",
        "album_id",
    )


FEATURE_COLUMNS = (
    "id", "danceability", "energy", "key", "loudness", "mode", "speechiness", "acousticness",
    "instrumentalness", "liveness", "valence", "tempo", "duration_ms", "time_signature",
)


def feature_documents(responses: DataFrame) -> DataFrame:
    return _documents(responses, "audio_features", among_kept=True).select("doc", "fetched_at")


def shape_features(responses: DataFrame) -> DataFrame:
    return feature_documents(responses).select(*[F.col(f"doc.{c}").alias(c) for c in FEATURE_COLUMNS])


# ---------------------------------------------------------------- catalogue walk


def requested(responses: DataFrame, endpoint: str, keys: DataFrame) -> DataFrame:
    """Landings of ``endpoint`` that asked for one of ``keys``, picked by their request alone, before any body is read."""
    rows, wanted = responses.filter(F.col("endpoint") == endpoint), keys.select(F.col(keys.columns[0]).alias("key")).distinct()
    if endpoint in ("albums", "tracks", "audio_features"):  # several ids in one request
        asked = rows.select("response_id", F.explode(F.split("request_key", ",")).alias("key")).join(wanted, "key", "left_semi")
        return rows.join(asked.select("response_id").distinct(), "response_id", "left_semi")
    return rows.join(wanted, rows["request_key"] == wanted["key"], "left_semi")


def _newest_documents(responses: DataFrame, endpoint: str, ids: DataFrame, name: str) -> DataFrame:
    """``(<name>_id, <name>_doc, <name>_fetched_at)``: of every wanted id the newest document, among each request's latest landing."""
    docs = _documents(requested(responses, endpoint, ids), endpoint, among_kept=False)
    newest = docs.groupBy(F.col("doc.id").alias("id")).agg(F.max(F.struct("fetched_at", "response_id", "slot", "doc")).alias("b"))
    return newest.filter("id is not null").select(
        F.col("id").alias(ids.columns[0]), F.col("b.doc").alias(f"{name}_doc"), F.col("b.fetched_at").alias(f"{name}_fetched_at")
    )


def expand_catalog(
    seeds: DataFrame, responses: DataFrame, folder: str, albums_per_artist: int = 20, tracks_per_album: int = 30
) -> dict[str, DataFrame]:
    """Walk seeds through the landed responses.

    Returns ``resolved`` (each seed with its artist or null), and per entity the
    produced documents with ``seed_pos`` and ``parent_id``: ``artists``,
    ``albums`` (stamped with the crawled artist), ``tracks`` (first credit and
    nested album) and ``features``. Repeats reached from different seeds are kept.

    Each step is written under ``folder`` and read again by the next, which
    decodes only the responses that the ids found so far had asked for.
    """

    def stored(name: str, df: DataFrame) -> DataFrame:
        return write_and_reload(df.sparkSession, df, layer_path(folder, "walk", name))

    resolved = stored("seeds", resolve_artist(seeds, requested(responses, "search", seeds.select("name"))))
    artists = resolved.filter(F.col("artist_id").isNotNull()).select(
        F.col("pos").alias("seed_pos"), "artist_id", "artist_doc", "fetched_at"
    )
    found = requested(responses, "artist_albums", artists.select("artist_id"))
    listed = stored("listed_albums", artists.select("seed_pos", "artist_id").join(_listing(found, "artist_albums", "artist_id", "album_id", albums_per_artist), "artist_id"))
    albums = stored("albums", listed.join(_newest_documents(responses, "albums", listed.select("album_id"), "album"), "album_id"))

    found = requested(responses, "album_tracks", albums.select("album_id"))
    listed = stored("listed_tracks", albums.select("seed_pos", "album_id").join(_listing(found, "album_tracks", "album_id", "track_id", tracks_per_album), "album_id"))
    tracks = stored("tracks", listed.join(_newest_documents(responses, "tracks", listed.select("track_id"), "track"), "track_id"))

    ids = tracks.select("seed_pos", "track_id")
    features = stored("features", ids.join(_newest_documents(responses, "audio_features", ids.select("track_id"), "feature"), "track_id"))
    return {"resolved": resolved, "artists": artists, "albums": albums, "tracks": tracks, "features": features}


def catalog_walk_rows(walk: dict[str, DataFrame]) -> DataFrame:
    """``(seed_pos, entity, doc_id, parent_id)`` for every produced document."""
    return (
        walk["artists"].select("seed_pos", F.lit("artist").alias("entity"), F.col("artist_id").alias("doc_id"), F.lit(None).cast("string").alias("parent_id"))
        .unionByName(walk["albums"].select("seed_pos", F.lit("album").alias("entity"), F.col("album_id").alias("doc_id"), F.col("artist_id").alias("parent_id")))
        .unionByName(walk["tracks"].select("seed_pos", F.lit("track").alias("entity"), F.col("track_id").alias("doc_id"), F.col("album_id").alias("parent_id")))
        .unionByName(walk["features"].select("seed_pos", F.lit("feature").alias("entity"), F.col("track_id").alias("doc_id"), F.col("track_id").alias("parent_id")))
    )


def raw_documents(walk: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The walk's documents in the raw collection schemas, with deterministic store ids.

    ``_id`` is derived from the entity, the seed and the document's place in
    the walk, so ingesting the same seed again produces the same rows;
    ``crawled_at`` is the landing time of the response it came from.
    """

    def store_id(*parts: Column) -> Column:
        return F.substring(F.sha2(F.concat_ws("|", *[p.cast("string") for p in parts]), 256), 1, 22)

    artist_fields = [F.col(f"artist_doc.{f}").alias(f) for f in ARTIST_DOCUMENT.fieldNames()]
    artists = walk["artists"].select(
        "seed_pos",
        store_id(F.lit("artist"), F.col("seed_pos"), F.col("artist_id")).alias("_id"),
        *artist_fields,
        F.col("fetched_at").alias("crawled_at"),
    )
    album_fields = [
        (F.col("artist_id") if f == "artist_id" else F.col(f"album_doc.{f}")).alias(f) for f in ALBUM_DOCUMENT.fieldNames()
    ]
    albums = walk["albums"].select(
        "seed_pos",
        store_id(F.lit("album"), F.col("seed_pos"), F.col("artist_id"), F.col("position"), F.col("album_id")).alias("_id"),
        *album_fields,
        F.col("album_fetched_at").alias("crawled_at"),
    )
    track_fields = []
    for f in TRACK_DOCUMENT.fieldNames():
        if f == "artist_id":
            track_fields.append(F.get(F.col("track_doc.artists"), 0).getField("id").alias(f))
        elif f == "album_id":
            track_fields.append(F.col("track_doc.album.id").alias(f))
        else:
            track_fields.append(F.col(f"track_doc.{f}").alias(f))
    tracks = walk["tracks"].select(
        "seed_pos",
        store_id(F.lit("track"), F.col("seed_pos"), F.col("album_id"), F.col("position"), F.col("track_id")).alias("_id"),
        *track_fields,
        F.col("track_fetched_at").alias("crawled_at"),
    )
    features = walk["features"].select(
        "seed_pos",
        store_id(F.lit("feature"), F.col("seed_pos"), F.col("track_id")).alias("_id"),
        *[F.col(f"feature_doc.{f}").alias(f) for f in FEATURE_DOCUMENT.fieldNames()],
        F.col("feature_fetched_at").alias("crawled_at"),
    )
    return {"artists": artists, "albums": albums, "tracks": tracks, "features": features}


# ---------------------------------------------------------------- cursor


def current_cursor(cursor_log: DataFrame) -> DataFrame:
    """One row: ``next_pos`` and ``committed_at`` of the latest line (0 and null when empty)."""
    latest = cursor_log.agg(F.max(F.struct("committed_at", "next_pos")).alias("l"))
    return latest.select(
        F.coalesce(F.col("l.next_pos"), F.lit(0)).cast("bigint").alias("cursor"), F.col("l.committed_at").alias("last_committed_at")
    )


def ingest_progress(cursor_log: DataFrame, seeds: DataFrame) -> DataFrame:
    """Cursor, seeds, remaining, last commit, log lines and replays seen in the log.

    The cursor log is a small append log (one line per batch); replays compare
    each line with the line before it in (committed_at, next_pos) order.
    """
    w = Window.orderBy("committed_at", "next_pos")
    lines = cursor_log.select("next_pos", "committed_at")
    flagged = lines.withColumn("_prev", F.lag("next_pos").over(w))
    replays = flagged.filter(F.col("next_pos") < F.col("_prev")).select("next_pos", "committed_at").distinct().agg(
        F.count(F.lit(1)).alias("replays")
    )
    spark = cursor_log.sparkSession
    lines_n = lines.count()
    seeds_n = seeds.count()
    replays_n = replays.first()["replays"]
    cur = current_cursor(cursor_log).first()
    return spark.createDataFrame(
        [(cur["cursor"], seeds_n, max(seeds_n - cur["cursor"], 0), cur["last_committed_at"], lines_n, replays_n)],
        "cursor bigint, seeds bigint, remaining bigint, last_committed_at timestamp, lines bigint, replays bigint",
    )


def new_seeds(names: DataFrame, seeds: DataFrame, path: str) -> DataFrame:
    """``(pos, name, page_id)`` for each of ``names`` that ``seeds`` lack, at positions after theirs.

    ``names`` are ``(page_id, row, name)``. Case and outer white space don't
    tell names apart; a name is spelled and placed as where it first appears.
    The new names are stored at ``path`` while they are numbered.
    """
    key = normalize_text("name").alias("key")
    first = names.select(key, F.struct("page_id", "row", "name").alias("at")).filter("key <> ''").groupBy("key").agg(F.min("at").alias("at"))
    new = first.join(seeds.select(key), "key", "left_anti").select("at.*")
    start = seeds.agg(F.coalesce(F.max("pos") + 1, F.lit(0))).scalar()
    return number_in_order(new, ["page_id", "row", "name"], path).select((start + F.col("number")).alias("pos"), "name", "page_id")


def seed_range(seeds: DataFrame, start: int, stop: int) -> DataFrame:
    return seeds.filter((F.col("pos") >= start) & (F.col("pos") < stop))


BATCH_REPORT = "pos bigint, name string, artist_id string, album_docs bigint, track_docs bigint, feature_docs bigint"


def batch_report(spark: SparkSession, batch_seeds: DataFrame, walk: dict[str, DataFrame]) -> DataFrame:
    """Per batch seed: pos, name, artist_id and the albums, tracks and features appended for it."""

    def per_seed(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(F.col("seed_pos").alias("pos")).agg(F.count(F.lit(1)).alias(name))

    resolved = walk["resolved"].select("pos", "name", "artist_id")
    out = batch_seeds.select("pos").join(resolved, "pos", "left")
    for df, name in ((walk["albums"], "album_docs"), (walk["tracks"], "track_docs"), (walk["features"], "feature_docs")):
        out = out.join(per_seed(df, name), "pos", "left").withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("bigint"))
    return out.select("pos", "name", "artist_id", "album_docs", "track_docs", "feature_docs")


# ---------------------------------------------------------------- reference SQL (DuckDB)

INGEST_PROGRESS_SQL = """
WITH l AS (SELECT next_pos, committed_at, lag(next_pos) OVER (ORDER BY committed_at, next_pos) AS prev FROM ingest_cursor),
c AS (SELECT next_pos AS cursor, committed_at FROM ingest_cursor ORDER BY committed_at DESC, next_pos DESC LIMIT 1)
SELECT coalesce((SELECT cursor FROM c), 0) AS cursor, (SELECT count(*) FROM seed_names) AS seeds,
       greatest((SELECT count(*) FROM seed_names) - coalesce((SELECT cursor FROM c), 0), 0) AS remaining,
       (SELECT committed_at FROM c) AS last_committed_at, (SELECT count(*) FROM ingest_cursor) AS lines,
       (SELECT count(*) FROM (SELECT DISTINCT next_pos, committed_at FROM l WHERE next_pos < prev)) AS replays"""

