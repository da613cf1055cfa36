"""Removal of repeated lines, equal or nearly so, across all documents.

A line goes when an earlier one (by document id, then position) is equal to it
or differs in one word: one word put in, left out or replaced. Lines of fewer
than ``min_words`` words go only when they are equal, so one differing word
always leaves a similarity of 0.8 or more at the default of five. Blank lines
only set paragraphs apart and stay.

Near matches come from a deletion neighbourhood. Every line emits, for each
place in it, the hash of what is left when the word there is deleted, and the
hash of the line with a gap there. Two lines within one word of each other
share such a key, and a join of each key with the earliest line that has it
finds them without comparing lines pair by pair. The words of both lines are
then compared, so a hash collision removes nothing.

Most lines have no near match at all. One differing word leaves the first or
the last half of a line intact, so only lines that share such a half with
another line emit their neighbourhood. This decides nothing; it only keeps the
neighbourhoods of unique lines out of the shuffle.

All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.tables import BROADCAST_ROWS, small_side, stored

_WHITE_SPACE = " \t\n\x0b\f\r"


def _word_count(line: Column) -> Column:
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit(""))) + 1


def _first_words(line: Column, n: Column) -> Column:
    return F.call_function("substring_index", line, F.lit(" "), n.cast("int"))


def _last_words(line: Column, n: Column) -> Column:
    return F.call_function("substring_index", line, F.lit(" "), -n.cast("int"))


def document_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, pos, line, n_words)``: trimmed, lower-cased lines that are not blank."""
    exploded = docs.filter(F.col("doc_id").isNotNull()).select("doc_id", F.posexplode(F.split("text", "\n")).alias("pos", "raw"))
    line = exploded.select("doc_id", "pos", F.lower(F.trim("raw")).alias("line"))
    return line.filter(F.ltrim("line", F.lit(_WHITE_SPACE)) != "").withColumn("n_words", _word_count(F.col("line")))


def _line_key(line: str) -> list[Column]:
    """128 bits that name a line's text."""
    return [F.xxhash64(line).alias("h1"), F.xxhash64(F.lit(1), F.col(line)).alias("h2")]


def _halves(line: Column, n_words: Column) -> Column:
    """Hashes of the first and last half, for this length and the one below, which a line with one word less has."""
    half = F.floor(n_words / 2)

    def hashes(size: Column) -> list[Column]:
        return [F.xxhash64(F.lit(side), size, part(line, size)) for side, part in ((0, _first_words), (1, _last_words))]

    # Half of an odd number of words and half of one word less are the same.
    return F.when(n_words % 2 == 1, F.array(*hashes(half))).otherwise(F.array(*hashes(half), *hashes(half - 1)))


def _neighbourhood(lines: DataFrame) -> DataFrame:
    """``(key, place, at, gap)``: what is left of each line ``at`` without the word at each place, or with a gap before it."""
    # One place more than there are words: the gap at the end of the line.
    places = F.posexplode(F.split(F.concat("line", F.lit(" ")), " ")).alias("place", "word")
    words = lines.select("at", "n_words", places)
    right = F.when(F.col("place") < F.col("n_words"), F.xxhash64(F.lit(1), F.col("word"), F.col("n_words") - F.col("place")))
    hashed = words.select("at", "place", "n_words", F.xxhash64("word", "place").alias("left"), F.coalesce(right, F.lit(0)).alias("right"))
    line, before = Window.partitionBy("at"), Window.partitionBy("at").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)

    def over(column: str, window: Window) -> Column:
        return F.coalesce(F.bit_xor(column).over(window), F.lit(0))

    summed = hashed.select(
        "at",
        "place",
        (F.col("place") < F.col("n_words")).alias("is_word"),
        "right",
        over("left", before).alias("head"),
        over("right", line).bitwiseXOR(over("right", before)).alias("tail"),
    )
    without = F.xxhash64("place", "head", F.col("tail").bitwiseXOR(F.col("right")))
    keys = F.filter(
        F.array(
            F.struct(F.when(F.col("is_word"), without).alias("key"), F.lit(False).alias("gap")),
            F.struct(F.xxhash64("place", "head", "tail").alias("key"), F.lit(True).alias("gap")),
        ),
        lambda k: k["key"].isNotNull(),
    )
    return summed.select("at", "place", F.explode(keys).alias("k")).select("k.key", "place", "at", "k.gap")


def near_lines(lines: DataFrame, folder: str) -> DataFrame:
    """``(at, earlier)`` for every line with an earlier one within one word; ``lines (at, line, n_words)`` are distinct."""
    keys = stored(_neighbourhood(lines), folder, "neighbourhood")
    first = keys.groupBy("key").agg(F.min(F.struct("at", "gap")).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    met = (
        keys.join(first.select("key", "first"), "key")
        .filter(F.col("at") > F.col("first.at"))
        .select("at", "gap", "place", F.col("first.at").alias("earlier"), F.col("first.gap").alias("earlier_gap"))
        .distinct()
    )
    text = lines.select("at", "line", "n_words")
    pairs = met.join(text, "at").join(
        text.select(F.col("at").alias("earlier"), F.col("line").alias("line2"), F.col("n_words").alias("n2")), "earlier"
    )

    def rest(line: str, n: str, gap: str) -> Column:
        """The line without the word at ``place``, or with a gap there."""
        left = F.col(n) - F.col("place") - F.when(F.col(gap), 0).otherwise(1)
        return F.concat_ws("\n", _first_words(F.col(line), F.col("place")), _last_words(F.col(line), left))

    within = rest("line", "n_words", "gap") == rest("line2", "n2", "earlier_gap")
    return pairs.filter(within).groupBy("at").agg(F.min("earlier").alias("earlier"))


def repeated_lines(docs: DataFrame, folder: str, min_words: int = 5) -> DataFrame:
    """``(doc_id, positions)``: the lines of each document that repeat an earlier line, counted from 0."""
    lines = document_lines(docs)
    # Short lines have no halves, and so no near matches.
    halves = F.when(F.col("n_words") >= min_words, _halves(F.col("line"), F.col("n_words")))
    seen = stored(lines.select("doc_id", "pos", *_line_key("line"), halves.alias("halves")), folder, "lines")
    at = F.struct("doc_id", "pos")
    distinct = stored(
        seen.groupBy("h1", "h2").agg(F.min(at).alias("at"), F.first("halves").alias("halves"), F.count(F.lit(1)).alias("n")),
        folder,
        "distinct_lines",
    )
    halves = distinct.select("at", F.explode("halves").alias("half"))
    common = halves.groupBy("half").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("half")
    likely = stored(halves.join(common, "half").select("at.doc_id", "at.pos").distinct(), folder, "likely_lines")
    texts = stored(
        lines.filter(F.col("n_words") >= min_words).join(small_side(likely), ["doc_id", "pos"]).select(at.alias("at"), "line", "n_words"), folder, "likely_texts"
    )
    near = stored(near_lines(texts, folder), folder, "near_lines")

    repeats = distinct.join(near.select("at", F.lit(True).alias("near")), "at", "left").filter("n > 1 or near")
    gone = (
        seen.select("doc_id", "pos", "h1", "h2")
        .join(repeats.select("h1", "h2", "at", "near"), ["h1", "h2"])
        .filter((at != F.col("at")) | F.col("near"))
    )
    return gone.groupBy("doc_id").agg(F.collect_set("pos").alias("positions"))


def drop_repeated_lines(docs: DataFrame, folder: str, min_words: int = 5) -> DataFrame:
    """``docs`` without repeated lines; a document of which nothing is left goes too.

    All columns are kept; ``text`` changes, and ``n_chars`` with it where there
    is one. Null and blank texts and rows without an id are passed on as they
    are. Rows that repeat an id count as one document.
    """
    gone = stored(repeated_lines(docs, folder, min_words), folder, "repeated_lines")
    size = gone.agg(F.sum(F.size("positions"))).first()[0] or 0
    side = F.broadcast(gone) if size <= 4 * BROADCAST_ROWS else gone
    side = side.select(F.col("doc_id").alias("gone_id"), "positions")
    rows = docs.select(F.struct("*").alias("doc")).join(side, F.col("doc.doc_id") == F.col("gone_id"), "left")
    rows = rows.select("doc", "positions", F.when(F.col("positions").isNotNull(), F.split("doc.text", "\n")).alias("lines"))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("positions"))
    text = F.when(F.col("positions").isNull(), F.col("doc.text")).otherwise(
        F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n")
    )
    cleaned = rows.select("doc", "positions", text.alias("cleaned")).filter(
        F.col("positions").isNull() | (F.ltrim("cleaned", F.lit(_WHITE_SPACE)) != "")
    )
    changed = {"text": F.col("cleaned")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("positions").isNull(), F.col("doc.n_chars")).otherwise(F.length("cleaned").cast("long"))
    return cleaned.select(*(changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))
