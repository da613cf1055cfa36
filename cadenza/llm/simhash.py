"""SimHash near-duplicate groups.

A document's fingerprint has 64 bits: bit b is set when over half of the
hashes of its word shingles have it set, so texts that share most shingles get
fingerprints that differ in few bits. Two documents are linked when their
fingerprints differ in at most ``max_distance`` bits; groups are the connected
components of these links.

Pairs are found by pigeonhole blocks. The fingerprint is cut into
``max_distance + 2`` blocks, so close fingerprints agree on at least two of
them; distinct fingerprints are joined on every pair of blocks and the full
distance is checked. Documents with equal fingerprints are one row in that
join, so a text copied a million times costs nothing there.

A pair of blocks that very many different fingerprints share is not joined with
itself. There each fingerprint emits itself and its one-bit neighbours:
fingerprints at distance two or less have such a point in common, and all that
have one in common are at distance two or less. At most 65 fingerprints can
share a point, so this finds the same groups with work in proportion to the
block's size.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.shipping import ship_by_value
from cadenza.llm.tables import stored, text_or_empty
from cadenza.plans.graph import connected_components

ship_by_value(__name__)

#: Shingle hashes whose bits are counted at once, which bounds a task's memory for very long texts.
SLICE = 1 << 16
#: Blocks shared by more fingerprints than this are resolved through neighbouring points.
CROWDED = 64


def text_fingerprint(text: bytes, shingle_words: int, seed: int = 42) -> int:
    """The fingerprint of one UTF-8 text; zero for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    spans = list(zip(starts[: len(words) - last].tolist(), ends[last:].tolist()))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(spans), SLICE):
        hashes = np.array([digest(joined[a:b], seed) for a, b in spans[at : at + SLICE]], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(spans), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, *kept: Column) -> DataFrame:
    """``(doc_id, fp)`` and the columns ``kept`` for every row of ``docs``; a null text counts as empty."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        found = np.fromiter((text_fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return docs.select("doc_id", fingerprint(text_or_empty().cast("binary")).alias("fp"), *kept)


def _block_masks(max_distance: int) -> list[int]:
    """Signed masks that keep two of the fingerprint's blocks, one for each pair of blocks."""
    edges = [round(64 * i / (max_distance + 2)) for i in range(max_distance + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_pairs(reps: DataFrame, folder: str, max_distance: int = 2) -> DataFrame:
    """Links ``(a, b)`` between the ids of close fingerprints of ``reps (rep, fp)``, fingerprints distinct.

    Every two fingerprints within ``max_distance`` bits end up linked directly
    or through others that are as close.
    """
    if max_distance not in (0, 1, 2):
        raise ValueError("max_distance must be 0, 1 or 2")
    keys = F.array(
        *(
            F.struct(F.lit(i).alias("pair"), F.col("fp").bitwiseAND(F.lit(mask)).alias("bits"))
            for i, mask in enumerate(_block_masks(max_distance))
        )
    )
    blocks = reps.select("rep", "fp", F.explode(keys).alias("key")).select("rep", "fp", "key.pair", "key.bits")
    sizes = blocks.groupBy("pair", "bits").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    shared = stored(blocks.join(sizes, ["pair", "bits"]), folder, "shared_blocks")

    distance = F.bit_count(F.col("x.fp").bitwiseXOR(F.col("y.fp")))
    quiet = shared if max_distance < 2 else shared.filter(F.col("n") <= CROWDED)
    joined = (
        quiet.alias("x")
        .join(quiet.alias("y"), ["pair", "bits"])
        .filter((F.col("x.rep") < F.col("y.rep")) & (distance <= max_distance))
        .select(F.col("x.rep").alias("a"), F.col("y.rep").alias("b"))
    )
    if max_distance < 2:
        return joined.distinct()
    points = F.array(F.col("fp"), *(F.col("fp").bitwiseXOR(F.lit((1 << b) if b < 63 else -(1 << 63))) for b in range(64)))
    crowded = shared.filter(F.col("n") > CROWDED).select("rep", "fp").distinct()
    met = (
        crowded.select("rep", F.explode(points).alias("point"))
        .groupBy("point")
        .agg(F.collect_set("rep").alias("reps"))
        .filter(F.size("reps") > 1)
        .select(F.array_min("reps").alias("a"), F.explode("reps").alias("b"))
        .filter("a < b")
    )
    return joined.unionByName(met).distinct()


def near_duplicate_groups(docs: DataFrame, folder: str, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``(doc_id, fp, component_id)`` for every row; the component is named by its smallest id.

    Null and empty texts have fingerprint zero and are linked like any other.
    Rows without an id take the component of their fingerprint but name none;
    repeated rows come back as often as they are given. Other columns of
    ``docs`` are not read.
    """
    return _grouped(fingerprints(docs, shingle_words), folder, max_distance)


def _grouped(prints: DataFrame, folder: str, max_distance: int) -> DataFrame:
    prints = stored(prints, folder, "fingerprints")
    reps = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("rep")), folder, "distinct_fingerprints")
    links = close_pairs(reps.filter(F.col("rep").isNotNull()), folder, max_distance)
    both = links.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        links.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    )
    named = reps.join(
        connected_components(both, folder).withColumnRenamed("vertex", "rep"), "rep", "left"
    ).select("fp", F.coalesce("component", "rep").alias("component_id"))
    return prints.join(named, "fp").select("doc_id", "fp", "component_id")


def one_per_group(docs: DataFrame, folder: str, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with only the smallest id of each near-duplicate group, all columns unchanged.

    Of rows that repeat an id one stays. Rows without an id are passed on,
    since no group can name them.
    """
    groups = stored(near_duplicate_groups(docs, folder, shingle_words, max_distance), folder, "groups")
    return _smallest_ids(docs, groups)


def one_per_earlier_group(docs: DataFrame, before: DataFrame, folder: str, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with only the smallest id of each group that were near duplicates in ``before``.

    ``before`` holds the same documents by ``doc_id``, before lines were removed
    from them: of a near copy, that leaves only the changed lines, which
    resemble nothing any more. A document takes part if all its lines are in
    its text there. Where ``before`` repeats an id, each of its texts counts.
    """
    lines = F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line))
    earlier = fingerprints(before, shingle_words, lines.alias("earlier_lines"))
    same = docs.select("doc_id", lines.alias("lines")).join(earlier, "doc_id").filter(F.size(F.array_except("lines", "earlier_lines")) == 0)
    groups = stored(_grouped(same.select("doc_id", "fp"), folder, max_distance), folder, "groups")
    return _smallest_ids(docs, groups)


def _smallest_ids(docs: DataFrame, groups: DataFrame) -> DataFrame:
    dropped = groups.filter("doc_id <> component_id").select(F.col("doc_id").alias("dropped_id")).distinct()
    kept = docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")
    known = groups.filter("doc_id is not null")
    if known.count() == known.select("doc_id").distinct().count():
        return kept
    return kept.filter("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(kept.filter("doc_id is null"))
