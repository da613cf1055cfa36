"""Domain rules for raw documents: route the ones that break a rule to quarantine.

Rules are checked in order and the first failing one is the reason:
``empty`` (every declared field null), ``missing_id`` (null id, except local
tracks), ``bad_popularity`` (outside 0..100), ``bad_release_date`` (albums: the
text does not have the shape its precision names, or the year is 0000),
``bad_duration`` (tracks and features: not above 0) and ``bad_measure``
(features: a 0..1 measure outside that range). Nulls other than the id pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.schemas import DOCUMENT_SCHEMAS, UNIT_MEASURES
from cadenza.sources.documents import RawCatalog

# Shape of a release date for each precision.
DATE_SHAPES = {"year": r"^[0-9]{4}$", "month": r"^[0-9]{4}-[0-9]{2}$", "day": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"}


def _bad_release_date() -> Column:
    date, precision = F.col("release_date"), F.col("release_date_precision")
    shape_ok = F.lit(False)
    for name, pattern in DATE_SHAPES.items():
        shape_ok = shape_ok | ((precision == name) & date.rlike(pattern))
    checked = date.isNotNull() & precision.isNotNull()
    return checked & (~shape_ok | date.startswith("0000"))


def rule_reason(collection: str) -> Column:
    """The first rule a row of ``collection`` breaks, or null."""
    fields = DOCUMENT_SCHEMAS[collection].fieldNames()
    empty = F.lit(True)
    for c in fields:
        empty = empty & F.col(c).isNull()
    rules: list[tuple[str, Column]] = [("empty", empty)]
    missing = F.col("id").isNull()
    if collection == "tracks":
        missing = missing & ~F.coalesce(F.col("is_local"), F.lit(False))
    rules.append(("missing_id", missing))
    if "popularity" in fields:
        rules.append(("bad_popularity", (F.col("popularity") < 0) | (F.col("popularity") > 100)))
    if collection == "albums":
        rules.append(("bad_release_date", _bad_release_date()))
    if collection in ("tracks", "features"):
        rules.append(("bad_duration", F.col("duration_ms") <= 0))
    if collection == "features":
        out = F.lit(False)
        for c in UNIT_MEASURES:
            out = out | (F.col(c) < 0) | (F.col(c) > 1)
        rules.append(("bad_measure", out))
    reason = F.lit(None).cast("string")
    for name, broken in reversed(rules):
        reason = F.when(F.coalesce(broken, F.lit(False)), F.lit(name)).otherwise(reason)
    return reason


def split_by_rules(raw: DataFrame, collection: str) -> tuple[DataFrame, DataFrame]:
    """``(passed, quarantined)``: passed rows unchanged; quarantined rows gain ``reason``."""
    flagged = raw.withColumn("reason", rule_reason(collection))
    return flagged.filter(F.col("reason").isNull()).drop("reason"), flagged.filter(F.col("reason").isNotNull())


def quarantine_documents(raw: RawCatalog) -> DataFrame:
    """One row per distinct ``(collection, _id)`` breaking a rule: collection, _id, id, reason."""
    parts = []
    for collection in DOCUMENT_SCHEMAS:
        _, bad = split_by_rules(raw.get(collection), collection)
        parts.append(bad.select(F.lit(collection).alias("collection"), "_id", "id", "reason"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()
