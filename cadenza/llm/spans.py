"""Found passages of a text: kind, start and end in code points, and whether a plain pattern found it."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from cadenza.functions.shipping import ship_by_value

ship_by_value(__name__)

SPANS = "array<struct<kind:string,start:bigint,end:bigint,base:boolean>>"


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    base: bool


class Reach:
    """How far spans reach, looked up without going through all of them."""

    def __init__(self, spans: Iterable[Span]):
        ordered = sorted((s.start, s.end) for s in spans)
        self.starts = [start for start, _ in ordered]
        self.ends = list(accumulate((end for _, end in ordered), max))

    def of_those_before(self, position: int) -> int:
        """The largest end of the spans that start before ``position``; 0 if there are none."""
        n = bisect_left(self.starts, position)
        return self.ends[n - 1] if n else 0

    def overlaps(self, start: int, end: int) -> bool:
        return self.of_those_before(end) > start

    def covers(self, start: int, end: int) -> bool:
        """Whether one span holds all of ``start`` to ``end``."""
        return self.of_those_before(start + 1) >= end


def as_arrow(found: list[list[Span]]) -> pa.Array:
    """One list of spans for each text, as Spark's ``SPANS``."""
    fields = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())]
    return pa.array([[s._asdict() for s in spans] for spans in found], pa.list_(pa.struct(fields)))


def base_only(spans: str) -> Column:
    return F.filter(spans, lambda s: s["base"])


def count_of(spans: str, kind: str) -> Column:
    """How many spans of ``kind`` the plain patterns found."""
    return F.size(F.filter(spans, lambda s: s["base"] & (s["kind"] == kind))).cast("long")


def listed(spans: Column | str) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
