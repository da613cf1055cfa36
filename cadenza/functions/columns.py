"""Column expressions shared by the layer tables, search and similarity.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def struct_field(column: str, field: str) -> Column:
    """A field of a struct column; a null struct gives null."""
    return F.col(column).getField(field)


def first_element(column: str, field: str) -> Column:
    """A field of the first element of an array column; null for a null or empty array."""
    return F.get(F.col(column), 0).getField(field)


def release_year(column: str | Column) -> Column:
    """The first four characters of a release date, as text, whatever its precision."""
    col = F.col(column) if isinstance(column, str) else column
    return F.substring(col, 1, 4)


def utc_day(time: str) -> Column:
    """The UTC calendar day of a time, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(time)) / 86400).cast("int"))


# Outer white space of any kind (Unicode-aware), which Spark's trim() would keep except spaces.
_OUTER_SPACE = r"(?U)^\s+|\s+$"


#: Characters whose lower case depends on their place or is longer than they are.
_SINGLE_LOWER = str.maketrans("İΣ", "iσ")


def normalize_term(term: str) -> str:
    """Lower-case a search term and strip its outer white space, tabs included."""
    if term is None:
        raise ValueError("a search term is required")
    return term.strip().translate(_SINGLE_LOWER).lower()


def search_term(term: str) -> str:
    """A normalised term in which the sigma that ends a word is like any other."""
    return normalize_term(term).replace("ς", "σ")


def lower_text(column: Column) -> Column:
    """Lower case in which every character stands for itself, wherever it stands in its word."""
    return F.lower(F.translate(column, "İΣ", "iσ"))


def strip_text(column: Column) -> Column:
    """Text without outer white space of any kind."""
    return F.regexp_replace(column, _OUTER_SPACE, "")


def search_text(column: Column) -> Column:
    """Lower case for searches, in which the sigma that ends a word is like any other."""
    return F.translate(lower_text(column), "ς", "σ")


def normalize_text(column: str | Column) -> Column:
    """Column form of :func:`normalize_term`."""
    col = F.col(column) if isinstance(column, str) else column
    return lower_text(strip_text(col))


def contains_pattern(term: str, literal: bool = False) -> str:
    """LIKE pattern matching text that contains ``term``.

    A backslash in the term is always a plain character. With ``literal`` the
    wildcards ``%`` and ``_`` are plain characters too; otherwise they keep their
    LIKE meaning.
    """
    escaped = term.replace("\\", "\\\\")
    if literal:
        escaped = escaped.replace("%", "\\%").replace("_", "\\_")
    return f"%{escaped}%"


def name_contains(column: str, term: str, literal: bool = False) -> Column:
    """Rows whose lower-cased ``column`` contains the normalised ``term``; null never matches."""
    pattern = contains_pattern(search_term(term), literal)
    return search_text(F.col(column)).like(pattern)


def left_to_right_dot(a: Sequence[Column], b: Sequence[Column]) -> Column:
    """Sum of products, added strictly left to right so every engine rounds alike."""
    total = a[0] * b[0]
    for x, y in zip(a[1:], b[1:]):
        total = total + x * y
    return total


def cosine_distance(a: Column, b: Column, norm_a: Column, norm_b: Column, width: int) -> Column:
    """1 - a.b / (|a||b|) over two array columns of ``width`` doubles; 1 when a norm is 0."""
    dot = left_to_right_dot([a[i] for i in range(width)], [b[i] for i in range(width)])
    return F.when((norm_a == 0) | (norm_b == 0), F.lit(1.0)).otherwise(F.lit(1.0) - dot / (norm_a * norm_b))


def vector_norm(values: Sequence[Column]) -> Column:
    """Euclidean norm, squares added left to right."""
    return F.sqrt(left_to_right_dot(values, values))
