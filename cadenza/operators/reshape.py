"""Generic reshaping operators: flatten nested fields, explode lists, split tables.

They work on any DataFrame; the silver layer applies them to nested documents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def flatten_nested(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace columns from nested expressions, in the given order.

    Each expression sees the columns produced before it; a replaced column keeps
    its position and a new one is appended.
    """
    for name, expression in columns.items():
        df = df.withColumn(name, expression)
    return df


def explode_lists(
    df: DataFrame,
    columns: Sequence[str],
    drop: bool = False,
    keep_empty: bool = False,
    suffix: str = "_item",
) -> DataFrame:
    """Emit one row per element of each list column.

    Several lists give their cross product. A null or empty list removes the row
    unless ``keep_empty`` is set, in which case it gives one row with a null
    element. Elements land in ``<column><suffix>``; ``drop`` removes the lists.
    """
    explode = F.explode_outer if keep_empty else F.explode
    for name in columns:
        df = df.withColumn(f"{name}{suffix}", explode(F.col(name)))
    if drop:
        df = df.drop(*columns)
    return df


def split_table(df: DataFrame, column: str, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into a parent without ``column`` and a child ``(key, column)``.

    Neither side is deduplicated.
    """
    return df.drop(column), df.select(key, column)
