"""Generic cleaning operators: deduplicate, drop empty rows, drop and rename columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove whole-row duplicates, nested values compared element by element."""
    return df.dropDuplicates()


def distinct_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the first by ``order_by``.

    The window shuffles on the keys only; Spark's group-limit rule keeps one
    candidate per key before the sort.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_keep", F.row_number().over(w)).filter("_keep = 1").drop("_keep")


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Remove rows in which every column is null (NaN counts as null)."""
    return df.dropna(how="all")


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove columns; unknown names are ignored."""
    return df.drop(*columns)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in place, keeping their positions."""
    return df.withColumnsRenamed(dict(mapping))
