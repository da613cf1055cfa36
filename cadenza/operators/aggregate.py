"""Generic aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def joined_sorted(values: Column, sep: str = ",") -> Column:
    """Sort an array ascending by code point and join it; nulls skipped, repeats kept, empty gives ''."""
    return F.array_join(F.sort_array(values), sep)


def group_concat(df: DataFrame, keys: Sequence[str], value: str, alias: str | None = None, sep: str = ",") -> DataFrame:
    """Join each group's values with ``sep``, sorted, keeping repeats and skipping nulls."""
    return df.groupBy(*keys).agg(joined_sorted(F.collect_list(value), sep).alias(alias or value))
