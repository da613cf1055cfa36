"""Small helpers shared by the text operators: stored steps and size-checked joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.sources.sinks import write_and_reload

#: A table with at most this many short rows (ids, positions, hashes) is small enough to broadcast.
BROADCAST_ROWS = 500_000


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` under the run's shared folder and read it back.

    The step is then computed once however often it is used, and a lost
    executor costs only the files' readers a retry.
    """
    return write_and_reload(df.sparkSession, df, f"{folder}/{name}")


def small_side(stored_table: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table for broadcast if its row count allows it; larger ones join by shuffle."""
    return F.broadcast(stored_table) if stored_table.count() <= max_rows else stored_table


def text_or_empty(text: str = "text") -> Column:
    return F.coalesce(F.col(text), F.lit(""))
