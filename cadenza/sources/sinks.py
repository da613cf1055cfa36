"""Writing layer tables.

Each layer table lives at ``<root>/<layer>/<table>`` as Parquet. A refresh
replaces a table whole; later layers read back what was written, which cuts the
lineage between layers and lets every count come from Parquet footers.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Ids and links fill most of a table, and faster codecs hardly shorten them.
_CODEC = "zstd"


def layer_path(root: str, layer: str, table: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{table}"


def overwrite_parquet(df: DataFrame, path: str) -> None:
    """Replace the whole table at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path, compression=_CODEC)


def append_parquet(df: DataFrame, path: str) -> None:
    """Append ``df`` to the table at ``path``, creating it on first use."""
    df.write.mode("append").parquet(path, compression=_CODEC)


def read_if_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if no file is stored there; every other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def write_and_reload(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` and return the stored table."""
    overwrite_parquet(df, path)
    return spark.read.parquet(path)


def parts_of_first(batches: int) -> list[int]:
    """Numbers of the parts that together hold batches 1 to ``batches``, newest first.

    A table that grows by batches is kept in parts: batch ``n`` writes part
    ``n``, which takes in those of :func:`parts_taken_in`. So a table of ``n``
    batches has at most log2(n) + 1 current parts, and no row is written more
    often than that, while a table written whole would copy it each time.
    """
    found = []
    while batches:
        found.append(batches)
        batches &= batches - 1
    return found


def parts_taken_in(batch: int) -> list[int]:
    """Numbers of the earlier parts that the part of ``batch`` replaces, newest first."""
    return [p for p in parts_of_first(batch - 1) if p > batch & (batch - 1)]


def stored_rows(spark: SparkSession, path: str) -> int:
    """Row count of a stored Parquet table, answered from file footers."""
    return spark.read.parquet(path).count()
