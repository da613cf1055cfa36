"""Consecutive numbers for the rows of a large table, in a given order and without one task that sorts them all."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.sources.sinks import write_and_reload


def number_in_order(df: DataFrame, order: Sequence[str], path: str, groups: Sequence[str] = ()) -> DataFrame:
    """``df`` with ``number``, counting from 0 by ``order`` (ascending, nulls first) within each of ``groups``.

    Rows are spread over tasks by ranges of their order and stored at ``path``
    with the range they fell in, so a lost task cannot shift them. Each range is
    then numbered on its own, after the rows of the ranges before it.
    """
    keys = [*groups, *order]
    ranges = df.repartitionByRange(*keys).withColumn("_range", F.spark_partition_id())
    stored = write_and_reload(df.sparkSession, ranges, path)
    own = Window.partitionBy(*groups, "_range")
    # One row for each range and group: as few as the first shuffle had partitions.
    sizes = stored.groupBy(*groups, "_range").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("_start", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).drop("_rows")
    return (
        stored.join(starts, [*groups, "_range"])
        .withColumn("number", F.col("_start") + F.row_number().over(own.orderBy(*order)) - 1)
        .select(*df.columns, "number")
    )
