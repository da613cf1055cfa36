"""Means and products of many numeric columns, from one pass over a table.

Rows are told apart by which of their values are known. For each such pattern a
task keeps the number of rows, the columns' means and the sums of products of
differences from the means. These merge exactly like the rows themselves would,
so tasks' results are merged on the executors and one small row for each
pattern reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.shipping import ship_by_value

ship_by_value(__name__)

_PARTIAL = "pattern bigint, n bigint, mean array<double>, products array<double>"


class Moments(NamedTuple):
    """``n`` rows in which exactly ``columns`` are known; ``products`` is a matrix over these columns."""

    columns: list[int]
    n: int
    mean: np.ndarray
    products: np.ndarray


def _of_rows(x: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    # Differences from the first row keep a constant column's products exactly zero.
    shifted = x - x[0]
    mean = shifted.mean(0)
    centred = shifted - mean
    return len(x), x[0] + mean, centred.T @ centred


def _merged(a: tuple, b: tuple) -> tuple[int, np.ndarray, np.ndarray]:
    n, delta = a[0] + b[0], b[1] - a[1]
    return n, a[1] + delta * (b[0] / n), a[2] + b[2] + np.outer(delta, delta) * (a[0] * b[0] / n)


def column_moments(df: DataFrame, columns: Sequence[str]) -> list[Moments]:
    """The moments of each pattern of known values that occurs; null and NaN are unknown."""
    width = len(columns)
    bits = 1 << np.arange(width)

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple] = {}
        for batch in batches:
            x = np.stack([c.to_numpy(zero_copy_only=False).astype(np.float64) for c in batch.columns], 1)
            known = ~np.isnan(x)
            patterns = known @ bits
            for pattern in np.unique(patterns).tolist():
                own = _of_rows(x[patterns == pattern][:, (pattern & bits) != 0])
                found[pattern] = _merged(found[pattern], own) if pattern in found else own
        rows = [{"pattern": p, "n": n, "mean": m, "products": s.ravel()} for p, (n, m, s) in found.items()]
        schema = pa.schema([("pattern", pa.int64()), ("n", pa.int64()), ("mean", pa.list_(pa.float64())), ("products", pa.list_(pa.float64()))])
        yield pa.RecordBatch.from_pylist(rows, schema)

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        every = zip(parts["n"].tolist(), parts["mean"], parts["products"])
        n, mean, products = reduce(_merged, ((n, m, s.reshape(len(m), len(m))) for n, m, s in every))
        return pd.DataFrame({"pattern": parts["pattern"][:1], "n": [n], "mean": [mean], "products": [products.ravel()]})

    partial = df.select(*(F.col(c).cast("double") for c in columns)).mapInArrow(sum_up, _PARTIAL)
    rows = partial.groupBy("pattern").applyInPandas(merge, _PARTIAL).collect()
    return [
        Moments([i for i in range(width) if r["pattern"] >> i & 1], r["n"], np.array(r["mean"]), np.array(r["products"]).reshape(len(r["mean"]), -1))
        for r in rows
        if r["pattern"]
    ]
