"""Whitening of vectors of whole numbers: uncorrelated components of unit variance.

Equal vectors are grouped first, and the fit weighs each different vector by
how often it occurs, or by one. Sums and centred products are taken part by
part on the executors, weighted, and added up; only the covariance matrix comes
to the driver, whose eigenvectors give the components. Each different vector is
whitened once and then joined to the rows that hold it.

Ids of equal vectors are gathered in parts of bounded size, so a vector that a
third of all rows share is neither shuffled once for each row nor held in one
group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.shipping import ship_by_value
from cadenza.llm.tables import stored

ship_by_value(__name__)

#: Rows over which one part of an often repeated vector's ids is spread, on average.
ROWS_IN_PART = 1_000_000
#: Components whose variance is a smaller share of the largest are rounding errors.
_NO_VARIANCE = 1e-12
#: Largest value that sums and products of whole numbers may reach as 64-bit numbers.
_SAFE = 2**62


def finite(vectors: DataFrame, vector: str = "embedding", largest: float = 1e15) -> DataFrame:
    """``vectors`` without those that are null, empty, or hold a null, a value that is not finite or one beyond ``largest``."""
    sound = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) <= largest), F.lit(False)))
    return vectors.filter(F.coalesce(sound & (F.size(vector) > 0), F.lit(False)))


def _exact(x: np.ndarray, largest: int) -> np.ndarray:
    """``x`` as numbers that stay exact up to ``largest``."""
    return x if largest < _SAFE else x.astype(object)


def _rows(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


class Centre:
    """The mean of ``n`` vectors, kept as their number and exact sums."""

    def __init__(self, n: int, sums: list[int]):
        self.n, self.sums = n, np.array(sums, object)
        self.largest = max((abs(s) for s in sums), default=0)

    def scaled_difference(self, x: np.ndarray) -> np.ndarray:
        """``n`` times the difference of each vector and the mean, exactly."""
        largest = self.n * int(np.abs(x).max(initial=0)) + self.largest
        return _exact(x, largest) * self.n - (self.sums if largest >= _SAFE else self.sums.astype(np.int64))

    def difference(self, x: np.ndarray) -> np.ndarray:
        return self.scaled_difference(x).astype(np.float64) / self.n

    def deviation(self, x: np.ndarray) -> list[int]:
        """The sum of squares of ``scaled_difference``, exactly."""
        d = self.scaled_difference(x)
        d = _exact(d, int(np.abs(d).max(initial=0)) ** 2 * d.shape[1])
        return (d * d).sum(1).tolist()


def fit_centre(distinct: DataFrame) -> Centre:
    """The weighted mean of ``(x, weight)``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, weight = _rows(batch.column(0), np.int64), batch.column(1).to_numpy()
            x = _exact(x, int(np.abs(x).max(initial=0)) * int(weight.sum()))
            sums = [int(weight.sum()), *(x * weight[:, None]).sum(0).tolist()]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(sums)), pa.int32()), pa.array(map(str, sums), pa.string())], ["i", "part"])

    parts = distinct.select("x", "weight").mapInArrow(add, "i int, part string")
    sums = parts.groupBy("i").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("sum")).orderBy("i").collect()
    n, *of_dimension = (int(r["sum"]) for r in sums) if sums else (0,)
    return Centre(n, of_dimension)


def covariance(distinct: DataFrame, vector: str, centre: Centre | None, n: int) -> np.ndarray:
    """The weighted covariance of ``vector``, centred before it is multiplied; without ``centre`` the mean is taken to be zero."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                x = centre.difference(_rows(batch.column(0), np.int64)) if centre else _rows(batch.column(0), np.float64)
                total = total + (x * batch.column(1).to_numpy()[:, None]).T @ x
        if isinstance(total, np.ndarray):
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j])], ["i", "j", "part"])

    parts = distinct.select(vector, "weight").mapInArrow(multiply, "i int, j int, part double")
    i, j, value = (np.array(c) for c in zip(*parts.groupBy("i", "j").agg(F.sum("part")).collect()))
    found = np.zeros((i.max() + 1,) * 2)
    found[i, j] = found[j, i] = value / n
    return found


def whiten(vectors: DataFrame, folder: str, components: int = 16, weigh_by_copies: bool = False) -> DataFrame:
    """``(vec_id, whitened, deviation, n, explained, identity_error)`` for every row of ``vectors (vec_id, x)``.

    ``x`` holds whole numbers. ``whitened`` has up to ``components`` values, the
    component of most variance first, and ``explained`` each one's share of all
    variance; components without variance are left out. ``n`` is the weight of
    all vectors, and ``deviation`` the exact squared length of n times the
    vector's difference from the mean. ``identity_error`` is the largest
    deviation of the whitened vectors' covariance from the identity.

    Vectors of another length than most are left out. Repeated and null ids
    stay, each row with its own result. Other columns are not read.
    """
    rows = stored(vectors.select("vec_id", "x"), folder, "vectors")
    size = rows.groupBy(F.size("x").alias("n")).count().orderBy(F.desc("count"), "n").first()
    result = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, whitened array<double>, deviation decimal(38,0), n bigint, explained array<double>, identity_error double"
    if size is None:
        return vectors.sparkSession.createDataFrame([], result)
    part = F.pmod(F.xxhash64("vec_id"), F.lit(1 + size["count"] // ROWS_IN_PART))
    held = F.collect_list(F.struct("vec_id")).alias("rows")
    holders = stored(rows.filter(F.size("x") == size["n"]).groupBy("x", part.alias("part")).agg(held), folder, "holders")
    weight = F.sum(F.size("rows")) if weigh_by_copies else F.lit(1)
    distinct = stored(holders.groupBy("x").agg(weight.cast("bigint").alias("weight")), folder, "distinct")

    centre = fit_centre(distinct)
    variances, axes = np.linalg.eigh(covariance(distinct, "x", centre, centre.n))
    total = float(variances.sum())
    chosen = [i for i in np.argsort(-variances)[:components] if variances[i] > _NO_VARIANCE * variances.max()]
    explained, scaled_axes = variances[chosen] / total, axes[:, chosen] / np.sqrt(variances[chosen])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _rows(batch.column(0), np.int64)
            whitened = centre.difference(x) @ scaled_axes
            offsets = pa.array(np.arange(len(x) + 1) * whitened.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(whitened.ravel())), pa.array(map(str, centre.deviation(x)), pa.string())],
                ["x", "weight", "whitened", "deviation"],
            )

    whitened = stored(distinct.mapInArrow(project, "x array<bigint>, weight bigint, whitened array<double>, deviation string"), folder, "whitened")
    error = float(np.abs(covariance(whitened, "whitened", None, centre.n) - np.eye(len(chosen))).max()) if chosen else 0.0
    return (
        holders.join(whitened, "x")
        .select(F.inline("rows"), "whitened", F.col("deviation").cast("decimal(38,0)").alias("deviation"))
        .select(
            "*",
            F.lit(centre.n).cast("bigint").alias("n"),
            F.lit(explained.tolist()).cast("array<double>").alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )
