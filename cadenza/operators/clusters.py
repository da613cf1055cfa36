"""k-means over a table of vectors.

Each round is one pass: a task finds the nearest centre of each of its vectors
and leaves one row of sums for each cluster, which Spark adds up; only the
centres travel. The first centres are spread out: a few rounds draw vectors by
their distance from those already drawn, and k of these are chosen by distance
and by how many vectors lie around them. A cluster that loses all its vectors
starts again at the vector farthest from its own centre.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.shipping import ship_by_value

ship_by_value(__name__)

#: Rounds that draw candidates for the first centres, and candidates in each for every cluster.
DRAWS, DRAWN_PER_CLUSTER = 5, 2
#: Vectors compared with all centres at once.
_BLOCK = 2_048


def nearest(vectors: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of each vector, the first of equal ones, and the squared distance."""
    found, squares = np.empty(len(vectors), np.int32), np.empty(len(vectors))
    for at in range(0, len(vectors), _BLOCK):
        distance = ((vectors[at : at + _BLOCK, None] - centres) ** 2).sum(2)
        found[at : at + _BLOCK] = distance.argmin(1)
        squares[at : at + _BLOCK] = distance.min(1)
    return found, squares


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _first_centres(points: DataFrame, start: np.ndarray, k: int, seed: int) -> np.ndarray:
    candidates = start[:1]

    for draw in range(DRAWS):
        known = candidates

        @F.arrow_udf("double")
        def squared_distance(vectors: pa.Array) -> pa.Array:
            return pa.array(nearest(_matrix(vectors), known)[1])

        # The smallest of these keys are a draw without repeats, in proportion to the squared distance.
        uniform = (F.pmod(F.xxhash64("id", F.lit(seed + draw)), F.lit(1 << 40)) + 1) / (1 << 40)
        far = points.select("id", "vector", squared_distance("vector").alias("square")).filter("square > 0")
        drawn = far.orderBy(-F.log(uniform) / F.col("square"), "id").limit(DRAWN_PER_CLUSTER * k).select("vector").collect()
        if drawn:
            candidates = np.unique(np.concatenate((candidates, np.array([r["vector"] for r in drawn]))), axis=0)
    candidates = np.unique(np.concatenate((candidates, start)), axis=0)

    weights = np.zeros(len(candidates))
    for r in _totals(points, candidates, candidates):
        weights[r["cluster"]] = r["n"]
    rng, chosen = np.random.default_rng(seed), [int(weights.argmax())]
    while len(chosen) < k:
        square = np.maximum(weights, 1e-9) * nearest(candidates, candidates[chosen])[1]
        chosen.append(int(rng.choice(len(candidates), p=square / square.sum())))
    return candidates[chosen]


def _totals(points: DataFrame, centres: np.ndarray, before: np.ndarray) -> list:
    """For each cluster with vectors: their number and sum, how many had another nearest centre ``before``, and the farthest one."""
    width = centres.shape[1]

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, moved = np.zeros(len(centres), np.int64), np.zeros(len(centres), np.int64)
        sums, far, farthest = np.zeros(centres.shape), np.full(len(centres), -1.0), np.zeros(centres.shape)
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch.column(0))
            cluster, square = nearest(x, centres)
            n += np.bincount(cluster, minlength=len(centres))
            moved += np.bincount(cluster[cluster != nearest(x, before)[0]], minlength=len(centres)) if before is not centres else 0
            np.add.at(sums, cluster, x)
            order = np.argsort(square, kind="stable")  # the last one written to a cluster's place is its farthest
            last = np.full(len(centres), -1)
            last[cluster[order]] = order
            own = np.flatnonzero(last >= 0)
            own = own[square[last[own]] > far[own]]
            far[own], farthest[own] = square[last[own]], x[last[own]]
        own = np.flatnonzero(n)
        rows = [
            {"cluster": int(j), "n": int(n[j]), "moved": int(moved[j]), "sums": sums[j], "far": {"square": far[j], "vector": farthest[j]}} for j in own
        ]
        vector = pa.list_(pa.float64())
        far_type = pa.struct([("square", pa.float64()), ("vector", vector)])
        schema = pa.schema([("cluster", pa.int32()), ("n", pa.int64()), ("moved", pa.int64()), ("sums", vector), ("far", far_type)])
        yield pa.RecordBatch.from_pylist(rows, schema)

    parts = points.select("vector").mapInArrow(
        sum_up, "cluster int, n bigint, moved bigint, sums array<double>, far struct<square:double,vector:array<double>>"
    )
    total = F.array(*(F.sum(F.col("sums")[i]) for i in range(width)))
    return parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.sum("moved").alias("moved"), total.alias("sums"), F.max("far").alias("far")).collect()


def k_means(points: DataFrame, k: int, may_move: float = 0.005, seed: int = 17) -> DataFrame:
    """``(id, cluster, distance)`` for every row of ``points (id, vector)``, with the distance from the cluster's mean.

    There are ``k`` clusters, or as many as there are different vectors, and
    none is empty. Rounds go on until at most ``may_move`` of the rows lie
    nearer to another cluster's mean than to their own. Vectors have equal
    lengths and no nulls.
    """
    if k < 1:
        raise ValueError("k must be positive")
    start = np.array([r["vector"] for r in points.select("vector").distinct().limit(k + 1).collect()])
    if not len(start):
        return points.select("id", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"))
    if len(start) <= k:
        before = centres = start
    else:
        before = centres = _first_centres(points, start, k, seed)
        settled = False
        while True:
            totals = _totals(points, centres, before)
            if settled and sum(r["moved"] for r in totals) <= may_move * sum(r["n"] for r in totals):
                break
            means, settled = centres.copy(), len(totals) == k
            for r in totals:
                means[r["cluster"]] = np.array(r["sums"]) / r["n"]
            empty = sorted(set(range(k)) - {r["cluster"] for r in totals})
            for j, r in zip(empty, sorted(totals, key=lambda r: (-r["far"]["square"], r["cluster"]))):
                means[j] = r["far"]["vector"]
            before, centres = centres, means

    @F.arrow_udf("struct<cluster:int,distance:double>")
    def assigned(vectors: pa.Array) -> pa.Array:
        x = _matrix(vectors)
        cluster = nearest(x, before)[0]
        distance = np.sqrt(((x - centres[cluster]) ** 2).sum(1))
        return pa.StructArray.from_arrays([pa.array(cluster), pa.array(distance)], ["cluster", "distance"])

    return points.select("id", assigned("vector").alias("found")).select("id", "found.cluster", "found.distance")
