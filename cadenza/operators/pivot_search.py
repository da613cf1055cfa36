"""Exact nearest neighbours by Euclidean distance that leaves out most distances.

Some vectors serve as pivots, and every vector is kept in the cell of its
nearest pivot, by its distance from it. What is known of these distances bounds
how far a query's k-th neighbour can be. By the triangle inequality, cells and
rings of cells farther than this bound hold no neighbour and are never read;
the bound shrinks as neighbours are found.

Cells are cut into parts of bounded size and queries are dealt out likewise, so
a crowded cell is many small tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.shipping import ship_by_value
from cadenza.sources.sinks import layer_path, write_and_reload

ship_by_value(__name__)

#: Vectors that serve as pivots; their number decides only how much is left out.
PIVOTS = 64
POINTS_IN_PART, QUERIES_IN_PART = 20_000, 2_000
#: Rounding errors that a bound may have.
_SLACK = 1e-9


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([((b - row) ** 2).sum(1) for row in a])) if len(a) else np.empty((0, len(b)))


def scan_part(
    query: np.ndarray, to_pivot: float, bound: float, points: np.ndarray, from_pivot: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Rows of a part that may be among a query's ``k`` nearest, their distances, and how many distances were computed.

    ``from_pivot`` is sorted. The ring nearest to the query is read first.
    """
    low, high = np.searchsorted(from_pivot, (to_pivot - bound - _SLACK, to_pivot + bound + _SLACK))
    rows = np.arange(low, high)
    rows = rows[np.argsort(np.abs(from_pivot[rows] - to_pivot), kind="stable")]
    found, distances, compared = [], np.empty(0), 0
    for at in range(0, len(rows), 8 * k):
        own = rows[at : at + 8 * k]
        if np.abs(from_pivot[own[0]] - to_pivot) > bound + _SLACK:
            break
        found.append(own)
        distances = np.concatenate((distances, np.sqrt(((points[own] - query) ** 2).sum(1))))
        compared += len(own)
        if len(distances) >= k:
            bound = min(bound, float(np.partition(distances, k - 1)[k - 1]))
    near = distances <= bound + _SLACK
    return (np.concatenate(found)[near] if found else np.empty(0, np.int64)), distances[near], compared


def candidates(queries: DataFrame, points: DataFrame, k: int, folder: str, pivots: int = PIVOTS) -> DataFrame | None:
    """``(query_id, id, distance, compared)``: what is left of each part for each query; ``id`` is null where nothing is."""
    spark = points.sparkSession
    chosen = points.orderBy(F.xxhash64("id"), "id").select("vector").limit(pivots).collect()
    if not chosen:
        return None
    centres = np.unique(np.array([r["vector"] for r in chosen]), axis=0)

    @F.pandas_udf("struct<cell:int,from_pivot:double>")
    def cell_of(vectors: pd.Series) -> pd.DataFrame:
        distance = _distances(np.stack(vectors.to_list()), centres)
        return pd.DataFrame({"cell": distance.argmin(1).astype(np.int32), "from_pivot": distance.min(1)})

    held = points.select("id", "vector", cell_of("vector").alias("c")).select("id", "vector", "c.*")
    held = write_and_reload(spark, held, layer_path(folder, "pivot_search", "cells"))
    sizes, radius = np.zeros(len(centres), np.int64), np.full(len(centres), -np.inf)
    inner = np.full((len(centres), k), np.inf)  # the k smallest distances from each pivot
    nearest_first = Window.partitionBy("cell").orderBy("from_pivot", "id")
    first = held.select("cell", "from_pivot", F.row_number().over(nearest_first).alias("place")).filter(F.col("place") <= k)
    for r in held.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("from_pivot").alias("radius")).collect():
        sizes[r["cell"]], radius[r["cell"]] = r["n"], r["radius"]
    for r in first.collect():
        inner[r["cell"], r["place"] - 1] = r["from_pivot"]
    parts = -(-sizes // POINTS_IN_PART)

    @F.pandas_udf("array<struct<cell:int,part:int,to_pivot:double,bound:double>>")
    def cells_to_read(vectors: pd.Series) -> pd.Series:
        result = []
        for to_pivot in _distances(np.stack(vectors.to_list()), centres):
            # So many vectors are surely within this distance.
            reach = np.sort((to_pivot[:, None] + inner).ravel())
            bound = float(reach[k - 1])
            result.append(
                [
                    {"cell": int(c), "part": p, "to_pivot": float(to_pivot[c]), "bound": bound}
                    for c in np.flatnonzero(to_pivot - radius <= bound + _SLACK)
                    for p in range(int(parts[c]))
                ]
            )
        return pd.Series(result)

    asked = write_and_reload(spark, queries.select("id", "vector"), layer_path(folder, "pivot_search", "queries"))
    query_parts = -(-asked.count() // QUERIES_IN_PART) or 1
    query_part = F.pmod(F.xxhash64("id"), F.lit(query_parts)).cast("int")
    left = asked.select(F.col("id").alias("query_id"), "vector", query_part.alias("query_part"), F.explode(cells_to_read("vector")).alias("r"))
    part_count = F.element_at(F.array(*(F.lit(int(p)) for p in np.maximum(parts, 1))), F.col("cell") + 1)
    right = held.select("*", F.pmod(F.xxhash64("id"), part_count).cast("int").alias("part")).withColumn(
        "query_part", F.explode(F.sequence(F.lit(0), F.lit(query_parts - 1)))
    )

    def read(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        held = held.sort_values("from_pivot", kind="stable")
        ids, from_pivot = held["id"].to_numpy(), held["from_pivot"].to_numpy()
        vectors = np.stack(held["vector"].to_list()) if len(held) else np.empty((0, 1))
        found: list[tuple] = []
        for q in asked.itertuples(index=False):
            rows, distances, compared = scan_part(np.asarray(q.vector), q.to_pivot, q.bound, vectors, from_pivot, k)
            found += [(q.query_id, i, d, 0) for i, d in zip(ids[rows], distances)] + [(q.query_id, None, None, compared)]
        return pd.DataFrame(found, columns=["query_id", "id", "distance", "compared"])

    kind = queries.schema["id"].dataType.simpleString()
    keys = ["cell", "part", "query_part"]
    return (
        left.select("query_id", "vector", "query_part", "r.*")
        .groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInPandas(read, f"query_id {kind}, id {kind}, distance double, compared bigint")
    )


def nearest_by_pivots(queries: DataFrame, points: DataFrame, k: int, folder: str, pivots: int = PIVOTS) -> DataFrame:
    """``(query_id, rank, id, distance)``: the exact ``k`` nearest of ``points`` for each of ``queries``, ties to the smaller id.

    Both have ``id`` and ``vector``, of equal lengths and without nulls. A query
    gets all points if there are fewer than ``k``, and none if there are none.
    """
    found = candidates(queries, points, k, folder, pivots)
    if found is None:
        kind = queries.schema["id"].dataType.simpleString()
        return queries.sparkSession.createDataFrame([], f"query_id {kind}, rank int, id {kind}, distance double")
    order = Window.partitionBy("query_id").orderBy("distance", "id")
    ranked = found.filter("id is not null").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "id", "distance")
