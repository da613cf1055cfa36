"""Approximate nearest neighbours by cosine, with an adaptive scan of dimensions.

Vectors are put on unit length and rotated at random, so that any few of their
dimensions are a fair sample of all. They are kept in lists around centroids,
and each query probes the lists nearest to it. Within a list, vectors lie in
blocks of columns. After each block a test compares the distance so far, scaled
up to all dimensions, with the distance of the query's k-th best candidate: a
candidate that is farther by more than chance allows is given up, and only the
rest are read on. What remains is measured exactly on the original vectors.

Lists are cut into parts of bounded size, and so are the queries that probe
them, so a list that holds a third of all vectors is many small tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.shipping import ship_by_value
from cadenza.llm.tables import stored

ship_by_value(__name__)

#: Vectors the centroids are fitted on; every vector is in a list.
SAMPLE = 16_384
LISTS = 64
COLUMNS = 16
#: Spread the test allows the scaled distance; at this value it hardly ever gives up a true neighbour.
SLACK = 2.1
VECTORS_IN_PART = 8_192
QUERIES_IN_PART = 16_384


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components and is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def rotation(dimensions: int, seed: int = 5) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(dimensions, dimensions)))[0]


def unit(vectors: np.ndarray) -> np.ndarray:
    # Scaling by the largest component first keeps squares of extreme values finite.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_centroids(sample: np.ndarray, lists: int, rounds: int = 12, seed: int = 3) -> np.ndarray:
    """Spherical k-means; a centroid that loses all its vectors stays where it is."""
    centroids = sample[np.random.default_rng(seed).permutation(len(sample))[:lists]].copy()
    for _ in range(rounds):
        nearest = (sample @ centroids.T).argmax(1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(size > 1e-12, sums / np.maximum(size, 1e-12), centroids)
    return centroids


def scan(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs ``(query, vector)`` of row numbers that survive the test: for each query its ``k`` nearest, and few others.

    ``queries`` and ``vectors`` are rotated unit vectors; ``own`` and ``ids``
    are their ids, as no vector is its own neighbour.
    """
    dimensions = vectors.shape[1]
    found_query, found_vector = [], []
    blocks = [np.ascontiguousarray(vectors[:, a : a + COLUMNS]) for a in range(0, dimensions, COLUMNS)]
    squares = [(b * b).sum(1) for b in blocks]
    # The first vectors give each query a bound to test against.
    first = min(len(vectors), 32 * k)
    distance = 2 - 2 * queries @ vectors[:first].T
    distance[own[:, None] == ids[None, :first]] = np.inf
    bound = np.partition(distance, k - 1, axis=1)[:, k - 1] if first > k else np.full(len(queries), np.inf)
    for q in range(len(queries)):
        left, so_far = None, 0.0
        for number, (block, square) in enumerate(zip(blocks, squares)):
            part = queries[q, number * COLUMNS : (number + 1) * COLUMNS]
            if left is None:
                so_far = square - 2 * (block @ part) + part @ part
                left = np.arange(len(vectors))
            else:
                so_far = so_far + square[left] - 2 * (block[left] @ part) + part @ part
            seen = min(dimensions, (number + 1) * COLUMNS)
            slack = (1 + SLACK / np.sqrt(seen)) ** 2 if seen < dimensions else 1.0
            near = so_far <= bound[q] * slack * seen / dimensions + 1e-9
            left, so_far = left[near], so_far[near]
        if len(left) > k + 1:
            # Ties at the k-th place stay, and so does the query itself, which is left out later.
            left = left[so_far <= np.partition(so_far, k)[k] + 1e-9]
        found_query.append(np.full(len(left), q))
        found_vector.append(left)
    return np.concatenate(found_query), np.concatenate(found_vector)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, folder: str, k: int = 5, lists: int = LISTS, share_probed: float = 0.75
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: up to ``k`` nearest other vectors of each query by cosine.

    Both tables have ``vec_id`` and ``embedding``. Vectors that are null, zero,
    or hold a null or a value that is not finite take no part, nor do those of
    another length than most, or rows without an id. Ties go to the smaller id;
    an id given twice counts as one vector. Each query probes ``share_probed``
    of the lists, and more where these hold too few vectors, so it gets ``k``
    neighbours whenever there are as many.
    """
    given = vectors.select("vec_id", "embedding").filter(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    size = given.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if size is None:
        return given.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    dimensions = size["n"]
    alike = F.size("embedding") == dimensions
    # Of equal vectors only the k + 1 smallest ids can be anyone's neighbours.
    smallest = Window.partitionBy("embedding").orderBy("vec_id")
    given = given.filter(alike).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    turned = rotation(dimensions)
    sample = given.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toPandas()["embedding"]
    sample = unit(np.stack(sample.to_list()).astype(np.float64)) @ turned
    centroids = fit_centroids(sample, max(1, min(lists, len(sample) // 32)))
    probed = max(1, round(share_probed * len(centroids)))

    @F.pandas_udf("int")
    def nearest_list(embeddings: pd.Series) -> pd.Series:
        rotated = unit(np.stack(embeddings.to_list()).astype(np.float64)) @ turned
        return pd.Series((rotated @ centroids.T).argmax(1).astype(np.int32))

    listed = stored(
        given.withColumn("copy", F.row_number().over(smallest))
        .filter(F.col("copy") <= k + 1)
        .select("vec_id", "embedding", nearest_list("embedding").alias("list")),
        folder,
        "lists",
    )
    counts = np.zeros(len(centroids), np.int64)
    for row in listed.groupBy("list").count().collect():  # one row for each list
        counts[row["list"]] = row["count"]

    @F.pandas_udf("array<int>")
    def probes(embeddings: pd.Series) -> pd.Series:
        rotated = unit(np.stack(embeddings.to_list()).astype(np.float64)) @ turned
        order = np.argsort(-(rotated @ centroids.T), axis=1, kind="stable")
        enough = (np.cumsum(counts[order], axis=1) <= k).sum(1) + 1
        return pd.Series([row[: max(probed, n)].astype(np.int32) for row, n in zip(order, enough)])

    asked = (
        queries.select("vec_id", "embedding")
        .filter(F.col("vec_id").isNotNull() & usable(F.col("embedding")) & alike)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    asked = stored(asked.select(F.col("vec_id").alias("query_id"), "embedding", probes("embedding").alias("probes")), folder, "queries")
    query_parts = -(-asked.count() // QUERIES_IN_PART) or 1
    vector_parts = F.element_at(F.array(*(F.lit(int(-(-c // VECTORS_IN_PART) or 1)) for c in counts)), F.col("list") + 1)

    left = asked.select("query_id", "embedding", F.explode("probes").alias("list")).select(
        "query_id",
        "embedding",
        "list",
        F.pmod(F.xxhash64("query_id"), F.lit(query_parts)).cast("int").alias("query_part"),
        F.explode(F.sequence(F.lit(0), vector_parts - 1)).alias("part"),
    )
    right = listed.select(
        "vec_id",
        "embedding",
        "list",
        F.pmod(F.xxhash64("vec_id"), vector_parts).cast("int").alias("part"),
        F.explode(F.sequence(F.lit(0), F.lit(query_parts - 1))).alias("query_part"),
    )

    def probe(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(held):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        a = np.stack(asked["embedding"].to_list()).astype(np.float64)
        b = np.stack(held["embedding"].to_list()).astype(np.float64)
        own, ids = asked["query_id"].to_numpy(), held["vec_id"].to_numpy()
        ua, ub = unit(a), unit(b)
        q, v = scan(ua @ turned, own, ub @ turned, ids, k)
        q, v = q[own[q] != ids[v]], v[own[q] != ids[v]]
        return pd.DataFrame({"query_id": own[q], "vec_id": ids[v], "score": np.einsum("ij,ij->i", ua[q], ub[v])})

    keys = ["list", "part", "query_part"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(probe, "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
