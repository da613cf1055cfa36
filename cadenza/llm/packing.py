"""Packing documents into training sequences by vector best-fit.

A document's token ids, ended by an end mark, are one piece if they fit into a
sequence; only longer documents are cut, and then the first piece takes what is
over a whole number of full pieces. A sequence has three capacities: tokens,
documents, and attention cost (the sum of squared piece lengths). Pieces are
placed from the longest to the shortest; each goes where, under every
constraint, the weighted norm of the capacities left over is smallest.

Pieces are packed in lots of bounded size, dealt out evenly by a hash, so that
every lot has the same mix of lengths and no task grows with the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.shipping import ship_by_value
from cadenza.llm.tables import stored, text_or_empty
from cadenza.llm.vocabulary import TextEncoder

ship_by_value(__name__)

#: Pieces in one lot, on average.
LOT = 100_000


def token_pieces(docs: DataFrame, ranks: bytes, end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """``(doc_id, piece, start, length, ids)``: every document's tokens in pieces of at most ``capacity``.

    ``ranks`` is the content of a ``.tiktoken`` vocabulary file. ``ids`` holds 32-bit
    little-endian token ids. Null and empty texts are one piece with the end
    mark alone.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = TextEncoder(ranks)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part, rows = batch.slice(at, 500), []
                for i, text in enumerate(part.column(1).to_pylist()):
                    ids = encode(text).astype("<u4").tobytes() + end
                    n = len(ids) // 4
                    start, stop, piece = 0, n % capacity or capacity, 0
                    while start < n:
                        rows.append((i, piece, start, stop - start, ids[4 * start : 4 * stop]))
                        start, stop, piece = stop, stop + capacity, piece + 1
                of, *columns = zip(*rows)
                kinds = (pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(of)), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        cut, f"doc_id {kind}, piece int, start bigint, length bigint, ids binary"
    )


def best_fit(
    lengths: np.ndarray, capacity: int, max_documents: int, max_attention: int, weights: tuple[float, float, float]
) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the place in it of each piece.

    Open sequences are kept by the tokens they have left, the last one used
    first; for each piece the first of every such stack is compared.
    """
    n = len(lengths)
    sequence, place = np.empty(n, np.int64), np.zeros(n, np.int64)
    top = np.full(capacity + 1, -1, np.int64)
    below, documents, attention = np.full(n, -1, np.int64), np.zeros(n, np.int64), np.zeros(n, np.int64)
    top_documents, top_attention = np.zeros(capacity + 1), np.zeros(capacity + 1)
    token_cost = weights[0] * (np.arange(capacity + 1) / capacity) ** 2
    made = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        left_documents = max_documents - 1 - top_documents[size:]
        left_attention = max_attention - size * size - top_attention[size:]
        norm = (
            token_cost[: capacity + 1 - size]
            + weights[1] * (left_documents / max_documents) ** 2
            + weights[2] * (left_attention / max_attention) ** 2
        )
        norm[(top[size:] < 0) | (left_documents < 0) | (left_attention < 0)] = np.inf
        best = int(norm.argmin()) if len(norm) else 0
        if len(norm) and norm[best] < np.inf:
            left = size + best
            s = int(top[left])
            top[left] = below[s]
            if below[s] >= 0:
                top_documents[left], top_attention[left] = documents[below[s]], attention[below[s]]
        else:
            s, left, made = made, capacity, made + 1
        sequence[i], place[i] = s, capacity - left
        documents[s] += 1
        attention[s] += size * size
        left -= size
        if left:
            below[s], top[left] = top[left], s
            top_documents[left], top_attention[left] = documents[s], attention[s]
    return sequence, place


def pack_pieces(
    pieces: DataFrame,
    folder: str,
    capacity: int = 1024,
    max_documents: int = 1024,
    max_attention: int = 1024 * 1024,
    weights: tuple[float, float, float] = (1.0, 0.0, 1e-6),
) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; all their columns are kept, so leave out ``ids`` if not needed.

    Sequences are filled without gaps from offset 0. The defaults let tokens
    alone decide how much fits: a full sequence can never exceed the other two.
    """
    pieces = stored(pieces, folder, "pieces")
    lots = max(1, round(pieces.count() / LOT))

    def pack(lot: pd.DataFrame) -> pd.DataFrame:
        sequence, place = best_fit(lot["length"].to_numpy(np.int64), capacity, max_documents, max_attention, weights)
        return lot.assign(sequence_id=lot["lot"].to_numpy(np.int64) * (1 << 40) + sequence, offset=place).drop(columns="lot")

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    lot = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(lots))
    return pieces.withColumn("lot", lot).groupBy("lot").applyInPandas(pack, f"{fields}, sequence_id bigint, offset bigint")
