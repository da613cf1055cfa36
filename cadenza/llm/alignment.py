"""Which tokens of two vocabularies stand for the same bytes.

Both vocabularies cut a text's bytes into tokens. All tokens of both are sorted
by where they start, and the farthest end so far is carried along: where a
token starts at that end or beyond, a new group begins. A group is thus the
shortest stretch that both vocabularies cut out alike, and every token of one
side is linked to every token of the other side in its group.

Over a corpus, the number of documents that link two ids says which token of
one vocabulary best stands for a token of the other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.shipping import ship_by_value
from cadenza.llm.tables import BROADCAST_ROWS, stored, text_or_empty
from cadenza.llm.toxicity import sliced
from cadenza.llm.vocabulary import TextEncoder

ship_by_value(__name__)

#: Characters of text that are aligned at once.
SLICE = 1 << 18
#: Ids of both vocabularies stay below this.
_IDS = 1 << 20


class ByteLevelTokens:
    """Tokens of a byte-level vocabulary, given as the content of its ``.tiktoken`` file; special tokens are plain text."""

    def __init__(self, ranks: bytes):
        self.encoder = TextEncoder(ranks, special=False)
        self.bytes_of = [self.encoder.encoding.decode_single_token_bytes(i) for i in range(self.encoder.encoding.n_vocab)]

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        return [self.encoder(" " + text) for text in texts]


class PieceTokens:
    """Tokens of a sentence-piece model, given as the content of its file, which puts a space before each text itself."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [(self.model.id_to_piece(i), self.model.is_byte(i)) for i in range(self.model.vocab_size())]
        self.bytes_of = [bytes([int(p[3:5], 16)]) if is_byte else p.replace("▁", " ").encode() for p, is_byte in pieces]

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int64) for ids in self.model.encode(texts, num_threads=1)]


def coalesced(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group, numbered from 0, of each token of both sides, from how many bytes each token takes."""
    ends = np.concatenate((np.cumsum(a_sizes), np.cumsum(b_sizes)))
    starts = ends - np.concatenate((a_sizes, b_sizes))
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    group = np.zeros(len(order), np.int64)
    group[order[1:]] = np.cumsum(starts[order[1:]] >= reached[:-1])
    return group[: len(a_sizes)], group[len(a_sizes) :]


def linked_ids(group_a: np.ndarray, a: np.ndarray, group_b: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, ...]:
    """``(group, id, id, times)``: the different ids linked in each group, and how many of their tokens are."""
    (a_keys, a_times), (b_keys, b_times) = (np.unique(g * _IDS + i, return_counts=True) for g, i in ((group_a, a), (group_b, b)))
    first = np.searchsorted(b_keys, a_keys // _IDS * _IDS)
    partners = np.searchsorted(b_keys, (a_keys // _IDS + 1) * _IDS) - first
    one = np.repeat(np.arange(len(a_keys)), partners)
    other = np.repeat(first - np.cumsum(partners) + partners, partners) + np.arange(len(one))
    return a_keys[one] // _IDS, a_keys[one] % _IDS, b_keys[other] % _IDS, a_times[one] * b_times[other]


class Aligner:
    def __init__(self, encode_a: Callable, encode_b: Callable):
        self.encoders = encode_a, encode_b
        self.sizes = [np.array([len(t) for t in e.bytes_of], np.int64) for e in self.encoders]
        # An id's decimal digits with the mark after it, when its group goes on on the same side and when it does not.
        self.written = [f"{i}{mark}" for e, marks in zip(self.encoders, (",|", ",;")) for mark in marks for i in range(len(e.bytes_of))]

    def __call__(self, texts: list[str]) -> pa.StructArray:
        """For each text: how many tokens and groups it has, its groups as text, and its linked ids."""
        found = [encode(texts) for encode in self.encoders]
        for i, text in enumerate(texts):
            whole = (" " + text).encode()
            if not text or any(b"".join(map(e.bytes_of.__getitem__, f[i].tolist())) != whole for e, f in zip(self.encoders, found)):
                found[0][i] = found[1][i] = np.empty(0, np.int64)
        counts = [np.array([len(ids) for ids in f], np.int64) for f in found]
        a, b = (np.concatenate(f).astype(np.int64) for f in found)
        group_a, group_b = coalesced(self.sizes[0][a], self.sizes[1][b])
        groups = int(group_a[-1]) + 1 if len(a) else 0
        document = np.zeros(groups, np.int64)
        document[group_a] = np.repeat(np.arange(len(texts)), counts[0])

        group, id_a, id_b, times = linked_ids(group_a, a, group_b, b)
        order = np.lexsort((id_b, id_a, document[group]))
        of, id_a, id_b = document[group][order], id_a[order], id_b[order]
        new = np.flatnonzero(np.diff(of, prepend=-1) | np.diff(id_a, prepend=-1) | np.diff(id_b, prepend=-1))
        times = np.add.reduceat(times[order], new) if len(new) else times
        links = pa.StructArray.from_arrays(
            [pa.array(id_a[new], pa.int32()), pa.array(id_b[new], pa.int32()), pa.array(times, pa.int64())], ["a", "b", "times"]
        )
        ends = np.searchsorted(of[new], np.arange(len(texts) + 1))
        return pa.StructArray.from_arrays(
            [
                pa.array(counts[0]),
                pa.array(counts[1]),
                pa.array(np.bincount(document, minlength=len(texts))),
                pa.array(self._listed(a, b, group_a, group_b, counts[0] + counts[1]), pa.string()),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), links),
            ],
            ["n_a", "n_b", "n_groups", "groups", "links"],
        )

    def _listed(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, sizes: np.ndarray) -> list[str]:
        n_a, n_b = (len(e.bytes_of) for e in self.encoders)
        last_a, last_b = np.diff(group_a, append=-1) != 0, np.diff(group_b, append=-1) != 0
        written = np.concatenate((a + n_a * last_a, b + 2 * n_a + n_b * last_b))
        written = written[np.argsort(np.concatenate((2 * group_a, 2 * group_b + 1)), kind="stable")].tolist()
        ends = np.cumsum(sizes).tolist()
        return ["".join(map(self.written.__getitem__, written[end - n : end]))[:-1] for end, n in zip(ends, sizes.tolist())]


def align_tokens(docs: DataFrame, make_a: Callable[[], Callable], make_b: Callable[[], Callable]) -> DataFrame:
    """``(doc_id, n_a, n_b, n_groups, groups, links)`` for every row of ``docs``; other columns are not read.

    ``make_a`` and ``make_b`` give the two sides' encoders, such as
    ``ByteLevelTokens``; they are called in each task. ``groups`` lists the ids
    as ``a1,a2|b1;a3|b2,b3``. Null and empty texts, and texts that one of the
    vocabularies does not give back byte by byte, have no tokens.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(make_a(), make_b())
        for batch in batches:
            at = 0
            for texts in sliced(batch.column(1), SLICE):
                found = aligner(texts)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), *found.flatten()], ["doc_id", *found.type.names])
                at += len(texts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        align, f"doc_id {kind}, n_a bigint, n_b bigint, n_groups bigint, groups string, links array<struct<a:int,b:int,times:bigint>>"
    )


def score_links(aligned: DataFrame, folder: str) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` and ``count_sum`` in place of ``links``.

    The count of two ids is the number of rows that link them. ``n_best``
    counts the links whose count is the highest of their first id, and
    ``count_sum`` adds up the counts of all links. Rows are told apart even if
    their ids repeat or are null.

    Up to ``BROADCAST_ROWS`` of the most frequent links are sent to every task;
    each of the others is then too rare to crowd the task that joins it.
    """
    rows = stored(aligned.withColumn("row", F.monotonically_increasing_id()), folder, "aligned")
    each = rows.select("row", F.inline("links"))
    counts = stored(each.groupBy("a", "b").agg(F.count(F.lit(1)).alias("documents")), folder, "counts")
    highest = counts.groupBy("a").agg(F.max("documents").alias("highest"))
    known = stored(counts.join(highest, "a").select("a", "b", "documents", (F.col("documents") == F.col("highest")).alias("best")), folder, "known")
    if known.count() <= BROADCAST_ROWS:
        found = each.join(F.broadcast(known), ["a", "b"])
    else:
        rarest = known.orderBy(F.desc("documents")).limit(BROADCAST_ROWS).agg(F.min("documents")).first()[0]
        frequent = F.broadcast(known.filter(F.col("documents") > rarest))
        others = each.join(frequent, ["a", "b"], "left_anti").join(known.filter(F.col("documents") <= rarest), ["a", "b"])
        found = each.join(frequent, ["a", "b"]).unionByName(others)
    sums = found.groupBy("row").agg(
        F.sum("times").alias("n_links"),
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("documents") * F.col("times")).alias("count_sum"),
    )
    return rows.drop("links").join(sums, "row", "left").drop("row").fillna(0, ["n_links", "n_best", "count_sum"])
