"""Byte-level BPE: whole texts to token ids, and ids back to bytes.

A text is split into pre-tokens by the vocabulary's pattern. The pre-tokens of
a slice of texts are looked up together, each different one once, in two tiers.
A minimal perfect hash of the vocabulary, as many slots as tokens, answers for
those that are tokens themselves. The others start as single bytes in a linked
list, and a heap names the next pair to join: the one with the lowest rank, and
of equal ones the first.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.shipping import ship_by_value
from cadenza.llm.tables import text_or_empty
from cadenza.llm.toxicity import sliced
from cadenza.llm.vocabulary import SPLIT

ship_by_value(__name__)

#: Different pre-tokens whose joined ids a worker remembers.
REMEMBERED = 1 << 17
#: Displacements tried at once for a group of tokens that share a bucket.
_TRIES = 256


def _hashes(keys: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, keys), np.uint64, len(keys))


class PerfectHash:
    """Gives each of ``n`` different keys its own slot below ``n``.

    Keys are dealt into buckets by one part of their hash. Each bucket, the
    fullest first, takes the first displacement that sends its keys to free
    slots; a bucket of one key names its slot outright, so no slot stays free.
    """

    def __init__(self, keys: list[bytes]):
        self.n = len(keys)
        hashes = _hashes(keys)
        bucket = self._bucket(hashes)
        order = np.argsort(bucket, kind="stable")
        ends = np.cumsum(np.bincount(bucket, minlength=self.n // 2 + 1))
        members = sorted((m for m in np.split(order, ends[:-1]) if len(m)), key=len, reverse=True)
        self.displacement = np.zeros(self.n // 2 + 1, np.int64)
        taken = np.zeros(self.n, bool)
        alone = []
        for own in members:
            if len(own) == 1:
                alone.append(own[0])
                continue
            first, found = 0, None
            while found is None:
                slots = self._slot(hashes[own], np.arange(first, first + _TRIES)[:, None])
                slots_in_order = np.sort(slots, axis=1)
                fits = ~taken[slots].any(1) & (np.diff(slots_in_order, axis=1) > 0).all(1)
                found = int(fits.argmax()) if fits.any() else None
                first += _TRIES
            self.displacement[bucket[own[0]]] = first - _TRIES + found
            taken[slots[found]] = True
        self.displacement[bucket[alone]] = -1 - np.flatnonzero(~taken)

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(self.n // 2 + 1)).astype(np.int64)

    def _slot(self, hashes: np.ndarray, displacement: np.ndarray) -> np.ndarray:
        mixed = (hashes ^ displacement.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
        return ((mixed >> np.uint64(32)) % np.uint64(self.n)).astype(np.int64)

    def slots(self, keys: list[bytes]) -> np.ndarray:
        """The slot of each key; a key that was not given at the start gets some other key's slot."""
        hashes = _hashes(keys)
        displacement = self.displacement[self._bucket(hashes)]
        return np.where(displacement < 0, -1 - displacement, self._slot(hashes, np.maximum(displacement, 0)))


class ByteLevelTokenizer:
    """Encodes and decodes with ``ranks``, the content of a ``.tiktoken`` file; strings of special tokens are plain text."""

    def __init__(self, ranks: bytes, split: str = SPLIT):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        known = list(self.ranks)
        self.hash = PerfectHash(known)
        self.in_slot = np.empty(len(known), object)
        self.in_slot[self.hash.slots(known)] = known
        self.id_in_slot = np.empty(len(known), np.int64)
        self.id_in_slot[self.hash.slots(known)] = list(self.ranks.values())
        self.pattern = split
        self._prepare()

    def _prepare(self) -> None:
        self.split = regex.compile(self.pattern).findall
        self.joined = lru_cache(REMEMBERED)(self._joined)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("split", "joined")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._prepare()

    def _joined(self, piece: bytes) -> list[int]:
        """The ids of a pre-token that is no token itself."""
        rank_of, n = self.ranks.get, len(piece)
        after, before = [*range(1, n + 1), 0], list(range(-1, n))
        pairs = [(rank, at, at + 2) for at in range(n - 1) if (rank := rank_of(piece[at : at + 2])) is not None]
        heapify(pairs)
        while pairs:
            _, start, end = heappop(pairs)
            middle = after[start]
            if middle < 0 or after[middle] != end:
                continue  # one of the two has been joined to another since
            after[start], after[middle], before[end] = end, -1, start
            left, right = before[start], after[end]
            if left >= 0 and (rank := rank_of(piece[left:end])) is not None:
                heappush(pairs, (rank, left, end))
            if end < n and (rank := rank_of(piece[start:right])) is not None:
                heappush(pairs, (rank, start, right))
        ids, at = [], 0
        while at < n:
            ids.append(self.ranks[piece[at : after[at]]])
            at = after[at]
        return ids

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        found = [self.split(text) for text in texts]
        pieces = pa.array(chain.from_iterable(found), pa.large_string()).dictionary_encode()
        different = pieces.dictionary.cast(pa.large_binary()).to_pylist()
        if not different:
            return [np.empty(0, "<u4") for _ in texts]
        slots = self.hash.slots(different)
        whole = self.in_slot[slots] == np.array([*different, None], object)[:-1]
        rest = [self.joined(different[i]) for i in np.flatnonzero(~whole)]
        sizes = np.ones(len(different), np.int64)
        sizes[~whole] = [len(ids) for ids in rest]
        known = np.empty(int(sizes.sum()), "<u4")
        from_hash = np.repeat(whole, sizes)
        known[from_hash] = self.id_in_slot[slots[whole]]
        known[~from_hash] = list(chain.from_iterable(rest))
        ids, length = _gathered(known, sizes, pieces.indices.to_numpy())
        ends = np.concatenate(([0], np.cumsum(length)))[np.cumsum([len(f) for f in found])]
        return np.split(ids, ends[:-1])

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def _gathered(values: np.ndarray, sizes: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen groups of ``values``, joined, and the size of each; ``sizes`` says how ``values`` is cut into groups."""
    length = sizes[chosen]
    shift = (np.cumsum(sizes) - sizes)[chosen] - (np.cumsum(length) - length)
    return values[np.repeat(shift, length) + np.arange(int(length.sum()))], length


def encode_documents(docs: DataFrame, tokenizer: ByteLevelTokenizer) -> DataFrame:
    """``(doc_id, ids)`` for every row of ``docs``: its whole text's ids as 32-bit little-endian numbers.

    Null and empty texts have none. Other columns are not read, and repeated
    rows stay.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [own.tobytes() for part in sliced(batch.column(1)) for own in tokenizer.encode(part)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(encode, f"doc_id {kind}, ids binary")


def decoded(tokenizer: ByteLevelTokenizer, ids: str = "ids") -> Column:
    """The bytes that ``ids``, as ``encode_documents`` gives them, stand for; null stays null, and an unknown id is an error."""

    @F.arrow_udf("binary")
    def decode(column: pa.Array) -> pa.Array:
        return pa.array([None if i is None else tokenizer.decode(np.frombuffer(i, "<u4")) for i in column.to_pylist()], pa.binary())

    return decode(F.col(ids))
