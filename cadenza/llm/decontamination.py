"""Benchmark passages in training text, found through an FM-index of each shard.

A shard is one Arrow batch of documents. Its words are numbered by the
benchmark's vocabulary; words outside it end a run, since no benchmark window
can go on there, and only runs as long as the shortest window are indexed. The
index is the Burrows-Wheeler transform of these runs in a wavelet matrix.
Every window of benchmark words is searched backwards through its ranks, all
windows at once; occurrences are located by walking back to the nearest sampled
suffix position. Overlapping occurrences merge into the spans to remove.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.shipping import ship_by_value
from cadenza.llm.tables import text_or_empty

ship_by_value(__name__)

HITS = "struct<n_words:bigint,n_hit:bigint,items:array<bigint>,spans:array<struct<start:bigint,end:bigint>>>"

#: UTF-8 bytes of word characters, letters in lower case; all others become a blank.
_WORD_BYTES = bytes(
    b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256)
)
_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


class WaveletMatrix:
    """Counts how often a symbol occurs before a position, for many symbols and positions at once."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.bits = range(max(1, int(n_symbols - 1).bit_length()) - 1, -1, -1)
        self.ones, self.zeros = [], []
        starts = np.zeros(n_symbols, np.int64)
        every = np.arange(n_symbols)
        for bit in self.bits:
            on = (symbols >> bit) & 1
            ones = np.concatenate(([0], np.cumsum(on, dtype=np.int64)))
            self.ones.append(ones)
            self.zeros.append(len(symbols) - int(ones[-1]))
            symbols = np.concatenate((symbols[on == 0], symbols[on == 1]))
            starts = self._down(len(self.ones) - 1, (every >> bit) & 1, starts)
        self.starts = starts

    def _down(self, level: int, on: np.ndarray, at: np.ndarray) -> np.ndarray:
        ones = self.ones[level][at]
        return np.where(on == 1, self.zeros[level] + ones, at - ones)

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, bit in enumerate(self.bits):
            at = self._down(level, (symbols >> bit) & 1, at)
        return at - self.starts[symbols]


def sorted_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order; each 0 is an end of its own, ordered by position."""
    n = len(symbols)
    ends = symbols == 0
    rank = symbols.astype(np.int64) + int(ends.sum())
    rank[ends] = np.arange(int(ends.sum()))
    length = 1
    while True:
        after = np.zeros(n, np.int64)
        after[: max(0, n - length)] = rank[length:] + 1
        key = rank * (int(after.max(initial=0)) + 1) + after
        order = np.argsort(key, kind="stable")
        new = np.concatenate(([0], np.cumsum(np.diff(key[order]) != 0)))
        rank = np.empty(n, np.int64)
        rank[order] = new
        if n == 0 or new[-1] == n - 1:
            return order
        length *= 2


class FMIndex:
    """Search for rows of symbols in runs of symbols, each run ended by a 0."""

    def __init__(self, symbols: np.ndarray, n_symbols: int, sample_every: int = 16):
        suffixes = sorted_suffixes(symbols)
        self.last = symbols[suffixes - 1]  # what stands before each suffix
        self.matrix = WaveletMatrix(self.last, n_symbols)
        self.first = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=n_symbols))))
        # The first symbol of a run is always sampled, so no walk leaves its run.
        sampled = (suffixes % sample_every == 0) | (self.last == 0)
        self.samples = np.where(sampled, suffixes, -1)

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(pattern, position)`` of every occurrence of the rows of ``patterns``."""
        which = np.arange(len(patterns))
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), len(self.last), np.int64)
        for column in range(patterns.shape[1] - 1, -1, -1):
            c = patterns[which, column]
            low, high = self.first[c] + self.matrix.rank(c, low), self.first[c] + self.matrix.rank(c, high)
            found = high > low
            which, low, high = which[found], low[found], high[found]
        counts = high - low
        rows = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(int(counts.sum()))
        return np.repeat(which, counts), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        position, steps = np.full(len(rows), -1, np.int64), 0
        waiting = np.arange(len(rows))
        while len(waiting):
            known = self.samples[rows]
            done = known >= 0
            position[waiting[done]] = known[done] + steps
            waiting, rows = waiting[~done], rows[~done]
            c = self.last[rows]
            rows = self.first[c] + self.matrix.rank(c, rows)
            steps += 1
        return position


#: Code points of the largest benchmark whose windows a task holds.
MAX_BENCHMARK_CHARS = 10_000_000


class Phrases:
    """All windows of the benchmark items, by their words' numbers from 1 up."""

    def __init__(self, items: Iterable[tuple[int | None, str | None]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[int]] = {}
        for item, text in items:
            words = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of((text or "").encode())]
            for at in range(max(1, len(words) - window + 1) if words else 0):
                owned = owners.setdefault(tuple(words[at : at + window]), set())
                if item is not None:
                    owned.add(item)
        self.by_length = {}
        for length in sorted({len(w) for w in owners}):
            rows = [w for w in owners if len(w) == length]
            self.by_length[length] = np.array(rows, np.int64), [sorted(owners[w]) for w in rows]
        self.shortest = min(self.by_length, default=0)


def _runs(documents: list[np.ndarray], shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The runs of known words, joined with a 0 after each; where each run starts there, and in the joined documents."""
    symbols = np.concatenate((*documents, np.zeros(1, np.int64)))
    padded = np.concatenate(([0], symbols != 0)).astype(np.int8)
    edge = np.diff(padded)
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    long = ends - starts >= shortest
    starts, lengths = starts[long], ends[long] - starts[long] + 1
    at = np.cumsum(lengths) - lengths
    return symbols[np.repeat(starts - at, lengths) + np.arange(int(lengths.sum()))], at, starts


def search_shard(texts: list[bytes], phrases: Phrases) -> list[dict]:
    """What the benchmark has in common with each document of a shard."""
    number = phrases.vocabulary.get
    documents = []
    for text in texts:
        words = words_of(text)
        # One 0 after each document keeps runs inside it.
        documents.append(np.array([*(number(w, 0) for w in words), 0], np.int64))
    sizes = np.array([len(d) for d in documents], np.int64)
    offsets = np.cumsum(sizes) - sizes
    results = [{"n_words": int(n) - 1, "n_hit": 0, "items": [], "spans": []} for n in sizes]
    if not phrases.by_length or not documents:
        return results
    symbols, run_at, run_start = _runs(documents, phrases.shortest)
    if not len(symbols):
        return results
    index = FMIndex(symbols, len(phrases.vocabulary) + 1)
    change = np.zeros(int(sizes.sum()) + 1, np.int64)
    items: dict[int, set[int]] = {}
    for length, (patterns, owners) in phrases.by_length.items():
        which, at = index.search(patterns)
        run = np.searchsorted(run_at, at, side="right") - 1
        word = run_start[run] + at - run_at[run]
        np.add.at(change, word, 1)
        np.add.at(change, word + length, -1)
        owner = np.searchsorted(offsets, word, side="right") - 1
        for doc, pattern in np.unique(np.stack((owner, which), 1), axis=0).tolist():
            items.setdefault(doc, set()).update(owners[pattern])
    hit = np.cumsum(change[:-1]) > 0
    for doc, found in items.items():
        own = hit[offsets[doc] : offsets[doc] + sizes[doc]]
        edge = np.diff(np.concatenate(([0], own, [0])).astype(np.int8))
        places = [m.span() for m in _WORD.finditer(texts[doc].decode("utf-8", "replace"))]
        spans = [
            {"start": places[a][0], "end": places[b - 1][1]}
            for a, b in zip(np.flatnonzero(edge == 1).tolist(), np.flatnonzero(edge == -1).tolist())
        ]
        results[doc] |= {"n_hit": int(own.sum()), "items": sorted(found), "spans": spans}
    return results


def benchmark_hits(benchmark: DataFrame, text: str = "text", window: int = 13) -> Column:
    """For every text: its words, hit words, the items found, and merged spans in code points.

    ``benchmark`` has ``item_id`` and ``text``. Each task holds its windows, so
    one of more than ``MAX_BENCHMARK_CHARS`` code points raises a ValueError; it
    can be searched in parts. Null and empty texts have no words; items without an id
    count as hits but are not listed, and an id given twice is one item.
    """
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    if size > MAX_BENCHMARK_CHARS:
        raise ValueError(f"the benchmark has {size} characters; search it in parts of at most {MAX_BENCHMARK_CHARS}")
    phrases = Phrases(benchmark.select("item_id", "text").toLocalIterator(), window)

    @F.arrow_udf(HITS)
    def search(texts: pa.Array) -> pa.Array:
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        kinds = [("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.int64())), ("spans", pa.list_(span))]
        return pa.array(search_shard(texts.to_pylist(), phrases), pa.struct(kinds))

    # Called nondeterministic, it is computed once however often a plan uses what it finds.
    return search.asNondeterministic()(text_or_empty(text).cast("binary"))


def is_contaminated(hits: str, one_word_in: int = 20) -> Column:
    """Whether benchmark windows cover at least one word in ``one_word_in`` of a document."""
    n_hit = F.col(f"{hits}.n_hit")
    return (n_hit > 0) & (one_word_in * n_hit >= F.col(f"{hits}.n_words"))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """``(doc_id, hits)`` for every row of ``docs``; other columns are not read."""
    return docs.select("doc_id", benchmark_hits(benchmark, "text", window).alias("hits"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """``docs`` without the contaminated ones, and without the benchmark passages in the others.

    All columns are kept; where a passage is cut out, ``text`` changes, and
    ``n_chars`` with it if there is one. Null texts stay null.
    """
    found = docs.select(F.struct("*").alias("doc"), benchmark_hits(benchmark, "text", window).alias("hits"))
    spans = F.col("hits.spans")
    starts = F.concat(F.array(F.lit(0).cast("long")), spans["end"])
    ends = F.concat(spans["start"], F.array(F.length("doc.text").cast("long")))
    parts = F.zip_with(starts, ends, lambda a, b: F.substr(F.col("doc.text"), (a + 1).cast("int"), (b - a).cast("int")))
    clean = found.filter(~is_contaminated("hits")).select(
        "doc", F.when(F.size(spans) > 0, F.array_join(parts, "")).alias("cut")
    )
    changed = {"text": F.coalesce("cut", "doc.text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.coalesce(F.length("cut").cast("long"), "doc.n_chars")
    return clean.select(*(changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))
