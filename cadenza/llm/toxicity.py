"""Toxicity scores from subword embeddings.

A word is the mean of the vectors of its character groups, so an unseen
misspelling or inflection shares most of them with words the model knows. A
passage is the mean of its words, and a linear softmax on top tells toxic
passages from clean ones. Group vectors and softmax are trained together in
numpy.

Labels belong to whole documents, of which a few words may be toxic. Training
therefore runs twice: first every passage has its document's label, then of
toxic documents only the passages that the first model finds worse than clean
text stay. A document scores as its worst passage.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.shipping import ship_by_value
from cadenza.llm.tables import text_or_empty

ship_by_value(__name__)

_WORD = re.compile(r"\w+")
GROUP_SIZES = (3, 4, 5, 6)
BUCKETS = 1 << 18
DIMENSIONS = 8
PASSAGE_WORDS = 24
#: Labelled documents of each class that training reads; the model is fitted on this bounded sample.
SAMPLE_PER_CLASS = 2_500
#: Passages of these documents that training keeps, spread over all of them.
SAMPLE_PASSAGES = 150_000
#: Characters handled at once, which bounds a task's memory; a longer text is handled alone.
SLICE = 1 << 21


def word_groups(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all character groups of the framed words, and the number of each one's word; in no set order."""
    codes = np.frombuffer(("<" + "><".join(words) + ">").encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    of = np.repeat(np.arange(len(words), dtype=np.int32), np.fromiter(map(len, words), np.int64, len(words)) + 2)
    buckets, owners = [], []
    hashed = np.zeros(len(codes), np.uint64)
    for size in range(1, GROUP_SIZES[-1] + 1):
        hashed = hashed[: len(codes) - size + 1] * np.uint64(0x100000001B3) + codes[size - 1 :]
        if size in GROUP_SIZES and len(hashed):
            inside = of[: len(hashed)] == of[size - 1 :]
            mixed = hashed[inside] * np.uint64(0x9E3779B97F4A7C15)
            buckets.append(((mixed >> np.uint64(40)).astype(np.int32) % BUCKETS).astype(np.int32))
            owners.append(of[: len(hashed)][inside])
    return np.concatenate(buckets), np.concatenate(owners)


def passages(text: str) -> list[list[str]]:
    """The text's words in lower case, in passages of equal size, each word once in a passage."""
    words = _WORD.findall(text.lower())
    return [list(dict.fromkeys(words[at : at + PASSAGE_WORDS])) for at in range(0, len(words), PASSAGE_WORDS)]


@dataclass
class ToxicityModel:
    """What scoring needs: each group's share of the softmax's argument, and how a worst passage becomes a score."""

    groups: np.ndarray
    bias: float
    slope: float
    offset: float

    def arguments(self, texts: list[str]) -> np.ndarray:
        """The softmax's argument for the worst passage of each text; minus infinity without words."""
        number: dict[str, int] = {}
        spoken = [[number.setdefault(w, len(number)) for w in _WORD.findall(t.lower())] for t in texts]
        worst = np.full(len(texts), -np.inf)
        if not number:
            return worst
        buckets, word = word_groups(list(number))
        by_word = np.bincount(word, self.groups[buckets], len(number)) / np.maximum(np.bincount(word, minlength=len(number)), 1)
        words = np.fromiter(chain.from_iterable(spoken), np.int64)
        sizes = np.fromiter(map(len, spoken), np.int64, len(spoken))
        owner = np.repeat(np.arange(len(texts)), sizes)
        place = np.arange(len(words)) - (np.cumsum(sizes) - sizes)[owner]
        new = (place % PASSAGE_WORDS == 0).cumsum() - 1
        once = np.unique(new * len(number) + words)
        arguments = np.bincount(once // len(number), by_word[once % len(number)]) / PASSAGE_WORDS + self.bias
        np.maximum.at(worst, owner[place % PASSAGE_WORDS == 0], arguments)
        return worst

    def scores(self, texts: list[str]) -> np.ndarray:
        z = np.clip(self.slope * np.maximum(self.arguments(texts), -1e6) + self.offset, -50, 50)
        return 1 / (1 + np.exp(-z))


def _fit(tokens: np.ndarray, passage: np.ndarray, groups: tuple[np.ndarray, np.ndarray], toxic: np.ndarray, epochs: int, seed: int):
    """Group vectors, softmax weights and bias for passages given by their words; Adagrad over shuffled lots."""
    rng = np.random.default_rng(seed)
    buckets, word = groups
    order = np.argsort(word, kind="stable")
    buckets, n_groups = buckets[order], np.bincount(word)
    group_at = np.cumsum(n_groups) - n_groups
    token_n = np.bincount(passage, minlength=len(toxic))
    token_at = np.cumsum(token_n) - token_n
    vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights, bias = rng.normal(0, 0.1, (DIMENSIONS, 2)), np.zeros(2)
    seen, seen_weights = np.full((BUCKETS, DIMENSIONS), 1e-8, np.float32), 1e-8
    share = np.where(toxic, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (~toxic).sum())) * len(toxic)

    def spread(at: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.repeat(at - np.cumsum(n) + n, n) + np.arange(int(n.sum()))

    lots = -(-len(toxic) // min(1000, max(16, len(toxic) // 100)))
    for _ in range(epochs):
        for lot in np.array_split(rng.permutation(len(toxic)), lots):
            n = token_n[lot]
            used, local = np.unique(tokens[spread(token_at[lot], n)], return_inverse=True)
            own = buckets[spread(group_at[used], n_groups[used])]
            own_word = np.repeat(np.arange(len(used)), n_groups[used])
            owner = np.repeat(np.arange(len(lot)), n)
            per_word = n_groups[used][:, None]
            words = np.stack([np.bincount(own_word, vectors[own, d], len(used)) for d in range(DIMENSIONS)], 1) / per_word
            mean = np.stack([np.bincount(owner, words[local, d], len(lot)) for d in range(DIMENSIONS)], 1) / PASSAGE_WORDS
            z = mean @ weights + bias
            p = np.exp(z - z.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            error = (p - np.stack((~toxic[lot], toxic[lot]), 1)) * share[lot][:, None] / len(lot)
            back = error @ weights.T / PASSAGE_WORDS
            word_back = np.stack([np.bincount(local, back[owner, d], len(used)) for d in range(DIMENSIONS)], 1) / per_word
            hit, slot = np.unique(own, return_inverse=True)
            step = np.stack([np.bincount(slot, word_back[own_word, d], len(hit)) for d in range(DIMENSIONS)], 1)
            seen[hit] += step**2
            vectors[hit] -= 0.3 * step / np.sqrt(seen[hit])
            slope = mean.T @ error
            seen_weights = seen_weights + slope**2
            weights -= 0.1 * slope / np.sqrt(seen_weights)
            bias -= 0.05 * error.sum(0)
    return vectors @ (weights[:, 1] - weights[:, 0]), float(bias[1] - bias[0])


@dataclass
class LabelledPassages:
    """Passages of labelled documents, as numbers of words, so that only different words are held as text."""

    words: list[str]
    tokens: np.ndarray
    sizes: np.ndarray
    document: np.ndarray
    toxic: np.ndarray


def fit_toxicity(given: LabelledPassages, share_toxic: float, epochs: int = 4, seed: int = 7) -> ToxicityModel:
    """A model from labelled documents; a fifth of them only calibrates the score.

    ``share_toxic`` is the share of toxic documents where the model will be
    used, since the sample may have another.
    """
    toxic, document, sizes = given.toxic, given.document, given.sizes
    learned, held = np.arange(len(toxic)) % 5 != 0, np.arange(len(toxic)) % 5 == 0
    prior = float(np.log(share_toxic / (1 - share_toxic)))
    if any(toxic[part].all() or not toxic[part].any() for part in (learned, held)):
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 0.0, 0.0, prior)
    groups = word_groups(given.words)
    passage = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)

    def fit(chosen: np.ndarray, seed: int) -> tuple[np.ndarray, float, np.ndarray]:
        """The model of some passages, and what it makes of all of them."""
        number = (np.cumsum(chosen) - 1).astype(np.int32)
        own = chosen[passage]
        share, bias = _fit(given.tokens[own], number[passage[own]], groups, toxic[document[chosen]], epochs, seed)
        by_word = np.bincount(groups[1], share[groups[0]]) / np.bincount(groups[1])
        return share, bias, np.bincount(passage, by_word[given.tokens], len(sizes)) / PASSAGE_WORDS + bias

    def worst_of(arguments: np.ndarray) -> np.ndarray:
        worst = np.full(len(toxic), -np.inf)
        np.maximum.at(worst, document, arguments)
        return worst

    chosen, label = learned[document], toxic[document]
    share, bias, z = fit(chosen, seed)
    # Passages of toxic documents that look like clean text are left out of the second run.
    clean = z[chosen & ~label]
    doubtful = label & (z <= np.quantile(clean, 0.995)) & ((z < worst_of(z)[document]) | (z <= np.quantile(clean, 0.9)))
    if (chosen & label & ~doubtful).any():
        share, bias, z = fit(chosen & ~doubtful, seed + 1)
    slope, offset = _calibrated(np.maximum(worst_of(z)[held], -1e3), toxic[held])
    offset += prior - float(np.log(toxic.sum() / (~toxic).sum()))
    return ToxicityModel(share.astype(np.float32), bias, slope, offset)


def _calibrated(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through the held-out documents, smoothed so that it stays finite."""
    if y.all() or not y.any():
        return 1.0, 0.0
    middle, scale = float(np.median(x)), float(x.std()) or 1.0
    u = np.stack(((x - middle) / scale, np.ones(len(x))), 1)
    target = np.where(y, (y.sum() + 1) / (y.sum() + 2), 1 / ((~y).sum() + 2))
    w = np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(u @ w, -50, 50)))
        step = np.linalg.solve((u * (p * (1 - p))[:, None]).T @ u + 1e-3 * np.eye(2), u.T @ (p - target) + 1e-3 * w)
        w = w - np.clip(step, -2, 2)
    return float(w[0] / scale), float(w[1] - w[0] * middle / scale)


def sliced(texts: pa.Array, size: int = SLICE) -> Iterator[list[str]]:
    """The texts of a batch in groups of about ``size`` characters."""
    part, length = [], 0
    for text in texts:
        part.append(text.as_py())
        length += len(part[-1])
        if length >= size:
            yield part
            part, length = [], 0
    if part:
        yield part


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from ``docs (doc_id, text)`` and ``labels (doc_id, toxic)``; labels with a null are left out.

    A document that is labelled more than once counts once, as toxic if any of
    its labels says so. Other columns are not read.

    The sample is drawn by a hash of the id, evenly from both classes, so it is
    the same on every run. Its texts are read whole and cut into passages on
    the executors; if they are very long, passages are thinned out evenly.
    """
    known = labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max(F.col("toxic") == 1).alias("toxic"))
    by_hash = [F.xxhash64("doc_id"), F.col("doc_id")]
    sample = known.filter("toxic").orderBy(*by_hash).limit(SAMPLE_PER_CLASS).unionByName(
        known.filter("not toxic").orderBy(*by_hash).limit(SAMPLE_PER_CLASS)
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                own = [" ".join(p) for p in passages(batch.column(2)[i].as_py())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(k).take(pa.array([i] * len(own), pa.int32())) for k in (0, 1)]
                    + [pa.array(range(len(own)), pa.int32()), pa.array(own, pa.string())],
                    ["doc_id", "toxic", "place", "words"],
                )

    texts = docs.select("doc_id", text_or_empty().alias("text")).join(F.broadcast(sample), "doc_id").select("doc_id", "toxic", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = (
        texts.mapInArrow(cut, f"doc_id {kind}, toxic boolean, place int, words string")
        .orderBy(F.xxhash64("doc_id", "place"), "doc_id", "place")
        .limit(SAMPLE_PASSAGES)
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("place", "ascending")])
    )
    number: dict[str, int] = {}
    tokens, sizes = array("i"), array("i")
    for batch in rows.select(["words"]).to_batches(max_chunksize=5_000):
        for words in batch.column(0).to_pylist():
            own = [number.setdefault(w, len(number)) for w in words.split(" ")]
            tokens.extend(own)
            sizes.append(len(own))
    _, first, document = np.unique(rows["doc_id"].to_numpy(), return_index=True, return_inverse=True)
    toxic = rows["toxic"].to_numpy()[first].astype(bool)
    given = LabelledPassages(list(number), np.array(tokens, np.int32), np.array(sizes, np.int32), document.astype(np.int32), toxic)
    del rows, number, tokens
    of_class = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = (of_class.get(True, 0) + 0.01) / (sum(of_class.values()) + 1)  # without labels, texts count as clean
    return fit_toxicity(given, share)


def toxicity_score(model: ToxicityModel, text: str = "text") -> Column:
    """A score from 0 to 1 for every whole text; null and empty texts score as clean."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = [model.scores(part) for part in sliced(texts)]
        return pa.array(np.concatenate(found) if found else np.empty(0), pa.float64())

    return score(text_or_empty(text))
