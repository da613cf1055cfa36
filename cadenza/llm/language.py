"""Language identification by character language models.

Each language has an interpolated Kneser-Ney model of the letters of its words,
with up to three letters of context. Spark counts the letter groups of all
labelled text; the models are built from these counts and kept as sorted arrays
of 64-bit hashes with their probabilities. A text gets the language whose model
has the lowest cross-entropy per letter. How far the next one is behind, turned
into a probability by a calibration on labelled text, is the score; texts below
a wanted score can be rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.shipping import ship_by_value
from cadenza.llm.tables import text_or_empty

ship_by_value(__name__)

UNDETERMINED = "und"
ORDER = 4
#: Labelled texts that the calibration reads.
CALIBRATION_ROWS = 2_000
#: Characters handled at once, which bounds a task's memory; a longer text is handled alone.
SLICE = 1 << 21

_WORD = re.compile(r"[^\W\d_]+")
_DISCOUNT = 0.75
_BITS = 16


def letter_groups(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each letter of each word with the three before it, as one 64-bit number; and the number of its word.

    A group has 16 bits a letter, so it is a hash that keeps letters of the
    basic plane apart. Words are framed by blanks.
    """
    joined = "   " + "   ".join(words) + " "
    codes = np.frombuffer(joined.encode("utf-32-le", "replace"), "<u4").astype(np.uint64) & np.uint64(0xFFFF)
    groups = codes[3:].copy()
    for back in range(1, ORDER):
        groups |= codes[3 - back : len(codes) - back] << np.uint64(_BITS * back)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(sizes + 2)
    # Of the three blanks between words the first ends a word; the others only frame the next.
    at = np.repeat(ends - sizes - 2, sizes) + np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return groups[at], np.repeat(np.arange(len(words)), sizes)


class KneserNey:
    """One language's probabilities of a letter after up to three others."""

    def __init__(self, groups: np.ndarray, counts: np.ndarray):
        self.levels: list[tuple[np.ndarray, ...]] = []
        by_level = [(groups, counts.astype(np.float64))]
        for order in range(ORDER - 1, 0, -1):
            # Below the longest groups, what counts is how many different letters a group follows.
            shorter, follows = np.unique(by_level[-1][0] & np.uint64((1 << _BITS * order) - 1), return_counts=True)
            by_level.append((shorter, follows.astype(np.float64)))
        for groups, counts in reversed(by_level):
            contexts, of = np.unique(groups >> np.uint64(_BITS), return_inverse=True)
            total, kinds = np.bincount(of, counts), np.bincount(of)
            back = _DISCOUNT * kinds / total
            lower = np.exp(self._log(groups, len(self.levels)))
            known = np.log((counts - _DISCOUNT) / total[of] + back[of] * lower)
            self.levels.append((groups, known, contexts, np.log(back)))

    def _log(self, groups: np.ndarray, order: int) -> np.ndarray:
        if order == 0:
            return np.full(len(groups), -np.log(1 << _BITS))
        groups = groups & np.uint64((1 << _BITS * order) - 1 if order < ORDER else ~0 & (1 << 64) - 1)
        known, logs, contexts, back = self.levels[order - 1]
        at = np.minimum(np.searchsorted(known, groups), len(known) - 1)
        result = logs[at]
        missing = np.flatnonzero(known[at] != groups)
        if len(missing):
            context = groups[missing] >> np.uint64(_BITS)
            c = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            result[missing] = self._log(groups[missing], order - 1) + np.where(contexts[c] == context, back[c], 0.0)
        return result

    def log_probability(self, groups: np.ndarray) -> np.ndarray:
        return self._log(groups, ORDER)


class LanguageModels:
    """The models of all learned languages and the calibration of their margin."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        self.languages = sorted(counts)
        models = [KneserNey(*counts[name]) for name in self.languages]
        # Groups that any language knows are looked up once for all of them.
        self.groups = np.unique(np.concatenate([g for g, _ in counts.values()])) if counts else np.empty(0, np.uint64)
        self.logs = np.stack([m.log_probability(self.groups) for m in models], 1).astype(np.float32) if models else None
        self.models = models
        self.slope, self.offset = 1.0, 0.0

    def _of_groups(self, groups: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.groups, groups), len(self.groups) - 1)
        logs = self.logs[at]
        missing = np.flatnonzero(self.groups[at] != groups)
        if len(missing):
            logs[missing] = np.stack([m.log_probability(groups[missing]) for m in self.models], 1)
        return logs

    def margins(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The best language of each text, -1 without letters, and how many nats a letter the next is behind."""
        best, margin = np.full(len(texts), -1), np.zeros(len(texts))
        if not self.languages:
            return best, margin
        number: dict[str, int] = {}
        spoken = [[number.setdefault(w, len(number)) for w in _WORD.findall(t.lower())] for t in texts]
        if not number:
            return best, margin
        groups, word = letter_groups(list(number))
        logs = self._of_groups(groups)
        by_word = np.stack([np.bincount(word, logs[:, k]) for k in range(len(self.languages))], 1)
        letters = np.bincount(word)
        for i, words in enumerate(spoken):
            if words and any(map(str.isalpha, texts[i])):
                entropy = -by_word[words].sum(0) / letters[words].sum()
                best[i] = entropy.argmin()
                margin[i] = np.partition(entropy, 1)[1] - entropy.min() if len(entropy) > 1 else np.inf
        return best, margin

    def score(self, margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * np.minimum(margin, 50) + self.offset, -50, 50)))

    def calibrate(self, margin: np.ndarray, right: np.ndarray) -> None:
        """Fits the score to how often the best language was right, with a little doubt so that it stays finite."""
        if not len(margin):
            return
        target = np.where(right, (right.sum() + 1) / (right.sum() + 2), 1 / ((~right).sum() + 2))
        x = np.stack((np.minimum(margin, 50), np.ones(len(margin))), 1)
        w = np.array([self.slope, self.offset])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -50, 50)))
            step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * w)
            w = w - np.clip(step, -2, 2)
        self.slope, self.offset = max(0.0, float(w[0])), float(w[1])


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


def train_language_models(labelled: DataFrame) -> LanguageModels:
    """Models of every language in ``labelled (text, lang)``, from the whole of all its texts; rows with a null are left out.

    Every letter group that occurs is in its model. There are some ten thousand
    of them for an alphabetic language, and their number grows far more slowly
    than the text. The score is calibrated on a spread sample of
    ``CALIBRATION_ROWS`` of the texts.
    """
    labelled = labelled.filter("text is not null and lang is not null").select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_language: dict[str, list[int]] = {}
            for i, name in enumerate(batch.column(0).to_pylist()):
                by_language.setdefault(name, []).append(i)
            for name, rows in by_language.items():
                for texts in sliced(batch.column(1).take(pa.array(rows))):
                    number: dict[str, int] = {}
                    for text in texts:
                        for w in _WORD.findall(text.lower()):
                            number[w] = number.get(w, 0) + 1
                    if number:
                        groups, word = letter_groups(list(number))
                        kinds, of = np.unique(groups, return_inverse=True)
                        n = np.bincount(of, np.fromiter(number.values(), np.int64, len(number))[word]).astype(np.int64)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([name] * len(kinds), pa.string()), pa.array(kinds.view(np.int64)), pa.array(n)],
                            ["lang", "letters", "n"],
                        )

    counted = (
        labelled.mapInArrow(count, "lang string, letters bigint, n bigint")
        .groupBy("lang", "letters")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    counts = {}
    for name, own in counted.groupby("lang"):
        groups = own["letters"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(groups)
        counts[name] = groups[order], own["n"].to_numpy(np.int64)[order]
    models = LanguageModels(counts)
    if counts:
        # The texts with the smallest hashes, so that all sources and languages have their share, however rows are stored.
        by_hash = F.xxhash64("text")
        last = labelled.select(by_hash.alias("h")).orderBy("h").limit(CALIBRATION_ROWS).agg(F.max("h")).first()[0]
        sample = labelled.filter(by_hash <= F.lit(last)).limit(CALIBRATION_ROWS)

        @F.arrow_udf("struct<lang:string,margin:double>")
        def margins(texts: pa.Array) -> pa.Array:
            found = [x for part in sliced(texts) for x in zip(*models.margins(part))]
            rows = [{"lang": models.languages[b] if b >= 0 else None, "margin": float(m)} for b, m in found]
            return pa.array(rows, pa.struct([("lang", pa.string()), ("margin", pa.float64())]))

        seen = sample.select("lang", margins("text").alias("m")).select("lang", "m.lang", "m.margin").toPandas()
        seen.columns = ["lang", "found", "margin"]
        seen = seen[seen["found"].notna()]
        models.calibrate(seen["margin"].to_numpy(float), (seen["lang"] == seen["found"]).to_numpy(bool))
    return models


def identify_languages(docs: DataFrame, models: LanguageModels, min_score: float = 0.0) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row of ``docs``.

    Null texts, texts without letters, and those scored below ``min_score`` are
    ``und``; the first two score 0. Only the text decides; ids are passed on as
    they are and other columns are not read.
    """

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def identify(texts: pa.Array) -> pa.Array:
        rows = []
        for part in sliced(texts):
            best, margin = models.margins(part)
            for b, s in zip(best.tolist(), np.where(best < 0, 0.0, models.score(margin)).tolist()):
                rows.append({"lang_pred": models.languages[b] if b >= 0 and s >= min_score else UNDETERMINED, "score": s})
        return pa.array(rows, pa.struct([("lang_pred", pa.string()), ("score", pa.float64())]))

    return docs.select("doc_id", identify(text_or_empty()).alias("l")).select("doc_id", "l.lang_pred", "l.score")
