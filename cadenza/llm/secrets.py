"""Secret scan: credentials by their form, and random strings by their token efficiency.

Plain patterns find assignments of a password, token or key, cloud access keys
and long hexadecimal strings. Secrets of no known form are found by how badly a
public byte-pair vocabulary fits them: ordinary words and names take few
tokens, random strings take one for every one or two characters. A run of key
characters is reported as ``random`` when it has at most ``max_ratio``
characters a token, unless it is a known digest, a UUID or a number; runs of fewer than 20 characters
are too short to tell. Words
joined by separators are measured without these, which are tokens of their own.
Ordinary words around a secret, as in a path, raise the ratio of the whole run,
so its parts are measured too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.shipping import ship_by_value
from cadenza.llm.spans import SPANS, Reach, Span, as_arrow
from cadenza.llm.tables import text_or_empty
from cadenza.llm.vocabulary import byte_level_encoding

ship_by_value(__name__)

#: In the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ASSIGN_HINTS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_RUN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")

#: Forms of digests (MD5, SHA-1, SHA-2) and identifiers, which are no secrets however random they look.
_KNOWN = re.compile(
    r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})"
    r"|(?:[0-9A-F]{32}|[0-9A-F]{40}|[0-9A-F]{56}|[0-9A-F]{64}|[0-9A-F]{96}|[0-9A-F]{128})"
    r"|(?i:[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12})"
    r"|(?:sha(?:1|256|384|512)-[A-Za-z0-9+/]+=*)"
    r"|[+/_=-]*(?:[0-9]+(?:[+/_=-]+|$))+"
)
#: Words of one case and numbers, alone or joined.
_WORDS = re.compile(r"[+/_=-]*(?:(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)(?:[+/_=-]+|$))+")
_WORD = re.compile(r"[A-Za-z]{3,}")
_STEP = re.compile(r"[^/=]+")
#: Parts of a run that can be a secret of their own, from the longest to the shortest kind.
_PARTS = (re.compile(r"[^/=]{20,}"), re.compile(r"[A-Za-z0-9]{20,}"))


class TokenRatio:
    """Characters a token under a vocabulary of ranks, read when the first string is measured."""

    def __init__(self, ranks: bytes):
        self.ranks = ranks
        self.encoding = None

    def __call__(self, *texts: str) -> float:
        if self.encoding is None:
            self.encoding = byte_level_encoding(self.ranks)
        return sum(map(len, texts)) / sum(len(self.encoding.encode_ordinary(t)) for t in texts)


def is_random(run: str, ratio: TokenRatio, max_ratio: float) -> bool:
    if ratio(run) > max_ratio:
        return False
    if not _WORDS.fullmatch(run):
        return True
    # Words in capitals take more tokens than the same words in small letters.
    words = _WORD.findall(run.lower())
    return bool(words) and ratio(*words) <= max_ratio


def random_parts(text: str, start: int, end: int, base: Reach, ratio: TokenRatio, max_ratio: float) -> Iterator[tuple[int, int]]:
    """The run from ``start`` to ``end`` if it is random, or else what is random between its ordinary words."""

    def fails(a: int, b: int) -> bool:
        return not base.overlaps(a, b) and is_random(text[a:b], ratio, max_ratio)

    def search(a: int, b: int, kinds: tuple[re.Pattern, ...]) -> Iterator[tuple[int, int]]:
        if _KNOWN.fullmatch(text, a, b):
            return
        if fails(a, b):
            yield a, b
        elif kinds:
            for m in kinds[0].finditer(text, a, b):
                yield from search(*m.span(), kinds[1:])

    steps = [m.span() for m in _STEP.finditer(text, start, end)]
    if len(steps) > 1 and not _KNOWN.fullmatch(text, start, end) and not fails(start, end):
        # A secret may hold slashes itself, so the words before and after it are taken off first.
        ordinary = [ratio(text[a:b]) > max_ratio or b - a < 3 and text[a:b].islower() for a, b in steps]
        if not all(ordinary):
            a, b = steps[ordinary.index(False)][0], steps[-1 - ordinary[::-1].index(False)][1]
            if b - a >= 20 and not _KNOWN.fullmatch(text, a, b) and fails(a, b):
                yield a, b
                return
    yield from search(start, end, _PARTS)


def secrets_in(text: str, ratio: TokenRatio, max_ratio: float) -> list[Span]:
    """All secrets of one text, by start and then kind."""
    found = []
    lower = text.lower()
    if any(hint in lower for hint in _ASSIGN_HINTS):
        found += [Span("assign", *m.span(), True) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [Span("access", *m.span(), True) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [Span("hex", *m.span(), True) for m in _HEX.finditer(text)]
    base = Reach(found)
    for m in _RUN.finditer(text):
        found += [Span("random", *part, False) for part in random_parts(text, *m.span(), base, ratio, max_ratio)]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def find_secrets(docs: DataFrame, ranks: bytes, max_ratio: float = 2.0) -> DataFrame:
    """``(doc_id, spans)`` for every row of ``docs``, whole texts searched.

    ``ranks`` is the content of a ``.tiktoken`` vocabulary file. Null and empty
    texts have no spans; ids are passed on as they are, null or repeated; other
    columns are not read.
    """

    @F.arrow_udf(SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        ratio = TokenRatio(ranks)
        return as_arrow([secrets_in(t.as_py(), ratio, max_ratio) for t in texts])

    return docs.select("doc_id", scan(text_or_empty()).alias("spans"))
