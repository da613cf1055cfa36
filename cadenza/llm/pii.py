"""Personal data, also when it is disguised, at its place in the source text.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
plain patterns. To find disguised ones, a chain of rewriting steps undoes
look-alike characters, spelled-out digits and "at"/"dot" disguises. Every step
remembers which piece of its input each piece of its output came from, so what
the same patterns find in the rewritten text is mapped back, step by step, to
the characters of the source.
"""

from __future__ import annotations

import re
import string
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, repeat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.shipping import ship_by_value
from cadenza.llm.spans import SPANS, Reach, Span, as_arrow
from cadenza.llm.tables import text_or_empty

ship_by_value(__name__)

#: In the order in which spans that start together are listed.
KINDS = ("email", "ip", "card", "phone")

# These patterns never try a run of characters again from its middle, so very long runs take linear time.
_MAILBOX = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_DIGITS = re.compile(r"[0-9]+")
_NO_DIGIT = re.compile(r"[^0-9]")

#: Cyrillic and Greek letters that look like Latin ones.
_LOOKALIKES = dict(zip("АВЕЗКМНОРСТХавеорсухіјѕԁΑΒΕΖΗΙΚΜΝΟΡΤΥΧοα", "ABE3KMHOPCTXaBeopcyxijsdABEZHIKMNOPTYXoa"))
_INVISIBLE = "­​‌‍⁠﻿"

_DIGIT_WORDS = {
    "zero": "0", "one": "1", "two": "2", "three": "3", "four": "4",
    "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
    "null": "0", "eins": "1", "zwei": "2", "drei": "3", "vier": "4",
    "fünf": "5", "sechs": "6", "sieben": "7", "acht": "8", "neun": "9",
    "zéro": "0", "un": "1", "deux": "2", "trois": "3", "quatre": "4",
    "cinq": "5", "sept": "7", "huit": "8", "neuf": "9",
    "cero": "0", "uno": "1", "dos": "2", "tres": "3", "cuatro": "4",
    "cinco": "5", "seis": "6", "siete": "7", "ocho": "8", "nueve": "9",
}
_WORD = "(?:" + "|".join(sorted(_DIGIT_WORDS, key=len, reverse=True)) + "|[0-9])"
#: A row of digits, spelled or not, with an optional plus sign.
_SPELLED = re.compile(rf"(?i)(?<!\w)(?:(?:plus|\+)[\s,.-]*)?{_WORD}(?:[\s,.-]+{_WORD}){{6,}}(?!\w)")
#: Kinds of words for ``_has_spelled_digits``: 1 for a digit, 2 for a spelled one, 3 for a longer part of an IP address.
_SPOKEN = {f"{n:0{size}}": 3 for size in (2, 3) for n in range(10**size)} | dict.fromkeys("0123456789", 1) | dict.fromkeys(_DIGIT_WORDS, 2)
_SPOKEN_ROW = re.compile(rb"[\x01\x02]{7}|(?=[\x01-\x03]{4})[\x01\x03]{0,3}\x02")
_BETWEEN_DIGITS = ("dot", *",.-+()[]{}<>")
_SPELLED_PART = re.compile(r"(?i)plus|\+|[^\W\d_]+|[0-9]")

_AT = r"(?:\s*+[\[({<]\s*+(?:at|@)\s*+[\])}>]\s*+|\s++at\s++)"
_DOT = r"(?:\s*+[\[({<]\s*+(?:dot|\.)\s*+[\])}>]\s*+|\s++dot\s++)"
_LABEL = r"[A-Za-z0-9-]++"
#: A dotted name and, if an address goes on from it, the rest of an address in which the at sign, a dot or both are
#: disguised; a bare " at " needs a disguised dot after it. Names that lead nowhere are matched too, and so passed once.
_ADDRESS = re.compile(
    rf"(?i)[A-Za-z0-9_%+-]++(?:(?:\.|{_DOT})[A-Za-z0-9_%+-]++)*+"
    rf"(?P<rest>(?:{_AT}|\s*+@\s*+){_LABEL}(?:\.{_LABEL})*+{_DOT}{_LABEL}(?:(?:\.|{_DOT}){_LABEL})*"
    rf"|\s*+[\[({{<]\s*+(?:at|@)\s*+[\])}}>]\s*+{_LABEL}(?:\.{_LABEL})+)?"
)
#: Four groups of up to three digits, spelled or not, with plain or disguised dots between them. The last group ends with its line.
_GROUP = rf"(?:[0-9]{{1,3}}|{_WORD}(?:[\s-]++{_WORD}){{0,2}})"
_LAST_GROUP = rf"(?:[0-9]{{1,3}}|{_WORD}(?:[^\S\r\n]++{_WORD}){{0,2}})"
_SPELLED_IP = re.compile(rf"(?i)(?<!\w){_GROUP}(?:(?:\.|{_DOT}){_GROUP}){{2}}(?:\.|{_DOT}){_LAST_GROUP}(?!\w)")
_SPELLED_GROUP = re.compile(rf"(?i){_WORD}(?:[\s-]++{_WORD})*")
_DISGUISED_IP = re.compile(rf"(?i)(?<![0-9])[0-9]{{1,3}}(?:(?:\.|{_DOT})[0-9]{{1,3}}){{3}}(?![0-9])")
_DISGUISE = re.compile(r"(?i)[\[({<]\s*+(?:at|@|dot|\.)\s*+[\])}>]|\sdot\s")
_AT_OR_DOT = re.compile(rf"(?i)(?<!\s)(?:{_AT}|{_DOT}|\s*+@\s*+)")


def _plain_characters() -> dict[str, str]:
    """Characters that stand for one ASCII character: compatibility forms, look-alikes, and invisible ones."""
    table = {}
    for block in ((0x2000, 0x2500), (0xFE50, 0x10000), (0x1D400, 0x1D800)):
        for code in range(*block):
            plain = unicodedata.normalize("NFKC", chr(code))
            if len(plain) == 1 and "!" <= plain <= "~":
                table[chr(code)] = plain
    return table | _LOOKALIKES | dict.fromkeys(_INVISIBLE, "")


class Rewritten:
    """A text after one step, with where each of its pieces came from."""

    def __init__(self, source: str, matches: Iterable[re.Match], replace: Callable[[re.Match], str]):
        self.starts, self.pieces, out, at, length = [], [], [], 0, 0
        for m in matches:
            for piece, start, end, kept in ((source[at : m.start()], at, m.start(), True), (replace(m), *m.span(), False)):
                if piece:
                    self.starts.append(length)
                    self.pieces.append((start, end, kept))
                    out.append(piece)
                    length += len(piece)
            at = m.end()
        self.changed = at > 0
        self.starts.append(length)
        self.pieces.append((at, len(source), True))
        self.text = "".join((*out, source[at:]))

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """The smallest span of the source that holds all that became ``text[start:end]``."""
        first, last = bisect_right(self.starts, start) - 1, bisect_right(self.starts, end - 1) - 1
        a, _, kept = self.pieces[first]
        begin = a + start - self.starts[first] if kept else a
        a, b, kept = self.pieces[last]
        return begin, a + end - self.starts[last] if kept else b


class Deobfuscator:
    """The chain of steps; a step whose disguise does not occur is left out."""

    def __init__(self) -> None:
        self.plain = _plain_characters()

    def steps(self, text: str) -> list[Rewritten]:
        done = []

        def step(matches: Iterable[re.Match], replace: Callable[[re.Match], str]) -> None:
            nonlocal text
            made = Rewritten(text, matches, replace)
            if made.changed:
                done.append(made)
                text = made.text

        if not text.isascii() and (odd := self.plain.keys() & set(text)):
            step(re.finditer("[" + re.escape("".join(odd)) + "]", text), lambda m: self.plain[m[0]])
        if _has_spelled_digits(text):
            # The dots stay as they are until addresses with an at sign, which may need them, are done.
            addresses = [m.span() for m in _SPELLED_IP.finditer(text)]
            step(chain.from_iterable(_SPELLED_GROUP.finditer(text, *span) for span in addresses), _digits)
            step(_SPELLED.finditer(text), _digits)
        if _DISGUISE.search(text):
            # Only the separators of each address are rewritten, so its other characters keep their exact places.
            addresses = [m.span() for m in _ADDRESS.finditer(text) if m["rest"]]
            signs = chain.from_iterable(_AT_OR_DOT.finditer(text, *span) for span in addresses)
            step(signs, lambda m: "@" if "at" in m[0].lower() or "@" in m[0] else ".")
            step((m for m in _DISGUISED_IP.finditer(text) if not _IP.fullmatch(m[0])), lambda m: ".".join(_DIGITS.findall(m[0])))
        return done


def _has_spelled_digits(text: str) -> bool:
    """Whether seven single digits, or four parts of an IP address with a spelled one, follow one another.

    That costs far less to see than to match.
    """
    text = text.lower()
    for mark in _BETWEEN_DIGITS:
        text = text.replace(mark, " ")
    return _SPOKEN_ROW.search(bytes(map(_SPOKEN.get, text.split(), repeat(0)))) is not None


def _digits(m: re.Match) -> str:
    parts = (p.lower() for p in _SPELLED_PART.findall(m[0]))
    return "".join("+" if p in ("plus", "+") else _DIGIT_WORDS.get(p, p) for p in parts)


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def email_addresses(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of a mailbox, an at sign and a domain of two or more labels."""
    start, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        mailbox = start + len(text[start:at].rstrip(_MAILBOX))
        start = at + 1
        if domain and mailbox < at:
            start = domain.end()
            yield mailbox, start
        at = text.find("@", start)


def is_ip_part(digits: str) -> bool:
    value = digits.lstrip("0")
    return len(value) <= 3 and int(value or 0) <= 255


def plain_identifiers(text: str) -> list[tuple[str, int, int]]:
    """What the plain patterns find: leftmost matches of each kind, of which those that fail a check are dropped."""
    found = [("email", *span) for span in email_addresses(text)]
    if _DIGIT.search(text):
        found += [("ip", *m.span()) for m in _IP.finditer(text) if all(map(is_ip_part, m[0].split(".")))]
        for m in _CARD.finditer(text):
            digits = _NO_DIGIT.sub("", m[0])
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *m.span()))
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_NO_DIGIT.sub("", m[0])) <= 15]
    return found


def identifiers_in(text: str, deobfuscator: Deobfuscator) -> list[Span]:
    """All personal data of one text, by start and then kind."""
    found = {Span(*x, True) for x in plain_identifiers(text)}
    steps = deobfuscator.steps(text)
    if steps:
        base = {kind: Reach(s for s in found if s.kind == kind) for kind in KINDS}
        for kind, start, end in plain_identifiers(steps[-1].text):
            for made in reversed(steps):
                start, end = made.source_span(start, end)
            if not base[kind].covers(start, end):
                found.add(Span(kind, start, end, False))
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, spans)`` for every row of ``docs``, whole texts searched.

    Null and empty texts have no spans; ids are passed on as they are, null or
    repeated; other columns are not read.
    """

    @F.arrow_udf(SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        deobfuscator = Deobfuscator()
        return as_arrow([identifiers_in(t.as_py(), deobfuscator) for t in texts])

    return docs.select("doc_id", scan(text_or_empty()).alias("spans"))
