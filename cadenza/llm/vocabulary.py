"""Public byte-level vocabularies, given as the content of their ``.tiktoken`` rank files."""

from __future__ import annotations

import base64
import re

import numpy as np

from cadenza.functions.shipping import ship_by_value

ship_by_value(__name__)

#: The split rule and the end-of-text mark that belong to these vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: Runs of white space too long for the split rule, which steps back from their end.
_LONG_BLANK = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{500000,}")


def byte_level_encoding(ranks: bytes, split: str = SPLIT):
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("byte_level", pat_str=split, mergeable_ranks=merges, special_tokens={END_OF_TEXT: len(merges)})


class TextEncoder:
    """Token ids of whole texts, however long their white space is; without ``special``, an end-of-text mark is plain text."""

    def __init__(self, ranks: bytes, special: bool = True):
        self.ranks, self.special = ranks, {END_OF_TEXT} if special else set()
        self.encoding = byte_level_encoding(ranks)

    def __call__(self, text: str) -> np.ndarray:
        parts, at = [], 0
        for m in _LONG_BLANK.finditer(text):
            # Before more text, the split rule leaves the last blank to what follows.
            ends = m.end() == len(text) or bool(self.special) and text.startswith(END_OF_TEXT, m.end())
            end = m.end() if ends else m.end() - 1
            unsplit = byte_level_encoding(self.ranks, "(?s:.+)")
            parts += self._ids(text[at : m.start()]), unsplit.encode_to_numpy(text[m.start() : end])
            at = end
        parts.append(self._ids(text[at:]))
        return np.concatenate(parts) if len(parts) > 1 else parts[0]

    def _ids(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special=self.special, disallowed_special=())
