"""Token ids and character offsets of whole texts, for tokenizers that never join words across white space."""

from __future__ import annotations

import os
import re
import unicodedata
from array import array
from collections.abc import Callable
from functools import cache
from itertools import accumulate

import numpy as np

# Unicode white space.
_WHITE = "\t-\r" + "".join(map(chr, (0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
# A run of white space with the word after it. No token of the vocabularies for
# which this module is meant reaches from a word into the white space after it,
# so each such chunk has the same tokens in any text.
CHUNK = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")
# Where white space has no tokens, words fall apart further: letters with an
# apostrophe before them, digits, and all else.
WORD_PART = re.compile(rf"'?[^\W\d_]+|\d+|(?:[^\w{_WHITE}]|_)+")


class _Remembered(dict):
    """What ``encode`` made of each key; starts anew when it holds ``most`` keys."""

    def __init__(self, encode: Callable, most: int):
        self.encode, self.most = encode, most

    def __missing__(self, key: str):
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.encode(key)
        return value


class TextEncoder:
    """Encodes texts piece by piece and remembers pieces, of which few differ.

    ``remember`` bounds how many are held in memory. It changes only speed,
    never a token.
    """

    def __init__(self, tokenizer_file: str, remember: int = 800_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.known_ids = _Remembered(self._ids, remember)
        self.known_spans = _Remembered(self._spans, remember)
        self.drops_white_space = self._ids(" \n a") == self._ids("a")
        self.ignores_case = self._ids("A") == self._ids("a")

    def _ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _spans(self, text: str) -> bytes:
        offsets = self.tokenizer.encode(text, add_special_tokens=False).offsets
        return array("i", [x for span in offsets for x in span]).tobytes()

    def ids(self, text: str) -> bytes:
        """The text's token ids as little-endian unsigned 32-bit integers."""
        chunks = CHUNK
        # Not to be cut: marks that would merge with the letter before them, the dotted I,
        # whose lower case has such a mark, and the names of special tokens.
        if (self.drops_white_space and "<|" not in text and "\u0130" not in text
                and unicodedata.is_normalized("NFC", text)):
            chunks = WORD_PART
            if self.ignores_case and "\u03a3" not in text:  # a capital sigma's lower case depends on its place
                text = text.lower()
        return b"".join(map(self.known_ids.__getitem__, chunks.findall(text)))

    def spans(self, text: str) -> np.ndarray:
        """Start and end character of every token, one row per token."""
        chunks = CHUNK.findall(text)
        known = list(map(self.known_spans.__getitem__, chunks))
        spans = np.frombuffer(b"".join(known), np.int32).reshape(-1, 2).astype(np.int64)
        starts = np.fromiter(accumulate(map(len, chunks), initial=0), np.int64, len(chunks) + 1)[:-1]
        return spans + np.repeat(starts, [len(k) // 8 for k in known])[:, None]


@cache
def shared_encoder(tokenizer_file: str) -> TextEncoder:
    """This process's encoder for a tokenizer; a worker's next task finds what earlier ones have learned."""
    return TextEncoder(tokenizer_file)
