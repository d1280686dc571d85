"""Fast exact token ids of whole texts for ``tokenizers`` files.

A space between words always starts a new unit for the tokenizers used here,
so a text's ids are those of its space-separated words in a row. Corpora
repeat their words, hence each worker keeps the ids of the words it has seen.
"""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache

SPACE = "\t-\r \x85\xa0  -     　"
#: White space other than one space or line feed between two words.
IRREGULAR_SPACE = re.compile(f"[{SPACE}][{SPACE}]|[\t\x0b-\r\x85\xa0\u1680-\u3000]|[ \n]\\Z|\\A[ \n]")
SPACED_PIECES = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: How byte-level models write each byte as a printable character.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARS = {b: chr(b) for b in PRINTABLE} | {
    b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}
MAX_CACHED_CHARS = 48
#: Marks that may close a word and that no special token ends with.
CLOSING = ".,;:!?*$%&#)]\"'-_+=~^@`/"


class TextEncoder(dict):
    """Token ids of texts, packed as little-endian unsigned 32-bit integers.

    ``encoder.ids(text)`` equals ``tokenizer.encode(text,
    add_special_tokens=False).ids``; null and empty texts have no ids. The
    dictionary maps words to packed ids: a word stands for itself after a
    space or, where it begins with one, after a line feed. It is emptied at
    ``max_words`` entries, which bounds a worker's memory.
    """

    def __init__(self, path: str, max_words: int = 700_000):
        super().__init__()
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.max_words = max_words
        self.model = self.tokenizer.model
        self.keeps_space = self._library("a b") != self._library("a") + self._library("b")
        self.lowers = self._library("A") == self._library("a")
        self.line_feed = self._library("\n")
        self.closings = lru_cache(maxsize=10_000)(self._library)
        self.letter = lru_cache(maxsize=1_000)(self._is_letter)
        probes = [lead + w for w in ("word", "überraschung", "éàç", "thenation")
                  for lead in ({"", " "} if self.keeps_space else {""})]
        self.direct = all(self._letters(w) == self._library(w) for w in probes)

    def _library(self, text: str) -> bytes:
        return pack(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _is_letter(self, char: str) -> bool:
        """Whether a Latin character is still a letter at its end once the tokenizer has normalised it."""
        normalizer = self.tokenizer.normalizer
        return char < "ɐ" and char.isalpha() and (normalizer is None or normalizer.normalize_str(char)[-1:].isalpha())

    def _letters(self, word: str) -> bytes:
        """Ids of one word of Latin letters, straight from the merge model."""
        symbols = word.encode().decode("latin-1").translate(BYTE_CHARS)
        return pack([t.id for t in self.model.tokenize(symbols)])

    def __missing__(self, word: str) -> bytes:
        head = word.rstrip(CLOSING)
        if head != word and head and self.letter(head[-1]):
            packed = self[head] + self.closings(word[len(head):])
        else:
            follows_line = self.keeps_space and word[:1] == "\n"
            bare = word[1:] if follows_line else word
            if self.lowers:
                bare = bare.lower()
            lead = " " if self.keeps_space and not follows_line else ""
            if self.direct and bare.isalpha() and max(bare) < "ɐ":
                packed = self._letters(lead + bare)
            else:
                packed = self._library(lead + (word[1:] if follows_line else word))
            if follows_line:
                packed = self.line_feed + packed
        if len(word) <= MAX_CACHED_CHARS:
            if len(self) >= self.max_words:
                self.clear()
            self[word] = packed
        return packed

    def ids(self, text: str | None) -> bytes:
        if not text:
            return b""
        if not self.keeps_space:
            return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))
        if IRREGULAR_SPACE.search(text):
            return b"".join(
                self[p[1:]] if p[0] == " " and p[1:2] and not p[1].isspace() else self._library(p)
                for p in SPACED_PIECES.findall(text))
        first, *rest = text.replace("\n", " \n").split(" ")
        return self._library(first) + b"".join(map(self.__getitem__, rest))


def pack(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=4)
def text_encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file, loaded once per process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(path)
