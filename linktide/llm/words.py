"""Vectorised tokenisation of a batch of texts into lower-case words, in any script."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache, lru_cache

import numpy as np

from linktide.llm.batches import modular_powers

LETTERS = "LM"
LETTERS_AND_DIGITS = "LMN"

# Kana and Han are written without spaces, so each of their characters counts as a word.
_UNSPACED_RANGES = (
    (0x3040, 0x3100),
    (0x3400, 0xA000),
    (0xF900, 0xFB00),
    (0x20000, 0x40000),
)
_STANDS_ALONE = 1 << 31
_HASH_BASE = 0x9E3779B3


class Words:
    """A tokenised batch of texts, where a word is a run of characters in the given Unicode ``categories``.

    ``codes`` holds the lower-cased code points of all texts, with zeros for padding and separators.
    ``starts`` holds each word's offset in ``codes``, and ``sizes`` holds the word count per text.
    """

    def __init__(self, texts: Sequence[str], categories: str = LETTERS_AND_DIGITS):
        joined = " ".join(["", *texts, ""])
        self.codes = _folding_table(categories).take(
            np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        )
        is_joinable = self.codes.view(np.int32) > 0
        is_word_start = self.codes != 0
        is_word_start[1:] &= ~(is_joinable[1:] & is_joinable[:-1])
        self.starts = np.flatnonzero(is_word_start)
        text_ends = np.cumsum([len(text) + 1 for text in texts], dtype=np.int64)
        self.sizes = np.diff(np.searchsorted(self.starts, text_ends), prepend=0)

    def hashes(self) -> np.ndarray:
        """Return a 32-bit hash of each word, with uniformly distributed high bits."""
        powers, inverses = _hash_powers(len(self.codes).bit_length())
        sums = np.add.reduceat(
            self.codes * powers[: len(self.codes)], self.starts, dtype=np.uint32
        )
        return sums * inverses[self.starts - 1]


@cache
def _folding_table(categories: str) -> np.ndarray:
    characters = map(chr, range(sys.maxunicode + 1))
    folded = (
        ord(char.lower()[0]) if unicodedata.category(char)[0] in categories else 0
        for char in characters
    )
    table = np.fromiter(folded, np.uint32)
    for start, end in _UNSPACED_RANGES:
        script_codes = table[start:end]
        script_codes[script_codes != 0] |= _STANDS_ALONE
    return table


@lru_cache(maxsize=2)
def _hash_powers(length_bits: int) -> tuple[np.ndarray, np.ndarray]:
    return modular_powers(_HASH_BASE, 1 << length_bits, np.uint32)
