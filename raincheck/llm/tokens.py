"""Vectorised word tokenisation and normalisation for batches of texts, with Karp-Rabin hashing of word spans."""

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# The multiplier is odd, so it has an inverse modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 2**64)
# Inclusive Unicode code point ranges of scripts written without spaces between words.
_UNSPACED_SCRIPTS = np.array(
    [
        (0x0E00, 0x0EFF),  # Thai and Lao
        (0x1000, 0x109F),  # Myanmar
        (0x1780, 0x17FF),  # Khmer
        (0x3040, 0x30FF),  # Hiragana and Katakana
        (0x3400, 0x9FFF),  # Han
        (0xF900, 0xFAFF),  # Han, compatibility forms
        (0xFF66, 0xFF9F),  # Katakana, half width
        (0x20000, 0x3FFFF),  # Han, supplementary planes
    ]
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class KarpRabin:
    """Computes a position-independent hash of any slice of a sequence in constant time."""

    def __init__(self, values: np.ndarray) -> None:
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            np.full(len(values), _HASH_BASE, np.uint64).cumprod() * values,
            out=self._sums[1:],
        )
        self._shifts = np.full(len(values) + 1, _INVERSE_HASH_BASE, np.uint64).cumprod()

    def stretches(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of ``values[start:end]`` for each start and end."""
        return mix64((self._sums[ends] - self._sums[starts]) * self._shifts[starts])

    def windows(self, length: int) -> np.ndarray:
        """Return the hash of every sliding window of ``length`` values, indexed by start position."""
        return mix64(
            (self._sums[length:] - self._sums[:-length]) * self._shifts[:-length]
        )


class Characters(NamedTuple):
    """The concatenated code points of a batch of texts, with a newline before and after each text."""

    codes: np.ndarray
    text_starts: np.ndarray
    text_ends: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Characters":
        codes = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), "<u4"
        ).astype(np.intp)
        lengths = np.fromiter(map(len, texts), np.intp, len(texts))
        ends = np.cumsum(lengths + 1)
        return cls(codes, ends - lengths, ends)

    def folded(self, categories: str) -> np.ndarray:
        """Return lowercased code points, with 0 for those outside the given major Unicode categories."""
        unique_codes = np.flatnonzero(np.bincount(self.codes))
        lookup_table = np.zeros(unique_codes[-1] + 1, np.uint32)
        for code in unique_codes.tolist():
            if unicodedata.category(chr(code))[0] in categories:
                lookup_table[code] = ord(chr(code).lower()[0])
        return lookup_table.take(self.codes)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def _word_bounds(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bounds of runs of nonzero code points, treating each unspaced-script character as its own word."""
    range_starts, range_ends = _UNSPACED_SCRIPTS.T
    candidates = np.flatnonzero(codes >= int(range_starts[0]))
    unspaced_indices = candidates[
        codes[candidates]
        <= range_ends[np.searchsorted(range_starts, codes[candidates], "right") - 1]
    ]
    word_mask = codes > 0
    word_mask[unspaced_indices] = False
    starts, ends = find_true_runs(word_mask)
    insert_positions = np.searchsorted(starts, unspaced_indices)
    return np.insert(starts, insert_positions, unspaced_indices), np.insert(
        ends, insert_positions, unspaced_indices + 1
    )


class Words(NamedTuple):
    """The words (runs of letters, marks and digits) in a batch of texts, with case-insensitive hashes.

    In scripts without spaces, such as Chinese, Japanese and Thai, each character is a word.
    ``starts`` and ``ends`` are offsets into ``characters``, and ``owners`` holds each word's text index.
    """

    characters: Characters
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Words":
        characters = Characters.of(texts)
        lowercase_codes = characters.folded("LMN")
        starts, ends = _word_bounds(lowercase_codes)
        word_counts = np.diff(np.searchsorted(starts, characters.text_ends), prepend=0)
        text_indices = np.repeat(np.arange(len(texts)), word_counts)
        return cls(
            characters,
            KarpRabin(lowercase_codes).stretches(starts, ends),
            starts,
            ends,
            text_indices,
        )

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start indices of all windows of ``length`` words that lie within a single text."""
        end_text_indices = self.owners[length - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_indices)] == end_text_indices)
