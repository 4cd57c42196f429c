"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), for one pair of token sequences."""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

_HASH_MODULUS = 2**61 - 1
_HASH_BASE = 1_000_003


class Tile(NamedTuple):
    """A contiguous span of tokens common to both sequences."""

    pattern_start: int
    text_start: int
    length: int


def find_greedy_tiles(
    pattern: Sequence[int], text: Sequence[int | None], min_match: int
) -> list[Tile]:
    """Find tiles by repeatedly marking the longest common span of at least ``min_match`` unmarked tokens.

    Tiles never overlap and may appear in any order. Ties in length are broken by the earliest start
    in the pattern, then in the text. ``None`` never matches.
    """
    pattern = list(pattern)
    text = list(text)
    tiles = []
    search_length = max(min_match, min(len(pattern), len(text)))
    while pattern.count(None) <= len(pattern) - min_match:
        tiles += _mark_tiles(
            pattern,
            text,
            _find_maximal_matches(pattern, text, search_length),
            search_length,
        )
        if search_length == min_match:
            break
        search_length = max(min_match, search_length // 2)
    return tiles


def _rolling_hashes(tokens: list[int | None], length: int) -> Iterator[tuple[int, int]]:
    """Yield the start index and Karp-Rabin hash of every window of unmarked tokens."""
    outgoing_weight = pow(_HASH_BASE, length, _HASH_MODULUS)
    window_hash = run_length = 0
    for index, token in enumerate(tokens):
        if token is None:
            window_hash = run_length = 0
            continue
        outgoing_token = tokens[index - length] if run_length >= length else 0
        window_hash = (
            window_hash * _HASH_BASE + token - outgoing_token * outgoing_weight
        ) % _HASH_MODULUS
        run_length = run_length + 1
        if run_length >= length:
            yield index + 1 - length, window_hash


def _find_maximal_matches(
    pattern: list[int | None], text: list[int | None], search_length: int
) -> Iterator[Tile]:
    """Yield maximal unmarked matches of at least ``search_length`` tokens, verified token by token."""

    def tokens_match(p: int, t: int) -> bool:
        return (
            0 <= p < len(pattern)
            and 0 <= t < len(text)
            and pattern[p] is not None
            and pattern[p] == text[t]
        )

    starts_by_hash = defaultdict(list)
    for p, window_hash in _rolling_hashes(pattern, search_length):
        starts_by_hash[window_hash].append(p)
    for t, window_hash in _rolling_hashes(text, search_length):
        for p in starts_by_hash.get(window_hash, ()):
            if not tokens_match(p - 1, t - 1):
                length = 0
                while tokens_match(p + length, t + length):
                    length += 1
                if length >= search_length:
                    yield Tile(p, t, length)


def _mark_tiles(
    pattern: list[int | None],
    text: list[int | None],
    matches: Iterator[Tile],
    search_length: int,
) -> list[Tile]:
    """Mark matches as tiles in place, longest first, requeuing unmarked fragments that are still long enough."""
    queue = sorted((-length, p, t) for p, t, length in matches)
    tiles = []
    while queue:
        priority, p, t = heapq.heappop(queue)
        unmarked = [
            pattern[p + offset] is not None and text[t + offset] is not None
            for offset in range(-priority)
        ]
        if all(unmarked):
            pattern[p : p + len(unmarked)] = text[t : t + len(unmarked)] = [None] * len(
                unmarked
            )
            tiles.append(Tile(p, t, len(unmarked)))
            continue
        for is_unmarked, run in groupby(range(len(unmarked)), unmarked.__getitem__):
            if is_unmarked and len(offsets := list(run)) >= search_length:
                heapq.heappush(queue, (-len(offsets), p + offsets[0], t + offsets[0]))
    return tiles
