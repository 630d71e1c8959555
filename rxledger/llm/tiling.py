"""Greedy string tiling of two sequences of word hashes, with running Karp-Rabin matching (Wise, 1993)."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)


class Tile(NamedTuple):
    """A run of ``length`` words common to both sequences, with its start index in each."""

    item_start: int
    doc_start: int
    length: int


class KarpRabin:
    """Rolling hashes for windows of any length over a sequence. ``marked`` flags the words already tiled."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.marked = np.zeros(len(words), bool)
        powers, self._inverses = (
            np.full(len(words), base, np.uint64).cumprod()
            for base in (_BASE, _INVERSE_BASE)
        )
        self._sums = np.append(np.uint64(0), (words * powers).cumsum())

    def hashes(self, length: int) -> np.ndarray:
        """Return the polynomial hash of every window of ``length`` words."""
        num_windows = max(len(self.words) - length + 1, 0)
        return (self._sums[length:] - self._sums[:num_windows]) * self._inverses[
            :num_windows
        ]

    def free_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` unmarked words."""
        marked_cumsum = np.append(0, self.marked.cumsum())
        return np.flatnonzero(marked_cumsum[length:] == marked_cumsum[:-length])


def _find_matches(item: KarpRabin, doc: KarpRabin, length: int) -> Iterator[Tile]:
    """Yield matching unmarked windows from left to right. The caller may mark each match while iterating."""
    item_starts = item.free_starts(length)
    doc_starts = doc.free_starts(length)
    item_hashes = item.hashes(length)[item_starts]
    doc_hashes = doc.hashes(length)[doc_starts]
    is_candidate = np.isin(doc_hashes, item_hashes)
    doc_starts_by_hash = {}
    for window_hash, start in zip(
        doc_hashes[is_candidate][::-1].tolist(), doc_starts[is_candidate][::-1].tolist()
    ):
        doc_starts_by_hash.setdefault(window_hash, []).append(start)
    for window_hash, start in zip(item_hashes.tolist(), item_starts.tolist()):
        # Tiles marked during iteration have the same length as these windows, so any overlap covers an endpoint.
        if (
            window_hash not in doc_starts_by_hash
            or item.marked[start]
            or item.marked[start + length - 1]
        ):
            continue
        for doc_start in reversed(doc_starts_by_hash[window_hash]):
            is_unmarked = not (
                doc.marked[doc_start] or doc.marked[doc_start + length - 1]
            )
            if is_unmarked and np.array_equal(
                item.words[start : start + length],
                doc.words[doc_start : doc_start + length],
            ):
                yield Tile(start, doc_start, length)
                break


def greedy_tiles(
    item_words: np.ndarray, doc_words: np.ndarray, min_length: int
) -> list[Tile]:
    """Repeatedly tile the longest common runs of unmarked words until none of at least ``min_length`` remain.

    The longest length is found by binary search, so even texts of a single repeated word need few scans.
    """
    item = KarpRabin(item_words)
    doc = KarpRabin(doc_words)
    tiles = []
    max_length = min(len(item_words), len(doc_words))
    while max_length >= min_length and any(_find_matches(item, doc, min_length)):
        low = min_length
        while low < max_length:
            mid = (low + max_length + 1) // 2
            low, max_length = (
                (mid, max_length)
                if any(_find_matches(item, doc, mid))
                else (low, mid - 1)
            )
        for tile in _find_matches(item, doc, max_length):
            item.marked[tile.item_start : tile.item_start + max_length] = True
            doc.marked[tile.doc_start : tile.doc_start + max_length] = True
            tiles.append(tile)
        max_length -= 1
    return tiles
