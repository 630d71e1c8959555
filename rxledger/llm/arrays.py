"""Array helpers for the tasks. They work through texts in chunks of bounded size, without a loop over words."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2 * 2**20

_OTHER_SEPARATORS = r"[^\x00-\x7f\p{L}\p{M}\p{N}]"
_IS_WORD_BYTE = bytes(byte > 0x7F or chr(byte).isalnum() for byte in range(256))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive runs of the given sizes begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges with the given starts and sizes, one range after another."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into consecutive slices whose sizes add up to at most ``limit``. A larger item stands alone."""
    bounds, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, end)
        start = end


def chunk_texts(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slices of whole texts with at most ``limit`` bytes, or of a single longer text.

    Workers outlive their tasks, and their allocators keep what is freed. It is handed back around each batch.
    """
    _release_memory()
    yield from chunk_by_size(pc.binary_length(texts).to_numpy(), limit)
    _release_memory()


def _release_memory() -> None:
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binary values, one after another, and the bounds of each."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_byte_buffers(
    data: np.ndarray, bounds: np.ndarray, kind: pa.DataType = pa.large_string()
) -> pa.Array:
    """The reverse of ``raw_bytes``."""
    return pa.Array.from_buffers(
        kind, len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    )


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Look every byte up in a table of 256."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def to_list(values: pa.Array) -> list:
    """Strings or binary values as Python objects; several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


@dataclass(frozen=True)
class Words:
    """The words of some texts: runs of letters, marks and digits, in lower case.

    ``codes`` holds the place in ``vocabulary`` of every word, text after text, and ``bounds`` where each text's
    words begin in it.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    _data: np.ndarray
    _text_bounds: np.ndarray
    _edges: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts, none of which is null."""
        # Both steps turn one code point into one. Afterwards every byte beyond ASCII is part of a word.
        plain = pc.replace_substring_regex(pc.utf8_lower(texts), _OTHER_SEPARATORS, " ")
        nothing, space = (pa.scalar(text, plain.type) for text in ("", " "))
        data, text_bounds = to_byte_buffers(
            pc.binary_join_element_wise(plain, nothing, space)
        )
        inside = translate(data, _IS_WORD_BYTE).view(bool)
        edges = np.flatnonzero(np.diff(inside, prepend=False)).reshape(-1, 2)
        words = from_byte_buffers(
            data[inside], sizes_to_offsets(edges[:, 1] - edges[:, 0])
        ).dictionary_encode()
        bounds = np.searchsorted(edges[:, 0], text_bounds)
        return cls(
            words.dictionary, words.indices.to_numpy(), bounds, data, text_bounds, edges
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """For every word, the number of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def words_left(self) -> np.ndarray:
        """For every word, how many its text has from there on."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.codes))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, which is the same in every task."""
        distinct = map(
            xxhash.xxh3_64_intdigest, to_list(self.vocabulary.cast(pa.large_binary()))
        )
        return np.fromiter(distinct, np.uint64, len(self.vocabulary))[self.codes]

    def offsets(self) -> np.ndarray:
        """For every word, where it starts and ends in its original text, in code points."""
        continuations = np.flatnonzero((self._data & 0xC0) == 0x80)
        edges, starts = (
            at - np.searchsorted(continuations, at)
            for at in (self._edges, self._text_bounds[:-1])
        )
        return edges - np.repeat(starts, self.counts)[:, None]
