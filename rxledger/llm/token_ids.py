"""Turning texts into arrays of token ids with the ``tokenizers`` library, inside a task."""

import hashlib
import json
import string
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rxledger.llm.arrays import (
    sizes_to_offsets,
    from_byte_buffers,
    to_byte_buffers,
    to_list,
    translate,
)

# A task forgets the words that it has encoded once they are this many.
MAX_CACHED_PIECES = 1_000_000
WORDS_PER_SEQUENCE = 256

_IS_VISIBLE = bytes(0x20 < byte < 0x7F for byte in range(256))
_IS_PUNCTUATION = bytes(chr(byte) in string.punctuation for byte in range(256))


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON ``definition``, and the id that ends every document."""

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, path: str, end_id: int) -> "Vocabulary":
        """Read a tokenizer file where the session runs. Tasks get its content, so executors don't need the file."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    @property
    def sha256(self) -> str:
        """Identifies the tokenizer."""
        return hashlib.sha256(self.definition.encode()).hexdigest()


class Encoder:
    """Encodes whole texts, without special tokens but for the end id.

    A plain byte-level BPE never merges across the start of a word, so each distinct word is given to the
    library only once, which is several times faster. Any other tokenizer gets the texts as they are.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        ids = self._tokenizer.get_vocab()
        self.end_id = vocabulary.end_id
        self.dtype = np.dtype(
            "<u2" if max(self.end_id, *ids.values()) < 2**16 else "<u4"
        )
        self._token_bytes = np.zeros(max(ids.values()) + 1, np.int64)
        self._token_bytes[list(ids.values())] = list(map(len, ids))
        self._splits_at_words = self._is_plain_byte_level()
        self._forget()

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text, none of which is null."""
        ids, bounds = (
            self._encode_by_words(texts)
            if self._splits_at_words
            else self._encode_each(to_list(texts))
        )
        ended = np.insert(ids, bounds[1:], self.end_id)
        return np.split(ended, bounds[1:-1] + np.arange(1, len(texts)))

    def _is_plain_byte_level(self) -> bool:
        tokenizer = self._tokenizer
        word_markers = ("continuing_subword_prefix", "end_of_word_suffix")
        splitter = (
            json.loads(tokenizer.pre_tokenizer.__getstate__())
            if tokenizer.pre_tokenizer
            else {}
        )
        return (
            splitter.items()
            >= {
                "type": "ByteLevel",
                "use_regex": True,
                "add_prefix_space": False,
            }.items()
            and tokenizer.normalizer is None
            and all(
                tokenizer.token_to_id(byte) is not None
                for byte in tokenizer.pre_tokenizer.alphabet()
            )
            and not any(getattr(tokenizer.model, name, True) for name in word_markers)
        )

    def _forget(self) -> None:
        self._pieces, self._piece_ids = pa.array([], pa.large_string()), pa.array(
            [], pa.large_binary()
        )

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and the bounds of each text's."""
        each = [
            np.array(
                self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                    0
                ].ids
            )
            for text in texts
        ]
        return np.concatenate([[], *each]).astype(self.dtype), sizes_to_offsets(
            [len(ids) for ids in each]
        )

    def _encode_by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._pieces) > MAX_CACHED_PIECES:
            self._forget()
        pieces, first_pieces = self._cut(texts)
        coded = pieces.dictionary_encode()
        packed, bounds = to_byte_buffers(
            self._ids_of(coded.dictionary).take(coded.indices)
        )
        return packed.view(self.dtype), bounds[first_pieces] // self.dtype.itemsize

    def _ids_of(self, distinct: pa.Array) -> pa.Array:
        """The ids of distinct pieces, of which only the new ones are encoded."""
        # Looking up the known pieces among these few, rather than the reverse, needs a far smaller hash table.
        found = pc.index_in(self._pieces, distinct).fill_null(-1).to_numpy()
        places = np.full(len(distinct), -1)
        places[found[found >= 0]] = np.flatnonzero(found >= 0)
        new = distinct.filter(places < 0)
        places[places < 0] = len(self._pieces) + np.arange(len(new))
        self._pieces = pa.concat_arrays([self._pieces, new])
        self._piece_ids = pa.concat_arrays([self._piece_ids, self._encode_pieces(new)])
        return self._piece_ids.take(places)

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Cut texts only where the tokenizer is sure to, judging by the ASCII characters around the cut.

        That is before a space next to a visible character, before punctuation behind a letter or digit, and behind
        a line feed between visible characters. A text that spells out an added token stays in one piece.
        """
        data, bounds = to_byte_buffers(texts)
        visible, punctuation = (
            translate(data, table).view(bool)
            for table in (_IS_VISIBLE, _IS_PUNCTUATION)
        )
        cuts = np.zeros(len(data) + 1, bool)
        space = data == ord(" ")
        cuts[1:-1] = visible[:-1] & (space[1:] | punctuation[1:] & ~punctuation[:-1])
        cuts[:-2] |= space[:-1] & visible[1:]
        cuts[2:-1] |= visible[:-2] & (data[1:-1] == ord("\n")) & visible[2:]
        for token in self._tokenizer.get_added_tokens_decoder().values():
            for at in np.flatnonzero(
                pc.match_substring(texts, token.content).to_numpy(zero_copy_only=False)
            ):
                cuts[bounds[at] : bounds[at + 1]] = False
        cuts[bounds] = True
        edges = np.flatnonzero(cuts)
        return from_byte_buffers(data, edges), np.searchsorted(edges, bounds)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Each piece's ids as bytes. Words that start with a space are encoded in long runs, and parted by length."""
        is_word = pc.match_substring_regex(pieces, r"^ [^\p{Z}\p{C}]+$").to_numpy(
            zero_copy_only=False
        )
        data, word_bounds = to_byte_buffers(pieces.filter(is_word))
        runs = from_byte_buffers(
            data, np.append(word_bounds[:-1:WORDS_PER_SEQUENCE], len(data))
        )
        word_ids, _ = self._encode_each(to_list(runs))
        other_ids, other_bounds = self._encode_each(to_list(pieces.filter(~is_word)))
        id_bounds = np.searchsorted(
            sizes_to_offsets(self._token_bytes[word_ids]), word_bounds
        )
        bounds = (
            np.append(id_bounds[:-1], len(word_ids) + other_bounds)
            * self.dtype.itemsize
        )
        packed = from_byte_buffers(
            np.append(word_ids, other_ids).view(np.uint8), bounds, pa.large_binary()
        )
        return packed.take(
            np.where(is_word, is_word.cumsum(), is_word.sum() + (~is_word).cumsum()) - 1
        )
