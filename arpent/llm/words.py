"""Vectorized word tokenization for batches of texts, without allocating a Python object per word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from arpent.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    expand_run_lengths,
)
from arpent.llm.columns import ASCII_WHITESPACE

_LANE_BYTES = 8


class Words:
    """The ASCII-lowercased words of a batch of non-null texts, split on ASCII separators and indexed across the batch.

    `data` holds the concatenated texts, each followed by a newline. `starts` and `ends` are the words' byte offsets.
    Text i has `counts[i]` words, starting at word index `bounds[i]`.
    """

    def __init__(self, texts: pa.Array, separators: str = ASCII_WHITESPACE):
        text_bytes = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        self.data = b"\n".join([*text_bytes, b" " * _LANE_BYTES]).lower()
        self.text_starts = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
        word_byte_table = bytes(chr(byte) not in separators for byte in range(256))
        is_in_word = np.frombuffer(self.data.translate(word_byte_table), bool)
        self._edges = np.flatnonzero(np.diff(is_in_word, prepend=False))
        self.starts, self.ends = self._edges[0::2].copy(), self._edges[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def spelled(self, word_indices: np.ndarray | None = None) -> pa.Array:
        """Return the given words as strings, or all words by default."""
        buffers = [
            None,
            pa.py_buffer(np.append(self._edges, len(self.data))),
            pa.py_buffer(self.data),
        ]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_string(), len(self._edges), buffers
        )
        return words_and_gaps.take(
            2 * (np.arange(len(self)) if word_indices is None else word_indices)
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each whole word, reading eight bytes at a time."""
        lanes = np.ndarray(
            len(self.data) - _LANE_BYTES + 1, "<u8", self.data, strides=(1,)
        )

        def read_lanes(byte_offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            return lanes[byte_offsets] << (
                8 * np.maximum(_LANE_BYTES - lengths, 0)
            ).view(np.uint64)

        lengths = self.ends - self.starts
        hashes = mix64(
            read_lanes(self.starts, lengths) + lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long_word_indices = np.flatnonzero(lengths > _LANE_BYTES)
        run_indices, lane_indices = expand_run_lengths(
            (lengths[long_word_indices] - 1) // _LANE_BYTES
        )
        word_indices = long_word_indices[run_indices]
        remaining_bytes = lengths[word_indices] - _LANE_BYTES * (lane_indices + 1)
        np.add.at(
            hashes,
            word_indices,
            mix64(
                read_lanes(self.ends[word_indices] - remaining_bytes, remaining_bytes)
                - remaining_bytes.view(np.uint64) * GOLDEN_GAMMA
            ),
        )
        return hashes

    def characters_before(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in `data` to character offsets."""
        continuation_offsets = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) & 0xC0 == 0x80
        )
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
