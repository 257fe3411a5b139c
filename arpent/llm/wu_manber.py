"""Multi-pattern search over words, after Wu and Manber, "A fast algorithm for multi-pattern searching" (1994)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from arpent.llm.arrays import hash_runs, expand_run_lengths
from arpent.llm.words import Words

_BLOCK_WORDS = 3
# The scan is vectorised across many cursors, each covering a segment of this many words.
_SEGMENT_WORDS = 256


class PatternSet:
    """A set of equal-length word patterns, given as rows of vocabulary indices.

    `shifts` maps the hash of a window's suffix block to the distance the window can advance without missing a
    match. When the shift is 0, the same hash identifies a bucket of candidate patterns, sorted by prefix hash.
    """

    def __init__(self, patterns: np.ndarray, vocabulary: pa.Array, hashes: np.ndarray):
        num_patterns, self.length = patterns.shape
        self._patterns = patterns
        self._vocabulary = vocabulary
        self._block = min(_BLOCK_WORDS, (self.length + 1) // 2)
        self._lead = self.length - self._block
        self._slot_bits = min(max((16 * num_patterns).bit_length(), 12), 30)

        word_hashes = hashes[patterns].ravel()
        starts = np.arange(num_patterns) * self.length
        self.shifts = np.full(
            1 << self._slot_bits, self._lead + 1, np.min_scalar_type(self.length)
        )
        for offset in range(self._lead + 1):
            self.shifts[self._slots(word_hashes, starts + offset)] = self._lead - offset
        keys = self._bucket_keys(word_hashes, starts)
        self._by_key = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._by_key]

    def find(
        self, words: Words, word_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match that lies within a single text."""
        starts = self.unskipped(word_hashes)
        starts = starts[
            words.text_of(starts) == words.text_of(starts + self.length - 1)
        ]
        keys = self._bucket_keys(word_hashes, starts)
        low, high = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        window_indices, bucket_offsets = expand_run_lengths(high - low)
        starts = starts[window_indices]
        pattern_ids = self._by_key[low[window_indices] + bucket_offsets]
        for offset in range(self.length):
            expected = self._vocabulary.take(self._patterns[pattern_ids, offset])
            is_equal = pc.equal(words.spelled(starts + offset), expected).to_numpy(
                zero_copy_only=False
            )
            starts = starts[is_equal]
            pattern_ids = pattern_ids[is_equal]
        return starts, pattern_ids

    def unskipped(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return the start positions of the candidate windows that the shift table can't rule out."""
        num_windows = max(len(word_hashes) - self.length + 1, 0)
        cursors = np.arange(0, num_windows, _SEGMENT_WORDS)
        segment_ends = np.minimum(cursors + _SEGMENT_WORDS, num_windows)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._slots(word_hashes, cursors + self._lead)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < segment_ends
            cursors = cursors[is_active]
            segment_ends = segment_ends[is_active]
        return np.sort(np.concatenate(candidates))

    def _slots(self, word_hashes: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        return hash_runs(word_hashes, blocks, self._block) >> (64 - self._slot_bits)

    def _bucket_keys(self, word_hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return (
            self._slots(word_hashes, starts + self._lead) << 32
            | hash_runs(word_hashes, starts, self._lead) >> 32
        )
