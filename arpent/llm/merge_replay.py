"""Vectorized byte pair encoding (BPE) that applies the vocabulary's merges to a batch of words."""

from collections.abc import Mapping
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa

from arpent.llm.arrays import lengths_to_offsets, build_list_array

_RANK_BITS = 31
# Sentinel for word boundaries, positions emptied by a merge, and the rank of an unmergeable pair.
_NO_RANK = (1 << _RANK_BITS) - 1


class MergeTable:
    """Lookup table from each mergeable token pair to the rank of the merged token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        # Tokens that belong to a pair with a lower rank than their own.
        self.out_of_order = {
            token_rank
            for *pair, rank in merges
            for token_rank in pair
            if rank < token_rank
        }
        left, right, self._ranks = np.array([*sorted(merges), (_NO_RANK,) * 3]).T.copy()
        self._pairs = left << _RANK_BITS | right

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << _RANK_BITS | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], _NO_RANK)


class MergeReplay:
    """Batch BPE encoder that stores words as token linked lists, with an inverted index from pair rank to positions.

    Ranks are processed in ascending order, each at all its positions at once, and a merge only indexes the two new
    adjacent pairs. The result is identical to encoding each word separately: lowest rank first, then leftmost.
    """

    def __init__(self, tokens: np.ndarray, lengths: np.ndarray, merges: MergeTable):
        """Initialize from `tokens`, the concatenated initial token ranks of all words."""
        self._merges, self._count = merges, len(lengths)
        self._tokens = np.insert(
            tokens.astype(np.int32), lengths_to_offsets(lengths), _NO_RANK
        )
        self._word = np.cumsum(self._tokens == _NO_RANK, dtype=np.int32) - 1
        positions = np.arange(len(self._tokens), dtype=np.int32)
        self._before = positions - 1
        self._after = positions + 1
        self._pair_ranks = np.full_like(self._tokens, _NO_RANK)
        self._index: dict[int, list[np.ndarray]] = {}
        self._due: list[int] = []
        for chunk in np.array_split(positions[:-1], 16):
            self._post(chunk)

    def run(self) -> pa.ListArray:
        """Apply merges until none remain and return each word's token ranks."""
        while self._due:
            rank = heappop(self._due)
            indexed_positions = np.concatenate(self._index.pop(rank))
            valid_positions = indexed_positions[
                self._pair_ranks[indexed_positions] == rank
            ]
            if len(valid_positions):
                self._merge(self._in_turn(np.sort(valid_positions), rank), rank)
        is_token = self._tokens != _NO_RANK
        return build_list_array(
            self._tokens[is_token], self._word[is_token], self._count
        )

    def _in_turn(self, positions: np.ndarray, rank: int) -> np.ndarray:
        """Return the positions of the pairs with this rank that are ready to merge.

        If a merge creates a lower-rank pair, the word's remaining positions are requeued so that pair merges first.
        When pairs overlap, as in `aaa`, only every other pair is merged.
        """
        if rank in self._merges.out_of_order:
            merged = np.full(len(positions), rank)
            prev_tokens = self._tokens[self._before[positions]]
            next_tokens = self._tokens[self._after[self._after[positions]]]
            min_ranks = self._merges.ranks(
                np.array([prev_tokens, merged, merged]),
                np.array([merged, next_tokens, merged]),
            ).min(0)
            word_ids = self._word[positions]
            is_deferred = np.append(
                False,
                np.maximum.accumulate(np.where(min_ranks < rank, word_ids, -1))[:-1]
                == word_ids[1:],
            )
            self._post(positions[is_deferred])
            positions = positions[~is_deferred]
        overlaps = self._after[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        indices = np.arange(len(positions))
        return positions[
            (indices - np.maximum.accumulate(indices * np.append(True, ~overlaps))) % 2
            == 0
        ]

    def _merge(self, left_pos: np.ndarray, rank: int) -> None:
        right_pos = self._after[left_pos]
        self._tokens[left_pos], self._tokens[right_pos], self._pair_ranks[right_pos] = (
            rank,
            _NO_RANK,
            _NO_RANK,
        )
        self._after[left_pos] = self._after[right_pos]
        self._before[self._after[left_pos]] = left_pos
        prev_pos = self._before[left_pos]
        self._post(
            np.concatenate(
                [left_pos, prev_pos[:1], prev_pos[1:][prev_pos[1:] != left_pos[:-1]]]
            )
        )

    def _post(self, positions: np.ndarray) -> None:
        """Index the pairs starting at `positions`. Earlier index entries for those positions become stale."""
        ranks = self._merges.ranks(
            self._tokens[positions], self._tokens[self._after[positions]]
        )
        self._pair_ranks[positions] = ranks
        entries = np.sort((ranks << _RANK_BITS | positions)[ranks != _NO_RANK])
        if not len(entries):
            return
        ranks = entries >> _RANK_BITS
        positions = entries & _NO_RANK
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank not in self._index:
                self._index[rank] = []
                heappush(self._due, rank)
            self._index[rank].append(positions[start:end])
