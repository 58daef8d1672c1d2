"""Exact byte-pair encoding (BPE) of words: merge the lowest-ranked pair first, taking the leftmost on ties."""

import heapq
from typing import NamedTuple

import numpy as np

from scorewarden.llm.arrays import Ragged, find_sorted, lengths_to_offsets, runs

_NO_MERGE = 2**30
_ID_BITS = 32
# Each vectorised round merges only one pair per word, so longer words use a heap instead.
_MAX_BYTES_IN_ROUNDS = 96


class MergeTable(NamedTuple):
    """BPE lookup tables: token ids for word-internal and word-final bytes, ranks by pair, and merged ids by rank."""

    inner_bytes: np.ndarray
    final_bytes: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray
    merged: np.ndarray

    @classmethod
    def from_model(cls, model: dict) -> "MergeTable":
        """Build the table from the ``model`` section of a byte-level tokenizer file."""
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        ranks = {
            vocabulary[a] << _ID_BITS | vocabulary[b]: rank
            for rank, (a, b) in enumerate(merges)
        }
        pairs = sorted(ranks)
        return cls(
            np.array([vocabulary[char] for char in bytes_to_unicode()], np.int32),
            np.array(
                [vocabulary[char + suffix] for char in bytes_to_unicode()], np.int32
            ),
            np.array(pairs, np.int64),
            np.array([*(ranks[pair] for pair in pairs), _NO_MERGE], np.int32),
            np.array([vocabulary[a + b] for a, b in merges], np.int32),
        )

    def encode(self, words: Ragged) -> Ragged:
        """Encode non-empty words, given as bytes, into token ids."""
        offsets = lengths_to_offsets(words.lengths)
        symbols = self.inner_bytes[words.values]
        symbols[offsets[1:] - 1] = self.final_bytes[words.values[offsets[1:] - 1]]
        is_long = words.lengths > _MAX_BYTES_IN_ROUNDS
        for i in np.flatnonzero(is_long):
            self._merge_by_heap(symbols[offsets[i] : offsets[i + 1]])
        word_idx = words.owners()
        self._merge_in_rounds(symbols, word_idx, np.flatnonzero(~is_long[word_idx]))
        return Ragged(symbols[symbols >= 0], Ragged(symbols >= 0, words.lengths).sums())

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pair_ranks[
            find_sorted(self.pairs, left.astype(np.int64) << _ID_BITS | right)
        ]

    def _merge_in_rounds(
        self, symbols: np.ndarray, word_idx: np.ndarray, active: np.ndarray
    ) -> None:
        """Merge the symbols at the ``active`` indices in place, vectorised across words. Removed symbols become -1."""
        ranks = np.zeros(len(active), np.int64)
        stale = np.arange(len(active))
        while len(active):
            left = active[stale]
            right = active[np.minimum(stale + 1, len(active) - 1)]
            is_pair = (left < right) & (word_idx[left] == word_idx[right])
            ranks[stale] = np.where(
                is_pair, self._rank(symbols[left], symbols[right]), _NO_MERGE
            )
            starts, lengths = runs(word_idx[active])
            rank, pos = np.divmod(
                np.minimum.reduceat(
                    ranks * len(active) + np.arange(len(active)), starts
                ),
                len(active),
            )
            can_merge = rank < _NO_MERGE
            pos = pos[can_merge]
            symbols[active[pos]], symbols[active[pos + 1]] = (
                self.merged[rank[can_merge]],
                -1,
            )

            keep_mask = np.repeat(can_merge, lengths)
            changed = np.zeros(len(active), bool)
            keep_mask[pos + 1], changed[pos], changed[pos - 1] = False, True, True
            active = active[keep_mask]
            ranks = ranks[keep_mask]
            stale = np.flatnonzero(changed[keep_mask])

    def _merge_by_heap(self, symbols: np.ndarray) -> None:
        """Merge one word's symbols in place in O(n log n). Removed symbols become -1."""
        size = len(symbols)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        ranks = [*self._rank(symbols[:-1], symbols[1:]).tolist(), _NO_MERGE]
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank < _NO_MERGE)
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            removed_pos = next_pos[pos]
            symbols[pos], symbols[removed_pos] = self.merged[rank], -1
            ranks[pos] = ranks[removed_pos] = _NO_MERGE
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < size:
                    pair = int(symbols[left]) << _ID_BITS | int(symbols[next_pos[left]])
                    pair_idx = self.pairs.searchsorted(pair)
                    ranks[left] = _NO_MERGE
                    if pair_idx < len(self.pairs) and self.pairs[pair_idx] == pair:
                        ranks[left] = int(self.pair_ranks[pair_idx])
                        heapq.heappush(heap, (ranks[left], left))


def bytes_to_unicode() -> list[str]:
    """Map each byte to its byte-level vocabulary character: itself if visible, otherwise one from U+0100 onwards."""
    fallback_code_points = iter(range(256, 512))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != 32
            else next(fallback_code_points)
        )
        for byte in range(256)
    ]
