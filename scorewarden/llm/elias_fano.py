"""Succinct integer sequences backed by one array of 64-bit words, queried in bulk without decoding.

A sorted sequence of n integers below u takes about 2 + log2(u / n) bits per value: the low bits are stored
verbatim and the high bits as unary-coded gaps (Vigna, "Quasi-Succinct Indices", 2013).
"""

import numpy as np

from scorewarden.llm.arrays import lengths_to_offsets

# Lookup table of the set-bit positions in each byte value, least significant first.
_SET_BITS = np.array(
    [sorted(range(8), key=lambda bit: not byte >> bit & 1) for byte in range(256)],
    np.uint8,
)


class PackedInts:
    """Bit-packed, fixed-width non-negative integers. The first word stores the bit width."""

    def __init__(self, words: np.ndarray):
        self.width, self._bits = int(words[0]), words[1:]

    @staticmethod
    def encode(values: np.ndarray, width: int | None = None) -> np.ndarray:
        """Pack ``values`` into 64-bit words. ``width`` defaults to the bit length of the largest value."""
        width = int(values.max(initial=0)).bit_length() if width is None else width
        words = np.zeros(len(values) * width // 64 + 3, np.uint64)
        word_index, shift = _word_and_bit_offsets(np.arange(len(values)) * width)
        values = values.astype(np.uint64)
        np.add.at(words[1:], word_index, values << shift)
        np.add.at(words[2:], word_index, values >> 1 >> (63 - shift))
        words[0] = width
        return words

    def __getitem__(self, indexes: np.ndarray) -> np.ndarray:
        word_index, shift = _word_and_bit_offsets(indexes * self.width)
        unmasked = self._bits[word_index] >> shift | self._bits[
            word_index + 1
        ] << 1 << (63 - shift)
        return (unmasked & ((1 << self.width) - 1)).view(np.int64)


class EliasFano:
    """A non-decreasing sequence of non-negative integers. The first word stores the offset of the high bits."""

    def __init__(self, words: np.ndarray):
        self._low = PackedInts(words[1 : int(words[0])])
        self._high = words[int(words[0]) :]
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._high))
        self._zeros_before = 64 * np.arange(len(self._high) + 1) - self._ones_before

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        """Encode ``values`` as 64-bit words. In the high bits, a 0 starts a bucket and a 1 marks a value in it."""
        max_value = int(values.max(initial=0))
        width = max((max_value // max(len(values), 1)).bit_length() - 1, 0)
        low = PackedInts.encode(values & ((1 << width) - 1), width)
        high = np.zeros((len(values) + (max_value >> width) + 2) // 64 + 1, np.uint64)
        word_index, shift = _word_and_bit_offsets(
            (values >> width) + np.arange(1, len(values) + 1)
        )
        np.add.at(high, word_index, 1 << shift)
        return np.concatenate([np.array([len(low) + 1], np.uint64), low, high])

    def __getitem__(self, indexes: np.ndarray) -> np.ndarray:
        return (
            self._select(indexes, ones=True) - indexes - 1
        ) << self._low.width | self._low[indexes]

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        # The last bucket is an empty sentinel; larger targets are clamped to it.
        bucket = np.minimum(targets >> self._low.width, self._zeros_before[-1] - 2)
        target_low_bits = targets & ((1 << self._low.width) - 1)
        left = self._select(bucket, ones=False) - bucket
        right = self._select(bucket + 1, ones=False) - bucket - 1
        found = np.zeros(len(targets), bool)
        active = np.flatnonzero(left < right)
        while len(active):
            middle = (left[active] + right[active]) >> 1
            diff = self._low[middle] - target_low_bits[active]
            left[active] = np.where(diff < 0, middle + 1, left[active])
            right[active] = np.where(diff < 0, right[active], middle)
            found[active[diff == 0]] = True
            active = active[left[active] < right[active]]
        return left, found

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the position in the high bits for each rank: select1 if ``ones`` is true, otherwise select0."""
        prefix_counts = self._ones_before if ones else self._zeros_before
        word_index = np.searchsorted(prefix_counts, ranks, side="right") - 1
        bits = self._high[word_index] if ones else ~self._high[word_index]
        rank = (ranks - prefix_counts[word_index]).astype(np.uint8)
        bit_offset = np.zeros(len(ranks), np.uint8)
        for half_width in (32, 16, 8):
            lower_popcount = np.bitwise_count(bits & ((1 << half_width) - 1))
            in_upper_half = (rank >= lower_popcount).view(np.uint8)
            rank -= in_upper_half * lower_popcount
            bit_offset += in_upper_half * half_width
            bits >>= in_upper_half * half_width
        return 64 * word_index + bit_offset + _SET_BITS[bits.astype(np.uint8), rank]


def _word_and_bit_offsets(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return positions >> 6, (positions & 63).astype(np.uint64)
