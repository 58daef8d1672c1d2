"""Word shingling and prefix-filter signatures for Jaccard similarity joins.

Shingles are ordered by ascending frequency. Two sets that meet a Jaccard threshold must share a token
in their prefixes, but frequent prefix tokens generate too many candidates. Tokens are therefore split
into frequency classes: a rare token is a signature by itself, while frequent tokens are combined into
pairs and very frequent ones into triples, with a longer prefix to compensate (Wang et al., "Local
Similarity Search for Unstructured Text", 2016).

Combinations are formed within hash groups of a class, which keeps their number linear in the set size.
A *covering* token is one that completes a combination. Before the first combination that two sets share,
each covering token implies one more token that is missing from the other set. This mismatch count,
``missed``, determines the prefix length and gives an upper bound on the overlap.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scorewarden.llm.arrays import (
    Ragged,
    hash_words,
    lengths_to_offsets,
    concat_ranges,
    runs,
    split_words,
)

SKETCH_WORDS = 16
# Ratio between the document frequency thresholds of consecutive classes.
_CLASS_RATIO = 32
# Candidate pairs arrive sorted by one of their texts, so a small cache is enough.
_SET_CACHE_SIZE = 16


class ShingleFrequencies(NamedTuple):
    """Document frequencies per shingle hash bucket, and the baseline count expected from collisions.

    Collisions can make a rare shingle look frequent. This affects performance but not recall, since
    any token ordering is valid as long as all sets use the same one.
    """

    cells: np.ndarray
    typical: int

    def excess(self, tokens: np.ndarray) -> np.ndarray:
        """Estimate each token's document frequency as its bucket count minus the baseline."""
        return self.cells[tokens % len(self.cells)].astype(np.int64) - self.typical

    def class_starts(self) -> tuple[float, float]:
        """Return the ``excess`` thresholds at which tokens are combined into pairs and into triples."""
        pair_threshold = max(_CLASS_RATIO, 6 * math.sqrt(self.typical))
        return pair_threshold, _CLASS_RATIO * pair_threshold


class Signatures(NamedTuple):
    """Hashes of token combinations, each with its preceding mismatch count and estimated maximum frequency."""

    hashes: np.ndarray
    missed: np.ndarray
    frequency: np.ndarray


@dataclass(frozen=True)
class Similarity:
    """Two texts match if their shingle sets have a Jaccard similarity of at least ``percent``.

    Texts are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle. A text with no words has no shingles and never matches.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the similarity must be from 1 to 100 percent"
            )

    def links(self, pairs: Iterable[tuple[bytes, bytes]]) -> Iterator[bool]:
        """Yield whether each pair of UTF-8 texts matches, comparing exact shingles rather than hashes."""
        get_shingles = lru_cache(_SET_CACHE_SIZE)(self._shingles)
        for left, right in (map(get_shingles, pair) for pair in pairs):
            overlap = len(left & right)
            yield overlap > 0 and 100 * overlap >= self.percent * (
                len(left) + len(right) - overlap
            )

    def hashed_sets(self, texts: pa.Array) -> Ragged:
        """Return the distinct 64-bit shingle hashes of each text, in ascending order."""
        words, word_indices = split_words(pc.ascii_lower(texts))
        padding = self.shingle_words - 1
        padded = np.insert(
            hash_words(words)[word_indices.values],
            np.repeat(lengths_to_offsets(word_indices.lengths)[1:], padding),
            0,
        )
        hashes = np.zeros(len(padded) - padding, np.uint64)
        for pos in range(self.shingle_words):
            hashes = mix64(hashes + padded[pos : pos + len(hashes)])
        sizes = np.maximum(word_indices.lengths - padding, word_indices.lengths > 0)
        hashes = hashes[
            concat_ranges(
                lengths_to_offsets(word_indices.lengths + padding)[:-1], sizes
            )
        ]
        offsets = lengths_to_offsets(sizes)
        for text_hashes in np.split(hashes, offsets[1:-1]):
            text_hashes.sort()
        is_distinct = hashes != np.roll(hashes, 1)
        is_distinct[offsets[:-1][sizes > 0]] = True
        return Ragged(hashes[is_distinct], Ragged(is_distinct, sizes).sums())

    def signatures(
        self, tokens: np.ndarray, frequencies: ShingleFrequencies
    ) -> Signatures:
        """Generate the prefix signatures for one set returned by ``hashed_sets``."""
        doc_freq = frequencies.excess(tokens)
        order = np.argsort(doc_freq, kind="stable")
        tokens, doc_freq = tokens[order], doc_freq[order]
        coverage = min(len(tokens) - self._least_overlap(len(tokens)) + 1, len(tokens))
        num_rare, triples_start = np.searchsorted(
            doc_freq, frequencies.class_starts()
        ).tolist()
        if num_rare >= coverage:
            return Signatures(
                tokens[:coverage], np.arange(coverage), doc_freq[:coverage]
            )

        parts = [
            Signatures(tokens[:num_rare], np.arange(num_rare), doc_freq[:num_rare])
        ]
        in_triples = (np.arange(num_rare, len(tokens)) >= triples_start).astype(
            np.int64
        )
        for group_counts in self._group_counts(len(tokens)):
            arity = 2 + in_triples if min(group_counts) else np.ones_like(in_triples)
            group_ids = (tokens[num_rare:] >> 32).view(np.int64) % np.maximum(
                group_counts, 1
            )[in_triples] * 2 + in_triples
            for hashes, missed, first_pos in _hash_combinations(
                tokens[num_rare:], group_ids, arity, coverage - num_rare
            ):
                parts.append(
                    Signatures(
                        hashes, num_rare + missed, doc_freq[num_rare + first_pos]
                    )
                )
        hashes, missed, frequency = map(np.concatenate, zip(*parts))
        order = np.lexsort((missed, hashes))
        order = order[runs(hashes[order])[0]]
        return Signatures(hashes[order], missed[order], frequency[order])

    def _group_counts(self, size: int) -> set[tuple[int, int]]:
        """Return every (pair groups, triple groups) configuration that a set of this size may need for a match.

        Two sets use the configuration for the larger size, rounded down to a power of two. A group can hold one or
        two shared tokens without producing a signature, so the total slack must stay below the minimum overlap.
        Groups are allocated so that both classes yield about as many signatures, which keeps the cost per text
        stable as its near-duplicate cluster grows. A group count of 0 means single-token signatures.
        """
        scales = (
            1 << bits
            for bits in range(
                size.bit_length() - 1, (100 * size // self.percent).bit_length()
            )
        )
        slack_values = {
            min(4 * (x - self._least_overlap(x) + 1), self._least_overlap(x) - 1)
            for x in scales
        }
        return {
            (max(slack // 8, 1), max(slack - max(slack // 8, 1), 0) // 2)
            for slack in slack_values
        }

    def _least_overlap(self, size: int) -> int:
        return -(-size * self.percent // 100)

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[pos:] for pos in range(min(self.shingle_words, len(words)))))
        )


def _hash_combinations(
    tokens: np.ndarray, group_ids: np.ndarray, arity: np.ndarray, coverage: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (hashes, missed, first positions) for combinations completed by the first ``coverage`` covering tokens."""
    order = np.argsort(group_ids, kind="stable")
    sorted_pos, rank_in_group = np.empty((2, len(tokens)), np.int64)
    sorted_pos[order], rank_in_group[order] = np.arange(len(tokens)), concat_ranges(
        0, runs(group_ids[order])[1]
    )
    first_pos = np.flatnonzero(rank_in_group >= arity - 1)[:coverage]
    hashes = tokens[first_pos]
    missed = np.arange(len(first_pos))
    num_members = 1
    while len(first_pos):
        is_complete = arity[first_pos] == num_members
        yield hashes[is_complete], missed[is_complete], first_pos[is_complete]
        num_choices = np.where(is_complete, 0, rank_in_group[first_pos])
        first_pos = order[
            concat_ranges(sorted_pos[first_pos] - num_choices, num_choices)
        ]
        hashes = np.repeat(hashes, num_choices) + tokens[first_pos]
        missed = np.repeat(missed, num_choices)
        num_members = num_members + 1


def parity_sketches(sets: Ragged) -> Ragged:
    """Build a bitmap of ``SKETCH_WORDS`` 64-bit words per set, in which each token flips one bit.

    The Hamming distance between two sketches never exceeds the size of their sets' symmetric difference
    (Sandes et al., "Bitmap Filter", 2020), so they prune candidate pairs without false negatives.
    """
    num_bits = 64 * SKETCH_WORDS
    flip_counts = np.zeros(len(sets.lengths) * num_bits, np.uint8)
    np.add.at(
        flip_counts,
        sets.owners() * np.int64(num_bits) + (sets.values % num_bits).astype(np.int64),
        np.uint8(1),
    )
    return Ragged(
        np.packbits(flip_counts & 1).view(np.int64),
        np.full(len(sets.lengths), SKETCH_WORDS),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit integers."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    return values ^ values >> 29
