"""A minimal acyclic finite-state transducer (FST) from words to id sequences, stored in flat arrays.

Each arc consumes one byte and emits ids. An id is emitted as soon as all words with the current prefix share it,
so equivalent suffixes can share states (Mihov and Maurel, "Direct Construction of Minimal Acyclic Subsequential
Transducers", 2001).
"""

from collections.abc import Mapping
from itertools import groupby, takewhile
from typing import NamedTuple

import numpy as np

from scorewarden.llm.arrays import (
    Ragged,
    find_sorted,
    lengths_to_offsets,
    concat_ranges,
)

_END_OF_WORD = 256
_LABELS = 257


class WordTransducer(NamedTuple):
    """FST arcs sorted by ``keys``, which encode source state and label. The last state is the start state."""

    keys: np.ndarray
    targets: np.ndarray
    output_edges: np.ndarray
    outputs: np.ndarray

    @classmethod
    def compile(cls, lexicon: Mapping[bytes, tuple[int, ...]]) -> "WordTransducer":
        """Build the transducer bottom-up, deduplicating states with identical arcs."""
        states: dict[tuple, int] = {(): 0}

        def build_state(entries: list, depth: int, n_emitted: int) -> int:
            arcs = []
            for label, group in groupby(entries, lambda entry: entry[0][depth]):
                group = list(group)
                output_prefix = _common_prefix([ids for _, ids in group])
                target = (
                    0
                    if label == _END_OF_WORD
                    else build_state(group, depth + 1, len(output_prefix))
                )
                arcs.append((label, target, output_prefix[n_emitted:]))
            return states.setdefault(tuple(arcs), len(states))

        build_state(
            sorted(((*word, _END_OF_WORD), ids) for word, ids in lexicon.items()), 0, 0
        )
        arcs = [
            (state * _LABELS + label, *rest)
            for state_arcs, state in states.items()
            for label, *rest in state_arcs
        ]
        return cls(
            np.array([key for key, _, _ in arcs], np.int64),
            np.array([target for _, target, _ in arcs], np.int32),
            lengths_to_offsets(
                np.array([len(ids) for _, _, ids in arcs], np.int64)
            ).astype(np.int32),
            np.array([token for _, _, ids in arcs for token in ids], np.int32),
        )

    def transduce(self, words: Ragged) -> tuple[np.ndarray, Ragged]:
        """Return a mask of the words found in the lexicon, and their ids. Traversal is vectorised across words."""
        labels = np.insert(
            words.values.astype(np.int16),
            lengths_to_offsets(words.lengths)[1:],
            _END_OF_WORD,
        )
        offsets = lengths_to_offsets(words.lengths + 1)
        traversed_arcs = np.full(len(labels), -1, np.int32)
        positions = offsets[:-1]
        state = np.full(
            len(positions), self.keys[-1] // _LABELS if len(self.keys) else 0
        )
        while len(positions):
            traversed_arcs[positions] = arc = find_sorted(
                self.keys, state * _LABELS + labels[positions]
            )
            is_active = (arc >= 0) & (labels[positions] != _END_OF_WORD)
            positions = positions[is_active] + 1
            state = self.targets[arc[is_active]].astype(np.int64)

        in_lexicon = traversed_arcs[offsets[1:] - 1] >= 0
        paths = Ragged(traversed_arcs, words.lengths + 1).take(
            np.flatnonzero(in_lexicon)
        )
        starts = self.output_edges[paths.values]
        n_emitted = self.output_edges[paths.values + 1] - starts
        return in_lexicon, Ragged(
            self.outputs[concat_ranges(starts, n_emitted)],
            Ragged(n_emitted, paths.lengths).sums(),
        )


def _common_prefix(sequences: list[tuple[int, ...]]) -> tuple[int, ...]:
    if len(sequences) == 1:
        return sequences[0]
    return tuple(
        token
        for token, _ in takewhile(
            lambda pair: pair[0] == pair[1], zip(min(sequences), max(sequences))
        )
    )
