"""Batch fuzzy matching of words against a lexicon, by intersecting Levenshtein automata with a trie.

Each word's automaton uses a bit-parallel simulation (Wu and Manber, "Fast Text Searching Allowing Errors",
1992): bit ``i`` of state mask ``e`` is set if the current trie path is within ``e`` edits of the word's
first ``i`` characters. All words in a batch traverse the trie together, and a branch is pruned as soon as
its automaton has no active states.
"""

from collections.abc import Sequence

import numpy as np

from scorewarden.llm.arrays import (
    Ragged,
    find_sorted,
    lengths_to_offsets,
    concat_ranges,
)

MAX_EDITS = 2
# State masks for longer words do not fit in 32 bits, so those words are matched one at a time using Python ints.
_SHORT_WORD = 30
_TRAVERSAL_BATCH_WORDS = 4096


def allowed_edits(length: np.ndarray) -> np.ndarray:
    """Return the maximum edit distance by length: 0 for up to 3 characters, 1 for up to 7, otherwise 2."""
    return (length >= 4).astype(np.int8) + (length >= 8)


class LexiconTrie:
    """Array-backed trie of distinct terms. Nodes are numbered breadth-first, so siblings are contiguous."""

    def __init__(self, terms: Sequence[str]):
        if not all(terms):
            raise ValueError("a term must have a letter")
        edges, term_nodes, pending_terms, self.depth = (
            [],
            [0] * len(terms),
            range(len(terms)),
            0,
        )
        while pending_terms:
            next_edges = {
                term: (term_nodes[term], ord(terms[term][self.depth]))
                for term in pending_terms
            }
            edge_to_node = {
                edge: node
                for node, edge in enumerate(
                    sorted(set(next_edges.values())), len(edges) + 1
                )
            }
            edges += edge_to_node
            for term, edge in next_edges.items():
                term_nodes[term] = edge_to_node[edge]
            self.depth += 1
            pending_terms = [
                term for term in pending_terms if len(terms[term]) > self.depth
            ]
        parents, code_points = np.array(edges, np.int64).reshape(-1, 2).T
        self.children = np.bincount(parents, minlength=len(edges) + 1)
        self.first_child = lengths_to_offsets(self.children)[:-1] + 1
        self.alphabet, self.letter = np.unique(
            np.append(0, code_points), return_inverse=True
        )
        self.term = np.full(len(edges) + 1, -1)
        self.size = len(terms)
        self.term[term_nodes] = np.arange(len(terms))

    def nearest(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each word's nearest term (-1 if none matches) and its edit distance.

        ``allowed_edits`` applies to the shorter of the word and the term. Ties go to the lowest term index.
        """
        no_match = (MAX_EDITS + 1) * (self.size + 1)
        best_matches = np.full(len(words), no_match)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        candidates = np.flatnonzero(lengths <= self.depth + MAX_EDITS)
        short_idx, long_idx = (
            candidates[op(lengths[candidates], _SHORT_WORD)]
            for op in (np.less_equal, np.greater)
        )
        for batch in (
            *np.split(
                short_idx,
                range(_TRAVERSAL_BATCH_WORDS, len(short_idx), _TRAVERSAL_BATCH_WORDS),
            ),
            *long_idx[:, None],
        ):
            code_points = np.frombuffer(
                "".join([words[i] for i in batch.tolist()]).encode("utf-32-le"),
                np.uint32,
            )
            for word_idx, term_idx, edits in self._intersect(
                Ragged(code_points, lengths[batch])
            ):
                np.minimum.at(
                    best_matches,
                    batch[word_idx],
                    edits * (self.size + 1) + term_idx + 1,
                )
        edits, term_idx = np.divmod(best_matches, self.size + 1)
        return term_idx - 1, edits

    def _intersect(self, words: Ragged):
        """Yield matches as (word indices, term indices, edit count), one trie level at a time."""
        char_masks = self._entered_states(words)
        accept_masks = 1 << words.lengths.astype(char_masks.dtype)
        max_edits = allowed_edits(words.lengths)

        word_idx = np.arange(len(words.lengths))
        nodes = np.zeros_like(word_idx)
        states = [
            np.full(len(word_idx), (2 << edits) - 1, char_masks.dtype)
            for edits in range(MAX_EDITS + 1)
        ]
        for depth in range(1, self.depth + 1):
            fan_out = self.children[nodes]
            word_idx, nodes = np.repeat(word_idx, fan_out), concat_ranges(
                self.first_child[nodes], fan_out
            )
            states = _advance_automaton(
                [np.repeat(mask, fan_out) for mask in states],
                char_masks[word_idx, self.letter[nodes]],
            )
            active = np.flatnonzero(
                np.choose(max_edits[word_idx], states)
                & (2 * accept_masks[word_idx] - 1)
            )
            word_idx, nodes, states = (
                word_idx[active],
                nodes[active],
                [mask[active] for mask in states],
            )
            if not len(active):
                return
            terminal = np.flatnonzero(self.term[nodes] >= 0)
            for edits in range(allowed_edits(np.array(depth)) + 1):
                matches = terminal[
                    (states[edits][terminal] & accept_masks[word_idx[terminal]] > 0)
                    & (max_edits[word_idx[terminal]] >= edits)
                ]
                yield word_idx[matches], self.term[nodes[matches]], edits

    def _entered_states(self, words: Ragged) -> np.ndarray:
        """Build a bitmask per word and character of the states reachable by matching that character.

        Characters outside the alphabet map to the last column.
        """
        char_ids = find_sorted(self.alphabet, words.values)
        if words.lengths.max(initial=0) > _SHORT_WORD:
            bitmaps = (
                np.packbits(char_ids == char_id, bitorder="little")
                for char_id in range(len(self.alphabet))
            )
            return np.array(
                [[int.from_bytes(bitmap, "little") << 1 for bitmap in bitmaps]], object
            )
        char_masks = np.zeros((len(words.lengths), len(self.alphabet) + 1), np.uint32)
        np.add.at(
            char_masks,
            (words.owners(), char_ids),
            (2 << concat_ranges(0, words.lengths)).astype(np.uint32),
        )
        return char_masks


def _advance_automaton(
    states: list[np.ndarray], char_masks: np.ndarray
) -> list[np.ndarray]:
    """Advance the state masks by one character, allowing a match, insertion, substitution or deletion."""
    next_states = [(states[0] << 1) & char_masks]
    for fewer_edits, mask in zip(states, states[1:]):
        next_states.append(
            ((mask << 1) & char_masks)
            | fewer_edits
            | ((fewer_edits | next_states[-1]) << 1)
        )
    return next_states
