"""Count smoothing and Elias-Fano trie lookups for one shard of a trigram model.

A trigram consists of a ``context`` (which identifies the middle word), a ``first_word`` and a final ``word``.
The trie has three levels below the contexts (Pibiri and Venturini, "Handling Massive N-Gram Datasets
Efficiently", 2019):

* ``followers``: the words seen after a context, with their bigram probability;
* ``histories``: the words seen before a context, with their back-off weight;
* ``trigrams``: the words seen after a history, each stored as its rank among the context's followers.

Probabilities are interpolated Kneser-Ney estimates. They are stored as costs: ``-log10(p)`` rounded
to 1/``COST_STEPS``, which takes about ten bits and has a relative error below 2%.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np

from scorewarden.llm.arrays import distinct_rows, lengths_to_offsets, runs
from scorewarden.llm.elias_fano import EliasFano, PackedInts

COST_STEPS = 64

# Maps word ids to their unigram probabilities.
Unigram = Callable[[np.ndarray], np.ndarray]


class Bigrams(NamedTuple):
    """Sorted distinct (``context``, ``follower``) pairs with their continuation counts (distinct preceding words).

    ``totals`` and ``kinds`` hold, per context, the sum and number of all continuation counts for its middle word.
    """

    context: np.ndarray
    follower: np.ndarray
    continuations: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray

    @classmethod
    def of(cls, trigrams: tuple[np.ndarray, ...], n_contexts: int) -> "Bigrams":
        """Compute bigram counts from distinct trigrams, which must include every trigram for each middle word."""
        context, _, word = trigrams
        pairs, inverse = distinct_rows(context, word)
        return cls(
            *pairs,
            np.bincount(inverse),
            *(np.bincount(x, minlength=n_contexts) for x in (context, pairs[0])),
        )


def to_costs(probabilities: np.ndarray) -> np.ndarray:
    """Quantise probabilities to integer costs, so that totals do not depend on summation order."""
    return np.rint(-COST_STEPS * np.log10(probabilities)).astype(np.int64)


def build_trie(
    trigrams: tuple[np.ndarray, ...],
    counts: np.ndarray,
    bigrams: Bigrams,
    unigram: Unigram,
    discount: float,
) -> dict[str, np.ndarray]:
    """Build the trie arrays from sorted distinct trigrams. ``bigrams`` must include every trigram's suffix bigram."""
    context, first_word, word = trigrams
    bigram_context, follower, continuations, totals, _ = bigrams
    n_contexts = len(totals)
    stride = follower.max(initial=0) + 1

    bigram_idx = np.searchsorted(
        bigram_context * stride + follower, context * stride + word
    )
    follower_counts = np.bincount(bigram_context, minlength=n_contexts)
    context_backoff = np.where(
        totals > 0, discount * bigrams.kinds / np.maximum(totals, 1), 1
    )
    bigram_probability = (continuations - discount) / totals[bigram_context]
    bigram_probability += context_backoff[bigram_context] * unigram(follower)

    starts, distinct_counts = runs(
        context * (first_word.max(initial=0) + 1) + first_word
    )
    history_idx = np.repeat(np.arange(len(starts)), distinct_counts)
    history_counts = np.bincount(history_idx, counts)
    history_backoff = discount * distinct_counts / history_counts
    probability = (counts - discount) / history_counts[history_idx] + history_backoff[
        history_idx
    ] * bigram_probability[bigram_idx]

    return {
        "context_costs": PackedInts.encode(to_costs(context_backoff)),
        **_Level.encode(
            "followers", n_contexts, bigram_context, follower, bigram_probability
        ),
        **_Level.encode(
            "histories",
            n_contexts,
            context[starts],
            first_word[starts],
            history_backoff,
        ),
        **_Level.encode(
            "trigrams",
            len(starts),
            history_idx,
            bigram_idx - lengths_to_offsets(follower_counts)[context],
            probability,
        ),
    }


class TrigramTrie:
    """Trigram lookups over the arrays returned by ``build_trie``, which may be memory-mapped."""

    def __init__(self, arrays: Mapping[str, np.ndarray], unigram: Unigram):
        self._unigram = unigram
        self._context_costs = PackedInts(arrays["context_costs"])
        self._followers, self._histories, self._trigrams = (
            _Level(arrays, name) for name in ("followers", "histories", "trigrams")
        )

    def costs(
        self, context: np.ndarray, first_word: np.ndarray, word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's trigram cost (given both preceding words) and bigram cost (given only the middle word)."""
        (context, first_word, word), inverse = distinct_rows(context, first_word, word)
        costs = self._context_costs[context] + to_costs(self._unigram(word))

        follower_idx, rank = self._followers.find(context, word)
        costs[follower_idx >= 0] = self._followers.costs[
            follower_idx[follower_idx >= 0]
        ]
        bigram_costs = costs[inverse]
        history_idx, _ = self._histories.find(context, first_word)
        costs[history_idx >= 0] += self._histories.costs[history_idx[history_idx >= 0]]

        candidates = np.flatnonzero((follower_idx >= 0) & (history_idx >= 0))
        trigram_idx, _ = self._trigrams.find(history_idx[candidates], rank[candidates])
        costs[candidates[trigram_idx >= 0]] = self._trigrams.costs[
            trigram_idx[trigram_idx >= 0]
        ]
        return costs[inverse], bigram_costs


class _Level:
    """One trie level, with monotone pointers to each parent node's range of children.

    Labels are sorted only within a range. Offsetting each range by the last value of the previous one makes the
    whole level one monotone sequence, in which a child is found by a successor search relative to its context.
    """

    def __init__(self, arrays: Mapping[str, np.ndarray], name: str):
        self._pointers = EliasFano(arrays[f"{name}.pointers"])
        self._labels = EliasFano(arrays[f"{name}.labels"])
        self.costs = PackedInts(arrays[f"{name}.costs"])

    @staticmethod
    def encode(
        name: str,
        n_parents: int,
        parent: np.ndarray,
        label: np.ndarray,
        probability: np.ndarray,
    ) -> dict:
        """Encode a level's arrays from children sorted by ``parent`` and ``label``."""
        starts, run_lengths = runs(parent)
        label_offsets = lengths_to_offsets(label[starts + run_lengths - 1] + 1)[:-1]
        return {
            f"{name}.pointers": EliasFano.encode(
                lengths_to_offsets(np.bincount(parent, minlength=n_parents))
            ),
            f"{name}.labels": EliasFano.encode(
                np.append(0, np.repeat(label_offsets, run_lengths) + label + 1)
            ),
            f"{name}.costs": PackedInts.encode(to_costs(probability)),
        }

    def find(
        self, parent: np.ndarray, label: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each parent's child with the given label (-1 if missing) and its rank among siblings."""
        starts, run_lengths = runs(parent)
        begin = self._pointers[parent[starts]]
        end = self._pointers[parent[starts] + 1]
        pos, is_match = self._labels.successor(
            np.repeat(self._labels[begin], run_lengths) + label + 1
        )
        child = np.where(is_match & (pos <= np.repeat(end, run_lengths)), pos - 1, -1)
        return child, child - np.repeat(begin, run_lengths)
