"""Language model vocabulary: word ids, word counts and trigram sharding.

Tokens are the ASCII-lowercased words of a text, followed by one end token. Words are identified by a 63-bit hash.
Every word seen at least twice gets an id, with no limit on vocabulary size. Singletons share the id ``RARE`` in
n-grams, so the model learns where out-of-vocabulary words are likely. ``word_ids`` stores the word-to-id mapping.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scorewarden.llm.arrays import Ragged, hash_words, lengths_to_offsets, split_words

# ``ANY`` is a wildcard, not a token. As the first word of a trigram, it selects the bigram level.
END, RARE, ANY = 0, 1, 2
FIRST_WORD = 3
END_HASH = 0
# Additive smoothing: added to each token's count, and once for all unknown tokens combined.
PSEUDO_COUNT = 0.1


def tokenize(texts: pa.Array) -> tuple[np.ndarray, Ragged]:
    """Return the hashes of the distinct tokens, and each text as indices into those hashes."""
    words, indices = split_words(pc.ascii_lower(texts))
    hashes = np.append((hash_words(words) >> 1).astype(np.int64), END_HASH)
    return hashes, Ragged(
        np.insert(indices.values, lengths_to_offsets(indices.lengths)[1:], len(words)),
        indices.lengths + 1,
    )


class Vocabulary(NamedTuple):
    """Small lookup tables that every task holds in memory.

    Words with the same training count form a tier, and n tokens have fewer than sqrt(2n) tiers. Ids are assigned
    by descending count, so ``counts``, ``first_id`` and ``first_context`` need only one entry per tier.

    Trigrams are keyed by context, normally one per middle word. To avoid shard skew, a very frequent word is split
    across several contexts, salted by the trigram's first word. A shard is the range of contexts between two
    ``shard_edges``, and the first shards are reserved for these split words.
    ``sizes`` holds the number of distinct tokens, rare tokens, pages, ids up to the last word of the head page,
    and ids up to the last split word.
    """

    counts: np.ndarray
    first_id: np.ndarray
    first_context: np.ndarray
    shard_edges: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(
        cls,
        tiers: pa.Table,
        n_texts: int,
        context_tokens: int,
        shard_tokens: int,
        page_words: int,
    ) -> "Vocabulary":
        """Build the vocabulary from the number of ``words`` per ``count`` and the number of training texts."""
        tiers = tiers.sort_by([("count", "descending")])
        counts = tiers["count"].to_numpy()
        n_words = tiers["words"].to_numpy()
        is_rare = counts == 1
        sizes = [
            n_words.sum() + (n_texts > 0),
            n_words[is_rare].sum(),
            n_words.sum() // page_words + 1,
            FIRST_WORD + page_words,
        ]
        counts = np.append(
            [n_texts, counts[is_rare] @ n_words[is_rare], 0], counts[~is_rare]
        )
        n_words = np.append([1] * FIRST_WORD, n_words[~is_rare])

        n_splits = counts // context_tokens + 1
        first_context = lengths_to_offsets(n_words * n_splits)
        load = np.maximum(counts // n_splits, 1)
        load_offsets = lengths_to_offsets(n_words * n_splits * load)
        shard_starts = np.arange(0, load_offsets[-1], shard_tokens)
        tier = _find_range_index(load_offsets, shard_starts)
        edges = first_context[tier] + (shard_starts - load_offsets[tier]) // load[tier]
        first_id = lengths_to_offsets(n_words)
        first_unsplit_tier = np.flatnonzero(n_splits > 1).max(initial=-1) + 1
        edges = np.union1d(edges, first_context[[first_unsplit_tier, -1]])
        return cls(
            counts,
            first_id,
            first_context,
            edges,
            np.array([*sizes, first_id[first_unsplit_tier]]),
        )

    @property
    def shards(self) -> int:
        """Number of shards in the model."""
        return len(self.shard_edges) - 1

    @property
    def pages(self) -> int:
        """Number of page files that the words are partitioned into."""
        return int(self.sizes[2])

    @property
    def head_ids(self) -> int:
        """Exclusive upper bound of the ids in the head page, the frequent-word table that every task memory-maps."""
        return int(self.sizes[3])

    @property
    def split_ids(self) -> int:
        """Number of leading ids treated as split words."""
        return int(self.sizes[4])

    @property
    def split_shards(self) -> int:
        """Number of leading shards reserved for split words."""
        return int(
            _find_range_index(
                self.shard_edges,
                self.first_context[_find_range_index(self.first_id, self.split_ids)],
            )
        )

    @property
    def id_count(self) -> int:
        """Total number of ids."""
        return int(self.first_id[-1])

    @property
    def tokens(self) -> int:
        """Total number of tokens in the training texts."""
        return int(self.counts @ np.diff(self.first_id))

    @property
    def smoothed_total(self) -> float:
        """Total training token count, including pseudo-counts."""
        return self.tokens + PSEUDO_COUNT * (self.sizes[0] + 1)

    @property
    def smoothed_rare(self) -> float:
        """Portion of ``smoothed_total`` assigned to rare and unknown words."""
        return self.counts[RARE] + PSEUDO_COUNT * (self.sizes[1] + 1)

    def counts_of(self, ids: np.ndarray) -> np.ndarray:
        """Return the training count of each id."""
        return self.counts[_find_range_index(self.first_id, ids)]

    def unigram(self, ids: np.ndarray) -> np.ndarray:
        """Return the smoothed unigram probability of each id."""
        return np.where(
            ids == RARE, self.smoothed_rare, self.counts_of(ids) + PSEUDO_COUNT
        ) / (
            # With no training texts the end token is missing from the total, but it still has a pseudo-count.
            self.smoothed_total
            + PSEUDO_COUNT * (self.counts[END] == 0)
        )

    def contexts_of(self, middle: np.ndarray, salt: np.ndarray) -> np.ndarray:
        """Return the context of each middle word. For a split word, the id ``salt`` selects among its contexts."""
        tier = _find_range_index(self.first_id, middle)
        n_splits = self._slices()[tier]
        return (
            self.first_context[tier]
            + (middle - self.first_id[tier]) * n_splits
            + salt % n_splits
        )

    def middles_of(self, contexts: np.ndarray) -> np.ndarray:
        """Return the middle word id of each context."""
        tier = _find_range_index(self.first_context, contexts)
        return (
            self.first_id[tier]
            + (contexts - self.first_context[tier]) // self._slices()[tier]
        )

    def trigrams(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (context, first word, word) per token of concatenated texts, left-padding each text with two ENDs."""
        middle = np.roll(ids, 1)
        first = np.where(middle == END, END, np.roll(ids, 2))
        return self.contexts_of(middle, first), first, ids

    def lookups(self, ids: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return (token position, context, first word, word) for every scoring lookup, ordered by position.

        A token that follows a split word needs two lookups. The context salted by the token holds its bigram
        cost, and the context salted by the first word holds the trigram adjustment to that cost.
        """
        middle = np.roll(ids, 1)
        split_idx = np.flatnonzero(middle < self.split_ids)
        bigrams = (
            split_idx,
            self.contexts_of(middle[split_idx], ids[split_idx]),
            ANY,
            ids[split_idx],
        )
        return tuple(
            np.insert(x, split_idx, values)
            for x, values in zip((np.arange(len(ids)), *self.trigrams(ids)), bigrams)
        )

    def to_shards(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each context's shard and its offset within that shard."""
        shard = _find_range_index(self.shard_edges, contexts)
        return shard, contexts - self.shard_edges[shard]

    def _slices(self) -> np.ndarray:
        return np.diff(self.first_context) // np.diff(self.first_id)


def _find_range_index(edges: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.searchsorted(edges, values, side="right") - 1
