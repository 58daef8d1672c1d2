"""Align two tokenisations of the same texts window by window, computing each distinct window only once.

An *anchor* is a byte offset at which a token ends in both tokenisations and the next one starts with a space.
Anchors are verified against byte lengths, because one tokenizer may emit two spaces as a token where the other
emits a space and a word. Anchors split a text into windows of token ids, mostly single words. No link or group
crosses an anchor, so a window's alignment depends only on its two id tuples, which form the memoisation key.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scorewarden.llm.arrays import Ragged, lengths_to_offsets

# -1 is never a valid token id, so it safely delimits the two id tuples in a window key.
_SEPARATOR = np.int32(-1).tobytes()


class Spellings(NamedTuple):
    """Lookup tables indexed by token id: ``bytes``, byte length, leading-space flag and the id as a decimal string."""

    bytes: pa.Array
    sizes: np.ndarray
    space_marked: np.ndarray
    digits: pa.Array

    @classmethod
    def of(cls, token_bytes: Sequence[bytes]) -> "Spellings":
        """Build the lookup tables from a tokenizer's vocabulary."""
        table = pa.array(token_bytes, pa.binary())
        space_prefixed = pc.starts_with(table, " ").to_numpy(zero_copy_only=False)
        return cls(
            table,
            pc.binary_length(table).to_numpy(),
            space_prefixed,
            pa.array(range(len(table))).cast(pa.string()),
        )

    def spell_out(self, tokens: Ragged) -> pa.Array:
        """Decode each row of token ids to bytes."""
        return pc.binary_join(
            Ragged(self.bytes.take(tokens.values), tokens.lengths).to_arrow(), b""
        )


class WindowMemo(NamedTuple):
    """Token ids of the distinct windows in tokenisations ``a`` and ``b``, and each text as indices into them."""

    a: Ragged
    b: Ragged
    texts: Ragged

    @classmethod
    def of(
        cls, a: Ragged, b: Ragged, vocabs: tuple[Spellings, Spellings]
    ) -> "WindowMemo":
        """Split two tokenisations at their anchors. Each text must decode to the same space-prefixed bytes in both."""
        candidates = [
            np.flatnonzero(vocab.space_marked[tokens.values])
            for tokens, vocab in zip((a, b), vocabs)
        ]
        starts = [
            lengths_to_offsets(vocab.sizes[tokens.values])[idx]
            for tokens, vocab, idx in zip((a, b), vocabs, candidates)
        ]
        anchors = [
            idx[np.isin(offsets, other, kind="table")]
            for idx, offsets, other in zip(candidates, starts, starts[::-1])
        ]
        windows = [
            Ragged(x.values, np.diff(idx, append=len(x.values)))
            for x, idx in zip((a, b), anchors)
        ]

        keys = pc.binary_join_element_wise(
            *(x.to_binary() for x in windows), _SEPARATOR
        ).dictionary_encode()
        window_ids = keys.indices.to_numpy()
        representatives = np.empty(len(keys.dictionary), np.int64)
        representatives[window_ids] = np.arange(len(window_ids))
        windows_per_text = np.diff(
            np.searchsorted(anchors[0], lengths_to_offsets(a.lengths))
        )
        return cls(
            *(x.take(representatives) for x in windows),
            Ragged(window_ids, windows_per_text)
        )

    def totals(self, per_window: np.ndarray) -> np.ndarray:
        """Sum a per-window value over the windows of each text."""
        return Ragged(per_window[self.texts.values], self.texts.lengths).sums()

    def expand(self, per_window: Ragged) -> Ragged:
        """Concatenate per-window rows into one row per text."""
        return Ragged(
            per_window.take(self.texts.values).values, self.totals(per_window.lengths)
        )

    def align(self, vocabs: tuple[Spellings, Spellings]) -> "WindowAlignments":
        """Align the distinct windows. Each byte range between consecutive token boundaries is one link."""
        token_sizes = [
            vocab.sizes[tokens.values]
            for tokens, vocab in zip((self.a, self.b), vocabs)
        ]
        window_ends = lengths_to_offsets(Ragged(token_sizes[0], self.a.lengths).sums())
        is_token_end = np.zeros((2, window_ends[-1] + 1), bool)
        for mask, sizes in zip(is_token_end, token_sizes):
            mask[np.cumsum(sizes)] = True
        link_ends = np.flatnonzero(is_token_end.any(axis=0))
        is_token_end = is_token_end[:, link_ends]
        cumulative_tokens = is_token_end.cumsum(axis=1)
        is_group_end = is_token_end.all(axis=0)

        n_links = np.diff(np.searchsorted(link_ends, window_ends, side="right"))
        n_groups = Ragged(is_group_end, n_links).sums()
        a_idx, b_idx = cumulative_tokens - is_token_end
        pairs = self.a.values[a_idx].astype(np.int64) << 32 | self.b.values[b_idx]
        group_sizes = np.diff(cumulative_tokens[:, is_group_end], prepend=0)
        return WindowAlignments(
            Ragged(pairs, n_links), *(Ragged(sizes, n_groups) for sizes in group_sizes)
        )

    def written_groups(
        self, alignments: "WindowAlignments", vocabs: tuple[Spellings, Spellings]
    ) -> pa.Array:
        """Serialise each text's alignment groups as ``a1,a2|b1;a3|b2,b3``."""

        def join_rows(parts: pa.Array, lengths: np.ndarray, separator: str) -> pa.Array:
            return pc.binary_join(Ragged(parts, lengths).to_arrow(), separator)

        sides = zip((self.a, self.b), (alignments.a_sizes, alignments.b_sizes), vocabs)
        id_strings = (
            join_rows(vocab.digits.take(tokens.values), sizes.values, ",")
            for tokens, sizes, vocab in sides
        )
        windows = join_rows(
            pc.binary_join_element_wise(*id_strings, "|"),
            alignments.a_sizes.lengths,
            ";",
        )
        return join_rows(windows.take(self.texts.values), self.texts.lengths, ";")


class WindowAlignments(NamedTuple):
    """Per-window ``links``, packed as ``a_id << 32 | b_id``, and each group's token count on either side."""

    links: Ragged
    a_sizes: Ragged
    b_sizes: Ragged
