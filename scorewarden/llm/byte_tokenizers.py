"""A common interface to byte-level BPE and SentencePiece: encode full texts and look up each token's bytes.

Both prepend a space to the text, add no special tokens, and treat special token strings as plain text.
Each tokenizer embeds the contents of its file, so executors do not need a copy of the file.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache
from pathlib import Path
from typing import Protocol

import numpy as np
import sentencepiece
import tiktoken
import tokenizers

Encoder = Callable[[str], Sequence[int]]

# The standard pre-tokenisation pattern for byte-level BPE.
_BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to themselves in a byte-level vocabulary. The rest map to consecutive code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SPACE_MARK = "▁"

# Longer texts could overflow the stack of tiktoken's regex engine.
_MAX_RANKED_CHARS = 500_000


class ByteTokenizer(Protocol):
    """A tokenizer whose tokens map to byte sequences. ``spellings`` holds the bytes for each token id."""

    spellings: Sequence[bytes]

    def encoder(self) -> Encoder:
        """Build a function that encodes a text to token ids, adding a prefix space."""


@dataclass(frozen=True)
class ByteLevelBpe:
    """A byte-level BPE tokenizer in the ``tokenizers`` library format.

    ``ranked`` means that it uses the standard pattern and its ids follow merge order. In that case
    ``tiktoken`` produces the same ids in a third of the time.
    """

    definition: str
    spellings: Sequence[bytes]
    ranked: bool

    @classmethod
    def load(cls, path: str) -> "ByteLevelBpe":
        """Load a tokenizer from its JSON file."""
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        vocabulary = config["model"]["vocab"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        non_printable = (byte for byte in range(256) if byte not in _PRINTABLE)
        char_to_byte = dict(enumerate(non_printable, start=0x100))
        ids = vocabulary | {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        token_bytes = [
            token.translate(char_to_byte).encode("latin-1", "replace")
            for token in sorted(ids, key=ids.get)
        ]
        merge_ids = [
            vocabulary["".join(merge).replace(" ", "")]
            for merge in config["model"]["merges"]
        ]
        is_standard = [pre_tokenizer.get(name) for name in ("type", "use_regex")] == [
            "ByteLevel",
            True,
        ] and not config["normalizer"]
        ranked = (
            is_standard
            and merge_ids == sorted(set(merge_ids))
            and all(token["special"] for token in config["added_tokens"])
        )
        return cls(definition, token_bytes, ranked)

    def encoder(self) -> Encoder:
        """Build a function that encodes a text to token ids, adding a prefix space."""
        ranks = {
            token_bytes: token_id for token_id, token_bytes in enumerate(self.spellings)
        }
        fast_tokenizer = tiktoken.Encoding(
            "byte-level",
            pat_str=_BYTE_LEVEL_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

        @cache
        def get_fallback_tokenizer() -> tokenizers.Tokenizer:
            tokenizer = tokenizers.Tokenizer.from_str(self.definition)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            tokenizer.encode_special_tokens = True
            return tokenizer

        def encode(text: str) -> Sequence[int]:
            if self.ranked and len(text) <= _MAX_RANKED_CHARS:
                return fast_tokenizer.encode_to_numpy(" " + text, disallowed_special=())
            return np.array(
                get_fallback_tokenizer()
                .encode(" " + text, add_special_tokens=False)
                .ids
            )

        return encode


@dataclass(frozen=True)
class SentencePieces:
    """A ``sentencepiece`` model that adds the prefix space itself."""

    definition: bytes
    spellings: Sequence[bytes]

    @classmethod
    def load(cls, path: str) -> "SentencePieces":
        """Load a tokenizer from its model file."""
        definition = Path(path).read_bytes()
        model = sentencepiece.SentencePieceProcessor(model_proto=definition)

        def id_to_bytes(token_id: int) -> bytes:
            piece = model.id_to_piece(token_id)
            return (
                bytes([int(piece[1:-1], 16)])
                if model.is_byte(token_id)
                else piece.replace(_SPACE_MARK, " ").encode()
            )

        return cls(
            definition,
            [id_to_bytes(token_id) for token_id in range(model.get_piece_size())],
        )

    def encoder(self) -> Encoder:
        """Build a function that encodes a text to token ids, adding a prefix space."""
        return sentencepiece.SentencePieceProcessor(
            model_proto=self.definition
        ).encode_as_numpy
