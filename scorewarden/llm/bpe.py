"""Byte-pair encoding and decoding, with a memory-mapped lexicon of frequent words to speed up encoding.

Spark counts the words in the corpus. The most frequent are encoded once and compiled with their ids into
a minimal transducer, which is written to shared storage and memory-mapped by the tasks. All other words
are encoded on the fly, so the lexicon affects performance but never the ids.

The tokenizer file uses the ``tokenizers`` library format and must define a byte-level BPE that lower-cases,
drops whitespace and uses an end-of-word suffix. The ids match the library's output without special tokens added.
"""

import json
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from scorewarden.llm.arrays import (
    Ragged,
    iter_text_chunks,
    lengths_to_offsets,
    split_words,
    utf8_bytes,
)
from scorewarden.llm.columns import constant_array
from scorewarden.llm.corpus import scratch_path
from scorewarden.llm.mapped import map_arrays, write_arrays
from scorewarden.llm.merges import MergeTable, bytes_to_unicode
from scorewarden.llm.transducer import WordTransducer

# Preprocessing that the tokenizer file must specify: the NFC-normalised, lower-cased text is split into
# contractions, runs of letters, single digits and runs of other symbols.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_MAX_LEXICON_WORD_BYTES = 64

# Text that cannot be split by character class alone: anything beyond Latin Extended-A, apostrophes,
# Latin-1 whitespace, and the one capital letter that lower-cases to two characters.
_SLOW_PATH_PATTERN = r"[^\x00-\x{17f}]|['\x85\xa0İ]"
_LETTER, _NUMBER, _SIGN = np.arange(3, dtype=np.int8)
_CHAR_CLASSES = np.array(
    [
        {"L": _LETTER, "N": _NUMBER}.get(unicodedata.category(chr(x))[0], _SIGN)
        for x in range(0x180)
    ]
)


@dataclass(frozen=True)
class WordSplitter:
    """Pre-tokenizer that splits texts into independently encoded words. A special token counts as a word."""

    special: tuple[str, ...]

    def split(self, texts: pa.Array) -> tuple[pa.Array, Ragged]:
        """Return the distinct words, and each text as indices into them.

        Words never span whitespace, so only the distinct whitespace-delimited segments are processed.
        Plain Latin segments take a vectorised fast path. The rest fall back to the ``tokenizers`` normaliser
        and pre-tokenizer, because that library's Unicode tables differ from Python's for newer scripts.
        """
        segments, indices = split_words(texts)
        slow_path_pattern = "|".join(
            [_SLOW_PATH_PATTERN, *map(re.escape, self.special)]
        )
        is_simple = ~pc.match_substring_regex(segments, slow_path_pattern).to_numpy(
            zero_copy_only=False
        )
        words = pa.concat_arrays(
            [
                _split_simple_text(segments.filter(is_simple)),
                self._cut_unusual(segments.filter(~is_simple)),
            ]
        )
        encoded = words.flatten().dictionary_encode()
        by_segment = Ragged(
            encoded.indices.to_numpy(), words.value_lengths().to_numpy()
        )
        return encoded.dictionary, _expand(
            Ragged(
                _stable_partition_positions(is_simple)[indices.values], indices.lengths
            ),
            by_segment,
        )

    def _cut_unusual(self, segments: pa.Array) -> pa.ListArray:
        normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        pre_tokenizer = pre_tokenizers.Split(
            Regex(_WORD_PATTERN), "removed", invert=True
        )
        longest_first = sorted(self.special, key=len, reverse=True)
        special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        def iter_words(segment: str) -> Iterator[str]:
            for part in special_pattern.split(segment):
                if part in self.special:
                    yield part
                else:
                    yield from (
                        word
                        for word, _ in pre_tokenizer.pre_tokenize_str(
                            normalizer.normalize_str(part)
                        )
                    )

        return pa.array(
            [list(iter_words(segment)) for segment in segments.to_pylist()],
            pa.list_(pa.string()),
        )


@dataclass(frozen=True)
class BytePairCodec:
    """Column expressions for BPE encoding and decoding. Rows are processed independently, without a shuffle."""

    location: str
    tokens: tuple[str, ...]
    special: dict[str, int]
    word_end: str

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as an array of token ids. NULL, empty or blank text returns an empty array."""
        location = self.location
        special_tokens = self.special

        @F.arrow_udf("array<int>")
        def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for word_indices, ids in _encode_words(batches, location, special_tokens):
                yield _expand(word_indices, ids).to_arrow()

        return token_ids(text)

    def count(self, text: Column | str) -> Column:
        """Count the tokens that ``encode`` would return, without materialising the array."""
        location = self.location
        special_tokens = self.special

        @F.arrow_udf("long")
        def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for word_indices, ids in _encode_words(batches, location, special_tokens):
                yield pa.array(
                    Ragged(
                        ids.lengths[word_indices.values], word_indices.lengths
                    ).sums()
                )

        return token_count(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode ids to space-separated tokens, matching ``tokenizers`` when no decoder is configured.

        Unknown and NULL ids are skipped, and a NULL array returns NULL.
        """
        tokens = constant_array(self.tokens, "string")
        return F.array_join(
            F.transform(ids, lambda token_id: F.get(tokens, token_id)), " "
        )

    def decode_words(self, ids: Column | str) -> Column:
        """Like ``decode``, but return readable text: the normalised words, joined by spaces."""
        char_to_hex = {
            ord(char): f"{byte:02x}" for byte, char in enumerate(bytes_to_unicode())
        }

        def token_to_hex(token: str) -> str:
            if token in self.special:
                return f"{token} ".encode().hex()
            return token.removesuffix(self.word_end).translate(
                char_to_hex
            ) + "20" * token.endswith(self.word_end)

        hex_tokens = constant_array(map(token_to_hex, self.tokens), "string")
        hex_text = F.array_join(
            F.transform(ids, lambda token_id: F.get(hex_tokens, token_id)), ""
        )
        return F.rtrim(F.make_valid_utf8(F.unhex(hex_text).cast("string")))


def compile_codec(
    docs: DataFrame,
    tokenizer_file: str,
    text_column: str = "text",
    lexicon_words: int = 50_000,
) -> BytePairCodec:
    """Build a codec whose lexicon holds the ``lexicon_words`` most frequent words in ``docs``, which may be empty.

    Only the driver reads ``tokenizer_file``; tasks load what they need from shared storage.
    """
    config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    _check_supported(config)
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    merge_table = MergeTable.from_model(config["model"])

    word_counts = _count_words(
        docs.select(text_column), WordSplitter(tuple(special_tokens))
    )
    word_counts = word_counts.filter(
        (F.col("count") > 1) & (F.octet_length("word") <= _MAX_LEXICON_WORD_BYTES)
    )
    words = (
        word_counts.orderBy(F.desc("count"), "word")
        .limit(lexicon_words)
        .toArrow()["word"]
        .combine_chunks()
    )
    ids = merge_table.encode(utf8_bytes(words)).to_arrow().to_pylist()
    lexicon = WordTransducer.compile(
        {word.encode(): tuple(x) for word, x in zip(words.to_pylist(), ids)}
    )

    location = scratch_path(docs.sparkSession, "lexicon")
    write_arrays(location, lexicon._asdict() | merge_table._asdict())
    vocabulary = config["model"]["vocab"] | special_tokens
    tokens = tuple(sorted(vocabulary, key=vocabulary.get))
    return BytePairCodec(
        location, tokens, special_tokens, config["model"]["end_of_word_suffix"]
    )


def _check_supported(config: dict) -> None:
    model = config["model"]
    added_tokens = config["added_tokens"]
    ids = {*model.get("vocab", {}).values(), *(token["id"] for token in added_tokens)}
    supported = (
        model["type"] == "BPE"
        and model.get("end_of_word_suffix")
        and ids == set(range(len(ids)))
        and not any(
            model.get(x)
            for x in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and not any(
            token[x] for token in added_tokens for x in ("single_word", "normalized")
        )
        and (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
        and config["decoder"] is None
    )
    if not supported:
        raise ValueError(
            "expected a lower-casing byte-level BPE with word ends and no decoder"
        )


def _split_simple_text(segments: pa.Array) -> pa.ListArray:
    """Split each segment into lower-case words, starting a new word at every digit or character class change."""
    data, lengths = utf8_bytes(pc.utf8_lower(segments))
    char_starts = np.flatnonzero(data >> 6 != 0b10)
    code_points = data[char_starts].astype(np.int16)
    is_multibyte = code_points >= 0x80
    code_points[is_multibyte] = (code_points[is_multibyte] & 0x1F) << 6 | data[
        char_starts[is_multibyte] + 1
    ] & 0x3F
    classes = _CHAR_CLASSES[code_points]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[char_starts] = (classes != np.roll(classes, 1)) | (classes == _NUMBER)
    is_boundary[lengths_to_offsets(lengths)] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(offsets, lengths_to_offsets(lengths)).astype(np.int32), words
    )


def _count_words(texts: DataFrame, splitter: WordSplitter) -> DataFrame:
    def count_per_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batch[0] for batch in batches):
            words, word_indices = splitter.split(chunk)
            yield pa.record_batch(
                {
                    "word": words,
                    "count": np.bincount(word_indices.values, minlength=len(words)),
                }
            )

    return (
        texts.mapInArrow(count_per_chunk, "word string, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def _encode_words(
    batches: Iterator[pa.Array], location: str, special_tokens: dict[str, int]
) -> Iterator[tuple[Ragged, Ragged]]:
    """For each chunk, yield the texts as indices into its distinct words, and the token ids of those words."""
    arrays = map_arrays(location)
    lexicon, merge_table = (
        cls(*(arrays[name] for name in cls._fields))
        for cls in (WordTransducer, MergeTable)
    )
    splitter = WordSplitter(tuple(special_tokens))
    for chunk in iter_text_chunks(batches):
        words, word_indices = splitter.split(chunk)
        is_special = pc.is_in(
            words, pa.array(list(special_tokens), pa.string())
        ).to_numpy(zero_copy_only=False)
        special_idx, regular_idx = np.flatnonzero(is_special), np.flatnonzero(
            ~is_special
        )
        found, lexicon_ids = lexicon.transduce(utf8_bytes(words.take(regular_idx)))
        merged_ids = merge_table.encode(utf8_bytes(words.take(regular_idx[~found])))
        special_ids = np.array(
            [special_tokens[word] for word in words.take(special_idx).to_pylist()],
            np.int32,
        )
        ids = Ragged(
            *map(
                np.concatenate,
                zip(
                    lexicon_ids,
                    merged_ids,
                    Ragged(special_ids, np.ones_like(special_idx)),
                ),
            )
        )
        yield word_indices, ids.take(
            np.argsort(
                np.concatenate([regular_idx[found], regular_idx[~found], special_idx])
            )
        )


def _stable_partition_positions(mask: np.ndarray) -> np.ndarray:
    """Return each row's position after a stable partition that moves rows where ``mask`` is true to the front."""
    return np.where(mask, np.cumsum(mask), mask.sum() + np.cumsum(~mask)) - 1


def _expand(indices: Ragged, lookup: Ragged) -> Ragged:
    """Replace each index in ``indices`` with the values of the corresponding row of ``lookup``."""
    expanded = lookup.take(indices.values)
    return Ragged(expanded.values, Ragged(expanded.lengths, indices.lengths).sums())
