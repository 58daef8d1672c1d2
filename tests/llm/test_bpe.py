"""Test BPE encoding and decoding against the tokenizers library, and the transducer against dictionary lookups."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scorewarden.llm.arrays import utf8_bytes
from scorewarden.llm.bpe import compile_codec
from scorewarden.llm.transducer import WordTransducer
from tests.llm.support import make_edge_case_rows, generate_text, table

WORDS = st.text("abé", min_size=1, max_size=5)


def get_tokenizer_path(name="word_bpe_49k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@settings(deadline=None)
@given(
    st.dictionaries(WORDS, st.lists(st.integers(0, 2), max_size=4).map(tuple)),
    st.lists(WORDS),
)
def test_transducer_matches_dictionary_lookup(lexicon, extra_words):
    query_words = [*extra_words, *lexicon]
    transducer = WordTransducer.compile(
        {word.encode(): ids for word, ids in lexicon.items()}
    )
    in_lexicon, ids = transducer.transduce(
        utf8_bytes(pa.array(query_words, pa.string()))
    )
    assert in_lexicon.tolist() == [word in lexicon for word in query_words]
    assert ids.to_arrow().to_pylist() == [
        list(lexicon[word]) for word in query_words if word in lexicon
    ]


def test_common_suffixes_share_states():
    suffixes = {b"alk": (), b"alked": (7,), b"alking": (8,)}
    lexicon = {
        stem + suffix: (stem[0], *ids)
        for stem in (b"b", b"t", b"w")
        for suffix, ids in suffixes.items()
    }
    # Transitions: three initial letters, the shared a-l-k, e-d and i-n-g paths, and two for end of word.
    assert len(WordTransducer.compile(lexicon).keys) == 3 + 3 + 2 + 3 + 2


def make_edge_case_texts():
    rng = random.Random(0)
    unicode_chars = [
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    fragments = [
        *map(chr, range(0x180)),
        *"   ''́",
        "'s",
        "'LL",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
    ]
    return [
        *("".join(rng.choices(fragments, k=200)) for _ in range(100)),
        *(
            "".join(rng.choices(unicode_chars, k=30) + rng.choices(fragments, k=5))
            for _ in range(300)
        ),
        *(
            pattern * count
            for pattern in ("a", "ha", "!", "🙂")
            for count in (2, 3, 7, 47, 49, 97, 500)
        ),
        generate_text(0, 200).replace(" ", ""),
        "It's 2024!!<|endoftext|>Don't é<|endoftext|>́",
    ]


@pytest.mark.parametrize("lexicon_words", [0, 50_000])
def test_encode_and_decode_match_library_for_any_lexicon_size(spark, lexicon_words):
    docs = table(spark, [*enumerate(make_edge_case_texts()), *make_edge_case_rows()])
    codec = compile_codec(docs, get_tokenizer_path(), "text", lexicon_words)
    reference = Tokenizer.from_file(get_tokenizer_path())
    encoded = docs.select(
        "text", codec.encode("text").alias("ids"), codec.count("text")
    )
    rows = encoded.withColumn("decoded", codec.decode("ids")).collect()
    assert len(rows) == docs.count()
    for text, ids, count, decoded in rows:
        assert ids == reference.encode(text or "", add_special_tokens=False).ids
        assert (count, decoded) == (
            len(ids),
            reference.decode(ids, skip_special_tokens=False),
        )


def test_codec_compiled_from_empty_table_round_trips_words(spark):
    codec = compile_codec(table(spark, []), get_tokenizer_path())
    docs = table(spark, [(1, "Grüße,\n世界! It's 42<|endoftext|>")])
    row = docs.select(
        codec.decode_words(codec.encode("text")), codec.decode(F.lit([-1, 10**6, 0]))
    ).first()
    assert tuple(row) == ("grüße , 世界 ! it 's 4 2 <|endoftext|>", "!")
    assert table(spark, []).select(codec.encode("text")).collect() == []


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="word ends"):
        compile_codec(table(spark, []), get_tokenizer_path("byte_bpe_50k.json"))
