"""Test token alignment against the tokenizer libraries and a brute-force comparison of byte ranges."""

import hashlib
import os
from collections import Counter
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from scorewarden.llm import queries
from scorewarden.llm.alignment import align_tokenizers
from scorewarden.llm.arrays import Ragged
from scorewarden.llm.byte_tokenizers import ByteLevelBpe, SentencePieces
from scorewarden.llm.token_windows import Spellings, WindowMemo
from tests.llm.support import sort_rows, make_edge_case_rows, generate_text, table

# Synthetic texts: runs of spaces, special token strings, and a literal U+2581 that SentencePiece cannot round-trip.
EDGE_CASE_TEXTS = [
    "two  spaces,   three and                    twenty ",
    "  leading\n\n  and trailing \t ",
    "<|endoftext|> <s> </s> <unk> <0x41>",
    "a literal ▁ mark",
    "don't   they'll 12345 6.7e8",
    "中文没有空格 🙂🙂 naïve café     �",
    " ",
]


@pytest.fixture(scope="module")
def paths():
    return [
        f"{os.environ['TOKENIZER_DIR']}/{name}"
        for name in (queries.BYTE_LEVEL_FILE, queries.SENTENCE_PIECE_FILE)
    ]


@pytest.fixture(scope="module")
def pair(paths):
    return ByteLevelBpe.load(paths[0]), SentencePieces.load(paths[1])


@pytest.fixture(scope="module")
def libraries(paths):
    tokenizer_a = Tokenizer.from_file(paths[0])
    tokenizer_b = SentencePieceProcessor(model_file=paths[1])
    tokenizer_a.encode_special_tokens = True
    return (
        lambda text: tokenizer_a.encode(" " + text, add_special_tokens=False).ids,
        tokenizer_b.encode,
    )


def align(text, pair, libraries):
    """Align a text byte by byte and return both token id lists, the alignment groups and the links."""
    ids = [encode(text or "") for encode in libraries]
    token_bytes = [
        [tokenizer.spellings[i] for i in side] for tokenizer, side in zip(pair, ids)
    ]
    if not text or any(b"".join(side) != b" " + text.encode() for side in token_bytes):
        return [], [], [], []
    byte_to_token = [
        [position for position, token in enumerate(side) for _ in token]
        for side in token_bytes
    ]
    links = [(ids[0][i], ids[1][j]) for i, j in set(zip(*byte_to_token))]
    offset_maps = [
        {end: count for count, end in enumerate(accumulate(map(len, side), initial=0))}
        for side in token_bytes
    ]
    boundaries = sorted(offset_maps[0].keys() & offset_maps[1].keys())
    groups = [
        [side[index[start] : index[end]] for side, index in zip(ids, offset_maps)]
        for start, end in zip(boundaries, boundaries[1:])
    ]
    return *ids, groups, links


def brute_force_alignment(rows, pair, libraries):
    aligned = [(doc_id, *align(text, pair, libraries)) for doc_id, text in rows]
    counts = Counter(link for *_, links in aligned for link in links)
    max_counts = Counter()
    for (_, b), count in counts.items():
        max_counts[b] = max(max_counts[b], count)
    documents, tokens = [], []
    for doc_id, a, b, groups, links in aligned:
        serialised_groups = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        link_stats = sum(counts[link] == max_counts[link[1]] for link in links), sum(
            counts[link] for link in links
        )
        documents.append(
            (
                doc_id,
                len(a),
                len(b),
                len(groups),
                len(links),
                *link_stats,
                serialised_groups,
            )
        )
        tokens.append(
            (doc_id, a, b, *([len(group[side]) for group in groups] for side in (0, 1)))
        )
    return (
        documents,
        tokens,
        [
            (*link, count, count == max_counts[link[1]])
            for link, count in counts.items()
        ],
    )


def test_all_three_tables_match_brute_force(spark, pair, libraries):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_text(i, 50) for i in range(20)),
                *[generate_text(0, 50)] * 15,
            ]
        ),
        *make_edge_case_rows(),
    ]
    aligned = align_tokenizers(table(spark, rows), *pair)
    tables = aligned.documents(), aligned.tokens(), aligned.link_counts()
    for actual, expected in zip(tables, brute_force_alignment(rows, pair, libraries)):
        assert sort_rows(actual.collect()) == sort_rows(expected)
    assert {row.doc_id for row in tables[0].where("n_a = 0").collect()} == {
        3,
        900,
        901,
        None,
    }


def test_query_matches_brute_force(spark, small_dir, pair, libraries):
    rows = pd.read_parquet(
        f"{small_dir}/documents.parquet", columns=["doc_id", "text"]
    ).itertuples(index=False)
    documents, *_ = brute_force_alignment(rows, pair, libraries)
    expected = [
        (*row, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *row, groups in documents
    ]
    assert sort_rows(queries.token_alignments(spark, small_dir).collect()) == sort_rows(
        expected
    )


def test_ranked_encoder_matches_library_across_unicode_scripts(pair, libraries):
    code_points = (
        code_point for code_point in range(0x20000) if not 0xD800 <= code_point < 0xE000
    )
    text = "".join(
        f"{chr(code_point)}'s  {chr(code_point)}" for code_point in code_points
    )
    encode = pair[0].encoder()
    assert pair[0].ranked
    for start in range(0, len(text), 100_000):
        chunk = text[start : start + 100_000]
        assert encode(chunk).tolist() == libraries[0](chunk)
        assert (
            b"".join(pair[0].spellings[i] for i in encode(chunk))
            == b" " + chunk.encode()
        )
    assert len(encode(" " * 1_100_000 + "a")) == 1_100_001


def test_windows_are_deduplicated_and_split_only_at_shared_boundaries():
    spellings = Spellings.of([b" ", b" a", b"b"]), Spellings.of([b"  ", b"a", b" ab"])
    # The texts are " ab ab  a" and " ab". Only tokenizer A has a token boundary between the two spaces.
    ids_a = Ragged(np.array([1, 2, 1, 2, 0, 1, 1, 2], np.int32), np.array([6, 2]))
    ids_b = Ragged(np.array([2, 2, 0, 1, 2], np.int32), np.array([4, 1]))
    memo = WindowMemo.of(ids_a, ids_b, spellings)
    assert [x.to_arrow().to_pylist() for x in memo] == [
        [[1, 2], [0, 1]],
        [[2], [0, 1]],
        [[0, 0, 1], [0]],
    ]
    assert memo.written_groups(memo.align(spellings), spellings).to_pylist() == [
        "1,2|2;1,2|2;0,1|0,1",
        "1,2|2",
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_tokens_has_no_links(spark, pair, rows):
    aligned = align_tokenizers(table(spark, rows), *pair)
    assert sort_rows(aligned.documents().collect()) == [
        (doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id, _ in rows
    ]
    assert aligned.link_counts().count() == 0 and aligned.tokens().count() == len(rows)
