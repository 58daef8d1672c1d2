"""Test best-fit packing against a brute-force search, and check the packing plan's invariants."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from scorewarden.llm.packing import (
    SEQUENCE_COSTS,
    best_fit,
    pack_sequences,
    pack_tokens,
)
from tests.llm.support import sort_rows
from tests.support import create_df_from_columns, to_pandas

# Per token, length 8 is cheapest, then 16, then 4.
COSTS = {4: 6.0, 8: 8.0, 16: 20.0}


@given(st.lists(st.integers(1, 16)))
def test_best_fit_matches_brute_force(sizes):
    sizes = sorted(sizes, reverse=True)
    remaining_capacities = []
    expected = []
    for size in sizes:
        if max(remaining_capacities, default=0) < size:
            remaining_capacities.append(8 if size <= 8 else 16)
        expected.append(
            remaining_capacities.index(
                min(capacity for capacity in remaining_capacities if capacity >= size)
            )
        )
        remaining_capacities[expected[-1]] -= size
    assert best_fit(sizes, COSTS).sequence == expected


def test_sequences_start_at_cheapest_capacity_and_shrink_to_fit():
    packing = best_fit([10, 7, 6, 3, 1], COSTS)
    assert packing == ([0, 1, 0, 2, 1], [0, 0, 10, 0, 7], [16, 8, 3], [16, 8, 4])


def test_every_token_is_packed_once_with_high_utilisation(spark):
    token_counts = np.append(
        np.random.default_rng(0).lognormal(6.3, 1.1, 4000).astype(int) + 1,
        [300] * 2000 + [10**6],
    )
    docs = create_df_from_columns(
        spark,
        doc_id=range(len(token_counts)),
        n=token_counts,
        pool=token_counts,
        piece=token_counts,
    )
    plan = pack_sequences(docs, "n", pool_size=2000)
    assert sort_rows(plan.collect()) == sort_rows(
        pack_sequences(docs.coalesce(1), "n", pool_size=2000).collect()
    )

    plan = to_pandas(plan)
    for group_key, start_col, total_col in (
        ("doc_id", "piece_start", "n_tokens"),
        ("sequence_id", "offset", "sequence_tokens"),
    ):
        rows = plan.sort_values(start_col)
        assert (
            rows.groupby(group_key).piece_tokens.cumsum()
            == rows[start_col] + rows.piece_tokens
        ).all()
        assert (
            rows.groupby(group_key).piece_tokens.transform("sum") == rows[total_col]
        ).all()
    assert (plan.groupby("doc_id").size() == -(-token_counts // 8192)).all()
    sequences = plan.drop_duplicates("sequence_id")
    assert sequences.capacity.tolist() == [
        min(x for x in SEQUENCE_COSTS if x >= n) for n in sequences.sequence_tokens
    ]
    assert token_counts.sum() / sequences.capacity.sum() > 0.98


def test_skips_rows_without_tokens_and_packs_null_and_duplicate_ids(spark):
    docs = create_df_from_columns(
        spark, doc_id=[1, 2, 3, None, 5, 5], n=[None, 0, -4, 3, 2, 2]
    )
    plan = pack_sequences(docs, "n", costs=COSTS).select("doc_id", "offset", "capacity")
    assert sort_rows(plan.collect()) == sort_rows([(None, 0, 8), (5, 3, 8), (5, 5, 8)])
    assert pack_sequences(docs.limit(0), "n").count() == 0


def test_documents_round_trip_through_padded_sequences(spark):
    rows = [(i, list(range(100 * i, 101 * i))) for i in range(40)]
    rows += [
        (50, None),
        (None, [1, 2]),
        (None, [3, 4]),
        (51, [5] * 20),
        (51, [5] * 20),
        (51, [6] * 20),
    ]
    ids, tokens = zip(*rows)
    docs = create_df_from_columns(spark, doc_id=ids, key=tokens, tokens=ids, piece=ids)
    actual = []
    for sequence in pack_tokens(
        docs, "key", pad_id=-1, costs=COSTS, pool_size=30
    ).collect():
        boundaries = [
            *(piece.offset for piece in sequence.pieces),
            sequence.sequence_tokens,
        ]
        assert len(sequence.input_ids) in COSTS and set(
            sequence.input_ids[boundaries[-1] :]
        ) <= {-1}
        actual += [
            (x.doc_id, x.piece, sequence.input_ids[x.offset : end])
            for x, end in zip(sequence.pieces, boundaries[1:])
        ]
    expected = [
        (i, start // 16, doc_tokens[start : start + 16])
        for i, doc_tokens in rows
        for start in range(0, len(doc_tokens or []), 16)
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert pack_tokens(docs.limit(0), "key", pad_id=0).count() == 0
