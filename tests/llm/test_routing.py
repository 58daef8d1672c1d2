"""Test that routing delivers rows unchanged and bounds the messages per sender for any number of addresses."""

import numpy as np
import pyarrow as pa
import pytest

from scorewarden.llm.routing import (
    FAN_OUT,
    MESSAGE_SCHEMA,
    Router,
    iter_message_batches,
    unpack_message_group,
)


def make_addressed_rows(num_addresses, size, seed=0):
    """Return addresses, an unsorted column and a 63-bit column. Every third row goes to the last address."""
    rng = np.random.default_rng(seed)
    address = np.where(
        np.arange(size) % 3, rng.integers(0, num_addresses, size), num_addresses - 1
    )
    return address, rng.integers(0, 2**50, size), rng.integers(0, 2**63, size)


def create_messages_df(spark, router, senders):
    return spark.createDataFrame(
        pa.Table.from_batches([router.parcels(*rows) for rows in senders]),
        MESSAGE_SCHEMA,
    )


def collect_received_rows(groups):
    def unpack_sorted_rows(group):
        first, second = unpack_message_group(group, 2)
        return pa.table(
            {
                "address": group["address"][:1],
                "rows": [sorted(zip(first.tolist(), second.tolist()))],
            }
        )

    return dict(
        groups.applyInArrow(
            unpack_sorted_rows, "address int, rows array<array<long>>"
        ).collect()
    )


def group_by_address(senders):
    expected = {}
    for address, *row in sorted(np.hstack(senders).T.tolist()):
        expected.setdefault(address, []).append(row)
    return expected


@pytest.mark.parametrize("addresses", [1, 4, 5, 70])
def test_delivers_all_rows_for_any_number_of_shuffles(spark, addresses):
    router = Router(addresses, fan_out=4)
    senders = [make_addressed_rows(addresses, 200, seed) for seed in range(5)]
    assert collect_received_rows(
        router.gather(create_messages_df(spark, router, senders))
    ) == group_by_address(senders)


def test_serve_returns_one_response_per_request_to_its_sender(spark):
    request_router = Router(30, fan_out=4)
    response_router = Router(6, fan_out=4)
    requests = [
        (*make_addressed_rows(30, 100, sender)[:2], np.full(100, sender))
        for sender in range(6)
    ]

    def respond(address, payload, sender):
        return response_router.parcels(sender, payload, np.full_like(payload, address))

    responses = response_router.gather(
        request_router.serve(
            create_messages_df(spark, request_router, requests), respond
        )
    )
    assert collect_received_rows(responses) == group_by_address(
        [(sender, payload, address) for address, payload, sender in requests]
    )


def test_gather_includes_empty_addresses_only_when_requested(spark):
    router = Router(6, fan_out=2)
    messages_df = create_messages_df(spark, router, [np.array([[4], [1], [2]])])
    assert router.gather(messages_df).count().select("address").collect() == [(4,)]
    assert router.gather(messages_df, router.everyone(spark)).count().count() == 6


def test_message_count_and_size_stay_bounded_with_1000x_addresses():
    small_batch, large_batch = (
        Router(num_addresses).parcels(*make_addressed_rows(num_addresses, 500_000))
        for num_addresses in (64, 64_000)
    )
    assert len(small_batch) == 64 and len(large_batch) <= FAN_OUT
    assert large_batch.nbytes < small_batch.nbytes + 500_000


def test_iter_message_batches_yields_bounded_chunks_per_address():
    batches = [
        Router(2).parcels(np.full(100, address), np.arange(100))
        for address in [0] * 7 + [1]
    ]
    chunk_sizes = [
        (address, len(values))
        for address, values in iter_message_batches(batches, rows_at_once=250)
    ]
    assert chunk_sizes == [(0, 300), (0, 300), (0, 100), (1, 100)]
