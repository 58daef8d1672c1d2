"""Multi-stage shuffle that routes integer rows to many addresses in large batched messages.

Each shuffled row costs about 50 bytes, so a task packs all its rows for one address into a single message at a few
bytes per row. However, the number of addresses grows with the corpus while the data per task does not, so messages
would eventually shrink to single rows.

Each sender therefore emits at most ``fan_out`` messages, one per address range. Subsequent shuffles merge the
messages for a range and repartition them into narrower ranges until each message has a single address. With the
default fan-out, 256 addresses need one shuffle, 65,536 need two, and 16 million need three.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from scorewarden.llm.arrays import partition_by_shard, pack, unpack

FAN_OUT = 256
MESSAGE_SCHEMA = "address int, packed array<binary>"

_MESSAGE_ARROW_SCHEMA = pa.schema(
    {"address": pa.int32(), "packed": pa.list_(pa.binary())}
)
_ROWS_PER_BATCH = 1 << 18
_ADDRESSES_PER_TASK = 4


@dataclass(frozen=True)
class Router:
    """Routes messages to addresses from 0 to ``addresses`` - 1."""

    addresses: int
    fan_out: int = FAN_OUT

    def __post_init__(self):
        if self.fan_out < 2:
            raise ValueError("a fan-out of at least 2 is needed")

    @property
    def stride(self) -> int:
        """The number of addresses covered by each outgoing message."""
        return max(-(-self.addresses // self.fan_out), 1)

    def parcels(self, address: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        """Pack rows of non-negative integers into messages.

        The first column is delta-encoded, so it should be mostly ascending.
        """
        range_ids, offsets = np.divmod(address, self.stride)
        partitions = (
            partition_by_shard(range_ids, *columns, offsets)
            if self.stride > 1
            else partition_by_shard(range_ids, *columns)
        )
        packed = [
            [pack(zigzag_encode(np.diff(first, prepend=0))), *map(pack, rest)]
            for first, *rest in partitions.values()
        ]
        return pa.record_batch(
            {"address": list(partitions), "packed": packed},
            schema=_MESSAGE_ARROW_SCHEMA,
        )

    def serve(
        self, messages: DataFrame, handler: Callable[..., pa.RecordBatch]
    ) -> DataFrame:
        """Route messages, call ``handler(address, *columns)`` on bounded batches of rows, and return its replies.

        Rows for a skewed address are spread across several tasks.
        """
        return _build_replies(self._delivered(messages), handler)

    def gather(
        self, messages: DataFrame, side_input_df: DataFrame | None = None
    ) -> GroupedData:
        """Group messages and any ``side_input_df`` rows by address, scaling partitions with the address count."""
        routed_df = self._delivered(messages)
        if side_input_df is not None:
            routed_df = routed_df.unionByName(side_input_df, allowMissingColumns=True)
        num_partitions = max(
            self.addresses // _ADDRESSES_PER_TASK,
            messages.sparkSession.sparkContext.defaultParallelism,
        )
        return routed_df.repartition(num_partitions, "address").groupBy("address")

    def everyone(self, spark: SparkSession) -> DataFrame:
        """Return one row per address. Pass this to ``gather`` so that addresses without messages also get a group."""
        return spark.range(self.addresses).select(
            F.col("id").cast("int").alias("address")
        )

    def _delivered(self, messages: DataFrame) -> DataFrame:
        if (stride := self.stride) == 1:
            return messages
        next_router = replace(self, addresses=stride)

        def forward_range(range_id: int, *columns: np.ndarray) -> pa.RecordBatch:
            return next_router.parcels(range_id * stride + columns[-1], *columns[:-1])

        return next_router._delivered(_build_replies(messages, forward_range))


def iter_message_batches(
    batches: Iterable[pa.RecordBatch], rows_at_once: int = _ROWS_PER_BATCH
) -> Iterator[tuple]:
    """Merge consecutive messages for each address into ``(address, *columns)`` of about ``rows_at_once`` rows."""
    messages = (
        x
        for batch in batches
        for x in zip(batch["address"].to_pylist(), batch["packed"])
        if x[1].is_valid
    )
    for address, group in groupby(messages, itemgetter(0)):
        buffer, num_rows = [], 0
        for _, packed in group:
            buffer.append(_decode_message(packed.as_py()))
            num_rows += len(buffer[-1][0])
            if num_rows >= rows_at_once:
                yield address, *_concat_messages(buffer)
                buffer, num_rows = [], 0
        if buffer:
            yield address, *_concat_messages(buffer)


def unpack_message_group(group: pa.Table, num_columns: int) -> list[np.ndarray]:
    """Decode all messages in one ``gather`` group into ``num_columns`` arrays, which are empty if there are none."""
    empty_columns = [np.zeros(0, np.int64)] * num_columns
    return _concat_messages(
        [empty_columns, *map(_decode_message, group["packed"].drop_null().to_pylist())]
    )


def zigzag_encode(values: np.ndarray) -> np.ndarray:
    """Move the sign to the lowest bit, so that values near 0 pack compactly."""
    return values << 1 ^ values >> 63


def zigzag_decode(values: np.ndarray) -> np.ndarray:
    """Restore the signed integers encoded by ``zigzag_encode``."""
    return values >> 1 ^ -(values & 1)


def _build_replies(
    messages: DataFrame, handler: Callable[..., pa.RecordBatch]
) -> DataFrame:
    sorted_df = messages.hint("rebalance", "address").sortWithinPartitions("address")
    return sorted_df.mapInArrow(
        lambda batches: (handler(*batch) for batch in iter_message_batches(batches)),
        MESSAGE_SCHEMA,
    )


def _decode_message(packed: Sequence[bytes]) -> list[np.ndarray]:
    deltas, *rest = map(unpack, packed)
    return [np.cumsum(zigzag_decode(deltas)), *rest]


def _concat_messages(messages: Sequence[Sequence[np.ndarray]]) -> list[np.ndarray]:
    return [np.concatenate(column) for column in zip(*messages, strict=True)]
