"""Per-partition batching: calls to an external service, and publish batches.

``map_batches`` sends rows to a service in calls of at most ``batch_size``
rows and ``max_bytes`` of cell text, opening one client per partition and
closing it when the partition is done. ``publish_batches`` packs messages
into bus publish batches under a message and a byte limit. Both are
imperative per-partition loops, so they run in ``mapInArrow`` over Arrow
record batches; Spark distributes the partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfeeds.functions.tokens import token_text

# Largest payload of one de-identification call, in bytes of cell text.
MAX_CALL_BYTES = 524_288
# Bus publish limits per batch.
MAX_PUBLISH_MESSAGES = 1_000
MAX_PUBLISH_BYTES = 100_000


class BatchClient(Protocol):
    """A service taking a table of rows and returning a table of the same shape and order."""

    def call(self, rows: pa.Table) -> pa.Table: ...

    def close(self) -> None: ...


class TokenClient:
    """A local stand-in for a de-identification service: HMAC tokens of protected columns."""

    def __init__(self, key: bytes, columns: tuple[str, ...]):
        self._key = key
        self._columns = columns

    def call(self, rows: pa.Table) -> pa.Table:
        for name in self._columns:
            idx = rows.schema.get_field_index(name)
            values = [token_text(self._key, name, v) for v in rows.column(idx).to_pylist()]
            rows = rows.set_column(idx, name, pa.array(values, type=pa.string()))
        return rows

    def close(self) -> None:
        self._key = b""


def _text_bytes(table: pa.Table) -> list[int]:
    """Bytes of string cell text per row."""
    sizes = [0] * table.num_rows
    for i, field in enumerate(table.schema):
        if pa.types.is_string(field.type) or pa.types.is_large_string(field.type):
            for r, v in enumerate(table.column(i).to_pylist()):
                if v is not None:
                    sizes[r] += len(v.encode("utf-8", "surrogatepass"))
    return sizes


def _slices(sizes: list[int], max_rows: int, max_bytes: int) -> Iterator[tuple[int, int]]:
    """(start, stop) ranges of at most max_rows rows and max_bytes bytes; a lone larger row stands alone."""
    start, total = 0, 0
    for i, s in enumerate(sizes):
        if i > start and (i - start >= max_rows or total + s > max_bytes):
            yield start, i
            start, total = i, 0
        total += s
    if start < len(sizes):
        yield start, len(sizes)


def map_batches(
    df: DataFrame,
    make_client: Callable[[], BatchClient],
    batch_size: int,
    max_bytes: int = MAX_CALL_BYTES,
    calls=None,
) -> DataFrame:
    """Run ``df`` through a batch service; the output has the input's schema and rows.

    One client per partition; each call carries at most ``batch_size`` rows
    and ``max_bytes`` of cell text (unless one row alone is larger). Rows are
    buffered across Arrow batches, so ``n`` rows in one partition take
    ``ceil(n / batch_size)`` calls when the byte limit does not bind.
    ``calls``, if given, is a Spark accumulator that receives the number of
    calls each partition made.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    schema = df.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = make_client()
        made = 0
        pending: list[pa.RecordBatch] = []
        pending_rows = 0
        try:

            def flush(table: pa.Table, final: bool):
                nonlocal made
                sizes = _text_bytes(table)
                ranges = list(_slices(sizes, batch_size, max_bytes))
                keep_from = len(sizes)
                if not final and ranges:
                    # Keep the last, possibly partial, slice for the next Arrow batch.
                    keep_from = ranges[-1][0]
                    ranges = ranges[:-1]
                for lo, hi in ranges:
                    made += 1
                    out = client.call(table.slice(lo, hi - lo))
                    if out.num_rows != hi - lo:
                        raise RuntimeError("the service changed the number of rows")
                    yield from out.to_batches()
                return keep_from

            for batch in batches:
                pending.append(batch)
                pending_rows += batch.num_rows
                if pending_rows < batch_size:
                    continue
                table = pa.Table.from_batches(pending)
                gen = flush(table, final=False)
                keep_from = yield from gen
                rest = table.slice(keep_from)
                pending = rest.to_batches()
                pending_rows = rest.num_rows
            if pending_rows:
                yield from flush(pa.Table.from_batches(pending), final=True)
        finally:
            client.close()
            if calls is not None:
                calls.add(made)

    return df.mapInArrow(run, schema)


def assign_publish_batches(messages: DataFrame, value: str = "value", order_by: tuple[str, ...] = ()) -> DataFrame:
    """Tag each message with ``publish_batch``, packing messages into bus publish batches.

    Within a partition, messages are taken in ``order_by`` order (sorted
    within the partition, no shuffle) and packed greedily so that every batch
    holds 1 to 1,000 messages and at most 100,000 bytes of UTF-8 text, unless
    one message alone is larger. The id combines the partition and a running
    number, so it is unique across partitions.
    """
    df = messages.withColumn("_bytes", F.octet_length(F.col(value)).cast("bigint"))
    if order_by:
        df = df.sortWithinPartitions(*order_by)
    names = df.columns
    out_schema = T.StructType([*df.schema.fields, T.StructField("publish_batch", T.LongType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        n, total, seq = 0, 0, 0
        for batch in batches:
            ids = []
            for b in batch.column(names.index("_bytes")).to_pylist():
                if n and (n >= MAX_PUBLISH_MESSAGES or total + b > MAX_PUBLISH_BYTES):
                    seq, n, total = seq + 1, 0, 0
                n += 1
                total += b
                ids.append((part << 32) | seq)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(ids, pa.int64())], names=[*batch.schema.names, "publish_batch"]
            )

    return df.mapInArrow(pack, out_schema).drop("_bytes")


def publish_batches(messages: DataFrame, value: str = "value", order_by: tuple[str, ...] = ()) -> DataFrame:
    """Publish batches of ``messages``: batch_id, messages and bytes (see :func:`assign_publish_batches`)."""
    tagged = assign_publish_batches(messages, value, order_by)
    return tagged.groupBy(F.col("publish_batch").alias("batch_id")).agg(
        F.count(F.lit(1)).alias("messages"), F.sum(F.octet_length(F.col(value))).cast("bigint").alias("bytes")
    )
