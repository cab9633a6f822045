"""Packing by concatenating all token ids and cutting them into windows of equal length.

The first pass turns texts into ids and keeps, with each document, the number of ids that
precede it in its partition. The partitions' totals, one small row each, are then summed up
in order, which gives every document its place in one long stream without moving its ids.
The second pass cuts each document at the window borders it crosses. Only the last window
is not full.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adfeeds.llm.tokens import ID_BYTES, text_encoder

ENCODED = "doc_id long, part int, before long, doc_tokens long, ids binary"


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Ids of every text with ``end_id`` behind them, and their place within the partition."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, before = text_encoder(tokenizer, end_id), 0
        for batch in batches:
            rows = []
            for doc_id, part, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids = ids_of(text)
                rows.append((doc_id, part, before, len(ids) // ID_BYTES, ids))
                before += len(ids) // ID_BYTES
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
                names=["doc_id", "part", "before", "doc_tokens", "ids"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.spark_partition_id().alias("part"), F.col("text").cast("string"))
    return rows.mapInArrow(encode, ENCODED)


def pack_by_concatenation(docs: DataFrame, tokenizer: str, staging: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut the ids of ``docs`` (doc_id, text) into sequences of ``length`` ids.

    Returns one row per piece of a document: ``doc_id``, ``start`` (ids of the document
    before the piece), ``length``, ``ids`` (bytes, four per id), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that sequence. Pieces of a sequence follow each other
    without gaps, and each id lies in exactly one piece.

    Null and empty texts are documents of ``end_id`` alone, so equal rows, null ids and
    empty texts all keep their own piece. An empty table gives no pieces. Other columns are
    ignored. ``staging`` is a new folder on shared storage for the ids between the passes:
    both passes must see the same partitions even when executors are lost.
    """
    encode_documents(docs, tokenizer, end_id).write.parquet(staging)
    encoded = docs.sparkSession.read.schema(ENCODED).parquet(staging)
    totals = encoded.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    # One row of two numbers per partition: small for any input.
    placed = encoded.join(F.broadcast(bases), "part").withColumn("first", F.col("base") + F.col("before"))
    windows = F.sequence(F.expr(f"first div {length}"), F.expr(f"(first + doc_tokens - 1) div {length}"))
    pieces = placed.withColumn("sequence_id", F.explode(windows))
    begin = F.greatest(F.col("sequence_id") * length, F.col("first"))
    end = F.least((F.col("sequence_id") + 1) * length, F.col("first") + F.col("doc_tokens"))
    pieces = pieces.withColumn("start", begin - F.col("first")).withColumn("length", end - begin)
    return pieces.select(
        "doc_id", "start", "length",
        F.expr(f"substring(ids, int(start * {ID_BYTES} + 1), int(length * {ID_BYTES}))").alias("ids"),
        "doc_tokens", "sequence_id", (begin - F.col("sequence_id") * length).alias("offset"),
    )
