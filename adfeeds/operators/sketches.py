"""Bounded-memory frequency sketches.

``misra_gries`` keeps at most ``k`` counters per task (a Misra-Gries
summary, merged batch by batch), so memory does not grow with the data or the
number of distinct keys. Every estimate undercounts by at most
``N_task / (k + 1)``; summing the task summaries per key therefore
undercounts by at most ``N / (k + 1)`` overall, with no further merge step.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _reduce(counts: dict, k: int) -> dict:
    """Keep at most k counters: subtract the (k+1)-th largest count from all, drop the rest."""
    if len(counts) <= k:
        return counts
    cut = sorted(counts.values(), reverse=True)[k]
    return {key: c - cut for key, c in counts.items() if c > cut}


def misra_gries(df: DataFrame, key: str, k: int = 2000) -> DataFrame:
    """Per key, a lower-bound estimate ``est`` of its rows, and the ``total`` of all keys, from one pass.

    Rows with a null key are ignored. Each task folds its Arrow batches into
    a summary of at most ``k`` counters and adds its number of rows under the
    null key; the summaries are summed per key.
    """
    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.compute as pc

        counts: dict = {}
        total = 0
        for batch in batches:
            vc = pc.value_counts(batch.column(0).drop_null())
            for value, n in zip(vc.field("values").to_pylist(), vc.field("counts").to_pylist()):
                counts[value] = counts.get(value, 0) + n
            total += sum(vc.field("counts").to_pylist())
            counts = _reduce(counts, k)
        yield pa.RecordBatch.from_arrays(
            [pa.array([*counts, None], pa.string()), pa.array([*counts.values(), total], pa.int64())],
            names=["key", "est"],
        )

    summaries = df.select(F.col(key).cast("string")).mapInArrow(summarize, "key STRING, est BIGINT")
    summed = summaries.groupBy("key").agg(F.sum("est").alias("est")).withColumn(
        "total", F.max(F.when(F.col("key").isNull(), F.col("est"))).over(Window.partitionBy())
    )  # at most k rows a task
    return summed.filter(F.col("key").isNotNull()).select(F.col("key").alias(key), "est", "total")
