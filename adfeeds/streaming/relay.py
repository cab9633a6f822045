"""The relay job as a stream: watch a folder of NDJSON files and publish each non-blank line.

New files under the glob are read once each (the file source records them in
the checkpoint). Every micro-batch splits its files into lines, skips blank
ones, packs the messages into publish batches within the bus limits, and
hands them to a publisher; with the folder publisher each batch overwrites its
own ``batch_id=`` partition, so a replay does not publish twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adfeeds.operators.batching import assign_publish_batches
from adfeeds.sources import relay
from adfeeds.streaming.sources import landed_from_folder


def relay_files_stream(spark: SparkSession, glob: str) -> DataFrame:
    """NDJSON files appearing under ``glob``: file_path, modified_at, size_bytes, content."""
    return landed_from_folder(spark, glob)


def start_relay(
    files: DataFrame,
    publish: Callable[[DataFrame, int], None],
    checkpoint: str,
    poll: str = "30 seconds",
    encoding: str = "ISO-8859-1",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Run the relay: ``publish(messages, batch_id)`` gets file_path, line_no, value, publish_batch."""

    def each(batch: DataFrame, batch_id: int) -> None:
        msgs = relay.relay_messages(batch, encoding).repartition("file_path")
        publish(assign_publish_batches(msgs, "value", ("file_path", "line_no")), batch_id)

    writer = files.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": poll})).start()


def folder_publisher(path: str) -> Callable[[DataFrame, int], None]:
    """Publish to a folder: each micro-batch's messages under ``batch_id=<n>``, one file per publish batch."""

    def publish(messages: DataFrame, batch_id: int) -> None:
        messages.write.mode("overwrite").partitionBy("publish_batch").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")

    return publish
