"""Publishing to a shared folder in runs that consumers see as a whole or not at all.

Every task writes its messages to a file of its own and reports the file's name. Once all
tasks have succeeded, Spark's driver writes one list of these files, and consumers read only
files that a list names. What a failed or repeated attempt has written is never listed, so
each message is seen once, however often its task was tried.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType

from adfeeds.operators.batching import MAX_PUBLISH_BYTES, MAX_PUBLISH_MESSAGES
from adfeeds.session import path_exists
from adfeeds.sources import relay

MESSAGES = pa.schema([("file_path", pa.string()), ("line_no", pa.int64()), ("value", pa.string())])
MESSAGE_COLUMNS = "file_path STRING, line_no BIGINT, value STRING"


@dataclass
class TaskFile(WriterCommitMessage):
    """The file in which a task has published its messages."""

    name: str


def publish_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Messages in their order, in groups of at most 1,000 and 100,000 bytes; a longer message stands alone."""
    rows, size = [], 0
    for batch in batches:
        for row in batch.select(MESSAGES.names).to_pylist():
            length = len(row["value"].encode())
            if rows and (len(rows) == MAX_PUBLISH_MESSAGES or size + length > MAX_PUBLISH_BYTES):
                yield pa.Table.from_pylist(rows, MESSAGES)
                rows, size = [], 0
            rows.append(row)
            size += length
    if rows:
        yield pa.Table.from_pylist(rows, MESSAGES)


class RunWriter(DataSourceArrowWriter):
    """Writes the messages of one run; each publish batch is one row group of its task's file."""

    def __init__(self, folder: str):
        self.folder = folder

    def write(self, iterator: Iterator[pa.RecordBatch]) -> TaskFile:
        store, root = fs.FileSystem.from_uri(self.folder)
        name = f"{uuid.uuid4().hex}.parquet"
        store.create_dir(f"{root}/messages")
        with store.open_output_stream(f"{root}/messages/{name}") as out, pq.ParquetWriter(out, MESSAGES) as file:
            for group in publish_groups(iterator):
                file.write_table(group)
        return TaskFile(name)

    def commit(self, messages: list[TaskFile | None]) -> None:
        store, root = fs.FileSystem.from_uri(self.folder)
        store.create_dir(f"{root}/runs")
        name = uuid.uuid4().hex
        # Names that begin with a dot are not read, so the list appears complete.
        with store.open_output_stream(f"{root}/runs/.{name}") as out:
            out.write("".join(json.dumps({"name": m.name}) + "\n" for m in messages if m).encode())
        store.move(f"{root}/runs/.{name}", f"{root}/runs/{name}.json")

    def abort(self, messages: list[TaskFile | None]) -> None:
        """Nothing to undo: no list names the files of this run."""


class RunSink(DataSource):
    """The Spark format ``whole_runs``; ``path`` is the folder to publish to."""

    @classmethod
    def name(cls) -> str:
        return "whole_runs"

    def schema(self) -> str:
        return MESSAGE_COLUMNS

    def writer(self, schema: StructType, overwrite: bool) -> RunWriter:
        return RunWriter(self.options["path"])


def published(spark: SparkSession, folder: str) -> DataFrame:
    """All messages of complete runs: file_path, line_no, value."""
    folder = folder.rstrip("/")
    if not path_exists(spark, f"{folder}/runs"):
        return spark.createDataFrame([], MESSAGE_COLUMNS)
    names = [r.name for r in spark.read.schema("name STRING").json(f"{folder}/runs").collect()]  # one for each task
    files = [f"{folder}/messages/{name}" for name in names]
    return spark.read.schema(MESSAGE_COLUMNS).parquet(*files) if files else spark.createDataFrame([], MESSAGE_COLUMNS)


def relay_new_files(files: DataFrame, folder: str) -> None:
    """Publish the lines of those ``files`` (file_path, modified_at, content) that no earlier run has published.

    Blank lines are skipped and equal lines are all kept. If the run fails, consumers see none
    of its messages and the next run publishes them. Only one run at a time may publish to a folder.
    """
    spark = files.sparkSession
    spark.dataSource.register(RunSink)
    done = published(spark, folder).select("file_path").distinct()
    messages = relay.relay_messages(files.join(done, "file_path", "left_anti"))
    messages.filter(F.col("value").isNotNull()).write.format(RunSink.name()).mode("append").save(folder)
