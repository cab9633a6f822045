"""Sinks of the ingest: raw and count tables, per-batch overwrites, and bus publishing.

Appends go only to tables that already exist: the jobs never create their
sinks, so a misconfigured name fails before any data moves. Streaming
writers overwrite the partition of their own micro-batch, which makes a
replayed micro-batch idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adfeeds.session import path_exists


def append_to_table(df: DataFrame, table: str) -> None:
    """Append to an existing catalog table, matching columns by name."""
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        raise RuntimeError(f"table {table} does not exist")
    columns = [f.name for f in spark.table(table).schema.fields]
    df.select(*columns).write.insertInto(table)


def append_to_path(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append to an existing table folder."""
    if not path_exists(df.sparkSession, path):
        raise RuntimeError(f"sink {path} does not exist")
    df.write.mode("append").format(fmt).save(path)


def overwrite_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch into its own ``batch_id=`` partition, replacing an earlier attempt."""
    df.write.mode("overwrite").format(fmt).save(f"{path.rstrip('/')}/batch_id={batch_id}")


def publish_to_kafka(messages: DataFrame, servers: str, topic: str, value: str = "value") -> None:
    """Publish messages (UTF-8 text of ``value``, no key or attributes) to a Kafka topic.

    The producer batches by size and linger time; ``batch.size`` is set to
    100,000 bytes to match the bus limit. Requires the Kafka connector.
    """
    (
        messages.selectExpr(f"CAST({value} AS BINARY) AS value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("kafka.batch.size", "100000")
        .option("topic", topic)
        .save()
    )


class VersionedTable:
    """A table that is rewritten as a whole: each version is a folder of its own under ``path``.

    Readers get the latest complete version. A version is complete once Spark has put its
    success file there, its last step, so a rewrite that fails changes nothing. Older
    versions stay for readers that began with them; ``outdated`` lists those to delete.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _versions(self) -> list[int]:
        pattern = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/version=*/_SUCCESS")
        found = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
        return sorted(int(f.getPath().getParent().getName().removeprefix("version=")) for f in found or [])

    def read(self) -> DataFrame:
        if not (versions := self._versions()):
            raise RuntimeError(f"{self.path} has no complete version")
        return self.spark.read.parquet(f"{self.path}/version={versions[-1]}")

    def write(self, rows: DataFrame) -> None:
        """Write ``rows``, which may come from the current version, as the next one."""
        rows.write.mode("overwrite").parquet(f"{self.path}/version={max(self._versions(), default=0) + 1}")

    def outdated(self) -> list[str]:
        return [f"{self.path}/version={v}" for v in self._versions()[:-1]]
