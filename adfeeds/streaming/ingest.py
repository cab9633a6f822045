"""The main ingest as one Structured Streaming query feeding two sinks.

Messages and landed files arrive as streams; the REST and partner snapshots
are read once, conformed, and staged as Parquet under the job's folder (a
marker makes a restart skip the staging), then read back as a file stream
so they can join the union. Every micro-batch of the union goes through one
``foreachBatch`` call that writes, from the same cached batch:

* accepted rows to the raw table,
* per-site 30-second window counts of those rows (deltas) to the count table,
* rejected rows, without content, to the quarantine table.

Each sink is partitioned by ``batch_id`` and a batch overwrites only its own
partition, so a micro-batch replayed after a failure replaces, rather than
duplicates, its rows. The run clock is ``current_timestamp()`` of the
streaming query, which Spark records per micro-batch in the offset log, so a
replay stamps the same value.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adfeeds.functions.tokens import Policy
from adfeeds.operators.windows import format_counts, window_counts
from adfeeds.plans.feeds import LOCATION_COLUMNS, located
from adfeeds.schema import FEED_DATABASE, FEED_MESSAGES, FEED_REST, RAW_COLUMNS, WINDOW_SIZE
from adfeeds.session import make_folder, path_exists
from adfeeds.sources import partner, rest
from adfeeds.streaming import sources

STAGED_MARKER = "_staged"
SNAPSHOT_BYTES = 256 << 20  # staged snapshot files that join one micro-batch
SINK_TASKS_PER_CORE = 2


@dataclass
class IngestPaths:
    """Folders of one ingest job: sinks, quarantine, staging and checkpoint."""

    raw: str
    counts: str
    quarantine: str
    staging: str
    checkpoint: str

    @classmethod
    def under(cls, root: str) -> "IngestPaths":
        r = root.rstrip("/")
        return cls(f"{r}/raw", f"{r}/counts", f"{r}/quarantine", f"{r}/staging", f"{r}/checkpoint")


def create_sinks(spark: SparkSession, paths: IngestPaths) -> None:
    """Create the sink folders (a deployment step; the job itself never creates them)."""
    for p in (paths.raw, paths.counts, paths.quarantine):
        make_folder(spark, p)


def stage_snapshots(spark: SparkSession, pages: DataFrame, partner_table: DataFrame, staging: str, policy: Policy) -> bool:
    """Conform the REST and partner snapshots once and stage them; skipped when already staged.

    The policy is applied before, so no text it protects is stored.

    Returns True if this call staged them.
    """
    marker = f"{staging}/{STAGED_MARKER}"
    if path_exists(spark, marker):
        return False
    rest_rows = located(rest.judged_elements(pages), FEED_REST, "fetched_at", page_id="page_id", pos="pos")
    db = partner.partner_rows(partner_table).withColumn("_error", F.lit(None).cast("string"))
    db = located(db, FEED_DATABASE, "updated_at", row_id="row_id")
    rest_rows, db = policy.apply(rest_rows, FEED_REST), policy.apply(db, FEED_DATABASE)
    rest_rows.unionByName(db).write.mode("overwrite").parquet(f"{staging}/snapshots")
    spark.createDataFrame([(1,)], "staged INT").write.mode("overwrite").parquet(marker)
    return True


def _union_schema(spark: SparkSession) -> str:
    from adfeeds.schema import RAW_SCHEMA

    cols = ["feed STRING", "window_time TIMESTAMP", "_error STRING"]
    cols += [f"{c} {'STRING' if c == 'file_path' else 'BIGINT'}" for c in LOCATION_COLUMNS]
    cols += [f"{f.name} {f.dataType.simpleString()}" for f in RAW_SCHEMA.fields]
    return ", ".join(cols)


def write_batch(batch: DataFrame, batch_id: int, paths: IngestPaths, window_size: str = WINDOW_SIZE) -> None:
    """Write one micro-batch to the raw, count and quarantine sinks, replacing any earlier attempt."""
    batch = batch.persist()
    try:
        stamp = batch.filter(F.col("_error").isNull()).agg(F.max("LastUpdatedTime")).first()[0]
        # The stream's state gives a batch hundreds of partitions, and every task that reads them reports the metrics
        # of the whole stream to the driver. Once they are stored, few tasks can read them for the sinks.
        rows = batch.coalesce(SINK_TASKS_PER_CORE * batch.sparkSession.sparkContext.defaultParallelism)
        accepted = rows.filter(F.col("_error").isNull())
        part = f"batch_id={batch_id}"
        accepted.select(*RAW_COLUMNS).write.mode("overwrite").parquet(f"{paths.raw}/{part}")
        counts = format_counts(window_counts(accepted, "SiteTag", "window_time", window_size), stamp)
        counts.write.mode("overwrite").parquet(f"{paths.counts}/{part}")
        rows.filter(F.col("_error").isNotNull()).select(
            "feed", F.col("_error").alias("reason"), *LOCATION_COLUMNS
        ).write.mode("overwrite").parquet(f"{paths.quarantine}/{part}")
    finally:
        batch.unpersist()


class StreamIngest:
    """The streaming ingest. Refuses to start without a de-identification policy."""

    def __init__(self, spark: SparkSession, paths: IngestPaths, policy: Policy, window_size: str = WINDOW_SIZE,
                 dedupe_horizon: str | None = None):
        if not isinstance(policy, Policy):
            raise ValueError("a de-identification policy (with batch size) is required")
        self.spark = spark
        self.paths = paths
        self.policy = policy
        self.window_size = window_size
        # None keeps every msg_id ever seen; a horizon such as "1 day" bounds the dedupe state.
        self.dedupe_horizon = dedupe_horizon

    def union(self, bus_deliveries: DataFrame, landed_versions: DataFrame, snapshot_bytes: int = SNAPSHOT_BYTES) -> DataFrame:
        msgs = sources.conform_bus_stream(bus_deliveries, self.dedupe_horizon)
        files = sources.conform_landed_stream(landed_versions, self.policy)
        # By size, not by file: staging writes a file per task, and every micro-batch has a fixed cost.
        reader = self.spark.readStream.schema(_union_schema(self.spark)).option("maxBytesPerTrigger", snapshot_bytes)
        snaps = reader.parquet(f"{self.paths.staging}/snapshots")
        return sources.stamp_batch(self.policy.apply(msgs, FEED_MESSAGES).unionByName(files).unionByName(snaps))

    def start(
        self,
        bus_deliveries: DataFrame,
        landed_versions: DataFrame,
        pages: DataFrame,
        partner_table: DataFrame,
        trigger: dict | None = None,
    ) -> StreamingQuery:
        for p in (self.paths.raw, self.paths.counts, self.paths.quarantine):
            if not path_exists(self.spark, p):
                raise RuntimeError(f"sink {p} does not exist; create it before starting the ingest")
        stage_snapshots(self.spark, pages, partner_table, self.paths.staging, self.policy)
        union = self.union(bus_deliveries, landed_versions)
        paths, size = self.paths, self.window_size
        writer = (
            union.writeStream.foreachBatch(lambda df, bid: write_batch(df, bid, paths, size))
            .option("checkpointLocation", self.paths.checkpoint)
        )
        writer = writer.trigger(**(trigger or {"processingTime": "1 second"}))
        return writer.start()


def read_sink(spark: SparkSession, path: str) -> DataFrame:
    """A sink's content, with the writing batch id from the folder layout."""
    return spark.read.parquet(path)


def watch_landed(
    spark: SparkSession,
    glob: str,
    policy: Policy,
    paths: IngestPaths,
    poll: str = "600 seconds",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Watch the landing folder on its own: each new path once, de-identified, into the raw table.

    Polls every ``poll`` (600 seconds by default, so listing a large folder
    stays cheap); seen paths are remembered in the checkpoint across
    restarts. Rejected records go to the quarantine sink without cell text.
    """
    if not isinstance(policy, Policy):
        raise ValueError("a de-identification policy (with batch size) is required")
    stream = sources.stamp_batch(sources.conform_landed_stream(sources.landed_from_folder(spark, glob), policy))

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, paths)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", paths.checkpoint)
    return writer.trigger(**(trigger or {"processingTime": poll})).start()
