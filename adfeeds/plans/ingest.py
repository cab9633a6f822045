"""The batch load: all four feeds into the raw, count and quarantine tables.

Every feed is read, decoded and de-identified once, and its accepted and rejected records
are staged together, without any text the policy protects. The tables are then filled from
the staged copy: accepted records into the raw table, their window counts into the count
table, and the place and reason of rejected ones, without content, into the quarantine.

Sinks are folders, or named tables that exist already and keep all rows they have.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfeeds.functions.tokens import Policy
from adfeeds.operators.windows import format_counts, window_counts
from adfeeds.plans.feeds import LOCATION_COLUMNS, Feeds
from adfeeds.schema import RAW_COLUMNS, WINDOW_SIZE
from adfeeds.session import make_folder, path_exists
from adfeeds.sinks import append_to_path, append_to_table


@dataclass(frozen=True)
class BatchSinks:
    """Folders of the batch ingest's tables."""

    raw: str
    counts: str
    quarantine: str

    @classmethod
    def under(cls, root: str) -> BatchSinks:
        r = root.rstrip("/")
        return cls(f"{r}/raw", f"{r}/counts", f"{r}/quarantine")

    def all(self) -> dict[str, str]:
        return {"raw": self.raw, "counts": self.counts, "quarantine": self.quarantine}


def create_sinks(spark: SparkSession, sinks: BatchSinks) -> None:
    """Create the sink folders (a deployment step; the job itself never creates them)."""
    for p in sinks.all().values():
        make_folder(spark, p)


def _staged(feeds: Feeds, policy: Policy, staging: str, window_size: str) -> dict[str, DataFrame]:
    """What each sink gains, written under ``staging`` before any sink is touched."""
    if not isinstance(policy, Policy):
        raise ValueError("a de-identification policy (with batch size) is required")
    spark = feeds.spark
    if not path_exists(spark, f"{staging}/records/_SUCCESS"):
        feeds.judged(policy).write.mode("overwrite").parquet(f"{staging}/records")
    records = spark.read.parquet(f"{staging}/records")
    accepted = records.filter("_error IS NULL")
    if not path_exists(spark, f"{staging}/counts/_SUCCESS"):
        stamp = feeds.now if feeds.now is not None else accepted.agg(F.max("LastUpdatedTime")).first()[0]
        counts = format_counts(window_counts(accepted, "SiteTag", "window_time", window_size), stamp)
        counts.write.mode("overwrite").parquet(f"{staging}/counts")
    rejected = records.filter("_error IS NOT NULL").select("feed", *LOCATION_COLUMNS, F.col("_error").alias("reason"))
    return {"raw": accepted.select(*RAW_COLUMNS), "counts": spark.read.parquet(f"{staging}/counts"), "quarantine": rejected}


def fill(spark: SparkSession, tables: dict[str, DataFrame], sinks: dict[str, str], append: Callable[[DataFrame, str], None], staging: str) -> None:
    """Hand each of ``tables`` to its sink, and note under ``staging`` that it is done, so it is not done again."""
    for name, rows in tables.items():
        if not path_exists(spark, f"{staging}/done-{name}"):
            append(rows, sinks[name])
            make_folder(spark, f"{staging}/done-{name}")


def run_batch_ingest(feeds: Feeds, sinks: BatchSinks, policy: Policy, staging: str, window_size: str = WINDOW_SIZE) -> None:
    """Append one run of ``feeds`` to the folders in ``sinks``.

    Refuses to start without a policy (which carries the key and batch size), or when a
    sink folder is missing. See ``load_into_tables`` for ``staging``.
    """
    for name, p in sinks.all().items():
        if not path_exists(feeds.spark, p):
            raise RuntimeError(f"sink {name} at {p} does not exist")
    fill(feeds.spark, _staged(feeds, policy, staging, window_size), sinks.all(), append_to_path, staging)


def load_into_tables(
    feeds: Feeds, raw_table: str, count_table: str, quarantine_table: str, policy: Policy, staging: str,
    window_size: str = WINDOW_SIZE,
) -> None:
    """Append one run of ``feeds`` to named tables, which keep all rows they hold.

    If any of the tables is missing, nothing is read or written. All rows are computed and
    written to ``staging``, a folder of this run, before the first table gains any. If the
    job ends between two tables, run it again with the same ``staging``: live feeds are not
    read again, and tables that have their rows are left alone.
    """
    spark = feeds.spark
    sinks = {"raw": raw_table, "counts": count_table, "quarantine": quarantine_table}
    if missing := [t for t in sinks.values() if not spark.catalog.tableExists(t)]:
        raise RuntimeError(f"tables {missing} do not exist")
    fill(spark, _staged(feeds, policy, staging, window_size), sinks, append_to_table, staging)


def read_sinks(spark: SparkSession, sinks: BatchSinks) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(p) for name, p in sinks.all().items()}
