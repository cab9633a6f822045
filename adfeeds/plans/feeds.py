"""The four feeds of the ingest, conformed to the raw table and unioned.

Each feed is decoded where it is read and conformed before the union, so the
union is a plain bag union by column name of eleven typed columns. Two
bookkeeping columns travel with every record: ``feed`` (``messages``,
``rest``, ``files`` or ``database``) and ``window_time`` (publish time, fetch
time, first sighting of the file, or the database row's last change), which
places the record in its count window.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfeeds.functions.stamps import clock
from adfeeds.functions.tokens import Policy
from adfeeds.schema import FEED_DATABASE, FEED_FILES, FEED_MESSAGES, FEED_REST, LABEL_MESSAGES, RAW_COLUMNS
from adfeeds.sources import bus, landed, partner, rest


# Where a record came from, for the quarantine. Each feed fills its own.
LOCATION_COLUMNS = ("msg_id", "page_id", "pos", "file_path", "record_no", "row_id")


def located(df: DataFrame, feed: str, window_time: str, **locations: str) -> DataFrame:
    """``df`` (_error and raw columns) as feed, window_time, _error, location and raw columns."""
    cols = [F.lit(feed).alias("feed"), F.col(window_time).alias("window_time"), F.col("_error")]
    for name in LOCATION_COLUMNS:
        src = locations.get(name)
        cols.append((F.col(src) if src else F.lit(None)).cast("string" if name == "file_path" else "bigint").alias(name))
    return df.select(*cols, *RAW_COLUMNS)


@dataclass(frozen=True)
class FeedPaths:
    """Where each feed's table lives."""

    bus: str
    api: str
    landed: str
    partner: str
    relay: str | None = None
    tag_counts: str | None = None

    @classmethod
    def in_folder(cls, folder: str) -> "FeedPaths":
        """The standard table names as Parquet files inside ``folder``."""
        f = folder.rstrip("/")
        return cls(
            bus=f"{f}/bus_messages.parquet",
            api=f"{f}/api_pages.parquet",
            landed=f"{f}/landed_files.parquet",
            partner=f"{f}/partner_db.parquet",
            relay=f"{f}/relay_files.parquet",
            tag_counts=f"{f}/tag_counts.parquet",
        )


class Feeds:
    """Lazily built DataFrames for the four feeds of one run.

    ``now`` is the run clock stamped on every record (whole seconds, UTC);
    when None each query stamps its own start time. ``inputs`` gives DataFrames to
    use in place of tables at ``paths``, such as live REST or JDBC reads, under the names
    ``bus_table``, ``api_table``, ``landed_table`` and ``partner_table``.
    """

    def __init__(self, spark: SparkSession, paths: FeedPaths | None, now: dt.datetime | str | None = None, **inputs: DataFrame):
        self.spark = spark
        self.paths = paths
        self.now = now
        if unknown := set(inputs) - {"bus_table", "api_table", "landed_table", "partner_table"}:
            raise ValueError(f"unknown inputs: {sorted(unknown)}")
        self.__dict__.update(inputs)  # found there before the cached properties read anything

    # -- raw inputs ---------------------------------------------------------
    @cached_property
    def bus_table(self) -> DataFrame:
        return bus.read_bus(self.spark, self.paths.bus)

    @cached_property
    def api_table(self) -> DataFrame:
        return rest.read_pages(self.spark, self.paths.api)

    @cached_property
    def landed_table(self) -> DataFrame:
        return landed.read_landed(self.spark, self.paths.landed)

    @cached_property
    def partner_table(self) -> DataFrame:
        return partner.read_partner(self.spark, self.paths.partner)

    # -- decoded feeds ------------------------------------------------------
    @cached_property
    def bus_decoded(self) -> DataFrame:
        """One decoded row per distinct msg_id (accepted and rejected)."""
        return bus.distinct_decoded(self.bus_table)

    @cached_property
    def messages(self) -> DataFrame:
        return bus.accepted_messages(self.bus_decoded, self.now)

    def messages_with(self, columns) -> DataFrame:
        """Accepted messages with only ``columns`` of the raw ones (a narrower deduplication)."""
        return bus.accepted_messages(bus.distinct_columns(self.bus_table, columns), self.now, columns)

    @cached_property
    def rest_rows(self) -> DataFrame:
        return rest.explode_pages(self.api_table, self.now)

    @cached_property
    def csv_records(self) -> DataFrame:
        """Every non-blank record of every first file version, with _error."""
        return landed.csv_record_rows(landed.parsed_first_versions(self.landed_table))

    @cached_property
    def csv_rows(self) -> DataFrame:
        """Accepted CSV records as raw rows, before de-identification."""
        return landed.cells_to_raw(self.csv_records, self.now)

    @cached_property
    def database_rows(self) -> DataFrame:
        return partner.partner_rows(self.partner_table, self.now)

    # -- quarantines --------------------------------------------------------
    def quarantine_messages(self) -> DataFrame:
        return bus.rejected_messages(self.bus_decoded)

    def quarantine_pages(self) -> DataFrame:
        return rest.quarantine_pages(self.api_table)

    def quarantine_csv(self) -> DataFrame:
        return landed.quarantine_records(self.csv_records)

    # -- conformed and unioned ----------------------------------------------
    def conformed(self, policy: Policy | None = None, columns=None) -> dict[str, DataFrame]:
        """Each feed as ``feed, window_time`` plus the raw columns, de-identified under ``policy``.

        ``columns`` limits the raw columns to those a job needs; the message
        feed then deduplicates redeliveries on just those columns.
        """
        cols = list(RAW_COLUMNS) if columns is None else [c for c in RAW_COLUMNS if c in columns]
        messages = self.messages if columns is None else bus.accepted_messages(
            bus.distinct_columns(self.bus_table, cols), self.now, cols
        )
        parts = {
            FEED_MESSAGES: (messages, "publish_time"),
            FEED_REST: (self.rest_rows, "fetched_at"),
            FEED_FILES: (self.csv_rows, "first_modified"),
            FEED_DATABASE: (self.database_rows, "updated_at"),
        }
        out = {}
        for feed, (df, time_col) in parts.items():
            if policy is not None:
                df = policy.apply(df, feed)
            out[feed] = df.select(F.lit(feed).alias("feed"), F.col(time_col).alias("window_time"), *cols)
        return out

    def judged(self, policy: Policy) -> DataFrame:
        """Accepted and rejected records of all feeds, de-identified, with each input read in one place.

        Columns: feed, window_time, _error, where the record came from, and the raw columns.
        """
        accepted = F.col("_error").isNull()
        messages = self.bus_decoded.withColumns({
            "SourceSystem": F.when(accepted, F.lit(LABEL_MESSAGES)), "LastUpdatedTime": F.when(accepted, clock(self.now)),
        })
        files = landed.judged_cells_to_raw(self.csv_records, self.now)
        database = self.database_rows.withColumn("_error", F.lit(None).cast("string"))
        return union_feeds(
            located(policy.apply(messages, FEED_MESSAGES), FEED_MESSAGES, "publish_time", msg_id="msg_id"),
            located(policy.apply(rest.judged_elements(self.api_table, self.now), FEED_REST), FEED_REST, "fetched_at", page_id="page_id", pos="pos"),
            located(policy.apply(files, FEED_FILES), FEED_FILES, "first_modified", file_path="file_path", record_no="record_no"),
            located(policy.apply(database, FEED_DATABASE), FEED_DATABASE, "updated_at", row_id="row_id"),
        )

    def accepted(self, policy: Policy | None = None, columns=None) -> DataFrame:
        """Bag union of the four conformed feeds, by column name, duplicates kept."""
        return union_feeds(*self.conformed(policy, columns).values())


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Bag union by column name; every input must already carry the same typed columns."""
    if not feeds:
        raise ValueError("nothing to union")
    out = feeds[0]
    for df in feeds[1:]:
        out = out.unionByName(df)
    return out
