"""The partner database feed: a table of ad records keyed by ``row_id``.

A snapshot read maps every stored row to a raw row. An incremental pull reads
only rows changed in ``(since, until]`` and keeps ``until`` as the next
position in a small state table, so consecutive pulls cover every change once.
With a JDBC source the interval becomes a pushed-down predicate and the read
is range-partitioned on ``row_id``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfeeds.functions.stamps import clock, to_utc_datetime
from adfeeds.schema import LABEL_DATABASE, RAW_COLUMNS
from adfeeds.session import path_exists

PARTNER_SCHEMA = (
    "row_id BIGINT, SiteTag STRING, Type STRING, Products STRING, Impressions BIGINT, "
    "Revenue DECIMAL(18,6), Salesperson STRING, SalespersonId STRING, Clicks BIGINT, Date STRING, "
    "SourceSystem STRING, LastUpdatedTime TIMESTAMP, updated_at TIMESTAMP"
)


def read_partner(spark: SparkSession, path: str) -> DataFrame:
    """Read a snapshot of the partner table stored as Parquet."""
    return spark.read.schema(PARTNER_SCHEMA).parquet(path)


def read_partner_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read the partner table over JDBC, range-partitioned on ``row_id``.

    Filters applied afterwards (such as the interval of :func:`pull_changes`)
    are pushed down to the database as a WHERE clause.
    """
    return spark.read.jdbc(
        url,
        table,
        column="row_id",
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties or {},
    )


def partner_rows(partner: DataFrame, now: dt.datetime | str | None = None) -> DataFrame:
    """row_id, updated_at and the raw columns, labelled and stamped; nothing is rejected."""
    values = {c: F.col(c) for c in RAW_COLUMNS}
    values["Revenue"] = F.col("Revenue").cast("decimal(38,9)")
    values["Impressions"] = F.col("Impressions").cast("bigint")
    values["Clicks"] = F.col("Clicks").cast("bigint")
    values["SourceSystem"] = F.lit(LABEL_DATABASE)
    values["LastUpdatedTime"] = clock(now)
    return partner.select("row_id", "updated_at", *[values[c].alias(c) for c in RAW_COLUMNS])


def pull_changes(
    partner: DataFrame, since: dt.datetime | str, until: dt.datetime | str, now: dt.datetime | str | None = None
) -> DataFrame:
    """Rows with ``since < updated_at <= until``, mapped as in :func:`partner_rows`."""
    lo, hi = to_utc_datetime(since, whole_seconds=False), to_utc_datetime(until, whole_seconds=False)
    if not lo < hi:
        raise ValueError("since must be before until")
    changed = partner.filter((F.col("updated_at") > F.lit(lo)) & (F.col("updated_at") <= F.lit(hi)))
    return partner_rows(changed, now)


class PullPosition:
    """The stored position of incremental pulls: a one-row Parquet table under ``path``.

    ``next_since`` reads the position (or the given start when none is
    stored); ``commit`` records ``until`` after a successful pull. Each commit
    writes a new file named by the position, so a crash between writing the
    pulled rows and committing only repeats that pull.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def next_since(self, start: dt.datetime | str) -> dt.datetime:
        row = None
        if path_exists(self.spark, self.path):
            row = self.spark.read.schema("until TIMESTAMP").parquet(self.path).agg(F.max("until").alias("until")).first()
        if row is None or row["until"] is None:
            return to_utc_datetime(start, whole_seconds=False)
        return to_utc_datetime(row["until"], whole_seconds=False)

    def commit(self, until: dt.datetime | str) -> None:
        hi = to_utc_datetime(until, whole_seconds=False)
        df = self.spark.createDataFrame([(hi,)], "until TIMESTAMP")
        df.write.mode("append").parquet(self.path)


def pull_and_commit(
    partner: DataFrame,
    position: PullPosition,
    start: dt.datetime | str,
    until: dt.datetime | str,
    sink,
    now: dt.datetime | str | None = None,
) -> bool:
    """Pull changes since the stored position up to ``until``, hand them to ``sink``, then commit.

    ``sink`` is a callable taking the pulled DataFrame (for example an append
    to the raw table). Returns whether a pull ran.
    """
    since = position.next_since(start)
    hi = to_utc_datetime(until, whole_seconds=False)
    if not since < hi:
        return False
    sink(pull_changes(partner, since, hi, now))
    position.commit(hi)
    return True


# Reference SQL (DuckDB) over a view named partner_db: the snapshot as raw rows, stamped with
# the default run clock 2024-02-01 00:00:00 UTC.
PARTNER_ROWS_SQL = """
SELECT row_id, updated_at, SiteTag, Type, Products,
       TIMESTAMPTZ '2024-02-01 00:00:00+00' AS LastUpdatedTime, 'CloudSQL-DistrictM' AS SourceSystem,
       Impressions, CAST(Revenue AS DECIMAL(38,9)) AS Revenue, Salesperson, SalespersonId, Clicks, Date
FROM partner_db
"""

# Reference SQL (DuckDB): the rows changed in the default pull interval (2024-03-04, 2024-03-11],
# mapped like the snapshot.
PARTNER_CHANGES_SQL = f"""
SELECT * FROM ({PARTNER_ROWS_SQL}) s
WHERE updated_at > TIMESTAMPTZ '2024-03-04 00:00:00+00' AND updated_at <= TIMESTAMPTZ '2024-03-11 00:00:00+00'
"""
