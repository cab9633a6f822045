"""Corrected CSV files: the rows of an ingested file are replaced when a later version is dropped.

``FileRows`` is a table of CSV rows that remembers which version of each file it holds. Each
file has a row of its own for that, with a null ``record_no``, also if all its records were
rejected. Files are dealt to partitions by their path, so a correction rewrites the
partitions of the corrected files and leaves all others alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adfeeds.functions.tokens import Policy
from adfeeds.operators.windows import format_counts, window_counts
from adfeeds.plans.ingest import fill
from adfeeds.schema import FEED_FILES, RAW_COLUMNS, RAW_SCHEMA, WINDOW_SIZE
from adfeeds.session import path_exists
from adfeeds.sinks import append_to_path
from adfeeds.sources import landed

PARTS = 256


class FileRows:
    """CSV rows with file_path, record_no and window_time, stored under ``path`` by file."""

    def __init__(self, spark: SparkSession, path: str, parts: int = PARTS):
        self.spark, self.path, self.parts = spark, path.rstrip("/"), parts

    def _part(self, file_path: str = "file_path") -> Column:
        return F.pmod(F.xxhash64(file_path), F.lit(self.parts)).cast("int").alias("part")

    def stored(self) -> DataFrame:
        """All rows, those that only name a file's version included."""
        raw = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_SCHEMA.fields)
        schema = f"file_path STRING, version TIMESTAMP, window_time TIMESTAMP, record_no BIGINT, {raw}, part INT"
        return self.spark.read.schema(schema).parquet(self.path)

    def rows(self) -> DataFrame:
        return self.stored().filter("record_no IS NOT NULL").select("file_path", "record_no", *RAW_COLUMNS)

    def put(self, rows: DataFrame) -> None:
        """Replace the partitions that ``rows`` has, each as a whole."""
        placed = rows.withColumn("part", self._part()).repartition("part")
        placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(self.path)


def judged_versions(versions: DataFrame, policy: Policy, now: dt.datetime | str | None = None) -> DataFrame:
    """Records of file ``versions`` (file_path, version, window_time, content), de-identified, with ``_error``.

    Each file also has a row with a null ``record_no``.
    """
    parsed = landed.parse_files(versions.withColumnRenamed("version", "first_modified"))
    records = policy.apply(landed.judged_cells_to_raw(landed.csv_record_rows(parsed), now), FEED_FILES)
    names = versions.select("file_path", "version", "window_time")
    return records.drop("first_modified").join(names, "file_path").unionByName(names, allowMissingColumns=True)


def first_versions(table: DataFrame) -> DataFrame:
    """The earliest version of each path in ``table`` (landed file versions), as the watcher ingests it."""
    return landed.first_versions(table).select("file_path", F.col("first_modified").alias("version"), F.col("first_modified").alias("window_time"), "content")


def corrected_versions(table: DataFrame, known: DataFrame) -> DataFrame:
    """The latest version of each path whose stored one, in ``known``, is older.

    A corrected file keeps its window time, so its rows are counted where they were.
    """
    times = table.groupBy("file_path").agg(F.max("modified_at").alias("modified_at"))
    held = known.filter("record_no IS NULL").select("file_path", F.col("version").alias("held"), "window_time")
    due = times.join(held, "file_path").filter("modified_at > held").drop("held")
    found = table.join(due, ["file_path", "modified_at"]).dropDuplicates(["file_path"])
    return found.select("file_path", F.col("modified_at").alias("version"), "window_time", "content")


def replace_corrected_files(
    table: DataFrame, files: FileRows, counts: str, quarantine: str, policy: Policy, staging: str,
    now: dt.datetime | str | None = None, window_size: str = WINDOW_SIZE,
) -> None:
    """Bring the latest version of each file in ``table`` (landed versions) into ``files``.

    The count folder gains the differences, negative ones for rows that are gone, so sums
    per site and window stay right. The quarantine gains the new versions' rejected records
    without their text. Files that are not in ``files`` yet are left to the ingest.

    Everything is computed under ``staging`` first. A run that ends early is finished by
    running it again with the same folder; a new run finds nothing to do.
    """
    if not isinstance(policy, Policy):
        raise ValueError("a de-identification policy (with batch size) is required")
    spark = files.spark
    stored = files.stored()
    if not path_exists(spark, f"{staging}/rows/_SUCCESS"):
        judged_versions(corrected_versions(table, stored), policy, now).write.mode("overwrite").parquet(f"{staging}/new")
        new = spark.read.parquet(f"{staging}/new")
        paths = new.filter("record_no IS NULL").select("file_path")
        before, after = stored.join(paths, "file_path", "left_semi"), new.filter("_error IS NULL")
        both = window_counts(after.filter("record_no IS NOT NULL"), size=window_size).unionByName(
            window_counts(before.filter("record_no IS NOT NULL"), size=window_size).withColumn("TagCount", -F.col("TagCount"))
        )
        change = both.groupBy("SiteTag", "window_start", "window_end").agg(F.sum("TagCount").alias("TagCount"))
        format_counts(change, now).write.mode("overwrite").parquet(f"{staging}/counts")
        touched = stored.join(paths.select(files._part()).distinct(), "part", "left_semi").join(paths, "file_path", "left_anti")
        touched.drop("part").unionByName(after.drop("_error")).write.mode("overwrite").parquet(f"{staging}/rows")
    rejected = spark.read.parquet(f"{staging}/new").filter("_error IS NOT NULL").select("file_path", "record_no", F.col("_error").alias("reason"))
    tables = {"rows": spark.read.parquet(f"{staging}/rows"), "counts": spark.read.parquet(f"{staging}/counts"), "quarantine": rejected}
    places = {"rows": files.path, "counts": counts, "quarantine": quarantine}
    fill(spark, tables, places, lambda rows, place: files.put(rows) if place == files.path else append_to_path(rows, place), staging)
