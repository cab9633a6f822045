"""The relay job's input: NDJSON files whose lines are forwarded to the bus.

Each file is decoded as ISO-8859-1 and split at LF, dropping one CR before
each LF; a last line without LF counts, an empty tail after the final LF
does not. Lines that are empty or only spaces and tabs are skipped; every
other line becomes one message whose bytes are the line in UTF-8. All of
this is JVM string work (``decode``, ``split``, ``posexplode``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RELAY_SCHEMA = "file_path STRING, modified_at TIMESTAMP, size_bytes BIGINT, content BINARY"


def read_relay(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RELAY_SCHEMA).parquet(path)


def file_lines(files: DataFrame, encoding: str = "ISO-8859-1") -> DataFrame:
    """Every physical line: file_path, modified_at, line_no (1-based) and text (CR before LF removed)."""
    text = F.col("_text")
    ends_lf = text.endswith("\n")
    # An empty tail after the final LF is not a line; empty content has no lines.
    body = F.when(ends_lf, F.expr("substring(_text, 1, length(_text) - 1)")).otherwise(text)
    df = files.select("file_path", "modified_at", F.decode(F.col("content"), encoding).alias("_text"))
    df = df.select(
        "file_path",
        "modified_at",
        ends_lf.alias("_ends_lf"),
        F.when(text != "", F.split(body, "\n", -1)).alias("_lines"),
    )
    lines = df.select(
        "file_path", "modified_at", "_ends_lf", F.size("_lines").alias("_n"),
        F.posexplode("_lines").alias("_pos", "_line"),
    )
    followed_by_lf = (F.col("_pos") < F.col("_n") - 1) | F.col("_ends_lf")
    value = F.when(followed_by_lf, F.regexp_replace(F.col("_line"), "\r\\z", "")).otherwise(F.col("_line"))
    return lines.select(
        "file_path",
        "modified_at",
        (F.col("_pos") + 1).cast("bigint").alias("line_no"),
        value.alias("value"),
    )


def relay_messages(files: DataFrame, encoding: str = "ISO-8859-1") -> DataFrame:
    """One row per message to publish: file_path, line_no and value (the line text)."""
    lines = file_lines(files, encoding)
    return lines.filter(~F.col("value").rlike(r"^[ \t]*\z")).select("file_path", "line_no", "value")


def lines_of_large_files(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Lines of the files under ``path``, numbered as by :func:`file_lines`: file_path, line_no, value.

    Each file is read by as many tasks as it has splits. The lines of each split are counted
    first; the sums of the splits before give the numbers. These counts are one row per split,
    which Spark broadcasts while they are below its limit for joins.
    """
    split = ["file_path", "_start"]
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.col("_metadata.file_size").alias("_size"),
        F.monotonically_increasing_id().alias("_id"),  # rises by one from line to line of a split
        "value",
    )
    counts = lines.groupBy(*split, "_size").agg(
        F.min("_id").alias("_first"), F.count("*").alias("_n"), F.sum(F.octet_length("value") + 1).alias("_bytes")
    )
    file = Window.partitionBy("file_path")
    before = F.sum("_n").over(file.orderBy("_start").rowsBetween(Window.unboundedPreceding, -1))
    # A last line without LF keeps its CR: the lines with one LF each are then longer than the file.
    open_line = F.when(F.sum("_bytes").over(file) > F.col("_size"), F.sum("_n").over(file))
    counts = counts.select(*split, (F.coalesce(before, F.lit(0)) - F.col("_first") + 1).alias("_shift"), open_line.alias("_open"))
    text = F.decode(F.col("value").cast("binary"), encoding)
    numbered = lines.join(counts, split).withColumn("line_no", F.col("_id") + F.col("_shift"))
    value = F.when(F.col("line_no").eqNullSafe(F.col("_open")), text).otherwise(F.regexp_replace(text, "\r\\z", ""))
    return numbered.select("file_path", "line_no", value.alias("value"))
