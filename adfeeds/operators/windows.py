"""Tumbling-window counts per key and the count-table row shape.

Counting is ``groupBy(key, window).count()``: Spark aggregates partially
before the exchange, so a hot key sends one partial count per map task over
the network instead of its rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfeeds.functions.stamps import clock
from adfeeds.schema import WINDOW_SIZE


def key_by(df: DataFrame, column: str = "SiteTag") -> DataFrame:
    """The grouping key as exact text: numbers become their text, nothing is trimmed or folded."""
    return df.withColumn(column, F.col(column).cast("string"))


def window_counts(
    df: DataFrame, key: str = "SiteTag", time: str = "window_time", size: str = WINDOW_SIZE
) -> DataFrame:
    """Rows per key per tumbling window (epoch-aligned, half-open); null keys are left out.

    Output: key, window_start, window_end, TagCount.
    """
    w = F.window(F.col(time), size)
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(F.col(key), w.alias("w"))
        .agg(F.count(F.lit(1)).alias("TagCount"))
        .select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "TagCount")
    )


def format_counts(
    counts: DataFrame, now: dt.datetime | str | None = None, with_window: bool = True
) -> DataFrame:
    """Count-table rows: SiteTag, TagCount, LastUpdatedTimestamp (emit clock) and the window bounds.

    Rows with a zero count are never emitted.
    """
    cols = ["SiteTag", "TagCount", clock(now).alias("LastUpdatedTimestamp")]
    if with_window:
        cols += ["window_start", "window_end"]
    return counts.filter(F.col("TagCount") != 0).select(*cols)


def hour_of(col: str) -> F.Column:
    return F.date_trunc("hour", F.col(col))
