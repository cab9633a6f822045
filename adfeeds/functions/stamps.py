"""Feed labels and the run clock."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_utc_datetime(now: dt.datetime | str, whole_seconds: bool = True) -> dt.datetime:
    """A timezone-aware UTC datetime, by default truncated to whole seconds.

    Naive datetimes and ``yyyy-MM-dd HH:mm:ss`` strings are taken as UTC.
    """
    if isinstance(now, str):
        now = dt.datetime.fromisoformat(now)
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    now = now.astimezone(dt.timezone.utc)
    return now.replace(microsecond=0) if whole_seconds else now


def clock(now: dt.datetime | str | None = None) -> Column:
    """The run clock as a TIMESTAMP column: ``now`` if given, else the query's start time.

    ``current_timestamp()`` is evaluated once per query (and once per
    micro-batch in a stream), so every row of one run shares one stamp.
    """
    if now is None:
        return F.date_trunc("second", F.current_timestamp())
    return F.lit(to_utc_datetime(now)).cast("timestamp")


def clock_text(stamp: Column) -> Column:
    """Text form of a stamp, ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    return F.date_format(F.to_utc_timestamp(stamp, F.current_timezone()), "yyyy-MM-dd HH:mm:ss")


def tag_source(df: DataFrame, label: str) -> DataFrame:
    """Set ``SourceSystem`` to the feed label, overwriting any incoming value."""
    return df.withColumn("SourceSystem", F.lit(label))


def stamp(df: DataFrame, now: dt.datetime | str | None = None, column: str = "LastUpdatedTime") -> DataFrame:
    """Set ``column`` to the run clock, overwriting any incoming value."""
    return df.withColumn(column, clock(now))
