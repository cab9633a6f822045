"""The message-bus feed: one row per delivery of a message.

Messages are decoded where they are read (no shuffle), and redeliveries are
collapsed afterwards with one aggregation keyed by ``msg_id``. Decoding first
means the shuffle carries narrow typed rows instead of JSON text, and the
partial aggregation before the exchange absorbs a hot message id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfeeds.functions.json_records import ENCODING, decode_objects, utf8_text
from adfeeds.functions.stamps import clock
from adfeeds.schema import LABEL_MESSAGES, RAW_COLUMNS

BUS_SCHEMA = "msg_id BIGINT, publish_time TIMESTAMP, received_at TIMESTAMP, ordering_key STRING, payload BINARY"


def read_bus(spark: SparkSession, path: str) -> DataFrame:
    """Read bus deliveries with the declared message schema."""
    return spark.read.schema(BUS_SCHEMA).parquet(path)


def decode_deliveries(bus: DataFrame) -> DataFrame:
    """Decode every delivery: msg_id, publish_time, received_at, _error and the raw columns.

    ``_error`` is ``encoding`` for bytes that are not UTF-8, else the reason
    from :func:`adfeeds.functions.json_records.decode_objects`, or null.
    """
    df = bus.select("msg_id", "publish_time", "received_at", utf8_text(F.col("payload")).alias("_text"))
    df = decode_objects(df, "_text")
    df = df.withColumn("_error", F.when(F.col("_text").isNull(), F.lit(ENCODING)).otherwise(F.col("_error")))
    return df.drop("_text")


def distinct_decoded(bus: DataFrame) -> DataFrame:
    """One decoded row per msg_id: msg_id, publish_time, _error and the raw columns.

    All deliveries of a message share its publish time and payload, so they
    decode to identical rows and a plain ``distinct`` collapses them. That is
    a hash aggregate with no aggregation buffer, combined partially before the
    exchange; ``first()`` over text and DECIMAL(38,9) columns would instead
    force a sort-based aggregate.
    """
    return distinct_columns(bus, RAW_COLUMNS)


def distinct_columns(bus: DataFrame, columns) -> DataFrame:
    """As :func:`distinct_decoded`, keeping only ``columns`` of the raw ones.

    ``msg_id`` determines the decoded row, so deduplicating on it plus the
    needed columns is exact, and the exchange carries only those columns.
    """
    decoded = decode_deliveries(bus)
    keep = [c for c in RAW_COLUMNS if c in columns]
    return decoded.select("msg_id", "publish_time", "_error", *keep).distinct()


def accepted_messages(decoded: DataFrame, now: dt.datetime | str | None = None, columns=RAW_COLUMNS) -> DataFrame:
    """Accepted messages labelled with the feed and stamped with the run clock."""
    keep = [c for c in RAW_COLUMNS if c in columns]
    return (
        decoded.filter(F.col("_error").isNull())
        .withColumn("SourceSystem", F.lit(LABEL_MESSAGES))
        .withColumn("LastUpdatedTime", clock(now))
        .select("msg_id", "publish_time", *keep)
    )


def rejected_messages(decoded: DataFrame) -> DataFrame:
    """Rejected messages: msg_id, publish_time and reason; no payload content."""
    return decoded.filter(F.col("_error").isNotNull()).select(
        "msg_id", "publish_time", F.col("_error").alias("reason")
    )


def decode_messages(bus: DataFrame, now: dt.datetime | str | None = None) -> DataFrame:
    """One typed raw row per distinct accepted message."""
    return accepted_messages(distinct_decoded(bus), now)


def quarantine_messages(bus: DataFrame) -> DataFrame:
    """One row per distinct message that cannot be decoded, with the reason."""
    return rejected_messages(distinct_decoded(bus))


def delivery_stats(bus: DataFrame) -> DataFrame:
    """Per msg_id: publish_time, first and last delivery, number of deliveries."""
    return bus.groupBy("msg_id").agg(
        F.first("publish_time").alias("publish_time"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.count(F.lit(1)).alias("deliveries"),
    )


def first_keyed_deliveries(bus: DataFrame) -> DataFrame:
    """Publish and arrival time of the first delivery of each accepted message with a SiteTag."""
    keyed = decode_deliveries(bus).filter(F.col("_error").isNull() & F.col("SiteTag").isNotNull())
    first = keyed.groupBy("msg_id").agg(F.min(F.struct("received_at", "publish_time")).alias("first"))
    return first.select("msg_id", "first.publish_time", "first.received_at")


# Reference SQL (DuckDB) over a view named bus_messages: delivery statistics per message.
DELIVERY_STATS_SQL = """
SELECT msg_id, min(publish_time) AS publish_time, min(received_at) AS first_received,
       max(received_at) AS last_received, count(*) AS deliveries
FROM bus_messages GROUP BY msg_id
"""
