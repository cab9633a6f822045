"""Recovery of records that were rejected only because a producer sent unknown fields.

The fields that no raw column takes are cut out of the record's text, which otherwise stays
as it was written, and all other rules apply as always. A stored list names what has been
recovered: such records are no longer quarantined, and are not recovered again.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from adfeeds.functions.json_records import UNKNOWN_FIELD, decode_objects, utf8_text
from adfeeds.functions.stamps import clock
from adfeeds.functions.tokens import Policy
from adfeeds.operators.windows import format_counts, window_counts
from adfeeds.plans.feeds import Feeds
from adfeeds.plans.ingest import fill
from adfeeds.schema import FEED_MESSAGES, FEED_REST, LABEL_MESSAGES, LABEL_REST, RAW_COLUMNS
from adfeeds.session import path_exists
from adfeeds.sinks import append_to_path
from adfeeds.sources.rest import split_bodies, split_json

KEY = ("feed", "source_id", "pos")
_NAME = re.compile(r'\s*("[^"\\]*(?:\\.[^"\\]*)*")', re.DOTALL)


def known_fields(text: str) -> str:
    """One JSON object without the members that no raw column takes, all others as written."""
    return "{" + ",".join(m for m in split_json(text) if json.loads(_NAME.match(m)[1]) in RAW_COLUMNS) + "}"


@F.pandas_udf(StringType())
def _known_fields(texts: pd.Series) -> pd.Series:
    return texts.map(known_fields)


def _unknown(quarantined: DataFrame) -> DataFrame:
    return quarantined.filter(F.col("reason") == UNKNOWN_FIELD)


def recovered_records(feeds: Feeds, done: DataFrame | None = None) -> DataFrame:
    """Records of both JSON feeds that are accepted without their unknown fields, each once.

    Columns: feed, source_id (msg_id or page_id), pos, window_time and the raw columns.
    ``done`` (feed, source_id, pos) names records to leave out.
    """
    sent = feeds.bus_table.join(_unknown(feeds.quarantine_messages()).select("msg_id"), "msg_id", "left_semi").dropDuplicates(["msg_id"])
    messages = sent.select(
        F.lit(FEED_MESSAGES).alias("feed"), F.col("msg_id").alias("source_id"), F.lit(None).cast("bigint").alias("pos"),
        F.col("publish_time").alias("window_time"), utf8_text(F.col("payload")).alias("_text"),
    )
    places = _unknown(feeds.quarantine_pages()).filter("pos IS NOT NULL").select("page_id", "pos")
    pages = feeds.api_table.join(places.select("page_id"), "page_id", "left_semi")
    elements = pages.select("page_id", "fetched_at", F.posexplode(split_bodies("body")).alias("pos", "_text")).withColumn("pos", F.col("pos").cast("bigint"))
    rest = elements.join(places, ["page_id", "pos"], "left_semi").select(
        F.lit(FEED_REST).alias("feed"), F.col("page_id").alias("source_id"), "pos", F.col("fetched_at").alias("window_time"), "_text"
    )
    found = messages.unionByName(rest)
    if done is not None:
        same = F.lit(True)
        for name in KEY:
            same &= found[name].eqNullSafe(done[name])
        found = found.join(done, same, "left_anti")
    decoded = decode_objects(found.withColumn("_text", _known_fields("_text")), "_text").filter("_error IS NULL")
    label = F.when(F.col("feed") == FEED_MESSAGES, LABEL_MESSAGES).otherwise(LABEL_REST)
    return decoded.withColumns({"SourceSystem": label, "LastUpdatedTime": clock(feeds.now)}).select(*KEY, "window_time", *RAW_COLUMNS)


class RecoveredList:
    """The stored list of recovered records: feed, source_id and pos under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def rows(self) -> DataFrame:
        return self.spark.read.schema("feed STRING, source_id BIGINT, pos BIGINT").parquet(self.path)

    def still_quarantined(self, rejected: DataFrame) -> DataFrame:
        """``rejected`` (feed, msg_id, page_id, pos and others) without what has been recovered since."""
        listed = self.rows()
        same = (rejected["feed"] == listed["feed"]) & (F.coalesce(rejected["msg_id"], rejected["page_id"]) == listed["source_id"])
        return rejected.join(listed, same & rejected["pos"].eqNullSafe(listed["pos"]), "left_anti")


def recover_into(feeds: Feeds, raw: str, counts: str, recovered: RecoveredList, policy: Policy, staging: str) -> None:
    """Append recovered records to the raw and count folders, and to the list of recovered ones.

    A run that ends early is finished by running it again with the same ``staging`` folder.
    """
    if not isinstance(policy, Policy):
        raise ValueError("a de-identification policy (with batch size) is required")
    spark = feeds.spark
    if not path_exists(spark, f"{staging}/records/_SUCCESS"):
        found = recovered_records(feeds, recovered.rows())
        parts = [policy.apply(found.filter(F.col("feed") == feed), feed) for feed in (FEED_MESSAGES, FEED_REST)]
        parts[0].unionByName(parts[1]).write.mode("overwrite").parquet(f"{staging}/records")
    records = spark.read.parquet(f"{staging}/records")
    tables = {"raw": records.select(*RAW_COLUMNS), "counts": format_counts(window_counts(records), feeds.now), "recovered": records.select(*KEY)}
    fill(spark, tables, {"raw": raw, "counts": counts, "recovered": recovered.path}, append_to_path, staging)
