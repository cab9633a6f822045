"""Replacement of the people tokens in a stored raw table by tokens under a new key.

Tokens cannot be turned back into text, so the feeds are read again for the people columns,
and each distinct text gives one pair of old and new token. Only such pairs are kept.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfeeds.functions.tokens import token_column
from adfeeds.schema import PEOPLE_COLUMNS
from adfeeds.sinks import VersionedTable


def token_pairs(people: DataFrame, old_key: bytes, new_key: bytes) -> DataFrame:
    """``column``, ``old_token`` and ``new_token`` of every distinct text in the people columns of ``people``."""
    if old_key == new_key:
        raise ValueError("the new key must differ from the old one")
    parts = [
        people.select(F.col(c).alias("text")).filter("text IS NOT NULL").distinct().select(
            F.lit(c).alias("column"), token_column("text", c, old_key).alias("old_token"), token_column("text", c, new_key).alias("new_token")
        )
        for c in PEOPLE_COLUMNS
    ]
    return reduce(DataFrame.unionByName, parts)


def rotate_tokens(table: VersionedTable, people: DataFrame, old_key: bytes, new_key: bytes) -> DataFrame:
    """Rewrite ``table`` with tokens under ``new_key`` and report what was replaced.

    ``people`` holds the clear text of the people columns. A token in the table that none of
    it explains ends the job, and the table stays as it was. Returns ``column``,
    ``old_token``, ``new_token`` and ``records``, the rows that held the old token.
    """
    pairs, raw = token_pairs(people, old_key, new_key).checkpoint(), table.read()
    held = raw.select(F.explode(F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).alias("old_token")) for c in PEOPLE_COLUMNS))).alias("t"))
    report = held.select("t.*").filter("old_token IS NOT NULL").groupBy("column", "old_token").agg(F.count(F.lit(1)).alias("records"))
    report = report.join(pairs, ["column", "old_token"], "left").select("column", "old_token", "new_token", "records").checkpoint()
    if strange := report.filter("new_token IS NULL").count():
        raise ValueError(f"{strange} tokens belong to no text in the feeds; nothing was changed")
    changed = raw
    for c in PEOPLE_COLUMNS:
        new = report.filter(F.col("column") == c).select(F.col("old_token").alias(c), F.col("new_token").alias("new"))
        changed = changed.join(new, c, "left").withColumn(c, F.col("new")).drop("new")
    table.write(changed.select(*raw.columns))
    return report
