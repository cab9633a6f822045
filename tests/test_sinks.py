"""Sinks: appends only to existing tables, by column name; per-batch overwrites replace a replay."""

import pytest
from pyspark.sql import functions as F

from adfeeds import sinks


def test_append_to_existing_table_by_name(spark, scratch):
    spark.sql(f"CREATE TABLE counts_t (SiteTag STRING, TagCount BIGINT) USING parquet LOCATION '{scratch}/counts_t'")
    try:
        df = spark.createDataFrame([(3, "a"), (4, "b")], "TagCount BIGINT, SiteTag STRING")
        sinks.append_to_table(df, "counts_t")
        sinks.append_to_table(df, "counts_t")
        got = sorted(tuple(r) for r in spark.table("counts_t").collect())
        assert got == [("a", 3), ("a", 3), ("b", 4), ("b", 4)]
        with pytest.raises(RuntimeError):
            sinks.append_to_table(df, "missing_table")
    finally:
        spark.sql("DROP TABLE IF EXISTS counts_t")


def test_path_sinks(spark, scratch):
    df = spark.createDataFrame([("a", 1)], "SiteTag STRING, TagCount BIGINT")
    with pytest.raises(RuntimeError):
        sinks.append_to_path(df, f"{scratch}/absent")
    sinks.overwrite_batch(df, f"{scratch}/counts", 7)
    sinks.overwrite_batch(df.withColumn("TagCount", F.lit(2).cast("bigint")), f"{scratch}/counts", 7)
    got = [tuple(r) for r in spark.read.parquet(f"{scratch}/counts").collect()]
    assert got == [("a", 2, 7)]
