"""Corrected CSV files replace the rows, counts and nothing else of their earlier versions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adfeeds.functions.tokens import Policy
from adfeeds.plans.corrections import FileRows, first_versions, judged_versions, replace_corrected_files
from adfeeds.session import make_folder

T0 = dt.datetime(2024, 3, 4, 10, tzinfo=dt.timezone.utc)
POLICY = Policy(key=b"made-up key for tests", batch_size=10)
SCHEMA = "file_path STRING, modified_at TIMESTAMP, size_bytes BIGINT, content BINARY"


def csv(*sites, bad=0):
    """A made-up file with a row per site, and ``bad`` rows that are too short."""
    lines = ["header", *(f"src,x,2024-03-04,{s},Ada Berg,id-1,1,2,3.5,banner" for s in sites), *["short,row"] * bad]
    return "\n".join(lines).encode()


def version(path, minute, content):
    return (path, T0 + dt.timedelta(minutes=minute), len(content), content)


@pytest.mark.parametrize("parts", [1, 64])
def test_latest_versions_replace_stored_rows_once(spark, scratch, parts):
    versions = [
        version("a.csv", 0, csv("s1", "s1", "s2")), version("a.csv", 5, csv("gone")), version("a.csv", 9, csv("s1", "s3", bad=2)),
        version("b.csv", 1, csv("s1")), version("b.csv", 3, csv(bad=1)),
        version("c.csv", 2, csv("s4")), version("c.csv", 2, csv("s4")), version("A.csv", 4, csv("s5")),
    ]
    first = spark.createDataFrame(versions, SCHEMA)
    files = FileRows(spark, f"{scratch}/files", parts)
    files.put(judged_versions(first_versions(first), POLICY).filter("_error IS NULL").drop("_error"))
    for name in ("counts", "quarantine"):
        make_folder(spark, f"{scratch}/{name}")
    later = first.unionByName(spark.createDataFrame([version("new.csv", 7, csv("s9"))], SCHEMA))
    run = lambda name: replace_corrected_files(later, files, f"{scratch}/counts", f"{scratch}/quarantine", POLICY, f"{scratch}/{name}")
    expected = [("A.csv", 1, "s5"), ("a.csv", 1, "s1"), ("a.csv", 2, "s3"), ("c.csv", 1, "s4")]
    for name in ("one", "one", "two"):  # run again with its own staging, and once more as a new run
        run(name)
        found = files.rows().collect()
        assert sorted((r["file_path"], r["record_no"], r["SiteTag"]) for r in found) == expected
    assert all(len(r["Salesperson"]) == 64 for r in found)
    changes = spark.read.parquet(f"{scratch}/counts").groupBy("SiteTag", F.minute("window_start").alias("m")).agg(F.sum("TagCount").alias("n"))
    assert {(r["SiteTag"], r["m"]): r["n"] for r in changes.collect()} == {("s1", 0): -1, ("s2", 0): -1, ("s3", 0): 1, ("s1", 1): -1}
    rejected = spark.read.parquet(f"{scratch}/quarantine").collect()
    assert sorted((r["file_path"], r["record_no"], r["reason"]) for r in rejected) == [("a.csv", 3, "width"), ("a.csv", 4, "width"), ("b.csv", 1, "width")]
