"""Streaming window counts on a small replay, one file per micro-batch."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

T0 = dt.datetime(2024, 1, 1)
# Row times (seconds after T0) of each micro-batch; 00:05 and 00:06 arrive after their window closed.
BATCHES = [[1, 2], [29, 30, 45], [5], [6, 31], [70]]


@pytest.fixture()
def replay(spark, scratch):
    folder = f"{scratch}/in"
    os.makedirs(folder)
    base = time.time() - 100
    for i, secs in enumerate(BATCHES):
        path = f"{scratch}/b{i}"
        spark.createDataFrame([("k", i, T0 + dt.timedelta(seconds=s)) for s in secs],
                              "SiteTag STRING, b INT, publish_time TIMESTAMP").coalesce(1).write.parquet(path)
        src = [f for f in os.listdir(path) if f.endswith(".parquet")][0]
        dst = f"{folder}/part-{i:05d}.parquet"
        os.rename(f"{path}/{src}", dst)
        os.utime(dst, (base + i, base + i))
    return folder


def _stream(spark, folder):
    return spark.readStream.schema("SiteTag STRING, b INT, publish_time TIMESTAMP").option(
        "maxFilesPerTrigger", 1).parquet(folder)


def _run(writer, checkpoint):
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _by_window(rows):
    return {int((r["window_start"] - T0).total_seconds()): r["TagCount"] for r in rows}


def test_relay_stream_publishes_each_line_once(spark, scratch):
    from adfeeds.streaming import relay as srelay

    folder = f"{scratch}/ndjson"
    os.makedirs(folder)
    # Made-up NDJSON files: blank and whitespace lines, CR LF, a missing final newline.
    files = {
        "a.json": b'{"SiteTag":"a"}\r\n\r\n  \n{"SiteTag":"b"}\n',
        "b.json": b"\n".join(b'{"n":%d}' % i for i in range(2500)),
    }
    for name, content in files.items():
        with open(f"{folder}/{name}", "wb") as f:
            f.write(content)
    out = f"{scratch}/bus"
    q = srelay.start_relay(srelay.relay_files_stream(spark, f"{folder}/*.json"), srelay.folder_publisher(out),
                           f"{scratch}/ck-relay", trigger={"availableNow": True})
    q.awaitTermination()
    got = spark.read.parquet(out)
    assert got.count() == 2502
    assert got.select("file_path", "line_no").distinct().count() == 2502
    sizes = got.groupBy("batch_id", "publish_batch").count().collect()
    assert all(1 <= r["count"] <= 1000 for r in sizes)


def test_landed_watch_reads_each_path_once(spark, scratch):
    from adfeeds.functions.tokens import Policy
    from adfeeds.streaming import ingest

    folder = f"{scratch}/landing"
    os.makedirs(folder)
    # Made-up CSV rows with invented people data.
    body = "h\nfiles,old,2024-01-01,site-1,Ana Ruiz,7,100,3,1.25,banner\nfiles,old,2024-01-01,site-1,Bo,8,x,0,0.10,video\n"
    with open(f"{folder}/a.csv", "w", encoding="latin-1") as f:
        f.write(body)
    paths = ingest.IngestPaths.under(f"{scratch}/job")
    ingest.create_sinks(spark, paths)
    key = b"made-up-test-key"
    q = ingest.watch_landed(spark, f"{folder}/*.csv", Policy(key=key, batch_size=100), paths, trigger={"availableNow": True})
    q.awaitTermination()
    with open(f"{folder}/a.csv", "a", encoding="latin-1") as f:
        f.write("files,old,2024-01-01,site-9,Cy,9,1,1,1.00,video\n")
    q = ingest.watch_landed(spark, f"{folder}/*.csv", Policy(key=key, batch_size=100), paths, trigger={"availableNow": True})
    q.awaitTermination()
    raw = spark.read.parquet(paths.raw).collect()
    assert [(r["SiteTag"], r["Salesperson"] != "Ana Ruiz") for r in raw] == [("site-1", True)]
    bad = spark.read.parquet(paths.quarantine).collect()
    assert [(r["reason"], r["record_no"]) for r in bad] == [("bad_integer", 2)]
    counts = spark.read.parquet(paths.counts).collect()
    assert [(r["SiteTag"], r["TagCount"]) for r in counts] == [("site-1", 1)]


def test_few_tasks_write_a_batch_of_many_partitions(spark, scratch):
    from adfeeds.streaming import ingest

    paths = ingest.IngestPaths.under(f"{scratch}/job")
    empty = spark.createDataFrame([], ingest._union_schema(spark))
    slots = 2 * spark.sparkContext.defaultParallelism
    rows = spark.range(0, 20 * slots, 1, 5 * slots).select(
        F.when(F.col("id") % 20 == 0, "syntax").alias("_error"), F.lit("site").alias("SiteTag"), F.lit(T0).alias("window_time"))
    ingest.write_batch(empty.unionByName(rows, allowMissingColumns=True), 0, paths)
    assert spark.read.parquet(paths.raw).count() == 19 * slots
    assert [r["TagCount"] for r in spark.read.parquet(paths.counts).collect()] == [19 * slots]
    assert spark.read.parquet(paths.quarantine).count() == slots
    assert len([f for f in os.listdir(f"{paths.raw}/batch_id=0") if f.endswith(".parquet")]) <= slots
