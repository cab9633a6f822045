"""Line numbers of files that several tasks read."""

from adfeeds.sources import relay


def test_numbers_are_those_of_whole_files(spark, scratch):
    body = b"".join(b'{"n":%d,"t":"caf\xe9"}\r\n' % i + b"\n" * (i % 3) for i in range(900))
    for name, text in {"a": body, "b": body + b"open\r", "c": b"\r", "d": b"x\r\n", "e": b""}.items():
        with open(f"{scratch}/{name}.json", "wb") as file:
            file.write(text)
    whole = spark.read.format("binaryFile").load(scratch).selectExpr("path AS file_path", "modificationTime AS modified_at", "content")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        lines = relay.lines_of_large_files(spark, scratch)
        assert lines.rdd.getNumPartitions() > 5
        found = lines.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    name = lambda r: (r.file_path[-6:], r.line_no, r.value)
    assert sorted(map(name, found)) == sorted(map(name, relay.file_lines(whole).collect()))
