"""What a Python worker is handed at a time."""

import pyarrow as pa
from pyspark.sql import functions as F

from adfeeds.plans import queries


def test_large_cells_reach_python_workers_a_few_at_a_time(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows], "bytes": [batch.nbytes]})

    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")  # as in a session from elsewhere
    queries.utc(spark)
    # Made up for the test: 24 files of a megabyte each in one task.
    files = spark.range(0, 24, 1, 1).select(F.expr("repeat('x', 1 << 20)").cast("binary").alias("content"))
    handed = files.mapInArrow(sizes, "rows BIGINT, bytes BIGINT").collect()
    assert sum(r["rows"] for r in handed) == 24
    assert max(r["bytes"] for r in handed) < 6 << 20
