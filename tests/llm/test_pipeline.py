"""The corpus pipeline from its first stage to its last."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_all_columns_whatever_their_names(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    names = ("row", "votes", "kept", "quality", "overlaps", "traits", "_row", "label")
    docs = docs.withColumns({name: F.concat(F.lit(name), F.col("doc_id").cast("string")) for name in names})
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small).checkpoint()
        rows = docs.collect()
        assert 0 < len(rows) <= before and all(r[name] == f"{name}{r['doc_id']}" for r in rows for name in names)
        before = len(rows)


def test_run_packs_what_the_stages_keep(spark, small):
    pieces = corpus_pipeline.run(spark, small).collect()
    ids = {r["doc_id"] for r in pieces}
    assert 50 < len(ids) < spark.read.parquet(f"{small}/documents.parquet").count()
    assert sum(r["length"] for r in pieces) == sum({r["doc_id"]: r["doc_tokens"] for r in pieces}.values())
