"""From raw documents to packed training sequences, one stage after the other.

Each stage takes all documents that the one before kept. Its result is written before the
next stage reads it, so a lost executor or a failed stage never repeats earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfeeds.llm import concat_packing, decontamination, quality_rules, queries, simhash, surrogates


def with_whole_row(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` beside the whole row, whose other columns may have any names."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality_rules.judge_quality(quality_rules.with_votes(with_whole_row(docs))).filter("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, that with the least doc_id."""
    return simhash.keep_first_of_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark text."""
    marked = decontamination.mark_overlaps(with_whole_row(docs), queries.table(spark, sf_dir, "benchmark"))
    return marked.filter("size(overlaps) = 0").select("row.*")


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates in place of personal data."""
    return surrogates.replace_personal_data(docs, queries.surrogate_key())


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, cut into sequences of equal length."""
    return concat_packing.pack_by_concatenation(docs, queries.tokenizer_path(), queries.new_folder(spark))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the packed pieces."""
    docs, folder = queries.table(spark, sf_dir, "documents"), queries.new_folder(spark)
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
