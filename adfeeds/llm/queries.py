"""The operators of this package applied to a folder of tables, as ``(spark, folder)`` functions.

``documents`` holds doc_id, text, lang and source, ``labels`` quality marks, ``benchmark``
evaluation texts, ``conversations`` chat turns and ``embeddings`` vectors.
"""

from __future__ import annotations

import os
import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfeeds.llm import (
    best_fit,
    concat_packing,
    decontamination,
    interpolation,
    language,
    line_quality,
    quality_rules,
    repeated_passages,
    simhash,
    surrogates,
    whitening,
)
from adfeeds.session import checkpoint_root

TOKENIZER = "word_bpe_49k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    checkpoint_root(spark)  # where the operators keep what they would otherwise compute again
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def new_folder(spark: SparkSession) -> str:
    """An unused folder name on the storage that all executors share."""
    return f"{checkpoint_root(spark)}/{uuid.uuid4().hex}"


def hash_remainder(divisor: int):
    """Which of ``divisor`` folds a document belongs to, by the CRC-32 of its id as text (null: empty)."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % divisor


def packed_token_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens, with a checksum of its ids."""
    pieces = concat_packing.pack_by_concatenation(table(spark, folder, "documents"), tokenizer_path(), new_folder(spark))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def best_fit_token_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Id matrix of all documents, packed best-fit-decreasing, with segment ends and positions."""
    return best_fit.pack_best_fit(table(spark, folder, "documents"), tokenizer_path())


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document. The fold ``held_out`` teaches nothing."""
    docs = table(spark, folder, "documents").withColumn("held_out", hash_remainder(4) == 2)
    dictionaries = language.learn_dictionaries(docs.filter(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", language.identify_language(F.col("text"), dictionaries).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, base rules and the combined verdict of the quality rules for every document."""
    voted = quality_rules.with_votes(table(spark, folder, "documents")).select("doc_id", "traits", "votes")
    return quality_rules.judge_quality(voted.checkpoint()).select(
        "doc_id", "traits.n_words", "traits.word_chars", "traits.n_symbols", "traits.n_dup_lines",
        "traits.n_repeat_words", "base_failed", "kept", "quality", "votes",
    )


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage of a benchmark text, once per benchmark text."""
    marked = decontamination.mark_overlaps(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return marked.select("doc_id", F.inline("overlaps"))


def line_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document from its lines. The fold ``held_out`` teaches nothing."""
    docs = table(spark, folder, "documents").withColumn("held_out", hash_remainder(3) == 1)
    labels = table(spark, folder, "labels").select("doc_id", "quality")
    field = line_quality.learn_line_quality(docs.filter(~F.col("held_out")), labels)
    scored = docs.select("doc_id", "held_out", line_quality.line_quality(F.col("text"), field).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that are left without the passages that occur elsewhere too."""
    left = repeated_passages.remove_repeated_passages(table(spark, folder, "documents"), new_folder(spark))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def surrogate_key() -> str:
    """The secret in ADFEEDS_TOKEN_KEY, or a new random one: surrogates then agree within one run only."""
    return os.environ.get("ADFEEDS_TOKEN_KEY") or secrets.token_hex(32)


def documents_without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, with personal data replaced by surrogates."""
    return surrogates.replace_personal_data(table(spark, folder, "documents"), surrogate_key())


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document. The fold ``held_out`` teaches the model nothing."""
    docs = table(spark, folder, "documents").withColumn("teaches", hash_remainder(10) != 0)
    scored = interpolation.score_texts(docs, new_folder(spark))
    return scored.withColumn("held_out", hash_remainder(10) == 0)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened components of every embedding, fitted on the distinct ones."""
    vectors = table(spark, folder, "embeddings").withColumn("vector", whitening.grid_vector(F.col("embedding")))
    # Beyond 64 bits, which takes some hundred million distinct vectors, the deviation is null.
    return whitening.whiten(vectors, new_folder(spark)).withColumn("deviation", F.expr("try_cast(deviation AS long)"))
