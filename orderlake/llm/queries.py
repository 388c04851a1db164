"""Corpus jobs: each takes (spark, source_dir) and runs one operator over the whole documents table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import (
    bpe, compression_quality, language_model, line_dedup, near_dedup, phrases, repetition, source_mix, substring_dedup, token_counts, toxicity,
)

HELD_OUT_FOLDS = 5
# Tokens that fit into one training sequence.
TOKEN_LIMIT = 4096


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def in_fold(folds: int, fold: int) -> F.Column:
    """Whether a document belongs to one of so many folds, by the checksum of its id's digits."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def read_training_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labels outside the held-out fold."""
    return spark.read.parquet(f"{source_dir}/labels.parquet").where(~in_fold(HELD_OUT_FOLDS, 0))


def _predicted(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", in_fold(HELD_OUT_FOLDS, 0).alias("held_out"), "score", predicted)


def unrepeated_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without the 13-word windows that an earlier document has."""
    kept = substring_dedup.dedup_substrings(read_documents(spark, source_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def mixed_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document enter a mix of all sources at weights 5, 2 and 1 in turn."""
    planned = source_mix.plan_mix(read_documents(spark, source_dir))
    taken = (F.col("copies") * F.col("size") + F.col("part")).alias("taken")
    return planned.select("document.doc_id", "size", "source_size", "target", taken)


def cleaned_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document without the passages of several lines that an earlier document has."""
    return line_dedup.drop_repeated_lines(read_documents(spark, source_dir)).select(
        "document.doc_id", "n_lines", "n_removed", "text"
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is good, by which texts' dictionary compresses it better."""
    scores = compression_quality.quality_scores(read_documents(spark, source_dir), read_training_labels(spark, source_dir))
    return _predicted(scores, compression_quality.THRESHOLD)


def token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of each document's BPE tokens and of what they decode to."""
    return bpe.encode_documents(read_documents(spark, source_dir), read_tokenizer(), digest=True)


def read_tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file's content, from the folder that TOKENIZER_DIR names unless another is given."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The content of a tokenizers JSON file."""
    return read_tokenizer_file(name, folder).decode("utf-8")


def sequence_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many tokens each document has, and whether they exceed one training sequence."""
    counts = token_counts.count_tokens(read_documents(spark, source_dir), read_tokenizer_file("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is toxic, by the abusive terms it holds and their context."""
    scores = toxicity.toxicity_scores(read_documents(spark, source_dir), read_training_labels(spark, source_dir))
    return _predicted(scores, toxicity.THRESHOLD)


def repetition_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents pass rules on length and repetition, with the measures behind the verdict."""
    return repetition.repetition_rules(read_documents(spark, source_dir))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles overlap by 85 percent or more."""
    return near_dedup.near_duplicates(read_documents(spark, source_dir), shingle_words=3, percent=85)


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How probable each document is under a bigram model that leaves out one fold of seven."""
    scores = language_model.score_texts(read_documents(spark, source_dir), held_out=2, folds=7)
    return scores.withColumn("held_out", in_fold(7, 2)).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words in each language."""
    return phrases.collocations(read_documents(spark, source_dir))
