"""Review-text jobs: normalization and the lexicon classifier, row by row over all reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import text
from orderlake.operators import review_kpis
from orderlake.operators.gate import gate
from orderlake.sources.exports import read_export


def _reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_export(spark, source_dir, "reviews")


def _with_review_text(df: DataFrame) -> DataFrame:
    return df.withColumn("_t", text.review_text(F.col("review_comment_title"), F.col("review_comment_message")))


def text_normalize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each review's message normalized for keyword matching."""
    return _reviews(spark, source_dir).select(
        "review_id", "review_comment_message",
        text.normalize_text(F.col("review_comment_message")).alias("normalized"))


def lexicon_sentiment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lexicon sentiment of each review's title and message."""
    return (_with_review_text(_reviews(spark, source_dir))
            .select("review_id", text.lexicon_sentiment(F.col("_t")).alias("sentiment")))


def lexicon_complaint(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lexicon delivery-complaint flag of each review's title and message."""
    return (_with_review_text(_reviews(spark, source_dir))
            .select("review_id", text.lexicon_complaint(F.col("_t")).alias("is_delivery_complaint")))


def enrich_reviews(reviews: DataFrame) -> DataFrame:
    """Lexicon enrichment of raw reviews; a null score is not a bad review."""
    t = F.col("_t")
    bad = F.coalesce(F.col("review_score") <= 3, F.lit(False))
    complaint = text.lexicon_complaint(t)
    return (_with_review_text(reviews)
            .select("review_id", "order_id", "review_score",
                    text.lexicon_sentiment(t).alias("sentiment"),
                    complaint.alias("is_delivery_complaint"),
                    bad.alias("is_bad_review"),
                    (bad & complaint).alias("delivery_complaint_in_bad_review")))


def review_enrich(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lexicon sentiment, complaint and bad-review flags of every review (no gate)."""
    return enrich_reviews(_reviews(spark, source_dir))


def classifier_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the keyword and lexicon classifiers label the same gated reviews."""
    msg = F.col("review_comment_message")
    labelled = (_with_review_text(gate(_reviews(spark, source_dir), "reviews"))
                .select(text.keyword_sentiment(msg).alias("regex_sentiment"),
                        text.lexicon_sentiment(F.col("_t")).alias("lexicon_sentiment"),
                        text.keyword_complaint(msg).alias("regex_complaint"),
                        text.lexicon_complaint(F.col("_t")).alias("lexicon_complaint")))
    return review_kpis.classifier_agreement(labelled)
