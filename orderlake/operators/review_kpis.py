"""Review KPIs over the review mart (either classifier mode)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import bands
from orderlake.functions.numeric import round_count_ratio


def review_overview(mart: DataFrame) -> DataFrame:
    """Totals, bad reviews, complaints among bad, mean score (2 dp), bad share and complaint share of bad (1 dp)."""
    agg = mart.agg(
        F.count(F.lit(1)).alias("total_reviews"),
        F.count_if(F.col("is_bad_review")).alias("bad_reviews"),
        F.count_if(F.col("delivery_complaint_in_bad_review")).alias("complaints_in_bad"),
        F.sum(F.col("review_score").cast("long")).alias("_ssum"),
        F.count("review_score").alias("_sn"),
    )
    total, bad, comp = F.col("total_reviews"), F.col("bad_reviews"), F.col("complaints_in_bad")
    return agg.select(
        total, bad, comp,
        round_count_ratio(F.col("_ssum"), F.col("_sn"), 2).alias("avg_score"),
        round_count_ratio(bad * 100, total, 1).alias("bad_pct"),
        F.when(total == 0, F.lit(None).cast("double"))
         .when(bad == 0, F.lit(0.0))
         .otherwise(round_count_ratio(comp * 100, bad, 1)).alias("complaint_pct_of_bad"),
    )


def score_distribution(mart: DataFrame) -> DataFrame:
    """Reviews per non-null score, out-of-contract scores included."""
    return (mart.where(F.col("review_score").isNotNull())
            .groupBy("review_score").agg(F.count(F.lit(1)).alias("reviews")))


def sentiment_distribution(mart: DataFrame) -> DataFrame:
    """Reviews per sentiment label."""
    return mart.groupBy("sentiment").agg(F.count(F.lit(1)).alias("reviews"))


# Labels of the five complaint indicators.
INDICATOR_LABELS = ("atraso/delay", "bad review", "low score (1-2★)", "score 3★", "no comment")


def complaint_indicators(mart: DataFrame) -> DataFrame:
    """Five overlapping counts as (keyword, count) rows, always all five."""
    score = F.col("review_score")
    counts = mart.agg(
        F.count_if(F.col("is_delivery_complaint")).alias("c0"),
        F.count_if(F.col("is_bad_review")).alias("c1"),
        F.count_if(score <= 2).alias("c2"),
        F.count_if(score == 3).alias("c3"),
        (F.count(score) - F.count_if(F.col("has_comment"))).alias("c4"),
    )
    pairs = [F.struct(F.lit(label).alias("keyword"), F.col(f"c{i}").cast("long").alias("count"))
             for i, label in enumerate(INDICATOR_LABELS)]
    return counts.select(F.inline(F.array(*pairs)))


def top_sentiment(distribution: DataFrame) -> DataFrame:
    """The label with most reviews, ties by label."""
    return distribution.orderBy(F.desc("reviews"), F.asc("sentiment")).limit(1).select("sentiment")


def review_tab(mart: DataFrame) -> DataFrame:
    """One row for the review view: overview, score and complaint levels, dominant sentiment."""
    top = top_sentiment(sentiment_distribution(mart)).scalar()
    return review_overview(mart).select(
        "*",
        bands.score_level(F.col("avg_score")).alias("score_level"),
        bands.complaint_level(F.col("complaint_pct_of_bad")).alias("complaint_level"),
        top.alias("top_sentiment"),
    )


def classifier_agreement(reviews: DataFrame) -> DataFrame:
    """Row counts per combination of keyword and lexicon labels (four columns already set)."""
    return (reviews.groupBy("regex_sentiment", "lexicon_sentiment", "regex_complaint", "lexicon_complaint")
            .agg(F.count(F.lit(1)).alias("reviews")))