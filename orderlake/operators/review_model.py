"""How likely a review is a bad one, from its words alone.

A logistic regression over single words and pairs of neighbouring words of the
normalized text, so case, accents and punctuation don't matter. Spark fits it over all
scored reviews; only its coefficients, one for each of the hashed features, are held
by the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.text import normalize_text

BAD_UP_TO = 3
FEATURES = 1 << 16


def _terms(title: Column, message: Column) -> Column:
    """Distinct words and word pairs; words of the title are told apart, as a title sums a review up."""
    words = F.filter(F.split(normalize_text(message), r"(?U)\s+"), lambda x: x != "")
    heading = F.filter(F.split(normalize_text(title), r"(?U)\s+"), lambda x: x != "")
    pairs = F.zip_with(F.slice(words, 2, 1 << 30), words, lambda b, a: F.concat_ws(" ", a, b))
    pairs = F.slice(pairs, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0)))
    return F.array_distinct(F.concat(words, pairs, F.transform(heading, lambda x: F.concat(F.lit("title "), x)), heading))


def _with_terms(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn("_terms", _terms(F.col("review_comment_title"), F.col("review_comment_message")))


def fit(reviews: DataFrame) -> PipelineModel | float:
    """Learn from reviews with a score and any words; without both outcomes, the model is one chance for all."""
    scored = _with_terms(reviews.where(F.col("review_score").isNotNull())).where(F.size("_terms") > 0)
    labelled = scored.select("_terms", (F.col("review_score") <= BAD_UP_TO).cast("double").alias("label"))
    n, bad = labelled.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if bad in (0, n):
        return (bad + 1) / (n + 2)
    words = HashingTF(inputCol="_terms", outputCol="features", numFeatures=FEATURES, binary=True)
    return Pipeline(stages=[words, LogisticRegression(regParam=0.01, maxIter=50)]).fit(labelled)


def bad_probabilities(model: PipelineModel | float, reviews: DataFrame) -> DataFrame:
    """The reviews with bad_probability, the chance that each is a bad one."""
    if isinstance(model, float):
        return reviews.withColumn("bad_probability", F.lit(model))
    scored = model.transform(_with_terms(reviews))
    return scored.select(*reviews.columns, vector_to_array("probability")[1].alias("bad_probability"))
