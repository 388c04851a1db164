"""How likely an order is to arrive late, from what is known when it is placed.

A late order is one promised too soon for where its buyer lives. So the model looks at
the days promised and at how many of them are left after the state's usual delivery
time. It is a logistic regression that Spark fits over all past deliveries; only its
coefficients come to the driver, and scores are plain column expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import epoch_seconds, parse_text_timestamp

FEATURES = ("promised_days", "spare_days")
# A state's usual delivery time leans on the overall one as if that had been seen so many times there.
PRIOR_DELIVERIES = 20


def _state(state: Column) -> Column:
    return F.upper(F.trim(state))


@dataclass(frozen=True)
class Forecast:
    """usual_days holds a row for each state; weights and intercept belong to FEATURES."""

    usual_days: DataFrame
    overall_days: float
    weights: tuple[float, ...]
    intercept: float

    def features(self, orders: DataFrame) -> DataFrame:
        """Orders with FEATURES; their columns promised_days and customer_state are what a buyer is told and where they live."""
        days = F.coalesce("usual_days", F.lit(self.overall_days))
        joined = orders.withColumn("_state", _state(F.col("customer_state"))).join(self.usual_days, "_state", "left")
        return joined.withColumn("spare_days", F.col("promised_days") - days).drop("_state", "usual_days")

    def late_probability(self) -> Column:
        total = sum((F.col(x) * w for x, w in zip(FEATURES, self.weights)), F.lit(self.intercept))
        return F.lit(1.0) / (F.exp(-total) + 1)


def fit(deliveries: DataFrame) -> Forecast:
    """Learn from delivered orders (silver orders) whose lateness is known.

    Without both late and punctual orders, every order gets the same chance. Needs a checkpoint folder.
    """
    known = deliveries.where(F.col("is_late").isNotNull()).select(
        "customer_state", "delivery_days", F.col("estimated_days").alias("promised_days"), F.col("is_late").cast("double").alias("label")).checkpoint()  # read several times, and dates are slow to parse
    n, late, mean = known.agg(F.count(F.lit(1)), F.sum("label"), F.avg("delivery_days")).first()
    overall = mean or 0.0
    per_state = known.where(F.col("customer_state").isNotNull()).groupBy(_state(F.col("customer_state")).alias("_state"))
    usual = per_state.agg(((F.sum("delivery_days") + overall * PRIOR_DELIVERIES) / (F.count("delivery_days") + PRIOR_DELIVERIES)).alias("usual_days"))
    if not n or late in (0, n):
        share = ((late or 0) + 1) / (n + 2)
        return Forecast(usual, overall, (0.0,) * len(FEATURES), math.log(share / (1 - share)))
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        Forecast(usual, overall, (), 0.0).features(known))
    model = LogisticRegression(regParam=0.001).fit(rows.select("features", "label"))
    return Forecast(usual, overall, tuple(map(float, model.coefficients)), float(model.intercept))


def placed_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row for each order_id whose purchase and promised dates parse: promised_days and customer_state.

    Where rows of an order or a customer differ, one of them counts.
    """
    dates = {x: epoch_seconds(parse_text_timestamp(F.col(x))) for x in ("order_purchase_timestamp", "order_estimated_delivery_date")}
    days = (dates["order_estimated_delivery_date"] - dates["order_purchase_timestamp"]) / 86_400
    placed = orders.select("order_id", "customer_id", days.alias("promised_days")).where(
        F.col("order_id").isNotNull() & F.col("promised_days").isNotNull())
    one = placed.groupBy("order_id").agg(F.min(F.struct("promised_days", "customer_id")).alias("first")).select("order_id", "first.*")
    homes = customers.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.max("customer_state").alias("customer_state"))
    return one.join(homes, "customer_id", "left").select("order_id", "promised_days", "customer_state")


def late_probabilities(forecast: Forecast, orders: DataFrame) -> DataFrame:
    return forecast.features(orders).select("order_id", forecast.late_probability().alias("late_probability"))
