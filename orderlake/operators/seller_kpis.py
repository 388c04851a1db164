"""Seller-side delivery KPIs: order lines per seller state against the delivery mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.numeric import money_mean, money_sum, round_count_ratio, round_percent


def order_lateness(delivery_mart: DataFrame) -> DataFrame:
    """One row per delivered order_id: late when any of its mart rows is late."""
    return (delivery_mart.where(F.col("order_id").isNotNull())
            .groupBy("order_id").agg(F.max(F.coalesce(F.col("is_late"), F.lit(False))).alias("order_late")))


def seller_performance(silver_items: DataFrame, delivery_mart: DataFrame) -> DataFrame:
    """Per exact, non-null seller_state: lines, delivered and late lines, late share, mean freight, freight ratio.

    The delivery side is reduced to one row per order before the join, so a
    repeated mart row never multiplies lines; the join key is the order id,
    which spreads evenly even when one seller holds many lines.
    """
    lines = silver_items.where(F.col("seller_state").isNotNull())
    joined = lines.join(order_lateness(delivery_mart), "order_id", "left")
    agg = joined.groupBy("seller_state").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("order_late").alias("delivered_lines"),
        F.count_if(F.col("order_late")).alias("late_lines"),
        money_sum(F.col("price")).alias("_psum"),
        money_sum(F.col("freight_value")).alias("_fsum"),
    )
    staged = agg.select(
        "seller_state", "lines", "delivered_lines", "late_lines",
        round_count_ratio(F.col("late_lines") * 100, F.col("delivered_lines"), 1).alias("late_pct"),
        money_mean(F.col("_psum"), 1).alias("avg_price"),
        money_mean(F.col("_fsum"), 1).alias("avg_freight"),
    )
    price, freight = F.col("avg_price"), F.col("avg_freight")
    return staged.withColumn("freight_ratio_pct", round_percent(freight, price + freight, 10))
