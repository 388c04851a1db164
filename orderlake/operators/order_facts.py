"""One row for each order with its buyer, lines, money received and reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.numeric import money_sum, money_value, round_ratio
from orderlake.operators.silver import parse_order_dates, with_order_durations


def order_facts(orders: DataFrame, customers: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Orders of any status with what belongs to them; each table holds a key once, as merged tables do.

    Lines, payments and reviews are each added up by order before they meet, so none
    multiplies another. Sums are 0 where an order has nothing to add; lateness is known
    for delivered orders only.
    """
    dated = with_order_durations(parse_order_dates(orders))
    delivered = (F.col("order_status") == "delivered") & F.col("order_purchase_timestamp").isNotNull() & F.col("order_delivered_customer_date").isNotNull()
    # Only these columns take part in the joins.
    dated = dated.select("order_id", "customer_id", "order_status", F.col("order_purchase_timestamp").alias("purchased_at"),
                         F.when(delivered, F.col("is_late")).alias("is_late"))
    bought = items.groupBy("order_id").agg(
        F.count("*").alias("lines"), F.count_distinct("seller_id").alias("sellers"),
        money_sum(F.col("price")).alias("items_value"), money_sum(F.col("freight_value")).alias("freight_value"))
    value = F.col("payment_value")
    received = payments.groupBy("order_id").agg(money_sum(F.when(value < 0, 0.0).otherwise(value)).alias("paid"))
    rated = reviews.groupBy("order_id").agg(
        F.count("*").alias("reviews"), round_ratio(F.sum("review_score"), F.count("review_score"), 2).alias("avg_score"))
    buyers = customers.select("customer_id", "customer_unique_id", "customer_state")
    joined = (dated.join(bought, "order_id", "left").join(received, "order_id", "left").join(rated, "order_id", "left")
              .join(buyers, "customer_id", "left"))
    count = lambda x: F.coalesce(x, F.lit(0)).cast("long").alias(x)
    money = lambda x: F.coalesce(money_value(F.col(x), 2), F.lit(0.0)).alias(x)
    return joined.select(
        "order_id", "customer_unique_id", "customer_state", "order_status", "purchased_at", "is_late", count("lines"), count("sellers"),
        money("items_value"), money("freight_value"), money("paid"), count("reviews"), "avg_score")
