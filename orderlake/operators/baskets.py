"""Products that are bought in the same order, as the basis for recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.gate import gate


def bought_together(items: DataFrame) -> DataFrame:
    """One row for each pair of products that share an order: in how many, and how much more often than chance.

    Only gated lines count; several pieces of a product in one order count once. A lift
    of 2 means that the pair is bought together twice as often as if buyers chose each
    product without regard to the other. Pairs come from a join by order, which Spark
    splits where one order is very large.
    """
    held = gate(items, "items").select("order_id", "product_id").distinct()
    other = held.select("order_id", F.col("product_id").alias("other_product_id"))
    pairs = (held.join(other, "order_id").where("product_id < other_product_id")
             .groupBy("product_id", "other_product_id").agg(F.count("*").alias("orders_together")))
    orders = held.groupBy("product_id").agg(F.count("*").alias("product_orders"))
    all_orders = held.agg(F.count_distinct("order_id").cast("double")).scalar()
    chance = F.col("product_orders").cast("double") * F.col("other_orders")
    return (pairs.join(orders, "product_id")
            .join(orders.toDF("other_product_id", "other_orders"), "other_product_id")
            .select("product_id", "other_product_id", "orders_together", "product_orders", "other_orders",
                    (F.col("orders_together") * all_orders / chance).alias("lift")))
