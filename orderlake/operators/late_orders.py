"""Why orders arrive late, and what late arrival does to their reviews.

Each side of a join is first reduced to one row per order, so neither many lines nor
repeated rows of an order multiply anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import parse_text_timestamp
from orderlake.functions.numeric import round_count_ratio, round_ratio
from orderlake.operators.seller_kpis import order_lateness


def late_delivery_causes(silver_orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per customer state: how many late orders the seller handed over late, and how many the carrier delayed.

    The seller is the cause if the carrier got the order after the shipping limit of any
    of its lines. The carrier is the cause if both dates are known and no limit was
    missed. seller_pct leaves orders without a known cause out. An order with several
    hand-over dates or states counts once for each.
    """
    handed = F.col("order_delivered_carrier_date")
    late = silver_orders.where(F.col("is_late") & F.col("customer_state").isNotNull())
    late = late.select("order_id", "customer_state", handed).distinct()
    # A hand-over that misses any limit misses the earliest.
    limits = items.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min(parse_text_timestamp(F.col("shipping_limit_date"))).alias("limit"))
    counts = late.join(limits, "order_id", "left").groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("late_orders"),
        F.count_if(handed > F.col("limit")).alias("seller_late"),
        F.count_if(handed <= F.col("limit")).alias("carrier_late"))
    seller, carrier = F.col("seller_late"), F.col("carrier_late")
    return counts.select(
        "customer_state", "late_orders", seller, carrier,
        (F.col("late_orders") - seller - carrier).alias("unknown_cause"),
        round_count_ratio(seller * 100, seller + carrier, 1).alias("seller_pct"))


def late_delivery_impact(delivery_mart: DataFrame, review_mart: DataFrame) -> DataFrame:
    """Two rows, late and on_time: how orders of each kind are reviewed, and their bad share against on-time orders.

    An order is late if any of its mart rows is. Reviews of orders that aren't in the
    mart don't count. Shares are null without reviews.
    """
    reviews = review_mart.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if("is_bad_review").alias("bad"),
        F.count_if("is_delivery_complaint").alias("complaints"),
        F.sum("review_score").alias("score"),
        F.count("review_score").alias("scored"))
    figures = ("reviews", "bad", "complaints", "score", "scored")
    sums = order_lateness(delivery_mart).join(reviews, "order_id", "left").groupBy("order_late").agg(
        F.count(F.lit(1)).alias("orders"), *(F.sum(x).alias(x) for x in figures))
    kinds = delivery_mart.sparkSession.createDataFrame([("late", True), ("on_time", False)], "delivery string, order_late boolean")
    both = kinds.join(sums, "order_late", "left").fillna(0, ["orders", *figures])

    def on_time(name: str) -> Column:
        return F.max(F.when(~F.col("order_late"), F.col(name))).over(Window.partitionBy()).cast("decimal(18,0)")

    def wide(name: str) -> Column:
        return F.col(name).cast("decimal(18,0)")

    total = F.col("reviews")
    return both.select(
        "delivery", "orders", "reviews", F.col("bad").alias("bad_reviews"),
        round_count_ratio(F.col("bad") * 100, total, 1).alias("bad_pct"),
        round_count_ratio(F.col("complaints") * 100, total, 1).alias("complaint_pct"),
        round_count_ratio(F.col("score"), F.col("scored"), 2).alias("avg_score"),
        round_ratio(wide("bad") * on_time("reviews"), wide("reviews") * on_time("bad"), 2).alias("bad_ratio"))
