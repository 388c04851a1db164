"""Gold layer: the four row-level marts the KPI views read.

A mart also keeps the silver columns named after its table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import utc_date

DELIVERY_MART_COLUMNS = (
    "order_id", "customer_state", "delivery_days", "delay_days", "is_late", "estimated_days",
    "order_purchase_timestamp",
)
REVIEW_MART_COLUMNS = (
    "order_id", "review_score", "is_bad_review", "is_delivery_complaint",
    "delivery_complaint_in_bad_review", "sentiment", "review_creation_date", "has_comment",
)
PAYMENT_MART_COLUMNS = ("order_id", "payment_type", "payment_value", "payment_installments", "used_installments")
CATEGORY_MART_COLUMNS = ("order_id", "product_category_name_english", "price", "freight_value", "item_total_value")


# Partition column of a month-partitioned delivery mart: the UTC purchase month, yyyy-MM.
PURCHASE_MONTH = "purchase_month"


def delivery_mart(silver_orders: DataFrame, *more: str) -> DataFrame:
    return silver_orders.select(*DELIVERY_MART_COLUMNS, *more)


def with_purchase_month(mart: DataFrame) -> DataFrame:
    """Add the UTC purchase month, the partition column of a month-partitioned delivery mart."""
    return mart.withColumn(PURCHASE_MONTH, F.date_format(utc_date(F.col("order_purchase_timestamp")), "yyyy-MM"))


def review_mart(silver_reviews: DataFrame, *more: str) -> DataFrame:
    """Review flags plus creation date and comment presence (a blank message counts)."""
    return (silver_reviews
            .withColumn("has_comment", F.col("review_comment_message").isNotNull())
            .select(*REVIEW_MART_COLUMNS, *more))


def payment_mart(silver_payments: DataFrame, *more: str) -> DataFrame:
    return silver_payments.select(*PAYMENT_MART_COLUMNS, *more)


def category_mart(silver_items: DataFrame, *more: str) -> DataFrame:
    return silver_items.select(*CATEGORY_MART_COLUMNS, *more)
