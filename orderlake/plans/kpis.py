"""KPI jobs of the delivery, review, payment and category views.

Each job takes the session, the folder holding the source exports and the
view's parameters, and returns one lazy DataFrame built over the marts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import bands
from orderlake.operators import baskets, category_kpis, customers, delivery_kpis, late_orders, payment_kpis, review_kpis, seller_kpis
from orderlake.operators.delivery_kpis import date_range, state_filter
from orderlake.plans.layers import (
    category_mart_frame,
    delivery_mart_frame,
    silver_items_frame,
    materialize,
    payment_mart_frame,
    review_mart_frame,
    silver_orders_frame,
)
from orderlake.sources.exports import read_export


def _delivery(spark, source_dir, date_start=None, date_end=None, state=None) -> DataFrame:
    mart = date_range(delivery_mart_frame(spark, source_dir), "order_purchase_timestamp", date_start, date_end)
    return state_filter(mart, state)


def _reviews(spark, source_dir, date_start=None, date_end=None) -> DataFrame:
    return date_range(review_mart_frame(spark, source_dir), "review_creation_date", date_start, date_end)


# Delivery view

def delivery_overview(spark: SparkSession, source_dir: str, date_start: str | None = None,
                      date_end: str | None = None) -> DataFrame:
    """Headline delivery KPIs over a purchase-date range."""
    return delivery_kpis.delivery_overview(_delivery(spark, source_dir, date_start, date_end))


def late_rate_trend(spark: SparkSession, source_dir: str, date_start: str | None = None,
                    date_end: str | None = None) -> DataFrame:
    """Relative change of the late rate between the two halves of the purchase period."""
    return delivery_kpis.late_rate_trend(_delivery(spark, source_dir, date_start, date_end))


def distinct_states(spark: SparkSession, source_dir: str, date_start: str | None = None,
                    date_end: str | None = None) -> DataFrame:
    """States present among delivered orders, for the state selector."""
    return delivery_kpis.distinct_states(_delivery(spark, source_dir, date_start, date_end))


def delay_histogram(spark: SparkSession, source_dir: str, date_start: str | None = None,
                    date_end: str | None = None, state: str | None = None, bins: int = 40) -> DataFrame:
    """Delivery delay in equal-width bins with the mean positive delay.

    The distinct delay values (bounded by the delay range) are written once to
    the shared folder, so the exports are parsed once for bounds and counts.
    """
    values = delivery_kpis.delay_values(_delivery(spark, source_dir, date_start, date_end, state))
    return delivery_kpis.histogram_from_values(materialize(spark, values, "delay_histogram"), bins)


def monthly_delivery_trend(spark: SparkSession, source_dir: str, date_start: str | None = None,
                           date_end: str | None = None, state: str | None = None) -> DataFrame:
    """Late share and mean delivery days per purchase month: the series behind the trend split."""
    return delivery_kpis.monthly_trend(_delivery(spark, source_dir, date_start, date_end, state))


def state_performance(spark: SparkSession, source_dir: str, date_start: str | None = None,
                      date_end: str | None = None, state: str | None = None) -> DataFrame:
    """Orders, late orders, mean delivery days and late share per customer state."""
    return delivery_kpis.state_performance(_delivery(spark, source_dir, date_start, date_end, state))


def top_states(spark: SparkSession, source_dir: str, date_start: str | None = None,
               date_end: str | None = None, state: str | None = None, k: int = 12) -> DataFrame:
    """The busiest customer states with their delivery performance."""
    return delivery_kpis.top_states(state_performance(spark, source_dir, date_start, date_end, state), k)


def worst_state(spark: SparkSession, source_dir: str, date_start: str | None = None,
                date_end: str | None = None, state: str | None = None) -> DataFrame:
    """Among the busiest states, the one with the highest late share."""
    return delivery_kpis.worst_state(top_states(spark, source_dir, date_start, date_end, state))


def delivery_tab(spark: SparkSession, source_dir: str, date_start: str | None = None,
                 date_end: str | None = None) -> DataFrame:
    """Everything the delivery view shows, in one row."""
    mart = materialize(spark, _delivery(spark, source_dir, date_start, date_end), "delivery_tab")
    return delivery_kpis.delivery_tab(mart)


# Review view

def review_overview(spark: SparkSession, source_dir: str, date_start: str | None = None,
                    date_end: str | None = None) -> DataFrame:
    """Headline review KPIs over a creation-date range."""
    return review_kpis.review_overview(_reviews(spark, source_dir, date_start, date_end))


def score_distribution(spark: SparkSession, source_dir: str, date_start: str | None = None,
                       date_end: str | None = None) -> DataFrame:
    """Reviews per score."""
    return review_kpis.score_distribution(_reviews(spark, source_dir, date_start, date_end))


def sentiment_distribution(spark: SparkSession, source_dir: str, date_start: str | None = None,
                           date_end: str | None = None) -> DataFrame:
    """Reviews per keyword sentiment label."""
    return review_kpis.sentiment_distribution(_reviews(spark, source_dir, date_start, date_end))


def complaint_indicators(spark: SparkSession, source_dir: str, date_start: str | None = None,
                         date_end: str | None = None) -> DataFrame:
    """The five overlapping complaint counts."""
    return review_kpis.complaint_indicators(_reviews(spark, source_dir, date_start, date_end))


def review_tab(spark: SparkSession, source_dir: str, date_start: str | None = None,
               date_end: str | None = None) -> DataFrame:
    """Everything the review view shows, in one row."""
    return review_kpis.review_tab(_reviews(spark, source_dir, date_start, date_end))


# Payment view (the payment mart has no date)

def payment_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment count, revenue, mean payment and instalment share."""
    return payment_kpis.payment_overview(payment_mart_frame(spark, source_dir))


def payment_methods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per payment type: orders, mean and total value, share and display label."""
    return payment_kpis.payment_methods(payment_mart_frame(spark, source_dir))


def top_payment_method(spark: SparkSession, source_dir: str) -> DataFrame:
    """The payment type with the highest mean value."""
    return payment_kpis.top_payment_method(payment_methods(spark, source_dir))


def payment_tab(spark: SparkSession, source_dir: str) -> DataFrame:
    """Everything the payment view shows, in one row."""
    return payment_kpis.payment_tab(payment_mart_frame(spark, source_dir))


# Category view (the category mart has no date)

def category_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Categories, revenue, mean price and freight, overall freight ratio."""
    return category_kpis.category_overview(category_mart_frame(spark, source_dir))


def category_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per English category: lines, revenue, mean price and freight, freight ratio."""
    return category_kpis.category_performance(category_mart_frame(spark, source_dir))


def top_categories(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The categories with most order lines."""
    return category_kpis.top_categories(category_performance(spark, source_dir), k)


def high_freight_categories(spark: SparkSession, source_dir: str, threshold: float = 30, k: int = 3) -> DataFrame:
    """The busiest categories whose freight exceeds the threshold share."""
    return category_kpis.high_freight_categories(category_performance(spark, source_dir), threshold, k)


def category_freight_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every category's freight ratio with its colour band."""
    return category_kpis.category_freight_bands(category_performance(spark, source_dir))


def category_tab(spark: SparkSession, source_dir: str) -> DataFrame:
    """Everything the category view shows, in one row."""
    return category_kpis.category_tab(materialize(spark, category_mart_frame(spark, source_dir), "category_tab"))


# All views

def kpi_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each headline KPI over all rows with its alert level; six rows."""
    delivery = materialize(spark, delivery_mart_frame(spark, source_dir), "kpi_bands")
    late = delivery_kpis.delivery_overview(delivery).select("late_pct").scalar()
    rev = review_overview(spark, source_dir).select(F.struct("complaint_pct_of_bad", "avg_score")).scalar()
    inst = payment_overview(spark, source_dir).select("installment_pct").scalar()
    freight = category_overview(spark, source_dir).select("freight_ratio_pct").scalar()
    trend = delivery_kpis.late_rate_trend(delivery).select("trend_pct").scalar()
    metrics = [
        ("late_pct", late, bands.late_level),
        ("complaint_pct_of_bad", rev["complaint_pct_of_bad"], bands.complaint_level),
        ("avg_score", rev["avg_score"], bands.score_level),
        ("installment_pct", inst, bands.installment_level),
        ("freight_ratio_pct", freight, bands.freight_level),
        ("late_trend_pct", trend, bands.trend_direction),
    ]
    rows = [F.struct(F.lit(name).alias("metric"), value.cast("double").alias("value"), level(value).alias("level"))
            for name, value, level in metrics]
    return spark.range(1).select(F.inline(F.array(*rows)))


def late_delivery_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer state: late orders by cause, the seller's late hand-over or the carrier's delay."""
    return late_orders.late_delivery_causes(silver_orders_frame(spark, source_dir), read_export(spark, source_dir, "items"))


def late_delivery_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much more often late orders get bad reviews than punctual ones."""
    return late_orders.late_delivery_impact(delivery_mart_frame(spark, source_dir), review_mart_frame(spark, source_dir))


# Products

def bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products bought in the same order, and how much more often than chance."""
    return baskets.bought_together(read_export(spark, source_dir, "items"))


# Customers

def repeat_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persons (customer_unique_id) with orders, how many bought more than once, and orders per person."""
    return customers.repeat_customers(read_export(spark, source_dir, "orders"),
                                      read_export(spark, source_dir, "customers"))


# Sellers

def seller_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller state: order lines, lines of delivered and of late orders, late share and freight ratio."""
    return seller_kpis.seller_performance(silver_items_frame(spark, source_dir),
                                          delivery_mart_frame(spark, source_dir))
