"""Payment KPIs over the payment mart. Money is summed exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import bands
from orderlake.functions.numeric import money_mean, money_sum, money_value, round_count_ratio
from orderlake.functions.text import display_label


def payment_overview(mart: DataFrame) -> DataFrame:
    """Payment count, revenue and mean payment (0 dp), instalment share (1 dp)."""
    agg = mart.agg(
        F.count(F.lit(1)).alias("payments"),
        money_sum(F.col("payment_value")).alias("_paid"),
        F.count_if(F.col("used_installments")).alias("_inst"),
    )
    n = F.col("payments")
    return agg.select(
        n,
        money_value(F.col("_paid"), 0).alias("revenue"),
        money_mean(F.col("_paid"), 0).alias("avg_payment"),
        round_count_ratio(F.col("_inst") * 100, n, 1).alias("installment_pct"),
    )


def payment_methods(mart: DataFrame) -> DataFrame:
    """Per exact payment_type: orders, mean and total value (0 dp), share of orders (1 dp), label.

    The share's denominator is a window sum over the aggregated rows (one per
    type), never over the mart.
    """
    agg = (mart.where(F.col("payment_type").isNotNull())
           .groupBy("payment_type")
           .agg(F.count("order_id").alias("orders"),
                money_sum(F.col("payment_value")).alias("_paid")))
    all_orders = F.sum("orders").over(Window.partitionBy())
    return agg.select(
        "payment_type",
        display_label(F.col("payment_type")).alias("label"),
        "orders",
        money_mean(F.col("_paid"), 0).alias("avg_value"),
        money_value(F.col("_paid"), 0).alias("total_value"),
        round_count_ratio(F.col("orders") * 100, all_orders, 1).alias("share_pct"),
    )


def top_payment_method(methods: DataFrame) -> DataFrame:
    """Highest rounded mean value; ties by payment_type; null means rank last."""
    return (methods.orderBy(F.desc_nulls_last("avg_value"), F.asc("payment_type")).limit(1)
            .select("payment_type", "label", "orders", "avg_value", "total_value"))


def payment_tab(mart: DataFrame) -> DataFrame:
    """One row for the payment view: overview, instalment level and target, methods, top method."""
    methods = payment_methods(mart)
    n_methods = methods.agg(F.count(F.lit(1))).scalar()
    top = top_payment_method(methods).select("payment_type").scalar()
    pct = F.col("installment_pct")
    return payment_overview(mart).select(
        "*",
        bands.installment_level(pct).alias("installment_level"),
        bands.installment_on_target(pct).alias("installment_on_target"),
        n_methods.alias("methods"),
        top.alias("top_method"),
    )
