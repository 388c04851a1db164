"""Category KPIs over the category mart. Money is summed exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import bands
from orderlake.functions.numeric import money_mean, money_sum, money_value, round_percent

NAME = "product_category_name_english"


def _named(mart: DataFrame) -> DataFrame:
    return mart.where(F.col(NAME).isNotNull())


def category_overview(mart: DataFrame) -> DataFrame:
    """Distinct categories, revenue, mean price and freight (0 dp) and the overall freight ratio (1 dp)."""
    agg = _named(mart).agg(
        F.count_distinct(F.col(NAME)).alias("categories"),
        money_sum(F.col("item_total_value")).alias("_rev"),
        money_sum(F.col("price")).alias("_psum"),
        money_sum(F.col("freight_value")).alias("_fsum"),
    )
    staged = agg.select(
        "categories",
        money_value(F.col("_rev"), 0).alias("revenue"),
        money_mean(F.col("_psum"), 0).alias("avg_price"),
        money_mean(F.col("_fsum"), 0).alias("avg_freight"),
    )
    p, f = F.col("avg_price"), F.col("avg_freight")
    total = p + f
    ratio = F.when(total <= 0, F.lit(0.0)).otherwise(round_percent(f, total))
    return staged.withColumn("freight_ratio_pct", ratio)


def category_performance(mart: DataFrame) -> DataFrame:
    """Per English category: lines, revenue, mean price and freight, freight ratio (all 1 dp)."""
    agg = (_named(mart).groupBy(NAME).agg(
        F.count("order_id").alias("orders"),
        money_sum(F.col("item_total_value")).alias("_rev"),
        money_sum(F.col("price")).alias("_psum"),
        money_sum(F.col("freight_value")).alias("_fsum"),
    ))
    staged = agg.select(
        NAME, "orders",
        money_value(F.col("_rev"), 1).alias("revenue"),
        money_mean(F.col("_psum"), 1).alias("avg_price"),
        money_mean(F.col("_fsum"), 1).alias("avg_freight"),
    )
    # The ratio is taken from the rounded means.
    price, freight = F.col("avg_price"), F.col("avg_freight")
    return staged.withColumn("freight_ratio_pct", round_percent(freight, price + freight, 10))


def _ranked(df: DataFrame, k: int) -> DataFrame:
    order = Window.orderBy(F.desc("orders"), F.asc(NAME))
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_categories(performance: DataFrame, k: int = 10) -> DataFrame:
    """The k categories with most lines, ties by name; rank 1 has most lines."""
    return _ranked(performance, k).select(
        NAME, "rank", "orders", "revenue", "avg_price", "avg_freight", "freight_ratio_pct")


def high_freight_categories(performance: DataFrame, threshold: float = 30, k: int = 3) -> DataFrame:
    """The k busiest categories whose rounded freight ratio exceeds ``threshold``."""
    return _ranked(performance.where(F.col("freight_ratio_pct") > threshold), k).select(
        NAME, "rank", "orders", "freight_ratio_pct")


def category_freight_bands(performance: DataFrame) -> DataFrame:
    return performance.select(
        NAME, "orders", "freight_ratio_pct",
        bands.category_freight_level(F.col("freight_ratio_pct")).alias("freight_level"))


def category_tab(mart: DataFrame) -> DataFrame:
    """One row for the category view: overview, freight level, busiest and high-freight categories."""
    perf = category_performance(mart)
    busiest = top_categories(perf).where(F.col("rank") == 1).select(NAME).scalar()
    high = (high_freight_categories(perf)
            .agg(F.transform(F.sort_array(F.collect_list(F.struct("rank", NAME))), lambda s: s[NAME]))
            .scalar())
    return category_overview(mart).select(
        "*",
        bands.freight_level(F.col("freight_ratio_pct")).alias("freight_level"),
        busiest.alias("busiest_category"),
        F.coalesce(high, F.array().cast("array<string>")).alias("high_freight"),
    )
