"""Batch jobs that build the silver and gold tables from the source exports.

``*_frame`` functions return the lazy plan, so KPI jobs can read a mart and
let Catalyst prune columns and push filters all the way to the export scans.
The jobs named after a table write it to the lake and return the written
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import marts, silver
from orderlake.sources.exports import read_export, read_translation
from orderlake.sources.lake import new_run_dir, read_table, write_table


def silver_orders_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.silver_orders(read_export(spark, source_dir, "orders"), read_export(spark, source_dir, "customers"))


def silver_items_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.silver_items(
        read_export(spark, source_dir, "items"), read_export(spark, source_dir, "products"),
        read_translation(spark, source_dir), read_export(spark, source_dir, "sellers"))


def silver_payments_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.silver_payments(read_export(spark, source_dir, "payments"))


def silver_reviews_frame(spark: SparkSession, source_dir: str, mode: str = "keyword") -> DataFrame:
    return silver.silver_reviews(read_export(spark, source_dir, "reviews"), mode)


def delivery_mart_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.delivery_mart(silver_orders_frame(spark, source_dir))


def review_mart_frame(spark: SparkSession, source_dir: str, mode: str = "keyword") -> DataFrame:
    return marts.review_mart(silver_reviews_frame(spark, source_dir, mode))


def review_mart_lexicon_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    return review_mart_frame(spark, source_dir, "lexicon")


def payment_mart_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.payment_mart(silver_payments_frame(spark, source_dir))


def category_mart_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.category_mart(silver_items_frame(spark, source_dir))


def _materialize(spark: SparkSession, df: DataFrame, lake_dir: str | None, job: str, layer: str,
                 table: str) -> DataFrame:
    lake = lake_dir or new_run_dir(spark, job)
    write_table(df, lake, layer, table)
    return read_table(spark, lake, layer, table)


def silver_orders(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Gate orders and customers, keep delivered orders with durations and location; write silver/orders."""
    return _materialize(spark, silver_orders_frame(spark, source_dir), lake_dir, "silver_orders", "silver", "orders")


def silver_items(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Gate lines and dimensions, add line totals, categories and seller location; write silver/items."""
    return _materialize(spark, silver_items_frame(spark, source_dir), lake_dir, "silver_items", "silver", "items")


def silver_payments(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Gate payments, flag instalments, clamp negative values; write silver/payments."""
    return _materialize(spark, silver_payments_frame(spark, source_dir), lake_dir, "silver_payments", "silver",
                        "payments")


def silver_reviews(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Gate reviews, parse creation dates, classify with keywords; write silver/reviews."""
    return _materialize(spark, silver_reviews_frame(spark, source_dir), lake_dir, "silver_reviews", "silver",
                        "reviews")


def delivery_mart(spark: SparkSession, source_dir: str, lake_dir: str | None = None,
                  partition_by_month: bool = False) -> DataFrame:
    """One row per delivered order; write gold/delivery_kpis.

    With ``partition_by_month`` the table is partitioned by UTC purchase month,
    and the returned frame keeps ``purchase_month`` so date-range views over it
    prune whole months.
    """
    if not partition_by_month:
        return _materialize(spark, delivery_mart_frame(spark, source_dir), lake_dir, "delivery_mart", "gold",
                            "delivery_kpis")
    lake = lake_dir or new_run_dir(spark, "delivery_mart")
    write_table(marts.with_purchase_month(delivery_mart_frame(spark, source_dir)), lake, "gold", "delivery_kpis",
                partition_by=[marts.PURCHASE_MONTH])
    return read_table(spark, lake, "gold", "delivery_kpis")


def review_mart(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """One row per kept review with keyword-classifier flags; write gold/review_kpis."""
    return _materialize(spark, review_mart_frame(spark, source_dir), lake_dir, "review_mart", "gold", "review_kpis")


def review_mart_lexicon(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """The review mart with lexicon-classifier flags; write gold/review_kpis_lexicon."""
    return _materialize(spark, review_mart_lexicon_frame(spark, source_dir), lake_dir, "review_mart_lexicon",
                        "gold", "review_kpis_lexicon")


def payment_mart(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """One row per kept payment; write gold/payment_kpis."""
    return _materialize(spark, payment_mart_frame(spark, source_dir), lake_dir, "payment_mart", "gold",
                        "payment_kpis")


def category_mart(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """One row per enriched order line; write gold/category_kpis."""
    return _materialize(spark, category_mart_frame(spark, source_dir), lake_dir, "category_mart", "gold",
                        "category_kpis")


def materialize(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared checkpoint folder and read it back.

    Views that aggregate the same mart several times (overview, trend, top
    states) then scan compact Parquet instead of re-running the exports'
    parsing and joins once per aggregate.
    """
    path = f"{new_run_dir(spark, job)}/mart"
    df.write.parquet(path)
    return spark.read.parquet(path)
