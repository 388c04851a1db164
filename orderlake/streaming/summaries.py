"""Stored aggregates kept current as the gold marts grow.

A Parquet sink only appends, so the summaries are maintained with
``foreachBatch``: each micro-batch of a mart is reduced to partial sums and
counts per key, added to the totals stored after the batch before, and written
under its own ``batch_id=N``. A retried batch starts from the same earlier
totals and replaces its own, so it never counts twice. Work per batch grows
with the batch and the number of keys, not with the mart or earlier batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.numeric import cents, round_count_ratio, round_ratio
from orderlake.streaming.changes import CHANGE
from orderlake.streaming.lake import checkpoint_path


def _state_partials(batch: DataFrame) -> DataFrame:
    """Sums weighted by _change, so that a withdrawn row takes back what it added."""
    weight, days = F.col(CHANGE).cast("long"), cents(F.col("delivery_days"))
    only = lambda condition: F.coalesce(F.sum(F.when(condition, weight)), F.lit(0))
    return (batch.where(F.col("customer_state").isNotNull()).groupBy("customer_state")
            .agg(only(F.col("order_id").isNotNull()).alias("orders"), only(F.col("is_late")).alias("late"),
                 F.sum(days * weight).alias("dsum"), only(F.col("delivery_days").isNotNull()).alias("dn")))


def _state_summary(partials: DataFrame) -> DataFrame:
    agg = partials.groupBy("customer_state").agg(
        F.sum("orders").alias("total_orders"), F.sum("late").alias("late_orders"),
        F.sum("dsum").alias("dsum"), F.sum("dn").alias("dn")).where(F.col("total_orders") > 0)
    return agg.select(
        "customer_state", F.col("total_orders").cast("long"), F.col("late_orders").cast("long"),
        round_count_ratio(F.col("late_orders") * 100, F.col("total_orders"), 1).alias("late_pct"),
        round_ratio(F.col("dsum"), F.col("dn") * 100, 1).alias("avg_delivery_days"))


def _review_partials(batch: DataFrame) -> DataFrame:
    return batch.agg(F.sum(F.col("review_score").cast("long")).alias("ssum"), F.count("review_score").alias("sn"),
                     F.count_if(F.col("is_bad_review")).alias("bad"),
                     F.count_if(F.col("delivery_complaint_in_bad_review")).alias("comp"))


def _review_summary(partials: DataFrame) -> DataFrame:
    agg = partials.agg(F.sum("ssum").alias("ssum"), F.sum("sn").alias("sn"), F.sum("bad").alias("bad"),
                       F.sum("comp").alias("comp"))
    return agg.select(
        round_count_ratio(F.col("ssum"), F.col("sn"), 2).alias("avg_score"),
        F.when(F.coalesce(F.col("bad"), F.lit(0)) == 0, F.lit(0.0))
         .otherwise(round_count_ratio(F.col("comp") * 100, F.col("bad"), 1)).alias("delivery_complaint_in_bad_pct"))


def _payment_partials(batch: DataFrame) -> DataFrame:
    return (batch.where(F.col("payment_type").isNotNull()).groupBy("payment_type")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("used_installments")).alias("inst")))


def _payment_summary(partials: DataFrame) -> DataFrame:
    agg = partials.groupBy("payment_type").agg(F.sum("n").alias("n"), F.sum("inst").alias("inst"))
    return agg.select("payment_type", round_count_ratio(F.col("inst") * 100, F.col("n"), 1).alias("installment_pct"))


def _category_partials(batch: DataFrame) -> DataFrame:
    name = "product_category_name_english"
    counted = F.when(F.col("order_id").isNotNull(), F.col(CHANGE).cast("long"))
    return batch.where(F.col(name).isNotNull()).groupBy(name).agg(F.coalesce(F.sum(counted), F.lit(0)).alias("n"))


def _category_summary(partials: DataFrame) -> DataFrame:
    name = "product_category_name_english"
    return partials.groupBy(name).agg(F.sum("n").cast("long").alias("total_orders")).where(F.col("total_orders") > 0)


SUMMARIES = {
    # summary table: (gold mart it follows, key columns, partial aggregation, final aggregation)
    "state_summary": ("delivery_kpis", ["customer_state"], _state_partials, _state_summary),
    "review_summary": ("review_kpis", [], _review_partials, _review_summary),
    "payment_summary": ("payment_kpis", ["payment_type"], _payment_partials, _payment_summary),
    "category_summary": ("category_kpis", ["product_category_name_english"], _category_partials, _category_summary),
}


def summary_path(lake_dir: str, name: str) -> str:
    return f"{lake_dir.rstrip('/')}/summaries/{name}"


def _totals_path(lake_dir: str, name: str, batch_id: int) -> str:
    return f"{lake_dir.rstrip('/')}/summaries/_totals/{name}/batch_id={batch_id}"


def add_batch(batch: DataFrame, batch_id: int, lake_dir: str, name: str) -> None:
    """Add one micro-batch of a mart to the stored totals of summary ``name`` and replace the summary.

    Batches of a stream are numbered from 0 without gaps.
    """
    _, keys, partial, final = SUMMARIES[name]
    spark, totals = batch.sparkSession, partial(batch)
    if batch_id > 0:
        both = totals.unionByName(spark.read.parquet(_totals_path(lake_dir, name, batch_id - 1)))
        totals = both.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in both.columns if c not in keys))
    stored = _totals_path(lake_dir, name, batch_id)
    totals.write.mode("overwrite").parquet(stored)
    final(spark.read.parquet(stored)).write.mode("overwrite").parquet(summary_path(lake_dir, name))


def start_summaries(spark: SparkSession, lake_dir: str, processing_time: str | None = None) -> list[StreamingQuery]:
    """One foreachBatch query per summary, following its gold mart."""
    queries = []
    for name, (mart, *_) in SUMMARIES.items():
        def handle(batch: DataFrame, batch_id: int, name=name) -> None:
            add_batch(batch, batch_id, lake_dir, name)

        source = spark.readStream.schema(spark.read.parquet(f"{lake_dir}/gold/{mart}").schema) \
            .parquet(f"{lake_dir}/gold/{mart}")
        writer = (source.writeStream.foreachBatch(handle)
                  .option("checkpointLocation", checkpoint_path(lake_dir, "summaries", name))
                  .queryName(f"summary_{name}"))
        writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
        queries.append(writer.start())
    return queries
