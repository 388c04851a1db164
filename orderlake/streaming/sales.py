"""Hourly sales of the live feed, current after every micro-batch.

An order counts in the hour of its earliest message, a payment in that of the earliest
message with its payload, however late and in whatever order the copies come. The
state is the earliest time of each order and payment. A batch reads the state of its
own keys only; where an earlier copy turns up, the old hour loses what the new one
gains. Each batch stores its part of the state and of the hours' totals as changes
(see ``changes``), and a retried batch replaces its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.contracts import CONTRACTS
from orderlake.functions.numeric import money_sum, money_value
from orderlake.operators.gate import gate
from orderlake.sources import topics
from orderlake.sources.lake import read_table, table_path
from orderlake.streaming.changes import CHANGE, difference, standing
from orderlake.streaming.lake import checkpoint_path

# kind is "order" or "payment"; key is the order_id, or the digest of the payment's payload.
STATE_SCHEMA = f"kind string, key string, first_at timestamp, amount double, {CHANGE} int, batch_id long"
TOTALS_SCHEMA = "hour timestamp, orders long, payments long, exact decimal(38,0), rest double, n long, batch_id long"


def sightings(messages: DataFrame) -> DataFrame:
    """Orders and payments in the messages that pass the gate, each at its earliest time."""
    def decoded(table: str) -> DataFrame:
        rows = messages.where(F.col("topic") == topics.ENTITY_TOPICS[table]).withColumn("_v", topics.parsed_payload(F.col("payload")))
        rows = rows.where(F.col("_v").isNotNull())
        return gate(rows.select("published_at", "payload", *topics.decode_columns(F.col("_v"), CONTRACTS[table])), table)

    value = F.col("payment_value")
    orders = decoded("orders").select(F.lit("order").alias("kind"), F.col("order_id").alias("key"), "published_at", F.lit(0.0).alias("amount"))
    payments = decoded("payments").select(
        F.lit("payment").alias("kind"), F.sha2("payload", 256).alias("key"), "published_at",
        F.when(value < 0, 0.0).otherwise(value).alias("amount"))
    return orders.unionByName(payments).groupBy("kind", "key").agg(F.min("published_at").alias("first_at"), F.first("amount").alias("amount"))


def _stored(spark: SparkSession, lake_dir: str, table: str, schema: str) -> DataFrame:
    rows = read_table(spark, lake_dir, "sales", table, spark.createDataFrame([], schema).schema)
    return rows if rows is not None else spark.createDataFrame([], schema)


def add_sales(batch: DataFrame, batch_id: int, lake_dir: str) -> None:
    """Take one micro-batch of messages into the state and the hours' totals."""
    spark, seen = batch.sparkSession, sightings(batch)
    before = _stored(spark, lake_dir, "state", STATE_SCHEMA).where(F.col("batch_id") != batch_id).drop("batch_id")
    known = standing(before.join(seen.select("kind", "key"), ["kind", "key"], "left_semi"), "key")
    first = seen.unionByName(known).groupBy("kind", "key").agg(F.min("first_at").alias("first_at"), F.first("amount").alias("amount"))
    state = f"{table_path(lake_dir, 'sales', 'state')}/batch_id={batch_id}"
    difference(first, known.select(first.columns)).write.mode("overwrite").parquet(state)

    changes, weight = spark.read.parquet(state), F.col(CHANGE).cast("long")
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("first_at") / 3600) * 3600)
    paid = F.when(F.col("kind") == "payment", F.col("amount"))
    totals = changes.groupBy(hour.alias("hour")).agg(
        *(F.sum(F.when(F.col("kind") == kind, weight).otherwise(0)).alias(f"{kind}s") for kind in ("order", "payment")),
        money_sum(paid, weight).alias("paid")).select("hour", "orders", "payments", "paid.*")
    totals.write.mode("overwrite").parquet(f"{table_path(lake_dir, 'sales', 'totals')}/batch_id={batch_id}")


def hourly_sales(spark: SparkSession, lake_dir: str) -> DataFrame:
    """One row for each hour with an order or a payment."""
    totals = _stored(spark, lake_dir, "totals", TOTALS_SCHEMA).groupBy("hour").agg(*(F.sum(x).alias(x) for x in ("orders", "payments", "exact", "rest", "n")))
    revenue = F.coalesce(money_value(F.struct("exact", "rest", "n"), 2), F.lit(0.0))
    return totals.where((F.col("orders") > 0) | (F.col("payments") > 0)).select("hour", "orders", "payments", revenue.alias("revenue"))


def start_sales(messages: DataFrame, lake_dir: str, processing_time: str | None = None) -> StreamingQuery:
    writer = (messages.writeStream.foreachBatch(lambda batch, batch_id: add_sales(batch, batch_id, lake_dir))
              .queryName("live_sales").option("checkpointLocation", checkpoint_path(lake_dir, "sales", "state")))
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()
