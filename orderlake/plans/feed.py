"""Ingest and streaming jobs: publishing exports to topics and carrying the broker log through the lake.

The broker log is read as a stream from its Parquet copy in the source
folder (``topic_messages.parquet``); with Kafka, ``topics.read_kafka_stream``
gives the same envelope. Streaming jobs write into ``lake_dir`` (a fresh run
folder under the shared checkpoint folder when not given) and return small
reports read back from the lake.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.contracts import CONTRACTS
from orderlake.functions.numeric import round_count_ratio
from orderlake.operators import drift, erasure, late_forecast, review_model, silver, validation
from orderlake.operators.gate import gate
from orderlake.operators.order_facts import order_facts as facts_of_orders
from orderlake.plans.quality import _validate_and_log
from orderlake.sources import topics
from orderlake.sources.exports import read_all_exports, read_export, read_translation
from orderlake.sources.lake import new_run_dir, read_table, shared_dir, write_table
from orderlake.streaming import lake as stream_lake
from orderlake.streaming import merge, sales, summaries

LOG_FILE = "topic_messages.parquet"


def _log_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    # A stream takes a single file only by a pattern; this one matches the exact name, be it a file or a folder.
    return topics.read_log_stream(spark, f"{source_dir.rstrip('/')}/{LOG_FILE[:-1]}[{LOG_FILE[-1]}]")


def _log(spark: SparkSession, source_dir: str) -> DataFrame:
    return topics.read_log(spark, f"{source_dir.rstrip('/')}/{LOG_FILE}")


def _entity_topics(spark: SparkSession) -> DataFrame:
    """The seven entity topics as rows, so reports list each even without messages."""
    return spark.createDataFrame([(t,) for t in topics.ENTITY_TOPICS.values()], "topic string")


def source_ingest(spark: SparkSession, source_dir: str, topic_dir: str | None = None,
                  bootstrap_servers: str | None = None) -> DataFrame:
    """Gate each export, publish passing rows to their topic and rejects to the dead-letter topic.

    Returns sent and dead counts per export. Without Kafka the topics are a
    file-backed folder partitioned by topic; every message carries the run's
    id, and the counts are read back from this run's messages only, so a topic
    folder can take many runs. With Kafka the messages are checkpointed once
    and counted from the checkpoint.
    """
    target = topic_dir or f"{new_run_dir(spark, 'source_ingest')}/topics"
    run_id = uuid.uuid4().hex
    frames = [topics.publish_frame(read_export(spark, source_dir, name), name).withColumn("table_name", F.lit(name))
              for name in CONTRACTS]
    messages = reduce(lambda a, b: a.unionByName(b), frames)
    if bootstrap_servers:
        shared_dir(spark)  # checkpoint() needs the shared checkpoint folder to be set
        published = messages.checkpoint()
        topics.write_topics(published, target, bootstrap_servers)
    else:
        topics.write_topics(messages.withColumn("ingest_run", F.lit(run_id)), target)
        published = spark.read.parquet(target).where(F.col("ingest_run") == run_id)
    counts = published.groupBy("table_name").agg(
        F.count_if(F.col("topic") != topics.DEAD_LETTER_TOPIC).alias("sent"),
        F.count_if(F.col("topic") == topics.DEAD_LETTER_TOPIC).alias("dead"))
    names = spark.createDataFrame([(n, topics.ENTITY_TOPICS[n]) for n in CONTRACTS], "table_name string, topic string")
    return (names.join(counts, "table_name", "left")
            .select("table_name", "topic", F.coalesce("sent", F.lit(0)).cast("long").alias("sent"),
                    F.coalesce("dead", F.lit(0)).cast("long").alias("dead")))


def feed_ingest_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per entity topic of the feed: messages published and rows the producer dead-lettered."""
    log = _log(spark, source_dir)
    published = log.groupBy("topic").agg(F.count(F.lit(1)).alias("published"))
    v = topics.parsed_payload(F.col("payload"))
    dead = (log.where(F.col("topic") == topics.DEAD_LETTER_TOPIC)
            .select(topics.decode_field(v, "_source_topic", T.StringType()).alias("topic"))
            .where(F.col("topic").isNotNull())
            .groupBy("topic").agg(F.count(F.lit(1)).alias("dead_lettered")))
    out = (_entity_topics(spark).join(published, "topic", "left").join(dead, "topic", "left")
           .select(F.col("topic").alias("source_topic"),
                   F.coalesce("published", F.lit(0)).cast("long").alias("published"),
                   F.coalesce("dead_lettered", F.lit(0)).cast("long").alias("dead_lettered")))
    total = F.col("published") + F.col("dead_lettered")
    return out.withColumn("dead_pct", round_count_ratio(F.col("dead_lettered") * 100, total, 1))


def dead_letter_capture(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Store every dead-letter or undecodable message of the feed in the dead-letter table."""
    lake = lake_dir or new_run_dir(spark, "dead_letter_capture")
    q = stream_lake.start_sink(topics.dead_letters(_log_stream(spark, source_dir)), lake, "dead_letter", "dead_letters",
                          "dead_letters", None)
    stream_lake.await_completion([q])
    return read_table(spark, lake, "dead_letter", "dead_letters", topics.DEAD_LETTER_SCHEMA)


def bronze_report(spark: SparkSession, source_dir: str, lake_dir: str) -> DataFrame:
    """Per entity topic: messages in the log, bronze rows and malformed payloads."""
    messages = _log(spark, source_dir).groupBy("topic").agg(F.count(F.lit(1)).alias("messages"))
    bronze = reduce(lambda a, b: a.unionByName(b), [
        stream_lake.bronze_table(spark, lake_dir, t).groupBy(F.lit(topics.ENTITY_TOPICS[t]).alias("topic"))
        .agg(F.count(F.lit(1)).alias("bronze_rows")) for t in CONTRACTS])
    dead = read_table(spark, lake_dir, "dead_letter", "dead_letters", topics.DEAD_LETTER_SCHEMA)
    malformed = (dead.where(F.col("dead_reason") == "malformed_json").groupBy("topic")
                 .agg(F.count(F.lit(1)).alias("malformed")))
    return (_entity_topics(spark).join(messages, "topic", "left").join(bronze, "topic", "left")
            .join(malformed, "topic", "left")
            .select("topic", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                               for c in ("messages", "bronze_rows", "malformed")]))


def bronze_stream(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Stream the broker log into one bronze table per topic plus dead letters; report the counts."""
    lake = lake_dir or new_run_dir(spark, "bronze_stream")
    stream_lake.run_bronze(_log_stream(spark, source_dir), lake)
    return bronze_report(spark, source_dir, lake)


def silver_stream(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Stream the feed through bronze into the four silver tables; returns silver orders."""
    lake = lake_dir or new_run_dir(spark, "silver_stream")
    translation = read_translation(spark, source_dir)
    stream_lake.run_bronze(_log_stream(spark, source_dir), lake)
    stream_lake.run_silver(spark, lake, translation)
    return stream_lake.current_silver(spark, lake, "orders", translation)


def gold_stream(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Stream the feed through bronze and silver into the four gold marts; returns the delivery mart."""
    lake = lake_dir or new_run_dir(spark, "gold_stream")
    stream_lake.run_pipeline(spark, _log_stream(spark, source_dir), lake, read_translation(spark, source_dir))
    return stream_lake.current_gold(spark, lake, "delivery_kpis")


def gold_summaries(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Keep the per-state, review, payment-type and category summaries current; returns the per-state one."""
    lake = lake_dir or new_run_dir(spark, "gold_summaries")
    stream_lake.run_pipeline(spark, _log_stream(spark, source_dir), lake, read_translation(spark, source_dir))
    stream_lake.await_completion(summaries.start_summaries(spark, lake))
    return spark.read.parquet(summaries.summary_path(lake, "state_summary"))


def lake_end_to_end(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Run the feed through every layer to completion and report each lake table's row count."""
    lake = lake_dir or new_run_dir(spark, "lake_end_to_end")
    stream_lake.run_pipeline(spark, _log_stream(spark, source_dir), lake, read_translation(spark, source_dir))
    return stream_lake.lake_sizes(spark, lake)


def validate_bronze_feed(spark: SparkSession, source_dir: str, log_dir: str | None = None) -> DataFrame:
    """Validate the seven tables decoded from the feed against the contracts; log each verdict."""
    log = _log(spark, source_dir)
    results = reduce(lambda a, b: a.unionByName(b), [
        validation.validate_table(topics.bronze_rows(log, name), contract, ignore=("_ingested_at", "_source_topic"))
        for name, contract in CONTRACTS.items()])
    return _validate_and_log(spark, results, log_dir, "bronze_validation_log")


def merge_history(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Merge exports and feed into current and history tables; returns each order's current version."""
    lake = lake_dir or new_run_dir(spark, "merge_history")
    merge.merge_exports(spark, source_dir, lake)
    merge.merge_feed(_log_stream(spark, source_dir), lake)
    origin = F.when(F.col(f"{merge.VERSION}.from_feed"), "feed").otherwise("export").alias("origin")
    return merge.merged(spark, lake, "orders").select(*CONTRACTS["orders"].read_schema().names, origin)


def live_sales_by_hour(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Orders placed and money received per UTC hour, each order and payment counted once, at its earliest message."""
    lake = lake_dir or new_run_dir(spark, "live_sales")
    stream_lake.await_completion([sales.start_sales(_log_stream(spark, source_dir), lake)])
    return sales.hourly_sales(spark, lake)


def late_delivery_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each order on the feed is to arrive late, learnt from the exported deliveries."""
    shared_dir(spark)  # checkpoint() needs the shared checkpoint folder to be set
    customers = read_export(spark, source_dir, "customers")
    forecast = late_forecast.fit(silver.silver_orders(read_export(spark, source_dir, "orders"), customers))
    log = _log(spark, source_dir)
    homes = customers.unionByName(topics.bronze_rows(log, "customers").select(customers.columns))
    return late_forecast.late_probabilities(forecast, late_forecast.placed_orders(topics.bronze_rows(log, "orders"), homes))


def order_facts(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Merge exports and feed, then build the gold table with one row for each order."""
    lake = lake_dir or new_run_dir(spark, "order_facts")
    merge.merge_exports(spark, source_dir, lake)
    merge.merge_feed(_log_stream(spark, source_dir), lake)
    current = [merge.merged(spark, lake, x).drop(merge.VERSION) for x in ("orders", "customers", "items", "payments", "reviews")]
    return spark.read.parquet(write_table(facts_of_orders(*current), lake, "gold", "order_facts"))


def feed_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """What changed between the exports and the live feed: missing values and distributions, column by column."""
    log = _log(spark, source_dir)
    shared_dir(spark)  # checkpoint() needs the shared checkpoint folder to be set
    exported = {name: gate(rows, name) for name, rows in read_all_exports(spark, source_dir).items()}
    live = {name: gate(topics.bronze_rows(log, name), name) for name in CONTRACTS}
    return drift.column_drift(exported, live).withColumnsRenamed(
        {"old_null_share": "export_null_share", "new_null_share": "feed_null_share"})


PERSONAL_TABLES = ("customers", "orders", "items", "payments", "reviews")


def personal_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Everything stored about buyers: five tables of exports and feed together, and the feed's dead letters.

    Dead letters keep their message and show the ids that it names.
    """
    log = _log(spark, source_dir)
    tables = {}
    for name in PERSONAL_TABLES:
        exported = read_export(spark, source_dir, name)
        tables[name] = exported.unionByName(topics.bronze_rows(log, name).select(exported.columns))
    ids = [topics.decode_field(F.col("_v"), x, T.StringType()).alias(x) for x in (erasure.PERSON, erasure.CUSTOMER, erasure.ORDER)]
    letters = log.where(F.col("topic") == topics.DEAD_LETTER_TOPIC).withColumn("_v", topics.parsed_payload(F.col("payload")))
    tables["dead_letters"] = letters.where(F.col("_v").isNotNull()).select(*log.columns, *ids)
    return tables


def customer_erasure(spark: SparkSession, source_dir: str, requests: DataFrame, lake_dir: str | None = None) -> DataFrame:
    """Store the personal tables without the persons in ``requests`` (customer_unique_id); report what went."""
    lake = lake_dir or new_run_dir(spark, "customer_erasure")
    shared_dir(spark)  # checkpoint() needs the shared checkpoint folder to be set
    tables = personal_tables(spark, source_dir)
    reports = []
    for name, kept in erasure.without_persons(tables, requests).items():
        left = spark.read.parquet(write_table(kept, lake, "erased", name)).agg(F.count("*").alias("kept"))
        total = tables[name].agg(F.count("*").alias("row_count"))
        reports.append(total.select(F.lit(name).alias("table_name"), "row_count", (F.col("row_count") - left.scalar()).alias("erased_rows")))
    return reduce(DataFrame.unionByName, reports)


def bad_review_detection(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each review on the feed is a bad one, learnt from the scored reviews in the exports."""
    model = review_model.fit(read_export(spark, source_dir, "reviews"))
    live = gate(topics.bronze_rows(_log(spark, source_dir), "reviews"), "reviews")
    worded = live.where("review_comment_title IS NOT NULL OR review_comment_message IS NOT NULL")
    return review_model.bad_probabilities(model, worded.select("review_id", "review_comment_title", "review_comment_message").distinct())
