"""Structured Streaming pipeline: broker log -> bronze -> silver -> gold, plus dead letters.

Each table is written by its own streaming query with a Parquet file sink and
a checkpoint, so a restart resumes where the last committed micro-batch
ended and never repeats rows. ``run_*`` functions run a layer to completion
with ``trigger(availableNow=True)`` and return only when it is done, so
layers can be chained; pass ``processing_time`` to run them continuously.
Downstream queries read their upstream tables as Parquet file streams, which
honours the upstream sink's commit log.

Facts can arrive before their customer, product or seller. Silver joins a fact to
the dimension rows known by then; ``apply_late_dimensions`` later compares the facts
of newly arrived keys with what silver holds and stores the difference as changes
(see ``changes``), which gold and the summaries take up like new rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orderlake.contracts import CONTRACTS
from orderlake.operators import marts, silver
from orderlake.operators.gate import gate
from orderlake.sources import topics
from orderlake.sources.lake import read_table, table_path
from orderlake.streaming.changes import CHANGE, added, difference, standing

LINEAGE = T.StructType([
    T.StructField("_ingested_at", T.TimestampType()),
    T.StructField("_source_topic", T.StringType()),
])

SILVER_TABLES = ("orders", "items", "payments", "reviews")
GOLD_TABLES = {"delivery_kpis": "orders", "review_kpis": "reviews", "payment_kpis": "payments",
               "category_kpis": "items"}
# Silver tables with dimension columns: the dimension tables and the fact column that names their rows.
DIMENSIONS = {"orders": {"customers": "customer_id"}, "items": {"products": "product_id", "sellers": "seller_id"}}
REVIEW_WATERMARK = "30 days"


def bronze_schema(table: str) -> T.StructType:
    return T.StructType(CONTRACTS[table].read_schema().fields + LINEAGE.fields)


def checkpoint_path(lake_dir: str, layer: str, table: str) -> str:
    return f"{lake_dir.rstrip('/')}/_checkpoints/{layer}/{table}"


def start_sink(df: DataFrame, lake_dir: str, layer: str, table: str, name: str,
               processing_time: str | None, partition_by: list[str] | None = None) -> StreamingQuery:
    """Start a checkpointed Parquet append of a streaming frame into lake table layer/table."""
    writer = df.writeStream.format("parquet").outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = (writer
              .option("path", table_path(lake_dir, layer, table))
              .option("checkpointLocation", checkpoint_path(lake_dir, layer, table))
              .queryName(name))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def await_completion(queries: Iterable[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def _stream_table(spark: SparkSession, lake_dir: str, layer: str, table: str, schema: T.StructType) -> DataFrame:
    return spark.readStream.schema(schema).parquet(table_path(lake_dir, layer, table))


def start_bronze(messages: DataFrame, lake_dir: str, processing_time: str | None = None) -> list[StreamingQuery]:
    """One query per entity topic into bronze/<table>, and one into dead_letter/dead_letters."""
    queries = [start_sink(topics.bronze_rows(messages, table), lake_dir, "bronze", table, f"bronze_{table}",
                     processing_time)
               for table in CONTRACTS]
    queries.append(start_sink(topics.dead_letters(messages), lake_dir, "dead_letter", "dead_letters", "dead_letters",
                         processing_time))
    return queries


def run_bronze(messages: DataFrame, lake_dir: str) -> None:
    await_completion(start_bronze(messages, lake_dir))


def bronze_table(spark: SparkSession, lake_dir: str, table: str) -> DataFrame:
    df = read_table(spark, lake_dir, "bronze", table, bronze_schema(table))
    return df if df is not None else spark.createDataFrame([], bronze_schema(table))


def _enriched(spark: SparkSession, lake_dir: str, table: str, facts: DataFrame, translation: DataFrame) -> DataFrame:
    """Silver orders or items: bronze facts joined to the dimension rows that bronze holds now."""
    if table == "orders":
        return silver.silver_orders(facts, bronze_table(spark, lake_dir, "customers"))
    return silver.silver_items(facts, bronze_table(spark, lake_dir, "products"), translation,
                               bronze_table(spark, lake_dir, "sellers"))


def start_silver(spark: SparkSession, lake_dir: str, translation: DataFrame,
                 processing_time: str | None = None) -> list[StreamingQuery]:
    """Silver queries: bronze fact streams joined to the bronze dimensions present at start.

    Dimension rows that come later are taken up by ``apply_late_dimensions``.
    """
    def facts(table: str) -> DataFrame:
        return _stream_table(spark, lake_dir, "bronze", table, bronze_schema(table))

    reviews = silver.silver_reviews(facts("reviews")).withWatermark("review_creation_date", REVIEW_WATERMARK)
    frames = {table: _enriched(spark, lake_dir, table, facts(table), translation) for table in DIMENSIONS}
    frames |= {"payments": silver.silver_payments(facts("payments")), "reviews": reviews}
    return [start_sink(df, lake_dir, "silver", name, f"silver_{name}", processing_time) for name, df in frames.items()]


def _late_path(lake_dir: str, table: str, dimension: str) -> str:
    return table_path(lake_dir, "silver", f"late_{dimension}_of_{table}")


def _silver_changes(spark: SparkSession, lake_dir: str, table: str, schema: T.StructType, stream: bool = False) -> DataFrame:
    """Rows of silver orders or items as changes: the facts' own rows, then what late dimensions changed."""
    reader = spark.readStream if stream else spark.read
    out = added(reader.schema(schema).parquet(table_path(lake_dir, "silver", table)))
    nothing = added(spark.createDataFrame([], schema))
    for dimension in DIMENSIONS[table]:
        path = _late_path(lake_dir, table, dimension)
        # A stream can't follow a folder that doesn't exist yet.
        nothing.write.mode("ignore").parquet(f"{path}/start")
        out = out.unionByName(reader.schema(nothing.schema).parquet(f"{path}/*"))
    return out


def apply_late_dimensions(spark: SparkSession, lake_dir: str, translation: DataFrame, known: bool = False) -> None:
    """Bring silver orders and items in line with dimension rows that arrived after their facts.

    Each dimension's new rows are read once, through a checkpoint. Only facts with their
    keys are joined again, and only rows that differ are stored. With ``known``, silver
    was built after these dimension rows came, so they are only marked as read. Bronze
    and silver must have run to completion, and not be running.
    """
    for table, dimensions in DIMENSIONS.items():
        schema = silver_schema(spark, table, translation)
        for dimension, key in dimensions.items():
            def correct(batch: DataFrame, batch_id: int, table=table, dimension=dimension, key=key, schema=schema) -> None:
                session, path = batch.sparkSession, f"{_late_path(lake_dir, table, dimension)}/{batch_id}"
                if known:
                    return
                keys = gate(batch, dimension).select(key).distinct()
                facts = bronze_table(session, lake_dir, table).join(keys, key, "left_semi")
                stored = standing(_silver_changes(session, lake_dir, table, schema).join(keys, key, "left_semi"), "order_id")
                wanted = _enriched(session, lake_dir, table, facts, translation)
                difference(wanted, stored.select(*wanted.columns)).write.mode("overwrite").parquet(path)

            rows = _stream_table(spark, lake_dir, "bronze", dimension, bronze_schema(dimension))
            query = (rows.writeStream.foreachBatch(correct).queryName(f"late_{dimension}_of_{table}")
                     .option("checkpointLocation", checkpoint_path(lake_dir, "late", f"{table}_{dimension}"))
                     .trigger(availableNow=True).start())
            await_completion([query])


def run_silver(spark: SparkSession, lake_dir: str, translation: DataFrame) -> None:
    """All new facts through silver, then the dimension rows that came after their facts."""
    first = read_table(spark, lake_dir, "silver", "orders", silver_schema(spark, "orders", translation)) is None
    await_completion(start_silver(spark, lake_dir, translation))
    apply_late_dimensions(spark, lake_dir, translation, known=first)


def silver_schema(spark: SparkSession, table: str, translation: DataFrame) -> T.StructType:
    """Schema of a silver table, derived from the batch transform over empty input."""
    def empty(name: str) -> DataFrame:
        return spark.createDataFrame([], bronze_schema(name))

    builders: dict[str, Callable[[], DataFrame]] = {
        "orders": lambda: silver.silver_orders(empty("orders"), empty("customers")),
        "items": lambda: silver.silver_items(empty("items"), empty("products"), translation, empty("sellers")),
        "payments": lambda: silver.silver_payments(empty("payments")),
        "reviews": lambda: silver.silver_reviews(empty("reviews")),
    }
    return builders[table]().schema


GOLD_BUILDERS = {
    "delivery_kpis": marts.delivery_mart,
    "review_kpis": marts.review_mart,
    "payment_kpis": marts.payment_mart,
    "category_kpis": marts.category_mart,
}


def start_gold(spark: SparkSession, lake_dir: str, translation: DataFrame,
               processing_time: str | None = None, partition_delivery_by_month: bool = False) -> list[StreamingQuery]:
    """Gold queries: projections of the silver streams.

    With ``partition_delivery_by_month`` the delivery mart is partitioned by UTC
    purchase month, so date-range views over it prune whole months.
    """
    queries = []
    for gold, source in GOLD_TABLES.items():
        schema = silver_schema(spark, source, translation)
        if source in DIMENSIONS:
            stream = _silver_changes(spark, lake_dir, source, schema, stream=True)
        else:
            stream = added(_stream_table(spark, lake_dir, "silver", source, schema))
        out, parts = GOLD_BUILDERS[gold](stream, CHANGE), None
        if gold == "delivery_kpis" and partition_delivery_by_month:
            out, parts = marts.with_purchase_month(out), [marts.PURCHASE_MONTH]
        queries.append(start_sink(out, lake_dir, "gold", gold, f"gold_{gold}", processing_time, parts))
    return queries


def current_silver(spark: SparkSession, lake_dir: str, table: str, translation: DataFrame) -> DataFrame:
    """A silver table as it stands after all late dimension rows."""
    schema = silver_schema(spark, table, translation)
    if table not in DIMENSIONS:
        return spark.read.schema(schema).parquet(table_path(lake_dir, "silver", table))
    return standing(_silver_changes(spark, lake_dir, table, schema), "order_id")


def current_gold(spark: SparkSession, lake_dir: str, table: str) -> DataFrame:
    """A gold mart as it stands after all late dimension rows."""
    return standing(spark.read.parquet(table_path(lake_dir, "gold", table)), "order_id")


def run_gold(spark: SparkSession, lake_dir: str, translation: DataFrame) -> None:
    await_completion(start_gold(spark, lake_dir, translation))


def run_pipeline(spark: SparkSession, messages: DataFrame, lake_dir: str, translation: DataFrame) -> None:
    """Carry the feed through bronze, silver and gold, each layer finishing before the next."""
    run_bronze(messages, lake_dir)
    run_silver(spark, lake_dir, translation)
    run_gold(spark, lake_dir, translation)


def _row_count(spark: SparkSession, lake_dir: str, layer: str, table: str) -> DataFrame:
    """How many rows a lake table has, those withdrawn left out; 0 for a table not written yet."""
    late = [f"late_{x}_of_{table}/*" for x in DIMENSIONS.get(table, ())] if layer == "silver" else []
    parts = [x for name in (table, *late) if (x := read_table(spark, lake_dir, layer, name)) is not None]
    counts = [x.agg(F.sum(CHANGE if CHANGE in x.columns else F.lit(1)).alias("n")) for x in parts]
    rows = reduce(DataFrame.unionByName, counts, spark.createDataFrame([], "n long"))
    return rows.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("row_count"))


def lake_sizes(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Row count of every lake table (0 for a table not written yet)."""
    layout = ([("bronze", t) for t in CONTRACTS] + [("silver", t) for t in SILVER_TABLES]
              + [("gold", t) for t in GOLD_TABLES] + [("dead_letter", "dead_letters")])
    return reduce(DataFrame.unionByName, (
        _row_count(spark, lake_dir, layer, table).select(
            F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "row_count")
        for layer, table in layout))
