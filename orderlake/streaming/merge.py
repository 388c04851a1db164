"""Exports and feed merged into one lake: the current version of every row, and the versions it replaced.

Versions of a row share its table's key. Any feed row beats any export row; of feed
rows the one published last wins, then the higher partition and offset; of export
rows the greatest, column by column. A row without a full key stands for itself.

Each step stores only what it changes: the export's rows first, then each micro-batch of
the feed, which merges just the stored rows that share its keys. Files lie in a folder for
each table, step and state: ``merged`` rows became current in that step, ``history`` and
``replaced`` ones make up the history. A retried step replaces its own files.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.contracts import CONTRACTS
from orderlake.operators.gate import gate
from orderlake.sources import topics
from orderlake.sources.exports import read_export
from orderlake.sources.lake import read_table, table_path
from orderlake.streaming.lake import await_completion, checkpoint_path

VERSION = "_version"
VERSION_TYPE = T.StructType([
    T.StructField("from_feed", T.BooleanType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
])
EXPORTS = "exports"
# Where a row was stored first: the step and the row's number in it.
SINCE, ROW = "_since", "_row"
# What a step stores a row as: current from now on; no longer current, as another row or its own newer copy is; never current.
MERGED, REPLACED, RENEWED, HISTORY = "merged", "replaced", "renewed", "history"


def _columns(table: str) -> list[str]:
    return CONTRACTS[table].read_schema().names


def exported(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """The export's gated rows, with the lowest version."""
    version = F.struct(F.lit(False), *(F.lit(None) for _ in VERSION_TYPE.names[1:])).cast(VERSION_TYPE)
    return gate(read_export(spark, source_dir, table), table).withColumn(VERSION, version)


def published(messages: DataFrame, table: str) -> DataFrame:
    """The feed's gated rows of one table, with their place in the log as version."""
    place = F.struct(F.lit(True).alias("from_feed"), "published_at", "kafka_partition", "kafka_offset").cast(VERSION_TYPE)
    decoded = (messages.where(F.col("topic") == topics.ENTITY_TOPICS[table])
               .select(topics.parsed_payload(F.col("payload")).alias("_v"), place.alias(VERSION))
               .where(F.col("_v").isNotNull()))
    return gate(decoded.select(*topics.decode_columns(F.col("_v"), CONTRACTS[table]), VERSION), table)


def _versions(spark: SparkSession, lake_dir: str, table: str, state: str, but: str = "") -> DataFrame:
    """What all steps stored in one state, except a step that is run again; nothing where there was none."""
    more = [T.StructField(VERSION, VERSION_TYPE), T.StructField(SINCE, T.StringType()), T.StructField(ROW, T.LongType())]
    schema = T.StructType([*CONTRACTS[table].read_schema().fields, *more, T.StructField("step", T.StringType())])
    rows = read_table(spark, lake_dir, "versions", table, schema, f"step=*/state={state}")
    if rows is None:
        return spark.createDataFrame([], schema).where(F.lit(False))  # lets Spark drop joins with nothing
    return rows.where(F.col("step") != but)


def _current(spark: SparkSession, lake_dir: str, table: str, but: str = "") -> DataFrame:
    """The current version of each row, with the step that stored it and its number there."""
    current = _versions(spark, lake_dir, table, MERGED, but).select(*_columns(table), VERSION, SINCE, ROW)
    # Read from folders of their own, so that Spark knows how few they are and needn't shuffle the current rows.
    for state in (REPLACED, RENEWED):
        current = current.join(_versions(spark, lake_dir, table, state, but).select(SINCE, ROW), [SINCE, ROW], "left_anti")
    return current.select(*_columns(table), VERSION, SINCE, ROW)


def merged(spark: SparkSession, lake_dir: str, table: str) -> DataFrame:
    """The current version of each row, with its ``_version``."""
    return _current(spark, lake_dir, table).drop(SINCE, ROW)


def history(spark: SparkSession, lake_dir: str, table: str) -> DataFrame:
    """Distinct rows that a newer version replaced and that are not current again."""
    old = _versions(spark, lake_dir, table, REPLACED).unionByName(_versions(spark, lake_dir, table, HISTORY))
    return old.select(_columns(table)).subtract(merged(spark, lake_dir, table).drop(VERSION))


def _sharing_keys(rows: DataFrame, others: DataFrame, table: str) -> DataFrame:
    """Rows whose key, nulls included, occurs among the others."""
    key = CONTRACTS[table].key
    keys = others.select(*(F.col(x).alias(f"_{x}") for x in key))
    same = [F.col(x).eqNullSafe(F.col(f"_{x}")) for x in key]
    return rows.join(keys, same, "left_semi")


def merge_step(rows: DataFrame, lake_dir: str, table: str, step: str) -> None:
    """Merge new rows into the stored ones; ``step`` names the files, so a retry replaces its own.

    Rows meet the other versions of their key once, and one write stores what became of them.
    """
    columns, key = _columns(table), CONTRACTS[table].key
    stored = _sharing_keys(_current(rows.sparkSession, lake_dir, table, but=step), rows, table)
    both = stored.unionByName(rows, allowMissingColumns=True)

    row, partial = F.struct(*columns), reduce(or_, (F.col(x).isNull() for x in key))
    best_first = Window.partitionBy(*key, F.when(partial, row)).orderBy(*(F.desc(x) for x in (VERSION, *columns, SINCE)))
    ranked = both.select("*", F.row_number().over(best_first).alias("_place"), F.first(row).over(best_first).alias("_best"),
                         F.lag(row).over(best_first).alias("_before"))
    known, same, copy = F.col(SINCE).isNotNull(), row.eqNullSafe(F.col("_best")), row.eqNullSafe(F.col("_before"))
    state = (F.when(F.col("_place") == 1, F.when(~known, MERGED))
             .when(known, F.when(same, RENEWED).otherwise(REPLACED))
             .when(~same & ~copy, HISTORY))
    result = ranked.withColumn("state", state).where(F.col("state").isNotNull()).select(
        *columns, VERSION, F.coalesce(SINCE, F.lit(step)).alias(SINCE), F.coalesce(ROW, F.monotonically_increasing_id()).alias(ROW), "state")
    result.write.mode("overwrite").partitionBy("state").parquet(f"{table_path(lake_dir, 'versions', table)}/step={step}")


def _for_each_table(merge: Callable[[str], None]) -> None:
    """Tables don't depend on each other, and Spark runs jobs from several threads side by side."""
    with ThreadPoolExecutor(len(CONTRACTS)) as pool:
        list(pool.map(merge, CONTRACTS))


def merge_exports(spark: SparkSession, source_dir: str, lake_dir: str) -> None:
    """Store the exports' rows, once for each lake."""
    def merge(table: str) -> None:
        if read_table(spark, lake_dir, "versions", f"{table}/step={EXPORTS}") is None:
            merge_step(exported(spark, source_dir, table), lake_dir, table, EXPORTS)

    _for_each_table(merge)


def merge_feed(messages: DataFrame, lake_dir: str) -> None:
    """Merge all messages that the lake hasn't seen."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        _for_each_table(lambda table: merge_step(published(batch, table), lake_dir, table, f"feed-{batch_id}"))

    await_completion([messages.writeStream.foreachBatch(merge).queryName("merge_feed")
                      .option("checkpointLocation", checkpoint_path(lake_dir, "merged", "feed"))
                      .trigger(availableNow=True).start()])
