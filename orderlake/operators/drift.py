"""How far the values of one set of tables have moved from those of another, column by column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.contracts import CONTRACTS

# Text columns with few values, whose shares can be compared one by one.
CATEGORIES = ("order_status", "payment_type", "customer_state")
COLUMN = ["table_name", "column_name"]


def _cells(rows: DataFrame, table: str, side: str) -> DataFrame:
    """A row for each value; texts that aren't compared are only told from nulls."""
    def cell(x: T.StructField):
        value = F.col(x.name)
        number = isinstance(x.dataType, (T.DoubleType, T.IntegerType))
        missing = value.isNull() | F.isnan(value) if isinstance(x.dataType, T.DoubleType) else value.isNull()
        return F.struct(
            F.lit(table).alias("table_name"), F.lit(x.name).alias("column_name"), missing.alias("missing"),
            F.when(~missing, value.cast("double") if number else F.lit(None).cast("double")).alias("number"),
            (value if x.name in CATEGORIES else F.lit(None).cast("string")).alias("category"))

    cells = rows.select(F.inline(F.array(*(cell(x) for x in CONTRACTS[table].read_schema()))))
    return cells.select("*", *(F.lit(int(x == side)).alias(x) for x in ("old", "new")))


def _running_shares(numbers: DataFrame) -> DataFrame:
    """Each number with both sides' counts of values up to it.

    Numbers are dealt to ranges that each fit a task. Counts run inside a range and
    start from the sum of the ranges before it, so no task sorts a whole column. The
    ranges are stored: a task that runs again would otherwise draw them anew.
    """
    dealt = numbers.repartitionByRange(*COLUMN, "number").withColumn("part", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy(*COLUMN).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = dealt.groupBy(*COLUMN, "part").agg(F.sum("old").alias("old"), F.sum("new").alias("new")).select(
        *COLUMN, "part", *(F.coalesce(F.sum(x).over(before), F.lit(0)).alias(f"{x}_before") for x in ("old", "new")))
    inside = Window.partitionBy(*COLUMN, "part").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    running = dealt.select(*COLUMN, "part", *(F.sum(x).over(inside).alias(x) for x in ("old", "new")))
    return running.join(parts, [*COLUMN, "part"]).select(*COLUMN, *((F.col(x) + F.col(f"{x}_before")).alias(x) for x in ("old", "new")))


def column_drift(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """For each column: the share of nulls on both sides, and the distance between the values, from 0 to 1.

    NaN counts as null. Numbers are as far apart as their cumulative shares are at most,
    categories by half the sum of the differences between their shares. Other texts, and
    columns without values on one side, have no distance. Needs a checkpoint folder.
    """
    cells = reduce(DataFrame.unionByName, (
        _cells(tables[name], name, side) for side, tables in (("old", old), ("new", new)) for name in CONTRACTS))
    counted = cells.groupBy(*COLUMN, "missing", "number", "category").agg(F.sum("old").alias("old"), F.sum("new").alias("new")).checkpoint()
    share = lambda x: F.when(F.sum(x) > 0, F.sum(F.when(F.col("missing"), F.col(x)).otherwise(0)) / F.sum(x))
    known = lambda x: F.sum(F.when(~F.col("missing"), F.col(x)).otherwise(0))
    totals = counted.groupBy(*COLUMN).agg(share("old").alias("old_null_share"), share("new").alias("new_null_share"),
                                          known("old").alias("old_known"), known("new").alias("new_known"))
    apart = F.abs(F.col("old") / F.col("old_known") - F.col("new") / F.col("new_known"))
    both = totals.where("old_known > 0 AND new_known > 0").select(*COLUMN, "old_known", "new_known")
    numbers = _running_shares(counted.where("number IS NOT NULL")).join(both, COLUMN).groupBy(*COLUMN).agg(F.max(apart).alias("distance"))
    categories = counted.where("category IS NOT NULL").join(both, COLUMN).groupBy(*COLUMN).agg((F.sum(apart) / 2).alias("distance"))
    columns = old["orders"].sparkSession.createDataFrame(
        [(name, x) for name, table in CONTRACTS.items() for x in table.schema.names], "table_name string, column_name string")
    return columns.join(totals, COLUMN, "left").join(numbers.unionByName(categories), COLUMN, "left").select(
        *COLUMN, "old_null_share", "new_null_share", "distance")
