"""Tables that only grow, yet whose rows can be withdrawn.

A row of such a table has ``_change``: 1 adds the row, -1 withdraws an equal one.
Files are only ever added, so sinks stay append-only, sums follow by weighting
with ``_change``, and a reader nets the two kinds of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHANGE = "_change"


def added(rows: DataFrame) -> DataFrame:
    return rows.withColumn(CHANGE, F.lit(1))


def _net(changes: DataFrame) -> DataFrame:
    """Changes with opposite ones cancelled; what is left repeats as often as it counts."""
    columns = [x for x in changes.columns if x != CHANGE]
    left = changes.groupBy(*columns).agg(F.sum(CHANGE).alias("_n")).where(F.col("_n") != 0)
    sign = F.signum("_n").cast("int")
    return left.withColumn(CHANGE, F.explode(F.array_repeat(sign, F.abs("_n").cast("int")))).drop("_n")


def difference(wanted: DataFrame, stored: DataFrame) -> DataFrame:
    """The changes that turn the stored rows into the wanted ones."""
    return _net(added(wanted).unionByName(stored.withColumn(CHANGE, F.lit(-1))))


def standing(changes: DataFrame, key: str) -> DataFrame:
    """The rows that are left after all changes.

    Only rows whose key has a withdrawal are grouped; the others pass as they are.
    Rows have a non-null key.
    """
    withdrawn = changes.where(F.col(CHANGE) < 0).select(key).distinct()
    untouched = changes.join(withdrawn, key, "left_anti")
    touched = _net(changes.join(withdrawn, key, "left_semi"))
    return untouched.unionByName(touched).drop(CHANGE).select(*(x for x in changes.columns if x != CHANGE))
