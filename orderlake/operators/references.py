"""References between tables: which values point to nothing, and which are never pointed to."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Reference:
    """A column of the child table whose values name rows of the parent table, by the same column."""

    child_table: str
    column_name: str
    parent_table: str


REFERENCES = (
    Reference("orders", "customer_id", "customers"),
    Reference("items", "order_id", "orders"),
    Reference("payments", "order_id", "orders"),
    Reference("reviews", "order_id", "orders"),
    Reference("items", "product_id", "products"),
    Reference("items", "seller_id", "sellers"),
    Reference("products", "product_category_name", "category_names"),
)


def _named(rows: DataFrame, ref: Reference) -> DataFrame:
    return rows.select(*(F.lit(getattr(ref, x)).alias(x) for x in ("child_table", "column_name", "parent_table")), *rows.columns)


def reference_counts(child: DataFrame, parent: DataFrame, ref: Reference) -> DataFrame:
    """One row of counts for a reference.

    Both sides are counted by value in one grouping, so a value that a third of the
    rows share is added up before the shuffle, and no join is needed.
    """
    value = F.col(ref.column_name).alias("value")
    both = child.select(value, F.lit(1).alias("used"), F.lit(0).alias("held")).unionByName(
        parent.select(value, F.lit(0).alias("used"), F.lit(1).alias("held")))
    values = both.where(F.col("value").isNotNull()).groupBy("value").agg(F.sum("used").alias("used"), F.max("held").alias("held"))
    orphan, total = F.col("held") == 0, lambda x: F.coalesce(F.sum(x), F.lit(0))
    return _named(values.agg(
        total("used").alias("child_rows"), total(F.when(orphan, F.col("used"))).alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_values"), F.count_if(F.col("used") == 0).alias("unused_parents")), ref)


def orphans(child: DataFrame, parent: DataFrame, ref: Reference) -> DataFrame:
    """Child rows whose value no parent row holds, as JSON text beside the reference that they break."""
    lost = child.where(F.col(ref.column_name).isNotNull()).join(parent.select(ref.column_name).distinct(), ref.column_name, "left_anti")
    row = F.to_json(F.struct(*child.columns), {"ignoreNullFields": "false"})
    return _named(lost.select(F.col(ref.column_name).alias("value"), row.alias("row")), ref)


def check_references(tables: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Counts of every reference, and all rows that break one."""
    made = [[make(tables[x.child_table], tables[x.parent_table], x) for x in REFERENCES] for make in (reference_counts, orphans)]
    return tuple(reduce(DataFrame.unionByName, x) for x in made)
