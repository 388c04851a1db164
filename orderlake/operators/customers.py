"""Customer behaviour: repeat purchases per person.

``customer_id`` is issued per order; the person is ``customer_unique_id``, so
repeat-purchase analysis groups orders by the latter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.numeric import round_count_ratio
from orderlake.operators.gate import gate


def orders_per_person(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct orders per customer_unique_id, over gated orders joined to gated customers.

    Grouping first by (person, order) and then by person keeps both steps
    map-side combined, so a person with very many orders is no hot spot.
    """
    people = gate(customers, "customers").select("customer_id", "customer_unique_id").distinct()
    pairs = (gate(orders, "orders").select("order_id", "customer_id").distinct()
             .join(people, "customer_id")
             .groupBy("customer_unique_id", "order_id").agg(F.count(F.lit(1)).alias("_rows")))
    return pairs.groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("orders"))


def repeat_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row: persons with an order, persons with more than one, their share (1 dp), orders per person (2 dp)."""
    per_person = orders_per_person(orders, customers)
    agg = per_person.agg(F.count(F.lit(1)).alias("persons"),
                         F.count_if(F.col("orders") > 1).alias("repeat_persons"),
                         F.sum("orders").alias("_orders"))
    return agg.select(
        "persons", "repeat_persons",
        round_count_ratio(F.col("repeat_persons") * 100, F.col("persons"), 1).alias("repeat_pct"),
        round_count_ratio(F.col("_orders"), F.col("persons"), 2).alias("avg_orders_per_person"),
    )
