"""Business rules stated in the contracts' prose, checked over whole tables.

Each check yields result rows shaped like contract validation:
``table_name, check, severity, affected_rows``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import parse_text_timestamp, utc_date
from orderlake.functions.numeric import money_sum, money_value


def _result(counts: DataFrame, table: str, checks: list[tuple[str, str]]) -> DataFrame:
    """Rows from a one-row frame of counts: (check name, count column)."""
    rows = [F.struct(F.lit(table).alias("table_name"), F.lit(check).alias("check"),
                     F.when(F.col(c) > 0, "ERROR").otherwise("PASSED").alias("severity"),
                     F.col(c).cast("long").alias("affected_rows"))
            for check, c in checks]
    return counts.select(F.inline(F.array(*rows)))


def order_dates(orders: DataFrame) -> DataFrame:
    """Delivery never precedes purchase; only delivered orders carry a delivery date."""
    purchase = parse_text_timestamp(F.col("order_purchase_timestamp"))
    delivered = parse_text_timestamp(F.col("order_delivered_customer_date"))
    is_delivered = F.coalesce(F.col("order_status") == "delivered", F.lit(False))
    counts = orders.agg(
        F.count_if(delivered < purchase).alias("early"),
        F.count_if(delivered.isNotNull() & ~is_delivered).alias("undelivered"),
    )
    return _result(counts, "orders", [("delivery_after_purchase", "early"),
                                      ("delivery_date_only_when_delivered", "undelivered")])


def strictly_positive(payments: DataFrame, products: DataFrame) -> DataFrame:
    """Payment values and product weights must be > 0; nulls are ignored."""
    pay = payments.agg(F.count_if(F.col("payment_value") <= 0).alias("n"))
    prod = products.agg(F.count_if(F.col("product_weight_g") <= 0).alias("n"))
    return (_result(pay, "payments", [("payment_value_positive", "n")])
            .unionByName(_result(prod, "products", [("product_weight_positive", "n")])))


def item_sequence(items: DataFrame) -> DataFrame:
    """Orders whose line numbers are not exactly 1..n, n being the order's row count."""
    per_order = (items.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("order_item_id").alias("ids"),
        F.min("order_item_id").alias("lo"), F.max("order_item_id").alias("hi"),
        F.count_distinct("order_item_id").alias("distinct_ids")))
    ok = ((F.col("ids") == F.col("n")) & (F.col("lo") == 1) & (F.col("hi") == F.col("n"))
          & (F.col("distinct_ids") == F.col("n")))
    counts = per_order.agg(F.count_if(~ok).alias("broken"))
    return _result(counts, "items", [("item_sequence", "broken")])


def paid_and_due(payments: DataFrame, items: DataFrame) -> DataFrame:
    """Per order: the amount paid and the price and freight due, from one shuffle.

    Both sides are reduced to (order_id, paid, price, freight) rows and unioned, so a
    single grouping by order_id replaces a full outer join, and partial aggregation
    shrinks an order with very many rows before the shuffle.
    """
    none = F.lit(None).cast("double")
    paid = payments.select("order_id", F.col("payment_value").alias("paid"), none.alias("price"), none.alias("freight"))
    due = items.select("order_id", none.alias("paid"), "price", F.col("freight_value").alias("freight"))
    sums = (paid.unionByName(due).where(F.col("order_id").isNotNull()).groupBy("order_id")
            .agg(*(money_sum(F.col(x)).alias(x) for x in ("paid", "price", "freight"))))
    both = F.struct(*((F.col("price")[x] + F.col("freight")[x]).alias(x) for x in ("exact", "rest", "n")))
    left = F.struct(*((F.col("paid")[x] - F.col("due")[x]).alias(x) for x in ("exact", "rest")), F.lit(1).alias("n"))
    return sums.select("order_id", "paid", both.alias("due")).withColumn("difference", left)


def _breaks(tolerance: float) -> Column:
    exact, rest = F.col("difference.exact"), F.col("difference.rest")
    limit = F.lit(str(tolerance)).cast("decimal(20,9)") * F.lit(10 ** 9).cast("decimal(10,0)")
    return F.when(rest == 0, F.abs(exact) > limit).otherwise(F.abs(exact.cast("double") / 1e9 + rest) > tolerance)


def payment_reconciliation(payments: DataFrame, items: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Orders whose paid total differs from price plus freight by more than ``tolerance``."""
    counts = paid_and_due(payments, items).agg(F.count_if(_breaks(tolerance)).alias("broken"))
    return _result(counts, "payments", [("payment_reconciliation", "broken")])


def unreconciled_orders(payments: DataFrame, items: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """The breaking orders with paid, due and their difference (2 dp)."""
    rounded = (F.coalesce(money_value(F.col(x), 2), F.lit(0.0)).alias(x) for x in ("paid", "due", "difference"))
    return paid_and_due(payments, items).where(_breaks(tolerance)).select("order_id", *rounded)


def review_after_delivery(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Review/order pairs of one order_id where the review's UTC day precedes the delivery's.

    Pairs are counted, never built: both sides are reduced to row counts per
    (order_id, day), and for each review day a range window sums the order
    rows delivered on a later day. The window sees at most one row per day
    of an order, however many rows that order has.
    """
    r = (reviews.where(F.col("order_id").isNotNull())
         .select("order_id", utc_date(parse_text_timestamp(F.col("review_creation_date"))).alias("d"))
         .where(F.col("d").isNotNull())
         .groupBy("order_id", "d").agg(F.count(F.lit(1)).alias("nr"), F.lit(0).cast("long").alias("no")))
    o = (orders.where(F.col("order_id").isNotNull())
         .select("order_id", utc_date(parse_text_timestamp(F.col("order_delivered_customer_date"))).alias("d"))
         .where(F.col("d").isNotNull())
         .groupBy("order_id", "d").agg(F.lit(0).cast("long").alias("nr"), F.count(F.lit(1)).alias("no")))
    days = r.unionByName(o).withColumn("day", F.unix_date("d"))
    later = Window.partitionBy("order_id").orderBy("day").rangeBetween(1, Window.unboundedFollowing)
    pairs = days.withColumn("later_orders", F.coalesce(F.sum("no").over(later), F.lit(0)))
    counts = pairs.agg(F.coalesce(F.sum(F.col("nr") * F.col("later_orders")), F.lit(0)).alias("broken"))
    return _result(counts, "reviews", [("review_after_delivery", "broken")])
