"""Causes of late orders and their reviews, on small made-up tables with repeated rows."""

from __future__ import annotations

from datetime import datetime

from orderlake.operators.late_orders import late_delivery_causes, late_delivery_impact


def test_each_late_order_has_one_cause(spark):
    day = lambda x: datetime(2020, 1, x)
    orders = [("seller", "SP", day(5), True), ("carrier", "SP", day(2), True), ("no line", "SP", day(2), True),
              ("no date", "RJ", None, True), ("punctual", "RJ", day(9), False), ("nowhere", None, day(9), True)]
    lines = [("seller", "2020-01-04 00:00:00"), ("seller", "2020-01-09 00:00:00"), ("seller", None),
             ("carrier", "2020-01-02 00:00:00"), ("no date", "2020-01-02 00:00:00"), (None, "2020-01-01 00:00:00")]
    orders = spark.createDataFrame(orders * 2, "order_id string, customer_state string, order_delivered_carrier_date timestamp, is_late boolean")
    lines = spark.createDataFrame(lines * 3, "order_id string, shipping_limit_date string")
    got = sorted(map(tuple, late_delivery_causes(orders, lines).collect()))
    assert got == [("RJ", 1, 0, 0, 1, None), ("SP", 3, 1, 1, 1, 50.0)]


def test_reviews_count_once_for_each_order(spark):
    mart = spark.createDataFrame([("a", True), ("a", False), ("b", None), ("c", False), ("d", False)], "order_id string, is_late boolean")
    schema = "order_id string, is_bad_review boolean, is_delivery_complaint boolean, review_score int"
    reviews = [("a", True, True, 1), ("a", True, False, 2), ("b", True, False, 3), ("c", False, False, 5), ("c", None, False, None), ("x", True, True, 1)]
    got = {x.delivery: tuple(x)[1:] for x in late_delivery_impact(mart, spark.createDataFrame(reviews, schema)).collect()}
    assert got == {"late": (1, 2, 2, 100.0, 50.0, 1.5, 3.0), "on_time": (3, 3, 1, 33.3, 0.0, 4.0, 1.0)}
    empty = {x.delivery: tuple(x)[1:] for x in late_delivery_impact(mart.limit(0), spark.createDataFrame([], schema)).collect()}
    assert empty == {x: (0, 0, 0, None, None, None, None) for x in ("late", "on_time")}
