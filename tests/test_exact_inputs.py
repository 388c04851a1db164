"""Inputs that exports and feeds may hold though the test tables don't, with their exact results.

All rows are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlake.contracts import CONTRACTS
from orderlake.functions.dates import parse_text_timestamp
from orderlake.operators import validation
from orderlake.operators.customers import repeat_customers
from orderlake.operators.payment_kpis import payment_overview
from orderlake.plans import quality
from orderlake.sources.exports import read_source
from orderlake.sources.topics import parsed_object


def test_long_fractions_parse(spark):
    row = spark.range(1).select(parse_text_timestamp(F.lit("2022-01-05 10:00:00.123456789012")).cast("string").alias("t"))
    assert row.first().t == "2022-01-05 10:00:00.123456"


def test_small_and_large_payments_add_up(spark):
    small = spark.range(1000).selectExpr("0.004D AS payment_value", "true AS used_installments")
    assert payment_overview(small).first().revenue == 4
    large = spark.createDataFrame([(1e19, True)], "payment_value double, used_installments boolean")
    assert payment_overview(large).first().revenue == 1e19


def test_only_one_json_object_counts(spark):
    texts = {
        '{"a":1}': True, ' {} ': True, '{"a":1} junk': False, '{"a":1}{"b":2}': False, '{"a":1}] [': False,
        '{"a":1}] [{"b":1}': False, '{"a":1}} {"value":{': False, '[1]': False, '': False,
    }
    rows = spark.createDataFrame([(x,) for x in texts], "t string")
    assert {x.t: x.ok for x in rows.select("t", parsed_object(F.col("t")).isNotNull().alias("ok")).collect()} == texts


def test_log_lines_with_more_than_one_object_yield_nothing(spark):
    entry = '{"table_name":"t","is_valid":false,"violations":[{"check":"c","details":"","affected_rows":1,"severity":"ERROR"}]}'
    log = spark.createDataFrame([(1, entry), (2, entry + " tail"), (3, entry + entry)], "line_no long, line string")
    assert [x.line_no for x in quality.recent_log_violations(log).collect()] == [1]


def test_csv_columns_are_found_by_name(spark, scratch_dir):
    path = f"{scratch_dir}/shop_items.csv"
    with open(path, "w") as file:
        file.write("note,freight_value,seller_id,order_id,order_item_id,product_id\nx,1.5,00012,o1,1,p1\ny,bad,s2,o2,1,p2\n")
    rows = read_source(spark, scratch_dir, "items", "csv")
    assert rows.columns == ["note", "freight_value", "seller_id", "order_id", "order_item_id", "product_id"]
    assert [tuple(x) for x in rows.collect()] == [("x", 1.5, "00012", "o1", 1, "p1"), ("y", None, "s2", "o2", 1, "p2")]
    checks = {x.check: (x.severity, x.affected_rows) for x in validation.validate_table(rows, CONTRACTS["items"]).collect()}
    assert checks["required_columns"] == ("ERROR", 2)
    assert not [x for x in checks if "price" in x]


def test_nan_is_missing_and_not_above_the_maximum(spark):
    rows = spark.createDataFrame([("o", 1, "p", "s", None, float("nan"), 0.0)], CONTRACTS["items"].read_schema())
    checks = {x.check: x.affected_rows for x in validation.validate_table(rows, CONTRACTS["items"]).collect()}
    assert checks["null_check_price"] == 1 and checks["max_value_price"] == 0


def test_repeated_rows_on_both_sides_count_once(spark):
    orders = spark.createDataFrame([("o1", "c1", "delivered")] * 3 + [("o2", "c2", "delivered")], "order_id string, customer_id string, order_status string")
    customers = spark.createDataFrame([("c1", "u1")] * 2 + [("c2", "u1")], "customer_id string, customer_unique_id string")
    row = repeat_customers(orders, customers).first()
    assert (row.persons, row.repeat_persons, row.avg_orders_per_person) == (1, 1, 2.0)
