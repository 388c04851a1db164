"""Money figures with amounts below a cent, beyond exact arithmetic, and NaN."""

from __future__ import annotations

import pytest

from orderlake.operators import category_kpis, payment_kpis, profiling, rules

NAN = float("nan")


def _payments(spark, *values):
    rows = [(f"o{i}", "boleto", float(v), 1, False) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "order_id string, payment_type string, payment_value double, "
                                       "payment_installments int, used_installments boolean")


@pytest.mark.parametrize("values, revenue, mean", [((1e30, 7), 1e30, 5e29), ((1e19, 5), 1e19, 5e18), ((10, 5), 15, 8)])
def test_large_payments_count(spark, values, revenue, mean):
    row = payment_kpis.payment_overview(_payments(spark, *values)).first()
    assert (row.revenue, row.avg_payment) == (pytest.approx(revenue), pytest.approx(mean))
    method = payment_kpis.payment_methods(_payments(spark, *values)).first()
    assert (method.total_value, method.avg_value) == (pytest.approx(revenue), pytest.approx(mean))


def test_nan_freight_is_left_out_of_the_mean(spark):
    rows = [("a", "art", 10.0, 5.0, 15.0), ("b", "art", 20.0, NAN, NAN)]
    mart = spark.createDataFrame(rows, "order_id string, product_category_name_english string, price double, "
                                       "freight_value double, item_total_value double")
    row = category_kpis.category_performance(mart).first()
    assert (row.avg_freight, row.avg_price, row.revenue, row.freight_ratio_pct) == (5.0, 15.0, 15.0, 25.0)
    assert category_kpis.category_overview(mart).first().avg_freight == 5.0


def test_reconciliation_at_every_size(spark):
    payments = spark.createDataFrame(
        [("small", 0.004)] * 1000 + [("large", 1e19), ("huge", 1e30), ("even", 3.0)], "order_id string, payment_value double")
    items = spark.createDataFrame(
        [("small", 4.0, None), ("large", 1e19, NAN), ("huge", 1.0, 1.0), ("even", 1.0, 2.02)],
        "order_id string, price double, freight_value double")
    found = {r.order_id: (r.paid, r.due, r.difference) for r in rules.unreconciled_orders(payments, items).collect()}
    assert found == {"huge": (1e30, 2.0, 1e30), "even": (3.0, 3.02, -0.02)}
    assert rules.payment_reconciliation(payments, items).first().affected_rows == 2
    assert rules.payment_reconciliation(payments, items, tolerance=0.05).first().affected_rows == 1


def test_profile_takes_any_number(spark):
    frame = spark.createDataFrame([(1e30, 1), (2.0, -2147483648)], "x double, i int")
    rows = {r.column_name: r for r in profiling.column_profile(frame, "t").collect()}
    assert rows["x"]["mean"] == pytest.approx(5e29) and rows["i"]["mean"] == -1073741823.5
