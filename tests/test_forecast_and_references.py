"""The late-delivery forecast on rows with a known rule, and rows that break a reference."""

from __future__ import annotations

import json

from orderlake.operators import late_forecast
from orderlake.operators.references import Reference, orphans, reference_counts
from orderlake.sources.lake import shared_dir

DELIVERED = "customer_state string, delivery_days double, estimated_days double, is_late boolean"


def _forecast(spark, rows):
    shared_dir(spark)
    return late_forecast.fit(spark.createDataFrame(rows, DELIVERED))


def test_orders_promised_too_soon_for_their_state_rank_first(spark):
    # Deliveries take about 5 days in SP and 20 in AM, a few days more or less.
    rows = [(state, usual + i % 7 - 3.0, float(promised), usual + i % 7 - 3.0 > promised)
            for state, usual in (("SP", 5.0), ("AM", 20.0)) for promised in range(2, 30) for i in range(20)]
    orders = [("soon", "AM", 8.0), ("lower case", " am ", 8.0), ("enough", "SP", 8.0), ("long", "AM", 29.0), ("unknown", None, 8.0)]
    frame = spark.createDataFrame(orders, "order_id string, customer_state string, promised_days double")
    p = {r.order_id: r.late_probability for r in late_forecast.late_probabilities(_forecast(spark, rows), frame).collect()}
    # An unknown buyer's order is measured by the overall mean of 12.5 days.
    assert len(p) == 5 and 1 > p["soon"] == p["lower case"] > p["unknown"] > 0.5 > p["enough"] > p["long"] > 0


def test_without_both_outcomes_every_order_gets_one_chance(spark):
    frame = spark.createDataFrame([("a", "SP", 3.0), ("b", None, 40.0)], "order_id string, customer_state string, promised_days double")
    for rows, chance in (([], 0.5), ([("SP", 3.0, 5.0, False)] * 8, 0.1)):
        found = late_forecast.late_probabilities(_forecast(spark, rows), frame).collect()
        assert [round(r.late_probability, 6) for r in found] == [chance, chance]


def test_deliveries_are_worked_out_once(spark):
    worked_out = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            worked_out.add(batch.num_rows)
            yield batch

    rows = [("SP", 5.0 + i % 9, 9.0, i % 9 > 4) for i in range(100)]
    shared_dir(spark)
    late_forecast.fit(spark.createDataFrame(rows, DELIVERED).mapInArrow(count, DELIVERED))
    assert worked_out.value == 100


def test_orphans_are_kept_with_the_reference_they_break(spark):
    child = spark.createDataFrame([("a", 1), ("b", 2), ("b", 2), (None, 3)], "seller_id string, n int")
    parent = spark.createDataFrame([("a",), ("a",), ("c",), (None,)], "seller_id string")
    ref = Reference("items", "seller_id", "sellers")
    assert tuple(reference_counts(child, parent, ref).first()) == ("items", "seller_id", "sellers", 3, 2, 1, 1)
    rows = orphans(child, parent, ref).collect()
    assert [(r.value, json.loads(r.row)) for r in rows] == [("b", {"seller_id": "b", "n": 2})] * 2
    assert tuple(reference_counts(child.limit(0), parent.limit(0), ref).first())[3:] == (0, 0, 0, 0)
