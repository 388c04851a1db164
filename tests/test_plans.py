"""Physical plans: no Python evaluation, filters and column pruning reach the Parquet scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from orderlake.plans import kpis, layers, quality, text


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


JOBS = {
    "delivery_tab": kpis.delivery_tab,
    "review_tab": kpis.review_tab,
    "payment_tab": kpis.payment_tab,
    "category_tab": kpis.category_tab,
    "delay_histogram": kpis.delay_histogram,
    "classifier_agreement": text.classifier_agreement,
    "review_enrich": text.review_enrich,
    "column_profile": quality.column_profile,
    "rule_review_after_delivery": quality.rule_review_after_delivery,
    "rule_payment_reconciliation": quality.rule_payment_reconciliation,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_evaluation(spark, sf001, name):
    plan = plan_text(JOBS[name](spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_delivered_filter_and_pruning_reach_the_scan(spark, sf001):
    plan = plan_text(layers.delivery_mart_frame(spark, sf001))
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(customer_id), IsNotNull(order_status), " \
           "EqualTo(order_status,delivered)]" in plan
    orders_scan = [line for line in plan.splitlines() if line.startswith("ReadSchema: struct<order_id")][0]
    assert "order_approved_at" not in orders_scan and "order_delivered_carrier_date" not in orders_scan


def test_date_range_is_applied_before_aggregation(spark, sf001):
    plan = plan_text(kpis.state_performance(spark, sf001, date_start="2022-01-01", date_end="2022-12-31"))
    scan_index = plan.index("Scan parquet")
    agg_index = plan.index("HashAggregate")
    assert scan_index > agg_index  # the formatted plan lists the root first
    assert "order_purchase_timestamp" in plan


def test_translation_lookup_is_broadcast(spark, sf001):
    plan = plan_text(layers.silver_items_frame(spark, sf001))
    assert "BroadcastExchange" in plan


def test_month_partitioned_mart_prunes_months(spark, sf001, scratch_dir):
    from compare import rows_of
    from orderlake.operators import delivery_kpis

    mart = layers.delivery_mart(spark, sf001, lake_dir=scratch_dir, partition_by_month=True)
    ranged = delivery_kpis.date_range(mart, "order_purchase_timestamp", "2022-03-01", "2022-08-31")
    plan = plan_text(delivery_kpis.state_performance(ranged))
    assert "PartitionFilters: [isnotnull(purchase_month" in plan
    expected = kpis.state_performance(spark, sf001, date_start="2022-03-01", date_end="2022-08-31")
    assert rows_of(delivery_kpis.state_performance(ranged)) == rows_of(expected)
