"""A feed whose customers, products and sellers arrive last ends in the same lake as one run over everything.

The messages are made up for the test.
"""

from __future__ import annotations

import json

import pytest

from compare import rows_of
from orderlake.plans import feed
from orderlake.sources.topics import TOPIC_LOG_SCHEMA
from orderlake.streaming import lake as stream_lake
from orderlake.streaming import summaries

DATES = {"order_purchase_timestamp": "2023-11-05 10:00:00", "order_estimated_delivery_date": "2023-11-20 00:00:00"}


def _order(number, customer, delivered):
    return ("orders", {"order_id": f"o{number}", "customer_id": customer, "order_status": "delivered",
                       "order_delivered_customer_date": delivered, **DATES})


FACTS = [
    _order(1, "c1", "2023-11-10 10:00:00"), _order(2, "c2", "2023-11-25 10:00:00"), _order(2, "c2", "2023-11-25 10:00:00"),
    _order(3, "nobody", "2023-11-12 10:00:00"),
    *(("items", {"order_id": f"o{i}", "order_item_id": 1, "product_id": f"p{i}", "seller_id": "s1", "price": 10.5,
                 "freight_value": 2.0}) for i in (1, 2)),
    ("payments", {"order_id": "o1", "payment_type": "boleto", "payment_value": 12.5, "payment_installments": 1}),
    ("reviews", {"order_id": "o1", "review_score": 5, "review_creation_date": "2023-11-11 00:00:00"}),
]
DIMENSIONS = [
    ("customers", {"customer_id": "c1", "customer_unique_id": "u1", "customer_state": "SP"}),
    # A second row of one customer repeats the order.
    ("customers", {"customer_id": "c2", "customer_unique_id": "u2", "customer_state": "RJ"}),
    ("customers", {"customer_id": "c2", "customer_unique_id": "u2", "customer_state": "MG"}),
    ("products", {"product_id": "p1", "product_category_name": "artes"}),
    ("sellers", {"seller_id": "s1", "seller_state": "SP"}),
]


@pytest.fixture()
def source(spark, tmp_path):
    """A source folder, and how to append messages to its log."""
    spark.createDataFrame([("artes", "art")], "product_category_name string, product_category_name_english string") \
        .write.parquet(str(tmp_path / "category_names.parquet"))
    sent = []

    def publish(messages):
        rows = [(f"shop.{topic}", 0, len(sent) + i, None, bytearray(json.dumps(row).encode()))
                for i, (topic, row) in enumerate(messages)]
        sent.extend(rows)
        spark.createDataFrame(rows, TOPIC_LOG_SCHEMA).repartition(2).write.mode("append").parquet(
            str(tmp_path / "topic_messages.parquet"))

    return str(tmp_path), publish


def _state(spark, source_dir, lake):
    orders = rows_of(feed.silver_stream(spark, source_dir, lake))
    mart = rows_of(feed.gold_stream(spark, source_dir, lake))
    states = rows_of(feed.gold_summaries(spark, source_dir, lake))
    side = [rows_of(spark.read.parquet(summaries.summary_path(lake, x))) for x in ("category_summary", "payment_summary")]
    categories = rows_of(stream_lake.current_gold(spark, lake, "category_kpis"))
    return orders, mart, states, side, categories, rows_of(stream_lake.lake_sizes(spark, lake))


def test_dimensions_that_arrive_later(spark, source, tmp_path):
    source_dir, publish = source
    publish(FACTS)
    early = _state(spark, source_dir, str(tmp_path / "two_runs"))
    assert len(early[0]) == 4 and early[2] == []
    publish(DIMENSIONS)
    late = _state(spark, source_dir, str(tmp_path / "two_runs"))
    assert late == _state(spark, source_dir, str(tmp_path / "one_run"))
    assert len(late[0]) == 6  # o2 came twice and its customer has two rows
    assert {row[0]: row[1] for row in late[2]} == {"SP": 1, "RJ": 2, "MG": 2}
    assert _state(spark, source_dir, str(tmp_path / "two_runs")) == late


def test_a_key_named_twice_is_still_one_object(spark, source):
    source_dir, publish = source
    publish(FACTS)
    row = (b'{"order_id":"x","order_id":"o9","customer_id":"c1","order_status":"shipped"}')
    spark.createDataFrame([("shop.orders", 1, 0, None, bytearray(row))], TOPIC_LOG_SCHEMA).write.mode("append").parquet(
        f"{source_dir}/topic_messages.parquet")
    found = {r.topic: (r.messages, r.bronze_rows, r.malformed) for r in feed.bronze_stream(spark, source_dir).collect()}
    assert found["shop.orders"] == (5, 5, 0)
