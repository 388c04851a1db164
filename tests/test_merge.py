"""Merged exports and feed, and hourly sales, against plain Python; messages are made up for the test."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import random

import pytest

from compare import rows_of
from orderlake.contracts import CONTRACTS
from orderlake.plans import feed
from orderlake.sources.topics import TOPIC_LOG_SCHEMA
from orderlake.streaming import merge

START = dt.datetime(2023, 11, 5, tzinfo=dt.timezone.utc)


def _message(topic, offset, minutes, row, partition=0):
    payload = row if isinstance(row, bytes) else json.dumps(row).encode()
    return f"shop.{topic}", partition, offset, START + dt.timedelta(minutes=minutes), bytearray(payload)


def _publish(spark, folder, messages):
    spark.createDataFrame(messages, TOPIC_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/topic_messages.parquet")


@pytest.fixture()
def source(spark, tmp_path):
    exported = {
        "orders": [("a", "c", "shipped"), ("a", "c", "delivered"), ("a", "c", "delivered"), ("b", "c", "created"), ("x", None, "created")],
        "reviews": [(None, "a", 5), (None, "a", 5), (None, "b", 4), ("r", "a", 1)],
    }
    columns = {"orders": ("order_id", "customer_id", "order_status"), "reviews": ("review_id", "order_id", "review_score")}
    for table, contract in CONTRACTS.items():
        schema = contract.read_schema()
        rows = [tuple(dict(zip(columns[table], row)).get(x) for x in schema.names) for row in exported.get(table, [])]
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"shop_{table}.parquet"))
    return str(tmp_path)


def test_versions_and_history(spark, source, tmp_path):
    _publish(spark, source, [
        _message("orders", 5, 10, {"order_id": "a", "customer_id": "c", "order_status": "canceled"}),
        _message("orders", 4, 10, {"order_id": "a", "customer_id": "c", "order_status": "approved"}),
        _message("reviews", 1, 0, {"order_id": "b", "review_score": 4}),
    ])
    lake = str(tmp_path / "lake")

    def state():
        current = {r.order_id: (r.order_status, r.origin) for r in feed.merge_history(spark, source, lake).collect()}
        old = sorted((r.order_id, r.order_status) for r in merge.history(spark, lake, "orders").collect())
        return current, old, rows_of(merge.merged(spark, lake, "reviews").drop(merge.VERSION))

    first = state()
    assert first[0] == {"a": ("canceled", "feed"), "b": ("created", "export")}
    assert first[1] == [("a", "approved"), ("a", "delivered"), ("a", "shipped")]
    assert len(first[2]) == 3  # two different reviews without an id stay, their copies don't
    assert state() == first
    _publish(spark, source, [
        _message("orders", 1, 5, {"order_id": "b", "customer_id": "c", "order_status": "invoiced"}),
        _message("orders", 1, 11, {"order_id": "a", "customer_id": "c", "order_status": "shipped"}, partition=2),
    ])
    current, old, _ = state()
    assert current == {"a": ("shipped", "feed"), "b": ("invoiced", "feed")}
    assert old == [("a", "approved"), ("a", "canceled"), ("a", "delivered"), ("b", "created")]
    # With few rows replaced, reading the current ones needs no shuffle.
    plan = merge.merged(spark, lake, "orders")._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti" in plan and "hashpartitioning" not in plan


def test_hourly_sales_in_any_order_of_arrival(spark, source, tmp_path):
    pick = random.Random(1)
    messages = [_message("orders", i, pick.randrange(300), {"order_id": f"o{i % 7}", "customer_id": "c", "order_status": "created"})
                for i in range(20)]
    pay = lambda order, value: {"order_id": f"o{order}", "payment_type": "boleto", "payment_value": value}
    messages += [_message("payments", i, pick.randrange(300), pay(i % 5, [0.105, 20, -3][i % 3])) for i in range(30)]
    messages += [_message("payments", 99, 5, b"{broken"), _message("orders", 99, 5, {"order_id": "o9"})]

    hours: dict = {}
    for topic, place in (("shop.orders", 1), ("shop.payments", 2)):
        earliest = {}
        for name, _, _, when, payload in messages:
            if name == topic and payload != b"{broken":
                row = json.loads(payload)
                if len(row) == 3:
                    key = row["order_id"] if place == 1 else bytes(payload)
                    earliest[key] = min(earliest.get(key, (when, 0)), (when, 0))[0], max(row.get("payment_value", 0), 0)
        for when, value in earliest.values():
            hour = hours.setdefault(when.replace(minute=0), [0, 0, 0])
            hour[place - 1] += 1
            hour[2] += round(value * 1000) if place == 2 else 0
    expected = sorted((k.replace(tzinfo=None), a, b, (c + 5) // 10 / 100) for k, (a, b, c) in hours.items())

    pick.shuffle(messages)
    lake = str(tmp_path / "lake")
    for part in itertools.batched(messages, 18):
        _publish(spark, source, list(part))
        found = feed.live_sales_by_hour(spark, source, lake)
    assert sorted((r.hour, r.orders, r.payments, r.revenue) for r in found.collect()) == expected
    assert sorted(map(tuple, feed.live_sales_by_hour(spark, source).collect())) == expected
