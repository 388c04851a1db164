"""Contract validation, profiling and rules: planted defects are counted exactly; rules match brute force."""

from __future__ import annotations

import json
import os
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from orderlake.contracts import CONTRACTS, Limit, Table, parse_schema
from orderlake.functions.dates import parse_text_timestamp
from orderlake.operators import profiling, rules, validation
from orderlake.plans import quality
from orderlake.sources.exports import read_export

TOY = Table(
    "toy", ("k",), parse_schema("k string NOT NULL, n int NOT NULL, s string, x double, absent string"),
    (Limit("n", ">=", 1), Limit("n", "<=", 5), Limit("s", "in", ("a", "b")), Limit("x", "<=", 9.0), Limit("absent", ">=", 0)),
)


def _checks(df, contract=TOY):
    return {r.check: (r.severity, r.affected_rows, r.details)
            for r in validation.validate_table(df, contract).collect()}


def test_planted_defects(spark):
    rows = [("a", 1, "a", None), ("a", 0, "z", None), ("a", 9, "y", None), (None, None, "x", None),
            (None, 3, None, 1.0), (None, 3, None, 1.0), ("b", 2, "w", None)]
    df = spark.createDataFrame(rows, "k string, n int, s string, x double")
    got = _checks(df)
    assert got["required_columns"][:2] == ("PASSED", 0)
    assert got["null_check_k"][:2] == ("ERROR", 3)
    assert got["null_check_n"][:2] == ("ERROR", 1)
    assert got["min_value_n"][:2] == ("ERROR", 1)
    assert got["max_value_n"][:2] == ("ERROR", 1)
    assert got["allowed_values_s"][:2] == ("ERROR", 4)
    assert "[w, x, y, z]" in got["allowed_values_s"][2]
    # keys a, a, a, null, null, null, b: two surplus a rows and two surplus nulls
    assert got["primary_key_uniqueness"][:2] == ("ERROR", 4)
    assert got["duplicate_rows"][:2] == ("WARNING", 1)
    assert "high_null_x" not in got  # 5 of 7 null is not over 80 %
    assert not any(c.endswith("absent") for c in got)


def test_high_null_threshold(spark):
    four_of_five = spark.createDataFrame([("k1", 1, None, None)] * 4 + [("k2", 1, None, 1.0)],
                                         "k string, n int, s string, x double")
    assert "high_null_x" not in _checks(four_of_five)
    five_of_six = spark.createDataFrame([(f"k{i}", 1, None, None) for i in range(5)] + [("k9", 1, None, 1.0)],
                                        "k string, n int, s string, x double")
    assert _checks(five_of_six)["high_null_x"][:2] == ("WARNING", 5)


def test_primary_key_with_nulls(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), (None,), (None,)], "k string")
    contract = Table("t", ("k",), parse_schema("k string"))
    assert _checks(df, contract)["primary_key_uniqueness"][:2] == ("ERROR", 3)


def test_missing_required_column(spark):
    df = spark.createDataFrame([("a", None)], "k string, s string")
    got = _checks(df)
    assert got["required_columns"][:2] == ("ERROR", 1)
    assert "null_check_n" not in got


def test_validation_log_lines(spark, scratch_dir):
    df = spark.createDataFrame([("a", 0, "a", None), ("a", 2, "b", None)], "k string, n int, s string, x double")
    results = validation.validate_table(df, TOY)
    log_dir = os.path.join(scratch_dir, "log")
    quality.append_validation_log(results, log_dir)
    quality.append_validation_log(results, log_dir)
    lines = [json.loads(line) for name in sorted(os.listdir(log_dir)) if name.endswith(".json")
             for line in open(os.path.join(log_dir, name))]
    assert len(lines) == 2
    entry = lines[0]
    assert entry["table_name"] == "toy" and entry["total_rows"] == 2 and entry["is_valid"] is False
    assert {v["check"] for v in entry["violations"]} == {"min_value_n", "primary_key_uniqueness"}
    assert "null_check_k" in entry["passed_checks"]


def test_recent_violations_skips_broken_lines(spark):
    # Made-up log lines: valid runs, failed runs, a truncated line, a blank line and a string flag.
    failed = {"table_name": "orders", "is_valid": False,
              "violations": [{"check": "null_check_order_id", "details": "d", "affected_rows": 2, "severity": "ERROR"}]}
    lines = [
        (1, json.dumps(failed)),
        (2, json.dumps({"table_name": "items", "is_valid": True, "violations": []})),
        (3, json.dumps(failed)[:40]),
        (4, ""),
        (5, json.dumps({**failed, "is_valid": "false"})),
        (6, json.dumps({**failed, "table_name": "payments"})),
    ]
    log = spark.createDataFrame(lines, "line_no long, line string")
    got = [(r.line_no, r.table_name, r.check, r.affected_rows)
           for r in quality.recent_log_violations(log, last=5).collect()]
    assert got == [(6, "payments", "null_check_order_id", 2)]
    all_lines = sorted(r.line_no for r in quality.recent_log_violations(log, last=20).collect())
    assert all_lines == [1, 6]


def test_quality_report_score(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 1.0), (None, 2.0), ("c", None)], "k string, x double")
    row = profiling.quality_report(df, "t").first()
    # completeness 75.0 and 75.0; one duplicate row in four -> 25.0 %
    assert (row.row_count, row.full_duplicate_rows, row.full_duplicate_pct, row.unique_rows) == (4, 1, 25.0, 3)
    assert row.overall_score == 50.0
    empty = profiling.quality_report(df.limit(0), "t").first()
    assert empty.full_duplicate_pct is None and empty.overall_score is None


def test_column_profile_matches_pandas(spark, sf001):
    df = read_export(spark, sf001, "items")
    pdf = df.toPandas()
    prof = {r.column_name: r for r in profiling.column_profile(df, "items").collect()}
    for col in ("price", "freight_value", "order_item_id"):
        s = pdf[col].dropna().astype(float)
        r = prof[col]
        assert r.null_count == int(pdf[col].isna().sum())
        assert abs(r.mean - s.mean()) <= 0.0051 and abs(r.median - s.median()) <= 0.0051
        assert abs(r.std - s.std()) <= 0.0051
        assert (r.min, r.max) == (round(s.min(), 2), round(s.max(), 2))
        assert (r.negative_count, r.zero_count) == (int((s < 0).sum()), int((s == 0).sum()))


def test_approx_median_rank_error(spark, sf001):
    df = read_export(spark, sf001, "payments")
    approx = {r.column_name: r.approx_median for r in profiling.numeric_profile_approx(df, "payments").collect()}
    values = sorted(v for v in df.toPandas()["payment_value"].dropna())
    middle = (len(values) + 1) // 2
    ranks = [i + 1 for i, v in enumerate(values) if v == approx["payment_value"]]
    assert ranks and min(abs(r - middle) for r in ranks) <= max(1, len(values) // 100)


def test_review_after_delivery_brute_force(spark, sf001):
    reviews = read_export(spark, sf001, "reviews")
    orders = read_export(spark, sf001, "orders")
    got = rules.review_after_delivery(reviews, orders).first().affected_rows
    r = reviews.select("order_id", F.to_date(parse_text_timestamp(F.col("review_creation_date"))).alias("d")).collect()
    o = orders.select("order_id", F.to_date(parse_text_timestamp(F.col("order_delivered_customer_date"))).alias("d")).collect()
    expected = sum(1 for a in r for b in o
                   if a.order_id is not None and a.order_id == b.order_id and a.d and b.d and a.d < b.d)
    assert got == expected


def test_item_sequence_brute_force(spark, sf001):
    items = read_export(spark, sf001, "items")
    got = rules.item_sequence(items).first().affected_rows
    groups: dict[str, list] = {}
    for row in items.collect():
        if row.order_id is not None:
            groups.setdefault(row.order_id, []).append(row.order_item_id)
    expected = sum(1 for ids in groups.values()
                   if None in ids or sorted(ids) != list(range(1, len(ids) + 1)))
    assert got == expected


def test_reconciliation_brute_force(spark, sf001):
    payments, items = read_export(spark, sf001, "payments"), read_export(spark, sf001, "items")
    got = {r.order_id: (r.paid, r.due) for r in rules.unreconciled_orders(payments, items).collect()}
    paid, due = Counter(), Counter()
    for p in payments.collect():
        if p.order_id is not None:
            paid[p.order_id] += Decimal(str(p.payment_value)) if p.payment_value is not None else 0
            paid[p.order_id] += 0
    for i in items.collect():
        if i.order_id is not None:
            due[i.order_id] += Decimal(str(i.price or 0)) + Decimal(str(i.freight_value or 0))
    keys = set(paid) | set(due)
    expected = {k for k in keys if abs(paid.get(k, 0) - due.get(k, 0)) > Decimal("0.01")}
    assert set(got) == expected
    assert rules.payment_reconciliation(payments, items).first().affected_rows == len(expected)


def test_reconciliation_passes_when_amounts_match(spark):
    # Made-up order whose paid total equals its price plus freight.
    payments = spark.createDataFrame([("o1", 1, "voucher", 1, 10.10), ("o1", 2, "boleto", 1, 5.00)],
                                     "order_id string, payment_sequential int, payment_type string, "
                                     "payment_installments int, payment_value double")
    items = spark.createDataFrame([("o1", 1, 12.05, 3.05)],
                                  "order_id string, order_item_id int, price double, freight_value double")
    assert rules.payment_reconciliation(payments, items).first().severity == "PASSED"


def test_all_contracts_validate_exports(spark, sf001):
    results = quality.validate_exports(spark, sf001)
    names = {r.table_name for r in results.select("table_name").distinct().collect()}
    assert names == set(CONTRACTS)


def test_exact_medians_brute_force(spark, sf001):
    import statistics

    for name in ("items", "payments", "products", "reviews"):
        df = read_export(spark, sf001, name)
        numeric = [f.name for f in df.schema.fields if f.dataType.typeName() in ("integer", "double")]
        got = {r.column_name: r.median
               for r in profiling.exact_medians(profiling.numeric_values(df, name)).collect()}
        pdf = df.toPandas()
        for col in numeric:
            values = [float(v) for v in pdf[col].dropna()]
            assert got[col] == statistics.median(values), (name, col)


def test_exact_medians_small_and_skewed(spark):
    cases = {
        "one": [7.0],
        "two": [1.0, 4.0],
        "odd": [5.0, 1.0, 3.0],
        "hot": [2.0] * 500 + [1.0] * 10 + [9.0] * 600,
        "spread": [float(i) for i in range(1000)],
        "nan_and_null": [float("nan"), None, 3.0, 1.0],
    }
    rows = [(k, v) for k, values in cases.items() for v in values]
    df = spark.createDataFrame(rows, "k string, x double")
    for key, values in cases.items():
        got = profiling.exact_medians(profiling.numeric_values(df.where(F.col("k") == key).select("x"), "t")) \
            .first().median
        clean = sorted(v for v in values if v is not None and v == v)
        mid = len(clean) // 2
        expected = clean[mid] if len(clean) % 2 else (clean[mid - 1] + clean[mid]) / 2
        assert got == expected, key


def test_contract_catalog_lists_every_column(spark):
    from orderlake.contracts import catalog_frame

    rows = catalog_frame(spark).collect()
    assert len(rows) == sum(len(c.schema) for c in CONTRACTS.values())
    status = next(r for r in rows if r.table_name == "orders" and r.column_name == "order_status")
    assert status.required and status.limits[0].startswith("in delivered, ")
    assert {r.column_name for r in rows if r.table_name == "items" and r.in_key} == {"order_id", "order_item_id"}
