"""Erasure, drift, baskets and the review model on small rows made up for the test."""

from __future__ import annotations

from compare import rows_of
from orderlake.contracts import CONTRACTS
from orderlake.operators import review_model
from orderlake.operators.baskets import bought_together
from orderlake.operators.drift import column_drift
from orderlake.operators.erasure import without_persons
from orderlake.sources.lake import shared_dir


def test_all_traces_of_a_person_go(spark):
    shared_dir(spark)
    tables = {
        "customers": spark.createDataFrame([("c1", "ann"), ("c2", "ann"), ("c3", "bob"), (None, "bob"), ("c4", None)],
                                           "customer_id string, customer_unique_id string"),
        "orders": spark.createDataFrame([("o1", "c1"), ("o1", "c3"), ("o2", "c3"), (None, "c2"), ("o3", None), ("o5", "c5")],
                                        "order_id string, customer_id string"),
        "items": spark.createDataFrame([("o1", 1), ("o1", 1), ("o2", 2), ("o4", 3), (None, 4)], "order_id string, n int"),
        # A dead letter may be all that ties an order or a customer_id to the person.
        "dead_letters": spark.createDataFrame([("ann", "c5", None), (None, "c1", "o4"), (None, None, "o2"), (None, None, None)],
                                              "customer_unique_id string, customer_id string, order_id string"),
    }
    requests = spark.createDataFrame([("ann",), ("ann",), ("nobody",), (None,)], "customer_unique_id string")
    kept = without_persons(tables, requests)
    assert {name: rows_of(x) for name, x in kept.items()} == {
        "customers": [("c3", "bob"), ("c4", None), (None, "bob")],
        "orders": [("o2", "c3"), ("o3", None)],
        "items": [("o2", 2), (None, 4)],
        "dead_letters": [(None, None, "o2"), (None, None, None)],
    }
    assert {x: kept[x].columns for x in kept} == {x: tables[x].columns for x in tables}
    again = without_persons(kept, requests)
    assert all(rows_of(again[x]) == rows_of(kept[x]) for x in kept)


def test_an_order_with_all_ids_is_looked_up_once(spark):
    shared_dir(spark)
    orders = spark.range(3).selectExpr("concat('o', id) AS order_id", "concat('c', id) AS customer_id")
    buyers = spark.range(3).selectExpr("concat('c', id) AS customer_id", "concat('p', id % 2) AS customer_unique_id")
    kept = without_persons({"customers": buyers, "orders": orders}, buyers.where("customer_unique_id = 'p0'"))["orders"]
    assert rows_of(kept) == [("o1", "c1")]
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("LeftAnti") == 1


def _tables(spark, **rows):
    """The seven tables with the given columns filled, and no rows where none are given."""
    out = {}
    for name, table in CONTRACTS.items():
        schema = table.read_schema()
        filled = [tuple(row.get(x) for x in schema.names) for row in rows.get(name, [])]
        out[name] = spark.createDataFrame(filled, schema)
    return out


def test_drift_of_numbers_and_categories(spark):
    shared_dir(spark)
    old = _tables(spark, payments=[{"payment_type": "boleto", "payment_value": x} for x in (1.0, 2.0, 3.0, float("nan"))],
                  orders=[{"order_status": "created"}])
    new = _tables(spark, payments=[{"payment_type": x, "payment_value": 2.5} for x in ("boleto", "voucher", "voucher", None)])
    found = {tuple(r)[:2]: tuple(r)[2:] for r in column_drift(old, new).collect()}
    assert len(found) == sum(len(x.schema) for x in CONTRACTS.values())
    # Up to 2 lie two thirds of the old values and none of the new ones.
    assert found["payments", "payment_value"] == (0.25, 0.0, 2 / 3)
    old_nulls, new_nulls, distance = found["payments", "payment_type"]
    assert (old_nulls, new_nulls, round(distance, 12)) == (0.0, 0.25, round(2 / 3, 12))
    assert found["payments", "order_id"] == (1.0, 1.0, None)
    assert found["orders", "order_status"] == (0.0, None, None)
    assert found["sellers", "seller_id"] == (None, None, None)
    swapped = {tuple(r)[:2]: r.distance for r in column_drift(new, old).collect()}
    assert swapped == {x: found[x][2] for x in found}
    assert {r.distance for r in column_drift(old, old).collect()} == {0.0, None}


def test_pairs_of_products_count_once_for_each_order(spark):
    baskets = {"1": "abba", "2": "ab", "3": "ac", "4": "c", "5": "c"}
    lines = [{"order_id": order, "product_id": x, "seller_id": "s", "price": 1.0} for order, held in baskets.items() for x in held]
    lines += [{"order_id": "5", "product_id": "b", "seller_id": "s", "price": float("nan")}, {"product_id": "b", "seller_id": "s", "price": 1.0}]
    items = _tables(spark, items=lines)["items"]
    assert rows_of(bought_together(items)) == [("a", "b", 2, 3, 2, round(2 * 5 / 6, 6)), ("a", "c", 1, 3, 3, round(5 / 9, 6))]
    assert rows_of(bought_together(items.limit(0))) == []


def test_review_model_ignores_case_and_accents(spark):
    schema = "review_score int, review_comment_title string, review_comment_message string"
    scored = [(1, None, "não chegou"), (2, "péssimo", None), (5, None, "chegou antes"), (4, "bom", "gostei"), (None, "bom", "x"), (1, None, None)] * 10
    model = review_model.fit(spark.createDataFrame(scored, schema))
    texts = [(None, "Nao CHEGOU!"), (None, "não chegou"), ("PESSIMO", ""), ("", "chegou antes"), ("Bom", "gostei"), (None, "👍")]
    rows = review_model.bad_probabilities(model, spark.createDataFrame(texts, "review_comment_title string, review_comment_message string"))
    p = [r.bad_probability for r in rows.collect()]
    assert p[0] == p[1] and min(p[:3]) > 0.5 > max(p[3:5]) and 0 < p[5] < 1


def test_review_model_without_both_outcomes_gives_one_chance(spark):
    schema = "review_score int, review_comment_title string, review_comment_message string"
    for rows, chance in (([], 0.5), ([(5, None, "bom")] * 8, 0.1)):
        reviews = spark.createDataFrame(rows or [(None, "a", "b")], schema)
        assert {r.bad_probability for r in review_model.bad_probabilities(review_model.fit(reviews), reviews).collect()} == {chance}
