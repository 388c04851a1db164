"""Requests to be forgotten: which rows belong to a person, and the tables without them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERSON, CUSTOMER, ORDER = "customer_unique_id", "customer_id", "order_id"


def _values(tables: dict[str, DataFrame], wanted: str, by: DataFrame) -> DataFrame:
    """Distinct values of a column on rows, of any table, that share a value with ``by``."""
    key = by.columns[0]
    # Stored, as every table is compared with it.
    found = [x.join(by, key, "left_semi").select(wanted) for x in tables.values() if {key, wanted} <= set(x.columns)]
    return reduce(DataFrame.unionByName, found).where(F.col(wanted).isNotNull()).distinct().checkpoint()


def without_persons(tables: dict[str, DataFrame], requests: DataFrame) -> dict[str, DataFrame]:
    """Each table without the rows of the requested persons; kept rows are unchanged.

    requests holds customer_unique_id. A person's customer_ids may stand in any table,
    and so may the orders placed under them. A row goes if it names the person, one of
    these customer_ids or one of these orders. Ids compare exactly; a null names nobody.
    Needs a checkpoint folder.
    """
    persons = requests.select(PERSON).where(F.col(PERSON).isNotNull()).distinct().checkpoint()
    customers = _values(tables, CUSTOMER, persons)
    gone = (persons, customers, _values(tables, ORDER, customers))
    return {name: _without(table, gone) for name, table in tables.items()}


def _without(rows: DataFrame, gone: tuple[DataFrame, DataFrame, DataFrame]) -> DataFrame:
    """Rows that name none of the persons, customer_ids and orders that go.

    An order goes with each of its customer_ids, and a customer_id with each of its
    persons. So a row that names both needs only the later one looked up.
    """
    persons, customers, orders = (ids if ids.columns[0] in rows.columns else None for ids in gone)
    there = lambda ids: F.col(ids.columns[0]).isNotNull() if ids else F.lit(False)
    without = lambda part, ids: part.join(ids, ids.columns, "left_anti").select(rows.columns) if ids else part
    if customers is None:
        return without(without(rows, persons), orders)
    named = rows.where(there(customers))
    unnamed = without(without(rows.where(~there(customers)), persons), orders)
    if orders is None:
        return without(named, customers).unionByName(unnamed)
    placed, unplaced = named.where(there(orders)), named.where(~there(orders))
    return without(placed, orders).unionByName(without(unplaced, customers)).unionByName(unnamed)
