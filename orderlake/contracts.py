"""What validation and the readers need to know about the seven order tables.

A table has a key, a Spark schema and a list of limits on its values. NOT NULL columns
must be filled. Files and feed messages carry dates as text, so timestamps are read
as strings.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class Limit(NamedTuple):
    """What every value of a column must meet: ">=" or "<=" a number, or "in" a tuple of texts."""

    column: str
    test: str
    bound: float | tuple[str, ...]


class Table(NamedTuple):
    name: str
    key: tuple[str, ...]
    schema: T.StructType
    limits: tuple[Limit, ...] = ()

    def read_schema(self) -> T.StructType:
        """The columns as files and messages deliver them: dates as text, and any value may be missing."""
        types = ((x.name, T.StringType() if x.dataType == T.TimestampType() else x.dataType) for x in self.schema)
        return T.StructType([T.StructField(*x) for x in types])


ORDER_STATUSES = ("delivered", "shipped", "canceled", "unavailable", "created", "approved", "processing", "invoiced")
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")
# The codes of Brazil's 27 federal units.
STATES = ("SP", "RJ", "MG", "RS", "PR", "SC", "BA", "GO", "ES", "PE", "CE", "PA", "MA", "MT",
          "MS", "PB", "RN", "AL", "PI", "SE", "RO", "AM", "TO", "AC", "AP", "RR", "DF")

_SCHEMAS = {
    "orders": """order_id string NOT NULL, customer_id string NOT NULL, order_status string NOT NULL,
        order_purchase_timestamp timestamp NOT NULL, order_approved_at timestamp, order_delivered_carrier_date timestamp,
        order_delivered_customer_date timestamp, order_estimated_delivery_date timestamp NOT NULL""",
    "items": """order_id string NOT NULL, order_item_id int NOT NULL, product_id string NOT NULL, seller_id string NOT NULL,
        shipping_limit_date timestamp, price double NOT NULL, freight_value double NOT NULL""",
    "customers": """customer_id string NOT NULL, customer_unique_id string NOT NULL, customer_zip_code_prefix string NOT NULL,
        customer_city string, customer_state string NOT NULL""",
    "payments": """order_id string NOT NULL, payment_sequential int NOT NULL, payment_type string NOT NULL,
        payment_installments int NOT NULL, payment_value double NOT NULL""",
    "reviews": """review_id string NOT NULL, order_id string NOT NULL, review_score int NOT NULL, review_comment_title string,
        review_comment_message string, review_creation_date timestamp, review_answer_timestamp timestamp""",
    "products": """product_id string NOT NULL, product_category_name string, product_weight_g double,
        product_length_cm double, product_height_cm double, product_width_cm double""",
    "sellers": "seller_id string NOT NULL, seller_zip_code_prefix string NOT NULL, seller_city string, seller_state string NOT NULL",
}

_KEYS = {
    "orders": ("order_id",),
    "items": ("order_id", "order_item_id"),
    "customers": ("customer_id",),
    "payments": ("order_id", "payment_sequential"),
    "reviews": ("review_id",),
    "products": ("product_id",),
    "sellers": ("seller_id",),
}

_LIMITS = {
    "orders": [("order_status", "in", ORDER_STATUSES)],
    "items": [("order_item_id", ">=", 1), ("price", ">=", 0.01), ("price", "<=", 10000.0), ("freight_value", ">=", 0.0)],
    "customers": [("customer_state", "in", STATES)],
    "payments": [
        ("payment_sequential", ">=", 1), ("payment_type", "in", PAYMENT_TYPES),
        ("payment_installments", ">=", 1), ("payment_installments", "<=", 24), ("payment_value", ">=", 0.0),
    ],
    "reviews": [("review_score", ">=", 1), ("review_score", "<=", 5)],
    "products": [(x, ">=", 0.0) for x in ("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")],
}


def parse_schema(columns: str) -> T.StructType:
    """The schema of a column list in SQL, of the types that the tables use; works without a Spark session."""
    types = {"string": T.StringType(), "int": T.IntegerType(), "double": T.DoubleType(), "timestamp": T.TimestampType()}
    words = (x.split() for x in columns.split(","))
    return T.StructType([T.StructField(name, types[kind], not null) for name, kind, *null in words])


CONTRACTS: dict[str, Table] = {
    name: Table(name, _KEYS[name], parse_schema(columns), tuple(Limit(*x) for x in _LIMITS.get(name, ())))
    for name, columns in _SCHEMAS.items()
}

TRANSLATION_SCHEMA = T.StructType([
    T.StructField("product_category_name", T.StringType()),
    T.StructField("product_category_name_english", T.StringType()),
])


def catalog_frame(spark: SparkSession) -> DataFrame:
    """One row for each column of each table, in order, with what it must meet."""
    rows = [
        (table.name, place, x.name, x.dataType.simpleString(), not x.nullable, x.name in table.key,
         [f"{test} {', '.join(bound) if test == 'in' else bound}" for column, test, bound in table.limits if column == x.name])
        for table in CONTRACTS.values() for place, x in enumerate(table.schema, 1)
    ]
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, type string, required boolean, in_key boolean, limits array<string>")
