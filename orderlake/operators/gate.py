"""The ingest gate: rows lacking a required field are set aside as dead letters.

The gate's field lists are separate from the contracts on purpose: the gate
protects the pipeline's joins and keys, the contracts describe the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Required fields of the ingest gate, per table.
REQUIRED_FIELDS: dict[str, tuple[str, ...]] = {
    "orders": ("order_id", "customer_id", "order_status"),
    "items": ("order_id", "product_id", "seller_id", "price"),
    "customers": ("customer_id", "customer_unique_id"),
    "payments": ("order_id", "payment_type", "payment_value"),
    "reviews": ("order_id", "review_score"),
    "products": ("product_id", "product_category_name"),
    "sellers": ("seller_id",),
}

DEAD_REASON_MISSING = "missing_required_fields"
DEAD_REASON_MALFORMED = "malformed_json"


def passes_gate(df: DataFrame, fields: Sequence[str]) -> Column:
    """True when every field exists and is neither null nor NaN; an absent field rejects all rows."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    cond = F.lit(True)
    for name in fields:
        if name not in types:
            return F.lit(False)
        c = F.col(name)
        ok = c.isNotNull()
        if isinstance(types[name], (T.DoubleType, T.FloatType)):
            ok = ok & ~F.isnan(c)
        cond = cond & ok
    return cond


def gate(df: DataFrame, table: str) -> DataFrame:
    """Rows of ``table`` that pass its required-field gate."""
    return df.filter(passes_gate(df, REQUIRED_FIELDS[table]))


def rejects(df: DataFrame, table: str) -> DataFrame:
    """Rows of ``table`` that fail the gate."""
    return df.filter(~passes_gate(df, REQUIRED_FIELDS[table]))
