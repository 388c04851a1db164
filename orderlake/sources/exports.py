"""Batch readers for the seven source exports and the category translation list.

Columns are found by name. Declared ones get their type, zip codes and dates stay
text, and columns that no contract declares come along. Parquet, CSV and JSON-lines exports
are supported; paths may be any Hadoop-compatible URI.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.contracts import CONTRACTS, TRANSLATION_SCHEMA

# Contract name -> file stem of its export.
EXPORT_STEMS = {name: f"shop_{name}" for name in CONTRACTS}
TRANSLATION_STEM = "category_names"


def export_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{EXPORT_STEMS[name]}.{fmt}"


def read_source(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Export ``name`` with the columns that its file has, in the file's order.

    A value that doesn't fit its declared type becomes null.
    """
    path = export_path(source_dir, name, fmt)
    rows = read_csv(spark, path) if fmt == "csv" else spark.read.format(fmt).load(path)
    return _typed(rows, CONTRACTS[name].read_schema())


def _typed(rows: DataFrame, schema: T.StructType) -> DataFrame:
    types = {x.name: x.dataType for x in schema}
    return rows.select(*(
        F.col(f"`{x.name}`").try_cast(types[x.name]).alias(x.name)
        if types.get(x.name, x.dataType) != x.dataType else F.col(f"`{x.name}`") for x in rows.schema))


def _conformed(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """Exactly the declared columns; those that the file lacks are null."""
    return rows.select(*(
        F.col(x.name) if x.name in rows.columns else F.lit(None).cast(x.dataType).alias(x.name) for x in schema))


def read_export(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Export ``name`` (orders, items, ...) with its declared columns."""
    return _conformed(read_source(spark, source_dir, name, fmt), CONTRACTS[name].read_schema())


def read_csv(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """Header CSV with quoted multi-line fields; all columns are text unless ``infer``.

    Leading and trailing spaces inside fields are kept: review text carries them. An
    empty field is null, one of two quotes is empty text.
    """
    reader = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
              # The reader takes empty text for null as well unless null has a mark of its own. No text holds this one.
              .option("nullValue", "\uffff").option("emptyValue", "")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    return reader.option("inferSchema", infer).csv(path)


def read_translation(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    path = f"{source_dir.rstrip('/')}/{TRANSLATION_STEM}.{fmt}"
    rows = read_csv(spark, path) if fmt == "csv" else spark.read.format(fmt).load(path)
    return _conformed(_typed(rows, TRANSLATION_SCHEMA), TRANSLATION_SCHEMA)


def read_all_exports(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    return {name: read_export(spark, source_dir, name, fmt) for name in CONTRACTS}
