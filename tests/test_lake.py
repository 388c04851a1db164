"""Reading lake tables that are absent, empty or wrongly asked for."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import types as T

from orderlake.sources.lake import read_table, write_table


def test_only_an_absent_table_counts_as_none(spark, tmp_path):
    lake = str(tmp_path)
    assert read_table(spark, lake, "gold", "orders") is None
    (tmp_path / "gold" / "empty").mkdir(parents=True)
    assert read_table(spark, lake, "gold", "empty") is None
    write_table(spark.range(3), lake, "gold", "orders")
    assert read_table(spark, lake, "gold", "orders").count() == 3
    unreadable = T.StructType([T.StructField("id", T.LongType()), T.StructField("ID", T.LongType())])
    with pytest.raises(AnalysisException):
        read_table(spark, lake, "gold", "orders", unreadable)
