"""Intermediate tables that outlive the executors which made them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlake.sources.lake import shared_dir


def checkpointed(rows: DataFrame) -> DataFrame:
    """The rows, written once to the shared folder that the session names in spark.checkpoint.dir."""
    context = rows.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(rows.sparkSession))
    return rows.checkpoint()
