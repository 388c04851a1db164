"""The bronze / silver / gold Parquet lake and the shared working folder.

Lake tables are Parquet directories under a root URI. Jobs that must write a
table (layer builds, logs, stream sinks) take that root as an argument; when
it is not given they use a fresh run folder under the cluster's shared
checkpoint folder, read from the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none, the SparkContext's checkpoint folder is used;
    failing that, and only in local mode, a fresh local folder is created and
    registered as the checkpoint folder. A cluster without a shared folder is
    an error, since a machine-local folder would not survive a lost executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running lake jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderlake-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/orderlake/{job}-{uuid.uuid4().hex[:12]}"


def table_path(lake_dir: str, layer: str, table: str) -> str:
    return f"{lake_dir.rstrip('/')}/{layer}/{table}"


def write_table(df: DataFrame, lake_dir: str, layer: str, table: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` as lake table ``layer/table``; returns its path.

    By default an existing table is an error rather than replaced, so a job
    never deletes data it did not write in the same run.
    """
    path = table_path(lake_dir, layer, table)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_table(spark: SparkSession, lake_dir: str, layer: str, table: str,
               schema: T.StructType | None = None, parts: str = "") -> DataFrame | None:
    """Batch-read a lake table; None when it does not exist yet or has no files.

    ``parts`` is a pattern of partition folders, such as ``day=*/state=new``, where only some are wanted.

    Reading through Spark honours a streaming sink's commit log, so files of
    an unfinished micro-batch are never seen.
    """
    path = table_path(lake_dir, layer, table)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        return reader.option("basePath", path).parquet(f"{path}/{parts}") if parts else reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise

