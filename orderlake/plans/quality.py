"""Data-quality jobs over the source exports: contract validation, profiling and business rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.contracts import CONTRACTS
from orderlake.functions import bands
from orderlake.operators import profiling, references, rules, validation
from orderlake.plans.layers import materialize
from orderlake.sources.exports import read_all_exports, read_export, read_source, read_translation
from orderlake.sources.lake import new_run_dir, shared_dir, table_path, write_table
from orderlake.sources.topics import accept_repeated_keys, parsed_object


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def validate_exports(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Check rows (with details and table sizes) of all seven exports, lazily."""
    return _union([validation.validate_table(read_source(spark, source_dir, name, fmt), contract)
                   for name, contract in CONTRACTS.items()])


def append_validation_log(results: DataFrame, log_dir: str) -> None:
    """Append one JSON line per validated table to the validation log folder."""
    validation.validation_log_lines(results).coalesce(1).write.mode("append").json(log_dir)


def validate_all_tables(spark: SparkSession, source_dir: str, log_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Validate the seven exports against their contracts and log each table's verdict.

    The check rows are checkpointed once (they are a few dozen rows), then
    appended to the log and returned, so the exports are scanned once.
    """
    results = validate_exports(spark, source_dir, fmt)
    return _validate_and_log(spark, results, log_dir, "validation_log")


def _validate_and_log(spark: SparkSession, results: DataFrame, log_dir: str | None, job: str) -> DataFrame:
    shared_dir(spark)  # checkpoint() needs the shared checkpoint folder to be set
    results = results.checkpoint()
    append_validation_log(results, log_dir or f"{new_run_dir(spark, job)}/log")
    return results.select(*validation.RESULT_COLUMNS)


def validation_summary(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Valid or failed per export and the total number of violations."""
    return validation.validation_summary(validate_exports(spark, source_dir, fmt))


def column_profile(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Per-column completeness and numeric statistics of every export column.

    Each export is profiled in one scan; the exact medians of all exports'
    numeric columns are then computed together in one pass.
    """
    exports = {name: read_source(spark, source_dir, name, fmt) for name in CONTRACTS}
    stats = _union([profiling.column_profile(df, name, exact_median=False) for name, df in exports.items()])
    values = _union([profiling.numeric_values(df, name) for name, df in exports.items()])
    return profiling.with_exact_medians(stats, profiling.exact_medians(values))


def least_complete_columns(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """Per export, the k least complete columns."""
    return profiling.least_complete(column_profile(spark, source_dir), k)


def profile_numeric_approx(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Numeric statistics with an approximate median, for tables too large to sort."""
    return _union([profiling.numeric_profile_approx(read_source(spark, source_dir, name, fmt), name)
                   for name in CONTRACTS])


def quality_reports(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Quality report rows of all exports, each with its column profile array.

    The column profiles (a few rows per table) are computed once and written
    to the shared folder, then joined to the per-table sizes.
    """
    profiles = materialize(spark, column_profile(spark, source_dir, fmt), "quality_profiles")
    sizes = _union([profiling.table_size(read_source(spark, source_dir, name, fmt), name) for name in CONTRACTS])
    return profiling.quality_reports(sizes, profiles)


def store_profiles(reports: DataFrame, store_dir: str) -> None:
    """Replace each table's stored profile with this one; other tables' profiles stay."""
    (reports.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("table_name").json(store_dir))


_PROFILE = ("row_count long, column_count int, full_duplicate_rows long, full_duplicate_pct double, "
            "unique_rows long, overall_score double, table_name string")


def read_profiles(spark: SparkSession, store_dir: str) -> DataFrame:
    """Stored profiles in table-name order."""
    return spark.read.schema(_PROFILE).json(store_dir).orderBy("table_name")


def quality_report(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Profile each export, store the latest profile per table and read the stored profiles back."""
    store = store_dir or f"{new_run_dir(spark, 'quality_profiles')}/profiles"
    store_profiles(quality_reports(spark, source_dir), store)
    stored = read_profiles(spark, store)
    return stored.select(
        "table_name",
        F.col("row_count").cast("long"), F.col("column_count").cast("int"),
        F.col("full_duplicate_rows").cast("long"), F.col("full_duplicate_pct").cast("double"),
        F.col("unique_rows").cast("long"), F.col("overall_score").cast("double"))


def quality_tab(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per export: quality score and band with its contract error and warning counts."""
    reports = quality_reports(spark, source_dir).select("table_name", "overall_score")
    checks = validate_exports(spark, source_dir).groupBy("table_name").agg(
        F.count_if(F.col("severity") == "ERROR").alias("errors"),
        F.count_if(F.col("severity") == "WARNING").alias("warnings"))
    return reports.join(checks, "table_name", "left").select(
        "table_name", "overall_score", bands.quality_level(F.col("overall_score")).alias("score_level"),
        F.coalesce("errors", F.lit(0)).cast("long").alias("errors"),
        F.coalesce("warnings", F.lit(0)).cast("long").alias("warnings"))


_LOG_ENTRY = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("is_valid", T.BooleanType()),
    T.StructField("violations", T.ArrayType(T.StructType([
        T.StructField("check", T.StringType()),
        T.StructField("details", T.StringType()),
        T.StructField("affected_rows", T.LongType()),
        T.StructField("severity", T.StringType()),
    ]))),
])


def recent_violations(spark: SparkSession, source_dir: str, last: int = 20) -> DataFrame:
    """Violations of failed runs among the last ``last`` validation-log lines."""
    log = spark.read.parquet(f"{source_dir.rstrip('/')}/check_log.parquet")
    return recent_log_violations(log, last)


def recent_log_violations(log: DataFrame, last: int = 20) -> DataFrame:
    """From (line_no, line) log rows: the violations of failed runs in the last lines.

    Blank or broken lines count toward ``last`` but yield nothing; only a JSON
    object whose is_valid is the boolean false yields rows.
    """
    accept_repeated_keys(log.sparkSession)
    tail = log.orderBy(F.desc("line_no")).limit(last)
    v = parsed_object(F.col("line"))
    flag = F.try_variant_get(v, "$.is_valid", "variant")
    parsed = tail.select(
        "line_no", F.from_json("line", _LOG_ENTRY).alias("e"),
        F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False)).alias("_object"),
        F.schema_of_variant(flag).alias("_flag_type"),
        F.try_variant_get(flag, "$", "boolean").alias("_flag"))
    failed = parsed.where(F.col("_object") & (F.col("_flag_type") == "BOOLEAN") & ~F.col("_flag"))
    return (failed.select("line_no", F.col("e.table_name").alias("table_name"),
                          F.explode(F.col("e.violations")).alias("x"))
            .select("line_no", "table_name", F.col("x.check").alias("check"), F.col("x.details").alias("details"),
                    F.col("x.affected_rows").alias("affected_rows"), F.col("x.severity").alias("severity")))


def _exports(spark, source_dir, *names):
    return [read_export(spark, source_dir, n) for n in names]


def rule_order_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order date rules: delivery after purchase; delivery dates only on delivered orders."""
    return rules.order_dates(*_exports(spark, source_dir, "orders"))


def rule_strictly_positive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment values and product weights are strictly positive."""
    return rules.strictly_positive(*_exports(spark, source_dir, "payments", "products"))


def rule_item_sequence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order line numbers run 1..n within each order."""
    return rules.item_sequence(*_exports(spark, source_dir, "items"))


def rule_payment_reconciliation(spark: SparkSession, source_dir: str, tolerance: float = 0.01) -> DataFrame:
    """Paid total matches price plus freight per order within ``tolerance``."""
    return rules.payment_reconciliation(*_exports(spark, source_dir, "payments", "items"), tolerance)


def unreconciled_orders(spark: SparkSession, source_dir: str, tolerance: float = 0.01) -> DataFrame:
    """Orders whose payments differ from price plus freight, with both amounts."""
    return rules.unreconciled_orders(*_exports(spark, source_dir, "payments", "items"), tolerance)


def rule_review_after_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews are created on or after their order's delivery day."""
    return rules.review_after_delivery(*_exports(spark, source_dir, "reviews", "orders"))


def broken_references(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Check every reference between the exports; rows that point to nothing go to the quarantine table."""
    tables = read_all_exports(spark, source_dir) | {"category_names": read_translation(spark, source_dir)}
    counts, lost = references.check_references(tables)
    write_table(lost, lake_dir or new_run_dir(spark, "broken_references"), "quarantine", "broken_references", mode="append")
    return counts


def csv_export_ingest(spark: SparkSession, csv_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Load the seven exports from CSV into typed tables; report what each column delivered.

    Columns are found by name, whatever their order. Each loaded table is validated
    against its contract, and the verdicts are logged beside the tables.
    """
    lake = lake_dir or new_run_dir(spark, "csv_export_ingest")
    loaded = {}
    for name in CONTRACTS:
        write_table(read_source(spark, csv_dir, name, "csv"), lake, "exports", name)
        loaded[name] = spark.read.parquet(table_path(lake, "exports", name))
    verdicts = _union([validation.validate_table(loaded[name], contract) for name, contract in CONTRACTS.items()])
    append_validation_log(verdicts, f"{lake}/validation_log")
    return _union([profiling.delivered_columns(loaded[name], contract) for name, contract in CONTRACTS.items()])
