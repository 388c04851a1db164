"""Quality profiling: completeness, duplicate rows, numeric statistics and a score.

Per table, the column statistics are one wide aggregate (a single scan) whose
buffers are all of bounded size, and the duplicate count is one grouping by
all columns. Exact medians come from ``exact_medians``, which ranks only one
bucket of distinct values per column; ``numeric_profile_approx`` offers
``percentile_approx`` alone, one pass and no ranking, for the largest tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.contracts import Table
from orderlake.functions.numeric import EXACT_BELOW, round_count_ratio, round_count_ratio_sql, round_ratio_sql

_NUMERIC = (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType)
APPROX_ACCURACY = 10_000  # rank error at most count / 10000


def _is_numeric(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, _NUMERIC)


def _value(df: DataFrame, name: str) -> Column:
    """The column with NaN read as null."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(c), c)
    return c


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


MEDIAN_BUCKETS = 256


def numeric_values(df: DataFrame, table_name: str) -> DataFrame:
    """Long form ``table_name, column_name, v`` of every non-null, non-NaN numeric value."""
    numeric = [c for c in df.columns if _is_numeric(df, c)]
    if not numeric:
        return df.sparkSession.createDataFrame([], "table_name string, column_name string, v double")
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), _value(df, c).cast("double").alias("v"))
                        for c in numeric])
    return (df.select(F.explode(entries).alias("e"))
            .select(F.lit(table_name).alias("table_name"), "e.column_name", "e.v")
            .where(F.col("v").isNotNull()))


def exact_medians(values: DataFrame, buckets: int = MEDIAN_BUCKETS) -> DataFrame:
    """Exact median (mean of the two middle values for an even count) per (table_name, column_name).

    ``values`` is the long form of ``numeric_values``, possibly of many tables.
    No task ever holds a whole column: values are first reduced to distinct
    values with counts (a repeated value, however hot, becomes one row), the
    distinct values are split into ``buckets`` ranges at approximate quantile
    cut points, per-bucket counts (a few hundred rows per column) locate the
    bucket holding the middle rank, and only that bucket's distinct values are
    ranked.
    """
    key = ["table_name", "column_name"]
    freq = values.groupBy(*key, "v").agg(F.count(F.lit(1)).alias("c"))
    cuts = [i / buckets for i in range(1, buckets)]
    stats = freq.groupBy(*key).agg(
        F.sum("c").alias("n"), F.percentile_approx("v", cuts, APPROX_ACCURACY).alias("cuts"))
    # one row per column: a size-bounded broadcast
    bucketed = (freq.join(F.broadcast(stats), key)
                .withColumn("b", F.size(F.filter("cuts", lambda cut: cut < F.col("v"))))
                .withColumn("k1", F.floor((F.col("n") + 1) / 2))
                .withColumn("k2", F.floor((F.col("n") + 2) / 2))
                .drop("cuts"))
    before = Window.partitionBy(*key).orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (bucketed.groupBy(*key, "b", "k1", "k2").agg(F.sum("c").alias("bc"))
              .withColumn("before", F.coalesce(F.sum("bc").over(before), F.lit(0))))
    covering = blocks.where((F.col("before") < F.col("k2")) & (F.col("before") + F.col("bc") >= F.col("k1")))
    inside = bucketed.join(F.broadcast(covering.select(*key, "b", "before")), [*key, "b"])
    running = Window.partitionBy(*key, "b").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = inside.withColumn("upto", F.col("before") + F.sum("c").over(running))
    ranked = ranked.withColumn("start", F.col("upto") - F.col("c") + 1)
    hit1 = (F.col("start") <= F.col("k1")) & (F.col("k1") <= F.col("upto"))
    hit2 = (F.col("start") <= F.col("k2")) & (F.col("k2") <= F.col("upto"))
    picks = ranked.groupBy(*key).agg(F.min(F.when(hit1, F.col("v"))).alias("v1"),
                                     F.min(F.when(hit2, F.col("v"))).alias("v2"))
    return picks.select(*key, ((F.col("v1") + F.col("v2")) / 2).alias("median"))


def with_exact_medians(profile: DataFrame, medians: DataFrame) -> DataFrame:
    """Replace the median of profile rows by the exact median rounded to 2 decimals.

    Both sides have one row per column, so the join is small.
    """
    exact = medians.select("table_name", "column_name",
                           F.round(F.round(F.col("median"), 9), 2).alias("_exact_median"))
    return (profile.join(F.broadcast(exact), ["table_name", "column_name"], "left")
            .withColumn("median", F.when(F.col("median").isNotNull(), F.col("_exact_median")))
            .select(*profile.columns))


def column_profile(df: DataFrame, table_name: str, exact_median: bool = True) -> DataFrame:
    """One row per column: completeness and, for numeric columns, R2 statistics.

    All statistics of a table come from one aggregate (one scan). The
    expressions are written as SQL text so that a wide table costs one parse
    per expression. Means are exact (sums in billionths) unless a value is too
    large for that; min, max and std
    round the double. The median is exact (``exact_medians``, rounded to 2
    decimals), or with ``exact_median=False`` the unrounded
    ``percentile_approx`` value.
    """
    aggs = ["count(1) AS _rows"]
    for name in df.columns:
        c = _quote(name)
        floating = isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType))
        v = f"(CASE WHEN NOT isnan({c}) THEN {c} END)" if floating else c
        aggs.append(f"count({v}) AS {_quote(name + '__n')}")
        if _is_numeric(df, name):
            aggs += [
                f"sum(CASE WHEN abs(CAST({v} AS DOUBLE)) < {EXACT_BELOW} THEN CAST(CAST({v} AS DECIMAL(38,9)) * 1000000000 AS DECIMAL(38,0)) END)"
                f" AS {_quote(name + '__sum')}",
                f"CASE WHEN max(abs(CAST({v} AS DOUBLE))) >= {EXACT_BELOW} THEN avg({v}) END AS {_quote(name + '__large')}",
                f"CAST(percentile_approx({v}, 0.5, {APPROX_ACCURACY}) AS DOUBLE) AS {_quote(name + '__med')}",
                f"stddev_samp({v}) AS {_quote(name + '__std')}",
                f"CAST(min({v}) AS DOUBLE) AS {_quote(name + '__min')}",
                f"CAST(max({v}) AS DOUBLE) AS {_quote(name + '__max')}",
                f"count_if({v} < 0) AS {_quote(name + '__neg')}",
                f"count_if({v} = 0) AS {_quote(name + '__zero')}",
            ]
    wide = df.agg(*[F.expr(a) for a in aggs])
    entries = []
    for pos, name in enumerate(df.columns, 1):
        n = _quote(name + "__n")
        nulls = f"(_rows - {n})"

        def stat(suffix: str, template: str, sql_type: str) -> str:
            if not _is_numeric(df, name):
                return f"CAST(NULL AS {sql_type})"
            return f"CAST(CASE WHEN {n} > 0 THEN {template.replace('@', _quote(name + '__' + suffix))} END AS {sql_type})"

        entries.append(
            "named_struct("
            f"'column_name', {_sql_literal(name)}, 'position', {pos}, "
            f"'null_count', CAST({nulls} AS BIGINT), "
            f"'null_pct', {round_count_ratio_sql(nulls + ' * 100', '_rows', 2)}, "
            f"'completeness_pct', {round_count_ratio_sql(n + ' * 100', '_rows', 2)}, "
            f"'mean', coalesce({stat('large', 'round(@, 2)', 'DOUBLE')}, "
            f"{stat('sum', round_ratio_sql('@', n + ' * 1000000000', 2), 'DOUBLE')}), "
            f"'median', {stat('med', '@', 'DOUBLE')}, "
            f"'std', {stat('std', 'round(@, 2)', 'DOUBLE')}, "
            f"'min', {stat('min', 'round(@, 2)', 'DOUBLE')}, "
            f"'max', {stat('max', 'round(@, 2)', 'DOUBLE')}, "
            f"'negative_count', {stat('neg', '@', 'BIGINT')}, "
            f"'zero_count', {stat('zero', '@', 'BIGINT')})")
    rows = wide.selectExpr(f"{_sql_literal(table_name)} AS table_name", f"inline(array({', '.join(entries)}))")
    if not exact_median:
        return rows
    return with_exact_medians(rows, exact_medians(numeric_values(df, table_name)))


def duplicate_profile(df: DataFrame) -> DataFrame:
    """row_count and rows beyond the first per identical row (nulls equal each other)."""
    grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return grouped.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("row_count"),
                       F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("full_duplicate_rows"))


def table_size(df: DataFrame, table_name: str) -> DataFrame:
    """One row: table_name, row_count, column_count and full_duplicate_rows."""
    return duplicate_profile(df).select(F.lit(table_name).alias("table_name"), "row_count",
                                        F.lit(len(df.columns)).alias("column_count"), "full_duplicate_rows")


def quality_reports(sizes: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per table: size, duplicates and the overall score, plus its column profile as an array.

    ``sizes`` has one row per table (see ``table_size``), ``profiles`` one row
    per column (see ``column_profile``); both are small, so the join is cheap.
    overall_score = mean of the rounded completeness values minus the
    duplicate percentage, clamped to 0..100, rounded to 2 decimals.
    """
    entry = F.struct(*[c for c in profiles.columns if c != "table_name"])
    per_table = profiles.groupBy("table_name").agg(
        F.sum(F.round(F.col("completeness_pct") * 100).cast("long")).alias("_csum"),
        F.sort_array(F.collect_list(entry)).alias("columns"))
    rows, dups, n_cols = F.col("row_count"), F.col("full_duplicate_rows"), F.col("column_count")
    dup_pct = round_count_ratio(dups * 100, rows, 2)
    dup_hundredths = F.round(dup_pct * 100).cast("long")
    raw = round_count_ratio(F.col("_csum") - n_cols * dup_hundredths, n_cols * 100, 2)
    score = F.when(rows > 0, F.least(F.greatest(raw, F.lit(0.0)), F.lit(100.0)))
    return sizes.join(per_table, "table_name", "left").select(
        "table_name", rows, n_cols, dups,
        dup_pct.alias("full_duplicate_pct"),
        (rows - dups).alias("unique_rows"),
        score.alias("overall_score"),
        "columns",
    )


def quality_report(df: DataFrame, table_name: str) -> DataFrame:
    """The quality report row of one table."""
    return quality_reports(table_size(df, table_name), column_profile(df, table_name))


def least_complete(profile: DataFrame, k: int = 3) -> DataFrame:
    """Per table, the k columns with the lowest completeness; ties by position."""
    w = Window.partitionBy("table_name").orderBy(F.asc("completeness_pct"), F.asc("position"))
    return (profile.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("table_name", "rank", "column_name", "completeness_pct"))


def numeric_profile_approx(df: DataFrame, table_name: str) -> DataFrame:
    """Numeric statistics with an approximate median; columns without values are left out."""
    numeric = [c for c in df.columns if _is_numeric(df, c)]
    prof = column_profile(df.select(*numeric), table_name, exact_median=False) if numeric else None
    if prof is None:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, mean double, approx_median double, std double, "
                "min double, max double, negative_count bigint, zero_count bigint")
    return (prof.where(F.col("min").isNotNull())
            .select("table_name", "column_name", "mean", F.col("median").alias("approx_median"), "std",
                    "min", "max", "negative_count", "zero_count"))


def delivered_columns(df: DataFrame, contract: Table) -> DataFrame:
    """One row for each column of the table or its contract: whether it is declared and present, and what it holds.

    non_null leaves out NaN, distinct_values compares text exactly, and characters adds
    up the length of all text values; all three are null for an absent column. Values
    are counted column by column in one grouping.
    """
    declared = contract.read_schema()
    numeric = [x.name for x in [*declared, *df.schema] if not isinstance(x.dataType, T.StringType)]
    names = [*declared.names, *(x for x in df.columns if x not in declared.names)]
    listed = df.sparkSession.createDataFrame(
        [(contract.name, x, x in declared.names, x in df.columns, x in numeric) for x in names],
        "table_name string, column_name string, declared boolean, present boolean, _numeric boolean")

    def text(field: T.StructField) -> Column:
        c = F.col(_quote(field.name))
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c + 0.0)  # -0.0 equals 0.0
        return F.struct(F.lit(field.name).alias("column_name"), c.cast("string").alias("value"))

    values = df.select(F.inline(F.array(*map(text, df.schema)))).where(F.col("value").isNotNull())
    counts = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")).groupBy("column_name").agg(
        F.sum("n").alias("non_null"), F.count(F.lit(1)).alias("distinct_values"), F.sum(F.length("value") * F.col("n")).alias("characters"))
    figure = lambda x: F.when(F.col("present"), F.coalesce(x, F.lit(0))).alias(x)
    return listed.join(F.broadcast(counts), "column_name", "left").select(
        "table_name", "column_name", "declared", "present", figure("non_null"), figure("distinct_values"),
        F.when(~F.col("_numeric"), figure("characters")).alias("characters"))
