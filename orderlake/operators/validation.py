"""Contract validation: every declared rule of a table as one result row.

The table is first grouped by all of its columns (map-side combined, so repeated
rows shrink early); null counts and values beyond a limit are weighted sums over
those groups, and duplicate rows are the groups' surplus. The primary-key surplus
and examples of invalid values are further, smaller aggregations over the groups. Result rows are
``table_name, check, severity, affected_rows, details`` with severity ERROR,
WARNING or PASSED; passing warning checks emit nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.contracts import Limit, Table

RESULT_COLUMNS = ("table_name", "check", "severity", "affected_rows")
EXAMPLES = 5
# The name of each limit's check.
LIMIT_CHECKS = {">=": "min_value", "<=": "max_value", "in": "allowed_values"}


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _lit(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _missing_sql(df: DataFrame, name: str) -> str:
    """Null, or NaN for floating columns."""
    c = _quote(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return f"({c} IS NULL OR isnan({c}))"
    return f"({c} IS NULL)"


def _beyond(df: DataFrame, limit: Limit) -> str:
    """SQL for a value that is there and breaks the limit."""
    bound = f"({', '.join(map(_lit, limit.bound))})" if limit.test == "in" else repr(limit.bound)
    return f"NOT {_missing_sql(df, limit.column)} AND NOT {_quote(limit.column)} {limit.test} {bound}"


def _limit_row(limit: Limit) -> str:
    check = f"{LIMIT_CHECKS[limit.test]}_{limit.column}"
    n = _quote(check)
    if limit.test == "in":
        details = f"format_string({_lit(limit.column + ': %d invalid values, e.g. [%s]')}, {n}, {_quote('examples__' + limit.column)})"
    else:
        side = "below minimum" if limit.test == ">=" else "above maximum"
        details = f"format_string({_lit(f'{limit.column}: %d values {side} {limit.bound}')}, {n})"
    return _row(check, _error_or_pass(n), n, details)


def _examples(grouped: DataFrame, name: str, allowed: tuple[str, ...]) -> Column:
    """Up to five smallest distinct invalid values, as a scalar array (a bounded top-k)."""
    c = F.col(name)
    invalid = (grouped.where(c.isNotNull() & ~c.isin(*allowed)).select(c.cast("string").alias("v"))
               .distinct().orderBy("v").limit(EXAMPLES))
    return invalid.agg(F.sort_array(F.collect_list("v"))).scalar()


def _row(check: str, severity: str, affected: str, details: str) -> str:
    return (f"named_struct('check', {_lit(check)}, 'severity', {severity}, "
            f"'affected_rows', CAST({affected} AS BIGINT), 'details', {details})")


def _error_or_pass(count: str) -> str:
    return f"(CASE WHEN {count} > 0 THEN 'ERROR' ELSE 'PASSED' END)"


def validate_table(df: DataFrame, contract: Table, ignore: tuple[str, ...] = ()) -> DataFrame:
    """Check ``df`` against ``contract``; columns in ``ignore`` take part in no check.

    Expressions are written as SQL text, one parse each, so a wide contract
    stays cheap to plan.
    """
    df = df.drop(*ignore)
    present = [c for c in contract.schema if c.name in df.columns]
    limits = [x for x in contract.limits if x.column in df.columns]
    grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))

    def weighted(cond: str, alias: str) -> str:
        return f"coalesce(sum(CASE WHEN {cond} THEN _n END), 0) AS {_quote(alias)}"

    aggs = ["coalesce(sum(_n), 0) AS _rows", "coalesce(sum(_n - 1), 0) AS _dups"]
    aggs += [weighted(_missing_sql(df, col.name), f"null__{col.name}") for col in present]
    aggs += [weighted(_beyond(df, x), f"{LIMIT_CHECKS[x.test]}_{x.column}") for x in limits]
    counts = grouped.agg(*[F.expr(a) for a in aggs])

    extras = {f"examples__{x.column}": F.array_join(_examples(grouped, x.column, x.bound), ", ") for x in limits if x.test == "in"}
    pk = [c for c in contract.key if c in df.columns]
    if pk:
        extras["_pk_dups"] = (grouped.groupBy(*pk).agg(F.sum("_n").alias("_k"))
                              .agg(F.coalesce(F.sum(F.col("_k") - 1), F.lit(0)).cast("long")).scalar())
    if extras:
        counts = counts.withColumns(extras)

    missing_required = [c.name for c in contract.schema if not c.nullable and c.name not in df.columns]
    out = [_row("required_columns", _lit("ERROR" if missing_required else "PASSED"),
                "_rows" if missing_required else "0",
                _lit(f"missing required columns: {missing_required}" if missing_required else ""))]
    for col in present:
        nulls = _quote(f"null__{col.name}")
        if not col.nullable:
            out.append(_row(f"null_check_{col.name}", _error_or_pass(nulls), nulls,
                            f"format_string({_lit(col.name + ': %d null values in a NOT NULL column')}, {nulls})"))
        else:
            # a warning only when more than 80 % of the rows are null
            out.append(f"CASE WHEN {nulls} * 5 > _rows * 4 THEN " + _row(
                f"high_null_{col.name}", "'WARNING'", nulls,
                f"format_string({_lit(col.name + ': %d of %d values are null')}, {nulls}, _rows)") + " END")
    out += map(_limit_row, limits)
    if pk:
        out.append(_row("primary_key_uniqueness", _error_or_pass("_pk_dups"), "_pk_dups",
                        f"format_string({_lit(f'primary key {pk}: %d rows repeat a key')}, _pk_dups)"))
    out.append("CASE WHEN _dups > 0 THEN " + _row(
        "duplicate_rows", "'WARNING'", "_dups", "format_string('%d rows repeat an earlier row', _dups)") + " END")

    checks = counts.selectExpr("_rows", f"explode(array({', '.join(out)})) AS r").where("r IS NOT NULL")
    return checks.selectExpr(f"{_lit(contract.name)} AS table_name", "r.check", "r.severity",
                             "r.affected_rows", "r.details", "CAST(_rows AS BIGINT) AS total_rows")


def validation_log_lines(results: DataFrame) -> DataFrame:
    """One log record per table: verdict, violations, warnings and passed checks.

    The checks per table are bounded by its contract, so collecting them per
    table is bounded too.
    """
    entry = F.struct("check", "details", "affected_rows", "severity")
    per_table = results.groupBy("table_name").agg(
        F.filter(F.collect_list(entry), lambda e: e["severity"] == "ERROR").alias("violations"),
        F.filter(F.collect_list(entry), lambda e: e["severity"] == "WARNING").alias("warnings"),
        F.collect_list(F.when(F.col("severity") == "PASSED", F.col("check"))).alias("passed_checks"),
        F.max("total_rows").alias("total_rows"),
    )
    return (per_table
            .select("table_name",
                    F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("timestamp"),
                    "total_rows",
                    (F.size("violations") == 0).alias("is_valid"),
                    "violations", "warnings", "passed_checks"))


def validation_summary(results: DataFrame) -> DataFrame:
    """Per table: valid or failed, violation and warning counts; plus an ALL row with the totals."""
    per = results.groupBy("table_name").agg(
        F.count_if(F.col("severity") == "ERROR").alias("violations"),
        F.count_if(F.col("severity") == "WARNING").alias("warnings"),
        F.count_if(F.col("severity") == "PASSED").alias("passed"),
    ).withColumn("status", F.when(F.col("violations") == 0, "PASSED").otherwise("FAILED"))
    total = per.agg(F.lit("ALL").alias("table_name"), F.sum("violations").alias("violations"),
                    F.sum("warnings").alias("warnings"), F.sum("passed").alias("passed"),
                    F.when(F.sum("violations") == 0, "PASSED").otherwise("FAILED").alias("status"))
    return per.unionByName(total)
