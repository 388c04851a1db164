"""Delivery KPIs over the delivery mart.

All aggregates are single-pass hash aggregates with map-side partial
aggregation, so a state holding a large share of orders costs no more than
any other. Global bounds (trend midpoint, histogram edges) come from a
one-row aggregate used as a scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import bands
from orderlake.functions.dates import day_start, utc_date
from orderlake.functions.numeric import cents, round_count_ratio, round_ratio
from orderlake.operators.marts import PURCHASE_MONTH


_WIDE = "decimal(38,0)"


def date_range(df: DataFrame, column: str, date_start: str | None = None, date_end: str | None = None) -> DataFrame:
    """Keep rows whose ``column`` lies from date_start 00:00 to date_end 00:00, inclusive.

    Each bound applies only when given; with a bound, null dates are dropped.
    The rest of the end day is excluded, as the views define the range. A
    frame without ``column`` (a mart that has no date) is returned unchanged.
    When the frame is a month-partitioned delivery mart, the same range is also
    applied to its ``purchase_month`` partition column, so whole months outside
    the range are pruned before any file is read.
    """
    if column not in df.columns:
        return df
    partitioned = column == "order_purchase_timestamp" and PURCHASE_MONTH in df.columns
    if date_start is not None:
        df = df.filter(F.col(column) >= day_start(date_start))
        if partitioned:
            df = df.filter(F.col(PURCHASE_MONTH) >= F.lit(date_start[:7]))
    if date_end is not None:
        df = df.filter(F.col(column) <= day_start(date_end))
        if partitioned:
            df = df.filter(F.col(PURCHASE_MONTH) <= F.lit(date_end[:7]))
    return df


def state_filter(df: DataFrame, state: str | None = None) -> DataFrame:
    """Keep one exact customer_state, or everything."""
    return df if state is None else df.filter(F.col("customer_state") == F.lit(state))


def delivery_overview(mart: DataFrame) -> DataFrame:
    """Totals, late count and share, mean delivery days and mean positive delay (1 dp)."""
    delay = F.col("delay_days")
    agg = mart.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("is_late")).alias("late_orders"),
        F.sum(cents(F.col("delivery_days"))).alias("_dsum"),
        F.count("delivery_days").alias("_dn"),
        F.sum(F.when(delay > 0, cents(delay))).alias("_psum"),
        F.count_if(delay > 0).alias("_pn"),
    )
    total, late = F.col("total_orders"), F.col("late_orders")
    return agg.select(
        total,
        late,
        (total - late).alias("on_time_orders"),
        round_count_ratio(late * 100, total, 1).alias("late_pct"),
        round_ratio(F.col("_dsum"), F.col("_dn") * 100, 1).alias("avg_delivery_days"),
        F.when(total == 0, F.lit(None).cast("double"))
         .when(F.col("_pn") == 0, F.lit(0.0))
         .otherwise(round_ratio(F.col("_psum"), F.col("_pn") * 100, 1)).alias("avg_delay_days"),
    )


def late_rate_trend(mart: DataFrame, ts_col: str = "order_purchase_timestamp") -> DataFrame:
    """Late rate of the earlier versus the later half of the period, as a relative change.

    The midpoint is min + (max - min) / 2; comparing 2*t with min + max in
    microseconds keeps the split exact. Rows at the midpoint are 'later'. The
    bound is one scalar subquery, referenced once, and the halves are counted
    in a single aggregate.
    """
    us = F.unix_micros(F.col(ts_col))
    twice_mid = mart.agg(F.min(us) + F.max(us)).scalar()
    flagged = (mart.where(F.col(ts_col).isNotNull())
               .select((us * 2 >= twice_mid).alias("later"), F.coalesce(F.col("is_late"), F.lit(False)).alias("late")))
    later, late = F.col("later"), F.col("late")
    counts = flagged.agg(
        F.count_if(~later).alias("ne"), F.count_if(~later & late).alias("le"),
        F.count_if(later).alias("nl"), F.count_if(later & late).alias("ll"),
    )
    ne, le, nl, ll = (F.col(c).cast("long") for c in ("ne", "le", "nl", "ll"))
    enough = (ne + nl) >= 2
    earlier_rate = F.when(ne > 0, le / ne * 100).otherwise(F.lit(0.0))
    later_rate = F.when(nl > 0, ll / nl * 100).otherwise(F.lit(0.0))
    # (ll/nl - le/ne) / (le/ne) * 100 == (ll*ne - le*nl) * 100 / (le*nl), in exact decimals
    trend = (F.when(le == 0, F.lit(0.0))
             .when(nl == 0, F.lit(-100.0))
             .otherwise(round_ratio((ll.cast(_WIDE) * ne - le.cast(_WIDE) * nl) * 100, le.cast(_WIDE) * nl, 1)))
    out = counts.select(
        F.when(enough, earlier_rate).alias("earlier_late_pct"),
        F.when(enough, later_rate).alias("later_late_pct"),
        F.when(enough, trend).alias("trend_pct"),
    )
    return out.withColumn("direction", bands.trend_direction(F.col("trend_pct")))


def monthly_trend(mart: DataFrame) -> DataFrame:
    """Per UTC purchase month (yyyy-MM): orders, late orders, late share and mean delivery days (1 dp)."""
    month = F.date_format(utc_date(F.col("order_purchase_timestamp")), "yyyy-MM")
    agg = (mart.where(F.col("order_purchase_timestamp").isNotNull())
           .groupBy(month.alias("month"))
           .agg(F.count("order_id").alias("orders"),
                F.count_if(F.col("is_late")).alias("late"),
                F.sum(cents(F.col("delivery_days"))).alias("_dsum"),
                F.count("delivery_days").alias("_dn")))
    return agg.select(
        "month", "orders", "late",
        round_count_ratio(F.col("late") * 100, F.col("orders"), 1).alias("late_pct"),
        round_ratio(F.col("_dsum"), F.col("_dn") * 100, 1).alias("avg_delivery_days"),
    )


def distinct_states(mart: DataFrame) -> DataFrame:
    """Distinct non-null states with their rank in code-point order.

    The ranking window sees only the distinct states, a set bounded by the
    state domain, never the mart rows.
    """
    states = mart.select("customer_state").where(F.col("customer_state").isNotNull()).distinct()
    return states.select("customer_state", F.row_number().over(Window.orderBy("customer_state")).alias("rank"))


def delay_values(mart: DataFrame) -> DataFrame:
    """Distinct non-null delay_days values ``v`` with their row count ``n`` and sum of hundredths ``csum``.

    A map-side combined aggregate; delays have two decimals, so the distinct
    values are bounded by the delay range, not by the number of rows.
    """
    v = F.col("delay_days")
    return (mart.where(v.isNotNull())
            .groupBy(v.alias("v")).agg(F.count(F.lit(1)).alias("n"), F.sum(cents(v)).alias("csum")))


def histogram_from_values(values: DataFrame, bins: int = 40) -> DataFrame:
    """Equal-width histogram from ``delay_values`` rows; bounds come from a one-row scalar subquery."""
    spark = values.sparkSession
    stats = values.agg(
        F.min("v").alias("lo"), F.max("v").alias("hi"), F.sum("n").alias("n"),
        # the double nearest the exact mean: an exact sum of hundredths divided once
        F.coalesce(F.sum(F.when(F.col("v") > 0, F.col("csum"))).cast("double")
                   / (F.sum(F.when(F.col("v") > 0, F.col("n"))) * 100), F.lit(0.0)).alias("mean_pos"),
    )
    s = stats.select(F.struct("lo", "hi", "n", "mean_pos")).scalar()
    lo, hi = F.col("s.lo"), F.col("s.hi")
    w = (hi - lo) / F.lit(float(bins))
    bin_of = F.when(hi == lo, F.lit(1)).otherwise(
        F.least(F.floor((F.col("v") - lo) / w).cast("int") + 1, F.lit(bins)))
    counts = (values.select("v", "n", s.alias("s")).select(bin_of.alias("bin"), "n")
              .groupBy("bin").agg(F.sum("n").alias("orders")))
    all_bins = (spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"), s.alias("s"))
                .where((F.col("s.n") > 0) & ((hi != lo) | (F.col("bin") == 1))))
    return (all_bins.join(counts, "bin", "left")
            .select(
                "bin",
                (lo + (F.col("bin") - 1) * w).alias("bin_start"),
                (lo + F.col("bin") * w).alias("bin_end"),
                F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"),
                F.col("s.mean_pos").alias("mean_positive_delay"),
            ))


def delay_histogram(mart: DataFrame, bins: int = 40) -> DataFrame:
    """Counts of delay_days in ``bins`` equal-width bins from min to max, empty bins included.

    The mart is reduced once to its distinct delay values; bounds, bins and the
    positive mean are computed from that reduced frame.
    """
    return histogram_from_values(delay_values(mart), bins)


def state_performance(mart: DataFrame) -> DataFrame:
    """Per customer_state: orders, late, mean delivery days and late share (1 dp)."""
    agg = (mart.where(F.col("customer_state").isNotNull())
           .groupBy("customer_state")
           .agg(F.count("order_id").alias("orders"),
                F.count_if(F.col("is_late")).alias("late"),
                F.sum(cents(F.col("delivery_days"))).alias("_dsum"),
                F.count("delivery_days").alias("_dn")))
    return agg.select(
        "customer_state", "orders", "late",
        round_ratio(F.col("_dsum"), F.col("_dn") * 100, 1).alias("avg_delivery_days"),
        round_count_ratio(F.col("late") * 100, F.col("orders"), 1).alias("late_pct"),
    )


def top_states(performance: DataFrame, k: int = 12) -> DataFrame:
    """The k states with most orders, ties by state code; rank 1 is the busiest."""
    order = Window.orderBy(F.desc("orders"), F.asc("customer_state"))
    ranked = performance.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("customer_state", "rank", "orders", "late", "avg_delivery_days", "late_pct")


def worst_state(top: DataFrame) -> DataFrame:
    """Highest rounded late share among the top states; ties to more orders, then state code."""
    return (top.orderBy(F.desc_nulls_last("late_pct"), F.desc("orders"), F.asc("customer_state"))
            .limit(1)
            .select("customer_state", "orders", "late", "avg_delivery_days", "late_pct"))


def delivery_tab(mart: DataFrame) -> DataFrame:
    """One row for the delivery view: overview, trend, late level, busiest and worst state."""
    trend = late_rate_trend(mart).select(F.struct("trend_pct", "direction")).scalar()
    top = top_states(state_performance(mart))
    busiest = top.where(F.col("rank") == 1).select("customer_state").scalar()
    worst = worst_state(top).select("customer_state").scalar()
    return delivery_overview(mart).select(
        "*",
        trend["trend_pct"].alias("trend_pct"),
        trend["direction"].alias("direction"),
        bands.late_level(F.col("late_pct")).alias("late_level"),
        busiest.alias("busiest_state"),
        worst.alias("worst_state"),
    )
