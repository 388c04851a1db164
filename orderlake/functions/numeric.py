"""Exact rounding and money arithmetic as Column expressions.

KPIs round halves away from zero. Spark's ``round`` on a double rounds the
double's shortest decimal text, so a mean such as (10.1 + 10.2) / 2, stored as
10.149999999999999, would round down. Every KPI that is a ratio of integers or
of exact decimal sums is therefore rounded from that ratio with exact decimal
arithmetic, which stays exact at any data size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _floor_div(a: Column, b: Column) -> Column:
    """floor(a / b) for integral a >= 0 and b > 0, exactly."""
    return ((a - a % b) / b).cast(_WIDE)


def round_ratio(num: Column, den: Column, digits: int) -> Column:
    """round(num / den, digits), halves away from zero, as a double.

    ``num`` and ``den`` are integral (counts, cents, sums of cents). Null when
    either is null or ``den`` is 0.
    """
    n = num.cast(_WIDE)
    d = den.cast(_WIDE)
    ad = F.abs(d).cast(_WIDE)
    scale = F.lit(2 * 10 ** digits).cast(_WIDE)
    q = _floor_div((F.abs(n) * scale + ad).cast(_WIDE), (ad * F.lit(2).cast(_WIDE)).cast(_WIDE))
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -q).otherwise(q)
    return F.when(d != 0, signed.cast("double") / F.lit(float(10 ** digits)))


def round_count_ratio(num: Column, den: Column, digits: int) -> Column:
    """round(num / den, digits), halves away from zero, for counts and other modest integers.

    A compact form of ``round_ratio`` for long operands with
    |num| * 2 * 10^digits + |den| below 2^53 (about 9e15), e.g. percentages of
    row counts up to trillions of rows: the double quotient is then exact
    enough for ``floor`` never to cross an integer. Null when den is 0.
    """
    scale = 2 * 10 ** digits
    q = F.floor((F.abs(num) * F.lit(scale) + F.abs(den)) / (F.abs(den) * F.lit(2)))
    sign = F.signum(num) * F.signum(den)
    return F.when(den != 0, sign * q / F.lit(float(10 ** digits)) + F.lit(0.0))


def round_percent(part: Column, whole: Column, units: int = 1) -> Column:
    """part / whole * 100 (1 dp) for doubles that are whole numbers of 1 / units, such as rounded means."""
    p, w = (F.round(x * units).try_cast("long") for x in (part, whole))
    return F.when(F.abs(whole) < 1e12, round_count_ratio(p * 100, w, 1)).otherwise(F.round(part / whole * 100, 1))


def cents(x: Column) -> Column:
    """A money or 2-decimal double as an exact count of hundredths."""
    return (x.cast("decimal(20,2)") * F.lit(100)).cast(_WIDE)


def billionths(x: Column) -> Column:
    """An amount as a whole number of billionths; null where it isn't finite or has over 28 digits."""
    return (x.try_cast("decimal(38,9)") * F.lit(10 ** 9).cast("decimal(10,0)")).try_cast(_WIDE)


def round_money(total: Column, count: Column, digits: int) -> Column:
    """round(total / count, digits) for a sum of ``billionths``."""
    return round_ratio(total, count.cast("decimal(20,0)") * F.lit(10 ** 9).cast("decimal(10,0)"), digits)


# Amounts below this are summed exactly; the sum of 10^11 of them still fits a decimal.
EXACT_BELOW = 1e18


def money_sum(x: Column, weight: Column | None = None) -> Column:
    """Aggregate over amounts, null and NaN left out: (exact, rest, n).

    exact adds up billionths, rest the amounts too large for that, as doubles; n counts
    both. A weight of -1 takes an amount back out. Read it with ``money_value`` and
    ``money_mean``.
    """
    sign = F.lit(1).cast("long") if weight is None else weight.cast("long")
    known, small = x.isNotNull() & ~F.isnan(x), F.abs(x) < EXACT_BELOW
    exact = F.sum(F.when(known & small, (billionths(x) * sign).cast(_WIDE)))
    return F.struct(
        F.coalesce(exact, F.lit(0)).cast(_WIDE).alias("exact"),
        F.coalesce(F.sum(F.when(known & ~small, x * sign)), F.lit(0.0)).alias("rest"),
        F.coalesce(F.sum(F.when(known, sign)), F.lit(0)).alias("n"))


def money_mean(total: Column, digits: int, count: Column | None = None) -> Column:
    """The mean of a ``money_sum``, rounded; null if nothing was summed."""
    n = total["n"] if count is None else count
    large = F.round((total["exact"].cast("double") / 1e9 + total["rest"]) / n, digits)
    return F.when(total["n"] > 0, F.when(total["rest"] == 0, round_money(total["exact"], n, digits)).otherwise(large))


def money_value(total: Column, digits: int) -> Column:
    """A ``money_sum``, rounded; null if nothing was summed."""
    return money_mean(total, digits, F.lit(1))


# The same rounding as SQL text, for jobs that build many expressions at once
# (one parse per expression instead of one JVM call per expression node).

def round_count_ratio_sql(num: str, den: str, digits: int) -> str:
    """SQL text of ``round_count_ratio``."""
    scale, unit = 2 * 10 ** digits, float(10 ** digits)
    return (f"(CASE WHEN ({den}) <> 0 THEN signum({num}) * signum({den}) * "
            f"floor((abs({num}) * {scale} + abs({den})) / (abs({den}) * 2)) / {unit} + 0.0 END)")


def round_ratio_sql(num: str, den: str, digits: int) -> str:
    """SQL text of ``round_ratio`` (exact for any size of integral num and den)."""
    n, d = f"CAST(({num}) AS DECIMAL(38,0))", f"CAST(abs({den}) AS DECIMAL(38,0))"
    a = f"CAST(abs({n}) * {2 * 10 ** digits} + {d} AS DECIMAL(38,0))"
    b = f"CAST({d} * 2 AS DECIMAL(38,0))"
    q = f"CAST((({a}) - ({a}) % ({b})) / ({b}) AS DECIMAL(38,0))"
    return (f"(CASE WHEN ({den}) <> 0 THEN CAST((CASE WHEN (({num}) < 0) <> (({den}) < 0) THEN -{q} ELSE {q} END) "
            f"AS DOUBLE) / {float(10 ** digits)} END)")
