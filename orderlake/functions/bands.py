"""Alert levels of the KPI views: parameterised threshold chains.

Each function maps a rounded KPI column to its level; a null KPI has a null
level. The default thresholds are the ones the KPI views use.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _guard(value: Column, level: Column) -> Column:
    return F.when(value.isNotNull(), level)


def late_level(late_pct: Column, danger: float = 40, warning: float = 20) -> Column:
    """Late-delivery share: > danger 'danger', > warning 'warning', else 'success'."""
    return _guard(late_pct, F.when(late_pct > danger, "danger").when(late_pct > warning, "warning").otherwise("success"))


def complaint_level(pct: Column, danger: float = 60, warning: float = 40) -> Column:
    """Complaints among bad reviews: >= danger 'danger', >= warning 'warning', else 'info'."""
    return _guard(pct, F.when(pct >= danger, "danger").when(pct >= warning, "warning").otherwise("info"))


def score_level(score: Column, green: float = 4, orange: float = 3) -> Column:
    """Mean review score: >= green 'green', >= orange 'orange', else 'red'."""
    return _guard(score, F.when(score >= green, "green").when(score >= orange, "orange").otherwise("red"))


def installment_level(pct: Column, success: float = 45) -> Column:
    """Instalment share: >= success 'success', else 'warning'."""
    return _guard(pct, F.when(pct >= success, "success").otherwise("warning"))


def installment_on_target(pct: Column, low: float = 40, high: float = 60) -> Column:
    """Instalment share within the target band, bounds inclusive."""
    return _guard(pct, pct.between(low, high))


def freight_level(pct: Column, danger: float = 30, warning: float = 20) -> Column:
    """Overall freight ratio: > danger 'danger', > warning 'warning', else 'none'."""
    return _guard(pct, F.when(pct > danger, "danger").when(pct > warning, "warning").otherwise("none"))


def category_freight_level(pct: Column, green: float = 20, orange: float = 30) -> Column:
    """Per-category freight ratio: < green 'green', < orange 'orange', else 'red'."""
    return _guard(pct, F.when(pct < green, "green").when(pct < orange, "orange").otherwise("red"))


def quality_level(score: Column, green: float = 90, orange: float = 70) -> Column:
    """Quality score: >= green 'green', >= orange 'orange', else 'red'."""
    return _guard(score, F.when(score >= green, "green").when(score >= orange, "orange").otherwise("red"))


def trend_direction(trend_pct: Column) -> Column:
    """> 0 'worse', < 0 'better', else 'unchanged'."""
    return _guard(trend_pct, F.when(trend_pct > 0, "worse").when(trend_pct < 0, "better").otherwise("unchanged"))
