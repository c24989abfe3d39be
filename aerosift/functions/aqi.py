"""US EPA Air Quality Index for PM2.5 as a column expression.

The index is a piecewise-linear map of the concentration truncated to one
decimal.  Work happens in integer tenths of µg/m³ so truncation and the final
half-to-even rounding are exact and independent of summation order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# US EPA PM2.5 breakpoints in force from 2012 to 2024:
# (concentration low, concentration high, index low, index high), µg/m³.
PM25_BREAKPOINTS_2012 = (
    (0.0, 12.0, 0, 50),
    (12.1, 35.4, 51, 100),
    (35.5, 55.4, 101, 150),
    (55.5, 150.4, 151, 200),
    (150.5, 250.4, 201, 300),
    (250.5, 350.4, 301, 400),
    (350.5, 500.4, 401, 500),
)

# AQI bands and their category names: (index low, index high, name).
AQI_CATEGORIES = (
    (0, 50, "Good"),
    (51, 100, "Moderate"),
    (101, 150, "Unhealthy for Sensitive Groups"),
    (151, 200, "Unhealthy"),
    (201, 300, "Very Unhealthy"),
    (301, 500, "Hazardous"),
)

# Measurements are summed in millionths so sums stay exact for up to six decimals.
MICRO = 1_000_000


def micro_units(value: Column) -> Column:
    """A measurement in millionths as a bigint (exact for up to six decimals)."""
    return F.round(value * F.lit(MICRO)).cast("bigint")


def quotient_toward_zero(numerator: Column, denominator: Column) -> Column:
    """Integer quotient of two integer columns, truncated toward zero; null for 0."""
    num = numerator.cast("bigint")
    den = denominator.cast("bigint")
    exact_multiple = num - num % den  # Spark's % keeps the dividend's sign
    return F.when(den != 0, F.round(exact_multiple / den).cast("bigint"))


def mean_tenths(sum_micro: Column, count: Column) -> Column:
    """Exact mean of values summed in millionths, truncated toward zero to tenths."""
    return quotient_toward_zero(sum_micro, count.cast("bigint") * F.lit(MICRO // 10))


def tenths_of(value: Column) -> Column:
    """A concentration truncated toward zero to tenths, as an integer number of tenths."""
    return quotient_toward_zero(micro_units(value), F.lit(MICRO // 10))


def _round_half_even_ratio(num: Column, den: int) -> Column:
    """``num / den`` rounded half to even, for a non-negative integer ``num``."""
    q = F.floor(num / F.lit(den)).cast("bigint")
    r = num - q * F.lit(den)
    twice = r * 2
    up = (twice > den) | ((twice == den) & (q % 2 == 1))
    return q + F.when(up, 1).otherwise(0)


def aqi_from_tenths(tenths: Column, breakpoints: Sequence[tuple] = PM25_BREAKPOINTS_2012) -> Column:
    """AQI of a concentration given in integer tenths; 0 when null or outside the table."""
    expr = None
    for c_lo, c_hi, i_lo, i_hi in breakpoints:
        lo, hi = round(c_lo * 10), round(c_hi * 10)
        # (Ihi - Ilo) * (C - Clo) / (Chi - Clo) + Ilo, with C in tenths.
        value = F.lit(i_lo) + _round_half_even_ratio((tenths - lo) * (i_hi - i_lo), hi - lo)
        cond = (tenths >= lo) & (tenths <= hi)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return F.coalesce(expr.otherwise(0), F.lit(0)).cast("int")


def pm25_aqi(concentration: Column, breakpoints: Sequence[tuple] = PM25_BREAKPOINTS_2012) -> Column:
    """AQI of a PM2.5 concentration column (mean µg/m³), truncated to tenths first."""
    return aqi_from_tenths(tenths_of(concentration), breakpoints)


def aqi_category(aqi: Column, categories: Sequence[tuple] = AQI_CATEGORIES) -> Column:
    """Category name of an AQI value; null outside every band."""
    expr = None
    for lo, hi, name in categories:
        cond = (aqi >= lo) & (aqi <= hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


# The AQI of ``t`` tenths of µg/m³ in SQL (DuckDB dialect), written out from the EPA table for tests.
AQI_OF_TENTHS_SQL = """CAST(CASE
         WHEN t BETWEEN 0 AND 120 THEN 0 + round_even(CAST(50 * (t - 0) AS DOUBLE) / 120, 0)
         WHEN t BETWEEN 121 AND 354 THEN 51 + round_even(CAST(49 * (t - 121) AS DOUBLE) / 233, 0)
         WHEN t BETWEEN 355 AND 554 THEN 101 + round_even(CAST(49 * (t - 355) AS DOUBLE) / 199, 0)
         WHEN t BETWEEN 555 AND 1504 THEN 151 + round_even(CAST(49 * (t - 555) AS DOUBLE) / 949, 0)
         WHEN t BETWEEN 1505 AND 2504 THEN 201 + round_even(CAST(99 * (t - 1505) AS DOUBLE) / 999, 0)
         WHEN t BETWEEN 2505 AND 3504 THEN 301 + round_even(CAST(99 * (t - 2505) AS DOUBLE) / 999, 0)
         WHEN t BETWEEN 3505 AND 5004 THEN 401 + round_even(CAST(99 * (t - 3505) AS DOUBLE) / 1499, 0)
         ELSE 0 END AS INTEGER)"""
