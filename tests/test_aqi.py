"""AQI breakpoints, truncation, half-to-even rounding and fallbacks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aerosift.functions.aqi import aqi_category, mean_tenths, micro_units, aqi_from_tenths, pm25_aqi

CASES = [
    (0.0, 0), (12.0, 50), (12.1, 51), (35.4, 100), (35.5, 101), (55.4, 150), (55.5, 151),
    (150.4, 200), (150.5, 201), (250.4, 300), (250.5, 301), (350.4, 400), (350.5, 401),
    (500.4, 500), (12.09, 50), (35.49, 100), (0.6, 2), (1.8, 8), (None, 0), (-1.0, 0), (500.5, 0),
]


def test_breakpoints(spark):
    df = spark.createDataFrame([(c,) for c, _ in CASES], "c double")
    got = [r[0] for r in df.select(pm25_aqi(F.col("c"))).collect()]
    assert got == [a for _, a in CASES]


def test_exact_mean_truncation(spark):
    # Three readings whose mean is exactly 35.1: a floating sum can land just below.
    df = spark.createDataFrame([(35.0,), (35.1,), (35.2,)], "v double")
    row = df.agg(mean_tenths(F.sum(micro_units(F.col("v"))), F.count(F.lit(1))).alias("t")).first()
    assert row.t == 351
    assert df.agg(aqi_from_tenths(mean_tenths(F.sum(micro_units(F.col("v"))), F.count(F.lit(1))))).first()[0] == 99


@pytest.mark.parametrize("aqi,name", [(0, "Good"), (50, "Good"), (51, "Moderate"), (101, "Unhealthy for Sensitive Groups"),
                                      (151, "Unhealthy"), (201, "Very Unhealthy"), (301, "Hazardous"), (500, "Hazardous")])
def test_categories(spark, aqi, name):
    assert spark.range(1).select(aqi_category(F.lit(aqi))).first()[0] == name
