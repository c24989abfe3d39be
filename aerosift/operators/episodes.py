"""Sequences of a sensor's mart windows: exceedance episodes and category changes.

Both order one sensor's window rows by time.  A sensor has one row per
30-minute window, so a partition holds at most the windows of the period
(48 a day), however many readings the sensor sends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerosift.functions.aqi import aqi_category
from aerosift.functions.timeparts import window_index
from aerosift.operators.mart import AIR_QUALITY_MART_SQL


def exceedance_episodes(mart: DataFrame, threshold: float = 35.0) -> DataFrame:
    """Maximal runs of consecutive windows whose mean PM2.5 exceeds ``threshold``.

    Gaps-and-islands: for consecutive windows, window index minus row number is
    constant, so it labels the run without comparing neighbours.
    """
    hot = mart.where(F.col("pm2_5_avg") > threshold).select(
        "sensor_index", "window_start", "window_end", "aqi", "measurements",
        window_index("window_start").alias("k"))
    w = Window.partitionBy("sensor_index").orderBy("k")
    runs = hot.withColumn("run", F.col("k") - F.row_number().over(w))
    return runs.groupBy("sensor_index", "run").agg(
        F.min("window_start").alias("episode_start"),
        F.max("window_end").alias("episode_end"),
        F.count(F.lit(1)).cast("bigint").alias("windows"),
        F.max("aqi").cast("int").alias("peak_aqi"),
        F.sum("measurements").cast("bigint").alias("measurements"),
    ).drop("run")


def aqi_category_changes(mart: DataFrame) -> DataFrame:
    """Each mart row whose AQI category differs from the sensor's previous row."""
    w = Window.partitionBy("sensor_index").orderBy("window_start")
    rows = mart.select("sensor_index", "window_start", "aqi",
                       aqi_category(F.col("aqi")).alias("category"))
    prev = rows.select(
        "*",
        F.lag("window_start").over(w).alias("previous_window_start"),
        F.lag("category").over(w).alias("previous_category"),
        F.lag("aqi").over(w).alias("previous_aqi"),
    )
    return prev.where(
        F.col("previous_window_start").isNotNull()
        & ~F.col("category").eqNullSafe(F.col("previous_category"))
    ).select("sensor_index", "window_start", "previous_window_start", "previous_category",
             "category", F.col("previous_aqi").cast("int").alias("previous_aqi"),
             F.col("aqi").cast("int").alias("aqi"),
             (F.col("aqi") > F.col("previous_aqi")).alias("worsened"))


# Both in SQL (DuckDB dialect) over raw_readings and places.
EXCEEDANCE_EPISODES_SQL = f"""
WITH mart AS ({AIR_QUALITY_MART_SQL}),
high AS (SELECT *, epoch(window_start) - 1800 * row_number() OVER (PARTITION BY sensor_index ORDER BY window_start) AS run
         FROM mart WHERE pm2_5_avg > 35)
SELECT sensor_index, min(window_start) AS episode_start, max(window_end) AS episode_end, count(*) AS windows,
       max(aqi) AS peak_aqi, CAST(sum(measurements) AS BIGINT) AS measurements
FROM high GROUP BY sensor_index, run"""

AQI_CATEGORY_CHANGES_SQL = f"""
WITH mart AS ({AIR_QUALITY_MART_SQL}),
named AS (SELECT sensor_index, window_start, aqi, CASE WHEN aqi <= 50 THEN 'Good' WHEN aqi <= 100 THEN 'Moderate'
    WHEN aqi <= 150 THEN 'Unhealthy for Sensitive Groups' WHEN aqi <= 200 THEN 'Unhealthy'
    WHEN aqi <= 300 THEN 'Very Unhealthy' ELSE 'Hazardous' END AS category FROM mart)
SELECT sensor_index, window_start, lag(window_start) OVER o AS previous_window_start, lag(category) OVER o AS previous_category,
       category, lag(aqi) OVER o AS previous_aqi, aqi, aqi > lag(aqi) OVER o AS worsened
FROM named WINDOW o AS (PARTITION BY sensor_index ORDER BY window_start)
QUALIFY category <> lag(category) OVER o"""
