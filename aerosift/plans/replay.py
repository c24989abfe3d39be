"""Replay checks: would rerunning stored mart windows change them?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerosift.functions.timeparts import WINDOW_SECONDS, window_start
from aerosift.operators import quality


def window_counts(valid: DataFrame) -> DataFrame:
    return valid.groupBy(window_start("time_stamp").alias("window_start"), "sensor_index").agg(
        F.count(F.lit(1)).alias("measurements"))


def mart_replay_check(raw: DataFrame, places: DataFrame, on_time_seconds: int = 3600) -> DataFrame:
    """Per window: mart rows and measurements as an on-time run saw them versus a fresh run.

    The on-time run saw raw rows loaded at or before the window's end plus
    ``on_time_seconds``.  Which sensors have a row and how many readings each
    counts depend only on valid readings (every valid sensor is located, as
    geocoding has no distance limit), so the comparison needs no geocoding.
    Windows where the sensor set or any count differs are reported.
    """
    valid_all = quality.validate_readings(raw)
    due = (window_start("time_stamp") + F.expr(f"INTERVAL {WINDOW_SECONDS + on_time_seconds} SECONDS"))
    valid_on_time = quality.validate_readings(raw.where(F.col("load_ts") <= due))
    fresh = window_counts(valid_all).withColumnRenamed("measurements", "fresh_m")
    stored = window_counts(valid_on_time).withColumnRenamed("measurements", "stored_m")
    both = fresh.join(stored, ["window_start", "sensor_index"], "full_outer")
    differs = ~F.col("fresh_m").eqNullSafe(F.col("stored_m"))
    return (
        both.groupBy("window_start").agg(
            F.count("stored_m").cast("bigint").alias("stored_rows"),
            F.count("fresh_m").cast("bigint").alias("fresh_rows"),
            F.coalesce(F.sum("stored_m"), F.lit(0)).cast("bigint").alias("stored_measurements"),
            F.coalesce(F.sum("fresh_m"), F.lit(0)).cast("bigint").alias("fresh_measurements"),
            F.max(differs.cast("int")).alias("d"),
        )
        .where(F.col("d") == 1).drop("d")
    )
