"""Analytics over individual valid readings (not window rows).

Readings are joined to the one-row-per-sensor location dimension before
grouping.  That join is on ``sensor_index``: adaptive execution broadcasts the
dimension when its measured size allows and otherwise splits a hot sensor's
partition (skew join), so no explicit broadcast of a growing table is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerosift.functions.aqi import AQI_OF_TENTHS_SQL, aqi_from_tenths, mean_tenths, micro_units, pm25_aqi
from aerosift.functions.timeparts import truncate, utc_date, utc_hour, window_start
from aerosift.operators.mart import AIR_QUALITY_MART_SQL
from aerosift.operators.quality import VALID_READINGS_SQL

CITY = ("country_code", "admin_area", "city")


def located(valid: DataFrame, locations: DataFrame) -> DataFrame:
    """Valid readings of sensors that have a location, with the location's city."""
    return valid.join(locations.select("sensor_index", *CITY), "sensor_index")


def city_pm25_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate PM2.5 percentiles per city; each value is one of the city's readings.

    ``percentile_approx`` keeps a mergeable sketch per partition, so a city with
    a third of all readings is summarised without gathering its rows.  The rank
    error is at most ``n / accuracy``.
    """
    q = F.percentile_approx("pm2_5", [0.5, 0.9, 0.99], accuracy)
    return (readings.groupBy(*CITY)
            .agg(F.count(F.lit(1)).cast("bigint").alias("readings"), q.alias("q"))
            .select(*CITY, "readings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_active_sensors_by_country_day(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct sensors per country and day, exact reading counts."""
    return readings.groupBy("country_code", utc_date("time_stamp").alias("day")).agg(
        F.approx_count_distinct("sensor_index", rsd).cast("bigint").alias("sensors_approx"),
        F.count(F.lit(1)).cast("bigint").alias("readings"),
    )


def hourly_profile_by_country(readings: DataFrame) -> DataFrame:
    return readings.groupBy("country_code", utc_hour("time_stamp").alias("hour")).agg(
        F.count(F.lit(1)).cast("bigint").alias("readings"),
        F.count_distinct("sensor_index").cast("bigint").alias("sensors"),
        F.avg("pm2_5").cast("double").alias("pm2_5_avg"),
    )


def daily_sensor_aqi(readings: DataFrame) -> DataFrame:
    """Per sensor and UTC day: the 24-hour mean PM2.5 and its AQI, exact before truncation."""
    n = F.count(F.lit(1))
    return readings.groupBy("sensor_index", utc_date("time_stamp").alias("day")).agg(
        n.cast("bigint").alias("measurements"),
        F.count_distinct(window_start("time_stamp")).cast("bigint").alias("windows"),
        F.avg("pm2_5").cast("double").alias("pm2_5_avg"),
        aqi_from_tenths(mean_tenths(F.sum(micro_units(F.col("pm2_5"))), n)).alias("aqi"),
    )


def channel_fault_days(valid: DataFrame, abs_gap: float = 5.0, rel_gap: float = 0.7) -> DataFrame:
    """Sensor-days whose channels A and B disagree by more than both thresholds."""
    a, b = F.col("pm2_5_a"), F.col("pm2_5_b")
    gap = F.abs(a - b)
    rel = F.when(a + b > 0, gap / ((a + b) / 2))
    return (
        valid.groupBy("sensor_index", utc_date("time_stamp").alias("day")).agg(
            F.count(F.lit(1)).cast("bigint").alias("readings"),
            F.avg(gap).cast("double").alias("mean_abs_gap"),
            F.avg(rel).cast("double").alias("mean_rel_gap"),
        )
        .where((F.col("mean_abs_gap") > abs_gap) & (F.col("mean_rel_gap") > rel_gap))
    )


def reading_anomalies(valid: DataFrame, min_readings: int = 5, z_limit: float = 4.0) -> DataFrame:
    """Readings more than ``z_limit`` population standard deviations from their sensor-day mean.

    The day statistics are an aggregation (pre-aggregated per partition) joined
    back on ``(sensor_index, day)``, rather than a window that would hold a whole
    sensor-day in one task.
    """
    day = utc_date("time_stamp")
    stats = valid.groupBy("sensor_index", day.alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("pm2_5").alias("day_mean"),
        F.stddev_pop("pm2_5").alias("s"),
    ).where((F.col("n") >= min_readings) & (F.col("s") > 0))
    return (
        valid.select("record_id", "sensor_index", "time_stamp", "pm2_5", day.alias("day"))
        .join(stats, ["sensor_index", "day"])
        .where(F.abs(F.col("pm2_5") - F.col("day_mean")) > z_limit * F.col("s"))
        .select("record_id", "sensor_index", "time_stamp", "pm2_5",
                F.col("day_mean").cast("double").alias("day_mean"),
                ((F.col("pm2_5") - F.col("day_mean")) / F.col("s")).cast("double").alias("z"))
    )


def enriched_readings(facts: DataFrame, sensors: DataFrame, locations: DataFrame) -> DataFrame:
    """Each reading with the detail layer's sensor attributes and frozen location.

    ``facts`` holds one row per record with its weather and particle values
    (records joined to weather_condition and particles on record_id).
    """
    return (
        facts.select("record_id", "sensor_index", "time_stamp", "humidity", "temperature",
                     "pressure", "pm1_0", "pm2_5", "pm2_5_a", "pm2_5_b", "pm2_5_alt", "pm10_0")
        .join(sensors.select("sensor_index", "name", "confidence"), "sensor_index")
        .join(locations.select("sensor_index", *CITY, "latitude", "longitude"), "sensor_index")
        .select("record_id", "sensor_index", "time_stamp", "name", "confidence", *CITY,
                "latitude", "longitude", "humidity", "temperature", "pressure", "pm1_0",
                "pm2_5", "pm2_5_a", "pm2_5_b", "pm2_5_alt", "pm10_0")
    )


def join_facts(records: DataFrame, weather: DataFrame, particles: DataFrame) -> DataFrame:
    """Records with their weather and particle values (1:1 on record_id)."""
    return (records.select("record_id", "sensor_index", "time_stamp")
            .join(weather.drop("load_ts"), "record_id")
            .join(particles.drop("load_ts"), "record_id"))


def indoor_outdoor_gap(valid: DataFrame, sensors: DataFrame, locations: DataFrame) -> DataFrame:
    """Mean PM2.5 indoors and outdoors for each city and hour, and the difference.

    Whether a sensor is indoors comes from the sensor dimension, not from the reading.
    """
    typed = located(valid.select("sensor_index", "time_stamp", "pm2_5"), locations) \
        .join(sensors.select("sensor_index", "location_type"), "sensor_index")
    of_type = lambda kind: F.when(F.col("location_type") == kind, F.col("pm2_5"))
    return typed.groupBy(*CITY, truncate("time_stamp", "hour").alias("hour_start")).agg(
        F.count(of_type(1)).alias("indoor_readings"), F.count(of_type(0)).alias("outdoor_readings"),
        F.avg(of_type(1)).alias("indoor_pm2_5"), F.avg(of_type(0)).alias("outdoor_pm2_5"),
    ).withColumn("gap", F.round(F.col("indoor_pm2_5") - F.col("outdoor_pm2_5"), 6))


def humidity_corrected_aqi(valid: DataFrame, abs_gap: float = 5.0, rel_gap: float = 0.7) -> DataFrame:
    """AQI per sensor and window, as measured and after the EPA's humidity correction.

    The correction uses the mean of both channels and leaves out readings whose
    channels differ by more than ``abs_gap`` and more than ``rel_gap`` of that mean.
    The corrected values are null where no reading is left.
    """
    a, b = F.col("pm2_5_a"), F.col("pm2_5_b")
    apart, mean = F.round(F.abs(a - b), 6), (a + b) / 2
    disagree = (apart > abs_gap) & (apart > F.round(rel_gap * mean, 6))
    corrected = F.greatest(0.524 * mean - 0.0862 * F.col("humidity") + 5.75, F.lit(0.0))
    windows = valid.groupBy(window_start("time_stamp").alias("window_start"), "sensor_index").agg(
        F.count("*").alias("measurements"), F.count_if(disagree).alias("dropped"),
        F.avg("pm2_5").alias("pm2_5_avg"), F.sum(micro_units(F.col("pm2_5"))).alias("sum_micro"),
        F.round(F.avg(F.when(~disagree, corrected)), 6).alias("pm2_5_corrected"))
    return windows.select(
        "window_start", "sensor_index", "measurements", "dropped", "pm2_5_avg",
        aqi_from_tenths(mean_tenths(F.col("sum_micro"), F.col("measurements"))).alias("aqi"), "pm2_5_corrected",
        F.when(F.col("pm2_5_corrected").isNotNull(), pm25_aqi(F.col("pm2_5_corrected"))).alias("corrected_aqi"))


# In SQL (DuckDB dialect) over raw_readings and places.
HOURLY_PROFILE_BY_COUNTRY_SQL = f"""
WITH located AS (SELECT DISTINCT sensor_index, country_code FROM ({AIR_QUALITY_MART_SQL}))
SELECT country_code, CAST(epoch_us(time_stamp) // 3600000000 % 24 AS INTEGER) AS hour, count(*) AS readings,
       count(DISTINCT sensor_index) AS sensors, avg(pm2_5) AS pm2_5_avg
FROM ({VALID_READINGS_SQL}) JOIN located USING (sensor_index) GROUP BY ALL"""

DAILY_SENSOR_AQI_SQL = f"""
SELECT sensor_index, day, measurements, windows, pm2_5_avg, {AQI_OF_TENTHS_SQL} AS aqi FROM (
  SELECT sensor_index, CAST(time_stamp AS DATE) AS day, count(*) AS measurements,
         count(DISTINCT epoch_us(time_stamp) // 1800000000) AS windows, avg(pm2_5) AS pm2_5_avg,
         sum(CAST(round(pm2_5 * 1000000) AS BIGINT)) // (100000 * count(*)) AS t
  FROM ({VALID_READINGS_SQL}) GROUP BY ALL)"""

CHANNEL_FAULT_DAYS_SQL = f"""
SELECT sensor_index, CAST(time_stamp AS DATE) AS day, count(*) AS readings, avg(abs(pm2_5_a - pm2_5_b)) AS mean_abs_gap,
       avg(abs(pm2_5_a - pm2_5_b) / ((pm2_5_a + pm2_5_b) / 2)) FILTER (WHERE pm2_5_a + pm2_5_b > 0) AS mean_rel_gap
FROM ({VALID_READINGS_SQL}) GROUP BY ALL HAVING mean_abs_gap > 5 AND mean_rel_gap > 0.7"""
