"""The air-quality mart: per sensor and 30-minute window, statistics and the AQI.

Readings are aggregated first, on ``(window_start, sensor_index)`` with partial
aggregation, and only the much smaller window rows are joined to the two
sensor dimensions; a hot sensor is spread over its many windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerosift.functions.aqi import AQI_OF_TENTHS_SQL, aqi_from_tenths, mean_tenths, micro_units
from aerosift.functions.timeparts import WINDOW_SECONDS, window_start
from aerosift.operators.quality import VALID_READINGS_SQL
from aerosift.schemas import MART_COLUMNS


def window_stats(valid: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Aggregates per (window_start, sensor_index) of valid readings.

    Besides the mart's statistics it keeps ``pm2_5_sum_micro``, the exact sum
    of PM2.5 in millionths, so later rollups can compute exact means for the AQI.
    """
    return (
        valid.groupBy(window_start("time_stamp", seconds).alias("window_start"), "sensor_index")
        .agg(
            F.count(F.lit(1)).alias("measurements"),
            F.avg("pm2_5").alias("pm2_5_avg"),
            F.avg("pm2_5_a").alias("pm2_5_a_avg"),
            F.avg("pm2_5_b").alias("pm2_5_b_avg"),
            F.avg("pm2_5_alt").alias("pm2_5_alt_avg"),
            F.max("pm2_5").alias("pm2_5_max"),
            F.min("pm2_5").alias("pm2_5_min"),
            F.count_if(F.col("pm2_5") > 35).alias("exceed_35_cnt"),
            F.avg("pm1_0").alias("pm1_0_avg"),
            F.avg("pm10_0").alias("pm10_0_avg"),
            F.avg("temperature").alias("temperature_avg"),
            F.avg("humidity").alias("humidity_avg"),
            F.avg("pressure").alias("pressure_avg"),
            F.sum(micro_units(F.col("pm2_5"))).alias("pm2_5_sum_micro"),
        )
        .withColumn("window_end", F.col("window_start") + F.expr(f"INTERVAL {seconds} SECONDS"))
    )


def assemble_mart(stats: DataFrame, sensors: DataFrame, locations: DataFrame,
                  keep_sums: bool = False) -> DataFrame:
    """Join window statistics to the sensor dimensions and finalise types and defaults.

    Both joins are inner: a window of a sensor without a location drops out.
    Null numbers become 0 and null text ``''``.
    """
    dims = sensors.select("sensor_index", "confidence").join(
        locations.select("sensor_index", "city", "admin_area", "country_code", "latitude", "longitude"),
        "sensor_index",
    )
    # The AQI's truncated mean in tenths is computed once, in its own projection.
    joined = stats.join(dims, "sensor_index").withColumn(
        "pm2_5_tenths", mean_tenths(F.col("pm2_5_sum_micro"), F.col("measurements")))

    def dbl(c: str):
        return F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)

    def txt(c: str):
        return F.coalesce(F.col(c), F.lit("")).alias(c)

    cols = [
        F.col("window_start"), F.col("window_end"), F.col("sensor_index").cast("bigint").alias("sensor_index"),
        txt("city"), txt("admin_area"), txt("country_code"), dbl("latitude"), dbl("longitude"),
        F.coalesce(F.col("measurements"), F.lit(0)).cast("bigint").alias("measurements"),
        dbl("pm2_5_avg"), dbl("pm2_5_a_avg"), dbl("pm2_5_b_avg"), dbl("pm2_5_alt_avg"),
        dbl("pm2_5_max"), dbl("pm2_5_min"),
        F.coalesce(F.col("exceed_35_cnt"), F.lit(0)).cast("bigint").alias("exceed_35_cnt"),
        dbl("pm1_0_avg"), dbl("pm10_0_avg"), dbl("temperature_avg"), dbl("humidity_avg"),
        dbl("pressure_avg"), F.coalesce(F.col("confidence").cast("double"), F.lit(0.0)).alias("confidence_avg"),
        aqi_from_tenths(F.col("pm2_5_tenths")).alias("aqi"),
    ]
    if keep_sums:
        cols.append(F.col("pm2_5_sum_micro"))
    return joined.select(*cols)


def build_mart(valid: DataFrame, sensors: DataFrame, locations: DataFrame,
               keep_sums: bool = False) -> DataFrame:
    """The mart rows of the given valid readings."""
    return assemble_mart(window_stats(valid), sensors, locations, keep_sums)


def mart_columns(df: DataFrame) -> DataFrame:
    return df.select(*MART_COLUMNS)


# Valid readings with their window, and each sensor's frozen attributes and coordinates, in SQL (DuckDB dialect).
SENSOR_CTES = f"""
valid AS ({VALID_READINGS_SQL}),
w AS (
  SELECT *, to_timestamp((epoch_us(time_stamp) // 1800000000) * 1800) AS window_start FROM valid
),
sensors AS (
  SELECT sensor_index, confidence FROM (
    SELECT sensor_index, confidence,
           row_number() OVER (PARTITION BY sensor_index ORDER BY record_id) AS rn FROM valid)
  WHERE rn = 1
),
points AS (
  SELECT sensor_index, latitude, longitude FROM (
    SELECT sensor_index, latitude, longitude,
           row_number() OVER (PARTITION BY sensor_index ORDER BY window_start, record_id DESC) AS rn
    FROM w)
  WHERE rn = 1
)"""

# The whole mart chain in SQL over raw_readings and places, with the nearest place
# found by brute force.  Tests compare the Spark plan with it.
AIR_QUALITY_MART_SQL = f"""
WITH {SENSOR_CTES},
geo AS (
  SELECT sensor_index, latitude, longitude, place_id, city, admin_area, country_code FROM (
    SELECT p.sensor_index, p.latitude, p.longitude, pl.place_id, pl.name AS city,
           pl.admin1 AS admin_area, pl.cc AS country_code,
           row_number() OVER (PARTITION BY p.sensor_index ORDER BY
             (pl.lat - p.latitude) * (pl.lat - p.latitude) + (pl.lon - p.longitude) * (pl.lon - p.longitude),
             pl.place_id) AS rn
    FROM points p, places pl)
  WHERE rn = 1
),
stats AS (
  SELECT window_start, sensor_index, count(*) AS measurements,
         avg(pm2_5) AS pm2_5_avg, avg(pm2_5_a) AS pm2_5_a_avg, avg(pm2_5_b) AS pm2_5_b_avg,
         avg(pm2_5_alt) AS pm2_5_alt_avg, max(pm2_5) AS pm2_5_max, min(pm2_5) AS pm2_5_min,
         count(*) FILTER (WHERE pm2_5 > 35) AS exceed_35_cnt,
         avg(pm1_0) AS pm1_0_avg, avg(pm10_0) AS pm10_0_avg, avg(temperature) AS temperature_avg,
         avg(humidity) AS humidity_avg, avg(pressure) AS pressure_avg,
         sum(CAST(round(pm2_5 * 1000000) AS BIGINT)) // (100000 * count(*)) AS t
  FROM w GROUP BY window_start, sensor_index
)
SELECT s.window_start, s.window_start + INTERVAL 30 MINUTE AS window_end, s.sensor_index,
       g.city, g.admin_area, g.country_code, g.latitude, g.longitude,
       s.measurements, s.pm2_5_avg, s.pm2_5_a_avg, s.pm2_5_b_avg, s.pm2_5_alt_avg,
       s.pm2_5_max, s.pm2_5_min, s.exceed_35_cnt, s.pm1_0_avg, s.pm10_0_avg,
       s.temperature_avg, s.humidity_avg, s.pressure_avg,
       CAST(se.confidence AS DOUBLE) AS confidence_avg,
       {AQI_OF_TENTHS_SQL} AS aqi
FROM stats s JOIN sensors se USING (sensor_index) JOIN geo g USING (sensor_index)
"""
