"""Dashboard questions answered from the mart.

Each function takes mart rows (optionally limited with ``in_range``) and returns
a small DataFrame.  A city is ``(country_code, admin_area, city)`` compared
exactly, because names repeat across regions.  All are aggregations that Spark
pre-aggregates per partition; the few that need "latest per sensor" use
``max_by`` rather than a window, so no sensor's rows are gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerosift.functions.aqi import AQI_OF_TENTHS_SQL, aqi_category, aqi_from_tenths, mean_tenths
from aerosift.functions.timeparts import truncate, utc_date

CITY = ("country_code", "admin_area", "city")


def in_range(mart: DataFrame, range_start=None, range_end=None) -> DataFrame:
    """Mart rows whose window_start lies in ``[range_start, range_end)``; ``None`` is open."""
    out = mart
    if range_start is not None:
        out = out.where(F.col("window_start") >= F.lit(range_start).cast("timestamp"))
    if range_end is not None:
        out = out.where(F.col("window_start") < F.lit(range_end).cast("timestamp"))
    return out


def average_aqi(mart: DataFrame) -> DataFrame:
    return mart.agg(F.avg("aqi").cast("double").alias("avg_aqi"),
                    F.count(F.lit(1)).cast("bigint").alias("rows"))


def active_sensor_count(mart: DataFrame) -> DataFrame:
    return mart.agg(F.count_distinct("sensor_index").cast("bigint").alias("sensors"))


def total_measurements(mart: DataFrame) -> DataFrame:
    return mart.agg(F.coalesce(F.sum("measurements"), F.lit(0)).cast("bigint").alias("measurements"))


def latest_per_sensor(mart: DataFrame) -> DataFrame:
    """Per sensor: place, latest window and its AQI, and the mean AQI over its rows."""
    return mart.groupBy("sensor_index").agg(
        F.first("latitude").alias("latitude"), F.first("longitude").alias("longitude"),
        F.first("city").alias("city"), F.first("admin_area").alias("admin_area"),
        F.first("country_code").alias("country_code"),
        F.max("window_start").alias("latest_window_start"),
        F.max_by("aqi", "window_start").alias("latest_aqi"),
        F.avg("aqi").cast("double").alias("avg_aqi"),
    )


def sensor_map_points(mart: DataFrame) -> DataFrame:
    return latest_per_sensor(mart).select(
        "sensor_index", "latitude", "longitude", "city", "admin_area", "country_code",
        "latest_window_start", "latest_aqi", "avg_aqi")


def aqi_category_distribution(mart: DataFrame) -> DataFrame:
    latest = latest_per_sensor(mart).select(aqi_category(F.col("latest_aqi")).alias("category"))
    counts = latest.groupBy("category").agg(F.count(F.lit(1)).alias("sensors"))
    total = Window.partitionBy()  # one row per category: at most six rows
    return counts.select("category", F.col("sensors").cast("bigint"),
                         (F.col("sensors") / F.sum("sensors").over(total)).cast("double").alias("share"))


def current_aqi_by_area(mart: DataFrame, level: str = "city") -> DataFrame:
    """Mean of each sensor's latest AQI per city, or per country with empty city fields."""
    latest = latest_per_sensor(mart)
    if level == "country":
        latest = latest.withColumn("admin_area", F.lit("")).withColumn("city", F.lit(""))
    elif level != "city":
        raise ValueError(f"level must be 'city' or 'country', not {level!r}")
    return latest.groupBy(*CITY).agg(
        F.avg("latest_aqi").cast("double").alias("current_aqi"),
        F.count(F.lit(1)).cast("bigint").alias("sensors"),
        F.max("latest_window_start").alias("latest_window_start"),
    )


def city_aqi(mart: DataFrame) -> DataFrame:
    return mart.groupBy(*CITY).agg(
        F.avg("aqi").cast("double").alias("avg_aqi"),
        F.count_distinct("sensor_index").cast("bigint").alias("sensors"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
    )


def _ranked(cities: DataFrame, k: int, descending: bool) -> DataFrame:
    order = F.col("avg_aqi").desc() if descending else F.col("avg_aqi").asc()
    # A top-k report: Spark plans orderBy+limit as TakeOrderedAndProject, a
    # per-partition top-k merged on the driver, so only k rows per task move.
    top = cities.orderBy(order, *[F.col(c).asc() for c in CITY]).limit(k)
    w = Window.orderBy(order, *[F.col(c).asc() for c in CITY])
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *CITY,
                      "avg_aqi", "sensors", "rows")


def highest_aqi_cities(mart: DataFrame, k: int = 10) -> DataFrame:
    return _ranked(city_aqi(mart), k, descending=True)


def lowest_aqi_cities(mart: DataFrame, k: int = 10) -> DataFrame:
    return _ranked(city_aqi(mart), k, descending=False)


def exceedances_by_city(mart: DataFrame) -> DataFrame:
    return (
        mart.groupBy(*CITY).agg(
            F.sum("exceed_35_cnt").cast("bigint").alias("exceedances"),
            F.sum("measurements").cast("bigint").alias("measurements"),
            F.count_distinct("sensor_index").cast("bigint").alias("sensors"),
        )
        .where(F.col("exceedances") > 0)
        .withColumn("exceed_share", (F.col("exceedances") / F.col("measurements")).cast("double"))
    )


def aqi_trend(mart: DataFrame, grain: str = "hour") -> DataFrame:
    return mart.groupBy(*CITY, truncate("window_start", grain).alias("period_start")).agg(
        F.avg("aqi").cast("double").alias("avg_aqi"),
        F.avg("pm2_5_avg").cast("double").alias("avg_pm2_5"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
    )


def channel_divergence(mart: DataFrame) -> DataFrame:
    a, b = F.col("pm2_5_a_avg"), F.col("pm2_5_b_avg")
    gap = F.abs(a - b)
    rel = F.when(a + b > 0, gap / ((a + b) / 2))
    return mart.groupBy("sensor_index").agg(
        F.count(F.lit(1)).cast("bigint").alias("windows"),
        F.avg(gap).cast("double").alias("mean_abs_gap"),
        F.avg(rel).cast("double").alias("mean_rel_gap"),
    )


def humidity_aqi_correlation(mart: DataFrame) -> DataFrame:
    h, q = F.col("humidity_avg").cast("double"), F.col("aqi").cast("double")
    sx, sy = F.stddev_samp(h), F.stddev_samp(q)
    corr = F.when((F.count(F.lit(1)) >= 2) & (sx > 0) & (sy > 0),
                  F.try_divide(F.covar_samp(h, q), sx * sy))
    return mart.agg(corr.cast("double").alias("correlation"),
                    F.count(F.lit(1)).cast("bigint").alias("rows"))


def humidity_aqi_bins(mart: DataFrame) -> DataFrame:
    return mart.groupBy((F.floor(F.col("humidity_avg") / 10) * 10).cast("int").alias("bin_low")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg("aqi").cast("double").alias("avg_aqi"),
        F.avg("pm2_5_avg").cast("double").alias("avg_pm2_5"),
    )


def daily_city_aqi(mart: DataFrame) -> DataFrame:
    """Per city and UTC day: reading-weighted PM2.5 and its AQI, unhealthy-window share.

    Needs the mart with ``pm2_5_sum_micro`` (``build_mart(..., keep_sums=True)``)
    so the weighted mean is exact before the AQI truncates it.
    """
    sums = F.sum("pm2_5_sum_micro")
    n = F.sum("measurements")
    return mart.groupBy(*CITY, utc_date("window_start").alias("day")).agg(
        (F.sum(F.col("pm2_5_avg") * F.col("measurements")) / n).cast("double").alias("pm2_5_avg"),
        aqi_from_tenths(mean_tenths(sums, n)).alias("aqi"),
        F.count(F.lit(1)).cast("bigint").alias("windows"),
        F.count_if(F.col("aqi") > 100).cast("bigint").alias("unhealthy_windows"),
        F.count_distinct("sensor_index").cast("bigint").alias("sensors"),
    )


def worst_window_per_city(mart: DataFrame) -> DataFrame:
    """Every mart row whose AQI equals its city's maximum (ties kept)."""
    peak = mart.groupBy(*CITY).agg(F.max("aqi").alias("aqi"))
    return mart.join(peak, [*CITY, "aqi"], "left_semi").select(
        *CITY, "window_start", "sensor_index", "aqi", "pm2_5_avg", "pm2_5_max")


def country_summary(mart: DataFrame) -> DataFrame:
    return mart.groupBy("country_code").agg(
        F.count_distinct("sensor_index").cast("bigint").alias("sensors"),
        F.count_distinct("admin_area", "city").cast("bigint").alias("cities"),
        F.sum("measurements").cast("bigint").alias("measurements"),
        F.sum("exceed_35_cnt").cast("bigint").alias("exceedances"),
        F.avg("aqi").cast("double").alias("avg_aqi"),
        F.max("aqi").cast("int").alias("max_aqi"),
    )


def pm25_aqi_rows(mart: DataFrame) -> DataFrame:
    return mart.select("window_start", "sensor_index", "pm2_5_avg", "aqi",
                       aqi_category(F.col("aqi")).alias("category"))


# Reference SQL (DuckDB dialect) for the dashboard cards, over the mart chain.
def _over_mart(select: str) -> str:
    from aerosift.operators.mart import AIR_QUALITY_MART_SQL

    return f"WITH mart AS ({AIR_QUALITY_MART_SQL}) {select}"


CITY_AQI_SQL = """SELECT country_code, admin_area, city, avg(aqi) AS avg_aqi,
  count(DISTINCT sensor_index) AS sensors, count(*) AS rows FROM mart GROUP BY ALL"""

HIGHEST_AQI_CITIES_SQL = _over_mart(f"""
SELECT CAST(row_number() OVER (ORDER BY avg_aqi DESC, country_code, admin_area, city) AS INTEGER) AS rank,
       country_code, admin_area, city, avg_aqi, sensors, rows
FROM ({CITY_AQI_SQL}) ORDER BY rank LIMIT 10""")

LOWEST_AQI_CITIES_SQL = _over_mart(f"""
SELECT CAST(row_number() OVER (ORDER BY avg_aqi ASC, country_code, admin_area, city) AS INTEGER) AS rank,
       country_code, admin_area, city, avg_aqi, sensors, rows
FROM ({CITY_AQI_SQL}) ORDER BY rank LIMIT 10""")

AVERAGE_AQI_SQL = _over_mart("SELECT avg(aqi) AS avg_aqi, count(*) AS rows FROM mart")
ACTIVE_SENSOR_COUNT_SQL = _over_mart("SELECT count(DISTINCT sensor_index) AS sensors FROM mart")
TOTAL_MEASUREMENTS_SQL = _over_mart(
    "SELECT CAST(coalesce(sum(measurements), 0) AS BIGINT) AS measurements FROM mart")

EXCEEDANCES_BY_CITY_SQL = _over_mart("""
SELECT country_code, admin_area, city, CAST(sum(exceed_35_cnt) AS BIGINT) AS exceedances,
       CAST(sum(measurements) AS BIGINT) AS measurements, count(DISTINCT sensor_index) AS sensors,
       sum(exceed_35_cnt) / sum(measurements) AS exceed_share
FROM mart GROUP BY ALL HAVING sum(exceed_35_cnt) > 0""")

SENSOR_MAP_POINTS_SQL = _over_mart("""
SELECT sensor_index, any_value(latitude) AS latitude, any_value(longitude) AS longitude,
       any_value(city) AS city, any_value(admin_area) AS admin_area,
       any_value(country_code) AS country_code, max(window_start) AS latest_window_start,
       arg_max(aqi, window_start) AS latest_aqi, avg(aqi) AS avg_aqi
FROM mart GROUP BY sensor_index""")

COUNTRY_SUMMARY_SQL = _over_mart("""
SELECT country_code, count(DISTINCT sensor_index) AS sensors,
       count(DISTINCT (admin_area, city)) AS cities, CAST(sum(measurements) AS BIGINT) AS measurements,
       CAST(sum(exceed_35_cnt) AS BIGINT) AS exceedances, avg(aqi) AS avg_aqi, max(aqi) AS max_aqi
FROM mart GROUP BY country_code""")

AQI_CATEGORY_DISTRIBUTION_SQL = _over_mart("""
SELECT category, count(*) AS sensors, count(*) / sum(count(*)) OVER () AS share FROM (
  SELECT CASE WHEN aqi <= 50 THEN 'Good' WHEN aqi <= 100 THEN 'Moderate'
    WHEN aqi <= 150 THEN 'Unhealthy for Sensitive Groups' WHEN aqi <= 200 THEN 'Unhealthy'
    WHEN aqi <= 300 THEN 'Very Unhealthy' ELSE 'Hazardous' END AS category
  FROM (SELECT sensor_index, arg_max(aqi, window_start) AS aqi FROM mart GROUP BY sensor_index))
GROUP BY category""")


AQI_TREND_SQL = _over_mart("""
SELECT country_code, admin_area, city, date_trunc('hour', window_start) AS period_start,
       avg(aqi) AS avg_aqi, avg(pm2_5_avg) AS avg_pm2_5, count(*) AS rows FROM mart GROUP BY ALL""")

CURRENT_AQI_BY_AREA_SQL = _over_mart("""
SELECT country_code, admin_area, city, avg(aqi) AS current_aqi, count(*) AS sensors, max(window_start) AS latest_window_start
FROM mart m WHERE window_start = (SELECT max(window_start) FROM mart l WHERE l.sensor_index = m.sensor_index)
GROUP BY country_code, admin_area, city""")

CHANNEL_DIVERGENCE_SQL = _over_mart("""
SELECT sensor_index, count(*) AS windows, avg(abs(pm2_5_a_avg - pm2_5_b_avg)) AS mean_abs_gap,
       avg(abs(pm2_5_a_avg - pm2_5_b_avg) / ((pm2_5_a_avg + pm2_5_b_avg) / 2)) FILTER (WHERE pm2_5_a_avg + pm2_5_b_avg > 0) AS mean_rel_gap
FROM mart GROUP BY sensor_index""")

HUMIDITY_AQI_CORRELATION_SQL = _over_mart("SELECT corr(humidity_avg, aqi) AS correlation, count(*) AS rows FROM mart")

HUMIDITY_AQI_BINS_SQL = _over_mart("""
SELECT CAST(floor(humidity_avg / 10) * 10 AS INTEGER) AS bin_low, count(*) AS rows, avg(aqi) AS avg_aqi, avg(pm2_5_avg) AS avg_pm2_5
FROM mart GROUP BY bin_low""")

WORST_WINDOW_PER_CITY_SQL = _over_mart("""
SELECT country_code, admin_area, city, window_start, sensor_index, aqi, pm2_5_avg, pm2_5_max
FROM mart QUALIFY rank() OVER (PARTITION BY country_code, admin_area, city ORDER BY aqi DESC) = 1""")

DAILY_CITY_AQI_SQL = _over_mart(f"""
SELECT country_code, admin_area, city, day, pm2_5_avg, {AQI_OF_TENTHS_SQL} AS aqi, windows, unhealthy_windows, sensors FROM (
  SELECT *, CAST(round(pm2_5_avg * 1000000) AS BIGINT) // 100000 AS t FROM (
    SELECT country_code, admin_area, city, CAST(window_start AS DATE) AS day,
           sum(pm2_5_avg * measurements) / sum(measurements) AS pm2_5_avg, count(*) AS windows,
           count(*) FILTER (WHERE aqi > 100) AS unhealthy_windows, count(DISTINCT sensor_index) AS sensors
    FROM mart GROUP BY ALL))""")
