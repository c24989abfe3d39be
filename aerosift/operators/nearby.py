"""Air quality where and when no sensor measured: between sensors, and in the current hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerosift.functions.aqi import AQI_OF_TENTHS_SQL, pm25_aqi
from aerosift.operators.mart import SENSOR_CTES

NEAREST = 0.01  # degrees; closer sensors weigh no more than this
_POINTS_A_SHARE = 1000


def estimate_air_at_places(places: DataFrame, daily: DataFrame, locations: DataFrame, radius: float = 2.0) -> DataFrame:
    """Daily PM2.5 and AQI of each place, from all sensors within ``radius`` degrees.

    ``daily`` has ``sensor_index, day, pm2_5_avg`` and ``locations`` the sensors'
    coordinates.  A sensor weighs the inverse square of its distance.

    Places meet the sensors of their own and the eight neighbouring grid cells.
    Sensors at one spot are summed up first.  A cell with very many points on a day
    is split into shares, each of which meets the places on its own; sums are
    put together afterwards, so no cell is one task's work.
    """
    def cell(name: str):
        return F.floor(F.col(name) / F.lit(radius)).cast("bigint")

    points = daily.join(locations.select("sensor_index", "latitude", "longitude"), "sensor_index").groupBy("latitude", "longitude", "day").agg(
        F.sum("pm2_5_avg").alias("total"), F.count("*").alias("n"), F.min("pm2_5_avg").alias("low"), F.max("pm2_5_avg").alias("high"),
    ).withColumns({"cy": cell("latitude"), "cx": cell("longitude")})
    shares = points.groupBy("cy", "cx").agg(F.ceil(F.count("*") / _POINTS_A_SHARE).alias("shares"))
    dealt = points.join(shares, ["cy", "cx"]).withColumn("share", F.pmod(F.xxhash64("latitude", "longitude", "day"), F.col("shares"))).drop("shares")
    steps = F.array(*[F.struct(F.lit(y).alias("y"), F.lit(x).alias("x")) for y in (-1, 0, 1) for x in (-1, 0, 1)])
    asked = places.select("place_id", "lat", "lon", F.explode(steps).alias("step")).select(
        "place_id", "lat", "lon", (cell("lat") + F.col("step.y")).alias("cy"), (cell("lon") + F.col("step.x")).alias("cx"),
    ).join(shares, ["cy", "cx"]).withColumn("share", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("shares") - 1))).drop("shares")
    distance = F.sqrt((F.col("lat") - F.col("latitude")) ** 2 + (F.col("lon") - F.col("longitude")) ** 2)
    near = asked.join(dealt, ["cy", "cx", "share"]).withColumn("d", distance).where(F.col("d") <= radius) \
        .withColumn("w", 1 / F.greatest("d", F.lit(NEAREST)) ** 2)
    sums = near.groupBy("place_id", "day").agg(
        F.sum("n").cast("bigint").alias("sensors"), F.min("d").alias("nearest_degrees"), F.min("low").alias("low"), F.max("high").alias("high"),
        (F.sum(F.col("w") * F.col("total")) / F.sum(F.col("w") * F.col("n"))).alias("mean"))
    # Rounding errors of the sums must not leave the range of the values.
    return sums.withColumn("pm2_5_estimate", F.round(F.greatest("low", F.least("high", "mean")), 6)).select(
        "place_id", "day", "sensors", "nearest_degrees", "pm2_5_estimate", pm25_aqi(F.col("pm2_5_estimate")).alias("aqi"))


def nowcast_aqi(valid: DataFrame) -> DataFrame:
    """The US EPA NowCast of each sensor and hour: a mean of the last twelve hours that follows fast changes.

    An hour's weight falls by a factor with its age: the ratio of the lowest to the
    highest hourly mean, but at least a half.  Hours without readings are left out.
    At least two of the last three hours need readings.
    """
    number = F.floor(F.unix_micros("time_stamp") / F.lit(3_600_000_000)).cast("bigint")
    hourly = valid.groupBy("sensor_index", number.alias("hour")).agg(F.avg("pm2_5").alias("c"))
    latest = hourly.select(F.max("hour")).scalar()
    # With two of three hours filled, an hour has readings itself or follows one that has.
    hours = hourly.select("sensor_index", F.explode(F.array(
        F.struct("hour", "c"), F.struct((F.col("hour") + 1).alias("hour"), F.lit(None).cast("double").alias("c")))).alias("h")) \
        .groupBy("sensor_index", F.col("h.hour").alias("hour")).agg(F.max("h.c").alias("c")).where(F.col("hour") <= latest)
    last12 = Window.partitionBy("sensor_index").orderBy("hour").rangeBetween(-11, 0)
    filled = F.collect_list(F.when(F.col("c").isNotNull(), F.struct("hour", "c"))).over(last12)
    seen = hours.withColumn("seen", filled).where(
        F.size(F.filter("seen", lambda s: s.hour >= F.col("hour") - 2)) >= 2)
    values = F.transform("seen", lambda s: s.c)
    factor = F.when(F.array_max(values) > 0, F.greatest(F.lit(0.5), F.array_min(values) / F.array_max(values))).otherwise(1.0)

    def weighed(value):
        return F.aggregate("seen", F.lit(0.0), lambda total, s: total + F.pow(F.col("factor"), F.col("hour") - s.hour) * value(s))

    mean = weighed(lambda s: s.c) / weighed(lambda s: F.lit(1.0))
    return seen.withColumn("factor", factor).withColumn(
        "pm2_5_nowcast", F.round(F.greatest(F.array_min(values), F.least(F.array_max(values), mean)), 6)).select(
        "sensor_index", F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), F.size("seen").alias("hours"),
        "pm2_5_nowcast", pm25_aqi(F.col("pm2_5_nowcast")).alias("aqi"))


# Both in SQL (DuckDB dialect) over raw_readings and places, comparing every place with every sensor.
ESTIMATE_AIR_AT_PLACES_SQL = f"""
WITH {SENSOR_CTES},
daily AS (SELECT sensor_index, CAST(time_stamp AS DATE) AS day, avg(pm2_5) AS c FROM valid GROUP BY ALL),
near AS (
  SELECT place_id, day, c, sqrt((lat - latitude) ** 2 + (lon - longitude) ** 2) AS d
  FROM places, points JOIN daily USING (sensor_index)
  WHERE sqrt((lat - latitude) ** 2 + (lon - longitude) ** 2) <= 2)
SELECT * EXCLUDE t, {AQI_OF_TENTHS_SQL} AS aqi FROM (
  SELECT *, CAST(round(pm2_5_estimate * 1000000) AS BIGINT) // 100000 AS t FROM (
    SELECT place_id, day, count(*) AS sensors, min(d) AS nearest_degrees,
           round(sum(c / greatest(d, 0.01) ** 2) / sum(1 / greatest(d, 0.01) ** 2), 6) AS pm2_5_estimate
    FROM near GROUP BY place_id, day))"""

NOWCAST_AQI_SQL = f"""
WITH {SENSOR_CTES},
hourly AS (SELECT sensor_index, epoch_us(time_stamp) // 3600000000 AS hour, avg(pm2_5) AS c FROM valid GROUP BY ALL),
spans AS (SELECT sensor_index, unnest(range(min(hour), (SELECT max(hour) FROM hourly) + 1)) AS hour FROM hourly GROUP BY sensor_index),
seen AS (
  SELECT s.sensor_index, s.hour, s.hour - h.hour AS age, c,
         CASE WHEN max(c) OVER o > 0 THEN greatest(0.5, min(c) OVER o / max(c) OVER o) ELSE 1 END AS factor
  FROM spans s JOIN hourly h ON h.sensor_index = s.sensor_index AND h.hour BETWEEN s.hour - 11 AND s.hour
  WINDOW o AS (PARTITION BY s.sensor_index, s.hour))
SELECT * EXCLUDE t, {AQI_OF_TENTHS_SQL} AS aqi FROM (
  SELECT *, CAST(round(pm2_5_nowcast * 1000000) AS BIGINT) // 100000 AS t FROM (
    SELECT sensor_index, to_timestamp(hour * 3600) AS hour_start, CAST(count(*) AS INTEGER) AS hours,
           round(sum(factor ** age * c) / sum(factor ** age), 6) AS pm2_5_nowcast
    FROM seen GROUP BY sensor_index, hour HAVING count(*) FILTER (WHERE age <= 2) >= 2))"""
