"""Every name, type and place that a sensor had, with the time for which each was valid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerosift.functions.timeparts import utc_date
from aerosift.operators.geo import reverse_geocode
from aerosift.operators.quality import VALID_READINGS_SQL

TRACKED = ("name", "location_type", "place_id")
PLACE = ("city", "admin_area", "country_code")


def _runs(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Join neighbouring rows of ``keys`` that agree in the tracked values, in order of ``valid_from``."""
    order = Window.partitionBy(*keys).orderBy("valid_from")
    state: Column = F.struct(*TRACKED)
    changed = (~state.eqNullSafe(F.lag(state).over(order))).cast("int")
    return rows.withColumn("changed", changed).withColumn("run", F.sum("changed").over(order)) \
        .groupBy(*keys, "run", *TRACKED, *PLACE).agg(F.min("valid_from").alias("valid_from"), F.sum("readings").alias("readings")).drop("run")


def sensor_history(valid: DataFrame, places: DataFrame) -> DataFrame:
    """The periods in which a sensor kept its name, location type and nearest place.

    Of several readings with one time_stamp the one with the largest ``record_id``
    counts.  Each spot is geocoded once, whatever the number of readings there.

    Readings are first joined into runs within each day, so a sensor with very
    many readings is spread over its days; only the days' runs are then put in
    order for a whole sensor.
    """
    values = F.struct("name", "location_type", "latitude", "longitude")
    latest = valid.groupBy("sensor_index", "time_stamp").agg(F.max_by(values, "record_id").alias("v")).select(
        "sensor_index", F.col("time_stamp").alias("valid_from"), "v.*", F.lit(1).cast("bigint").alias("readings"))
    spots = valid.select("latitude", "longitude").distinct().withColumn("sensor_index", F.monotonically_increasing_id())
    nearest = reverse_geocode(spots, places).select("latitude", "longitude", "place_id", *PLACE)
    rows = latest.join(nearest, ["latitude", "longitude"], "left").withColumn("day", utc_date("valid_from"))
    periods = _runs(_runs(rows, ["sensor_index", "day"]), ["sensor_index"])
    following = F.lead("valid_from").over(Window.partitionBy("sensor_index").orderBy("valid_from"))
    return periods.withColumn("valid_to", following).select(
        "sensor_index", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), "name", "location_type", "place_id",
        *PLACE, "readings")


# In SQL (DuckDB dialect) over raw_readings and places, comparing every spot with every place.
SENSOR_HISTORY_SQL = f"""
WITH latest AS (SELECT * FROM ({VALID_READINGS_SQL}) QUALIFY row_number() OVER (PARTITION BY sensor_index, time_stamp ORDER BY record_id DESC) = 1),
spots AS (
  SELECT latitude, longitude, arg_min(p, (d, p.place_id)) AS p FROM (
    SELECT latitude, longitude, p, (p.lat - latitude) * (p.lat - latitude) + (p.lon - longitude) * (p.lon - longitude) AS d
    FROM (SELECT DISTINCT latitude, longitude FROM latest), places p) GROUP BY ALL),
marked AS (
  SELECT *, (name, location_type, p.place_id) IS DISTINCT FROM lag((name, location_type, p.place_id)) OVER o AS changed
  FROM latest JOIN spots USING (latitude, longitude) WINDOW o AS (PARTITION BY sensor_index ORDER BY time_stamp)),
numbered AS (SELECT *, sum(changed::INT) OVER (PARTITION BY sensor_index ORDER BY time_stamp) AS run FROM marked),
periods AS (
  SELECT sensor_index, run, min(time_stamp) AS valid_from, any_value(name) AS name, any_value(location_type) AS location_type,
         any_value(p) AS p, count(*) AS readings FROM numbered GROUP BY sensor_index, run)
SELECT sensor_index, valid_from, lead(valid_from) OVER o AS valid_to, valid_to IS NULL AS is_current, name, location_type,
       p.place_id AS place_id, p.name AS city, p.admin1 AS admin_area, p.cc AS country_code, readings
FROM periods WINDOW o AS (PARTITION BY sensor_index ORDER BY valid_from)"""
