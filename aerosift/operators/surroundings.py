"""Sensors compared with those around them, and bad air that spreads over several.

Neighbours are found by equi-joins on grid cells.  Distances are planar in degrees,
rounded to six decimals, with no wrap at ±180°.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerosift.operators.graph import connected_components
from aerosift.operators.mart import SENSOR_CTES

_ROUNDING = 1e-6


def _cells(size: float) -> dict[str, Column]:
    return {"cy": F.floor(F.col("latitude") / F.lit(size)).cast("bigint"), "cx": F.floor(F.col("longitude") / F.lit(size)).cast("bigint")}


def _steps(*ranges: range) -> Column:
    """All combinations of steps as an array of structs ``s0, s1, ...``."""
    combined = [()]
    for steps in ranges:
        combined = [(*c, s) for c in combined for s in steps]
    return F.array(*[F.struct(*[F.lit(s).alias(f"s{i}") for i, s in enumerate(c)]) for c in combined])


def _apart(other: str) -> Column:
    return F.round(F.sqrt((F.col("latitude") - F.col(f"{other}_latitude")) ** 2 + (F.col("longitude") - F.col(f"{other}_longitude")) ** 2), 6)


def cross_check_sensors(daily: DataFrame, sensors: DataFrame, points: DataFrame, radius: float = 0.5) -> DataFrame:
    """How far each sensor's daily PM2.5 lies from the median of the sensors around it.

    Neighbours are the other sensors of the same location type within ``radius``
    degrees that have a value on that day.  Days without neighbours don't count, and
    a sensor that never has any is left out.

    Sensors don't move here, so pairs are formed once and not for each day.  The
    median is an aggregate that Spark merges from partial ones, so no task
    gathers the neighbours of a crowded place.
    """
    placed = points.select("sensor_index", "latitude", "longitude").join(sensors.select("sensor_index", "location_type"), "sensor_index") \
        .withColumns(_cells(radius + _ROUNDING))
    around = placed.select(
        F.col("sensor_index").alias("neighbour"), F.col("latitude").alias("n_latitude"), F.col("longitude").alias("n_longitude"), "location_type",
        "cy", "cx", F.explode(_steps(range(-1, 2), range(-1, 2))).alias("step"),
    ).withColumns({"cy": F.col("cy") + F.col("step.s0"), "cx": F.col("cx") + F.col("step.s1")})
    pairs = placed.join(around, ["cy", "cx", "location_type"]).where(
        (F.col("sensor_index") != F.col("neighbour")) & (_apart("n") <= radius)).select("sensor_index", "neighbour")
    values = daily.select("sensor_index", "day", "pm2_5_avg")
    seen = pairs.join(values, "sensor_index").join(
        values.select(F.col("sensor_index").alias("neighbour"), "day", F.col("pm2_5_avg").alias("other")), ["neighbour", "day"])
    days = seen.groupBy("sensor_index", "day").agg((F.first("pm2_5_avg") - F.median("other")).alias("gap"))
    return days.groupBy("sensor_index").agg(
        F.count("*").alias("days"), F.round(F.avg("gap"), 6).alias("mean_gap"), F.round(F.avg(F.abs("gap")), 6).alias("mean_abs_gap"),
    ).join(seen.select("sensor_index", "neighbour").distinct().groupBy("sensor_index").agg(F.count("*").alias("neighbours")), "sensor_index") \
        .select("sensor_index", "days", "neighbours", "mean_gap", "mean_abs_gap")


def pollution_events(daily: DataFrame, locations: DataFrame, threshold: float = 35.0, radius: float = 1.0) -> DataFrame:
    """Regional events: bad-air days of sensors, chained over nearby sensors and following days.

    A day is bad above ``threshold``.  Two bad days belong together if they are at most
    one day and ``radius`` degrees apart, and so do all that such links connect.

    All sensors of a grid cell are within ``radius`` of each other, so a cell's bad
    days of one date are one node of the graph, however many sensors it has.  Spots
    are compared only between neighbouring cells, each spot once for a date.
    """
    size = radius / math.sqrt(2.0) * (1.0 - 1e-12)
    reach = range(-2, 3)
    number = F.unix_date("day").cast("bigint")

    def node(day: Column, cy: Column, cx: Column) -> Column:
        # 21 bits for each cell number are enough for cells of 0.0004 degrees.
        return F.shiftleft(day + (1 << 19), 42) + F.shiftleft(cy + (1 << 20), 21) + cx + (1 << 20)

    bad = daily.where(F.round("pm2_5_avg", 6) > threshold).select("sensor_index", "day", "pm2_5_avg") \
        .join(locations.select("sensor_index", "latitude", "longitude", "country_code", "admin_area", "city"), "sensor_index") \
        .withColumns(_cells(size)).withColumn("node", node(number, F.col("cy"), F.col("cx")))
    spots = bad.select("node", number.alias("date"), "cy", "cx", "latitude", "longitude").distinct()
    # Each pair of cells and dates is visited from its later side only.
    steps = F.filter(_steps(range(0, 2), reach, reach), lambda s: (s.s0 == 1) | (s.s1 > 0) | ((s.s1 == 0) & (s.s2 > 0)))
    probes = spots.select(
        F.col("node").alias("src"), F.col("latitude").alias("p_latitude"), F.col("longitude").alias("p_longitude"), "date", "cy", "cx",
        F.explode(steps).alias("step"),
    ).withColumns({"date": F.col("date") + F.col("step.s0"), "cy": F.col("cy") + F.col("step.s1"), "cx": F.col("cx") + F.col("step.s2")})
    same_cell = spots.select("node", "date", "cy", "cx").distinct()
    follows = same_cell.select(F.col("node").alias("src"), (F.col("date") + 1).alias("date"), "cy", "cx") \
        .join(same_cell, ["date", "cy", "cx"]).select("src", F.col("node").alias("dst"))
    near = probes.where((F.col("step.s1") != 0) | (F.col("step.s2") != 0)).join(spots, ["date", "cy", "cx"]) \
        .where(_apart("p") <= radius).select("src", F.col("node").alias("dst")).distinct()
    labels = connected_components(near.unionByName(follows))
    events = bad.join(labels, "node", "left").withColumn("event", F.coalesce("label", "node"))
    return events.groupBy("event").agg(
        F.min(F.struct("day", "sensor_index")).alias("first"), F.max("day").alias("event_end"), F.count("*").alias("sensor_days"),
        F.count_distinct("sensor_index").alias("sensors"), F.count_distinct(F.struct("country_code", "admin_area", "city")).alias("cities"),
        F.max("pm2_5_avg").alias("peak_pm2_5"),
    ).select(F.col("first.day").alias("event_start"), F.col("first.sensor_index").alias("first_sensor"),
             "event_end", "sensor_days", "sensors", "cities", "peak_pm2_5")


# In SQL (DuckDB dialect) over raw_readings, comparing every sensor with every other.
CROSS_CHECK_SENSORS_SQL = f"""
WITH {SENSOR_CTES},
daily AS (SELECT sensor_index, CAST(time_stamp AS DATE) AS day, avg(pm2_5) AS c FROM valid GROUP BY ALL),
placed AS (SELECT * FROM points JOIN (SELECT sensor_index, arg_min(location_type, record_id) AS kind FROM valid GROUP BY ALL) USING (sensor_index)),
near AS (
  SELECT a.sensor_index, b.sensor_index AS neighbour FROM placed a JOIN placed b ON a.kind = b.kind AND a.sensor_index <> b.sensor_index
  WHERE round(sqrt((a.latitude - b.latitude) ** 2 + (a.longitude - b.longitude) ** 2), 6) <= 0.5),
seen AS (
  SELECT n.sensor_index, n.neighbour, d.day, d.c, o.c AS other FROM near n JOIN daily d ON d.sensor_index = n.sensor_index
  JOIN daily o ON o.sensor_index = n.neighbour AND o.day = d.day),
gaps AS (SELECT sensor_index, day, any_value(c) - median(other) AS gap FROM seen GROUP BY ALL)
SELECT sensor_index, count(*) AS days, any_value(n) AS neighbours, round(avg(gap), 6) AS mean_gap, round(avg(abs(gap)), 6) AS mean_abs_gap
FROM gaps JOIN (SELECT sensor_index, count(DISTINCT neighbour) AS n FROM seen GROUP BY ALL) USING (sensor_index) GROUP BY sensor_index"""
