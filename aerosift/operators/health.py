"""Sensor and ingest health checks over the raw table and the watch list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerosift.functions.timeparts import floor_to_seconds, seconds_between, utc_date
from aerosift.operators.quality import VALID_READINGS_SQL


def silent_sensors(watched: DataFrame, valid: DataFrame, raw: DataFrame) -> DataFrame:
    """Watched sensors without a valid reading in the last 24 hours of the data, or ever.

    The reference time is the newest raw time_stamp, a scalar subquery, so the
    whole check stays one distributed query.
    """
    newest = raw.select(F.max("time_stamp")).scalar()
    last = valid.groupBy(F.col("sensor_index").alias("sensor_id")).agg(
        F.max("time_stamp").alias("last_valid_at"))
    out = watched.select("sensor_id", "added_at", "label").join(last, "sensor_id", "left")
    recent = F.col("last_valid_at") >= newest - F.expr("INTERVAL 24 HOURS")
    return out.where(F.col("last_valid_at").isNull() | ~recent).select(
        "sensor_id", "added_at", "label", "last_valid_at",
        F.col("last_valid_at").isNull().alias("never_valid"))


def stale_sensors(raw: DataFrame, max_lag_seconds: int = 3600) -> DataFrame:
    """Sensors whose measurement time lags the poll time by more than ``max_lag_seconds``."""
    lag = seconds_between("time_stamp", "data_time_stamp")
    return (
        raw.where(F.col("sensor_index").isNotNull())
        .groupBy("sensor_index").agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.count_if(lag > max_lag_seconds).cast("bigint").alias("stale_rows"),
            F.max(lag).cast("bigint").alias("max_lag_seconds"),
        )
        .where(F.col("stale_rows") > 0)
        .select("sensor_index", "rows", "stale_rows",
                (F.col("stale_rows") / F.col("rows")).cast("double").alias("stale_share"),
                "max_lag_seconds")
    )


def repeated_measurements(raw: DataFrame) -> DataFrame:
    """Measurements (sensor, data_time_stamp) that arrived in more than one raw row.

    ``same_values`` compares the smallest and largest value tuple under Spark's
    total ordering, where nulls equal nulls and NaN equals NaN.
    """
    vals = F.struct("pm2_5", "pm2_5_a", "pm2_5_b", "humidity", "temperature", "pressure")
    return (
        raw.where(F.col("sensor_index").isNotNull())
        .groupBy("sensor_index", "data_time_stamp").agg(
            F.count(F.lit(1)).cast("bigint").alias("copies"),
            F.count_distinct("doc_id").cast("bigint").alias("distinct_docs"),
            F.min("record_id").alias("first_record_id"),
            F.max("record_id").alias("last_record_id"),
            F.min(vals).eqNullSafe(F.max(vals)).alias("same_values"),
        )
        .where(F.col("copies") > 1)
    )


def reloaded_documents(raw: DataFrame) -> DataFrame:
    """Documents loaded into more than one raw row, with the extra record ids to retire."""
    return (
        raw.groupBy("doc_id").agg(
            F.count(F.lit(1)).cast("bigint").alias("loads"),
            F.min("record_id").alias("kept_record_id"),
            F.array_sort(F.collect_list("record_id")).alias("ids"),
            F.min("load_ts").alias("first_load_ts"),
            F.max("load_ts").alias("last_load_ts"),
        )
        .where(F.col("loads") > 1)
        .select("doc_id", "loads", "kept_record_id", F.slice("ids", 2, F.size("ids")).alias("extra_record_ids"),
                "first_load_ts", "last_load_ts")
    )


def sensor_renames(valid: DataFrame) -> DataFrame:
    """Sensors that reported more than one name: kept (first), last, and all names."""
    return (
        valid.groupBy("sensor_index").agg(
            F.min_by("name", "record_id").alias("kept_name"),
            F.max_by("name", "record_id").alias("last_name"),
            F.array_sort(F.collect_set("name")).alias("names"),
        )
        .where(F.size("names") > 1)
    )


def sensor_moves(valid: DataFrame, locations: DataFrame) -> DataFrame:
    """Sensors with more than one reported position, and their largest shift from the frozen one."""
    frozen = locations.select("sensor_index", F.col("latitude").alias("frozen_latitude"),
                              F.col("longitude").alias("frozen_longitude"))
    moved = valid.groupBy("sensor_index").agg(
        F.count_distinct("latitude", "longitude").cast("bigint").alias("positions"))
    shift = F.sqrt((F.col("latitude") - F.col("frozen_latitude")) ** 2
                   + (F.col("longitude") - F.col("frozen_longitude")) ** 2)
    shifts = (valid.select("sensor_index", "latitude", "longitude").join(frozen, "sensor_index")
              .groupBy("sensor_index").agg(F.max(shift).cast("double").alias("max_shift_deg")))
    return (moved.where(F.col("positions") > 1).join(frozen, "sensor_index").join(shifts, "sensor_index")
            .select("sensor_index", "positions", "frozen_latitude", "frozen_longitude", "max_shift_deg"))


def top_reporting_sensors(raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sensors with the most raw rows, and their share of all rows."""
    rows = raw.where(F.col("sensor_index").isNotNull())
    total = rows.select(F.count(F.lit(1))).scalar()
    counts = rows.groupBy("sensor_index").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    top = counts.orderBy(F.col("rows").desc(), F.col("sensor_index").asc()).limit(k)
    w = Window.orderBy(F.col("rows").desc(), F.col("sensor_index").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "sensor_index", "rows",
                      (F.col("rows") / total).cast("double").alias("share"))


def watch_list_coverage(watched: DataFrame, polls: DataFrame, raw: DataFrame) -> DataFrame:
    """Watched ids versus what arrives: polls, successful polls and raw rows per id."""
    w = watched.select("sensor_id", F.lit(True).alias("watched")).dropDuplicates(["sensor_id"])
    p = polls.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("polls"),
                                       F.count_if(F.col("status") == 200).alias("ok_polls"))
    r = (raw.where(F.col("sensor_index").isNotNull())
         .groupBy(F.col("sensor_index").alias("sensor_id")).agg(F.count(F.lit(1)).alias("raw_rows")))
    ids = w.select("sensor_id").unionByName(r.select("sensor_id")).distinct()
    out = ids.join(w, "sensor_id", "left").join(p, "sensor_id", "left").join(r, "sensor_id", "left")
    watched_c = F.coalesce(F.col("watched"), F.lit(False))
    raw_rows = F.coalesce(F.col("raw_rows"), F.lit(0)).cast("bigint")
    return out.select(
        "sensor_id", watched_c.alias("watched"),
        F.coalesce(F.col("polls"), F.lit(0)).cast("bigint").alias("polls"),
        F.coalesce(F.col("ok_polls"), F.lit(0)).cast("bigint").alias("ok_polls"),
        raw_rows.alias("raw_rows"),
        F.when(~watched_c, "unwatched").when(raw_rows == 0, "silent").otherwise("ok").alias("status"),
    )


# Reference SQL (DuckDB dialect) over the stored tables, used by tests.
STALE_SENSORS_SQL = """
SELECT sensor_index, count(*) AS rows,
       count(*) FILTER (WHERE lag > 3600) AS stale_rows,
       count(*) FILTER (WHERE lag > 3600) / count(*) AS stale_share,
       max(lag) AS max_lag_seconds
FROM (SELECT sensor_index,
             CAST(floor((epoch_us(time_stamp) - epoch_us(data_time_stamp)) / 1000000) AS BIGINT) AS lag
      FROM raw_readings WHERE sensor_index IS NOT NULL)
GROUP BY sensor_index HAVING count(*) FILTER (WHERE lag > 3600) > 0"""

TOP_REPORTING_SENSORS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rows DESC, sensor_index) AS INTEGER) AS rank, sensor_index, rows,
       rows / sum(rows) OVER () AS share
FROM (SELECT sensor_index, count(*) AS rows FROM raw_readings WHERE sensor_index IS NOT NULL GROUP BY ALL)
ORDER BY rank LIMIT 10"""

RELOADED_DOCUMENTS_SQL = """
SELECT doc_id, count(*) AS loads, min(record_id) AS kept_record_id,
       list_sort(list(record_id))[2:] AS extra_record_ids,
       min(load_ts) AS first_load_ts, max(load_ts) AS last_load_ts
FROM raw_readings GROUP BY doc_id HAVING count(*) > 1"""

WATCH_LIST_COVERAGE_SQL = """
WITH ids AS (SELECT sensor_id FROM watched_sensors
             UNION SELECT sensor_index FROM raw_readings WHERE sensor_index IS NOT NULL),
p AS (SELECT sensor_id, count(*) AS polls, count(*) FILTER (WHERE status = 200) AS ok_polls
      FROM poll_responses GROUP BY ALL),
r AS (SELECT sensor_index AS sensor_id, count(*) AS raw_rows FROM raw_readings
      WHERE sensor_index IS NOT NULL GROUP BY ALL)
SELECT i.sensor_id, w.sensor_id IS NOT NULL AS watched, coalesce(p.polls, 0) AS polls,
       coalesce(p.ok_polls, 0) AS ok_polls, coalesce(r.raw_rows, 0) AS raw_rows,
       CASE WHEN w.sensor_id IS NULL THEN 'unwatched' WHEN coalesce(r.raw_rows, 0) = 0 THEN 'silent'
            ELSE 'ok' END AS status
FROM ids i LEFT JOIN watched_sensors w USING (sensor_id) LEFT JOIN p USING (sensor_id)
LEFT JOIN r USING (sensor_id)"""


def sensor_uptime_by_day(raw: DataFrame, valid: DataFrame, watched: DataFrame, slot_seconds: int = 600) -> DataFrame:
    """Share of the due polls of each watched sensor and UTC day that gave a valid reading.

    Polls are due in slots of ``slot_seconds`` from the sensor's ``added_at`` on, on
    every day from the first to the last reading of ``raw``.  A slot counts once,
    however many readings it holds.  A sensor listed twice counts from its first entry.
    """
    slot, day_micros = slot_seconds * 1_000_000, 86_400_000_000
    added = F.unix_micros(F.min("added_at"))
    sensors = watched.where("sensor_id is not null and added_at is not null").groupBy("sensor_id") \
        .agg((added + F.pmod(-added, F.lit(slot))).alias("first_slot"))
    first_day = raw.agg(F.min(utc_date("time_stamp"))).scalar()
    last_day = raw.agg(F.max(utc_date("time_stamp"))).scalar()
    spans = sensors.withColumn("first_day", F.greatest(first_day, utc_date(F.timestamp_micros("first_slot")))) \
        .withColumn("last_day", last_day)
    days = spans.select("sensor_id", "first_slot", F.explode(
        F.when(F.col("first_day") <= F.col("last_day"), F.sequence("first_day", "last_day"))).alias("day"))
    start = F.unix_date("day").cast("bigint") * day_micros
    due = days.select("sensor_id", "day", (
        (start + day_micros - F.greatest(start, F.col("first_slot"))) / slot).cast("bigint").alias("expected"))
    answered = valid.select(F.col("sensor_index").alias("sensor_id"), floor_to_seconds("time_stamp", slot_seconds).alias("slot")) \
        .distinct().join(sensors, "sensor_id").where(F.unix_micros("slot") >= F.col("first_slot")) \
        .groupBy("sensor_id", utc_date("slot").alias("day")).agg(F.count("*").alias("answered"))
    return due.join(answered, ["sensor_id", "day"], "left").select(
        "sensor_id", "day", "expected", F.coalesce("answered", F.lit(0)).alias("answered"),
        (F.coalesce("answered", F.lit(0)) / F.col("expected")).alias("uptime"))


SILENT_SENSORS_SQL = f"""
WITH last AS (SELECT sensor_index, max(time_stamp) AS last_valid_at FROM ({VALID_READINGS_SQL}) GROUP BY sensor_index)
SELECT sensor_id, added_at, label, last_valid_at, last_valid_at IS NULL AS never_valid
FROM watched_sensors LEFT JOIN last ON sensor_id = sensor_index
WHERE last_valid_at IS NULL OR last_valid_at < (SELECT max(time_stamp) FROM raw_readings) - INTERVAL 24 HOUR"""

SENSOR_RENAMES_SQL = f"""
SELECT sensor_index, arg_min(name, record_id) AS kept_name, arg_max(name, record_id) AS last_name,
       list_sort(list(DISTINCT name)) AS names
FROM ({VALID_READINGS_SQL}) GROUP BY sensor_index HAVING count(DISTINCT name) > 1"""

REPEATED_MEASUREMENTS_SQL = """
SELECT sensor_index, data_time_stamp, count(*) AS copies, count(DISTINCT doc_id) AS distinct_docs,
       min(record_id) AS first_record_id, max(record_id) AS last_record_id,
       count(DISTINCT (pm2_5, pm2_5_a, pm2_5_b, humidity, temperature, pressure)) = 1 AS same_values
FROM raw_readings WHERE sensor_index IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""
