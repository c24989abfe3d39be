"""The detail layer: sensors, records, weather, particles and sensor locations.

Each table has a batch form (build from valid readings) and a merge form (fold a
new batch into an existing table).  Merges are anti-joins and unions on the
table key, so reruns are idempotent and no row passes through the driver.
First-wins and last-wins choices are aggregations (``min_by``/``max_by``) that
Spark pre-aggregates per partition, so a sensor with a third of all readings
does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerosift.functions.timeparts import window_start
from aerosift.schemas import PARTICLE_COLUMNS, WEATHER_COLUMNS

SENSOR_ATTRS = ("name", "location_type", "channel_flags", "confidence")


def _load_ts(load_ts: Column | None) -> Column:
    return (load_ts if load_ts is not None else F.current_timestamp()).cast("timestamp")


def first_sensor_attributes(valid: DataFrame) -> DataFrame:
    """Per sensor, the attributes of its valid row with the smallest record_id."""
    attrs = F.struct(*SENSOR_ATTRS)
    return (
        valid.groupBy("sensor_index")
        .agg(F.min_by(attrs, F.col("record_id")).alias("a"))
        .select("sensor_index", *[F.col(f"a.{c}").alias(c) for c in SENSOR_ATTRS])
    )


def merge_sensors(valid: DataFrame, target: DataFrame | None = None,
                  load_ts: Column | None = None) -> DataFrame:
    """Insert unseen sensors; a known sensor keeps its row forever."""
    batch = first_sensor_attributes(valid).withColumn("load_ts", _load_ts(load_ts))
    if target is None:
        return batch
    new = batch.join(target.select("sensor_index"), "sensor_index", "left_anti")
    return target.select(*batch.columns).unionByName(new)


def merge_records(valid: DataFrame, target: DataFrame | None = None,
                  load_ts: Column | None = None) -> DataFrame:
    """Insert unseen record ids with their sensor and time; known ids never change."""
    batch = valid.select("record_id", "sensor_index", "time_stamp").dropDuplicates(["record_id"])
    batch = batch.withColumn("load_ts", _load_ts(load_ts))
    if target is None:
        return batch
    new = batch.join(target.select("record_id"), "record_id", "left_anti")
    return target.select(*batch.columns).unionByName(new)


def weather_rows(valid: DataFrame, load_ts: Column | None = None) -> DataFrame:
    return valid.select("record_id", *WEATHER_COLUMNS).withColumn("load_ts", _load_ts(load_ts))


def particle_rows(valid: DataFrame, load_ts: Column | None = None) -> DataFrame:
    return valid.select("record_id", *PARTICLE_COLUMNS).withColumn("load_ts", _load_ts(load_ts))


def upsert_values(target: DataFrame, batch: DataFrame, value_columns: tuple[str, ...]) -> DataFrame:
    """Insert new ids, or overwrite all values of known ids; the first load_ts is kept.

    Values come from the batch when the **key** is in the batch (a null in the
    batch overwrites), which a per-value coalesce would get wrong.
    """
    b = batch.select("record_id", *value_columns, "load_ts").dropDuplicates(["record_id"])
    t = target.select("record_id", *value_columns, "load_ts")
    joined = t.alias("t").join(b.alias("b"), "record_id", "full_outer")
    in_batch = F.col("b.load_ts").isNotNull()
    return joined.select(
        "record_id",
        *[F.when(in_batch, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in value_columns],
        F.coalesce(F.col("t.load_ts"), F.col("b.load_ts")).alias("load_ts"),
        in_batch.alias("updated"),
    )


def upsert_measurements(records: DataFrame, weather: DataFrame, particles: DataFrame,
                        batch: DataFrame) -> DataFrame:
    """Fold a batch of corrected readings into the weather and particle tables.

    New record ids are inserted; known ids take every weather and particle value
    of the batch but keep their stored time (records never change) and their
    first load_ts.  ``updated`` marks ids that were in the batch.  Output: one
    row per record with its time, values, ``updated`` and ``load_ts``.
    """
    b = batch if "load_ts" in batch.columns else batch.withColumn("load_ts", F.current_timestamp())
    w = upsert_values(weather, b.select("record_id", *WEATHER_COLUMNS, "load_ts"), WEATHER_COLUMNS)
    p = upsert_values(particles, b.select("record_id", *PARTICLE_COLUMNS, "load_ts"), PARTICLE_COLUMNS)
    new_records = b.select("record_id", "time_stamp").join(records.select("record_id"), "record_id", "left_anti")
    times = records.select("record_id", "time_stamp").unionByName(new_records)
    return (
        times.join(w.withColumnRenamed("load_ts", "w_load_ts"), "record_id")
        .join(p.drop("updated"), "record_id")
        .select("record_id", "time_stamp", *WEATHER_COLUMNS, *PARTICLE_COLUMNS, "updated",
                F.col("w_load_ts").alias("load_ts"))
    )


def first_window_coordinates(valid: DataFrame) -> DataFrame:
    """Per sensor, its coordinates in its first 30-minute window (last row of that window).

    One aggregation: the row minimising ``(window_start, -record_id)``.
    """
    key = F.struct(window_start("time_stamp").alias("w"), (-F.col("record_id")).alias("neg_id"))
    return (
        valid.groupBy("sensor_index")
        .agg(F.min_by(F.struct("latitude", "longitude"), key).alias("p"),
             F.min(key.getField("w")).alias("first_window_start"))
        .select("sensor_index", F.col("p.latitude").alias("latitude"),
                F.col("p.longitude").alias("longitude"), "first_window_start")
    )


def merge_locations(points: DataFrame, geocoded: DataFrame | None = None,
                    target: DataFrame | None = None, load_ts: Column | None = None) -> DataFrame:
    """Sensor locations: coordinates and nearest city, inserted for unseen sensors only.

    ``points`` are candidate coordinates per sensor; ``geocoded`` is
    ``reverse_geocode(points_without_location, places)``.  Callers should anti-join
    ``points`` with ``target`` before geocoding, so known sensors are never looked up.
    """
    loc = geocoded.select("sensor_index", "latitude", "longitude", "city", "admin_area", "country_code")
    loc = loc.withColumn("load_ts", _load_ts(load_ts))
    if target is None:
        return loc
    new = loc.join(target.select("sensor_index"), "sensor_index", "left_anti")
    return target.select(*loc.columns).unionByName(new)


def check_integrity(sensors: DataFrame, records: DataFrame, weather: DataFrame,
                    particles: DataFrame, locations: DataFrame) -> DataFrame:
    """Count key violations of the five detail tables: eight checks, 0 on a correct build."""

    def dup_count(df: DataFrame, key: str, name: str) -> DataFrame:
        return (df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
                .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("violations"))
                .select(F.lit(name).alias("check_name"), "violations"))

    def orphan_count(child: DataFrame, parent: DataFrame, key: str, name: str) -> DataFrame:
        parents = parent.select(key).distinct()
        return (child.select(key).join(parents, key, "left_anti")
                .agg(F.count(F.lit(1)).cast("bigint").alias("violations"))
                .select(F.lit(name).alias("check_name"), "violations"))

    checks = [
        dup_count(sensors, "sensor_index", "sensors_pk"),
        dup_count(records, "record_id", "records_pk"),
        dup_count(weather, "record_id", "weather_pk"),
        dup_count(particles, "record_id", "particles_pk"),
        dup_count(locations, "sensor_index", "location_pk"),
        orphan_count(records, sensors, "sensor_index", "records_sensor_fk"),
        orphan_count(weather, records, "record_id", "weather_record_fk"),
        orphan_count(particles, records, "record_id", "particles_record_fk"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out
