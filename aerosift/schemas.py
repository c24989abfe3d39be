"""Declared schemas of every stored table, so empty or missing tables still have a shape."""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _D, _S, _TS, _DT = (
    T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(),
    T.TimestampType(), T.DateType(),
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PARTICLE_COLUMNS = ("pm1_0", "pm2_5", "pm2_5_a", "pm2_5_b", "pm2_5_alt", "pm10_0")
WEATHER_COLUMNS = ("humidity", "temperature", "pressure")

POLL_RESPONSES = _struct(
    ("sensor_id", _L), ("polled_at", _TS), ("status", _I), ("error", _S), ("body", _S)
)
WATCHED_SENSORS = _struct(("sensor_id", _L), ("added_at", _TS), ("label", _S))
SENSOR_DOCUMENTS = _struct(("doc_id", _S), ("landed_at", _TS), ("body", _S))
LANDED_DOCUMENTS = _struct(
    ("doc_id", _S), ("sensor_id", _L), ("polled_at", _TS), ("landed_date", _DT), ("body", _S)
)
PLACES = _struct(
    ("place_id", _L), ("name", _S), ("admin1", _S), ("cc", _S), ("lat", _D), ("lon", _D)
)

# The typed columns a sensor document flattens into.
READING_FIELDS = (
    ("api_version", _S), ("time_stamp", _TS), ("data_time_stamp", _TS),
    ("sensor_index", _L), ("name", _S), ("location_type", _I),
    ("latitude", _D), ("longitude", _D), ("channel_flags", _I), ("confidence", _I),
    ("humidity", _I), ("temperature", _I), ("pressure", _D),
    ("pm1_0", _D), ("pm2_5", _D), ("pm2_5_a", _D), ("pm2_5_b", _D), ("pm2_5_alt", _D),
    ("pm10_0", _D),
)
FLAT_DOCUMENTS = _struct(("doc_id", _S), *READING_FIELDS)
RAW_READINGS = _struct(("record_id", _L), ("doc_id", _S), *READING_FIELDS, ("load_ts", _TS))

SENSORS = _struct(
    ("sensor_index", _L), ("name", _S), ("location_type", _I), ("channel_flags", _I),
    ("confidence", _I), ("load_ts", _TS),
)
RECORDS = _struct(("record_id", _L), ("sensor_index", _L), ("time_stamp", _TS), ("load_ts", _TS))
WEATHER_CONDITION = _struct(
    ("record_id", _L), ("humidity", _I), ("temperature", _I), ("pressure", _D), ("load_ts", _TS)
)
PARTICLES = _struct(("record_id", _L), *[(c, _D) for c in PARTICLE_COLUMNS], ("load_ts", _TS))
SENSOR_LOCATION = _struct(
    ("sensor_index", _L), ("latitude", _D), ("longitude", _D), ("city", _S),
    ("admin_area", _S), ("country_code", _S), ("load_ts", _TS),
)

AIR_QUALITY_STATS = _struct(
    ("window_start", _TS), ("window_end", _TS), ("sensor_index", _L), ("city", _S),
    ("admin_area", _S), ("country_code", _S), ("latitude", _D), ("longitude", _D),
    ("measurements", _L), ("pm2_5_avg", _D), ("pm2_5_a_avg", _D), ("pm2_5_b_avg", _D),
    ("pm2_5_alt_avg", _D), ("pm2_5_max", _D), ("pm2_5_min", _D), ("exceed_35_cnt", _L),
    ("pm1_0_avg", _D), ("pm10_0_avg", _D), ("temperature_avg", _D), ("humidity_avg", _D),
    ("pressure_avg", _D), ("confidence_avg", _D), ("aqi", _I),
)
MART_COLUMNS = tuple(f.name for f in AIR_QUALITY_STATS.fields)

FETCH_FAILURES = _struct(
    ("sensor_id", _L), ("polled_at", _TS), ("status", _I), ("failure_class", _S), ("error", _S)
)
QUARANTINE = _struct(("doc_id", _S), ("landed_at", _TS), ("reason", _S))

