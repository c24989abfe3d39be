"""Every validation bound, NULL and NaN, one field changed at a time."""

from __future__ import annotations

import math

import pytest

from aerosift import schemas
from aerosift.operators import quality

BASE = dict(record_id=1, doc_id="d", api_version="v1", time_stamp=None, data_time_stamp=None,
            sensor_index=1, name="sensor-0", location_type=0, latitude=10.25, longitude=20.5,
            channel_flags=0, confidence=100, humidity=40, temperature=68, pressure=1000.25,
            pm1_0=6.0, pm2_5=10.0, pm2_5_a=10.2, pm2_5_b=9.8, pm2_5_alt=7.0, pm10_0=13.0, load_ts=None)

NAN = math.nan
CHANGES = [
    ("record_id", 1, 0), ("sensor_index", 1, 0), ("name", "", "x" * 65), ("name", "Ж" * 64, "Ж" * 65),
    ("location_type", 1, 2), ("location_type", 0, -1), ("latitude", 90.0, 90.01), ("latitude", -90.0, NAN),
    ("longitude", -180.0, 180.01), ("channel_flags", 99, -1), ("confidence", 60, 59), ("confidence", 100, 101),
    ("humidity", 0, -1), ("humidity", 100, 101), ("temperature", -76, -77), ("temperature", 176, 177),
    ("pressure", 0.01, 0.0), ("pressure", 1.0, NAN), ("pm1_0", 9999.0, -0.01), ("pm1_0", 1.234, NAN),
    ("pm10_0", 0.0, NAN), ("pm2_5", 500.0, 500.01), ("pm2_5_a", 0.0, -0.01), ("pm2_5_b", 0.0, NAN),
    ("pm2_5_alt", 500.0, 500.01), ("pm1_0", math.inf, None),
]


def _frame(spark, rows):
    import datetime as dt

    ts = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    full = [{**BASE, "time_stamp": ts, "data_time_stamp": ts, "load_ts": ts, **r} for r in rows]
    names = schemas.RAW_READINGS.fieldNames()
    return spark.createDataFrame([tuple(r[n] for n in names) for r in full], schemas.RAW_READINGS)


@pytest.mark.parametrize("field,ok,bad", CHANGES)
def test_bounds(spark, field, ok, bad):
    df = _frame(spark, [{"record_id": 1, field: ok}, {"record_id": 2, field: bad}])
    if field == "record_id":
        df = _frame(spark, [{"record_id": ok}, {"record_id": bad, "sensor_index": 2}])
    valid = {r.record_id for r in quality.validate_readings(df).collect()}
    rejected = {r.record_id: r.failed_rules for r in quality.rejected_readings(df).collect()}
    bad_id = 0 if field == "record_id" else 2
    assert (1 in valid) and (bad_id not in valid)
    assert rejected[bad_id] == [field]


def test_null_fails_every_field(spark):
    fields = [f for f in quality.VALID_COLUMNS if f not in ("record_id", "time_stamp")]
    rows = [{"record_id": i + 1, f: None} for i, f in enumerate(fields)]
    rejected = {r.record_id: r.failed_rules for r in quality.rejected_readings(_frame(spark, rows)).collect()}
    assert rejected == {i + 1: [f] for i, f in enumerate(fields)}


def test_valid_plus_rejected_is_input(spark, sf_small):
    from aerosift.sources.tables import read_table

    raw = read_table(spark, sf_small, "raw_readings")
    assert quality.validate_readings(raw).count() + quality.rejected_readings(raw).count() == raw.count()
