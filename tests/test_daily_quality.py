"""Uptime, indoor and outdoor air, and the humidity correction on small tables made up for the tests."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from aerosift.operators import health, readings


def at(day: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2025, 3, day, hour, minute)


def test_uptime_counts_each_due_slot_once_and_lists_silent_days(spark):
    raw = spark.createDataFrame(
        [(1, at(1, 0, 5)), (1, at(1, 23, 41)), (1, at(1, 23, 49)), (1, at(1, 23, 50)), (9, at(3))],
        "sensor_index bigint, time_stamp timestamp")
    watched = spark.createDataFrame(
        [(1, at(1, 23, 35)), (2, at(3)), (3, at(9)), (4, None), (2, at(3))], "sensor_id bigint, added_at timestamp")
    rows = health.sensor_uptime_by_day(raw, raw, watched).collect()
    assert sorted(map(tuple, rows)) == [
        (1, date(2025, 3, 1), 2, 2, 1.0), (1, date(2025, 3, 2), 144, 0, 0.0), (1, date(2025, 3, 3), 144, 0, 0.0),
        (2, date(2025, 3, 3), 144, 0, 0.0)]


def test_gap_uses_the_type_of_the_sensor(spark):
    valid = spark.createDataFrame(
        [(1, at(1, 5, 59), 10.0, 0), (1, at(1, 5), 20.0, 1), (2, at(1, 5, 1), 4.5, 1), (2, at(1, 6), 7.0, 0)],
        "sensor_index bigint, time_stamp timestamp, pm2_5 double, location_type int")
    sensors = spark.createDataFrame([(1, 1), (2, 0)], "sensor_index bigint, location_type int")
    places = spark.createDataFrame([(1, "CH", "", "Bern"), (2, "CH", "", "Bern")],
                                   "sensor_index bigint, country_code string, admin_area string, city string")
    rows = readings.indoor_outdoor_gap(valid, sensors, places).collect()
    assert sorted(tuple(r)[3:] for r in rows) == [(at(1, 5), 2, 1, 15.0, 4.5, 10.5), (at(1, 6), 0, 1, None, 7.0, None)]


def test_correction_leaves_out_readings_whose_channels_disagree(spark):
    valid = spark.createDataFrame(
        [(1, at(1, 0, 1), 12.0, 12.0, 12.0, 50), (1, at(1, 0, 2), 30.0, 40.0, 2.0, 50), (2, at(1), 20.0, 40.0, 0.0, 50),
         (3, at(1), 0.0, 0.0, 0.0, 100)],
        "sensor_index bigint, time_stamp timestamp, pm2_5 double, pm2_5_a double, pm2_5_b double, humidity int")
    rows = {r.sensor_index: tuple(r)[2:] for r in readings.humidity_corrected_aqi(valid).collect()}
    assert rows[1] == (2, 1, 21.0, 70, pytest.approx(7.728), 32)
    assert rows[2] == (1, 1, 20.0, 68, None, None)
    assert rows[3] == (1, 0, 0.0, 0, 0.0, 0)
