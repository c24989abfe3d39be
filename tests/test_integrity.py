"""Broken detail tables, and stored mart windows that a fresh run would change."""

from __future__ import annotations

import datetime as dt

from aerosift.operators import detail
from aerosift.plans.replay import mart_replay_check
from test_stored_tables import _at, _frame, _places, _reading


def test_every_violation_is_counted(spark):
    ids = lambda name, values: spark.createDataFrame([(v,) for v in values], f"{name} bigint")
    records = spark.createDataFrame([(1, 10), (2, 10), (2, 10), (3, 99)], "record_id bigint, sensor_index bigint")
    got = detail.check_integrity(ids("sensor_index", [10, 10, 10, 11]), records, ids("record_id", [1, 2, 7]),
                                 ids("record_id", [1, 1, 8, 9]), ids("sensor_index", [10]))
    assert {r.check_name: r.violations for r in got.collect()} == {
        "sensors_pk": 2, "records_pk": 1, "weather_pk": 0, "particles_pk": 1, "location_pk": 0,
        "records_sensor_fk": 1, "weather_record_fk": 1, "particles_record_fk": 2}


def test_late_rows_show_as_changed_windows(spark):
    late = _at(1, 0, 10) + dt.timedelta(hours=9)
    raw = _frame(spark, [_reading(1, 1, _at(1)), _reading(2, 1, _at(1, 0, 10), load_ts=late), _reading(3, 2, _at(2)),
                         _reading(4, 1, _at(3), load_ts=_at(4)), _reading(5, 1, _at(3), 900.0)])
    got = {r.window_start.day: tuple(r)[1:] for r in mart_replay_check(raw, _places(spark)).collect()}
    assert got == {1: (1, 1, 1, 2), 3: (0, 1, 0, 1)}
