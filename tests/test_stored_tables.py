"""Jobs over tables that already hold data: merges, corrections, late loads, the whole chain and published cards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from aerosift.operators import dashboard, quality
from aerosift.plans import publish, runs
from aerosift.sources import raw_load
from aerosift.sources.tables import read_table


def _reading(record_id, sensor, at, pm=10.0, **other):
    """A made-up valid reading."""
    values = dict(record_id=record_id, doc_id=str(record_id), api_version="v", time_stamp=at, data_time_stamp=at, sensor_index=sensor,
                  name="n", location_type=0, latitude=1.0 * sensor, longitude=2.0, channel_flags=0, confidence=90, humidity=50,
                  temperature=60, pressure=1000.0, pm1_0=1.0, pm2_5=pm, pm2_5_a=pm, pm2_5_b=pm, pm2_5_alt=pm, pm10_0=1.0, load_ts=at)
    return values | other


def _frame(spark, rows):
    from aerosift import schemas

    names = schemas.RAW_READINGS.fieldNames()
    return spark.createDataFrame([tuple(r[c] for c in names) for r in rows], schemas.RAW_READINGS)


def _at(day, hour=0, minute=0):
    return dt.datetime(2025, 3, day, hour, minute, tzinfo=dt.timezone.utc)


def _places(spark):
    return spark.createDataFrame([(1, "Town", "", "AA", 1.0, 2.0)], "place_id bigint, name string, admin1 string, cc string, lat double, lon double")


def test_catch_up_adds_what_the_log_lacks(spark, sf_small, tmp_path):
    got = runs.catch_up_raw_load(spark, sf_small, str(tmp_path))
    log = read_table(spark, sf_small, "raw_loads")
    want = raw_load.load_raw_readings(read_table(spark, sf_small, "sensor_documents")).join(log, "doc_id", "left_anti")
    assert got.count() == want.count() > 0 and got.drop("record_id", "load_ts").exceptAll(want.drop("record_id", "load_ts")).count() == 0
    assert got.agg(F.min("record_id")).first()[0] > log.agg(F.max("record_id")).first()[0]
    counts = {r.stage: r.rows for r in spark.read.parquet(f"{tmp_path}/stage_counts").collect()}
    assert counts["raw_written"] == got.count() and counts["documents_read"] == sum(n for s, n in counts.items() if s != "documents_read")
    rows = got.count()
    assert runs.catch_up_raw_load(spark, sf_small, str(tmp_path)).count() == rows
    again = {r.stage: r.rows for r in spark.read.parquet(f"{tmp_path}/stage_counts").collect()}
    assert again == {"documents_read": counts["documents_read"], "documents_known": counts["documents_read"], "documents_quarantined": 0, "raw_written": 0}


def test_whole_chain_runs_twice_with_one_result(spark, sf_tiny, tmp_path):
    first = runs.api_to_mart(spark, sf_tiny, str(tmp_path)).collect()
    counts = {r.stage: r.rows for r in spark.read.parquet(f"{tmp_path}/stage_counts").collect()}
    raw = spark.read.parquet(f"{tmp_path}/raw_readings")
    assert len(first) == counts["mart_added"] > 0 and counts["raw_written"] == raw.count()
    assert counts["records_written"] == quality.validate_readings(raw).count()
    again = runs.api_to_mart(spark, sf_tiny, str(tmp_path)).collect()
    assert sorted(again, key=str) == sorted(first, key=str)
    counts = {r.stage: r.rows for r in spark.read.parquet(f"{tmp_path}/stage_counts").collect()}
    assert {s for s, n in counts.items() if n} == {"documents_read", "documents_known"}


def test_every_document_is_traced(spark):
    body = '{"api_version": "v", "time_stamp": 1740787200, "data_time_stamp": 1740787200, "sensor": {"sensor_index": 1}}'
    docs = spark.createDataFrame([("once", _at(1), body), ("twice", _at(1), body), ("bad", _at(1), "{"), ("lost", _at(1), body), ("lost", _at(1), body),
                                  ("bad but loaded", _at(1), "[]")], "doc_id string, landed_at timestamp, body string")
    loads = spark.createDataFrame([(5, "once", _at(2)), (9, "twice", _at(2)), (7, "twice", _at(3)), (1, "gone", _at(2)), (2, "gone", _at(2)),
                                   (3, "bad but loaded", _at(2))], "record_id bigint, doc_id string, load_ts timestamp")
    got = {r.doc_id: (r.status, r.loads, r.first_record_id) for r in raw_load.trace_documents(docs, loads).collect()}
    assert got == {"once": ("loaded", 1, 5), "twice": ("reloaded", 2, 7), "gone": ("orphan", 2, 1), "bad but loaded": ("loaded", 1, 3),
                   "bad": ("malformed", 0, None), "lost": ("missing", 0, None)}


def test_published_cards_change_together(spark, tmp_path):
    from aerosift import schemas

    row = (_at(1), _at(1, 0, 30), 1, "Town", "", "AA", 1.0, 2.0, 3, *[10.0] * 6, 0, *[10.0] * 5, 90.0, 42)
    mart = spark.createDataFrame([row], schemas.AIR_QUALITY_STATS)
    listed = publish.publish_cards(spark, mart, f"{tmp_path}/cards")
    assert {r.card: r.row_count for r in listed.collect()}["exceedances_by_city"] == 0 and listed.count() == 11
    assert publish.read_card(spark, f"{tmp_path}/cards", "highest_aqi_cities").collect() == dashboard.highest_aqi_cities(mart).collect()
    # A refresh that breaks off has no list of cards yet, so readers keep the whole earlier one.
    dashboard.average_aqi(mart.where("false")).write.parquet(f"{tmp_path}/cards/version=2/average_aqi")
    assert publish.read_card(spark, f"{tmp_path}/cards", "average_aqi").first().rows == 1
    publish.publish_cards(spark, mart.where("false"), f"{tmp_path}/cards")
    assert publish.read_card(spark, f"{tmp_path}/cards", "average_aqi").first().rows == 0
