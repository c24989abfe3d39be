"""Document shapes: quarantine reasons, flattening, window scans and landing ids."""

from __future__ import annotations

import datetime as dt

from aerosift.sources import documents, landing

T0 = 1740787200  # 2025-03-01 00:00:00 UTC
GOOD = ('{"api_version": "v1", "time_stamp": %d, "data_time_stamp": %d, "sensor": {"sensor_index": 7, '
        '"name": " padded ", "location_type": 0, "latitude": 1.5, "longitude": 2.5, "humidity": 45.5, '
        '"temperature": "70", "pm2.5": 12.3, "pm10.0": 20, "extra": 1}}')

# Made-up document bodies covering every malformation.
BODIES = {
    "ok": GOOD % (T0, T0 - 60),
    "at_end": GOOD % (T0 + 1800, T0),
    "trunc": '{"api_version": "v1", "t',
    "trailing": GOOD % (T0, T0) + " xyz",
    "micros": GOOD % (T0 * 1_000_000, T0),
    "html": "<html>bad gateway</html>",
    "array": "[1, 2]",
    "ts_string": '{"time_stamp": "1740787200", "data_time_stamp": 1, "sensor": {}}',
    "no_ts": '{"data_time_stamp": 1, "sensor": {}}',
    "dts_null": '{"time_stamp": 1740787200, "data_time_stamp": null, "sensor": {}}',
    "no_sensor": '{"time_stamp": 1740787200, "data_time_stamp": 1}',
    "sensor_null": '{"time_stamp": 1740787200, "data_time_stamp": 1, "sensor": null}',
    "sensor_list": '{"time_stamp": 1740787200, "data_time_stamp": 1, "sensor": [1]}',
    "empty": '{"time_stamp": 1740787200.5, "data_time_stamp": 1, "sensor": {}}',
}
REASONS = {"trunc": "invalid_json", "trailing": "invalid_json", "micros": "no_time_stamp", "html": "invalid_json", "array": "invalid_json",
           "ts_string": "no_time_stamp", "no_ts": "no_time_stamp", "dts_null": "no_data_time_stamp",
           "no_sensor": "no_sensor", "sensor_null": "bad_sensor", "sensor_list": "bad_sensor"}


def _docs(spark):
    landed = dt.datetime(2025, 3, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(k, landed, b) for k, b in BODIES.items()]
    rows.append(("ok", landed, BODIES["ok"]))  # an identical re-landed copy
    return spark.createDataFrame(rows, "doc_id string, landed_at timestamp, body string")


def test_quarantine_reasons(spark):
    got = {r.doc_id: r.reason for r in documents.quarantine_malformed_documents(_docs(spark)).collect()}
    assert got == REASONS


def test_flatten(spark):
    rows = {r.doc_id: r for r in documents.flatten_documents(_docs(spark)).collect()}
    assert set(rows) == {"ok", "at_end", "empty"}
    ok = rows["ok"]
    assert ok.humidity == 46 and ok.temperature is None and ok.name == " padded "
    assert ok.pm2_5 == 12.3 and ok.pm10_0 == 20.0 and ok.pm2_5_b is None and ok.sensor_index == 7
    assert ok.time_stamp == dt.datetime(2025, 3, 1)
    assert rows["empty"].sensor_index is None and rows["empty"].name is None


def test_window_scan_is_half_open(spark):
    start, end = "2025-03-01 00:00:00", "2025-03-01 00:30:00"
    got = sorted(r.doc_id for r in documents.scan_documents_window(_docs(spark), start, end).collect())
    assert got == ["dts_null", "empty", "no_sensor", "ok", "ok", "sensor_list", "sensor_null"]


def test_failure_classes(spark):
    when = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(1, when, 200, None, "{}"), (1, when, 400, "e", "{}"), (1, when, 403, "e", "{}"),
            (1, when, 404, "e", "{}"), (1, when, 429, "e", "{}"), (1, when, 500, "e", "{}"),
            (1, when, None, "ConnectionError: refused", None), (1, when, None, "Read Timed Out", None),
            (1, when, None, "TooManyRedirects", None)]
    polls = spark.createDataFrame(rows, "sensor_id long, polled_at timestamp, status int, error string, body string")
    got = [r.failure_class for r in landing.classify_fetch_failures(polls).orderBy("status", "error").collect()]
    assert sorted(got) == sorted(["bad_request", "forbidden", "not_found", "rate_limited", "http_other",
                                  "connection", "timeout", "request"])
    landed = landing.land_poll_responses(polls.unionByName(polls)).collect()
    assert len(landed) == 1 and landed[0].landed_date == dt.date(2025, 3, 1)


def test_window_scan_reads_only_its_dates(spark, tmp_path):
    """The same documents come back from a store with date partitions, by default those of the first day."""
    import datetime as dt

    from aerosift.plans import reports
    from aerosift.sources import documents

    # Made-up documents: one on each side of midnight, one exactly on it, and one with its time in microseconds.
    midnight = 1_740_873_600
    rows = [(str(i), dt.datetime(2025, 3, 1, 23), f'{{"time_stamp": {t}}}', dt.date(2025, 3, day))
            for i, (t, day) in enumerate([(midnight - 1, 1), (midnight, 2), (midnight * 1_000_000, 2)])]
    docs = spark.createDataFrame(rows, "doc_id string, landed_at timestamp, body string, landed_date date")
    docs.drop("landed_date").write.parquet(f"{tmp_path}/sensor_documents.parquet")
    docs.write.partitionBy("landed_date").parquet(f"{tmp_path}/store")
    assert [r.doc_id for r in reports.scan_documents_window(spark, str(tmp_path)).collect()] == ["0"]
    stored = documents.scan_documents_window(spark.read.parquet(f"{tmp_path}/store"), "2025-03-02 00:00:00", "2025-03-03 00:00:00")
    assert [r.doc_id for r in stored.collect()] == ["1"]
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "landed_date" in plan[plan.index("PartitionFilters"):].split("]")[0]
    assert [r.documents for r in documents.landing_delay_quantiles(docs).collect()] == [1, 1]


def test_bodies_are_parsed_once(spark):
    """Filters and columns on parsed fields share one parse of each body."""
    docs = spark.createDataFrame([("a", dt.datetime(2025, 3, 1), "{}")], "doc_id string, landed_at timestamp, body string")
    for job in (documents.late_documents, documents.flatten_documents, documents.quarantine_malformed_documents):
        plan = job(docs)._jdf.queryExecution().optimizedPlan().toString().lower().replace("_", "")
        assert plan.count("parsejson") == 1


def test_copies_are_dropped_without_their_bodies(spark):
    """Bodies are parsed where they are read: no shuffle or sort carries them."""
    docs = _docs(spark)
    for job in (documents.landing_delay_quantiles, documents.flatten_documents, documents.quarantine_malformed_documents):
        plan = job(docs)._jdf.queryExecution().optimizedPlan().toString()
        assert "Aggregate [doc_id" in plan and "first(body" not in plan


def test_kinds_of_numbers(spark):
    """Whole, decimal and very large numbers count as numbers; strings and booleans don't."""
    # Made-up values of one field.
    values = {"1": 1.0, "2.5": 2.5, "1e300": 1e300, "12345678901234567890": 1.2345678901234567e19, '"3"': None, "true": None, "null": None}
    rows = [(v, dt.datetime(2025, 3, 1), f'{{"time_stamp": {T0}, "data_time_stamp": 1, "sensor": {{"pm2.5": {v}}}}}') for v in values]
    docs = spark.createDataFrame(rows, "doc_id string, landed_at timestamp, body string")
    assert {r.doc_id: r.pm2_5 for r in documents.flatten_documents(docs).collect()} == values


def test_integers_are_rounded_once(spark):
    """A number just under a half is rounded down, and a field of the wrong kind leaves the others as they are."""
    # Made-up readings.
    rows = [(str(i), dt.datetime(2025, 3, 1), f'{{"time_stamp": {T0}, "data_time_stamp": 1, "sensor": {{{fields}}}}}') for i, fields in enumerate([
        '"humidity": 45.499999999999, "pressure": 1.5', '"humidity": -45.5, "pressure": "1.5"', '"humidity": true, "pressure": 2'])]
    flat = documents.flatten_documents(spark.createDataFrame(rows, "doc_id string, landed_at timestamp, body string"))
    assert {r.doc_id: (r.humidity, r.pressure) for r in flat.collect()} == {"0": (45, 1.5), "1": (-46, None), "2": (None, 2.0)}
