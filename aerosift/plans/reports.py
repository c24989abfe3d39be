"""Reports over a deployment folder: each function takes ``(spark, root, **params)``.

``root`` is a folder holding the stored tables as ``<table>.parquet``.  These are
the entry points a scheduler or notebook calls; each returns a DataFrame and
leaves the action (show, write, collect of a small result) to the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerosift.operators import dashboard, detail, episodes, geo, health, models, nearby, quality, readings, surroundings
from aerosift.plans import replay
from aerosift.plans.build import BatchBuild
from aerosift.sources import documents, landing, polling, raw_load
from aerosift.sources.tables import read_table


def batch_build(spark: SparkSession, root: str) -> BatchBuild:
    return BatchBuild(read_table(spark, root, "raw_readings"), read_table(spark, root, "places"))


def _mart(spark: SparkSession, root: str, range_start=None, range_end=None, sums: bool = False) -> DataFrame:
    b = batch_build(spark, root)
    return dashboard.in_range(b.mart_with_sums if sums else b.mart, range_start, range_end)


# Validation and the detail layer ------------------------------------------------

def validate_readings(spark: SparkSession, root: str) -> DataFrame:
    return quality.validate_readings(read_table(spark, root, "raw_readings"))


def rejected_readings(spark: SparkSession, root: str) -> DataFrame:
    return quality.rejected_readings(read_table(spark, root, "raw_readings"))


def reject_rule_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.reject_rule_counts(read_table(spark, root, "raw_readings"))


def reject_rate_by_sensor(spark: SparkSession, root: str) -> DataFrame:
    return quality.reject_rate_by_sensor(read_table(spark, root, "raw_readings"))


def merge_sensors(spark: SparkSession, root: str) -> DataFrame:
    return batch_build(spark, root).sensors


def merge_records(spark: SparkSession, root: str) -> DataFrame:
    return batch_build(spark, root).records


def reverse_geocode_sensors(spark: SparkSession, root: str) -> DataFrame:
    return batch_build(spark, root).geocoded


def merge_locations(spark: SparkSession, root: str) -> DataFrame:
    return batch_build(spark, root).locations


def check_integrity(spark: SparkSession, root: str) -> DataFrame:
    b = batch_build(spark, root)
    return detail.check_integrity(b.sensors, b.records, b.weather, b.particles, b.locations)


# The mart and its dashboard ----------------------------------------------------

def air_quality_mart(spark: SparkSession, root: str) -> DataFrame:
    return batch_build(spark, root).mart


def pm25_aqi(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.pm25_aqi_rows(_mart(spark, root))


def highest_aqi_cities(spark: SparkSession, root: str, k: int = 10, range_start=None, range_end=None) -> DataFrame:
    return dashboard.highest_aqi_cities(_mart(spark, root, range_start, range_end), k)


def lowest_aqi_cities(spark: SparkSession, root: str, k: int = 10, range_start=None, range_end=None) -> DataFrame:
    return dashboard.lowest_aqi_cities(_mart(spark, root, range_start, range_end), k)


def exceedances_by_city(spark: SparkSession, root: str, range_start=None, range_end=None) -> DataFrame:
    return dashboard.exceedances_by_city(_mart(spark, root, range_start, range_end))


def aqi_trend(spark: SparkSession, root: str, grain: str = "hour", range_start=None, range_end=None) -> DataFrame:
    return dashboard.aqi_trend(_mart(spark, root, range_start, range_end), grain)


def current_aqi_by_area(spark: SparkSession, root: str, level: str = "city",
                        range_start=None, range_end=None) -> DataFrame:
    return dashboard.current_aqi_by_area(_mart(spark, root, range_start, range_end), level)


def average_aqi(spark: SparkSession, root: str, range_start=None, range_end=None) -> DataFrame:
    return dashboard.average_aqi(_mart(spark, root, range_start, range_end))


def active_sensor_count(spark: SparkSession, root: str, range_start=None, range_end=None) -> DataFrame:
    return dashboard.active_sensor_count(_mart(spark, root, range_start, range_end))


def total_measurements(spark: SparkSession, root: str, range_start=None, range_end=None) -> DataFrame:
    return dashboard.total_measurements(_mart(spark, root, range_start, range_end))


def aqi_category_distribution(spark: SparkSession, root: str, range_start=None, range_end=None) -> DataFrame:
    return dashboard.aqi_category_distribution(_mart(spark, root, range_start, range_end))


def sensor_map_points(spark: SparkSession, root: str, range_start=None, range_end=None) -> DataFrame:
    return dashboard.sensor_map_points(_mart(spark, root, range_start, range_end))


def channel_divergence(spark: SparkSession, root: str, range_start=None, range_end=None) -> DataFrame:
    return dashboard.channel_divergence(_mart(spark, root, range_start, range_end))


def humidity_aqi_correlation(spark: SparkSession, root: str, range_start=None, range_end=None) -> DataFrame:
    return dashboard.humidity_aqi_correlation(_mart(spark, root, range_start, range_end))


def humidity_aqi_bins(spark: SparkSession, root: str, range_start=None, range_end=None) -> DataFrame:
    return dashboard.humidity_aqi_bins(_mart(spark, root, range_start, range_end))


def daily_city_aqi(spark: SparkSession, root: str, range_start=None, range_end=None) -> DataFrame:
    return dashboard.daily_city_aqi(_mart(spark, root, range_start, range_end, sums=True))


def worst_window_per_city(spark: SparkSession, root: str, range_start=None, range_end=None) -> DataFrame:
    return dashboard.worst_window_per_city(_mart(spark, root, range_start, range_end))


def country_summary(spark: SparkSession, root: str, range_start=None, range_end=None) -> DataFrame:
    return dashboard.country_summary(_mart(spark, root, range_start, range_end))


# Readings, sensor health and models ----------------------------------------------

def city_pm25_quantiles(spark: SparkSession, root: str) -> DataFrame:
    b = batch_build(spark, root)
    return readings.city_pm25_quantiles(readings.located(b.valid, b.locations))


def approx_active_sensors_by_country_day(spark: SparkSession, root: str) -> DataFrame:
    b = batch_build(spark, root)
    return readings.approx_active_sensors_by_country_day(readings.located(b.valid, b.locations))


def hourly_profile_by_country(spark: SparkSession, root: str) -> DataFrame:
    b = batch_build(spark, root)
    return readings.hourly_profile_by_country(readings.located(b.valid, b.locations))


def daily_sensor_aqi(spark: SparkSession, root: str) -> DataFrame:
    b = batch_build(spark, root)
    return readings.daily_sensor_aqi(readings.located(b.valid, b.locations))


def channel_fault_days(spark: SparkSession, root: str, abs_gap: float = 5.0, rel_gap: float = 0.7) -> DataFrame:
    return readings.channel_fault_days(batch_build(spark, root).valid, abs_gap, rel_gap)


def indoor_outdoor_gap(spark: SparkSession, root: str) -> DataFrame:
    b = batch_build(spark, root)
    return readings.indoor_outdoor_gap(b.valid, b.sensors, b.locations)


def humidity_corrected_aqi(spark: SparkSession, root: str) -> DataFrame:
    return readings.humidity_corrected_aqi(batch_build(spark, root).valid)


def sensor_uptime_by_day(spark: SparkSession, root: str) -> DataFrame:
    b = batch_build(spark, root)
    return health.sensor_uptime_by_day(b.raw, b.valid, read_table(spark, root, "watched_sensors"))


def reading_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return readings.reading_anomalies(batch_build(spark, root).valid)


def enriched_readings(spark: SparkSession, root: str) -> DataFrame:
    b = batch_build(spark, root)
    # In one batch build the three fact tables are projections of the valid
    # readings, so the readings stand in for their join on record_id.
    return readings.enriched_readings(b.valid, b.sensors, b.locations)


def silent_sensors(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, "raw_readings")
    return health.silent_sensors(read_table(spark, root, "watched_sensors"),
                                 quality.validate_readings(raw), raw)


def stale_sensors(spark: SparkSession, root: str, max_lag_seconds: int = 3600) -> DataFrame:
    return health.stale_sensors(read_table(spark, root, "raw_readings"), max_lag_seconds)


def repeated_measurements(spark: SparkSession, root: str) -> DataFrame:
    return health.repeated_measurements(read_table(spark, root, "raw_readings"))


def reloaded_documents(spark: SparkSession, root: str) -> DataFrame:
    return health.reloaded_documents(read_table(spark, root, "raw_readings"))


def sensor_renames(spark: SparkSession, root: str) -> DataFrame:
    return health.sensor_renames(batch_build(spark, root).valid)


def sensor_moves(spark: SparkSession, root: str) -> DataFrame:
    b = batch_build(spark, root)
    return health.sensor_moves(b.valid, b.locations)


def top_reporting_sensors(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return health.top_reporting_sensors(read_table(spark, root, "raw_readings"), k)


def watch_list_coverage(spark: SparkSession, root: str) -> DataFrame:
    return health.watch_list_coverage(read_table(spark, root, "watched_sensors"),
                                      read_table(spark, root, "poll_responses"),
                                      read_table(spark, root, "raw_readings"))


def colocated_sensor_groups(spark: SparkSession, root: str, distance: float = 0.01) -> DataFrame:
    return geo.colocated_groups(batch_build(spark, root).locations, distance)


def channel_b_calibration(spark: SparkSession, root: str) -> DataFrame:
    return models.channel_b_calibration(batch_build(spark, root).valid)


def humidity_aqi_regression(spark: SparkSession, root: str) -> DataFrame:
    return models.humidity_aqi_regression(_mart(spark, root))


def pm25_next_window_forecast(spark: SparkSession, root: str) -> DataFrame:
    return models.pm25_next_window_forecast(_mart(spark, root))


def pm25_forecast_accuracy(spark: SparkSession, root: str, holdout_days: int = 3) -> DataFrame:
    return models.score_forecast(_mart(spark, root), holdout_days)


def exceedance_episodes(spark: SparkSession, root: str) -> DataFrame:
    return episodes.exceedance_episodes(_mart(spark, root))


def aqi_category_changes(spark: SparkSession, root: str) -> DataFrame:
    return episodes.aqi_category_changes(_mart(spark, root))


# Ingest path --------------------------------------------------------------------

def classify_fetch_failures(spark: SparkSession, root: str) -> DataFrame:
    return landing.classify_fetch_failures(read_table(spark, root, "poll_responses"))


def poll_success_rate(spark: SparkSession, root: str) -> DataFrame:
    return landing.poll_success_rate(read_table(spark, root, "poll_responses"),
                                     read_table(spark, root, "watched_sensors"))


def quarantine_malformed_documents(spark: SparkSession, root: str) -> DataFrame:
    return documents.quarantine_malformed_documents(read_table(spark, root, "sensor_documents"))


def flatten_documents(spark: SparkSession, root: str) -> DataFrame:
    return documents.flatten_documents(read_table(spark, root, "sensor_documents"))


def scan_documents_window(spark: SparkSession, root: str, window_start=None, window_end=None) -> DataFrame:
    """Documents of one half-open window; by default the UTC day on which the first document landed."""
    docs = read_table(spark, root, "sensor_documents")
    if window_start is None or window_end is None:
        day = docs.agg(F.floor(F.unix_micros(F.min("landed_at")) / 86_400_000_000).cast("bigint")).first()[0] or 0
        window_start, window_end = (F.timestamp_seconds(F.lit((day + n) * 86_400)) for n in (0, 1))
    return documents.scan_documents_window(docs, window_start, window_end)


def late_documents(spark: SparkSession, root: str, grace_seconds: int = 0) -> DataFrame:
    return documents.late_documents(read_table(spark, root, "sensor_documents"), grace_seconds)


def landing_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return documents.landing_delay_quantiles(read_table(spark, root, "sensor_documents"))


def raw_load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return raw_load.raw_load_reconciliation(read_table(spark, root, "sensor_documents"),
                                            read_table(spark, root, "raw_readings"))


def stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows read, rejected and written by each stage of one full batch run."""
    docs = read_table(spark, root, "sensor_documents")
    b = batch_build(spark, root)
    stages = [
        ("documents_read", docs),
        ("documents_quarantined", documents.quarantine_malformed_documents(docs)),
        ("raw_written", raw_load.load_raw_readings(docs)),
        ("raw_read", b.raw),
        ("readings_rejected", b.rejected),
        ("records_written", b.records),
        ("sensors_written", b.sensors),
        ("mart_written", b.mart),
    ]
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(name).alias("stage"), "rows")
             for name, df in stages]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def mart_replay_check(spark: SparkSession, root: str, on_time_seconds: int = 3600) -> DataFrame:
    """Windows whose on-time mart (rows loaded by window end + 1 h) differs from a fresh one."""
    raw = read_table(spark, root, "raw_readings")
    places = read_table(spark, root, "places")
    return replay.mart_replay_check(raw, places, on_time_seconds)


def poll_sensors(spark: SparkSession, root: str) -> DataFrame:
    """One poll round over the watch list.  Without network access every request
    fails to connect and is recorded as such; pass an ``HttpTransport`` to
    ``aerosift.sources.polling.poll_sensors`` to reach the API."""
    return polling.poll_sensors(read_table(spark, root, "watched_sensors"), polling.OfflineTransport())


def replay_polls(spark: SparkSession, root: str) -> DataFrame:
    """Run the poller over the watch list with the recorded responses, and report each request's outcome."""
    polls = read_table(spark, root, "poll_responses")
    first, last = polling.recorded_span(polls) or (1, 0)
    return polling.poll(read_table(spark, root, "watched_sensors"), first, last, polling.RecordedAnswers(polls))


def nowcast_aqi(spark: SparkSession, root: str) -> DataFrame:
    return nearby.nowcast_aqi(quality.validate_readings(read_table(spark, root, "raw_readings")))


def estimate_air_at_places(spark: SparkSession, root: str, radius: float = 2.0) -> DataFrame:
    b = batch_build(spark, root)
    return nearby.estimate_air_at_places(b.places, readings.daily_sensor_aqi(b.valid), b.points, radius)


def cross_check_sensors(spark: SparkSession, root: str, radius: float = 0.5) -> DataFrame:
    b = batch_build(spark, root)
    return surroundings.cross_check_sensors(readings.daily_sensor_aqi(b.valid), b.sensors, b.points, radius)


def pollution_events(spark: SparkSession, root: str, threshold: float = 35.0, radius: float = 1.0) -> DataFrame:
    b = batch_build(spark, root)
    return surroundings.pollution_events(readings.daily_sensor_aqi(b.valid), b.locations, threshold, radius)


def api_outages(spark: SparkSession, root: str) -> DataFrame:
    return landing.api_outages(read_table(spark, root, "poll_responses"))


def trace_documents(spark: SparkSession, root: str) -> DataFrame:
    return raw_load.trace_documents(read_table(spark, root, "sensor_documents"), read_table(spark, root, "raw_loads"))
