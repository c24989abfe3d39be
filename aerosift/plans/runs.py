"""Whole jobs over a deployment folder that write their tables, then report them.

Each function reads the input tables of ``root``, runs the job into a fresh
folder under the shared work folder (``spark.checkpoint.dir``), and returns the
stored result read back, so what a caller sees is what was written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerosift import schemas
from aerosift.operators import dashboard, history, quality
from aerosift.plans import jobs, publish
from aerosift.plans.build import BatchBuild
from aerosift.session import new_run_dir
from aerosift.sources import landing, raw_load
from aerosift.sources.tables import path_exists, read_or_empty, read_table


def land_poll_responses(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Land successful responses as documents and keep classified failures beside them."""
    out = out_dir or new_run_dir(spark, "landing")
    polls = read_table(spark, root, "poll_responses")
    landing.append_documents(spark, landing.land_poll_responses(polls), f"{out}/documents")
    landing.write_failures(polls, f"{out}/fetch_failures", "all")
    return read_or_empty(spark, f"{out}/documents", schemas.LANDED_DOCUMENTS).select(
        *schemas.LANDED_DOCUMENTS.fieldNames())


def load_raw_readings(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load every landed document into a new raw table; malformed ones go to quarantine."""
    out = out_dir or new_run_dir(spark, "raw-load")
    docs = read_table(spark, root, "sensor_documents")
    _report(spark, raw_load.append_raw(spark, docs, f"{out}/raw_readings", f"{out}/quarantine"), f"{out}/stage_counts")
    return read_or_empty(spark, f"{out}/raw_readings", raw_load._with_date(schemas.RAW_READINGS)).drop("date")


def build_detail_layer(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Run the detail-layer job over the whole raw table into an empty target.

    All windows go in one batch: first-wins attributes follow record_id and
    locations the sensor's first window, so one batch equals the windows run
    in time order.  Rejected readings are stored beside the tables with the rules
    they failed.  Returns the row count of each written table.
    """
    out = out_dir or new_run_dir(spark, "detail")
    raw = read_table(spark, root, "raw_readings")
    places = read_table(spark, root, "places")
    quality.rejected_readings(raw).write.mode("overwrite").parquet(f"{out}/rejected_readings")
    jobs.run_detail_layer(spark, raw, places, f"{out}/dds")
    return jobs.detail_row_counts(jobs.read_detail_layer(spark, f"{out}/dds"))


def build_air_quality_mart(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Compute the mart of every window and store it by month; return the stored rows.

    Valid readings are aggregated per window and sensor and joined to the
    first-wins sensor and location dimensions in one plan; the detail tables
    themselves are written by ``build_detail_layer`` (``jobs.run_mart`` builds
    the mart from stored detail tables instead, and ``jobs.refresh_windows`` parts of it).
    """
    out = out_dir or new_run_dir(spark, "mart")
    b = BatchBuild(read_table(spark, root, "raw_readings"), read_table(spark, root, "places"))
    jobs.write_mart(spark, b.mart, f"{out}/air_quality_stats")
    return jobs.read_mart(spark, f"{out}/air_quality_stats")


def backfill_mart_windows(spark: SparkSession, root: str, range_start=None, range_end=None,
                          out_dir: str | None = None) -> DataFrame:
    """Rebuild the stored mart windows of ``[range_start, range_end)`` in one batch job.

    Sensor attributes and locations come from the whole raw table.  Only the
    months of the range are rewritten, and within them only the range's windows
    are replaced.  Returns the stored rows of the range.
    """
    out = out_dir or new_run_dir(spark, "backfill")
    b = BatchBuild(read_table(spark, root, "raw_readings"), read_table(spark, root, "places"))
    path = f"{out}/air_quality_stats"
    jobs.write_mart(spark, dashboard.in_range(b.mart, range_start, range_end), path,
                    lambda stored: dashboard.in_range(stored, range_start, range_end))
    return dashboard.in_range(jobs.read_mart(spark, path), range_start, range_end)


def _report(spark: SparkSession, counts: dict[str, int], path: str) -> None:
    """Store the stage counts of the latest run."""
    spark.createDataFrame(list(counts.items()), "stage string, rows bigint").coalesce(1).write.mode("overwrite").parquet(path)


def catch_up_raw_load(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load every landed document that the load log of ``root`` lacks, however late it landed.

    Rows already loaded stay as they are.  Returns the added rows; ``stage_counts``
    beside them tells how many documents were read, known, quarantined and written.
    """
    out = out_dir or new_run_dir(spark, "catch-up")
    counts = raw_load.append_raw(spark, read_table(spark, root, "sensor_documents"), f"{out}/raw_readings", f"{out}/quarantine",
                                 loaded=read_table(spark, root, "raw_loads"))
    _report(spark, counts, f"{out}/stage_counts")
    return read_or_empty(spark, f"{out}/raw_readings", raw_load._with_date(schemas.RAW_READINGS)).drop("date")


def load_detail_interval(spark: SparkSession, raw: DataFrame, places: DataFrame, dds: str,
                         start: Column | None = None, end: Column | None = None) -> DataFrame:
    """Merge the raw rows with ``start <= time_stamp < end`` into the detail tables at ``dds``.

    By default the interval is the UTC day of the latest row.  Its rejected readings
    are stored beside the tables.  Returns for each table its rows before and after,
    the new keys, and the known ids whose values were replaced.
    """
    if start is None or end is None:
        day = F.floor(F.unix_micros(F.max("time_stamp")) / 86_400_000_000).cast("bigint")
        latest = raw.agg(day).first()[0] or 0
        start, end = F.timestamp_seconds(F.lit(latest * 86_400)), F.timestamp_seconds(F.lit((latest + 1) * 86_400))
    interval = quality.scan_raw_window(raw, start, end)
    before = {r.table_name: r.row_count for r in jobs.detail_row_counts(jobs.read_detail_layer(spark, dds)).collect()}
    rejected = quality.rejected_readings(interval)
    if not rejected.isEmpty():
        rejected.write.mode("overwrite").parquet(f"{dds}/rejected_readings")
    merged = jobs.run_detail_layer(spark, interval, places, dds)
    after = jobs.detail_row_counts(jobs.read_detail_layer(spark, dds)).collect()
    return spark.createDataFrame(
        [(r.table_name, before[r.table_name], merged.inserted[r.table_name], merged.overwritten[r.table_name], r.row_count) for r in after],
        "table_name string, rows_before bigint, inserted bigint, overwritten bigint, rows_after bigint")


def api_to_mart(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The whole chain over recorded responses: documents, raw rows, detail tables and the mart.

    Every table is stored, also failures, malformed documents and rejected readings,
    and ``stage_counts`` holds the rows that each stage wrote.  A second run into
    the same folder adds nothing.  Readings of one moment rank by their document's
    text, so the result doesn't depend on the order of the responses.
    """
    out = out_dir or new_run_dir(spark, "chain")
    polls = read_table(spark, root, "poll_responses")
    counts = {"documents_written": landing.append_documents(spark, landing.land_poll_responses(polls), f"{out}/documents")}
    landing.write_failures(polls, f"{out}/fetch_failures", "all")
    landed = read_or_empty(spark, f"{out}/documents", schemas.LANDED_DOCUMENTS).select("doc_id", F.col("polled_at").alias("landed_at"), "body")
    counts |= raw_load.append_raw(spark, landed, f"{out}/raw_readings", f"{out}/quarantine", rank_by="body")
    raw = read_or_empty(spark, f"{out}/raw_readings", raw_load._with_date(schemas.RAW_READINGS)).drop("date")
    quality.rejected_readings(raw).write.mode("overwrite").parquet(f"{out}/rejected_readings")
    merged = jobs.run_detail_layer(spark, raw, read_table(spark, root, "places"), f"{out}/dds")
    counts |= {f"{table}_written": n for table, n in merged.inserted.items()}
    mart_path = f"{out}/air_quality_stats"
    before = jobs.read_mart(spark, mart_path).count()
    if merged.windows is not None:
        jobs.refresh_windows(spark, f"{out}/dds", mart_path, merged.windows)
    stored = jobs.read_mart(spark, mart_path)
    _report(spark, counts | {"mart_added": stored.count() - before}, f"{out}/stage_counts")
    return stored


def stored_mart(spark: SparkSession, root: str, out: str) -> str:
    """The path of the mart under ``out``, built from the tables of ``root`` if it isn't there yet."""
    if not path_exists(spark, f"{out}/air_quality_stats"):
        build_air_quality_mart(spark, root, out)
    return f"{out}/air_quality_stats"


def publish_dashboards(spark: SparkSession, root: str, range_start=None, range_end=None, out_dir: str | None = None) -> DataFrame:
    """Refresh all cards of the three dashboards from the stored mart; returns the rows of each card's table."""
    out = out_dir or new_run_dir(spark, "dashboards")
    mart = dashboard.in_range(jobs.read_mart(spark, stored_mart(spark, root, out)), range_start, range_end)
    return publish.publish_cards(spark, mart, f"{out}/dashboards")


def build_sensor_history(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Store every name, type and place of each sensor with its period of validity."""
    out = out_dir or new_run_dir(spark, "history")
    valid = quality.validate_readings(read_table(spark, root, "raw_readings"))
    history.sensor_history(valid, read_table(spark, root, "places")).write.mode("overwrite").parquet(f"{out}/sensor_history")
    return spark.read.parquet(f"{out}/sensor_history")
