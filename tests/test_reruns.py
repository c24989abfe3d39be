"""Jobs run again: replaced ranges, repeated landings and the tables written beside the results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from aerosift.operators import quality
from aerosift.plans import runs
from aerosift.sources.tables import read_table


def _copy(spark, source, target, raw):
    read_table(spark, source, "places").write.mode("overwrite").parquet(f"{target}/places.parquet")
    raw.write.mode("overwrite").parquet(f"{target}/raw_readings.parquet")


def test_backfill_replaces_its_whole_range(spark, sf_tiny, tmp_path):
    raw = read_table(spark, sf_tiny, "raw_readings")
    out, full, less = (str(tmp_path / n) for n in ("out", "full", "less"))
    start, end = dt.datetime(2025, 3, 5), dt.datetime(2025, 3, 9)
    inside = (F.col("time_stamp") >= F.lit(start)) & (F.col("time_stamp") < F.lit(end))
    _copy(spark, sf_tiny, full, raw)
    _copy(spark, sf_tiny, less, raw.where(~inside))
    before = runs.backfill_mart_windows(spark, full, out_dir=out).count()
    removed = runs.backfill_mart_windows(spark, full, start, end, out_dir=out).count()
    assert removed > 0
    assert runs.backfill_mart_windows(spark, less, start, end, out_dir=out).count() == 0
    stored = runs.jobs.read_mart(spark, f"{out}/air_quality_stats")
    assert stored.count() == before - removed
    _copy(spark, sf_tiny, less, raw.where("false"))
    assert runs.backfill_mart_windows(spark, less, out_dir=out).count() == 0


def test_landing_again_adds_nothing(spark, sf_tiny, tmp_path):
    counts = []
    for _ in range(2):
        documents = runs.land_poll_responses(spark, sf_tiny, str(tmp_path)).count()
        counts.append((documents, spark.read.parquet(f"{tmp_path}/fetch_failures").count()))
    assert counts[0] == counts[1] and min(counts[0]) > 0


def test_rejected_readings_are_stored(spark, sf_tiny, tmp_path):
    runs.build_detail_layer(spark, sf_tiny, str(tmp_path))
    want = quality.rejected_readings(read_table(spark, sf_tiny, "raw_readings")).count()
    assert spark.read.parquet(f"{tmp_path}/rejected_readings").count() == want > 0
