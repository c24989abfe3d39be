"""Streaming raw load: landed documents to typed raw rows, each document once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerosift import schemas
from aerosift.sources import raw_load
from aerosift.sources.tables import read_or_empty
from aerosift.streaming.common import file_stream, run_to_end

RAW_STORED = raw_load._with_date(schemas.RAW_READINGS)


def raw_load_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                    glob: str | None = None, files_per_batch: int | None = None,
                    processing_time: str | None = None):
    """Load a stream of landed documents into the raw table under ``out_dir``.

    Per micro-batch: malformed documents go to quarantine, documents already
    loaded are skipped, ids continue after the largest stored one, load_ts is
    the batch time, and rows are appended by UTC date.
    """
    docs = file_stream(spark, source, schemas.SENSOR_DOCUMENTS, glob, files_per_batch)
    raw_path, q_path = f"{out_dir}/raw_readings", f"{out_dir}/quarantine"

    def load(batch: DataFrame, batch_id: int) -> None:
        raw_load.append_raw(spark, batch, raw_path, q_path, load_ts=F.current_timestamp())

    writer = docs.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    return run_to_end(writer, processing_time=processing_time)


def read_raw(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_or_empty(spark, f"{out_dir}/raw_readings", RAW_STORED).drop("date")


