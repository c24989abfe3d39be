"""Streaming landing: poll responses to documents, exactly once per document id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerosift import schemas
from aerosift.sources import landing
from aerosift.sources.tables import read_or_empty
from aerosift.streaming.common import file_stream, run_to_end


def land_documents_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                          glob: str | None = None, files_per_batch: int | None = None,
                          processing_time: str | None = None):
    """Land every successful response of a stream of poll responses.

    Each micro-batch is deduplicated and anti-joined with the stored documents
    of the dates it touches, so a repeat in a later batch, or a batch replayed
    after a crash, lands nothing twice.  Each batch's
    failures are written beside them and replaced if the batch is replayed.
    """
    polls = file_stream(spark, source, schemas.POLL_RESPONSES, glob, files_per_batch)

    def land(batch: DataFrame, batch_id: int) -> None:
        landing.append_documents(spark, landing.land_poll_responses(batch), f"{out_dir}/documents")
        landing.write_failures(batch, f"{out_dir}/fetch_failures", str(batch_id))

    writer = polls.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    return run_to_end(writer, processing_time=processing_time)


def read_landed(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_or_empty(spark, f"{out_dir}/documents", schemas.LANDED_DOCUMENTS).select(
        *schemas.LANDED_DOCUMENTS.fieldNames())
