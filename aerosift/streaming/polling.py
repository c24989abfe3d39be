"""Periodic polling as a stream: one poll round of the watch list per trigger.

The clock is Spark's ``rate-micro-batch`` source with one row per micro-batch,
started with a processing-time trigger (10 minutes by default); a missed tick
is not replayed.  Each micro-batch polls every watched sensor with
``poll_sensors`` (requests spread over a bounded number of tasks), appends the
raw responses first, and lands documents from what was written, so a task that
is retried never causes a second landing of the same response.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerosift import schemas
from aerosift.sources import landing, polling
from aerosift.sources.tables import read_or_empty
from aerosift.streaming.common import run_to_end


def poll_stream(spark: SparkSession, watched: DataFrame, transport, out_dir: str, checkpoint: str,
                interval: str | None = "10 minutes", max_parallel: int = 4,
                min_interval_s: float = 0.0):
    """Start polling ``watched`` every ``interval``; with ``interval=None`` poll once and stop."""
    ticks = (spark.readStream.format("rate-micro-batch")
             .option("rowsPerBatch", "1").option("numPartitions", "1").load())
    responses_path = f"{out_dir}/poll_responses"

    def poll_round(tick: DataFrame, batch_id: int) -> None:
        if tick.isEmpty():
            return
        polled = polling.poll_sensors(watched, transport, max_parallel, min_interval_s)
        polled.withColumn("poll_round", F.lit(batch_id)).write.mode("append").parquet(responses_path)
        this_round = read_or_empty(spark, responses_path, _ROUNDS).where(F.col("poll_round") == batch_id)
        landing.append_documents(spark, landing.land_poll_responses(this_round.drop("poll_round")),
                                 f"{out_dir}/documents")

    writer = ticks.writeStream.foreachBatch(poll_round).option("checkpointLocation", checkpoint)
    if interval is None:
        return run_to_end(writer.trigger(availableNow=True), available_now=False)
    return writer.trigger(processingTime=interval).start()


_ROUNDS = schemas._struct(*[(f.name, f.dataType) for f in schemas.POLL_RESPONSES.fields],
                          ("poll_round", schemas._L))
