"""Poll rounds as a stream: a clock whose offsets are rounds, and the job that polls and lands each once.

The clock is a data source without data of its own.  Its offset is the number of
the next round, so a checkpoint says exactly which rounds are done, and a restart
goes on with the one after.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from aerosift import schemas
from aerosift.sources import landing, polling
from aerosift.sources.tables import read_or_empty
from aerosift.streaming.common import run_to_end

ROUND_DOCUMENTS = schemas._struct(
    ("doc_id", schemas._S), ("round_start", schemas._TS), ("sensor_id", schemas._L), ("polled_at", schemas._TS),
    ("landed_date", schemas._DT), ("body", schemas._S))


class PollRounds(DataSource):
    """The starts of poll rounds, in epoch seconds, from option ``first`` to ``last``, or to the present without it."""

    @classmethod
    def name(cls) -> str:
        return "poll_rounds"

    def schema(self) -> str:
        return "round_start bigint"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _RoundReader(int(self.options["first"]), int(self.options["last"]) if "last" in self.options else None)


class _RoundReader(DataSourceStreamReader):
    def __init__(self, first: int, last: int | None):
        self.first, self.last = first, last

    def initialOffset(self) -> dict:
        return {"next": self.first}

    def latestOffset(self) -> dict:
        last = self.last if self.last is not None else int(time.time()) // polling.ROUND_SECONDS * polling.ROUND_SECONDS
        return {"next": last + polling.ROUND_SECONDS}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition((start["next"], end["next"]))]

    def read(self, partition: InputPartition):
        start, end = partition.value
        return iter((at,) for at in range(start, end, polling.ROUND_SECONDS))


def poll_rounds_stream(spark: SparkSession, watched: DataFrame, answers, out_dir: str, checkpoint: str,
                       first: int, last: int | None = None, processing_time: str | None = None):
    """Poll the watch list in every round from ``first`` on and store what comes back.

    Successful answers are appended to ``documents`` by ``landed_date``, all others go
    to ``fetch_failures``.  A batch that runs again after a crash finds its documents
    stored and replaces its failures, so each answer lands once.  With ``last`` the
    stream ends after that round; with ``processing_time`` it keeps polling.
    """
    spark.dataSource.register(PollRounds)
    clock = spark.readStream.format("poll_rounds").option("first", str(first))
    if last is not None:
        clock = clock.option("last", str(last))

    def land(batch: DataFrame, batch_id: int) -> None:
        start, end = batch.agg(F.min("round_start"), F.max("round_start")).first()
        if start is None:
            return
        stored = f"{out_dir}/answers/batch={batch_id}"
        polling.poll(watched, start, end, answers).write.mode("overwrite").parquet(stored)
        answered = spark.read.parquet(stored)
        ok = (F.col("outcome") == "ok") & F.col("body").isNotNull()
        documents = landing.land_poll_responses(answered.where(ok)).withColumn(
            "round_start", polling.floor_to_seconds("polled_at", polling.ROUND_SECONDS))
        landing.append_documents(spark, documents, f"{out_dir}/documents", ROUND_DOCUMENTS)
        answered.where(~ok).drop("body").write.mode("overwrite").parquet(f"{out_dir}/fetch_failures/batch={batch_id}")

    writer = clock.load().writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    return run_to_end(writer, processing_time=processing_time)


def read_round_documents(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_or_empty(spark, f"{out_dir}/documents", ROUND_DOCUMENTS).select(*ROUND_DOCUMENTS.fieldNames())
