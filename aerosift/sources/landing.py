"""From API responses to landed documents, and the failures kept beside them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerosift import schemas
from aerosift.functions.timeparts import utc_date, window_end, window_index, window_start
from aerosift.sources.documents import epoch_to_timestamp, parsed
from aerosift.sources.tables import read_or_empty

# Failure classes of a poll, checked in this order.
FAILURE_CLASSES = (
    "connection", "timeout", "request", "bad_request", "forbidden", "not_found",
    "rate_limited", "http_other",
)


def failure_class() -> F.Column:
    status, error = F.col("status"), F.coalesce(F.col("error"), F.lit(""))
    return (
        F.when(status.isNull() & error.startswith("ConnectionError"), F.lit("connection"))
        .when(status.isNull() & F.lower(error).contains("timed out"), F.lit("timeout"))
        .when(status.isNull(), F.lit("request"))
        .when(status == 400, F.lit("bad_request"))
        .when(status == 403, F.lit("forbidden"))
        .when(status == 404, F.lit("not_found"))
        .when(status == 429, F.lit("rate_limited"))
        .otherwise(F.lit("http_other"))
    )


def classify_fetch_failures(polls: DataFrame) -> DataFrame:
    """Every poll that did not return 200 (null status included), with its failure class."""
    failed = polls.where(F.col("status").isNull() | (F.col("status") != 200))
    return failed.select("sensor_id", "polled_at", "status", failure_class().alias("failure_class"), "error")


def write_failures(polls: DataFrame, path: str, batch: str) -> None:
    """Store the classified failures of one batch of polls, replacing those of an earlier run of it."""
    classify_fetch_failures(polls).write.mode("overwrite").parquet(f"{path}/batch={batch}")


def document_id() -> F.Column:
    """Deterministic id of a response: SHA-256 of poll time, sensor and body.

    Poll time (microseconds) and sensor id are digits, so the separator makes
    the encoding unambiguous and equal inputs give equal ids.
    """
    key = F.concat_ws("|", F.unix_micros("polled_at").cast("string"),
                      F.col("sensor_id").cast("string"), F.col("body"))
    return F.sha2(key, 256)


def land_poll_responses(polls: DataFrame) -> DataFrame:
    """Successful responses as documents: id, sensor, poll time, date partition and body.

    ``landed_date`` is the UTC date of the body's numeric time_stamp, or of the
    poll time when the body has none.  Identical responses land once.
    """
    ok = (polls.where((F.col("status") == 200) & F.col("body").isNotNull())
          .select("sensor_id", "polled_at", "body")
          .dropDuplicates(["sensor_id", "polled_at", "body"]))
    body_date = utc_date(epoch_to_timestamp(F.col("t")))
    return parsed(ok).select(document_id().alias("doc_id"), "sensor_id", "polled_at",
                         F.coalesce(body_date, utc_date("polled_at")).alias("landed_date"), "body")


def new_documents(spark: SparkSession, landed: DataFrame, path: str, schema: StructType = schemas.LANDED_DOCUMENTS) -> DataFrame:
    """Landed rows whose doc_id is not stored at ``path`` yet.

    Only the date partitions present in the batch are read (partition pruning),
    so the check costs the size of the touched days, not of the whole store.
    """
    existing = read_or_empty(spark, path, schema)
    dates = landed.select("landed_date").distinct()
    known = existing.join(dates, "landed_date", "left_semi").select("doc_id", "landed_date")
    return landed.join(known, ["doc_id", "landed_date"], "left_anti")


def append_documents(spark: SparkSession, landed: DataFrame, path: str, schema: StructType = schemas.LANDED_DOCUMENTS) -> int:
    """Append new documents to the store, partitioned by ``landed_date``, and count them; reruns add nothing.

    A failed write raises: the caller must not report success for data it lost.
    """
    seen = Observation()
    (new_documents(spark, landed, path, schema).select(*schema.fieldNames()).observe(seen, F.count(F.lit(1)).alias("n"))
     .write.mode("append").partitionBy("landed_date").parquet(path))
    return int(seen.get.get("n", 0))


def poll_success_rate(polls: DataFrame, watched: DataFrame) -> DataFrame:
    """Per watched sensor and UTC day: polls, successes and failures by class."""
    status = F.col("status")
    return (
        polls.join(watched.select("sensor_id").distinct(), "sensor_id", "left_semi")
        .groupBy("sensor_id", utc_date("polled_at").alias("day"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("polls"),
            F.count_if(status == 200).cast("bigint").alias("ok"),
            F.count_if(status == 429).cast("bigint").alias("rate_limited"),
            F.count_if(status == 404).cast("bigint").alias("not_found"),
            F.count_if(status.isNull()).cast("bigint").alias("transport"),
        )
        .select("sensor_id", "day", "polls", "ok", (F.col("polls") - F.col("ok")).alias("failed"),
                "rate_limited", "not_found", "transport",
                (F.col("ok") / F.col("polls")).cast("double").alias("success_rate"))
    )


def api_outages(polls: DataFrame, round_seconds: int = 600) -> DataFrame:
    """Outages of the API: runs of poll rounds in which more than half of the polls failed.

    A round without polls doesn't end an outage, as nothing shows that the API was
    back.  ``main_class`` is the most frequent failure class.  Polls are counted
    for each round first, so only one row for each round has to be put in order.
    """
    # A body matters only for telling polls apart, and its hash does that with fewer bytes to shuffle.
    distinct = polls.select("sensor_id", "polled_at", "status", "error", F.sha2("body", 256).alias("body")).distinct() \
        .withColumn("round", window_index("polled_at", round_seconds)).withColumn("failed", ~F.col("status").eqNullSafe(200))
    rounds = distinct.groupBy("round").agg(
        F.count("*").alias("polls"), F.count_if("failed").alias("failed"),
        F.min(window_start("polled_at", round_seconds)).alias("start"), F.max(window_end("polled_at", round_seconds)).alias("end"),
    ).withColumn("down", F.col("failed") * 2 > F.col("polls"))
    outage = F.count_if(~F.col("down")).over(Window.orderBy("round"))
    down = rounds.withColumn("outage", outage).where("down")
    failures = distinct.where("failed").join(down.select("round", "outage"), "round")
    causes = failures.groupBy("outage", failure_class().alias("cause")).agg(F.count("*").alias("n")) \
        .groupBy("outage").agg(F.min_by("cause", F.struct(-F.col("n"), "cause")).alias("main_class"))
    sensors = failures.groupBy("outage").agg(F.count_distinct("sensor_id").alias("sensors"))
    return down.groupBy("outage").agg(
        F.min("start").alias("outage_start"), F.max("end").alias("outage_end"), F.count("*").alias("rounds"),
        F.sum("polls").alias("polls"), F.sum("failed").alias("failed"),
    ).join(sensors, "outage").join(causes, "outage").select(
        "outage_start", "outage_end", "rounds", "polls", "failed", "sensors", "main_class")


# Reference SQL (DuckDB dialect) over poll_responses, used by tests.
FAILURE_CLASS_SQL = """CASE WHEN status IS NULL AND starts_with(coalesce(error, ''), 'ConnectionError') THEN 'connection'
            WHEN status IS NULL AND contains(lower(coalesce(error, '')), 'timed out') THEN 'timeout'
            WHEN status IS NULL THEN 'request'
            WHEN status = 400 THEN 'bad_request' WHEN status = 403 THEN 'forbidden'
            WHEN status = 404 THEN 'not_found' WHEN status = 429 THEN 'rate_limited'
            ELSE 'http_other' END"""

CLASSIFY_FETCH_FAILURES_SQL = f"""
SELECT sensor_id, polled_at, status, {FAILURE_CLASS_SQL} AS failure_class, error
FROM poll_responses WHERE status IS NULL OR status <> 200"""

POLL_SUCCESS_RATE_SQL = """
SELECT sensor_id, CAST(polled_at AS DATE) AS day, count(*) AS polls,
       count(*) FILTER (WHERE status = 200) AS ok,
       count(*) - count(*) FILTER (WHERE status = 200) AS failed,
       count(*) FILTER (WHERE status = 429) AS rate_limited,
       count(*) FILTER (WHERE status = 404) AS not_found,
       count(*) FILTER (WHERE status IS NULL) AS transport,
       count(*) FILTER (WHERE status = 200) / count(*) AS success_rate
FROM poll_responses WHERE sensor_id IN (SELECT sensor_id FROM watched_sensors)
GROUP BY ALL"""

API_OUTAGES_SQL = f"""
WITH polls AS (
  SELECT *, epoch_us(polled_at) // 600000000 AS round, status IS DISTINCT FROM 200 AS bad, {FAILURE_CLASS_SQL} AS cause
  FROM (SELECT DISTINCT * FROM poll_responses)),
rounds AS (
  SELECT round, down, count(*) FILTER (WHERE NOT down) OVER (ORDER BY round) AS outage
  FROM (SELECT round, count(*) FILTER (WHERE bad) > count(*) / 2 AS down FROM polls GROUP BY round)),
hit AS (SELECT * FROM polls JOIN rounds USING (round) WHERE down),
causes AS (
  SELECT outage, cause FROM hit WHERE bad GROUP BY outage, cause
  QUALIFY row_number() OVER (PARTITION BY outage ORDER BY count(*) DESC, cause) = 1)
SELECT to_timestamp(min(round) * 600) AS outage_start, to_timestamp(max(round) * 600 + 600) AS outage_end,
       count(DISTINCT round) AS rounds, count(*) AS polls, count(*) FILTER (WHERE bad) AS failed,
       count(DISTINCT sensor_id) FILTER (WHERE bad) AS sensors, any_value(causes.cause) AS main_class
FROM hit JOIN causes USING (outage) GROUP BY outage"""
