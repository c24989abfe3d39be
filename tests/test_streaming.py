"""Streams equal their batch jobs, across several micro-batches and a restart."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F
from aerosift.sources import landing, raw_load
from aerosift.sources.tables import read_table
from aerosift.streaming import landing as landing_stream
from aerosift.streaming import raw as raw_stream


def _split(df, order_col: str, parts: int, folder: str) -> list[str]:
    """Write ``df`` as ``parts`` files in ``order_col`` order, one folder per part."""
    ranked = df.withColumn("_part", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        path = f"{folder}/part{i}"
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _feed(spark, part_dirs, source):
    for p in part_dirs:
        spark.read.parquet(p).coalesce(1).write.mode("append").parquet(source)


def test_landing_stream_restart_equals_batch(spark, sf_tiny):
    tmp = tempfile.mkdtemp(prefix="aerosift-stream-")
    polls = read_table(spark, sf_tiny, "poll_responses")
    parts = _split(polls.unionByName(polls.limit(20)), "polled_at", 3, f"{tmp}/parts")
    source, out, ckpt = f"{tmp}/source", f"{tmp}/out", f"{tmp}/ckpt"
    _feed(spark, parts[:2], source)
    landing_stream.land_documents_stream(spark, source, out, ckpt, files_per_batch=1)
    _feed(spark, parts[2:], source)  # restart from the checkpoint with new files
    landing_stream.land_documents_stream(spark, source, out, ckpt, files_per_batch=1)
    got = landing_stream.read_landed(spark, out)
    want = landing.land_poll_responses(polls)
    assert got.count() == want.count()
    assert got.select("doc_id").subtract(want.select("doc_id")).count() == 0


def test_raw_stream_loads_each_document_once(spark, sf_tiny):
    tmp = tempfile.mkdtemp(prefix="aerosift-stream-")
    docs = read_table(spark, sf_tiny, "sensor_documents")
    parts = _split(docs.unionByName(docs.limit(30)), "landed_at", 3, f"{tmp}/parts")
    source, out, ckpt = f"{tmp}/source", f"{tmp}/out", f"{tmp}/ckpt"
    _feed(spark, parts, source)
    raw_stream.raw_load_stream(spark, source, out, ckpt, files_per_batch=1)
    got = raw_stream.read_raw(spark, out)
    want = raw_load.load_raw_readings(docs)
    assert got.count() == want.count() == got.select("doc_id").distinct().count()
    assert got.select(F.min("record_id")).first()[0] >= 1
    assert got.select("record_id").distinct().count() == got.count()
