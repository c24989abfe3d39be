"""Documents to the typed raw table: serial ids, load time and idempotent appends."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from aerosift import schemas
from aerosift.functions.timeparts import WINDOW_SECONDS, utc_date, window_start
from aerosift.sources.documents import (
    FLAT_COLUMNS, epoch_to_timestamp, flatten_documents, quarantine_malformed_documents, typed_documents, usable_time_stamp,
)
from aerosift.sources.tables import read_or_empty

RAW_COLUMNS = tuple(schemas.RAW_READINGS.fieldNames())


def assign_serial_ids(df: DataFrame, ts_col: str = "time_stamp", tiebreak: str = "doc_id",
                      start_after: Column | int = 0, id_col: str = "record_id") -> DataFrame:
    """Dense ids ``start_after + 1, + 2, ...`` in ``(ts_col, tiebreak)`` order, computed in parallel.

    A global ``row_number()`` would sort every row in one task.  Instead rows are
    counted per second of ``ts_col``; per-hour totals (one row per hour of the
    span) give each hour its offset, per-second offsets come from a window
    within each hour, and rows are numbered only within their second.  Every
    step is deterministic, so a recomputed partition gets the same ids.
    """
    sec = F.floor(F.unix_micros(F.col(ts_col)) / F.lit(1_000_000)).cast("bigint")
    keyed = df.withColumn("_sec", sec).withColumn("_hour", F.floor(F.col("_sec") / 3600).cast("bigint"))
    per_sec = keyed.groupBy("_hour", "_sec").agg(F.count(F.lit(1)).alias("_n"))
    per_hour = per_sec.groupBy("_hour").agg(F.sum("_n").alias("_hn"))
    # One row per hour of the batch's time span: small, whatever the data volume.
    hour_off = per_hour.select(
        "_hour", (F.sum("_hn").over(Window.orderBy("_hour")) - F.col("_hn")).alias("_hoff"))
    within_hour = Window.partitionBy("_hour").orderBy("_sec")
    sec_off = per_sec.join(hour_off, "_hour").select(
        "_sec", (F.col("_hoff") + F.sum("_n").over(within_hour) - F.col("_n")).alias("_off"))
    within_sec = Window.partitionBy("_sec").orderBy(F.col(ts_col), F.col(tiebreak))
    base = start_after if isinstance(start_after, Column) else F.lit(start_after)
    return (keyed.join(sec_off, "_sec")
            .withColumn(id_col, (base + F.col("_off") + F.row_number().over(within_sec)).cast("bigint"))
            .drop("_sec", "_hour", "_off"))


def load_raw_readings(docs: DataFrame, load_ts: Column | None = None) -> DataFrame:
    """The raw rows of every distinct well-formed document, over an empty raw table."""
    ts = (load_ts if load_ts is not None else F.current_timestamp()).cast("timestamp")
    return assign_serial_ids(flatten_documents(docs)).withColumn("load_ts", ts).select(*RAW_COLUMNS)


def append_raw(spark: SparkSession, docs: DataFrame, raw_path: str, quarantine_path: str,
               load_ts: Column | None = None, loaded: DataFrame | None = None, rank_by: str = "doc_id") -> dict[str, int]:
    """Load documents into the raw table at ``raw_path`` (appended by UTC date).

    Documents that are stored already are skipped, so a rerun adds nothing.
    ``loaded`` names more of them (``record_id, doc_id``), from a load log.  New ids
    follow the greatest stored one, in order of time_stamp and ``rank_by``, a
    column of ``docs``.  Malformed documents are appended to ``quarantine_path``.

    Returns the distinct documents read, those that an earlier run had stored or
    quarantined, and the newly quarantined and written ones.
    """
    existing = read_or_empty(spark, raw_path, _with_date(schemas.RAW_READINGS))
    known_q = read_or_empty(spark, quarantine_path, schemas.QUARANTINE).select("doc_id")
    # Parse each body once for all steps: only typed fields and the reason are kept, not its VARIANT.
    extra = [] if rank_by == "doc_id" else [rank_by]
    typed = typed_documents(docs, *extra).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        well_formed = typed.where(F.col("reason").isNull())
        # Copies of a document have one time_stamp, so its raw row can only be in the partition of that date.
        dates = [r.date for r in well_formed.select(utc_date("time_stamp").alias("date")).distinct().collect()]
        history = existing.where(F.col("date").isin(dates)).select("doc_id")
        last_ids = existing.select("record_id")
        if loaded is not None:
            history = history.unionByName(loaded.select("doc_id"))
            last_ids = last_ids.unionByName(loaded.select("record_id"))
        # The batch cuts the history down first; only what both have is compared with the batch again.
        stored = history.join(well_formed.select("doc_id"), "doc_id", "left_semi").distinct()
        flat = well_formed.select(*FLAT_COLUMNS, *extra).join(stored, "doc_id", "left_anti")
        start_after = F.coalesce(last_ids.select(F.max("record_id")).scalar(), F.lit(0))
        ts = (load_ts if load_ts is not None else F.current_timestamp()).cast("timestamp")
        rows = assign_serial_ids(flat, tiebreak=rank_by, start_after=start_after).withColumn("load_ts", ts)

        q_obs, w_obs = Observation("quarantined"), Observation("written")
        quarantined = typed.where(F.col("reason").isNotNull()).select("doc_id", "landed_at", "reason")
        quarantined.join(known_q, "doc_id", "left_anti").observe(q_obs, F.count(F.lit(1)).alias("n")) \
            .write.mode("append").parquet(quarantine_path)
        out = rows.select(*RAW_COLUMNS, utc_date("time_stamp").alias("date")).observe(w_obs, F.count(F.lit(1)).alias("n"))
        out.write.mode("append").partitionBy("date").parquet(raw_path)
        read, new_q, written = typed.count(), int(q_obs.get.get("n", 0)), int(w_obs.get.get("n", 0))
    finally:
        typed.unpersist()
    return {"documents_read": read, "documents_known": read - new_q - written,
            "documents_quarantined": new_q, "raw_written": written}


def raw_load_reconciliation(docs: DataFrame, raw: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per UTC day: landed documents versus raw rows, distinct and reloaded docs, late loads."""
    d = (usable_time_stamp(docs).select(utc_date(epoch_to_timestamp(F.col("t"))).alias("day"))
         .groupBy("day").agg(F.count(F.lit(1)).alias("documents")))
    window_end = window_start("time_stamp") + F.expr(f"INTERVAL {WINDOW_SECONDS} SECONDS")
    late = F.col("load_ts") > window_end + F.expr(f"INTERVAL {late_after_seconds} SECONDS")
    per_doc = raw.groupBy(utc_date("time_stamp").alias("day"), "doc_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(late).alias("late"))
    r = per_doc.groupBy("day").agg(
        F.sum("n").alias("raw_rows"), F.count(F.lit(1)).alias("raw_docs"),
        F.count_if(F.col("n") > 1).alias("reloaded_docs"), F.sum("late").alias("late_rows"))
    out = d.join(r, "day", "full_outer")

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return out.select("day", z("documents"), z("raw_rows"), z("raw_docs"), z("reloaded_docs"), z("late_rows"))


def trace_documents(docs: DataFrame, loads: DataFrame) -> DataFrame:
    """Each document with the raw rows loaded from it: ``loaded``, ``reloaded``, ``orphan``, ``malformed`` or ``missing``.

    ``loads`` is the load log (``record_id, doc_id, load_ts``).  An orphan was loaded
    but isn't among the landed documents, and a missing one should have been
    loaded.  Only the bodies of documents without a load are parsed.
    """
    loaded = loads.groupBy("doc_id").agg(
        F.count("*").alias("loads"), F.min("record_id").alias("first_record_id"), F.min("load_ts").alias("first_load_ts"))
    landed = docs.groupBy("doc_id").agg(F.min("landed_at").alias("landed_at"), F.lit(True).alias("landed"))
    malformed = quarantine_malformed_documents(docs.join(loaded, "doc_id", "left_anti")).select("doc_id", "reason")
    status = (F.when(F.col("landed").isNull(), "orphan").when(F.col("loads") > 1, "reloaded").when(F.col("loads") == 1, "loaded")
              .when(F.col("reason").isNotNull(), "malformed").otherwise("missing"))
    return landed.join(loaded, "doc_id", "full_outer").join(malformed, "doc_id", "left").select(
        "doc_id", "landed_at", F.coalesce("loads", F.lit(0)).cast("bigint").alias("loads"), "first_record_id", "first_load_ts",
        status.alias("status"))


def _with_date(schema):
    from pyspark.sql import types as T

    return T.StructType([*schema.fields, T.StructField("date", T.DateType(), True)])
