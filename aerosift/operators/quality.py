"""Reading validation and data-quality summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerosift.functions import rules
from aerosift.functions.timeparts import utc_date

VALID_COLUMNS = (
    "record_id", "time_stamp", "sensor_index", "name", "location_type", "latitude",
    "longitude", "channel_flags", "confidence", "humidity", "temperature", "pressure",
    "pm1_0", "pm2_5", "pm2_5_a", "pm2_5_b", "pm2_5_alt", "pm10_0",
)


def validate_readings(raw: DataFrame) -> DataFrame:
    """Raw rows that pass all eighteen rules, without api_version, data_time_stamp, load_ts.

    Repeated measurements and reloaded documents are kept: the mart counts every
    reading, as the ingest path produced it.
    """
    return raw.where(rules.is_valid()).select(*VALID_COLUMNS)


def rejected_readings(raw: DataFrame) -> DataFrame:
    """Each invalid raw row with its sensor and the rules it failed, in rule order."""
    return (
        raw.select("record_id", "sensor_index", "time_stamp",
                   rules.failed_rules().alias("failed_rules"))
        .where(F.size("failed_rules") > 0)
    )


def reject_rule_counts(raw: DataFrame) -> DataFrame:
    """Per UTC day and rule: rows failing it, all rows of the day, and the share.

    One pass over the raw table: per row the failed-rule array is exploded and
    counted with partial aggregation, so a hot day or sensor never sits in one task.
    """
    tagged = raw.select(utc_date("time_stamp").alias("day"),
                        rules.failed_rules().alias("failed_rules"))
    per_day = tagged.groupBy("day").agg(F.count(F.lit(1)).alias("rows"))
    per_rule = (
        tagged.where(F.size("failed_rules") > 0)
        .select("day", F.explode("failed_rules").alias("rule"))
        .groupBy("day", "rule").agg(F.count(F.lit(1)).alias("rejected"))
    )
    return (
        per_rule.join(per_day, "day")
        .select("day", "rule", "rejected", "rows",
                (F.col("rejected") / F.col("rows")).cast("double").alias("share"))
    )


def reject_rate_by_sensor(raw: DataFrame) -> DataFrame:
    """Per sensor: raw rows, rejected rows, their share, and the rule failing most often."""
    tagged = raw.where(F.col("sensor_index").isNotNull()).select(
        "sensor_index", rules.failed_rules().alias("failed_rules"))
    totals = tagged.groupBy("sensor_index").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.size("failed_rules") > 0).alias("rejected"),
    )
    order = F.create_map(*[x for i, r in enumerate(rules.RULE_ORDER) for x in (F.lit(r), F.lit(i))])
    per_rule = (
        tagged.select("sensor_index", F.explode("failed_rules").alias("rule"))
        .groupBy("sensor_index", "rule").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("rule_pos", order[F.col("rule")])
    )
    # Most frequent rule; ties go to the rule that comes first in rule order.
    top = per_rule.groupBy("sensor_index").agg(
        F.min_by("rule", F.struct((-F.col("n")).alias("neg_n"), F.col("rule_pos"))).alias("top_rule")
    )
    return totals.join(top, "sensor_index", "left").select(
        "sensor_index", "rows", "rejected",
        (F.col("rejected") / F.col("rows")).cast("double").alias("reject_share"),
        "top_rule",
    )



VALID_READINGS_SQL = f"""
SELECT record_id, time_stamp, sensor_index, name, location_type, latitude, longitude,
       channel_flags, confidence, humidity, temperature, pressure, pm1_0, pm2_5, pm2_5_a,
       pm2_5_b, pm2_5_alt, pm10_0
FROM raw_readings
WHERE {rules.VALID_READING_SQL_PREDICATE}
"""


def scan_raw_window(raw: DataFrame, start, end) -> DataFrame:
    """Raw rows with ``start <= time_stamp < end`` (half-open, unlike ``between``).

    On a raw table partitioned by ``date`` the same bounds are applied to the
    partition column, so only the touched days are listed and read.
    """
    lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    out = raw
    if "date" in raw.columns:
        out = out.where((F.col("date") >= utc_date(lo)) & (F.col("date") <= utc_date(hi)))
    return out.where((F.col("time_stamp") >= lo) & (F.col("time_stamp") < hi))
