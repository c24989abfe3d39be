"""The eighteen field rules a raw reading must pass, as Spark column predicates.

Every field is required: a null fails its rule, and so does NaN.  Each rule is
wrapped in ``coalesce(..., false)`` so three-valued logic never lets a row through.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _num(name: str) -> Column:
    c = F.col(name)
    return c.isNotNull() & ~F.isnan(c)


def _between(name: str, lo: float, hi: float) -> Column:
    c = F.col(name)
    return _num(name) & (c >= lo) & (c <= hi)


def _int_between(name: str, lo: int, hi: int) -> Column:
    c = F.col(name)
    return c.isNotNull() & (c >= lo) & (c <= hi)


# Rule order is the order of the raw table's fields; rejects list failures in it.
RULE_ORDER = (
    "record_id", "sensor_index", "name", "location_type", "latitude", "longitude",
    "channel_flags", "confidence", "humidity", "temperature", "pressure", "pm1_0",
    "pm2_5", "pm2_5_a", "pm2_5_b", "pm2_5_alt", "pm10_0", "time_stamp",
)


def rule_predicates() -> list[tuple[str, Column]]:
    """``(field, predicate)`` pairs; the predicate is true exactly when the field passes."""
    raw = {
        "record_id": F.col("record_id") > 0,
        "sensor_index": F.col("sensor_index") > 0,
        "name": F.char_length(F.col("name")) <= 64,
        "location_type": F.col("location_type").isin(0, 1),
        "latitude": _between("latitude", -90.0, 90.0),
        "longitude": _between("longitude", -180.0, 180.0),
        "channel_flags": F.col("channel_flags") >= 0,
        "confidence": _int_between("confidence", 60, 100),
        "humidity": _int_between("humidity", 0, 100),
        "temperature": _int_between("temperature", -76, 176),
        "pressure": _num("pressure") & (F.col("pressure") > 0),
        "pm1_0": _num("pm1_0") & (F.col("pm1_0") >= 0),
        "pm2_5": _between("pm2_5", 0.0, 500.0),
        "pm2_5_a": _between("pm2_5_a", 0.0, 500.0),
        "pm2_5_b": _between("pm2_5_b", 0.0, 500.0),
        "pm2_5_alt": _between("pm2_5_alt", 0.0, 500.0),
        "pm10_0": _num("pm10_0") & (F.col("pm10_0") >= 0),
        "time_stamp": F.col("time_stamp").isNotNull(),
    }
    return [(name, F.coalesce(raw[name], F.lit(False))) for name in RULE_ORDER]


def is_valid() -> Column:
    """True when a raw row passes every rule."""
    preds = [p for _, p in rule_predicates()]
    out = preds[0]
    for p in preds[1:]:
        out = out & p
    return out


def failed_rules() -> Column:
    """Names of the failed rules, in rule order; an empty array for a valid row."""
    return F.array_compact(
        F.array(*[F.when(~p, F.lit(name)) for name, p in rule_predicates()])
    )


# The same eighteen rules in SQL over raw_readings (DuckDB dialect); used by tests
# to check the Spark predicates against an independent engine.  NaN is excluded
# as "neither finite nor infinite", which also catches non-canonical NaN bits.
VALID_READING_SQL_PREDICATE = """coalesce(
    record_id > 0 AND sensor_index > 0 AND length(name) <= 64 AND location_type IN (0, 1)
    AND (isfinite(latitude) OR isinf(latitude)) AND latitude BETWEEN -90 AND 90
    AND (isfinite(longitude) OR isinf(longitude)) AND longitude BETWEEN -180 AND 180
    AND channel_flags >= 0 AND confidence BETWEEN 60 AND 100 AND humidity BETWEEN 0 AND 100
    AND temperature BETWEEN -76 AND 176
    AND (isfinite(pressure) OR isinf(pressure)) AND pressure > 0
    AND (isfinite(pm1_0) OR isinf(pm1_0)) AND pm1_0 >= 0
    AND (isfinite(pm2_5) OR isinf(pm2_5)) AND pm2_5 BETWEEN 0 AND 500
    AND (isfinite(pm2_5_a) OR isinf(pm2_5_a)) AND pm2_5_a BETWEEN 0 AND 500
    AND (isfinite(pm2_5_b) OR isinf(pm2_5_b)) AND pm2_5_b BETWEEN 0 AND 500
    AND (isfinite(pm2_5_alt) OR isinf(pm2_5_alt)) AND pm2_5_alt BETWEEN 0 AND 500
    AND (isfinite(pm10_0) OR isinf(pm10_0)) AND pm10_0 >= 0
    AND time_stamp IS NOT NULL, false)"""
