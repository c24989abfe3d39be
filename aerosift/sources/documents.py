"""Landed sensor documents: shape checks, flattening and time-window scans.

Bodies are parsed once with ``try_parse_json`` into a VARIANT.  One cast takes the
fields of the envelope out of it and another one all numbers of the sensor; kinds
are checked with ``schema_of_variant`` so a numeric string is not a number and a
JSON null is not a missing key.  Copies of a document are dropped after that, when
its row is narrow.  All of it runs inside the JVM, no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerosift import schemas
from aerosift.functions.timeparts import WINDOW_SECONDS, seconds_between, utc_date, window_start

# Reasons a document cannot become a raw row, in the order they are checked.
QUARANTINE_REASONS = ("invalid_json", "no_time_stamp", "no_data_time_stamp", "no_sensor", "bad_sensor")

# Sensor fields and their raw column names and types; dotted API names become underscores.
SENSOR_FIELDS = (
    ("sensor_index", "sensor_index", "bigint"),
    ("name", "name", "string"),
    ("location_type", "location_type", "int"),
    ("latitude", "latitude", "double"),
    ("longitude", "longitude", "double"),
    ("channel_flags", "channel_flags", "int"),
    ("confidence", "confidence", "int"),
    ("humidity", "humidity", "int"),
    ("temperature", "temperature", "int"),
    ("pressure", "pressure", "double"),
    ("pm1.0", "pm1_0", "double"),
    ("pm2.5", "pm2_5", "double"),
    ("pm2.5_a", "pm2_5_a", "double"),
    ("pm2.5_b", "pm2_5_b", "double"),
    ("pm2.5_alt", "pm2_5_alt", "double"),
    ("pm10.0", "pm10_0", "double"),
)


def _fields(names) -> str:
    """The type of an object whose fields stay as they are."""
    return f"struct<{', '.join(f'`{name}`: variant' for name in names)}>"


def is_number(field: str) -> Column:
    # Of BIGINT, DOUBLE and DECIMAL(p,s) a few letters are enough.
    return F.coalesce(F.expr(f"left(schema_of_variant({field}), 3)").isin("BIG", "DOU", "DEC"), F.lit(False))


def _text(field: str) -> Column:
    """The value of a field that is a string; null when missing, JSON null or of another kind."""
    return F.when(F.expr(f"schema_of_variant({field})") == "STRING", F.expr(f"try_variant_get({field}, '$', 'string')"))


def _sensor_numbers() -> Column:
    """The numeric fields of ``v.sensor`` as a struct; null when missing, JSON null or of the wrong kind.

    Integers are decimals, rounded half away from zero.  One cast reads all fields, but it also makes
    numbers of strings and booleans.  So a sensor with one of those in a numeric
    field is first reduced to its numbers.
    """
    types = {src: "double" if t == "double" else "decimal(38,0)" for src, _, t in SENSOR_FIELDS if t != "string"}
    names = "|".join(src.replace(".", "[.]") for src in types)
    wrong_kind = F.expr("schema_of_variant(v.sensor)").rlike(f": (STRING|BOOLEAN)(?<=({names})`?: (STRING|BOOLEAN))")
    numbers = F.expr("to_variant_object(map_filter(try_variant_get(v.sensor, '$', 'map<string, variant>'), "
                     "(name, value) -> left(schema_of_variant(value), 3) in ('BIG', 'DOU', 'DEC')))")
    fields = ", ".join(f"`{src}`: {t}" for src, t in types.items())
    return F.try_variant_get(F.when(wrong_kind, numbers).otherwise(F.col("v.sensor")), "$", f"struct<{fields}>")


def _sensor_value(src: str, spark_type: str) -> Column:
    """A field of the sensor as ``spark_type``; null for an integer out of its range."""
    if spark_type == "string":
        return _text(f"s.`{src}`")
    return F.col(f"n.`{src}`") if spark_type == "double" else F.expr(f"try_cast(n.`{src}` as {spark_type})")


def parsed(docs: DataFrame) -> DataFrame:
    """Documents with the fields of their body as ``v`` and its time_stamp in exact seconds as ``t``.

    ``v`` is null unless the whole body is one JSON object, and ``t`` unless the
    time_stamp is a number.  The parser ignores what follows a value, so the body is
    parsed as the only element of an array, once, and must not give a second one.
    """
    wrapped = _once(docs, v=F.expr("try_parse_json(concat('[', body, ']'))"))
    envelope = _fields(("api_version", "time_stamp", "data_time_stamp", "sensor"))
    alone = F.expr("variant_get(v, '$[1]')").isNull()
    opened = _once(wrapped, v=F.when(alone, F.expr(f"try_variant_get(v, '$[0]', '{envelope}')")))
    return _once(opened, t=epoch_field("v.time_stamp"))


def _once(df: DataFrame, **values: Column) -> DataFrame:
    """``df`` with columns that are computed once for each row, however often later steps use them.

    Spark copies the expression of a plain column into every filter and column that
    reads it, and a body would be parsed again for each.  It does not do so with
    the output of a generator.
    """
    return df.select(*[c for c in df.columns if c not in values],
                     F.inline(F.array(F.struct(*[value.alias(name) for name, value in values.items()]))))


def epoch_field(field: str) -> Column:
    """A numeric epoch-seconds field as exact seconds (decimal); null if not a number."""
    return F.when(is_number(field), F.expr(f"try_variant_get({field}, '$', 'decimal(38,9)')"))


def epoch_to_timestamp(seconds: Column) -> Column:
    """The moment of epoch seconds; null outside the years 1 to 9999."""
    return F.when(seconds.between(-62_135_596_800, 253_402_300_799),
                  F.timestamp_micros(F.floor(seconds * F.lit(1_000_000)).cast("bigint")))


def with_shape(docs: DataFrame) -> DataFrame:
    """Parsed documents with both times, the text fields of their sensor as ``s`` and ``reason``.

    ``reason`` is the first failed shape check, or null for a well-formed document.
    """
    shaped = _once(parsed(docs), s=F.expr(f"try_variant_get(v.sensor, '$', '{_fields(src for src, _, t in SENSOR_FIELDS if t == 'string')}')"),
                   time_stamp=epoch_to_timestamp(F.col("t")), data_time_stamp=epoch_to_timestamp(epoch_field("v.data_time_stamp")))
    invalid_json, no_time_stamp, no_data_time_stamp, no_sensor, bad_sensor = map(F.lit, QUARANTINE_REASONS)
    return _once(shaped, reason=F.when(F.col("v").isNull(), invalid_json)
                 .when(F.col("time_stamp").isNull(), no_time_stamp)
                 .when(F.col("data_time_stamp").isNull(), no_data_time_stamp)
                 .when(F.col("v.sensor").isNull(), no_sensor)
                 .when(F.col("s").isNull(), bad_sensor))


def quarantine_malformed_documents(docs: DataFrame) -> DataFrame:
    """Each distinct document that cannot become a raw row, with the first reason."""
    # Spark sorts all rows to drop copies that carry a string, but not for a number.
    reasons = F.array(*map(F.lit, QUARANTINE_REASONS))
    numbered = with_shape(docs).select("doc_id", "landed_at", F.array_position(reasons, F.col("reason")).alias("number"))
    return numbered.dropDuplicates(["doc_id"]).where("number > 0").select(
        "doc_id", "landed_at", F.element_at(reasons, F.col("number").cast("int")).alias("reason"))


def typed_documents(docs: DataFrame, *keep: str) -> DataFrame:
    """Distinct documents as the typed raw columns plus ``landed_at``, ``reason`` and those in ``keep``.

    Every document is kept; a malformed one has its ``reason`` set.  Parsing
    once here lets a loader write raw rows and quarantine from one pass.
    """
    row = F.struct(
        "landed_at", "reason", _text("v.api_version").alias("api_version"), "time_stamp", "data_time_stamp",
        *[_sensor_value(src, t).alias(dst) for src, dst, t in SENSOR_FIELDS], *keep)
    # Copies are dropped with the row as one value, which takes Spark less time than one for each column.
    return _once(with_shape(docs), n=_sensor_numbers()).groupBy("doc_id").agg(F.first(row).alias("row")).select("doc_id", "row.*")


FLAT_COLUMNS = tuple(schemas.FLAT_DOCUMENTS.fieldNames())


def flatten_documents(docs: DataFrame) -> DataFrame:
    """One typed raw row per distinct well-formed document."""
    return typed_documents(docs).where(F.col("reason").isNull()).select(*FLAT_COLUMNS)


def usable_time_stamp(docs: DataFrame) -> DataFrame:
    """Distinct documents whose body is a JSON object with a time_stamp that gives a moment, with it as ``t``."""
    return with_shape(docs).select("doc_id", "landed_at", "t", F.col("reason").isNull().alias("well_formed")) \
        .dropDuplicates(["doc_id"]).where(epoch_to_timestamp(F.col("t")).isNotNull())


def scan_documents_window(docs: DataFrame, start, end) -> DataFrame:
    """Documents (repeats kept) whose numeric time_stamp t satisfies ``start <= t < end``.

    Bounds are compared in exact epoch seconds, so a document exactly at ``end``
    belongs to the next window.  Where documents are stored by ``landed_date``, the
    UTC date of that time_stamp, only the window's dates are read.
    """
    if "landed_date" in docs.columns:
        first, last = (utc_date(F.lit(bound).cast("timestamp")) for bound in (start, end))
        docs = docs.where(F.col("landed_date").between(first, last))
    lo = (F.unix_micros(F.lit(start).cast("timestamp")).cast("decimal(38,9)") / 1_000_000)
    hi = (F.unix_micros(F.lit(end).cast("timestamp")).cast("decimal(38,9)") / 1_000_000)
    return parsed(docs).where((F.col("t") >= lo) & (F.col("t") < hi)).select("doc_id", "landed_at", "body")


def late_documents(docs: DataFrame, grace_seconds: int = 0) -> DataFrame:
    """Well-formed documents that landed at or after their window's end plus ``grace``."""
    d = usable_time_stamp(docs).where("well_formed")
    ts = epoch_to_timestamp(F.col("t"))
    out = d.select("doc_id", "landed_at", window_start(ts).alias("window_start"))
    out = out.withColumn("window_end", F.col("window_start") + F.expr(f"INTERVAL {WINDOW_SECONDS} SECONDS"))
    due = F.col("window_end") + F.expr(f"INTERVAL {int(grace_seconds)} SECONDS")
    return out.where(F.col("landed_at") >= due).select(
        "doc_id", "window_start", "window_end", "landed_at",
        seconds_between("landed_at", "window_end").alias("delay_seconds"))


def landing_delay_quantiles(docs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day of time_stamp: documents, approximate p50/p95 and exact max landing delay."""
    d = usable_time_stamp(docs)
    ts = epoch_to_timestamp(F.col("t"))
    delay = F.floor((F.unix_micros("landed_at").cast("decimal(38,9)") / 1_000_000) - F.col("t")).cast("bigint")
    q = F.percentile_approx("delay", [0.5, 0.95], accuracy)
    return (d.select(utc_date(ts).alias("day"), delay.alias("delay"))
            .groupBy("day").agg(F.count(F.lit(1)).cast("bigint").alias("documents"), q.alias("q"),
                                F.max("delay").cast("bigint").alias("max_delay"))
            .select("day", "documents", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p95"), "max_delay"))
