"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerosift.operators.graph import connected_components
from aerosift.session import Scratch, new_run_dir, stored

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
_BLOCK = 200_000


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a whole text: each bit is the majority's over its word shingles.

    Words are separated by ASCII white space and compared without regard to the
    case of A to Z.  Fewer words than a shingle make one shingle; none give 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(len(words) - size, 0)
    starts, ends = starts[:last + 1].tolist(), ends[min(size, len(words)) - 1:].tolist()
    ones = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), _BLOCK):
        part = [digest(joined[a:b], HASH_SEED) for a, b in zip(starts[at:at + _BLOCK], ends[at:at + _BLOCK])]
        bits = np.unpackbits(np.array(part, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(ones * 2 > len(starts)).tobytes(), "big")


def fingerprints(documents: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a signed bigint) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), size) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, fingerprint bigint")


def _signed(mask: int) -> Column:
    return F.lit(mask - (1 << 64) if mask >> 63 else mask)


def _bit_masks(bits: range, flips: int) -> list[int]:
    """Every mask with at most ``flips`` of the given bits set."""
    return [sum(1 << b for b in chosen) for n in range(flips + 1) for chosen in combinations(bits, n)]


def hamming_links(table: DataFrame, distance: int = MAX_BITS, crowd: int = 8192) -> DataFrame:
    """All pairs ``src, dst`` of different fingerprints at most ``distance`` bits apart.

    ``table`` has each ``fingerprint`` once.  The 64 bits are cut into so many
    segments that two linked fingerprints differ by at most one bit in one of
    them.  A fingerprint therefore looks up its own value of each segment and
    those one bit away, and the complete distance decides about what it finds.
    Of two values one bit apart only the smaller looks for the larger.

    A segment value shared by more than ``crowd`` fingerprints would compare
    them all with each other.  There, a fingerprint looks up every complete
    value within the distance instead: a fixed number of lookups, however many
    share the segment.
    """
    pieces = distance // 2 + 1
    edges = [64 * i // pieces for i in range(pieces + 1)]
    segments = [range(a, b) for a, b in zip(edges, edges[1:])]
    masks = [sum(1 << b for b in s) for s in segments]

    def exploded(rows: list[tuple[int, int, int]]) -> Column:
        return F.explode(F.array(*[F.struct(
            F.lit(i).alias("segment"), _signed(mask).alias("mask"), _signed(flip).alias("flip"))
            for i, mask, flip in rows])).alias("p")

    entries = table.select(F.col("fingerprint").alias("dst"), exploded([(i, m, 0) for i, m in enumerate(masks)])) \
        .select("dst", "p.segment", F.col("dst").bitwiseAND(F.col("p.mask")).alias("value"))
    probes = table.select(
        F.col("fingerprint").alias("src"),
        exploded([(i, m, flip) for i, m in enumerate(masks) for flip in _bit_masks(segments[i], 1)]),
    ).where(F.col("src").bitwiseAND(F.col("p.flip")) == 0).select(
        "src", "p.segment", "p.flip", F.col("src").bitwiseOR(F.col("p.flip")).bitwiseAND(F.col("p.mask")).alias("value"))
    crowded = stored(entries.groupBy("segment", "value").agg(F.count("*").alias("n")).where(F.col("n") > crowd)
                     .select("segment", "value"), new_run_dir(table.sparkSession, "simhash"))
    apart = F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= distance
    once = (F.col("flip") != 0) | (F.col("src") < F.col("dst"))
    if not crowded.count():
        return _matches(probes, entries, apart & once)
    keys = ["segment", "value"]
    found = _matches(probes.join(crowded, keys, "left_anti"), entries.join(crowded, keys, "left_anti"), apart & once)
    dense = probes.join(crowded, keys, "left_semi")
    for i, segment in enumerate(segments):
        rest = [b for b in range(64) if b not in segment]
        for flipped in (0, 1):
            balls = F.explode(F.array(*[_signed(m) for m in _bit_masks(rest, distance - flipped)])).alias("ball")
            near = dense.where((F.col("segment") == i) & ((F.col("flip") != 0) == bool(flipped))) \
                .select("src", "flip", balls) \
                .select("src", "flip", F.col("src").bitwiseXOR(F.col("flip")).bitwiseXOR(F.col("ball")).alias("dst"))
            found = found.unionByName(
                near.where(once).join(table.select(F.col("fingerprint").alias("dst")), "dst").select("src", "dst"))
    return found


def _matches(probes: DataFrame, entries: DataFrame, condition: Column) -> DataFrame:
    return probes.join(entries, ["segment", "value"]).where(condition).select("src", "dst")


def group_near_duplicates(documents: DataFrame, size: int = SHINGLE_WORDS, distance: int = MAX_BITS,
                          crowd: int = 8192) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``documents``.

    Documents whose fingerprints differ by ``distance`` bits or fewer are linked,
    and ``component_id`` is the smallest ``doc_id`` reachable over links.  Equal
    fingerprints are one node, so copies cost no pairs.  A null or blank text has
    fingerprint 0 and is linked like any other.  ``fingerprint`` is 16 hex digits.
    """
    scratch = Scratch(documents.sparkSession, "simhash")
    each = scratch.store(fingerprints(documents, size))
    table = scratch.store(each.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    labels = connected_components(hamming_links(table.select("fingerprint"), distance, crowd))
    member = table.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("label", "fingerprint").alias("label"))
    firsts = member.groupBy("label").agg(F.min("first_id").alias("component_id"))
    named = scratch.store(member.join(firsts, "label").select("fingerprint", "component_id"))
    scratch.keep_only(each, named)
    return each.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame, size: int = SHINGLE_WORDS, distance: int = MAX_BITS) -> DataFrame:
    """One row of each group of linked documents: the one with the smallest ``doc_id``.

    Rows are told apart by their place in the table, so of rows that share a
    ``doc_id`` and are linked one stays, and rows without a ``doc_id`` take part
    like any other, after those that have one.
    """
    row = "row"
    while row in documents.columns:
        row += "_"
    numbered = stored(documents.withColumn(row, F.monotonically_increasing_id()),
                      new_run_dir(documents.sparkSession, "simhash"))
    groups = group_near_duplicates(numbered.select(F.col(row).alias("doc_id"), "text"), size, distance)
    ids = numbered.select(F.col(row), F.col("doc_id").alias("id"))
    first = F.min(F.struct(F.col("id").isNull(), "id", row)).alias("first")
    kept = groups.select(F.col("doc_id").alias(row), "component_id").join(ids, row) \
        .groupBy("component_id").agg(first).select(F.col("first")[row].alias(row))
    return numbered.join(kept, row, "left_semi").select(*documents.columns)
