"""Find credentials in texts and tell live ones from examples by who has them.

A key in a tutorial is copied into many repositories of many owners; a key that
somebody pasted by mistake stays with its owner.  So every candidate is hashed,
and its distinct repositories and owners are counted over the whole corpus.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerosift.session import new_run_dir, stored

KINDS = ("assign", "access", "hex", "opaque")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
# Long runs that no rule names: only the owners' counts can tell whether they are credentials.
_OPAQUE = re.compile(r"[A-Za-z0-9+/_=-]{24,}")

_FOUND = pa.list_(pa.struct([
    ("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64()), ("hash", pa.int64())]))


def _hash(value: str) -> int:
    return int.from_bytes(hashlib.blake2b(value.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


def _is_opaque(value: str) -> bool:
    """Mixed capitals, small letters and digits, as random keys have and words and names rarely do."""
    return (any("a" <= c <= "z" for c in value) and any("A" <= c <= "Z" for c in value)
            and sum("0" <= c <= "9" for c in value) >= 3)


def find_candidates(text: str | None) -> list[dict]:
    """The candidates of a whole text by start, with code point positions and a hash of the secret value."""
    text = text or ""
    found = [(m.start(), 0, m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in _HEX.finditer(text)]
    # An opaque run overlaps a ruled span if one of those that start before its end reaches into it.
    ruled = sorted((start, end) for start, _, end, _ in found)
    starts, reach = [start for start, _ in ruled], [0, *accumulate((end for _, end in ruled), max)]
    found += [(m.start(), 3, m.end(), m[0]) for m in _OPAQUE.finditer(text)
              if _is_opaque(m[0]) and reach[bisect_left(starts, m.end())] <= m.start()]
    return [{"kind": kind, "start": start, "end": end, "hash": _hash(value)} for start, kind, end, value in sorted(found)]


def scan_secrets(documents: DataFrame, owner_column: str = "source", repository_column: str = "doc_id",
                 example_owners: int = 3) -> DataFrame:
    """One row for each row of ``documents`` with the spans of its secrets.

    Three kinds follow fixed rules: ``assign`` (a named value), ``access`` (a cloud
    access key) and ``hex`` (a long hexadecimal run).  The fourth, ``opaque``, is any
    other long run of mixed letters and digits.  ``live`` lists, in the order
    of ``spans``, whether a value has fewer than ``example_owners`` owners; values
    of more are examples that people copy.  Documents without an owner count as
    one owner together.  ``owners`` and ``repositories`` hold, in the same order, how
    many distinct ones have the value; where texts name no repository, each
    document counts as one.  A live value in many repositories of one owner is in use there.

    Returns ``doc_id, n_assign, n_access, n_hex, base_sha256, spans, live, owners, repositories``.
    ``spans`` joins ``kind:start:end`` with commas, in code points with the end
    exclusive, by start and then kind; ``base_sha256`` is the digest of that text
    for the three ruled kinds alone.  A null text has no spans.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([find_candidates(t.as_py()) for t in batch.column(2)], _FOUND)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], batch.column(3), found], ["doc_id", "owner", "repository", "found"])

    folder = new_run_dir(documents.sparkSession, "secrets")
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                            F.coalesce(F.col(owner_column).cast("string"), F.lit("")).alias("owner"), F.col("text").alias("text"),
                            F.col(repository_column).cast("string").alias("repository"))
    scanned = stored(rows.mapInArrow(
        run, "doc_id bigint, owner string, repository string, found array<struct<kind:int,start:bigint,end:bigint,hash:bigint>>")
        .withColumn("row", F.monotonically_increasing_id()), folder)
    each = scanned.select("row", "owner", "repository", F.explode("found").alias("c")).select("row", "owner", "repository", "c.*")
    # Step by step, so that a value copied everywhere is counted in many groups before its own.
    spread = each.select("hash", "owner", "repository").distinct().groupBy("hash", "owner").agg(F.count("*").alias("n")) \
        .groupBy("hash").agg(F.count("*").alias("owners"), F.sum("n").alias("repositories"))
    labels = F.element_at(F.array(*map(F.lit, KINDS)), F.col("kind") + 1)
    judged = each.join(spread, "hash").select(
        "row", "kind", "start", "owners", "repositories", (F.col("owners") < example_owners).alias("live"),
        F.concat_ws(":", labels, "start", "end").alias("span"))
    by_row = judged.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "span", "live", "owners", "repositories"))).alias("s"))
    spans = F.coalesce("s", F.array().cast("array<struct<start:bigint,kind:int,span:string,live:boolean,owners:bigint,repositories:bigint>>"))
    every = scanned.select("row", "doc_id").join(by_row, "row", "left").select("doc_id", spans.alias("s"))
    count = lambda kind: F.size(F.filter("s", lambda x: x.kind == kind)).cast("bigint")
    return every.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(F.array_join(F.transform(F.filter("s", lambda x: x.kind < 3), lambda x: x.span), ","), 256).alias("base_sha256"),
        F.array_join(F.col("s.span"), ",").alias("spans"), *[F.col(f"s.{c}").alias(c) for c in ("live", "owners", "repositories")])
