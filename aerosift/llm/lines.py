"""Remove repeated and nearly repeated lines from a corpus, keeping the first of each group.

Lines are compared by the sets of their character five-grams.  MinHash
signatures propose candidates, the exact Jaccard similarity decides, and
connected components of the links are the groups.  Signatures and similarities
are computed in Arrow batches, since SQL expressions take about ten times as
long for them; all joins and groupings are Spark's.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerosift.operators.graph import connected_components
from aerosift.session import Scratch

MIN_CHARS = 10
GRAM = 5
SIMILARITY = 0.8
BANDS = 12
ROWS = 5
SMALL_BAND = 5
WORDS = 4
PARITIES = tuple(f"parity{w}" for w in range(WORDS))
_HASH_BITS = 40
_SLICE_CHARS = 500_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


def signatures(lines: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For lines of at least ``GRAM`` characters: ``BANDS`` MinHash values, how many grams each has, and their parities.

    The grams' hashes are points on a circle.  From a fixed starting point, the
    order in which they follow is a random order of the grams, so the next few
    are the least values of one permutation: a sorted array gives all bands.

    The parities are 256 bits: every gram flips one of them.  Two lines differ in
    at least as many grams as in bits, which rules out most chance candidates
    without their texts.
    """
    codes = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    hashes = codes[:len(codes) - GRAM + 1].copy()
    for k in range(1, GRAM):
        hashes *= _MIX
        hashes += codes[k:k + len(hashes)]
    hashes ^= hashes >> np.uint64(32)
    hashes *= _MIX
    hashes >>= np.uint64(64 - _HASH_BITS)
    # Grams that reach into the next line are left out.
    number = np.arange(len(lines))
    line = np.repeat(number, np.fromiter(map(len, lines), np.int64, len(lines)) - GRAM + 1)
    bases = number.astype(np.uint64) << np.uint64(_HASH_BITS)
    points = np.sort(bases[line] | hashes[np.arange(len(line)) + (GRAM - 1) * line])
    points = points[np.concatenate([[True], points[1:] != points[:-1]])]
    first = np.searchsorted(points, bases)
    size = np.diff(np.append(first, len(points)))
    points &= np.uint64((1 << _HASH_BITS) - 1)
    ordered = points | bases[np.repeat(number, size)]
    bands = np.empty((len(lines), BANDS), dtype=np.uint32)
    for band in range(BANDS):
        start = np.searchsorted(ordered, bases | np.uint64((band << _HASH_BITS) // BANDS)) - first
        value = np.full(len(lines), band + 1, dtype=np.uint64)
        for k in range(ROWS):
            value = (value ^ points[first + (start + k) % size]) * _MIX
            value ^= value >> np.uint64(31)
        bands[:, band] = value >> np.uint64(32)
    word, bit = (points >> np.uint64(6)) % np.uint64(WORDS), np.uint64(1) << (points & np.uint64(63))
    parities = np.stack([np.bitwise_xor.reduceat(np.where(word == w, bit, np.uint64(0)), first) for w in range(WORDS)])
    return bands.view(np.int32), size, parities.view(np.int64)


def _signed_lines(documents: DataFrame) -> DataFrame:
    """``doc_id, text_hash, line_no, n_grams, h1, h2, bands`` and parities of every line that is long enough; equal lines have equal hashes."""

    def batch_of(rows: list[tuple[int | None, int, int, str]]) -> pa.RecordBatch:
        doc_ids, texts, numbers, lines = zip(*rows)
        keys = np.frombuffer(b"".join(
            [xxhash.xxh3_128_digest(line.encode("utf-8", "surrogatepass")) for line in lines]), dtype="<i8").reshape(-1, 2)
        values, sizes, parities = signatures(lines)
        bands = pa.ListArray.from_arrays(
            pa.array(np.arange(0, len(lines) * BANDS + 1, BANDS, dtype=np.int32)), pa.array(values.ravel()))
        return pa.RecordBatch.from_arrays(
            [pa.array(doc_ids, pa.int64()), pa.array(texts, pa.int64()), pa.array(numbers, pa.int32()), pa.array(sizes),
             pa.array(keys[:, 0].copy()), pa.array(keys[:, 1].copy()), bands, *map(pa.array, parities)],
            ["doc_id", "text_hash", "line_no", "n_grams", "h1", "h2", "bands", *PARITIES])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, chars = [], 0
        for batch in batches:
            for doc_id, text_hash, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                for number, line in enumerate(text.as_py().split("\n")):
                    if len(line) >= MIN_CHARS:
                        rows.append((doc_id, text_hash, number, line))
                        chars += len(line)
                        if chars > _SLICE_CHARS:
                            yield batch_of(rows)
                            rows, chars = [], 0
        if rows:
            yield batch_of(rows)

    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_hash"), F.col("text").alias("text"))
    return rows.where("text is not null").mapInArrow(
        run, "doc_id bigint, text_hash bigint, line_no int, n_grams bigint, h1 bigint, h2 bigint, bands array<int>, "
        + ", ".join(f"{p} bigint" for p in PARITIES))


@lru_cache(maxsize=8)
def _grams(line: str) -> set[str]:
    return {line[k:k + GRAM] for k in range(len(line) - GRAM + 1)}


def _texts(documents: DataFrame, places: DataFrame) -> DataFrame:
    """``id, line`` of the lines at ``places`` (``id, doc_id, text_hash, line_no``), cut out of their documents again."""
    wanted = places.groupBy(F.col("doc_id").alias("of_doc"), "text_hash").agg(F.collect_list(F.struct("line_no", "id")).alias("wanted"))
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("hash"), F.col("text").alias("text"))
    found = texts.where("text is not null").join(wanted, F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("hash") == F.col("text_hash")))
    return found.select("wanted", F.split("text", "\n").alias("lines")).select(
        F.inline(F.transform("wanted", lambda w: F.struct(w.id.alias("id"), F.get(F.col("lines"), w.line_no).alias("line")))))


def _may_be_similar(similarity: float) -> Column:
    """Whether lines ``a`` and ``b`` can have that similarity, by their numbers of grams and parities.

    Both come from hashes, so they are compared with one percent to spare.
    """
    differing = reduce(Column.__add__, [F.bit_count(F.col(f"a.{p}").bitwiseXOR(F.col(f"b.{p}"))) for p in PARITIES])
    sizes = F.col("a.n_grams"), F.col("b.n_grams")
    return (F.least(*sizes) * 1.01 >= similarity * F.greatest(*sizes)) \
        & (differing * (1 + similarity) <= (1 - similarity) * 1.01 * (sizes[0] + sizes[1]) + 1)


def _similar(pairs: DataFrame, texts: DataFrame, similarity: float, scratch: Scratch) -> DataFrame:
    """The pairs ``src, dst`` whose lines have that Jaccard similarity or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = []
            for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
                a, b = _grams(a), _grams(b)
                shared = len(a & b)
                alike.append(shared >= similarity * (len(a) + len(b) - shared))
            yield batch.select(["src", "dst"]).filter(pa.array(alike, pa.bool_()))

    both = pairs.select("src", "dst").distinct().join(texts.toDF("dst", "b"), "dst").join(texts.toDF("src", "a"), "src")
    return scratch.store(both.select("src", "dst", "a", "b").mapInArrow(run, "src bigint, dst bigint"))


def _links(members: DataFrame, texts: DataFrame, similarity: float, scratch: Scratch) -> DataFrame:
    """Links ``src, dst`` that connect all similar lines that share a band.

    ``members`` has ``band, id``, the band's number of lines ``n``, ``n_grams`` and
    the parities; ``texts`` has ``id, line``.

    In a small band every two lines are compared.  In a larger one, all are
    compared with a few pivots, and lines similar to one are in its group.  The
    others are compared with eight times as many pivots of the whole band, until
    they find a similar one or have been compared with all.  So a crowd of similar
    lines is settled by a few comparisons each.  Then lines of different groups are
    compared, since a link between two groups need not touch a pivot.
    """
    ends = F.least("a.id", "b.id").alias("src"), F.greatest("a.id", "b.id").alias("dst")
    near = _may_be_similar(similarity)
    few, crowds = members.where(F.col("n") <= SMALL_BAND), members.where(F.col("n") > SMALL_BAND)
    small = few.alias("a").join(few.alias("b"), (F.col("a.band") == F.col("b.band")) & (F.col("a.id") < F.col("b.id")) & near)
    found = [_similar(small.select(*ends), texts, similarity, scratch)]
    pivots, left = 1, crowds
    if left.isEmpty():
        return found[0]
    while not left.isEmpty():
        # With as many pivots as lines, every line is one.
        share = F.when(F.col("n") <= pivots, F.col("id")).otherwise(F.pmod(F.xxhash64("id"), F.lit(pivots)))
        chosen = crowds.groupBy("band", share.alias("share")).agg(F.min(F.struct("id", "n_grams", *PARITIES)).alias("p")).select("band", "p.*")
        met = scratch.store(left.alias("a").join(chosen.alias("b"), (F.col("a.band") == F.col("b.band")) & (F.col("a.id") != F.col("b.id")) & near)
                            .select("a.band", "a.id", *ends))
        found.append(_similar(met, texts, similarity, scratch))
        done = met.join(found[-1], ["src", "dst"]).select("band", "id")
        rest = scratch.store(left.where(F.col("n") > pivots).join(done, ["band", "id"], "left_anti"))
        scratch.drop(met, left)
        left, pivots = rest, pivots * 8
    groups = connected_components(reduce(DataFrame.unionByName, found))
    grouped = scratch.store(crowds.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("label", F.coalesce("label", "id")))
    # Of two lines in different groups, at least one is outside the band's largest group.
    largest = grouped.groupBy("band", "label").agg(F.count("*").alias("size")).groupBy("band").agg(F.max_by("label", F.struct("size", "label")).alias("largest"))
    outside = grouped.join(largest, "band").where("label <> largest")
    across = outside.alias("a").join(grouped.alias("b"), (F.col("a.band") == F.col("b.band")) & (F.col("a.label") != F.col("b.label")) & near)
    return groups.toDF("src", "dst").unionByName(_similar(across.select(*ends), texts, similarity, scratch))


def _repeated_lines(documents: DataFrame, similarity: float) -> DataFrame:
    """The lines to remove as ``doc_id, text_hash, line_no``, with the kept line as ``first``."""
    scratch = Scratch(documents.sparkSession, "lines")
    each = scratch.store(_signed_lines(documents).withColumn("id", F.monotonically_increasing_id()))
    distinct = scratch.store(each.groupBy("h1", "h2").agg(F.min("id").alias("id"), F.count("*").alias("n")))
    entries = each.join(distinct.select("id"), "id").select("id", F.posexplode("bands").alias("number", "value")) \
        .select("id", (F.col("number") * F.lit(1 << 32) + F.col("value")).alias("band"))
    shared = scratch.store(entries.withColumn("n", F.count("*").over(Window.partitionBy("band"))).where("n > 1"))
    members = scratch.store(shared.join(each.select("id", "n_grams", *PARITIES), "id"))
    scratch.drop(shared)
    places = scratch.store(each.select("id", "doc_id", "text_hash", "line_no").join(members.select("id").distinct(), "id"))
    texts = scratch.store(_texts(documents, places))
    scratch.drop(places)
    labels = connected_components(_links(members, texts, similarity, scratch))
    scratch.keep_only(each, distinct)
    groups = distinct.join(labels.withColumnRenamed("node", "id"), "id", "left").where("n > 1 or label is not null") \
        .select("h1", "h2", F.coalesce("label", "id").alias("group"))
    repeated = scratch.store(each.select("doc_id", "text_hash", "line_no", "h1", "h2").join(groups, ["h1", "h2"])
                             .select("group", "doc_id", "text_hash", "line_no"))
    scratch.keep_only(repeated)
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash", "line_no")
    firsts = repeated.groupBy("group").agg(F.min(place).alias("first"))
    removed = scratch.store(repeated.join(firsts, "group").where(place != F.col("first")).drop("group"))
    scratch.keep_only(removed)
    return removed


def find_repeated_lines(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row for each line to remove: ``doc_id, line_no, kept_doc_id, kept_line_no``.

    Lines of at least ten characters are equal or have a Jaccard similarity of
    ``similarity`` or more over their character five-grams.  Shorter ones stay:
    brackets, bullets and single words belong to the text around them.  Of each
    group of lines connected by such links the first is kept, by ``doc_id``, nulls
    last, and then place.  Lines are numbered from 0.  Null and empty texts have no
    lines to remove.  Rows that share a ``doc_id`` are told apart by their texts;
    equal ones have equal lines, of which the first stay.
    """
    return _repeated_lines(documents, similarity).select(
        "doc_id", "line_no", F.col("first.doc_id").alias("kept_doc_id"), F.col("first.line_no").alias("kept_line_no"))


def drop_repeated_lines(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``documents`` with the repeated lines taken out of ``text``.

    Every row and column stays; a document whose lines all repeat has an empty text.
    """
    gone, lines = (_free_name(documents, name) for name in ("gone", "lines"))
    removed = _repeated_lines(documents, similarity).groupBy(F.col("doc_id").alias("of_doc"), F.col("text_hash").alias("of_text")) \
        .agg(F.collect_set("line_no").alias("numbers")).select(F.struct("*").alias(gone))
    same = F.col(f"{gone}.of_doc").eqNullSafe(F.col("doc_id").cast("bigint")) & (F.col(f"{gone}.of_text") == F.xxhash64("text"))
    split = documents.join(removed, same, "left").withColumn(lines, F.split("text", "\n"))
    numbers = F.coalesce(F.col(f"{gone}.numbers"), F.array().cast("array<int>"))
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), numbers)
    text = F.array_join(F.transform(kept, lambda k: F.get(F.col(lines), k)), "\n")
    return split.withColumn("text", F.when(F.col(lines).isNotNull(), text)).select(*documents.columns)


def _free_name(df: DataFrame, name: str) -> str:
    while name in df.columns:
        name += "_"
    return name
