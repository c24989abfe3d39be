"""Find training documents that contain benchmark passages, with spaced seeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerosift.session import new_run_dir, stored

MIN_OVERLAP = 13
MIN_SHARE = 0.8
MAX_BROADCAST_SEEDS = 1_000_000
_ANY = 1 << 30
# The places of a window that a seed compares, ignoring the others, and the lengths of the items that use it.
# From eight words on, no placement of the replacements that MIN_SHARE allows hits every seed of an item.
SEEDS = (
    ((0, 1, 3, 4, 7), 8, _ANY), ((0, 2, 5, 6, 7), 8, _ANY),
    ((0, 1, 2, 3, 5), 8, 11), ((2, 3, 4, 5, 7), 8, 11),
    *((tuple(range(n)), n, n) for n in (5, 6, 7)),
)


def words(text: Column) -> Column:
    """The lower-case runs of letters, marks and digits of a text; none for null."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+"), "")


def _seeds(rows: DataFrame, key: str, seeds: tuple, of_items: bool = False) -> DataFrame:
    """One row for each window of ``words`` and each seed that fits there: ``key, at, seed``."""
    size, last = F.size("words"), min(places[-1] for places, _, _ in seeds)
    windows = rows.where(size > last).select(key, "words", F.explode(F.sequence(F.lit(0), size - last - 1)).alias("at"))
    hashes = []
    for places, shortest, longest in seeds:
        fits = F.col("at") + places[-1] < size
        if of_items:
            fits &= size.between(shortest, longest)
        name = SEEDS.index((places, shortest, longest))
        hashes.append(F.when(fits, F.xxhash64(F.lit(name), *[F.get("words", F.col("at") + p) for p in places])))
    return windows.select(key, "at", F.explode(F.array(*hashes)).alias("seed")).where("seed is not null")


def find_contaminated(documents: DataFrame, benchmark: DataFrame, min_overlap: int = MIN_OVERLAP,
                      min_share: float = MIN_SHARE) -> DataFrame:
    """One row for each document that contains a passage of ``benchmark``.

    A document and an item match where ``min_overlap`` consecutive words (the
    whole item, if shorter) agree in a share of ``min_share`` or more, so that
    replaced words do not hide a passage.  Windows of eight words are hashed
    under masks that ignore some of their places; a document's window that
    hashes like an item's fixes how the two lie against each other, and all
    words around the hit are compared there.  Items of five to seven words must be
    there word for word.

    Returns ``doc_id, item_ids`` (sorted) and ``share`` (of the best overlap).
    Items of equal words count as the one with the smallest id.  Items of fewer
    than five words, which any text may hold, null texts and null ids match nothing.
    Rows that repeat a ``doc_id`` are compared each and reported as one document.
    """
    folder = new_run_dir(documents.sparkSession, "decontaminate")
    texts = stored(documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").alias("text"))
                   .where("doc_id is not null").withColumn("row", F.monotonically_increasing_id()), folder)
    found = _overlaps(texts.select("row", "text"), benchmark, min_overlap, min_share, folder)
    return found.join(texts.select("row", "doc_id"), "row").groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"), F.max("share").alias("share"))


def _overlaps(texts: DataFrame, benchmark: DataFrame, min_overlap: int, min_share: float, folder: str) -> DataFrame:
    """``row, item_id, share`` of the best overlap of each text with each item it contains; ``texts`` has each ``row`` once."""
    items = stored(benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), words(F.col("text")).alias("words"))
                   .where("item_id is not null").groupBy("words").agg(F.min("item_id").alias("item_id")), folder)
    lengths = {r.n for r in items.select(F.size("words").alias("n")).where("n < 12").distinct().collect()}
    used = tuple(s for s in SEEDS if s[2] == _ANY or any(s[1] <= n <= s[2] for n in lengths))
    seeds = stored(_seeds(items, "item_id", used, of_items=True).withColumnRenamed("at", "item_at"), folder)
    if seeds.count() <= MAX_BROADCAST_SEEDS:
        seeds = F.broadcast(seeds)
    hits = stored(
        _seeds(texts.select("row", words(F.col("text")).alias("words")), "row", used).join(seeds, "seed")
        .select("row", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
        .groupBy("row", "item_id").agg(F.collect_list("shift").alias("shifts")), folder)
    placed = hits.join(items.withColumnRenamed("words", "item_words"), "item_id").join(texts, "row").select(
        "row", "item_id", "shifts", "item_words", words(F.col("text")).alias("words"))
    length = F.least(F.lit(min_overlap), F.size("item_words"))
    best = F.array_max(F.transform("shifts", lambda shift: _most_equal(shift, length)))
    # Stored before the filter: Spark would push it below ``placed`` and split each text again for every word.
    return stored(placed.select("row", "item_id", (best / length).alias("share")), folder).where(F.col("share") >= min_share)


def _most_equal(shift: Column, length: Column) -> Column:
    """The most equal words in ``length`` consecutive ones, with the item laid ``shift`` words into the text.

    One pass keeps the count of the last ``length`` words: the next word comes in and the oldest goes out.
    """
    first = F.greatest(F.lit(0), -shift)
    last = F.least(F.size("item_words"), F.size("words") - shift) - 1

    def equal(at: Column) -> Column:
        return (F.get("item_words", at) == F.get("words", at + shift)).cast("int")

    def step(seen: Column, at: Column) -> Column:
        now = seen.now + equal(at) - F.when(at - length >= first, equal(at - length)).otherwise(0)
        return F.struct(now.alias("now"), F.when(at - first + 1 >= length, F.greatest(seen.most, now)).otherwise(0).alias("most"))

    start = F.struct(F.lit(0).alias("now"), F.lit(0).alias("most"))
    return F.when(last - first + 1 >= length, F.aggregate(F.sequence(first, last), start, step, lambda seen: seen.most)).otherwise(0)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that contain a benchmark passage."""
    found = find_contaminated(documents, benchmark).select("doc_id")
    return documents.join(found, "doc_id", "left_anti").select(*documents.columns)
