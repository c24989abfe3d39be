"""Mix the sources of a corpus to target weights that change over the training.

A source's weight is a schedule over the training time from 0 to 1.  Its integral
says how many words of the source training has asked for at any time.  Turned
around, it gives the time at which each word of the source is due, and documents
are sorted by the time of their first word.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerosift.session import Scratch

WORD = r"[^\x20\x09-\x0D]+"
_ROWS_A_BUCKET = 1024


def source_curves(schedule: DataFrame) -> DataFrame:
    """``source, weight, pieces``: each source's whole weight and its schedule cut into straight pieces.

    ``schedule`` has ``source, at, weight``: the weight changes evenly from one time
    to the next, is 0 before the first and stays from the last on.  A piece has
    its start ``at``, the weight ``high`` there, its ``slope`` and the integral ``before`` it.
    """
    times = Window.partitionBy("source").orderBy("at")
    to = F.coalesce(F.lead("at").over(times), F.greatest(F.lit(1.0), F.col("at")))
    ends = schedule.select("source", F.col("at").cast("double"), F.col("weight").cast("double").alias("high")).select(
        "source", "at", "high", to.alias("to"), F.coalesce(F.lead("high").over(times), F.col("high")).alias("low"))
    areas = ends.where(F.col("to") > F.col("at")).withColumn("area", (F.col("high") + F.col("low")) / 2 * (F.col("to") - F.col("at")))
    before = F.sum("area").over(times.rowsBetween(Window.unboundedPreceding, 0)) - F.col("area")
    return areas.select("source", "area", F.struct(
        "at", "high", ((F.col("low") - F.col("high")) / (F.col("to") - F.col("at"))).alias("slope"), before.alias("before")).alias("piece"),
    ).groupBy("source").agg(F.sum("area").alias("weight"), F.sort_array(F.collect_list("piece")).alias("pieces"))


def due_time(pieces: Column, demand: Column) -> Column:
    """The time at which the integral of a schedule reaches ``demand``."""
    piece = F.element_at(F.filter(pieces, lambda p: (p.before <= demand) | (p.before == 0)), -1)
    rest = F.greatest(demand - piece.before, F.lit(0.0))
    # The root of slope / 2 * t^2 + high * t = rest, in the form that also holds for a slope of 0.
    root = piece.high + F.sqrt(F.greatest(piece.high * piece.high + 2 * piece.slope * rest, F.lit(0.0)))
    return F.least(piece.at + F.coalesce(F.try_divide(2 * rest, root), F.lit(0.0)), F.lit(1.0))


def source_targets(sizes: DataFrame, amount: float, most: float) -> DataFrame:
    """``sizes`` (with ``source_size`` and ``weight`` of each source) and the words to take from it as ``target``.

    ``amount`` times all words are shared out by weight.  No source gives more than
    ``most`` times its words; what is too much for it is shared out among the others.
    """
    limit, level, full = F.col("source_size") * most, 0.0, F.lit(False)
    total = sizes.agg(F.sum("source_size")).first()[0] or 0
    closed = -1
    while True:
        # The others' share only grows, so a source at its limit stays there.
        n, given, weight = sizes.agg(
            F.count_if(full), F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        if weight:
            level = (amount * total - (given or 0)) / weight
        if n == closed or not weight:
            return sizes.withColumn("target", F.when(full, limit).otherwise(F.col("weight") * level).cast("double"))
        closed, full = n, F.col("weight") * level >= limit


def mix_sources(documents: DataFrame, schedule: DataFrame, amount: float = 1.5, most: float = 2.0) -> DataFrame:
    """The documents in training order, each as often as the mix takes it.

    The columns of ``documents`` stay, and a last column, ``mix`` (with underscores
    added if that name is taken), holds

    - ``size``: the number of words of ``text``; 0 for a null text;
    - ``source_size`` and ``target``: the words that the source has and gives;
    - ``turn`` and ``taken``: which turn of the document this is, from 0, and the
      words that the mix takes from it;
    - ``position``: when they are due, from 0 to 1.

    A source's documents take turns in an order made from their contents, again and
    again until its target is reached; the last one is cut there.  So equal input
    gives equal output, and no document gives more than ``most`` times its words,
    if that is a whole number.  Documents without words and those that the mix
    doesn't reach come last, once, with ``taken`` 0 and no turn or position.  A
    null source is one of its own, and sources without a schedule give nothing.
    Rows that repeat take turns of their own.
    """
    scratch = Scratch(documents.sparkSession, "mixing")
    mix, plan = (_free_name(documents, name) for name in ("mix", "plan"))
    order = F.xxhash64("doc_id", "text")
    buckets = max(1, documents.count() // _ROWS_A_BUCKET)
    rows = documents.withColumn(mix, F.struct(
        _key("source").alias("source"), F.pmod(order, F.lit(buckets)).alias("bucket"), order.alias("order"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")))

    # Running totals in two steps, over buckets and within them, so that many tasks share a large source.
    totals = scratch.store(rows.groupBy(f"{mix}.source", f"{mix}.bucket").agg(F.sum(f"{mix}.size").alias("n")))
    curves = source_curves(schedule.withColumn("source", _key("source")))
    sizes = scratch.store(totals.groupBy("source").agg(F.sum("n").alias("source_size")).join(curves, "source", "left")
                          .withColumn("weight", F.coalesce("weight", F.lit(0.0))))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    starts = scratch.store(totals.withColumn("start", F.sum("n").over(earlier) - F.col("n"))
                           .join(source_targets(sizes, amount, most), "source").select(F.struct("*").alias(plan)))
    placed = rows.join(starts, (F.col(f"{mix}.source") == F.col(f"{plan}.source")) & (F.col(f"{mix}.bucket") == F.col(f"{plan}.bucket")))

    within = Window.partitionBy(f"{mix}.source", f"{mix}.bucket").orderBy(f"{mix}.order", "doc_id") \
        .rowsBetween(Window.unboundedPreceding, 0)
    m, p = F.col(mix), F.col(plan)
    begin = p.start + F.sum(f"{mix}.size").over(within) - m["size"]

    def turn(number: Column) -> Column:
        start = F.col(f"{mix}.begin") + number * p.source_size
        return F.struct(
            number.alias("turn"), F.least(m["size"], F.floor(p.target) - start).alias("taken"),
            due_time(p.pieces, F.try_divide(start * p.weight, p.target)).alias("position"))

    turns = F.filter(F.transform(F.sequence(F.lit(0), F.lit(math.ceil(most) - 1)), turn), lambda t: t.taken > 0)
    taken = placed.withColumn(mix, m.withField("begin", begin)) \
        .select(*documents.columns, mix, plan, F.explode_outer(turns).alias(_free_name(documents, "turn_")))
    t = F.col(taken.columns[-1])
    # What the mix leaves out follows in any order, spread over many tasks.
    due = F.coalesce(t.position, 1 + F.pmod(m.order, F.lit(1 << 20)) / F.lit(1 << 20))
    ordered = taken.repartitionByRange(due).sortWithinPartitions(due, "doc_id", t.turn)
    return ordered.select(*documents.columns, F.struct(
        m["size"].alias("size"), p.source_size.alias("source_size"), p.target.alias("target"),
        t.turn.alias("turn"), F.coalesce(t.taken, F.lit(0)).alias("taken"), t.position.alias("position")).alias(mix))


def _key(source: str) -> Column:
    """A source as text that is never null."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def _free_name(df: DataFrame, name: str) -> str:
    while name.lower() in (c.lower() for c in df.columns):
        name += "_"
    return name
