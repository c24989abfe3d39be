"""Places in a sorted order, found in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerosift.session import Scratch


def in_parts(rows: DataFrame, order: list[str], scratch: Scratch) -> DataFrame:
    """``rows`` cut into sorted ranges and stored, with their ``part`` and a ``row`` number that grows with the order.

    The numbers have gaps between parts.  They are stored with the rows, so that
    they stay the same when a lost task runs again.
    """
    return scratch.store(rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")))


def numbered(rows: DataFrame, group: list[str], order: list[str], scratch: Scratch) -> DataFrame:
    """``rows`` with their ``place`` in their group, from 0, in ascending ``order``.

    ``group`` columns must not be null.  Rows are cut into ranges, and each range
    starts where the group's earlier ranges end, so a group of any size is
    numbered by many tasks.  Only one row for each range and group is summed in order.
    """
    ranges = in_parts(rows, [*group, *order], scratch)
    sizes = ranges.groupBy(*group, "part").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    earlier = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = scratch.store(sizes.select(
        *group, "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("start")))
    return ranges.join(starts, [*group, "part"]).select(*rows.columns, (F.col("row") + F.col("start")).alias("place"))
