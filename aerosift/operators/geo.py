"""Spatial operators: nearest gazetteer place and co-located sensor groups.

Both are equi-joins on grid cells, so the work is a shuffle on a cell key rather
than a cross join.  Distances are planar in degrees, ``dlat² + dlon²``, with no
wrap at ±180°.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerosift.operators.graph import connected_components
from aerosift.session import ensure_checkpoint_dir

# The coarsest search level: its 3×3 cell block spans every valid coordinate,
# so every point still unsettled there is settled.
FINAL_CELL_SIZE = 1024.0
_EARTH_DEG2 = 180.0 * 360.0


def geocode_cell_sizes(place_count: int, base: float | None = None) -> tuple[float, ...]:
    """Cell sizes, finest first, for a gazetteer of ``place_count`` places.

    The finest cell is half the mean spacing of places, so a typical point
    finds a place at the first level; each further level is four times coarser.
    """
    if base is None:
        spacing = math.sqrt(_EARTH_DEG2 / max(place_count, 1))
        base = min(max(spacing / 2.0, 0.01), 64.0)
    sizes = []
    size = base
    while size < 360.0:
        sizes.append(size)
        size *= 4.0
    return (*sizes, FINAL_CELL_SIZE)


def _cell(x: Column, size: float) -> Column:
    return F.floor(x / F.lit(size)).cast("bigint")


def _neighbour_offsets(reach: int) -> Column:
    steps = list(range(-reach, reach + 1))
    return F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx"))
                     for dy in steps for dx in steps])


def reverse_geocode(points: DataFrame, places: DataFrame,
                    cell_sizes: tuple[float, ...] | None = None) -> DataFrame:
    """Nearest place for each point, with no distance limit.

    ``points`` has ``sensor_index, latitude, longitude``; ``places`` has
    ``place_id, name, admin1, cc, lat, lon``.  Ties go to the smallest place_id.

    Each level joins the still-unsettled points with the places of their 3×3
    cell block (an equi-join on the cell).  A match closer than one cell is
    final, because every place outside the block is at least one cell away;
    the rest move to a four-times coarser level.  A point therefore meets only
    the places of its neighbourhood, whatever the gazetteer's size, and no
    level is a cross join except for points with no place within a quarter of
    the globe.  Unsettled points are checkpointed between levels, so each level
    is planned and run once.
    """
    spark = points.sparkSession
    ensure_checkpoint_dir(spark)
    plc = places.select("place_id", "name", "admin1", "cc", "lat", "lon")
    if cell_sizes is None:
        cell_sizes = geocode_cell_sizes(plc.count())
    remaining = points.select("sensor_index", "latitude", "longitude").checkpoint()
    settled: list[DataFrame] = []
    for level, size in enumerate(cell_sizes):
        last = level == len(cell_sizes) - 1
        cand_places = plc.select("*", _cell(F.col("lat"), size).alias("cy"),
                                 _cell(F.col("lon"), size).alias("cx"))
        probes = remaining.select(
            "sensor_index", "latitude", "longitude",
            F.explode(_neighbour_offsets(1)).alias("o"),
        ).select(
            "sensor_index", "latitude", "longitude",
            (_cell(F.col("latitude"), size) + F.col("o.dy")).alias("cy"),
            (_cell(F.col("longitude"), size) + F.col("o.dx")).alias("cx"),
        )
        dist2 = (F.col("lat") - F.col("latitude")) ** 2 + (F.col("lon") - F.col("longitude")) ** 2
        best = (
            probes.join(cand_places, ["cy", "cx"])
            .withColumn("d2", dist2)
            .groupBy("sensor_index", "latitude", "longitude")
            .agg(F.min_by(F.struct("place_id", "name", "admin1", "cc"),
                          F.struct("d2", "place_id")).alias("p"),
                 F.min("d2").alias("d2"))
        )
        final = (best if last else best.where(F.col("d2") < F.lit(size * size))).checkpoint()
        settled.append(final)
        if last:
            break
        remaining = remaining.join(final.select("sensor_index"), "sensor_index", "left_anti").checkpoint()
        if remaining.isEmpty():
            break
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out.select(
        "sensor_index", "latitude", "longitude",
        F.col("p.place_id").alias("place_id"), F.col("p.name").alias("city"),
        F.col("p.admin1").alias("admin_area"), F.col("p.cc").alias("country_code"),
    )


def colocated_groups(points: DataFrame, distance: float = 0.01) -> DataFrame:
    """Groups of sensors chained by links of at most ``distance`` degrees.

    Sensors at identical coordinates are tied to one representative, and all
    coordinates in one grid cell of side ``distance / √2`` are within
    ``distance`` of each other, so they are tied to the cell's representative:
    neither step forms pairs.  Only coordinates in different nearby cells are
    compared pairwise.  Groups are connected components; ``group_id`` is the
    smallest sensor_index of the group.
    """
    size = distance / math.sqrt(2.0) * (1.0 - 1e-12)
    reach = math.ceil(distance / size)
    pts = points.select("sensor_index", "latitude", "longitude")
    coords = (pts.groupBy("latitude", "longitude").agg(F.min("sensor_index").alias("rep"))
              .select("rep", "latitude", "longitude",
                      _cell(F.col("latitude"), size).alias("cy"),
                      _cell(F.col("longitude"), size).alias("cx")))
    cell_rep = coords.groupBy("cy", "cx").agg(F.min("rep").alias("cell_rep"))
    sensor_edges = pts.join(coords.select("rep", "latitude", "longitude"), ["latitude", "longitude"]) \
        .select(F.col("sensor_index").alias("src"), F.col("rep").alias("dst"))
    cell_edges = coords.join(cell_rep, ["cy", "cx"]).select(
        F.col("rep").alias("src"), F.col("cell_rep").alias("dst"))
    # Neighbouring cells, each unordered pair of cells visited once.
    offsets = [(dy, dx) for dy in range(-reach, reach + 1) for dx in range(-reach, reach + 1)
               if (dy, dx) > (0, 0)]
    off = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx")) for dy, dx in offsets])
    probes = coords.select(
        F.col("rep").alias("a"), F.col("latitude").alias("alat"), F.col("longitude").alias("alon"),
        F.explode(off).alias("o"), "cy", "cx",
    ).select("a", "alat", "alon", (F.col("cy") + F.col("o.dy")).alias("cy"),
             (F.col("cx") + F.col("o.dx")).alias("cx"))
    near = probes.join(coords.select(F.col("rep").alias("b"), "latitude", "longitude", "cy", "cx"),
                       ["cy", "cx"]).where(
        F.sqrt((F.col("alat") - F.col("latitude")) ** 2 + (F.col("alon") - F.col("longitude")) ** 2)
        <= F.lit(distance))
    link_edges = near.select(F.col("a").alias("src"), F.col("b").alias("dst"))
    edges = sensor_edges.unionByName(cell_edges).unionByName(link_edges)
    labels = connected_components(edges)
    members = pts.select("sensor_index").join(
        labels.withColumnRenamed("node", "sensor_index"), "sensor_index", "left"
    ).select("sensor_index", F.coalesce("label", "sensor_index").alias("group_id"))
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return members.join(sizes.where(F.col("group_size") >= 2), "group_id").select(
        "sensor_index", "group_id", "group_size")
