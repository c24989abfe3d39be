"""Grid geocoding equals brute force; co-located groups equal union-find; dense serial ids."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from aerosift.operators import geo
from aerosift.operators.graph import connected_components
from aerosift.sources.raw_load import assign_serial_ids


def _brute_nearest(points, places):
    out = {}
    for sid, la, lo in points:
        best = min(places, key=lambda p: ((p[4] - la) ** 2 + (p[5] - lo) ** 2, p[0]))
        out[sid] = best[0]
    return out


def test_geocode_matches_brute_force(spark):
    rnd = random.Random(7)
    places = [(i, f"c{i}", "", "AA", rnd.uniform(-60, 70), rnd.uniform(-180, 180)) for i in range(1, 120)]
    places += [(500, "twin", "", "AA", 10.0, 10.0), (499, "twin", "", "BB", 10.0, 10.0)]  # equal coordinates
    points = [(i, rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for i in range(1, 300)]
    points += [(1000, 10.0, 10.0), (1001, -89.9, 179.9)]
    pdf = spark.createDataFrame(places, "place_id long, name string, admin1 string, cc string, lat double, lon double")
    qdf = spark.createDataFrame(points, "sensor_index long, latitude double, longitude double")
    for sizes in (None, (0.5, 2.0, geo.FINAL_CELL_SIZE)):
        got = {r.sensor_index: r.place_id for r in geo.reverse_geocode(qdf, pdf, sizes).collect()}
        assert got == _brute_nearest(points, places)
    assert got[1000] == 499


def test_colocated_groups_match_union_find(spark):
    rnd = random.Random(3)
    pts = []
    for i in range(1, 200):
        base = rnd.choice([(0.0, 0.0), (5.0, 5.0), (rnd.uniform(-50, 50), rnd.uniform(-50, 50))])
        pts.append((i, base[0] + rnd.uniform(0, 0.03), base[1] + rnd.uniform(0, 0.03)))
    pts += [(300, 1.0, 1.0), (301, 1.0, 1.0), (302, 1.0, 1.0)]  # identical coordinates
    parent = {p[0]: p[0] for p in pts}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in pts:
        for b in pts:
            if a[0] < b[0] and ((a[1] - b[1]) ** 2 + (a[2] - b[2]) ** 2) ** 0.5 <= 0.01:
                ra, rb = find(a[0]), find(b[0])
                parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for p in pts:
        comp.setdefault(find(p[0]), []).append(p[0])
    want = {s: (min(m), len(m)) for m in comp.values() if len(m) > 1 for s in m}
    df = spark.createDataFrame(pts, "sensor_index long, latitude double, longitude double")
    got = {r.sensor_index: (r.group_id, r.group_size) for r in geo.colocated_groups(df, 0.01).collect()}
    assert got == want


def test_serial_ids_are_dense_and_ordered(spark):
    base = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    rnd = random.Random(1)
    rows = [(f"d{i:04d}", base + dt.timedelta(seconds=rnd.randint(0, 20_000))) for i in range(500)]
    df = spark.createDataFrame(rows, "doc_id string, time_stamp timestamp")
    out = assign_serial_ids(df, start_after=F.lit(41)).orderBy("record_id").collect()
    assert [r.record_id for r in out] == list(range(42, 542))
    keys = [(r.time_stamp, r.doc_id) for r in out]
    assert keys == sorted(keys)


def test_components_of_chains_and_grids(spark):
    """Unluckily numbered chains and dense grids, which neighbour-to-neighbour spreading needs a hundred steps for."""
    rnd = random.Random(1)
    chain, grid, side = list(range(1000, 1200)), list(range(5000, 5400)), 20
    rnd.shuffle(chain)
    rnd.shuffle(grid)
    edges = list(zip(chain, chain[1:])) + [(i, i + 1) for i in range(200)] + [(7, 7), (None, 3), (9000, 9000)]
    edges += [(grid[y * side + x], grid[y * side + x + 1]) for y in range(side) for x in range(side - 1)]
    edges += [(grid[y * side + x], grid[y * side + side + x]) for y in range(side - 1) for x in range(side)]
    got = {r.node: r.label for r in connected_components(spark.createDataFrame(edges, "src bigint, dst bigint")).collect()}
    assert got == {**{i: 0 for i in range(201)}, **{i: 1000 for i in chain}, **{i: 5000 for i in grid}}
    assert connected_components(spark.createDataFrame([], "src bigint, dst bigint")).count() == 0
