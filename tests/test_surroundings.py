"""Events over several sensors and days equal the components that plain comparison of all pairs gives."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from aerosift.operators.surroundings import pollution_events


@pytest.mark.parametrize("radius", [1.0, 0.3])
def test_events_equal_components_of_all_pairs(spark, radius):
    rnd, first = random.Random(5), dt.date(2025, 2, 25)
    spots = {s: (rnd.uniform(-4, 4), rnd.uniform(-4, 4)) for s in range(90)}
    spots[3], spots[4], spots[5] = (0.0, 0.0), (0.0, radius), (0.0, 2 * radius + 0.0000004)  # exactly at the limit, after rounding
    days = [(s, first + dt.timedelta(d), rnd.choice([5.0, 20.0, 35.0, 35.0000001, 40.0, 90.0])) for s in spots for d in range(8) if rnd.random() < 0.5]
    bad = [(s, d, v) for s, d, v in days if round(v, 6) > 35]
    parent = list(range(len(bad)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, (a, d, _) in enumerate(bad):
        for j, (b, e, _) in enumerate(bad[:i]):
            if abs((d - e).days) <= 1 and round(math.dist(spots[a], spots[b]), 6) <= radius:
                parent[root(i)] = root(j)
    events = {}
    for i, row in enumerate(bad):
        events.setdefault(root(i), []).append(row)
    want = sorted((min(d for _, d, _ in e), min((d, s) for s, d, _ in e)[1], max(d for _, d, _ in e), len(e), len({s for s, _, _ in e}),
                   len({s % 7 for s, _, _ in e}), max(v for _, _, v in e)) for e in events.values())
    daily = spark.createDataFrame(days, "sensor_index bigint, day date, pm2_5_avg double")
    locations = spark.createDataFrame([(s, *p, "AA", None, str(s % 7)) for s, p in spots.items()],
                                      "sensor_index bigint, latitude double, longitude double, country_code string, admin_area string, city string")
    assert sorted(tuple(r) for r in pollution_events(daily, locations, radius=radius).collect()) == want
    assert pollution_events(daily.where("false"), locations).count() == 0
