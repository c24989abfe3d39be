"""Mixed sources: exact targets, the order of training, and odd rows."""

from __future__ import annotations

from collections import defaultdict

import pytest

from aerosift.llm.mixing import mix_sources


def _targets(sizes, weights, amount, most):
    """Share out by weight, and again what is too much for a source, until nothing is."""
    target, rest, open_sources = dict.fromkeys(sizes, 0.0), amount * sum(sizes.values()), set(sizes)
    while rest > 1e-9 and open_sources:
        whole, given = sum(weights.get(s, 0) for s in open_sources), rest
        if not whole:
            break
        rest = 0.0
        for s in sorted(open_sources, key=str):
            target[s] += given * weights.get(s, 0) / whole
            if target[s] > most * sizes[s]:
                rest += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
        open_sources = {s for s in open_sources if target[s] < most * sizes[s]}
    return target


DOCS = [(i, "big" if i % 3 else f"small{i % 4}", " ".join(["w"] * (i % 17)), "x", 1) for i in range(3000)] + [
    (5000, None, "a b\tc d\x0be", "x", 1), (5001, None, None, "x", 1), (5002, "big", "", "x", 1), (None, "big", " two words ", "x", 1),
    (5003, "unplanned", "five words are in here", "x", 1), (5004, "big", "same row", "x", 1), (5004, "big", "same row", "x", 1)]
WEIGHTS = {"big": 1.0, "small0": 5.0, "small1": 2.0, "small2": 1.0, "small3": 1.0, None: 3.0}


@pytest.fixture(scope="module")
def mixed(spark):
    docs = spark.createDataFrame(DOCS, "doc_id bigint, source string, text string, mix string, size int").repartition(4)
    # The big source is asked for late, the others evenly.
    schedule = [(s, at, w * 2 * at if s == "big" else w) for s, w in WEIGHTS.items() for at in (0.0, 1.0)]
    plan = spark.createDataFrame(schedule, "source string, at double, weight double")
    return docs, plan, mix_sources(docs, plan).collect()


def test_takes_what_the_weights_ask_for(mixed):
    size, taken, by_row, targets = defaultdict(int), defaultdict(int), defaultdict(int), {}
    for doc_id, source, text, *_ in DOCS:
        size[source] += len((text or "").encode().split())
    for r in mixed[2]:
        m = r["mix_"]
        assert r["mix"] == "x" and m["size"] == len((r.text or "").encode().split())
        assert m.taken <= m["size"] and m.source_size == size[r.source]
        taken[r.source] += m.taken
        by_row[r.doc_id, r.source, r.text] += m.taken
        targets[r.source] = m.target
    want = _targets(size, WEIGHTS, 1.5, 2.0)
    assert targets == pytest.approx(want) and taken == {s: int(t + 1e-6) for s, t in want.items()}
    assert set(by_row) == {(d, s, t) for d, s, t, *_ in DOCS}
    copies = defaultdict(int)
    for d, s, t, *_ in DOCS:
        copies[d, s, t] += 1
    assert all(n <= 2 * copies[key] * len((key[2] or "").encode().split()) for key, n in by_row.items())


def test_positions_follow_the_schedule(mixed):
    rows = [r for r in mixed[2] if r["mix_"].position is not None]
    positions = [r["mix_"].position for r in rows]
    assert positions == sorted(positions) and 0 <= positions[0] and positions[-1] <= 1
    for source, share in (("big", 0.25), ("small0", 0.5)):  # half the time holds a quarter of a rising demand
        own = [r["mix_"] for r in rows if r.source == source]
        first = sum(m.taken for m in own if m.position < 0.5)
        assert first == pytest.approx(share * own[0].target, abs=20)


def test_reruns_agree_and_no_rows_give_none(spark, mixed):
    docs, plan, rows = mixed
    key = lambda r: (r.doc_id or -1, r.text or "", r["mix_"].turn or 0, r["mix_"].taken)
    assert sorted(map(key, mix_sources(docs.repartition(7), plan).collect())) == sorted(map(key, rows))
    assert mix_sources(docs.where("false"), plan).count() == 0
