"""SimHash groups equal a brute-force comparison of all fingerprints."""

from __future__ import annotations

import random

import pytest
import xxhash

from aerosift.llm import simhash


def _plain_fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in lowered).split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(prints, distance):
    ids = sorted(prints)
    group = {i: i for i in ids}
    for i in ids:
        for j in ids:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= distance and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if v == high else v for k, v in group.items()}
    return group


def test_texts_match_brute_force(spark):
    rnd = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "Ünd", "x\xa0y", "\x1c"]
    texts = [None, "", " \n\t", "One", "one two", "ONE  two", "One two three", "\x0b a\x0cb "]
    for _ in range(25):
        words = rnd.choices(vocabulary, k=rnd.randint(1, 300))
        for _ in range(rnd.randint(1, 4)):
            texts.append(" ".join(words))
            words = [rnd.choice(vocabulary) if rnd.random() < 0.003 else w for w in words]
    rows = [(i + 3, t, "c") for i, t in enumerate(texts)]
    rnd.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string")
    got = {r.doc_id: r for r in simhash.group_near_duplicates(docs).collect()}
    prints = {i: _plain_fingerprint(t) for i, t, _ in rows}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    assert all(len(r.fingerprint) == 16 for r in got.values())
    want = _groups(prints, 2)
    assert {i: r.component_id for i, r in got.items()} == want
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))
    assert simhash.group_near_duplicates(docs.where("false")).count() == 0


def test_one_row_of_each_group_stays(spark):
    """Also where copies share a doc_id or have none."""
    rows = [(7, "one two three", "a"), (7, "one two three", "b"), (None, "one two three", "c"), (None, "four five", "d"),
            (None, "four five", "e"), (8, "six seven eight nine", "f"), (8, "ten eleven", "g"), (3, "ten eleven", "h")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, row string").repartition(3)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [
        (0, "four five"), (3, "ten eleven"), (7, "one two three"), (8, "six seven eight nine")]


@pytest.mark.parametrize("distance", [1, 2, 3])
@pytest.mark.parametrize("crowd", [3, 8192])
def test_links_match_brute_force(spark, distance, crowd):
    """With and without crowded segments, every pair within the distance is found and no other."""
    rnd = random.Random(distance)
    values = {0, (1 << 64) - 1, 1 << 63}
    for base in (0, rnd.getrandbits(64), rnd.getrandbits(64), (1 << 64) - 1):
        for _ in range(40):
            values.add(base ^ sum(1 << b for b in set(rnd.choices(range(64), k=rnd.randint(0, 4)))))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    found = simhash.hamming_links(spark.createDataFrame([(v,) for v in signed], "fingerprint bigint"), distance, crowd)
    got = {frozenset((r.src, r.dst)) for r in found.collect()}
    want = {frozenset((a, b)) for a in signed for b in signed
            if a < b and ((a ^ b) & ((1 << 64) - 1)).bit_count() <= distance}
    assert got == want
