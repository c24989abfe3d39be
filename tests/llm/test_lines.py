"""Repeated lines against union-find over all pairs of lines."""

from __future__ import annotations

import random

from aerosift.llm import lines
from aerosift.operators.graph import connected_components
from aerosift.session import Scratch


def _similar(a, b):
    grams = lambda t: {t[i:i + 5] for i in range(len(t) - 4)}
    return a == b or len(grams(a) & grams(b)) >= 0.8 * len(grams(a) | grams(b))


def _removed(docs):
    """Lines to remove, with the first of their group, by comparing everything."""
    each = sorted((d, n, line) for d, t in docs for n, line in enumerate((t or "").split("\n")) if len(line) >= 10)
    distinct = sorted({line for *_, line in each})
    group = {line: line for line in distinct}
    for i, a in enumerate(distinct):
        for b in distinct[i + 1:]:
            if group[a] != group[b] and _similar(a, b):
                old, new = group[b], group[a]
                group = {k: new if v == old else v for k, v in group.items()}
    firsts, out = {}, {}
    for d, n, line in each:
        first = firsts.setdefault(group[line], (d, n))
        if first != (d, n):
            out[d, n] = first
    return out


def _corpus():
    rnd = random.Random(8)
    word = lambda: "".join(rnd.choices("abcdefghijklmnopqrstuvwxyzé", k=rnd.randint(2, 9)))
    words = [word() for _ in range(300)]
    known = [" ".join(rnd.choices(words, k=rnd.randint(3, 40))) for _ in range(60)]
    docs = []
    for d in range(120):
        text = []
        for _ in range(rnd.randint(0, 6)):
            line = rnd.choice(known) if rnd.random() < 0.5 else " ".join(rnd.choices(words, k=rnd.randint(1, 40)))
            if rnd.random() < 0.3:
                at = rnd.randrange(len(line))
                line = line[:at] + "x" + line[at + 1:]
            text.append(line)
        docs.append((d, "\n".join(text)))
    template = " ".join(words[:30])
    docs += [(200 + i, f"short\n{template} {i}") for i in range(60)]  # a crowd of nearly equal lines
    return docs + [(300, None), (301, ""), (302, "\n\n"), (303, "same line here\nsame line here")]


def test_matches_brute_force(spark):
    docs = _corpus()
    df = spark.createDataFrame([(d, t, "x", 1) for d, t in docs], "doc_id bigint, text string, line string, gone int").repartition(4)
    got = {(r.doc_id, r.line_no): (r.kept_doc_id, r.kept_line_no) for r in lines.find_repeated_lines(df).collect()}
    want = _removed(docs)
    missed = set(want) - set(got)
    assert not set(got) - set(want) and len(missed) <= 0.01 * len(want)
    assert (303, 1) in got and got[303, 1] == (303, 0)
    cleaned = lines.drop_repeated_lines(df)
    assert cleaned.columns == df.columns and cleaned.count() == len(docs)
    texts = dict(docs)
    for r in cleaned.collect():
        text = texts[r.doc_id]
        assert r.text == (None if text is None else "\n".join(
            line for n, line in enumerate(text.split("\n")) if (r.doc_id, n) not in got))
    assert lines.find_repeated_lines(df.where("false")).count() == 0


def test_large_families_of_edited_lines(spark):
    """Each of a few lines edited some hundred times over, as far as they stay connected by exact comparison."""
    rnd = random.Random(3)
    docs = []
    for family in range(3):
        words = ["".join(rnd.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(16)]
        for _ in range(300):
            edited = [w if rnd.random() > 0.06 else "".join(rnd.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for w in words]
            docs.append((len(docs), " ".join(edited)))
    got = {r.doc_id for r in lines.find_repeated_lines(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()}
    want = {d for d, _ in _removed(docs)}
    assert not got - want and len(want - got) <= 0.01 * len(want)


def test_one_link_between_two_groups(spark):
    """Two crowds of similar lines are one group if a single line of each is similar to the other."""
    rnd = random.Random(5)
    edited = lambda words, *at: [w if n not in at else "".join(rnd.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for n, w in enumerate(words)]
    left = edited([""] * 40, *range(40))
    bridge = edited(left, 0, 1)
    other = edited(bridge, 2, 3, 4)
    right = edited(other, 5, 6)
    crowd = [edited(words, rnd.randrange(8, 40)) for _ in range(80) for words in (left, right)]
    texts = [" ".join(words) for words in [*crowd, bridge, other]]
    assert len(_removed(list(enumerate(texts)))) == len(texts) - 1
    _, sizes, parities = lines.signatures(texts)
    members = spark.createDataFrame(
        [(1, n, len(texts), *map(int, rest)) for n, rest in enumerate(zip(sizes, *parities))],
        "band bigint, id bigint, n bigint, n_grams bigint, " + ", ".join(f"{p} bigint" for p in lines.PARITIES))
    links = lines._links(members, spark.createDataFrame(list(enumerate(texts)), "id bigint, line string"), 0.8, Scratch(spark, "test"))
    assert {r.label for r in connected_components(links).collect()} == {0}


def test_rows_that_share_an_id(spark):
    rows = [(1, "only this row says so\nshared line of text"), (1, "another text altogether\nshared line of text"), (None, "shared line of text")]
    cleaned = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    texts = [r.text for r in cleaned]
    assert sum("shared line of text" in t for t in texts) == 1 and sum("only this" in t or "another text" in t for t in texts) == 2
