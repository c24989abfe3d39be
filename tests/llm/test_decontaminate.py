"""Benchmark passages are found whole, in part and with replaced words; other texts are left alone."""

from __future__ import annotations

import random

from aerosift.llm.decontaminate import drop_contaminated, find_contaminated


def test_passages_with_replaced_words(spark):
    rnd = random.Random(2)
    say = lambda n: [f"w{rnd.randint(0, 3000)}" for _ in range(n)]
    items = {i: say(rnd.randint(14, 50)) for i in range(30)}
    items[50] = items[3]  # the same words under another id
    items[60] = ["too", "short"]
    docs, want = [], {}
    for d in range(200):
        words = say(rnd.randint(0, 200))
        if d % 4 == 1:
            item = rnd.randrange(30)
            passage = list(items[item])
            for at in range(5, len(passage), 9):
                passage[at] = "other"
            where = rnd.randint(0, len(words))
            words[where:where] = passage
            want[d] = [item]
        if d % 4 == 2:
            words += items[7][:7]  # too little to tell
        docs.append((d, "  ".join(w.upper() + "," if rnd.random() < 0.2 else w for w in words), "x"))
    docs += [(900, None, "x"), (901, "", "x"), (902, "too short", "x"), (None, " ".join(items[1]), "x"), (1, docs[1][1], "x")]
    documents = spark.createDataFrame(docs, "doc_id bigint, text string, item_id string")
    benchmark = spark.createDataFrame(
        [(i, " ".join(w), 1) for i, w in items.items()] + [(None, "a b c d e f g h i j", 1), (70, None, 1)],
        "item_id bigint, text string, doc_id int")
    got = {r.doc_id: r.item_ids for r in find_contaminated(documents, benchmark).collect()}
    assert got == want
    kept = drop_contaminated(documents, benchmark)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, _, _ in docs} - set(want)
    assert find_contaminated(documents, benchmark.where("false")).count() == 0
    assert find_contaminated(documents.where("false"), benchmark).count() == 0


def test_repeated_rows_are_compared_each(spark):
    """Eight words in common are too few, however often the document is there."""
    item = [f"w{i}" for i in range(30)]
    text = " ".join(["before"] * 20 + item[10:18] + ["after"] * 20)
    documents = spark.createDataFrame([(1, text), (1, text), (2, " ".join(item)), (2, " ".join(item))], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(5, " ".join(item))], "item_id bigint, text string")
    assert [tuple(r) for r in find_contaminated(documents, benchmark).collect()] == [(2, [5], 1.0)]


def _plain_search(documents, items, min_overlap=13):
    """The matches that comparing every item with every place of every text gives."""
    found = {}
    for d, text in documents:
        for i, item in items:
            n = min(min_overlap, len(item))
            for a in range(len(item) - n + 1):
                for b in range(len(text) - n + 1):
                    equal = sum(x == y for x, y in zip(item[a:a + n], text[b:b + n]))
                    if n >= 5 and equal >= (n if len(item) < 8 else 0.8 * n):
                        found[d, i] = max(found.get((d, i), 0), equal / n)
    return found


def test_equals_plain_search_for_items_of_all_lengths(spark):
    rnd = random.Random(3)
    items = [(i, [f"w{rnd.randint(0, 400)}" for _ in range(3 + i)]) for i in range(20)]
    documents = []
    for d in range(300):
        passage = list(rnd.choice(items)[1])
        for _ in range(rnd.randint(0, 3)):
            passage[rnd.randrange(len(passage))] = "other"
        cut = passage[:rnd.choice([13, 99])]
        documents.append((d, [f"w{rnd.randint(0, 400)}" for _ in range(rnd.randint(0, 6))] + cut + ["end"] * rnd.randint(0, 2)))
    frame = lambda rows, key: spark.createDataFrame([(k, " ".join(w)) for k, w in rows], f"{key} bigint, text string")
    got = find_contaminated(frame(documents, "doc_id"), frame(items, "item_id")).collect()
    want = _plain_search(documents, items)
    assert {(r.doc_id, i) for r in got for i in r.item_ids} == want.keys()
    assert all(r.share == max(want[r.doc_id, i] for i in r.item_ids) for r in got)


def test_one_word_repeated_very_often(spark):
    documents = spark.createDataFrame([(1, "ha " * 20_000), (2, "ha " * 12), (3, "ha ho " * 300)], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(5, "ha " * 200)], "item_id bigint, text string")
    assert [tuple(r) for r in find_contaminated(documents, benchmark).collect()] == [(1, [5], 1.0)]
