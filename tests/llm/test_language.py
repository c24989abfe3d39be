"""Language profiles: accuracy on held-out texts, odd texts, and what a prediction may depend on."""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from aerosift.llm import language
from aerosift.llm.queries import document_languages


def test_held_out_accuracy(spark):
    root = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    labels = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    scored = document_languages(spark, root).join(labels, "doc_id").where("held_out and lang is not null")
    right, n = scored.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 2000 and right > 0.99


def test_odd_texts(spark):
    # Texts and labels made up for the test.
    rows = [(1, "the cat and the dog", "en", "x"), (2, "der hund und die katze", "de", "x"), (3, None, "en", None),
            (4, "", None, "x"), (5, "12 !? 34", "de", "x"), (6, "the dog", None, "x"), (6, "the dog", None, "x"),
            (7, "und die", "en", "x"), (8, "a", None, "x"), (9, "the cat " * 300_000, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, score string")
    profiles = language.fit_profiles(docs.where("doc_id < 3"))
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_languages(docs, profiles).collect()}
    assert [got[i][0] for i in range(1, 8)] == ["en", "de", "und", "und", "und", "en", "de"]
    assert got[3][1] == got[5][1] == 0 and all(0 <= s <= 1 for _, s in got.values()) and got[9][0] == "en"
    kept = language.keep_recognised(docs, profiles)
    assert kept.schema == docs.schema
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 6, 6, 7, 8, 9]
    nothing = language.fit_profiles(docs.where("false"))
    assert {r.lang_pred for r in language.identify_languages(docs, nothing).collect()} == {"und"}
    assert language.identify_languages(docs.where("false"), profiles).count() == 0


def test_unknown_languages_go(spark):
    """Documents in a language without a profile go, as does letter noise; those in the others stay, however short."""
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.1/documents.parquet").where("lang is not null")
    profiles = language.fit_profiles(docs.where("lang <> 'es' and doc_id % 4 > 0"))
    rnd = random.Random(3)
    noise = "".join(rnd.choices("abcdefghijklmnopqrstuvwxyz   ", k=3000))  # made up for the test
    rows = docs.where("doc_id % 4 = 0").select("lang", "text").unionByName(
        spark.createDataFrame([("noise", noise)], "lang string, text string"))
    counts = lambda df: {r.lang: r["count"] for r in df.where(
        "text rlike '[a-z]' and (lang <> 'es' or length(text) > 500)").groupBy("lang").count().collect()}
    before, after = counts(rows), counts(language.keep_recognised(rows, profiles))
    assert all(after[x] == before[x] for x in ("en", "de", "fr")) and "noise" not in after
    assert before["es"] > 100 and after.get("es", 0) < 0.05 * before["es"]


def test_long_texts_are_whole():
    """A text of several blocks has the same vector as its n-grams counted one by one."""
    text = "ab cd " * 400_000
    vector, known = language.text_vectors([text, None])
    short, _ = language.text_vectors(["ab cd " * 100])
    assert known.tolist() == [True, False] and not vector[1].any()
    assert np.dot(vector[0], short[0]) > 0.9999


def test_many_different_ngrams_need_little_memory():
    """Texts of a script with thousands of letters, whose n-grams hardly repeat, against sums made one by one."""
    import random
    import tracemalloc

    import numpy as np

    from aerosift.llm.language import text_vectors

    rnd = random.Random(2)
    texts = ["".join(chr(rnd.randint(0x4E00, 0x6FFF)) for _ in range(2000)) for _ in range(200)] + ["ab ab ab", None, "1 2"]
    tracemalloc.start()
    together, known = text_vectors(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 600e6 and known.tolist() == [True] * 201 + [False] * 2
    for i in (0, 17, 199, 200):
        assert np.allclose(text_vectors([texts[i]])[0][0], together[i], atol=1e-5)


def test_large_batches_are_filtered_in_small_ones():
    """Only some texts of a batch are held with their vectors at once, and none is left out."""
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(2500))})
    slices = list(language._in_slices(iter([batch])))
    assert max(s.num_rows for s in slices) <= 1000
    assert pa.Table.from_batches(slices).column("doc_id").to_pylist() == list(range(2500))


def test_adding_up_ngrams_copies_few_vectors():
    rng = np.random.default_rng(3)
    vectors = (rng.integers(0, 2, (2048, language.DIMENSIONS)) * 2 - 1).astype(np.float32)
    who, what = np.repeat(np.arange(256), 64), np.concatenate([rng.permutation(2048)[:64] for _ in range(256)])
    counts, sums = rng.integers(1, 9, len(who)).astype(np.float32), np.zeros((256, language.DIMENSIONS), dtype=np.float32)
    tracemalloc.start()
    language._add_weighed(sums, vectors, who, what, counts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < vectors.nbytes / 4
    assert (sums == [counts[who == i] @ vectors[what[who == i]] for i in range(256)]).all()
