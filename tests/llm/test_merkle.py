"""The hash tree against one that is folded leaf by leaf."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from aerosift.llm import merkle
from aerosift.session import Scratch


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def _tree(nodes):
    """The root of ``nodes`` and each one's siblings, from below."""
    proofs, above = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        pairs = range(0, len(nodes), 2)
        for i in pairs:
            for own, other in ((i, i + 1), (i + 1, i)):
                if max(own, other) < len(nodes):
                    for leaf in above[own]:
                        proofs[leaf].append(nodes[other])
        above = [sum(above[i:i + 2], []) for i in pairs]
        nodes = [_hash(*nodes[i:i + 2]) for i in pairs]
    return nodes[0], proofs


def _expected(rows):
    order = lambda v: (v is not None, v if isinstance(v, int) else (v or "").encode())
    groups = {}
    for row in sorted(rows, key=lambda r: ((r[0] is not None, r[0] or 0), _leaf(r))):
        groups.setdefault(row[2], []).append(row)
    langs = sorted(groups, key=order)
    trees = [_tree([_leaf(r) for r in groups[lang]]) for lang in langs]
    root, upper = _tree([t[0] for t in trees])
    return sorted((r[0] or -1, _leaf(r), t[0], root, _hash(*proof, *up))
                  for lang, t, up in zip(langs, trees, upper) for r, proof in zip(groups[lang], t[1]))


SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, place int, digest string, tree string"


def test_matches_plain_tree(spark, tmp_path):
    rnd = random.Random(5)
    rows = [(i * 3, f"s{i % 4}", rnd.choice(["en"] * 6 + ["de", "é", None]), i, "wörd " * rnd.randint(0, 9), 1, "x", "y")
            for i in range(900)]
    rows += [(5000, None, "one", None, None, 1, "x", "y"), (6000, "s", "two", 1, "a", 1, "x", "y"), (6000, "s", "two", 1, "b", 1, "x", "y"),
             (6000, "s", "two", 1, "b", 1, "x", "y"), (None, "s", "two", 1, "", 1, "x", "y")]
    rnd.shuffle(rows)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    merkle.write_manifest(docs, f"{tmp_path}/m")
    manifest = merkle.read_manifest(spark, f"{tmp_path}/m")
    # Some rows changed after the manifest was written, and one is gone.
    changed = docs.selectExpr("doc_id", "source", "lang", "if(doc_id % 21 = 0, n_chars + 1, n_chars) as n_chars", "text").where(
        "doc_id is null or doc_id <> 3")
    got = merkle.verify_documents(changed, manifest).collect()
    assert sorted((r.doc_id or -1, r.leaf, r.subroot, r.root, r.proof_sha256) for r in got) == _expected(rows)
    for r in got:
        assert r.verified == (r.doc_id is None or r.doc_id != 3 and r.doc_id % 21 != 0 or r.doc_id in (5000,)), r
        assert (r.folded_root is None) == (r.doc_id == 3)


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], SCHEMA)
    merkle.write_manifest(docs, f"{tmp_path}/m")
    assert merkle.verify_documents(docs, merkle.read_manifest(spark, f"{tmp_path}/m")).count() == 0


def test_paths_join_no_blocks(spark):
    """Joins on the way to the root get each node's own siblings, not a copy of its whole block for each node."""
    nodes = spark.range(600).select(F.lit("t").alias("tree"), F.col("id").alias("place"), F.sha2(F.col("id").cast("string"), 256).alias("digest"))
    layers, roots = merkle._layers(nodes, Scratch(spark, "merkle-test"))
    assert len(layers) == 2
    above = roots.select("tree", F.array().cast("array<struct<left:string,right:string>>").alias("above"))
    plans, joins = [merkle._paths(layers, above)._jdf.queryExecution().optimizedPlan()], 0
    while plans:
        plan = plans.pop()
        children = [plan.children().apply(i) for i in range(plan.children().size())]
        if plan.nodeName() == "Join":
            joins += 1
            assert not any("levels" in child.output().mkString() for child in children)
        plans += children
    assert joins
